"""Column definitions for the four model features and the tire-wear label."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit

from kerbline import defaults
from kerbline.functions.numeric import all_finite, finite_or

# Default value per feature. The order matches the feature indices used by the trees.
FEATURE_DEFAULTS = {
    "speed": defaults.SPEED,
    "rpm": defaults.RPM,
    "temperature": defaults.TEMPERATURE,
    "rain_intensity": defaults.RAIN_INTENSITY,
}
FEATURES = tuple(FEATURE_DEFAULTS)
LABEL = "tire_wear"

# Tire wear per unit of each feature.
WEAR_COEFFICIENTS = {"speed": 0.3, "temperature": 0.2, "rain_intensity": 50.0}


def measured_features() -> list[Column]:
    """Return the four measured feature columns as doubles, as used in training."""
    return [col(name).cast("double").alias(name) for name in FEATURES]


def live_features(**overrides: Column | float) -> list[Column]:
    """Return the scoring features, with rpm held constant. Keyword arguments override any feature."""
    feature_values = {"rpm": defaults.RPM, **overrides}
    return [
        lit(feature_values.get(name, col(name))).cast("double") for name in FEATURES
    ]


def table_features(df: DataFrame) -> list[Column]:
    """Return `live_features` for any schema. Defaults fill missing columns, but not null values."""
    missing_defaults = {
        name: value
        for name, value in FEATURE_DEFAULTS.items()
        if name not in df.columns
    }
    return live_features(**missing_defaults)


def with_feature_vector(df: DataFrame) -> DataFrame:
    """Add a `features` array with non-finite values set to null, and a `usable` flag if all are finite."""
    features = table_features(df)
    return df.withColumns(
        {"features": array(*map(finite_or, features)), "usable": all_finite(*features)}
    )


def with_wear_label(df: DataFrame, noise: Column | None = None) -> DataFrame:
    """Add the `tire_wear` label from the linear wear formula, plus optional `noise`."""
    terms = [weight * col(name) for name, weight in WEAR_COEFFICIENTS.items()]
    wear = sum(terms[1:], terms[0])
    return df.withColumn(LABEL, wear if noise is None else wear + noise)


def filter_scorable(training_df: DataFrame) -> DataFrame:
    """Return the training rows whose four features are all finite."""
    return training_df.filter(all_finite(*FEATURES))


def filter_labelled(training_df: DataFrame) -> DataFrame:
    """Return the training rows whose four features and label are all finite."""
    return training_df.filter(all_finite(*FEATURES, LABEL))

"""Scoring of readings with the anomaly and tire-wear models."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when

from kerbline import defaults
from kerbline.functions.numeric import as_column, all_finite
from kerbline.models.features import table_features
from kerbline.models.forest import Forest
from kerbline.models.wear import WearModel


class Models(NamedTuple):
    forest: Forest
    wear: WearModel


def with_scores(df: DataFrame, models: Models) -> DataFrame:
    """Add or replace the `anomaly_score`, `tire_health` (predicted wear) and `scored` columns.

    A row with a non-finite feature gets 0.0 for both scores and false for `scored`. Other rows
    are unaffected.
    """
    features = table_features(df)
    is_valid = all_finite(*features)
    return df.withColumns(
        {
            "anomaly_score": when(is_valid, models.forest.score(features)).otherwise(
                0.0
            ),
            "tire_health": when(is_valid, models.wear.predict(features)).otherwise(0.0),
            "scored": is_valid,
        }
    )


def is_alert(
    score: Column | str = "anomaly_score", threshold: float = defaults.ALERT_THRESHOLD
) -> Column:
    """Return whether the score is finite and strictly below the threshold. Never null."""
    return all_finite(score) & (as_column(score) < threshold)

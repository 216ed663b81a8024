"""Training and scoring of one isolation forest per track.

The number of tracks grows with the data, so these forests are never collected or broadcast. They
stay in a DataFrame and are cogrouped with their track's readings in shards of bounded size.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from kerbline import defaults
from kerbline.models.features import FEATURES, measured_features
from kerbline.models.forest import (
    CONTAMINATION,
    SAMPLE_SIZE,
    grow_trees,
    build_path_length_ensemble,
    raw_score,
)
from kerbline.operators.joins import broadcast_if_small
from kerbline.operators.quantiles import exact_quantile
from kerbline.sources.parquet import write_table
from kerbline.sources.scratch import materialize

_ROWS_PER_SHARD = 50_000
_MEAN_PATH_SCHEMA = "sample_id long, track string, mean_path double"


def fit_and_score(
    rows: DataFrame,
    model_path: str,
    seed: int = defaults.SEED,
    shard_rows: int = _ROWS_PER_SHARD,
) -> DataFrame:
    """Fit a forest for each track with enough rows, and return every row's `anomaly_score`.

    `rows` must have a unique `sample_id`, a non-null `track` and four finite features. The trees
    are written to `model_path` with their `track` and `score_offset`. Rows of tracks with fewer
    than `SAMPLE_SIZE` rows get a null score.
    """
    rows = materialize(rows.select("sample_id", "track", *measured_features()))
    eligible_tracks_df = materialize(
        rows.groupBy("track")
        .agg(count("*").alias("population"))
        .filter(col("population") >= SAMPLE_SIZE)
        .withColumn("shards", ceil(col("population") / shard_rows))
    )
    eligible_tracks_df = broadcast_if_small(eligible_tracks_df)
    training_df = rows.join(eligible_tracks_df, "track")
    trees_df = materialize(grow_trees(training_df, col("population"), ["track"], seed))
    raw_scores_df = materialize(
        _compute_raw_scores(training_df, trees_df.join(eligible_tracks_df, "track"))
    )
    offsets_df = materialize(
        exact_quantile(
            raw_scores_df, ["track"], "raw_score", CONTAMINATION, "score_offset"
        )
    )
    write_table(trees_df.join(offsets_df, "track"), model_path)

    score = (col("raw_score") - col("score_offset")).alias("anomaly_score")
    unscored_df = rows.select("sample_id", "track").join(
        eligible_tracks_df, "track", "left_anti"
    )
    scored_df = raw_scores_df.join(broadcast_if_small(offsets_df), "track").select(
        "sample_id", "track", score
    )
    return scored_df.unionByName(unscored_df, allowMissingColumns=True)


def _compute_raw_scores(rows: DataFrame, trees: DataFrame) -> DataFrame:
    """Score rows by hashing them into their track's `shards` and replicating its trees to each."""
    rows = rows.withColumn("shard", pmod(xxhash64("sample_id"), col("shards")))
    replicated_df = trees.withColumn(
        "shard", explode(sequence(lit(0), col("shards") - 1))
    )
    path_lengths_df = (
        rows.select("track", "shard", "sample_id", *FEATURES)
        .groupBy("track", "shard")
        .cogroup(
            replicated_df.select("track", "shard", "tree_id", "nodes").groupBy(
                "track", "shard"
            )
        )
        .applyInArrow(_compute_mean_path_lengths, _MEAN_PATH_SCHEMA)
    )
    return path_lengths_df.select(
        "sample_id", "track", raw_score(col("mean_path")).alias("raw_score")
    )


def _compute_mean_path_lengths(rows: pa.Table, trees: pa.Table) -> pa.Table:
    features = [rows[name].to_numpy() for name in FEATURES]
    mean_path = build_path_length_ensemble(trees.sort_by("tree_id")).totals(
        features
    ) / len(trees)
    return rows.select(["sample_id", "track"]).append_column(
        "mean_path", pa.array(mean_path)
    )

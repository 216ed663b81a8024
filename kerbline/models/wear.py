"""The tire-wear model, an additive ensemble of regression trees. Higher values mean more wear."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, posexplode, sqrt
from pyspark.sql.pandas.types import to_arrow_schema

from kerbline import schemas
from kerbline.models.features import LABEL, measured_features
from kerbline.models.trees import Ensemble, collect_trees


@dataclass(frozen=True)
class WearModel:
    """A boosted wear model. `trees` has `tree_id` and `nodes` columns, in boosting order."""

    trees: pa.Table

    @classmethod
    def from_table(cls, df: DataFrame) -> "WearModel":
        return cls(collect_trees(df, schemas.WEAR_TREES))

    @classmethod
    def from_nodes(cls, trees: Sequence[list[dict]], first_id: int = 0) -> "WearModel":
        rows = [
            {"tree_id": i, "nodes": nodes} for i, nodes in enumerate(trees, first_id)
        ]
        return cls(pa.Table.from_pylist(rows, to_arrow_schema(schemas.WEAR_TREES)))

    def to_table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.trees, schemas.WEAR_TREES)

    def first(self, num_trees: int) -> "WearModel":
        """Return the model truncated to its first `num_trees` trees."""
        return WearModel(self.trees.slice(0, num_trees))

    def extended(self, trees: Sequence[list[dict]]) -> "WearModel":
        new_trees = self.from_nodes(trees, self.trees["tree_id"][-1].as_py() + 1).trees
        return WearModel(pa.concat_tables([self.trees, new_trees]))

    def predict(self, features: Sequence[Column]) -> Column:
        return self._ensemble().total(features)

    def errors_by_tree(self, df: DataFrame) -> DataFrame:
        """Compute error metrics on labelled `df` after each boosting iteration, in one pass."""
        predictions = self._ensemble().staged_totals(measured_features())
        error = col("prediction") - col(LABEL)
        errors_df = df.select(
            LABEL, posexplode(predictions).alias("last", "prediction")
        ).select((col("last") + 1).alias("trees"), error.alias("error"))
        # Add a null error per tree count, so that each has an output row even for empty input.
        tree_counts_df = df.sparkSession.range(1, len(self.trees) + 1, numPartitions=1)
        return (
            errors_df.unionByName(
                tree_counts_df.select(col("id").cast("int").alias("trees")), True
            )
            .groupBy("trees")
            .agg(
                count("error").alias("scored_rows"),
                root_mean_square(col("error")).alias("rmse"),
                avg(F.abs("error")).alias("mae"),
                avg("error").alias("bias"),
            )
        )

    def _ensemble(self) -> Ensemble:
        return Ensemble(self.trees["nodes"].combine_chunks(), _leaf_value)


def root_mean_square(error: Column) -> Column:
    return sqrt(avg(error * error))


def _leaf_value(nodes: pa.StructArray, _depth: np.ndarray) -> np.ndarray:
    return nodes.field("leaf_value").to_numpy(zero_copy_only=False)

"""Versioned model storage in a directory of Parquet tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kerbline.models.forest import Forest
from kerbline.models.scoring import Models
from kerbline.models.trees import validate_model_size
from kerbline.models.wear import WearModel
from kerbline.session import run_concurrently
from kerbline.sources.files import Location
from kerbline.sources.parquet import read_table, table_path
from kerbline.sources.tables import LoadDirectory

_TABLE_NAMES = {Forest: "anomaly_trees", WearModel: "wear_trees"}


class ModelFolder:
    """Store models as `anomaly_trees.parquet` and `wear_trees.parquet`, one row per tree.

    Each save atomically adds a subdirectory, so readers never see a partial save and earlier
    versions are retained. Loading uses a model's latest version, falling back to the store's root.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._saves = LoadDirectory(spark, self.path)

    def is_complete(self) -> bool:
        return all(self._holder(table_name) for table_name in _TABLE_NAMES.values())

    def forest(self) -> Forest:
        return Forest.from_table(self._read(_TABLE_NAMES[Forest]))

    def wear(self) -> WearModel:
        return WearModel.from_table(self._read(_TABLE_NAMES[WearModel]))

    def load(self) -> Models:
        """Load both models. Raises FileNotFoundError if either is missing."""
        return Models(*run_concurrently(self.spark, self.forest, self.wear))

    def save(self, *models: Forest | WearModel) -> None:
        """Save the models as one version. Nothing is written if any is empty or too large to load."""
        for model in models:
            validate_model_size(self.spark, model.trees)

        def write_model(model: Forest | WearModel, directory: str) -> None:
            path = table_path(directory, _TABLE_NAMES[type(model)])
            model.to_table(self.spark).coalesce(1).write.parquet(path)

        def write_models(directory: str) -> None:
            run_concurrently(
                self.spark,
                *[partial(write_model, model, directory) for model in models],
            )

        self._saves.add(None, write_models)

    def _holder(self, table_name: str) -> str | None:
        for directory in [*reversed(self._saves.paths()), self.path]:
            if Location(self.spark, table_path(directory, table_name)).exists():
                return directory
        return None

    def _read(self, table_name: str) -> DataFrame:
        directory = self._holder(table_name)
        if directory is None:
            raise FileNotFoundError(f"{self.path} holds no {table_name}")
        return read_table(self.spark, directory, table_name)

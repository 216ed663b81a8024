"""Assertion helpers and simple reference implementations of the library's algorithms."""

import math
from collections.abc import Iterable, Sequence

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbline import schemas
from kerbline.models.features import FEATURES, LABEL
from kerbline.sources.parquet import table_path


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    expected = run_sql(query, data_dir)
    assert result.columns == expected.column_names
    assert_rows(result, [row.values() for row in expected.to_pylist()])


def assert_rows(result: DataFrame, expected: Iterable[Iterable]) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance."""
    actual_rows = sorted(map(tuple, result.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def read_pandas_table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(table_path(data_dir, name))


def traverse_tree(nodes: Sequence[dict], features: Sequence[float]) -> tuple[dict, int]:
    """Traverse one decision tree and return the leaf reached and its depth."""
    node, depth = nodes[0], 0
    while node.get("feature") is not None:
        goes_left = features[node["feature"]] <= node["threshold"]
        node = nodes[node["left_child" if goes_left else "right_child"]]
        depth = depth + 1
    return node, depth


def read_labelled_rows(data_dir: str) -> pd.DataFrame:
    """The usable training rows, indexed by `sample_id`."""
    df = read_pandas_table(data_dir, "wear_training").set_index("sample_id")
    return df[np.isfinite(df).all(axis=1)]


def fit_least_squares(df: pd.DataFrame) -> np.ndarray:
    return np.linalg.lstsq(build_design_matrix(df), df[LABEL])[0]


def build_design_matrix(df: pd.DataFrame) -> np.ndarray:
    return np.column_stack([np.ones(len(df)), df[list(FEATURES)]])


def rms(errors: Iterable[float]) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def _sort_key(row: tuple) -> tuple[str, str]:
    exact_values = [value for value in row if not isinstance(value, float | list)]
    return repr(exact_values), repr(
        [f"{value:.6g}" for value in row if isinstance(value, float)]
    )


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(map(_values_match, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(a) and math.isnan(b)
        )
    return type(a) is type(b) and a == b

"""Compare the generic operators with brute-force reference implementations on skewed data."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import bool_and, col, floor, lit, spark_partition_id

from kerbline.operators import running
from kerbline.operators.asof import asof_join
from kerbline.operators.bursts import find_burst_starts
from kerbline.operators.components import with_region
from kerbline.operators.quantiles import exact_quantile
from kerbline.operators.running import MeasureGroup
from kerbline.operators.slices import (
    MAX_ROWS_SETTING,
    SLICE_COLUMN,
    Slices,
    estimate_task_count,
)
from kerbline.operators.trailing import with_trailing_totals
from tests.helpers import assert_rows

pytestmark = pytest.mark.usefixtures("tiny_slices")

SCHEMA = "time long, seq long, key string, other string, value double"
ORDER = ["time", "seq"]


@pytest.fixture(scope="module")
def events() -> list[tuple]:
    """Return sorted, skewed rows: about half share one key and a third share one timestamp."""
    rng = random.Random(5)
    return sorted(
        (
            rng.choice([40, rng.randint(-100, 100), rng.randint(-100, 100)]),
            seq,
            rng.choice(["hot", "hot", "hot", "b", "", None]),
            rng.choice(["x", "y", None]),
            rng.choice([None, 3.0, float(rng.randint(-50, 50)), rng.random()]),
        )
        for seq in rng.sample(range(-1000, 1000), 400)
    )


@pytest.fixture(scope="module")
def table(spark, events):
    return spark.createDataFrame(random.Random(6).sample(events, len(events)), SCHEMA)


def measures_by_key() -> MeasureGroup:
    return MeasureGroup(
        "key",
        total=running.total("value"),
        highest=running.highest("value"),
        previous=running.before(running.latest("value")),
    )


def all_measures() -> list[MeasureGroup]:
    by_other = MeasureGroup("other", latest=running.latest("value", sparse=True))
    return [measures_by_key(), by_other, MeasureGroup(number=running.count())]


def expected_measures(events: list[tuple]) -> list[tuple]:
    values_by_key = defaultdict(list)
    latest_by_other = {}
    expected = []
    for row_number, (_, seq, key, other, value) in enumerate(events, 1):
        values = values_by_key[key]
        previous = values[-1] if values else None
        if value is not None:
            values.append(value)
            latest_by_other[other] = value
        total, max_value = (sum(values), max(values)) if values else (None, None)
        expected.append(
            (seq, total, max_value, previous, latest_by_other.get(other), row_number)
        )
    return expected


def test_slices_are_ordered_and_balanced_despite_timestamp_skew(table, events):
    labelled_df = (
        Slices.equal_parts(table, ORDER, len(events), 13).label(table).orderBy(*ORDER)
    )
    slice_ids = [row[SLICE_COLUMN] for row in labelled_df.collect()]
    assert slice_ids == sorted(slice_ids)
    assert set(Counter(slice_ids).values()) == {30, 31}


def test_query_planning_scales_to_thousands_of_slices(spark):
    df = spark.range(200_000)
    boundaries = [{"id": start} for start in range(4, 200_000, 4)]
    labelled_df = Slices(df.schema, boundaries).label(df)
    assert labelled_df.agg(bool_and(col(SLICE_COLUMN) == floor(col("id") / 4))).first()[
        0
    ]


def test_task_count_scales_with_row_count(spark):
    assert [
        estimate_task_count(spark, num_rows) for num_rows in (0, 10**3, 10**10)
    ] == [1, 4, 5000]


def test_running_aggregates_with_single_grouping(table, events):
    result = running.with_running_aggregates(table, ORDER, measures_by_key())
    expected = [row[:4] for row in expected_measures(events)]
    assert_rows(result.select("seq", "total", "highest", "previous"), expected)


def test_task_row_limit_is_divided_by_number_of_sorts(spark, table, events):
    spark.conf.set(MAX_ROWS_SETTING, "240")
    try:
        result = running.with_running_aggregates(table, ORDER, *all_measures())
    finally:
        spark.conf.unset(MAX_ROWS_SETTING)
    assert max(Counter(result.select(spark_partition_id()).collect()).values()) <= 80
    assert_rows(result.drop("time", "key", "other", "value"), expected_measures(events))


def test_running_aggregates_with_multiple_groupings(table, events):
    result = running.with_running_aggregates(table, ORDER, *all_measures())
    assert_rows(result.drop("time", "key", "other", "value"), expected_measures(events))


def test_running_aggregates_resume_from_previous_state(table, events):
    groups, state_df = all_measures(), None
    for batch_filter in ("time < -50", "time >= -50 AND time < 40", "false"):
        state_df = running.compute_final_aggregates(
            table.filter(batch_filter), ORDER, *groups, opening=state_df
        )
        state_df = table.sparkSession.createDataFrame(
            state_df.collect(), state_df.schema
        )
    result = running.with_running_aggregates(
        table.filter("time >= 40"), ORDER, *groups, opening=state_df
    )
    expected = [
        row for event, row in zip(events, expected_measures(events)) if event[0] >= 40
    ]
    assert_rows(result.drop("time", "key", "other", "value"), expected)


def test_hot_key_is_distributed_across_partitions(spark):
    df = spark.range(20_000).withColumns({"key": lit("hot"), "time": lit(7)})
    result = running.with_running_aggregates(
        df, ["time", "id"], MeasureGroup("key", number=running.count())
    )
    partition_sizes = [
        row[1] for row in result.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 4 and max(partition_sizes) < 6000


def test_asof_join(table, events):
    right_rows = [event for event in events if event[3] == "x" and event[4] is not None]
    expected = []
    for time, seq, key, *_ in events:
        candidates = [
            r[4] for r in right_rows if key is not None and r[2] == key and r[0] <= time
        ]
        expected.append((seq, candidates[-1] if candidates else None))
    right_df = table.filter("other = 'x' AND value IS NOT NULL")
    joined_df = asof_join(table.drop("value"), right_df, "value", ["key"], "time")
    assert_rows(joined_df.select("seq", "value"), expected)


@pytest.mark.parametrize("share", [0, 0.05, 0.5, 1])
def test_exact_quantile(table, events, share):
    values_by_key = defaultdict(list)
    for _, _, key, _, value in events:
        if key is not None and value is not None:
            values_by_key[key].append(value)
    result = exact_quantile(
        table.filter("key IS NOT NULL"), ["key"], "value", share, "q"
    )
    assert_rows(
        result,
        [(key, float(np.quantile(v, share))) for key, v in values_by_key.items()],
    )


def test_quantile_of_empty_input_is_null(table):
    assert_rows(exact_quantile(table.limit(0), [], "value", 0.5, "q"), [(None,)])


def test_burst_starts(table, events):
    last_time_by_key, expected = {}, []
    for time, seq, key, *_ in events:
        if key not in last_time_by_key or time - last_time_by_key[key] > 5:
            expected.append((seq,))
        last_time_by_key[key] = time
    assert_rows(find_burst_starts(table, ["key"], ORDER, 5).select("seq"), expected)


def test_trailing_totals(table, events):
    non_null_rows = [
        (time, seq, key, v) for time, seq, key, _, v in events if None not in (key, v)
    ]
    expected = []
    for time, seq, key, _ in non_null_rows:
        values = [
            v for t, _, k, v in non_null_rows if k == key and time - 10 < t <= time
        ]
        expected.append((seq, len(values), sum(values)))
    non_null_df = table.dropna(subset=["key", "value"])
    result = with_trailing_totals(non_null_df, ["key"], "time", "value", 10)
    assert_rows(result.select("seq", "trailing_count", "trailing_sum"), expected)


def test_trailing_sum_keeps_precision_after_large_value_leaves_window(spark):
    rows = [(1, 1, "k", "", 1e300), (5, 2, "k", "", 1.0), (11, 3, "k", "", 2.0)]
    result = with_trailing_totals(
        spark.createDataFrame(rows, SCHEMA), ["key"], "time", "value", 10
    )
    assert result.filter("seq = 3").first().trailing_sum == 3.0


def test_connected_regions_span_tiles_of_every_size(spark):
    rng = random.Random(8)
    cells = {(row, -row) for row in range(-5000, 5000)} | {
        (90_000, 180_000),
        (-90_000, -180_000),
    }
    cells |= {(rng.randint(230, 280), rng.randint(65_510, 65_560)) for _ in range(900)}

    region_by_cell: dict[tuple, tuple] = {}
    for start in sorted(cells):
        frontier = [start]
        while frontier:
            row, column = cell = frontier.pop()
            if cell in cells and cell not in region_by_cell:
                region_by_cell[cell] = start
                frontier += [
                    (row + r, column + c) for r in (-1, 0, 1) for c in (-1, 0, 1)
                ]

    regions_df = with_region(
        spark.createDataFrame(list(cells), "r int, c int"), "r", "c"
    )
    assert_rows(
        regions_df.select("r", "c", "region.*"),
        [(*c, *region) for c, region in region_by_cell.items()],
    )

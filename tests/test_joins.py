"""Tests for join helpers above and below their hot-key and broadcast thresholds."""

from kerbline.operators import joins
from kerbline.session import overridden
from tests.helpers import assert_rows


def test_skew_aware_join_matches_plain_join(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 5)
    df = spark.range(300).selectExpr("IF(id % 3 = 0, -1, id % 50) AS key", "id")
    counts_df = df.filter("key != 7").groupBy("key").count().toDF("key", "n")
    assert_rows(
        joins.skew_aware_join(df, counts_df, "key"), df.join(counts_df, "key").collect()
    )


def test_broadcasts_only_small_tables(spark, monkeypatch, capsys):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1_000)
    for num_rows, is_broadcast in [(10, True), (1_000, False)]:
        with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            spark.range(5).join(
                joins.broadcast_if_small(spark.range(num_rows)), "id"
            ).explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast

"""Deduplicate resent messages before they distort means and alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, sha2, unhex
from pyspark.sql.streaming import DataStreamWriter

from kerbline.functions.clock import MINUTE_MS
from kerbline.operators.bursts import find_burst_starts
from kerbline.operators.union import union_all
from kerbline.plans.feeds import ARRIVAL_ORDER
from kerbline.sources.tables import SnapshotTable
from kerbline.sources.topics import Topic
from kerbline.streaming.batches import foreach_batch


def drop_resent(
    messages: DataFrame,
    output_topic: Topic,
    checkpoint: str,
    within_ms: int = MINUTE_MS,
) -> DataStreamWriter:
    """Publish each message unless an identical one arrived at most `within_ms` before it.

    Dropped duplicates also extend the window, which `dropDuplicatesWithinWatermark` can't express.
    The state between micro-batches holds only the digests from the last `within_ms`.
    """
    dedup_keys = ["msg_key", "digest"]
    hashed = messages.withColumn("digest", unhex(sha2("msg_value", 256)))
    state_schema = hashed.select(*dedup_keys, "broker_ms").schema
    state = SnapshotTable(messages.sparkSession, f"{checkpoint}/recent", state_schema)

    def publish_batch(batch: DataFrame, load_id: str) -> None:
        # State rows have a null seq, so they sort first and are easy to filter out afterwards.
        combined = union_all([batch, state.read(before=load_id)])
        deduplicated = find_burst_starts(combined, dedup_keys, ARRIVAL_ORDER, within_ms)
        output_topic.append(deduplicated.filter(isnotnull("seq")), load_id)

    def update_state(batch: DataFrame, load_id: str) -> None:
        combined = union_all([batch, state.read(before=load_id)])
        latest_ms = lit(combined.agg(F.max("broker_ms")).first()[0])
        unexpired = combined.filter(col("broker_ms") >= latest_ms - within_ms).groupBy(
            *dedup_keys
        )
        state.replace(unexpired.agg(F.max("broker_ms").alias("broker_ms")), load_id)

    return foreach_batch(hashed, checkpoint, publish_batch, update_state)

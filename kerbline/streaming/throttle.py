"""Throttle alerts to at most one notification per driver and quiet period.

Each decision depends on the previous one, so a driver's alerts must be processed sequentially. That
step is kept small. Only an alert with a later event time than all of the driver's previous alerts
can be sent, which leaves at most one candidate per millisecond. Only the timestamps are packed, as
offsets, into one row per driver and period, and a single binary search per row finds the alert to
send, if any. The remaining alert columns are joined back afterwards.
"""

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    isnotnull,
    lit,
    pmod,
    sort_array,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamWriter

from kerbline import schemas
from kerbline.functions.clock import MINUTE_MS
from kerbline.functions.numeric import floor_div
from kerbline.models.scoring import is_alert
from kerbline.operators.running import (
    MeasureGroup,
    before,
    count,
    highest,
    with_running_aggregates,
)
from kerbline.operators.union import union_all
from kerbline.session import cached
from kerbline.sources.tables import AppendTable
from kerbline.streaming.batches import RunningState, foreach_batch

_ALERT_TIMES_SCHEMA = schemas.struct(
    driver_id=schemas.STRING, event_time=schemas.LONG, previous_ms=schemas.LONG
)
_SENT_ALERTS_SCHEMA = schemas.struct(schemas.ALERT_NOTIFICATION, turn=schemas.LONG)


def throttle_alerts(
    results: DataFrame,
    notifications: AppendTable,
    checkpoint: str,
    quiet_ms: int = MINUTE_MS,
) -> DataStreamWriter:
    """Append the alerts to send as `schemas.ALERT_NOTIFICATION` rows, given results in id order.

    A driver's first alert is always sent. Later ones are sent if they occur at least `quiet_ms`
    after the last sent alert. `held_back` counts the alerts suppressed in between.
    """
    if not 0 < quiet_ms < 1 << 31:
        raise ValueError(f"quiet_ms must be a positive 32-bit number, got {quiet_ms}")
    alerts = results.select("id", "driver_id", "event_time", "anomaly_score").where(
        isnotnull("driver_id") & isnotnull("event_time") & is_alert()
    )
    seen_measures = MeasureGroup(
        "driver_id", turn=count(), peak_ms=before(highest("event_time"))
    )
    sent_measures = MeasureGroup(
        "driver_id", turn=highest("turn"), event_time=highest("event_time")
    )
    seen_state = RunningState(alerts, f"{checkpoint}/seen", ["id"], seen_measures)
    empty_sent_df = results.sparkSession.createDataFrame([], _SENT_ALERTS_SCHEMA)
    sent_state = RunningState(
        empty_sent_df, f"{checkpoint}/sent", ["id"], sent_measures
    )

    def send_notifications(batch: DataFrame, load_id: str) -> None:
        numbered = with_running_aggregates(
            batch, ["id"], seen_measures, opening=seen_state.before(load_id)
        )
        candidates = numbered.where("peak_ms IS NULL OR event_time > peak_ms")
        # Replay each driver's last sent alert first, with a null id, to restore the quiet period.
        with (
            cached(union_all([candidates, sent_state.before(load_id)])) as candidates,
            cached(
                _select_alerts_to_send(candidates, quiet_ms).where(isnotnull("id"))
            ) as sent,
        ):
            notifications.append(sent, load_id)
            sent_state.advance(sent, load_id)

    return foreach_batch(alerts, checkpoint, send_notifications, seen_state.advance)


def _select_alerts_to_send(candidates: DataFrame, quiet_ms: int) -> DataFrame:
    """Return the candidates to send. Event times must be unique per driver."""
    offsets = sort_array(collect_list(pmod("event_time", lit(quiet_ms)).cast("int")))
    send_times = (
        candidates.groupBy(
            "driver_id", floor_div("event_time", quiet_ms).alias("period")
        )
        .agg(offsets.alias("offsets"))
        .repartition("driver_id")
        .sortWithinPartitions("driver_id", "period")
        .mapInArrow(partial(_scan_for_due_alerts, quiet_ms), _ALERT_TIMES_SCHEMA)
    )
    alert_numbers = candidates.select("driver_id", "event_time", "turn")
    previous_alerts = alert_numbers.toDF("driver_id", "previous_ms", "previous_turn")
    return (
        send_times.join(candidates, ["driver_id", "event_time"])
        .join(previous_alerts, ["driver_id", "previous_ms"], "left")
        .withColumn("held_back", col("turn") - zeroifnull("previous_turn") - 1)
        .select(*_SENT_ALERTS_SCHEMA.names)
    )


def _scan_for_due_alerts(
    quiet_ms: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each row's first due alert time, if any. Rows must be sorted by driver and period."""
    current_driver, previous_ms = None, None
    for batch in batches:
        offsets = batch["offsets"].values.to_numpy()
        bounds = batch["offsets"].offsets.to_pylist()
        keys = zip(batch["driver_id"].to_pylist(), batch["period"].to_pylist())
        sent = []
        for (driver, period), start, end in zip(keys, bounds, bounds[1:]):
            if driver != current_driver:
                current_driver, previous_ms = driver, None
            min_offset = (
                0
                if previous_ms is None
                else max(previous_ms + quiet_ms - period * quiet_ms, 0)
            )
            if (due_index := bisect_left(offsets, min_offset, start, end)) < end:
                event_ms = period * quiet_ms + int(offsets[due_index])
                sent.append(
                    {
                        "driver_id": driver,
                        "event_time": event_ms,
                        "previous_ms": previous_ms,
                    }
                )
                previous_ms = event_ms
        yield pa.RecordBatch.from_pylist(sent, to_arrow_schema(_ALERT_TIMES_SCHEMA))

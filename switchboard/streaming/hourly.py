"""The hourly call-metrics summary kept current from the ticket stream.

The stream is joined to the static client table, filtered and flagged
exactly as the batch loads, and aggregated in one-hour tumbling windows of start_time aligned to the hour. The aggregate
runs in update mode, so every trigger emits only the groups that changed;
the result does not depend on how the stream is cut into batches.

State is kept per active group. With ``lateness`` set, a watermark on
start_time lets Spark drop the state of hours older than that horizon (and
ignore tickets arriving later than it); without it every ticket counts,
however late.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from switchboard.functions.calls import event_time, from_event_time
from switchboard.operators.base import base_master, kept_calls
from switchboard.operators.summary import DIMENSION_KEYS, finish_summary, summary_inputs, summary_measures
from switchboard.schemas import FINE_BUCKETS, GRAIN_KEYS, SUMMARY_SCHEMA
from switchboard.streaming.sinks import ChangelogTable, SummaryUpsert

EVENT_TIME = "event_time"
DEFAULT_TRIGGER = "5 minutes"
LATE_HORIZON = dt.timedelta(hours=2)


def _windowed_summary(rows: DataFrame, lateness: str | None, extra_keys: list[str] | None = None) -> DataFrame:
    timed = rows.where(F.col("start_time").isNotNull()).withColumn(EVENT_TIME, event_time("start_time"))
    if lateness:
        timed = timed.withWatermark(EVENT_TIME, lateness)
    keys = [F.window(EVENT_TIME, "1 hour").alias("w"), *DIMENSION_KEYS, *(extra_keys or [])]
    grouped = timed.groupBy(*keys).agg(*summary_measures(FINE_BUCKETS))
    start = from_event_time("w.start")
    with_hour = grouped.withColumn("call_date", F.to_date(start)).withColumn("call_hour", F.hour(start))
    return with_hour


def hourly_summary_stream(tickets: DataFrame, clients: DataFrame, lateness: str | None = None) -> DataFrame:
    """Streaming hourly summary with the stored table's columns, in update mode."""
    rows = summary_inputs(kept_calls(base_master(tickets, clients)))
    return finish_summary(_windowed_summary(rows, lateness))


def is_late(horizon: dt.timedelta = LATE_HORIZON) -> F.Column:
    """Arrived more than ``horizon`` after the call started."""
    return F.col("create_date") > F.col("start_time") + F.make_dt_interval(secs=F.lit(horizon.total_seconds()))


def on_time_summary_stream(
    tickets: DataFrame, clients: DataFrame, horizon: dt.timedelta = LATE_HORIZON, lateness: str | None = None
) -> DataFrame:
    """Hourly summary that leaves out tickets arriving after the horizon.

    Late tickets are grouped apart (one group per hour, all keys NULL) so the
    same aggregate also counts what was dropped; ``late`` tells them apart.
    """
    base = kept_calls(base_master(tickets, clients)).withColumn("late", F.coalesce(is_late(horizon), F.lit(False)))
    rows = summary_inputs(base, extra=("late",))
    blanked = rows.select(
        *[F.when(~F.col("late"), F.col(k)).alias(k) for k in DIMENSION_KEYS],
        *[c for c in rows.columns if c not in DIMENSION_KEYS],
    )
    grouped = _windowed_summary(blanked, lateness, extra_keys=["late"])
    return finish_summary(grouped, extra=("late",))


def on_time_schema() -> T.StructType:
    """Columns of the on-time summary table: the stored summary plus ``late``."""
    return T.StructType([*SUMMARY_SCHEMA.fields, T.StructField("late", T.BooleanType(), True)])


def late_rows_dropped(on_time_table: DataFrame) -> int:
    """Late rows dropped, from the late groups of an on-time summary table."""
    return int(on_time_table.where(F.col("late")).agg(F.sum("total_calls")).first()[0] or 0)


def start_summary_upsert(
    summary_stream: DataFrame,
    target_path: str,
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
) -> StreamingQuery:
    """Publishes changed hourly groups into the stored summary every trigger.

    The checkpoint holds offsets and aggregation state, so a stopped query
    restarts where it left off; replaying a batch replaces the same groups.
    """
    writer = (
        summary_stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(SummaryUpsert(target_path, checkpoint.rstrip("/") + "_staging"))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def start_late_aware_sink(
    stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Writes the on-time summary and the late-group counts as a changelog table."""
    sink = ChangelogTable(table_path, [*GRAIN_KEYS, "late"])
    writer = stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=DEFAULT_TRIGGER)
    return writer.start()

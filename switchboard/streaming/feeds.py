"""Live dashboards and feed hygiene as Structured Streaming queries.

Every aggregate here runs in update mode and is published through a
``ChangelogTable`` (exactly-once per batch id); the current view is the
newest version of each key. Deduplicated tickets and parsed export lines
are plain appends. All state lives in the query's checkpoint, so a stopped
query resumes without double counting.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from switchboard.functions.calls import event_time, from_event_time, kept_call, ntz_micros, ratio
from switchboard.operators.activity import merge_sessions, sessions_from_calls, with_agent
from switchboard.operators.base import flag_calls, kept_flagged
from switchboard.operators.call_log import ANSWERED_STATE, truncated_mean
from switchboard.schemas import TICKETS_SCHEMA
from switchboard.sources import dialer_export
from switchboard.sources.summary_store import path_exists
from switchboard.streaming.sinks import ChangelogTable

EVENT_TIME = "event_time"


def _event_time(df: DataFrame, column: str, lateness: str | None) -> DataFrame:
    timed = df.where(F.col(column).isNotNull()).withColumn(EVENT_TIME, event_time(column))
    return timed.withWatermark(EVENT_TIME, lateness) if lateness else timed


def run_changelog(
    stream: DataFrame,
    path: str,
    keys: list[str],
    checkpoint: str,
    available_now: bool = True,
    trigger: str = "5 minutes",
) -> StreamingQuery:
    writer = stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(ChangelogTable(path, keys))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


# Call-log totals per date.

DAILY_KEYS = ["fecha_llamada"]


def daily_report_stream(calls: DataFrame) -> DataFrame:
    """Running totals per calendar date; out-of-order entries count in their own date."""
    daily = calls.where(F.col("fecha").isNotNull()).groupBy(F.to_date("fecha").alias("fecha_llamada"))
    agg = daily.agg(
        F.count(F.lit(1)).alias("total_llamadas"),
        F.count_if(F.col("estado") == ANSWERED_STATE).alias("llamadas_contestadas"),
        F.sum("duracion_segundos").alias("dur_sum"),
        F.count("duracion_segundos").alias("dur_n"),
    )
    return agg.select(
        "fecha_llamada",
        "total_llamadas",
        "llamadas_contestadas",
        truncated_mean(F.col("dur_sum"), F.col("dur_n")).alias("duracion_promedio"),
    )


# Sliding one-hour volume per campaign.

SLIDING_KEYS = ["campaign_id", "window_start"]


def sliding_volume_stream(tickets: DataFrame, length: str = "60 minutes", slide: str = "5 minutes", lateness=None) -> DataFrame:
    kept = _event_time(kept_flagged(tickets), "start_time", lateness)
    grouped = kept.groupBy("campaign_id", F.window(EVENT_TIME, length, slide).alias("w")).agg(
        F.count(F.lit(1)).alias("calls"), F.sum("unanswered").cast("long").alias("unanswered")
    )
    return grouped.select(
        "campaign_id", from_event_time("w.start").alias("window_start"), from_event_time("w.end").alias("window_end"), "calls", "unanswered"
    )


# Quarter-hour abandonment alerts.

ALERT_KEYS = ["campaign_id", "window_start"]


def abandon_window_stream(tickets: DataFrame, length: str = "15 minutes", lateness=None) -> DataFrame:
    kept = _event_time(kept_flagged(tickets), "start_time", lateness)
    grouped = kept.groupBy("campaign_id", F.window(EVENT_TIME, length).alias("w")).agg(
        F.count(F.lit(1)).alias("calls"), F.sum("unanswered").cast("long").alias("unanswered")
    )
    return grouped.select("campaign_id", from_event_time("w.start").alias("window_start"), "calls", "unanswered")


def abandon_alerts(windows: DataFrame, min_calls: int = 20, max_share: float = 0.30) -> DataFrame:
    """Windows with enough calls and too large an unanswered share."""
    share = ratio("unanswered", "calls")
    return windows.withColumn("unanswered_share", share).where(
        (F.col("calls") >= min_calls) & (F.col("unanswered_share") > max_share)
    )


# Agent daily board.

BOARD_KEYS = ["agent_id", "call_date"]


def agent_daily_board_stream(tickets: DataFrame) -> DataFrame:
    kept = with_agent(kept_flagged(tickets)).where(F.col("start_time").isNotNull())
    return kept.groupBy("agent_id", F.to_date("start_time").alias("call_date")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum("answered").cast("long").alias("answered"),
        F.sum(F.when(F.col("answered") == 1, F.col("talk_time"))).cast("long").alias("talk_seconds"),
    )


# Callers waiting in each campaign's queue.

QUEUE_KEYS = ["campaign_id", "minute"]
MINUTE = 60_000_000


def queue_length_stream(tickets: DataFrame, lateness: str | None = None) -> DataFrame:
    """Inbound callers waiting at each whole minute, per campaign.

    A caller waits from ``queue_date`` until an agent took the call
    (``queue_answer``) or, if none did, until ``end_time``. Each wait counts at
    every whole minute within it. State keeps the ids of the callers at a minute,
    so a ticket delivered again counts once, whenever it comes, and a late ticket
    corrects minutes already reported. ``lateness`` bounds how long minutes are
    kept open.
    """
    left = F.coalesce(ntz_micros("queue_answer"), ntz_micros("end_time"))
    waits = tickets.where(kept_call() & (F.col("direction") == "IN")).select(
        "ticket_id", "campaign_id", ntz_micros("queue_date").alias("arrived"), left.alias("left")
    )
    up = lambda micros: F.expr(f"({micros} + {MINUTE - 1}) div {MINUTE}")
    waits = waits.withColumns({"first": up("arrived"), "after": up("left")})
    # A wait between two whole minutes, or one that ends before it starts, is seen at none.
    minutes = F.explode(F.sequence("first", F.col("after") - 1)).alias("minute")
    waiting = waits.where("first < after").select("ticket_id", "campaign_id", minutes)
    timed = waiting.select("ticket_id", "campaign_id", F.timestamp_seconds(F.col("minute") * 60).alias(EVENT_TIME))
    timed = timed.withWatermark(EVENT_TIME, lateness) if lateness else timed
    callers = F.size(F.collect_set("ticket_id")).cast("long").alias("waiting")
    return timed.groupBy("campaign_id", EVENT_TIME).agg(callers).select(
        "campaign_id", from_event_time(EVENT_TIME).alias("minute"), "waiting"
    )


# Callers who gave up and were not spoken to since.

CALLBACK_KEYS = ["source_number"]
CALLBACK_COLUMNS = "source_number string, waiting_since timestamp_ntz, last_try timestamp_ntz, lost_calls bigint, campaign_id bigint"


def _callback_state(key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep a number's latest answered call and its lost calls after that; lost calls before it are forgotten."""
    reached, starts, ids, campaigns = state.get if state.exists else (None, [], [], [])
    lost = dict(zip(ids, zip(starts, campaigns)))
    for batch in batches:
        answered = batch["start"][batch["answered"] == 1].tolist()
        reached = max([*answered, *([] if reached is None else [reached])], default=None)
        missed = batch[batch["answered"] == 0]
        if reached is not None:
            missed = missed[missed["start"] > reached]
        lost.update(zip(missed["ticket_id"].tolist(), zip(missed["start"].tolist(), missed["campaign_id"].tolist())))
    if reached is not None:
        lost = {i: call for i, call in lost.items() if call[0] > reached}
    state.update((reached, [c[0] for c in lost.values()], list(lost), [c[1] for c in lost.values()]))
    last = max(((start, i, campaign) for i, (start, campaign) in lost.items()), default=(None, None, None))
    first = min((start for start, _ in lost.values()), default=None)
    row = {"source_number": [key[0]], "first": [first], "last": [last[0]], "lost_calls": [len(lost)], "campaign_id": [last[2]]}
    yield pd.DataFrame(row).astype({"first": "Int64", "last": "Int64", "campaign_id": "Int64"})


def callback_stream(tickets: DataFrame) -> DataFrame:
    """Each number's unanswered inbound calls since an agent last spoke to it; ``lost_calls`` is 0 once it was reached.

    An answered call in any direction takes all earlier lost calls off, also when its
    ticket arrives after theirs. State holds, per number, the time of the latest
    answered call and the lost calls after it, by ticket id, so repeated deliveries
    count once.
    """
    calls = flag_calls(tickets.where(kept_call())).where("source_number IS NOT NULL AND start_time IS NOT NULL")
    telling = calls.where((F.col("answered") == 1) | (F.col("direction") == "IN"))
    timed = telling.select("source_number", "ticket_id", "campaign_id", ntz_micros("start_time").alias("start"), "answered")
    lists = timed.groupBy("source_number").applyInPandasWithState(
        _callback_state,
        "source_number string, first bigint, last bigint, lost_calls bigint, campaign_id bigint",
        "reached bigint, starts array<bigint>, ids array<bigint>, campaigns array<bigint>",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    lists = lists.withColumns({name: F.timestamp_micros(name) for name in ("first", "last")})
    waiting_since, last_try = from_event_time("first").alias("waiting_since"), from_event_time("last").alias("last_try")
    return lists.select("source_number", waiting_since, last_try, "lost_calls", "campaign_id")


def callback_list(numbers: DataFrame) -> DataFrame:
    """The numbers still to be called back, out of the stream's current table."""
    return numbers.where("lost_calls > 0")


# Caller contact sessions.

SESSION_COLUMNS = "source_number string, session_start timestamp_ntz, last_call_start timestamp_ntz, calls bigint, answered bigint"


class SessionRefresh:
    """foreachBatch writer: merges a batch's calls into the sessions of the numbers they touch.

    The touched numbers' complete session lists are written under the batch id,
    so a replayed batch rewrites the same folder. Earlier calls are not read
    again: more calls only join sessions. The current view takes, per number,
    the sessions of the newest batch that touched it.
    """

    def __init__(self, sessions_path: str):
        self.sessions_path = sessions_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = sessions_from_calls(batch)
        stored = current_sessions(spark, self.sessions_path, before=batch_id)
        known = stored.join(batch.select("source_number").distinct(), "source_number", "left_semi")
        sessions = merge_sessions(fresh.unionByName(known)).withColumn("batch_id", F.lit(batch_id).cast("long"))
        (
            sessions.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.sessions_path)
        )


def caller_calls_stream(tickets: DataFrame) -> DataFrame:
    """Distinct timed calls with a number, every status, each ticket id once."""
    calls = flag_calls(tickets).where(F.col("source_number").isNotNull() & F.col("start_time").isNotNull())
    return calls.dropDuplicates(["ticket_id"]).select("ticket_id", "source_number", "start_time", "answered")


def start_caller_sessions(
    tickets: DataFrame, sessions_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    writer = caller_calls_stream(tickets).writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(SessionRefresh(sessions_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()


def current_sessions(spark: SparkSession, sessions_path: str, before: int | None = None) -> DataFrame:
    """The sessions of every number, as of the newest batch or of the last one before batch ``before``."""
    if not path_exists(spark, sessions_path):
        return spark.createDataFrame([], SESSION_COLUMNS)
    log = spark.read.schema(f"{SESSION_COLUMNS}, batch_id bigint").parquet(sessions_path)
    if before is not None:
        log = log.where(F.col("batch_id") < before)
    newest = log.groupBy("source_number").agg(F.max("batch_id").alias("batch_id"))
    return log.join(newest, ["source_number", "batch_id"]).drop("batch_id")


# Ticket deduplication.


def dedup_tickets_stream(tickets: DataFrame, horizon: str | None = None) -> DataFrame:
    """Each ticket id once, whenever a copy comes back.

    Without ``horizon`` every id seen is kept in state; with it, ids are
    remembered for that long after their arrival time (create_date).
    """
    if horizon:
        timed = tickets.withColumn(EVENT_TIME, event_time("create_date")).withWatermark(EVENT_TIME, horizon)
        return timed.dropDuplicatesWithinWatermark(["ticket_id"]).select(*TICKETS_SCHEMA.fieldNames())
    return tickets.dropDuplicates(["ticket_id"])


def start_dedup(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Appends first deliveries to a Parquet table (the file sink is exactly-once)."""
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.option("path", path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()


# Export files as they land.


class ExportBatchWriter:
    """foreachBatch writer for parsed export lines: tickets and quarantine, per batch id."""

    def __init__(self, tickets_path: str, quarantine_path: str):
        self.tickets_path = tickets_path
        self.quarantine_path = quarantine_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        parsed = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        parsed.persist()
        for rows, path in (
            (parsed.where(F.col("valid")).select(*dialer_export.EXPORT_COLUMNS, "batch_id"), self.tickets_path),
            (parsed.where(~F.col("valid")).select(*dialer_export.QUARANTINE_COLUMNS, "batch_id"), self.quarantine_path),
        ):
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)
        parsed.unpersist()


def export_lines_stream(lines: DataFrame) -> DataFrame:
    """Parsed data lines, each distinct line once across deliveries and restarts."""
    cleaned = lines.withColumn("text", dialer_export.clean_line())
    once = cleaned.dropDuplicates(["file_name", "line_number", "text"]).drop("text")
    return dialer_export.parse_export_lines(once)


def start_export_ingest(
    lines: DataFrame, tickets_path: str, quarantine_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    writer = export_lines_stream(lines).writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(ExportBatchWriter(tickets_path, quarantine_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()


def read_ingested(spark: SparkSession, tickets_path: str) -> DataFrame:
    schema = T.StructType(
        [*TICKETS_SCHEMA.fields, T.StructField("file_name", T.StringType()), T.StructField("line_number", T.LongType())]
    )
    if not path_exists(spark, tickets_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(tickets_path).select(*dialer_export.EXPORT_COLUMNS)

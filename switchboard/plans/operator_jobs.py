"""Single operators of the loads, runnable on their own over a folder of tables.

Each shows one step of the full and incremental loads (scan, flag, filter,
label, measure, stage) over the whole tables, which is how the steps are
inspected and tested in isolation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.functions.calls import (
    answered_flag,
    cut_label,
    kept_call,
    range_label,
    seconds_between,
)
from switchboard.operators.base import enrich_clients
from switchboard.operators.call_log import DEFAULT_DAYS
from switchboard.operators.summary import summarize_tickets
from switchboard.plans.loads import DEFAULT_HOURS_BACK, ntz_literal
from switchboard.plans.report_jobs import DAILY_REPORT_AS_OF
from switchboard.schemas import COARSE_BUCKETS, FINE_BUCKETS, SUMMARY_SCHEMA, TICKET_COLUMNS
from switchboard.session import run_folder
from switchboard.sources.summary_store import stage_rows
from switchboard.sources.tables import read_call_log, read_clients, read_tickets

REFRESH_AS_OF = dt.datetime(2026, 12, 31, 18, 35, 0)


def scan_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_tickets(spark, tables_dir)


def scan_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_clients(spark, tables_dir)


def scan_call_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_call_log(spark, tables_dir)


def stage_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly summary written once to a staging folder and read back from it."""
    summary = summarize_tickets(read_tickets(spark, tables_dir), read_clients(spark, tables_dir))
    return stage_rows(summary, run_folder(spark, "stage"), SUMMARY_SCHEMA)


def ticket_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ticket's answered flag (agent and answer-time sentinels) and its complement."""
    answered = answered_flag()
    return read_tickets(spark, tables_dir).select(
        "ticket_id", "agent_id", "answer_time", answered.alias("answered"), (F.lit(1) - answered).alias("unanswered")
    )


def kept_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets left after dropping status exactly RECORDING and NULL status."""
    return read_tickets(spark, tables_dir).where(kept_call())


def enriched_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets left-joined to clients, one row per matching listing."""
    joined = enrich_clients(read_tickets(spark, tables_dir), read_clients(spark, tables_dir))
    return joined.select(*TICKET_COLUMNS, "client_name")


def lookback_tickets(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = REFRESH_AS_OF, hours: int = DEFAULT_HOURS_BACK
) -> DataFrame:
    """Tickets starting at or after ``as_of`` minus ``hours`` (no upper bound, no alignment)."""
    threshold = as_of - dt.timedelta(hours=hours)
    return read_tickets(spark, tables_dir).where(F.col("start_time") >= ntz_literal(threshold))


def lookback_call_log(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = DAILY_REPORT_AS_OF, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Call-log rows at or after ``as_of`` minus ``days``, time of day kept."""
    threshold = as_of - dt.timedelta(days=days)
    return read_call_log(spark, tables_dir).where(F.col("fecha") >= ntz_literal(threshold))


def ticket_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticket, the labels and measures the summary groups and sums.

    Grouping labels (cut to 255 characters, NULL as 'N/A'), call date and
    hour, handle seconds (second boundaries crossed) and its decimal form,
    and the fine and coarse abandonment range of talk_time.
    """
    handle = seconds_between("start_time", "end_time")
    return read_tickets(spark, tables_dir).select(
        "ticket_id",
        cut_label("agent_name").alias("agent_label"),
        cut_label("campaign_name").alias("campaign_label"),
        F.to_date("start_time").alias("call_date"),
        F.hour("start_time").alias("call_hour"),
        handle.alias("handle_sec"),
        handle.cast("decimal(10,2)").alias("handle_decimal"),
        range_label("talk_time", FINE_BUCKETS).alias("fine_range"),
        range_label("talk_time", COARSE_BUCKETS).alias("coarse_range"),
    )


def _range_sql(buckets) -> str:
    parts = []
    for name, lo, hi in buckets:
        cond = f"talk_time <= {hi}" if lo is None else (f"talk_time >= {lo}" if hi is None else f"talk_time BETWEEN {lo} AND {hi}")
        parts.append(f"WHEN {cond} THEN '{name}'")
    return "CASE " + " ".join(parts) + " END"


# Reference statements (DuckDB) of the operators above, over the raw tables.
TICKET_FLAGS_SQL = (
    "SELECT ticket_id, agent_id, answer_time, "
    "(CASE WHEN agent_id <> '\\N' AND answer_time <> '0000-00-00 00:00:00' THEN 1 ELSE 0 END)::INTEGER AS answered, "
    "(1 - CASE WHEN agent_id <> '\\N' AND answer_time <> '0000-00-00 00:00:00' THEN 1 ELSE 0 END)::INTEGER AS unanswered "
    "FROM call_tickets"
)
KEPT_TICKETS_SQL = "SELECT * FROM call_tickets WHERE status <> 'RECORDING'"
ENRICHED_TICKETS_SQL = "SELECT t.*, c.name AS client_name FROM call_tickets t LEFT JOIN client_accounts c ON t.client_id = c.client_id"
LOOKBACK_TICKETS_SQL = "SELECT * FROM call_tickets WHERE start_time >= TIMESTAMP '2026-12-31 16:35:00'"
LOOKBACK_CALL_LOG_SQL = "SELECT * FROM llamadas WHERE fecha >= TIMESTAMP '2026-12-01 12:00:00'"
TICKET_MEASURES_SQL = (
    "SELECT ticket_id, coalesce(substr(agent_name, 1, 255), 'N/A') AS agent_label, "
    "coalesce(substr(campaign_name, 1, 255), 'N/A') AS campaign_label, CAST(start_time AS DATE) AS call_date, "
    "hour(start_time)::INTEGER AS call_hour, date_diff('second', start_time, end_time) AS handle_sec, "
    "CAST(date_diff('second', start_time, end_time) AS DECIMAL(10,2)) AS handle_decimal, "
    f"{_range_sql(FINE_BUCKETS)} AS fine_range, {_range_sql(COARSE_BUCKETS)} AS coarse_range FROM call_tickets"
)

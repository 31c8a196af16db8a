"""The reporting database's loads by table name: a full load, then refreshes on a schedule.

Each run sees the tickets that arrived by its run time. Without one it takes the
current local time, once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.functions.calls import local_now
from switchboard.operators.base import base_master, kept_calls
from switchboard.operators.summary import hourly_summary
from switchboard.plans.loads import DEFAULT_HOURS_BACK, LoadAudit, duplicate_client_id_count, floor_hour, ntz_literal
from switchboard.sources.named_tables import (
    arrived_by,
    create_summary_table,
    named_clients,
    named_summary,
    named_tickets,
    replace_dates,
)
from switchboard.sources.summary_store import date_literal, distinct_dates


def _summarised(tickets: DataFrame, clients: DataFrame) -> DataFrame:
    return hourly_summary(kept_calls(base_master(tickets, clients)))


def full_load(
    spark: SparkSession, tickets: str, clients: str, summary: str, as_of: dt.datetime | None = None, time_zone: str = "UTC"
) -> LoadAudit:
    """Rebuilds the named summary table from every ticket that arrived by ``as_of``; creates the table if needed."""
    as_of = as_of or local_now(time_zone)
    create_summary_table(spark, summary)
    accounts = named_clients(spark, clients)
    fresh = _summarised(arrived_by(named_tickets(spark, tickets), as_of), accounts)
    stored = distinct_dates(named_summary(spark, summary))
    audit = LoadAudit(job="full_load", target=summary, threshold=as_of)
    audit.emptied_dates = replace_dates(spark, summary, fresh, stored)
    audit.rows_written = audit.rows_inserted = audit.summary_rows = named_summary(spark, summary).count()
    audit.duplicate_client_ids = duplicate_client_id_count(accounts)
    return audit


def refresh(
    spark: SparkSession,
    tickets: str,
    clients: str,
    summary: str,
    as_of: dt.datetime | None = None,
    hours_back: int = DEFAULT_HOURS_BACK,
    time_zone: str = "UTC",
) -> LoadAudit:
    """Replaces the summary's rows from ``as_of - hours_back`` on, floored to the hour.

    Earlier hours and rows without a date stay. If no ticket of those hours has
    arrived, the table is left as it is. Running it again gives the same table.
    """
    as_of = as_of or local_now(time_zone)
    threshold = floor_hour(as_of - dt.timedelta(hours=hours_back))
    audit = LoadAudit(job="refresh", target=summary, threshold=threshold)
    window = arrived_by(named_tickets(spark, tickets), as_of).where(F.col("start_time") >= ntz_literal(threshold))
    if window.isEmpty():
        audit.skipped = True
        return audit
    first_day = date_literal(threshold.date())
    affected = named_summary(spark, summary).where(F.col("call_date") >= first_day)
    before = (F.col("call_date") == first_day) & (F.col("call_hour") < threshold.hour)
    dates = distinct_dates(affected)
    audit.rows_deleted = affected.where(~before).count()
    rows = affected.where(before).unionByName(_summarised(window, named_clients(spark, clients)))
    audit.emptied_dates = replace_dates(spark, summary, rows, dates)
    written = named_summary(spark, summary).where((F.col("call_date") >= first_day) & ~before)
    audit.summary_rows = audit.rows_inserted = audit.rows_written = written.count()
    return audit


def reporting_day(
    spark: SparkSession, tickets: str, clients: str, summary: str, full_at: dt.datetime, refresh_at: list[dt.datetime]
) -> list[LoadAudit]:
    """A full load, then a refresh at each of the times, as a scheduler would start them."""
    audits = [full_load(spark, tickets, clients, summary, full_at)]
    return audits + [refresh(spark, tickets, clients, summary, moment) for moment in refresh_at]

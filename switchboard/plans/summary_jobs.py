"""Runnable summary jobs over a folder of tables.

Each function takes a session and the folder holding ``call_tickets``,
``client_accounts`` and the other tables, runs one job, and returns its
result as a DataFrame. Jobs that maintain the stored summary write it to a
fresh folder under the cluster's shared folder and return it read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from switchboard.operators.base import base_master
from switchboard.operators.summary import coarse_from_fine, legacy_summary, summarize_tickets
from switchboard.plans import loads
from switchboard.sources.summary_store import read_summary
from switchboard.sources.tables import read_clients, read_tickets

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField(name, T.LongType(), False)
        for name in ("rows_read", "rows_kept", "summary_rows", "rows_written", "duplicate_client_ids", "extra_join_rows")
    ]
)


def run_full_load(spark: SparkSession, tables_dir: str, target_path: str | None = None) -> tuple[DataFrame, loads.LoadAudit]:
    target = target_path or loads.summary_target(spark, "full_load")
    audit = loads.full_load(spark, read_tickets(spark, tables_dir), read_clients(spark, tables_dir), target)
    return read_summary(spark, target), audit


def full_load_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuilds the stored summary from every ticket and returns the stored table."""
    table, _ = run_full_load(spark, tables_dir)
    return table


def full_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts a full load reports, as one row."""
    _, audit = run_full_load(spark, tables_dir)
    row = (
        audit.rows_read,
        audit.rows_kept,
        audit.rows_written,
        audit.rows_written,
        audit.duplicate_client_ids,
        audit.extra_join_rows,
    )
    return spark.createDataFrame([row], AUDIT_SCHEMA)


def base_master_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ticket with client name and answered flags, before any filter."""
    return base_master(read_tickets(spark, tables_dir), read_clients(spark, tables_dir))


def hourly_summary_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fourteen-range hourly summary, computed without storing it."""
    return summarize_tickets(read_tickets(spark, tables_dir), read_clients(spark, tables_dir))


def coarse_buckets_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary with the eight coarse ranges derived from the fourteen fine ones."""
    return coarse_from_fine(hourly_summary_rows(spark, tables_dir))


FIRST_PLANNED_REFRESH = dt.datetime(2026, 12, 31, 22, 0, 0)
LAST_PLANNED_REFRESH = dt.datetime(2027, 1, 1, 3, 55, 0)


def skip_empty_window(
    spark: SparkSession,
    tables_dir: str,
    first_refresh: dt.datetime = FIRST_PLANNED_REFRESH,
    last_refresh: dt.datetime = LAST_PLANNED_REFRESH,
) -> DataFrame:
    """For each planned five-minute refresh, whether its two-hour window holds tickets."""
    return loads.skip_empty_window(read_tickets(spark, tables_dir), first_refresh, last_refresh)


def legacy_summary_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary as the legacy refresh computes it: eight coarse ranges, no sums or counts."""
    return legacy_summary(read_tickets(spark, tables_dir), read_clients(spark, tables_dir))

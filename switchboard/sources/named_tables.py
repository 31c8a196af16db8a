"""Tickets, clients and the hourly summary as named tables of the session's catalog.

The summary table is partitioned by call_date like the stored folder of
``summary_store``. A refresh replaces the dates it touches in one insert and
drops those left without calls, so other dates are never rewritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.schemas import CLIENTS_SCHEMA, SUMMARY_SCHEMA, TICKETS_SCHEMA
from switchboard.session import remove_run_folder, run_folder
from switchboard.sources.summary_store import PARTITION_COLUMN, distinct_dates, stage_rows


def quoted(name: str) -> str:
    """A table name of one to three parts, safe within a statement."""
    return ".".join(f"`{part}`" for part in name.replace("`", "").split("."))


def named_tickets(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(quoted(name)).select(*TICKETS_SCHEMA.fieldNames())


def named_clients(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(quoted(name)).select(*CLIENTS_SCHEMA.fieldNames())


def named_summary(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(quoted(name)).select(*SUMMARY_SCHEMA.fieldNames())


def create_summary_table(spark: SparkSession, name: str) -> None:
    """An empty summary table, unless the catalog already has one by that name."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in SUMMARY_SCHEMA.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quoted(name)} ({columns}) USING parquet PARTITIONED BY ({PARTITION_COLUMN})")


def replace_dates(spark: SparkSession, name: str, rows: DataFrame, affected: list[dt.date | None]) -> list[dt.date | None]:
    """Puts ``rows`` in place of everything stored for their dates and the ``affected`` ones; returns the emptied dates.

    ``rows`` may be derived from the table: they are staged before it changes.
    """
    folder = run_folder(spark, "named-summary")
    try:
        staged = stage_rows(rows, folder, SUMMARY_SCHEMA)
        filled = set(distinct_dates(staged))
        if filled:
            # Inserting by partition is a session setting; a session of its own leaves the caller's as it is.
            writer = spark.newSession()
            writer.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
            table = writer.table(quoted(name))
            stored = writer.read.schema(SUMMARY_SCHEMA).parquet(folder)
            stored.select(*table.columns).write.mode("overwrite").insertInto(quoted(name))
    finally:
        remove_run_folder(spark, folder)
    emptied = [d for d in affected if d not in filled]
    for day in emptied:
        value = "NULL" if day is None else f"DATE '{day.isoformat()}'"
        spark.sql(f"ALTER TABLE {quoted(name)} DROP IF EXISTS PARTITION ({PARTITION_COLUMN} = {value})")
    spark.catalog.refreshTable(quoted(name))
    return emptied


def arrived_by(tickets: DataFrame, moment: dt.datetime) -> DataFrame:
    """Tickets that had reached the reporting database by then."""
    return tickets.where(F.col("create_date") <= F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz"))

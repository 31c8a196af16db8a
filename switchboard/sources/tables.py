"""Readers for the call-center tables, always with an explicit schema.

A table is named by the folder holding it and its name; the default layout is
``<folder>/<name>.parquet``. Filters and projections applied later are pushed
into the Parquet scan by Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from switchboard.schemas import AGENT_SESSIONS_SCHEMA, CALL_LOG_SCHEMA, CLIENTS_SCHEMA, EXPORT_LINES_SCHEMA, TICKETS_SCHEMA

TICKETS = "call_tickets"
CLIENTS = "client_accounts"
CALL_LOG = "llamadas"
EXPORT_LINES = "dialer_export_lines"
AGENT_SESSIONS = "agent_sessions"

SCHEMAS = {
    TICKETS: TICKETS_SCHEMA,
    CLIENTS: CLIENTS_SCHEMA,
    CALL_LOG: CALL_LOG_SCHEMA,
    EXPORT_LINES: EXPORT_LINES_SCHEMA,
    AGENT_SESSIONS: AGENT_SESSIONS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(folder, name)).select(*schema.fieldNames())


def read_tickets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TICKETS)


def read_clients(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CLIENTS)


def read_call_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CALL_LOG)


def read_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, EXPORT_LINES)


def read_agent_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Agents' login sessions; a session delivered twice counts once."""
    return read_table(spark, folder, AGENT_SESSIONS).distinct()


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The table's Parquet files read as a file stream, where they lie.

    A table stored as a folder of part files is read from that folder. Otherwise
    only the file of that name in ``folder`` is picked up, so other tables there are
    ignored. Part files that land in a table's folder later are new input.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(path) and files.getFileStatus(path).isDirectory():
        return stream_folder(spark, table_path(folder, name), name, max_files_per_trigger)
    reader = spark.readStream.schema(SCHEMAS[name]).option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stream_folder(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Every Parquet file landing in ``folder`` read as a stream with the schema of table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)

"""Runnable dialer-export jobs over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from switchboard.schemas import TICKETS_SCHEMA
from switchboard.session import run_folder
from switchboard.sources import dialer_export
from switchboard.sources.tables import read_export_lines, read_tickets


def run_ingest(spark: SparkSession, tables_dir: str) -> dialer_export.IngestReport:
    return dialer_export.ingest_dialer_export(spark, read_export_lines(spark, tables_dir), run_folder(spark, "ingest"))


def ingest_dialer_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parses the export lines, writes tickets and quarantine, returns the tickets table."""
    report = run_ingest(spark, tables_dir)
    return spark.read.parquet(report.tickets_path).select(*dialer_export.EXPORT_COLUMNS)


def merge_dialer_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validates the export, upserts it into the tickets and returns the merged table."""
    report = run_ingest(spark, tables_dir)
    export_rows = spark.read.parquet(report.tickets_path)
    merged = dialer_export.merge_export(read_tickets(spark, tables_dir), export_rows)
    path = os.path.join(run_folder(spark, "merged_tickets"), "call_tickets")
    merged.write.mode("overwrite").parquet(path)
    return spark.read.schema(TICKETS_SCHEMA).parquet(path)


def export_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dialer_export.file_inventory(read_export_lines(spark, tables_dir))


def export_revision_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = dialer_export.parse_export_lines(read_export_lines(spark, tables_dir))
    return dialer_export.revision_changes(read_tickets(spark, tables_dir), parsed.where("valid"))

"""The stored hourly summary: a Parquet table partitioned by call_date.

Writes never read and overwrite one path in the same plan. Partial refreshes
first stage the rows of every affected date in a separate folder, then
publish those dates with a dynamic partition overwrite, so dates outside the
refresh are never touched. A date the refresh empties is replaced by an
empty write of that partition.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from switchboard.schemas import SUMMARY_SCHEMA

PARTITION_COLUMN = "call_date"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def read_summary(spark: SparkSession, path: str, schema: T.StructType = SUMMARY_SCHEMA) -> DataFrame:
    """The stored summary with an explicit schema; empty when nothing was written yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def write_summary(summary: DataFrame, path: str) -> None:
    """Replaces the whole table. An empty summary leaves an empty table.

    The rebalance hint lets adaptive execution split a date holding a large
    share of the rows over several files and merge small dates into one task.
    """
    (
        summary.hint("rebalance", PARTITION_COLUMN)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(PARTITION_COLUMN)
        .parquet(path)
    )


def stage_rows(rows: DataFrame, staging_path: str, schema: T.StructType) -> DataFrame:
    """Writes rows to a staging folder and returns them read back from it.

    This cuts the lineage to the target, so the target can be overwritten
    afterwards without reading itself.
    """
    write_summary(rows.select(*schema.fieldNames()), staging_path)
    return rows.sparkSession.read.schema(schema).parquet(staging_path).select(*schema.fieldNames())


def _partition_folder(path: str, day: dt.date | None) -> str:
    value = "__HIVE_DEFAULT_PARTITION__" if day is None else day.isoformat()
    return os.path.join(path, f"{PARTITION_COLUMN}={value}")


def overwrite_dates(rows: DataFrame, target_path: str) -> None:
    """Replaces the call_date partitions that ``rows`` hold, once all of them are written."""
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION_COLUMN)
        .parquet(target_path)
    )


def empty_dates(spark: SparkSession, target_path: str, dates: list[dt.date | None], schema: T.StructType) -> None:
    data_schema = T.StructType([f for f in schema.fields if f.name != PARTITION_COLUMN])
    empty = spark.createDataFrame([], data_schema)
    for day in dates:
        empty.write.mode("overwrite").parquet(_partition_folder(target_path, day))


def publish_dates(
    spark: SparkSession,
    staged: DataFrame,
    target_path: str,
    affected_dates: list[dt.date | None],
    schema: T.StructType,
    staged_dates: set | None = None,
) -> list[dt.date | None]:
    """Replaces the affected call_date partitions of the target with the staged rows.

    Dates that receive staged rows are overwritten dynamically in one write;
    affected dates left without rows are emptied. Returns the emptied dates.
    ``staged_dates`` may pass the staged rows' dates when the caller knows them.
    """
    # staged files already hold one date each, so publishing needs no shuffle
    overwrite_dates(staged, target_path)
    if staged_dates is None:
        staged_dates = set(distinct_dates(staged))
    emptied = [d for d in affected_dates if d not in staged_dates]
    empty_dates(spark, target_path, emptied, schema)
    return emptied


def stored_dates(spark: SparkSession, path: str, schema: T.StructType = SUMMARY_SCHEMA) -> list[dt.date | None]:
    """The call_date partitions a stored table holds; none when it was never written."""
    if not path_exists(spark, path):
        return []
    return distinct_dates(read_summary(spark, path, schema))


def distinct_dates(rows: DataFrame) -> list[dt.date | None]:
    """Distinct call_date values; bounded by the calendar, not by the data."""
    return [r[0] for r in rows.select(PARTITION_COLUMN).distinct().collect()]


def date_literal(day: dt.date) -> F.Column:
    return F.lit(day.isoformat()).cast("date")


def append_summary(rows: DataFrame, path: str, schema: T.StructType) -> None:
    """Adds rows to the stored table without touching existing ones (no key matching)."""
    (
        rows.select(*schema.fieldNames())
        .hint("rebalance", PARTITION_COLUMN)
        .write.mode("append")
        .partitionBy(PARTITION_COLUMN)
        .parquet(path)
    )

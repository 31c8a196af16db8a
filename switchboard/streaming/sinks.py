"""Exactly-once sinks for streaming aggregates in update mode.

Both sinks are driven by ``foreachBatch`` and are idempotent per batch id: a
micro-batch that Spark re-runs after a failure or restart rewrites exactly
what it wrote before, so the checkpoint plus the sink give exactly-once
results.

* ``SummaryUpsert`` replaces changed hourly groups in the stored summary
  (partitioned by call_date), matching the eight keys with NULL equal to
  NULL. Only the call_date partitions a batch touches are read and rewritten.
* ``ChangelogTable`` appends each batch's changed rows under its batch id;
  the current table is the latest version of every key.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from switchboard.operators.refresh import null_safe_keys_condition
from switchboard.schemas import GRAIN_KEYS, SUMMARY_SCHEMA
from switchboard.session import remove_run_folder
from switchboard.sources.summary_store import path_exists, publish_dates, read_summary, stage_rows

BATCH_COLUMN = "batch_id"


class SummaryUpsert:
    """foreachBatch writer: null-safe replace of changed summary groups."""

    def __init__(self, target_path: str, staging_root: str, schema=SUMMARY_SCHEMA):
        self.target_path = target_path
        self.staging_root = staging_root
        self.schema = schema

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed = batch.select(*self.schema.fieldNames()).persist()
        try:
            dates = [r[0] for r in changed.select("call_date").distinct().collect()]
            if not dates:
                return
            prior = read_summary(spark, self.target_path, self.schema)
            known = [d for d in dates if d is not None]
            in_dates = F.col("call_date").isin(known) if known else F.lit(False)
            if None in dates:
                in_dates = in_dates | F.col("call_date").isNull()
            touched = prior.where(in_dates)
            keys = changed.select(*[F.col(k).alias(f"r_{k}") for k in GRAIN_KEYS])
            survivors = touched.join(keys, null_safe_keys_condition(touched, keys), "left_anti")
            merged = survivors.unionByName(changed)
            folder = os.path.join(self.staging_root, f"merged-{batch_id}-{uuid.uuid4().hex}")
            staged = stage_rows(merged, folder, self.schema)
            publish_dates(spark, staged, self.target_path, dates, self.schema, set(dates))
            remove_run_folder(spark, folder)
        finally:
            changed.unpersist()


class ChangelogTable:
    """foreachBatch writer keeping every batch's changed rows under its batch id.

    Every ``snapshot_every`` batches the current view (the newest version of
    each key, this batch included) is also written as a snapshot. Readers take
    the newest snapshot plus only the batches after it, so reading stays
    proportional to the live keys and the recent batches, not to the stream's
    whole history. Earlier batch folders are left in place.
    """

    def __init__(self, path: str, keys: list[str], snapshot_every: int = 50):
        self.path = path
        self.keys = keys
        self.snapshot_every = snapshot_every

    @property
    def log_path(self) -> str:
        return os.path.join(self.path, "log")

    @property
    def snapshot_root(self) -> str:
        return os.path.join(self.path, "snapshots")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(self.log_path)
        )
        if self.snapshot_every and batch_id > 0 and batch_id % self.snapshot_every == 0:
            spark = batch.sparkSession
            current = self._versions(spark, batch.schema, up_to=batch_id)
            current.write.mode("overwrite").parquet(os.path.join(self.snapshot_root, f"{BATCH_COLUMN}={batch_id}"))

    def _snapshot_ids(self, spark: SparkSession, up_to: int | None = None) -> list[int]:
        if not path_exists(spark, self.snapshot_root):
            return []
        jvm = spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.snapshot_root)
        fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        ids = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(f"{BATCH_COLUMN}="):
                if path_exists(spark, os.path.join(self.snapshot_root, name, "_SUCCESS")):
                    ids.append(int(name.split("=", 1)[1]))
        return sorted(i for i in ids if up_to is None or i < up_to)

    def _versions(self, spark: SparkSession, schema: T.StructType, up_to: int | None = None) -> DataFrame:
        """Newest version of each key, from the newest snapshot and the batches after it."""
        stored = T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])
        log = spark.read.schema(stored).parquet(self.log_path)
        if up_to is not None:
            log = log.where(F.col(BATCH_COLUMN) <= up_to)
        snapshots = self._snapshot_ids(spark, up_to)
        if snapshots:
            last = snapshots[-1]
            base = spark.read.schema(stored).parquet(os.path.join(self.snapshot_root, f"{BATCH_COLUMN}={last}"))
            log = base.unionByName(log.where(F.col(BATCH_COLUMN) > last).select(*base.columns))
        newest = Window.partitionBy(*self.keys).orderBy(F.col(BATCH_COLUMN).desc())
        ranked = log.withColumn("version_rank", F.row_number().over(newest))
        return ranked.where(F.col("version_rank") == 1).drop("version_rank")

    def latest(self, spark: SparkSession, schema) -> DataFrame:
        """The newest version of each key (NULL keys are values)."""
        if not path_exists(spark, self.log_path):
            return spark.createDataFrame([], schema)
        return self._versions(spark, schema).select(*schema.fieldNames())

"""Intermediate tables of one run, and connected components over large edge lists."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.session import run_folder


class Workspace:
    """Writes intermediate tables to the cluster's shared folder and removes them on exit.

    Written tables cut the lineage, so a lost executor repeats only its own
    tasks, and their known size lets Spark pick and split joins.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = run_folder(spark, purpose)
        self._count = 0

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_: object) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def stage(self, df: DataFrame) -> DataFrame:
        self._count += 1
        path = os.path.join(self.folder, str(self._count))
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame, work: Workspace) -> DataFrame:
    """``(id, component)`` for every id in ``edges`` (columns ``a``, ``b``); a component is its smallest id.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until the
    edges form stars around the smallest ids. Only minima are aggregated, and
    each join reads a written table, so a hub with many edges can be split.
    Nulls and self-loops are ignored.
    """
    stars = work.stage(
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct()
    )
    while True:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = work.stage(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")))
        large = work.stage(
            both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        )
        low = work.stage(large.groupBy("u").agg(F.min("v").alias("m")))
        linked = large.join(low, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = work.stage(linked.unionByName(low.withColumnRenamed("m", "v")).distinct())
        # Done when every id points to one root and no root points on.
        ends = stars.select(F.col("u").alias("id"), F.lit(1).alias("out"), F.lit(0).alias("into")).unionByName(
            stars.select(F.col("v").alias("id"), F.lit(0).alias("out"), F.lit(1).alias("into"))
        )
        ends = ends.groupBy("id").agg(F.sum("out").alias("out"), F.max("into").alias("into"))
        if ends.where("out + into > 1").isEmpty():
            roots = stars.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
            return stars.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(roots)

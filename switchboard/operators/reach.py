"""How many different people called, for any period or client, from sketches stored beside the hourly summary."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.functions.calls import kept_call, month_start, week_start

CALLERS_SCHEMA = "client_id long, call_hour int, callers binary, call_date date"
#: Sketches of 2^16 registers err by about 0.4%.
SKETCH_SIZE = 16


def hourly_callers(tickets: DataFrame) -> DataFrame:
    """A mergeable sketch of the calling numbers per client and hour; small groups keep small sketches."""
    calls = tickets.where(kept_call() & F.col("start_time").isNotNull())
    hours = calls.groupBy("client_id", F.hour("start_time").alias("call_hour"), F.to_date("start_time").alias("call_date"))
    return hours.agg(F.hll_sketch_agg("source_number", F.lit(SKETCH_SIZE)).alias("callers"))


def store_callers(tickets: DataFrame, path: str) -> None:
    """Writes the sketches as a table partitioned by call_date, like the summary that it goes with."""
    callers = hourly_callers(tickets).select("client_id", "call_hour", "callers", "call_date")
    callers.hint("rebalance", "call_date").write.partitionBy("call_date").parquet(path)


def read_callers(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CALLERS_SCHEMA).parquet(path)


def caller_reach(callers: DataFrame) -> DataFrame:
    """Different callers per day, week, month and overall, for each client and for all, within 2% of the exact count.

    Hours are merged to days first. A number that called on several days or several
    clients counts once in the wider rows.
    """
    merged = F.hll_union_agg("callers").alias("callers")
    days = callers.groupBy("client_id", "call_date").agg(merged)
    period = lambda name, start: F.struct(F.lit(name).alias("period"), start.cast("date").alias("period_start"))
    periods = F.array(
        period("day", F.col("call_date")),
        period("week", week_start("call_date")),
        period("month", month_start("call_date")),
        period("all", F.lit(None)),
    )
    clients = days.select("client_id", "callers", F.inline(periods)).groupBy("period", "period_start", "client_id").agg(merged)
    every = clients.groupBy("period", "period_start").agg(merged).withColumn("client_id", F.lit(None).cast("long"))
    rows = clients.withColumn("all_clients", F.lit(False)).unionByName(every.withColumn("all_clients", F.lit(True)))
    return rows.select("period", "period_start", "all_clients", "client_id", F.hll_sketch_estimate("callers").alias("callers"))


def caller_reach_of(spark: SparkSession, tickets: DataFrame, folder: str) -> DataFrame:
    """Stores the sketches of ``tickets`` under ``folder`` and reports from them alone."""
    path = os.path.join(folder, "hourly_callers")
    store_callers(tickets, path)
    return caller_reach(read_callers(spark, path))

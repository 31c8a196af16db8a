"""Streams with bounded state (watermarks) still give the batch answer when arrivals stay in the horizon."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from switchboard.operators.summary import summarize_tickets
from switchboard.sources.summary_store import read_summary
from switchboard.sources.tables import read_clients, read_tickets, stream_folder
from switchboard.streaming import feeds, hourly
from switchboard.streaming.sinks import ChangelogTable
from tests.support import assert_same_rows


@pytest.fixture()
def landed(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    tickets = read_tickets(spark, folder).withColumn("half", (F.monotonically_increasing_id() % 2).cast("int"))
    landing = os.path.join(scratch, "landing")
    for half in (0, 1):
        tickets.where(F.col("half") == half).drop("half").coalesce(1).write.mode("append").parquet(landing)
    return folder, landing


def test_hourly_summary_with_lateness(spark, landed, scratch):
    folder, landing = landed
    clients = read_clients(spark, folder)
    stream = stream_folder(spark, landing, "call_tickets", max_files_per_trigger=1)
    summary = hourly.hourly_summary_stream(stream, clients, lateness="400 days")
    target = os.path.join(scratch, "summary")
    query = hourly.start_summary_upsert(summary, target, os.path.join(scratch, "ck"), available_now=True)
    query.awaitTermination()
    tickets = read_tickets(spark, folder)
    expected = summarize_tickets(tickets.where(F.col("start_time").isNotNull()), clients).collect()
    assert_same_rows(read_summary(spark, target).collect(), expected, "watermarked summary")


def test_dedup_with_horizon(spark, landed, scratch):
    folder, landing = landed
    stream = stream_folder(spark, landing, "call_tickets", max_files_per_trigger=1)
    out = os.path.join(scratch, "dedup")
    query = feeds.start_dedup(feeds.dedup_tickets_stream(stream, horizon="400 days"), out, os.path.join(scratch, "ck"))
    query.awaitTermination()
    got = spark.read.parquet(out).select(*read_tickets(spark, folder).columns).collect()
    assert_same_rows(got, read_tickets(spark, folder).distinct().collect(), "deduplicated")


def test_changelog_snapshots_keep_latest_versions(spark, scratch):
    table = ChangelogTable(os.path.join(scratch, "log"), ["k"], snapshot_every=2)
    schema = "k string, v bigint"
    batches = [
        [("a", 1), ("b", 1)],
        [("a", 2)],
        [("c", 1), (None, 7)],
        [("b", 3)],
        [("a", 4), (None, 8)],
    ]
    for batch_id, rows in enumerate(batches):
        table(spark.createDataFrame(rows, schema), batch_id)
    table(spark.createDataFrame(batches[4], schema), 4)  # a replayed batch rewrites the same rows
    latest = {r.k: r.v for r in table.latest(spark, spark.createDataFrame([], schema).schema).collect()}
    assert latest == {"a": 4, "b": 3, "c": 1, None: 8}
    assert table._snapshot_ids(spark) == [2, 4]

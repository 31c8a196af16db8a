"""The live queue and the callback list on a few made-up tickets that land in several batches."""

from __future__ import annotations

import datetime as dt
import os

from switchboard.schemas import TICKETS_SCHEMA
from switchboard.sources.tables import stream_folder
from switchboard.streaming import feeds
from switchboard.streaming.sinks import ChangelogTable


def at(clock: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2026-10-05 {clock}")


def drained(spark, scratch: str, batches: list[list[dict]], build, keys: list[str], schema: str) -> list[set[tuple]]:
    """The published table after each batch; the query is stopped and started again between them."""
    landing, table, seen = os.path.join(scratch, "landing"), os.path.join(scratch, "table"), []
    base = dict.fromkeys(TICKETS_SCHEMA.fieldNames()) | {"status": "CLOSED", "direction": "IN", "campaign_id": 1, "agent_id": "\\N"}
    for batch in batches:
        rows = [tuple((base | row).values()) for row in batch]
        spark.createDataFrame(rows, TICKETS_SCHEMA).write.mode("append").parquet(landing)
        stream = build(stream_folder(spark, landing, "call_tickets"))
        feeds.run_changelog(stream, table, keys, os.path.join(scratch, "checkpoint")).awaitTermination()
        latest = ChangelogTable(table, keys).latest(spark, spark.createDataFrame([], schema).schema)
        seen.append({tuple(r) for r in latest.collect()})
    return seen


def test_queue_counts_callers_at_whole_minutes(spark, scratch):
    wait = lambda i, start, taken=None, end=None, **more: (
        {"ticket_id": i, "queue_date": at(start), "queue_answer": taken and at(taken), "end_time": end and at(end)} | more
    )
    first = [
        wait(1, "10:00:00", "10:02:00"),
        wait(2, "10:00:00.5", "10:00:59"),  # between two minutes
        wait(3, "10:00:30", None, "10:02:00.000001"),
        wait(4, "10:05:00", "10:04:00", "10:09:00"),
        wait(5, "10:00:00", "10:01:00", direction="OUT"),
        wait(6, "10:00:00", "10:01:00", status="RECORDING"),
        wait(7, "10:00:00"),
    ]
    late = [first[0], wait(8, "10:01:00", "10:01:30"), wait(9, "10:01:00", "10:01:01", campaign_id=2)]
    seen = drained(
        spark, scratch, [first, late], feeds.queue_length_stream, feeds.QUEUE_KEYS, "campaign_id long, minute timestamp_ntz, waiting long"
    )
    assert seen[0] == {(1, at("10:00:00"), 1), (1, at("10:01:00"), 2), (1, at("10:02:00"), 1)}
    assert seen[1] == {(1, at("10:00:00"), 1), (1, at("10:01:00"), 3), (1, at("10:02:00"), 1), (2, at("10:01:00"), 1)}


def test_callers_leave_the_list_when_reached(spark, scratch):
    lost = lambda i, number, start, **more: {"ticket_id": i, "source_number": number, "start_time": at(start)} | more
    spoken = lambda i, number, start: lost(i, number, start, direction="OUT", agent_id="a", answer_time="2026-10-05 11:00:00")
    batches = [
        [lost(1, "a", "10:00"), lost(2, "a", "10:05", campaign_id=3), lost(3, "b", "10:00"), lost(4, "c", "10:00", direction="OUT")],
        [lost(2, "a", "10:05", campaign_id=3), lost(5, "a", "10:05", campaign_id=4), spoken(6, "b", "10:30"), lost(7, "b", "10:20")],
        [spoken(8, "a", "10:02"), lost(9, "b", "10:40"), lost(10, None, "10:40")],
    ]
    seen = drained(spark, scratch, batches, feeds.callback_stream, feeds.CALLBACK_KEYS, feeds.CALLBACK_COLUMNS)
    waiting = [{row for row in rows if row[3]} for rows in seen]
    assert waiting[0] == {("a", at("10:00"), at("10:05"), 2, 3), ("b", at("10:00"), at("10:00"), 1, 1)}
    assert waiting[1] == {("a", at("10:00"), at("10:05"), 3, 4)}
    assert waiting[2] == {("a", at("10:05"), at("10:05"), 2, 4), ("b", at("10:40"), at("10:40"), 1, 1)}

"""An export taken to the stored summary, on a few made-up tickets."""

from __future__ import annotations

import datetime as dt
import os

from switchboard.plans import export_loads, loads
from switchboard.schemas import CLIENTS_SCHEMA, EXPORT_LINES_SCHEMA, TICKETS_SCHEMA
from switchboard.sources.summary_store import read_summary

COLUMNS = TICKETS_SCHEMA.fieldNames()


def at(hour: int, day: int = 5) -> dt.datetime:
    return dt.datetime(2026, 10, day, hour)


def ticket(ticket_id: int | None, start: dt.datetime | None, arrived: int, **more) -> dict:
    base = dict.fromkeys(COLUMNS) | {"client_id": 2, "campaign_id": 1, "status": "CLOSED", "agent_id": "a"}
    return base | {"ticket_id": ticket_id, "start_time": start, "create_date": at(arrived, 9)} | more


def export_line(row: dict) -> str:
    return "\t".join("\\N" if row[c] is None else str(row[c]) for c in COLUMNS)


def test_only_hours_of_changed_tickets_are_recomputed(spark, scratch):
    stored = [ticket(1, at(9), 1), ticket(2, at(10), 1), ticket(3, at(11, 6), 1), ticket(4, None, 1), ticket(5, at(9, 7), 1)]
    exported = [
        ticket(2, at(15), 2),  # moved to another hour
        ticket(3, at(11, 6), 0),  # older than the stored version
        ticket(4, at(9), 2),  # had no start
        ticket(5, at(9, 7), 1),  # as stored
        ticket(6, at(20, 8), 2),  # new
        ticket(None, at(21, 8), 2),  # new, without an id
        ticket(7, at(1), 2, talk_time="12s"),  # malformed
    ]
    to_row = lambda r: tuple(r.values())
    tickets = spark.createDataFrame([to_row(r) for r in [*stored, stored[0]]], TICKETS_SCHEMA)
    clients = spark.createDataFrame([(2, "Two")], CLIENTS_SCHEMA)
    texts = ["\t".join(COLUMNS), *map(export_line, exported)]
    lines = spark.createDataFrame([("a.tsv", i, text) for i, text in enumerate(texts, 1)], EXPORT_LINES_SCHEMA)
    target = os.path.join(scratch, "summary")
    loads.full_load(spark, tickets.distinct(), clients, target)

    untouched = os.listdir(os.path.join(target, "call_date=2026-10-06"))
    audit = export_loads.load_export(spark, lines, tickets, clients, target, os.path.join(scratch, "first"))
    assert (audit.lines_read, audit.lines_quarantined, audit.tickets_added, audit.tickets_revised) == (8, 1, 2, 2)
    # 5 October at 9, 10 and 15, 8 October at 20 and 21, and the hour of tickets without a start.
    assert audit.hours_recomputed == 6
    assert os.listdir(os.path.join(target, "call_date=2026-10-06")) == untouched

    merged = spark.read.schema(TICKETS_SCHEMA).parquet(audit.tickets_path)
    got = sorted(map(str, read_summary(spark, target).collect()))
    rebuilt = os.path.join(scratch, "rebuilt")
    loads.full_load(spark, merged, clients, rebuilt)
    assert got == sorted(map(str, read_summary(spark, rebuilt).collect()))

    again = export_loads.load_export(spark, lines, merged, clients, target, os.path.join(scratch, "second"))
    assert (again.tickets_added, again.tickets_revised, again.summary.skipped) == (0, 0, True)
    assert sorted(map(str, read_summary(spark, target).collect())) == got
    reread = spark.read.schema(TICKETS_SCHEMA).parquet(again.tickets_path)
    assert sorted(map(str, reread.collect())) == sorted(map(str, merged.collect()))


def test_changed_tickets_are_found_without_joining_whole_rows(spark):
    to_frame = lambda *rows: spark.createDataFrame([tuple(r.values()) for r in rows], TICKETS_SCHEMA)
    old = to_frame(ticket(1, at(9), 1, agent_name="x"), ticket(2, at(9), 1))
    new = to_frame(ticket(1, at(9), 1, campaign_name="x"), ticket(2, at(9), 1))
    changed = export_loads.changed_tickets(old, new, new)
    # The same value in another column, null before, is a change.
    assert [(r["ticket_id"], r["added"]) for r in changed.collect()] == [(1, False)]

    def joined_widths(plan) -> list[int]:
        children = [plan.children().apply(i) for i in range(plan.children().size())]
        own = [child.output().size() for child in children] if plan.nodeName() == "Join" else []
        return own + [width for child in children for width in joined_widths(child)]

    assert max(joined_widths(changed._jdf.queryExecution().optimizedPlan())) <= 3

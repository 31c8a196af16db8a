"""Hand-built tickets with results worked out from the metric definitions.

All tickets are made up for the test: client 1, inbound, manual dialing,
campaign 'c', 2024-01-01.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from switchboard.operators.summary import coarse_from_fine, legacy_summary, summarize_tickets
from switchboard.plans import loads
from switchboard.schemas import (
    CLIENTS_SCHEMA,
    COARSE_BUCKETS,
    FINE_BUCKETS,
    LEGACY_SUMMARY_SCHEMA,
    TICKET_COLUMNS,
    TICKETS_SCHEMA,
    bucket_column,
)
from switchboard.sources.summary_store import read_summary, write_summary

DAY = dt.date(2024, 1, 1)
OK = "ok"
ZERO = "0000-00-00 00:00:00"


def at(hms: str) -> dt.datetime:
    parts = hms.split(":")
    seconds = float(parts[2])
    whole = int(seconds)
    return dt.datetime(2024, 1, 1, int(parts[0]), int(parts[1]), whole, int(round((seconds - whole) * 1e6)))


def ticket(tid, agent_id, agent_name, start, answer, end, talk, status, is_answered, post_call):
    answer_text = {OK: start.strftime("%Y-%m-%d %H:%M:%S"), "zero": ZERO, None: None}[answer]
    values = {c: None for c in TICKET_COLUMNS}
    values.update(
        ticket_id=tid,
        client_id=1,
        create_date=start,
        start_time=start,
        answer_time=answer_text,
        end_time=end,
        status=status,
        campaign_id=1,
        campaign_name="c",
        direction="IN",
        agent_id=agent_id,
        agent_name=agent_name,
        talk_time=talk,
        is_answered=is_answered,
        marker_type="MANUAL",
        post_call_time=post_call,
    )
    return tuple(values[c] for c in TICKET_COLUMNS)


NO = "\\N"
ELEVEN = [
    ticket(1, "7", "Ana", at("10:00:00.9"), OK, at("10:00:01.1"), 0, "CLOSED", 1, 10),
    ticket(2, "7", "Ana", at("10:10:00"), OK, at("10:12:00"), 100, "CLOSED", 1, None),
    ticket(3, "7", "Ana", at("10:20:00"), "zero", at("10:20:05"), 5, "CLOSED", 1, 21),
    ticket(4, "7", "Ana", at("10:40:00"), None, None, 6, "CLOSED", 0, 99),
    ticket(5, "7", "Ana", at("10:45:00"), OK, at("10:46:00"), 50, "RECORDING", 1, 5),
    ticket(6, "7", "Ana", at("10:50:00"), OK, at("10:51:00"), 50, None, 1, 5),
    ticket(7, NO, None, at("10:05:00"), OK, at("10:05:26"), 26, "CLOSED", 0, None),
    ticket(8, NO, "N/A", at("10:15:00"), "zero", at("10:20:01"), 301, "CLOSED", 0, None),
    ticket(9, NO, None, at("10:25:00"), "zero", at("10:25:03"), None, "CLOSED", 0, None),
    ticket(10, NO, None, at("10:30:00"), "zero", at("10:29:58"), -2, "CLOSED", 0, None),
    ticket(11, None, None, at("11:00:00"), OK, at("11:02:01"), 121, "CLOSED", 0, None),
]


@pytest.fixture()
def tickets(spark):
    return spark.createDataFrame(ELEVEN, TICKETS_SCHEMA)


@pytest.fixture()
def clients(spark):
    return spark.createDataFrame([(1, "Acme")], CLIENTS_SCHEMA)


def by_agent(rows):
    return {(r["agent_id"], r["call_hour"]): r for r in rows}


def nonzero_buckets(row, buckets):
    return {name for name, _, _ in buckets if row[bucket_column(name)]}


def test_eleven_tickets(tickets, clients):
    rows = by_agent(summarize_tickets(tickets, clients).collect())
    assert set(rows) == {("7", 10), (NO, 10), (None, 11)}
    ana, unassigned, nobody = rows[("7", 10)], rows[(NO, 10)], rows[(None, 11)]
    assert (ana.total_calls, ana.total_answered, ana.total_unanswered) == (4, 2, 2)
    assert nonzero_buckets(ana, FINE_BUCKETS) == {"0_5", "6_10"}
    assert ana.avg_handle_time_sec == Decimal("42.000000")
    assert ana.avg_after_call_work_sec == Decimal("15.500000")
    assert (unassigned.agent_name, unassigned.total_calls, unassigned.total_unanswered) == ("N/A", 4, 4)
    assert nonzero_buckets(unassigned, FINE_BUCKETS) == {"0_5", "26_30", "over_300"}
    assert unassigned.avg_handle_time_sec == Decimal("82.000000")
    assert unassigned.avg_after_call_work_sec is None
    assert (nobody.agent_name, nobody.total_calls) == ("N/A", 1)
    assert nonzero_buckets(nobody, FINE_BUCKETS) == {"121_180"}
    assert nobody.avg_handle_time_sec == Decimal("121.000000")


def test_coarse_buckets_of_the_eleven(tickets, clients):
    rows = by_agent(legacy_summary(tickets, clients).collect())
    assert nonzero_buckets(rows[("7", 10)], COARSE_BUCKETS) == {"0_5", "6_10"}
    assert nonzero_buckets(rows[(NO, 10)], COARSE_BUCKETS) == {"0_5", "21_30", "over_120"}
    assert nonzero_buckets(rows[(None, 11)], COARSE_BUCKETS) == {"over_120"}


def test_bucket_sweep(spark, clients):
    sweep = [
        ticket(i, NO, None, at("09:00:00"), "zero", at("09:00:01"), talk, "CLOSED", 0, None)
        for i, talk in enumerate(range(0, 302))
    ]
    df = spark.createDataFrame(sweep, TICKETS_SCHEMA)
    fine = summarize_tickets(df, clients).collect()[0]
    assert [fine[bucket_column(b[0])] for b in FINE_BUCKETS] == [6, 5, 5, 5, 5, 5, 10, 10, 10, 60, 60, 60, 60, 1]
    coarse = legacy_summary(df, clients).collect()[0]
    assert [coarse[bucket_column(b[0])] for b in COARSE_BUCKETS] == [6, 5, 5, 5, 10, 30, 60, 181]
    derived = coarse_from_fine(summarize_tickets(df, clients)).collect()[0]
    assert [derived[bucket_column(b[0])] for b in COARSE_BUCKETS] == [6, 5, 5, 5, 10, 30, 60, 181]


def _calls(rows):
    return sum(r["total_calls"] for r in rows)


def test_refresh_with_unchanged_source(spark, tickets, clients, scratch):
    ours = os.path.join(scratch, "ours")
    loads.full_load(spark, tickets, clients, ours)
    audit = loads.incremental_load(spark, tickets, clients, ours, dt.datetime(2024, 1, 1, 12, 35))
    assert audit.threshold == dt.datetime(2024, 1, 1, 10, 0)
    rows = read_summary(spark, ours).collect()
    assert (len(rows), _calls(rows)) == (3, 9)

    legacy = os.path.join(scratch, "legacy")
    write_summary(legacy_summary(tickets, clients), legacy)
    audit = loads.incremental_load_by_keys(spark, tickets, clients, legacy, dt.datetime(2024, 1, 1, 12, 35))
    rows = read_summary(spark, legacy, LEGACY_SUMMARY_SCHEMA).collect()
    assert (len(rows), _calls(rows)) == (4, 7)
    assert (audit.rows_deleted, audit.rows_inserted) == (1, 2)


def test_refresh_after_a_key_change(spark, tickets, clients, scratch):
    moved = tickets.withColumn(
        "agent_id", F.when(F.col("ticket_id") == 11, F.lit("7")).otherwise(F.col("agent_id"))
    ).withColumn("agent_name", F.when(F.col("ticket_id") == 11, F.lit("Ana")).otherwise(F.col("agent_name")))
    as_of = dt.datetime(2024, 1, 1, 13, 0)
    ours = os.path.join(scratch, "ours")
    loads.full_load(spark, tickets, clients, ours)
    loads.incremental_load(spark, moved, clients, ours, as_of)
    rows = read_summary(spark, ours).collect()
    assert (len(rows), _calls(rows)) == (3, 9)
    assert ("7", 11) in by_agent(rows) and (None, 11) not in by_agent(rows)

    legacy = os.path.join(scratch, "legacy")
    write_summary(legacy_summary(tickets, clients), legacy)
    loads.incremental_load_by_keys(spark, moved, clients, legacy, as_of)
    rows = read_summary(spark, legacy, LEGACY_SUMMARY_SCHEMA).collect()
    assert (len(rows), _calls(rows)) == (4, 10)


def test_empty_window_leaves_target(spark, tickets, clients, scratch):
    target = os.path.join(scratch, "t")
    loads.full_load(spark, tickets, clients, target)
    before = read_summary(spark, target).collect()
    for job in (loads.incremental_load, loads.incremental_load_by_keys):
        audit = job(spark, tickets, clients, target, dt.datetime(2024, 1, 1, 20, 0))
        assert audit.skipped
    assert sorted(map(tuple, read_summary(spark, target).collect()), key=repr) == sorted(map(tuple, before), key=repr)


def test_full_load_from_empty_source_empties_target(spark, tickets, clients, scratch):
    target = os.path.join(scratch, "t")
    loads.full_load(spark, tickets, clients, target)
    audit = loads.full_load(spark, tickets.limit(0), clients, target)
    assert audit.rows_written == 0
    assert read_summary(spark, target).count() == 0


def test_repeated_client_doubles_counts(spark, tickets, scratch):
    twice = spark.createDataFrame([(1, "Acme"), (1, "ACME")], CLIENTS_SCHEMA)
    target = os.path.join(scratch, "t")
    audit = loads.full_load(spark, tickets, twice, target)
    rows = read_summary(spark, target).collect()
    assert _calls(rows) == 18
    assert by_agent(rows)[("7", 10)].avg_handle_time_sec == Decimal("42.000000")
    assert (audit.duplicate_client_ids, audit.extra_join_rows, audit.rows_read) == (1, 11, 22)


def test_refresh_is_idempotent_and_empties_stale_dates(spark, tickets, clients, scratch):
    target = os.path.join(scratch, "t")
    later = tickets.withColumn("start_time", F.col("start_time") + F.expr("INTERVAL 1 DAY"))
    loads.full_load(spark, tickets.unionByName(later.where(F.col("ticket_id") == 2)), clients, target)
    as_of = dt.datetime(2024, 1, 1, 12, 35)
    first = loads.incremental_load(spark, tickets, clients, target, as_of)
    assert first.emptied_dates == [dt.date(2024, 1, 2)]
    once = sorted(map(tuple, read_summary(spark, target).collect()), key=repr)
    loads.incremental_load(spark, tickets, clients, target, as_of)
    assert sorted(map(tuple, read_summary(spark, target).collect()), key=repr) == once
    assert {r["call_date"] for r in read_summary(spark, target).collect()} == {DAY}

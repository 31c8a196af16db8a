"""Loads by table name on a few made-up tickets."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from switchboard.plans import named_loads
from switchboard.schemas import CLIENTS_SCHEMA, TICKETS_SCHEMA
from switchboard.sources.named_tables import named_summary

DAY = dt.datetime(2026, 10, 5)


def at(hour: float, day: int = 0) -> dt.datetime:
    return DAY + dt.timedelta(days=day, hours=hour)


@pytest.fixture()
def names(spark, scratch):
    """Names of the three tables, in a new database of the catalog."""
    database = f"calls_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{scratch}/{database}'")
    spark.createDataFrame([(1, "One"), (1, "one"), (2, "Two")], CLIENTS_SCHEMA).write.saveAsTable(f"{database}.clients")
    yield [f"{database}.{name}" for name in ("tickets", "clients", "summary")]
    spark.sql(f"DROP DATABASE {database} CASCADE")


def add_tickets(spark, name: str, *calls: tuple[dt.datetime | None, dt.datetime, int]) -> None:
    base = dict.fromkeys(TICKETS_SCHEMA.fieldNames()) | {"status": "CLOSED", "agent_id": "\\N", "campaign_id": 1}
    rows = [base | {"ticket_id": i, "start_time": s, "create_date": c, "client_id": k} for i, (s, c, k) in enumerate(calls)]
    spark.createDataFrame([tuple(r.values()) for r in rows], TICKETS_SCHEMA).write.mode("append").saveAsTable(name)


def hours(spark, name: str) -> dict:
    rows = named_summary(spark, name).groupBy("call_date", "call_hour").sum("total_calls").collect()
    return {(r[0] and r[0].day, r[1]): r[2] for r in rows}


def test_refreshes_pick_up_tickets_that_arrived_in_time(spark, names):
    tickets, clients, summary = names
    calls = [
        (None, at(8), 2),
        (at(9), at(9), 2),
        (at(11.5), at(11.6), 2),
        (at(11.6), at(12.5), 2),  # arrives after the full load, for an hour that the refresh covers
        (at(10.5), at(12.6), 2),  # arrives too late for its hour
        (at(13.1), at(13), 1),  # client 1 is listed twice; starts after the refresh runs
        (at(1, 1), at(12.9), 2),
        (at(13), at(13.5), 2),
    ]
    add_tickets(spark, tickets, *calls)
    settings = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    named_loads.full_load(spark, tickets, clients, summary, at(12))
    assert hours(spark, summary) == {(None, None): 1, (5, 9): 1, (5, 11): 1}
    audit = named_loads.refresh(spark, tickets, clients, summary, at(13))
    assert hours(spark, summary) == {(None, None): 1, (5, 9): 1, (5, 11): 2, (5, 13): 2, (6, 1): 1}
    assert (audit.rows_deleted, audit.rows_inserted) == (1, 3)
    before = sorted(map(str, named_summary(spark, summary).collect()))
    named_loads.refresh(spark, tickets, clients, summary, at(13))
    assert sorted(map(str, named_summary(spark, summary).collect())) == before
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == settings


def test_refresh_without_tickets_leaves_the_table(spark, names):
    add_tickets(spark, names[0], (at(9), at(9), 2))
    named_loads.full_load(spark, *names, at(10))
    assert named_loads.refresh(spark, *names, at(20)).skipped
    assert hours(spark, names[2]) == {(5, 9): 1}


def test_full_load_drops_dates_without_calls(spark, names):
    add_tickets(spark, names[0], (at(9), at(30), 2), (at(9, 1), at(9), 2), (None, at(30), 2))
    named_loads.full_load(spark, *names, at(40))
    assert hours(spark, names[2]) == {(None, None): 1, (5, 9): 1, (6, 9): 1}
    audit = named_loads.full_load(spark, *names, at(10))
    assert hours(spark, names[2]) == {(6, 9): 1}
    assert set(audit.emptied_dates) == {None, DAY.date()}


def test_run_time_defaults_to_the_clock(spark, names):
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    add_tickets(spark, names[0], (now, now - dt.timedelta(minutes=1), 2), (now, now + dt.timedelta(days=2), 2))
    named_loads.full_load(spark, *names)
    assert list(hours(spark, names[2]).values()) == [1]
    assert not named_loads.refresh(spark, *names).skipped
    assert list(hours(spark, names[2]).values()) == [1]

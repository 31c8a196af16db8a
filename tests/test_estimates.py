"""Queries without an exact reference statement, checked against brute force."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from switchboard.operators.activity import next_outbound
from switchboard.operators.reports import erlang_agents
from switchboard.plans import report_jobs
from switchboard.schemas import TICKET_COLUMNS, TICKETS_SCHEMA
from tests.support import duck_connection

KEPT = (
    "WITH k AS (SELECT *, CASE WHEN agent_id <> '\\N' AND answer_time <> '0000-00-00 00:00:00' THEN 1 ELSE 0 END "
    "AS answered FROM call_tickets WHERE status <> 'RECORDING') "
)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_approx_distinct_callers_within_five_percent(spark, folder):
    exact = dict(
        ((r[0], r[1]), (r[2], r[3]))
        for r in duck_connection(folder)
        .execute(
            KEPT + "SELECT campaign_id, date_trunc('month', start_time)::DATE, count(*), count(DISTINCT source_number) "
            "FROM k WHERE start_time IS NOT NULL GROUP BY ALL"
        )
        .fetchall()
    )
    got = report_jobs.approx_distinct_callers(spark, folder).collect()
    assert len(got) == len(exact)
    for row in got:
        calls, callers = exact[(row.campaign_id, row.month)]
        assert row.calls == calls
        assert abs(row.callers_estimate - callers) <= 0.05 * callers


def test_handle_time_percentiles_rank_bounds(spark, folder):
    values = {}
    for agent, v in duck_connection(folder).execute(
        KEPT + "SELECT agent_id, date_diff('second', start_time, end_time) FROM k "
        "WHERE agent_id IS NOT NULL AND agent_id <> '\\N' AND start_time IS NOT NULL AND end_time IS NOT NULL"
    ).fetchall():
        values.setdefault(agent, []).append(v)
    got = report_jobs.handle_time_percentiles(spark, folder).collect()
    assert {r.agent_id for r in got} == set(values)
    for row in got:
        xs = sorted(values[row.agent_id])
        n = len(xs)
        assert row.n == n
        for q, value in ((0.5, row.p50), (0.9, row.p90)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == value]
            assert ranks, "percentile must be one of the agent's values"
            assert min(abs(r - q * n) for r in ranks) <= max(1, 0.01 * n) + 1


def test_qa_sample_is_repeatable_and_eligible(spark, folder):
    first = report_jobs.qa_sample_per_agent(spark, folder)
    rows = first.collect()
    again = report_jobs.qa_sample_per_agent(spark, folder).collect()
    assert sorted(r.ticket_id for r in rows) == sorted(r.ticket_id for r in again)
    eligible = duck_connection(folder).execute(
        KEPT + "SELECT agent_id, date_trunc('week', start_time)::DATE AS w, count(DISTINCT ticket_id) FROM k "
        "WHERE answered = 1 AND agent_id IS NOT NULL AND agent_id <> '\\N' AND start_time IS NOT NULL GROUP BY ALL"
    ).fetchall()
    sizes = {(a, w): n for a, w, n in eligible}
    drawn = {}
    for r in rows:
        drawn.setdefault((r.agent_id, r.week_start), []).append(r.ticket_id)
    assert set(drawn) == set(sizes)
    for key, ids in drawn.items():
        assert len(ids) == len(set(ids)) == min(3, sizes[key])


def _erlang_c_agents(traffic: float, aht: float, target: float = 0.8, t: float = 20.0) -> int:
    n = math.floor(traffic) + 1
    while True:
        b = 1.0
        for k in range(1, n + 1):
            b = traffic * b / (k + traffic * b)
        c = n * b / (n - traffic * (1 - b))
        if 1 - c * math.exp(-(n - traffic) * t / aht) >= target:
            return n
        n += 1


def test_erlang_agents_match_brute_force(spark):
    cases = [(0.3, 180.0), (2.5, 240.0), (7.0, 300.0), (12.25, 95.0), (40.0, 600.0), (1.0, 20.0)]
    df = spark.createDataFrame(cases, "traffic double, aht double")
    got = [r[0] for r in df.select(erlang_agents(F.col("traffic"), F.col("aht"))).collect()]
    assert got == [_erlang_c_agents(a, h) for a, h in cases]


def test_staffing_requirement_rows(spark, folder):
    rows = report_jobs.staffing_requirement(spark, folder).collect()
    assert rows
    for r in rows:
        if r.aht_sec is None:
            assert r.agents_required is None and r.traffic is None
        else:
            assert r.agents_required > r.traffic
            assert r.agents_required == _erlang_c_agents(r.traffic, r.aht_sec)


def test_forecast_covers_the_week_after_the_history(spark, folder):
    rows = report_jobs.forecast_hourly_volume(spark, folder).collect()
    last = duck_connection(folder).execute(
        "SELECT max(CAST(start_time AS DATE)) FROM call_tickets WHERE status <> 'RECORDING'"
    ).fetchall()[0][0]
    assert rows
    assert all(0 < (r.forecast_date - last).days <= 7 for r in rows)
    assert all(r.forecast_calls > 0 for r in rows)


def test_next_outbound_with_ties(spark):
    def call(tid, minute, direction, answered):
        values = {c: None for c in TICKET_COLUMNS}
        start = dt.datetime(2024, 1, 1, 10, 0) + dt.timedelta(minutes=minute)
        values.update(
            ticket_id=tid, create_date=start, start_time=start, campaign_id=1, status="CLOSED", direction=direction,
            source_number="555", agent_id="7" if answered else "\\N", answer_time="2024-01-01 10:00:00",
        )
        return tuple(values[c] for c in TICKET_COLUMNS)

    # made-up calls from one number: two at 10:00 (one outbound), callbacks at 10:30 and next day
    rows = [call(1, 0, "IN", False), call(2, 0, "OUT", True), call(3, 30, "OUT", True), call(4, 45, "IN", False),
            call(5, 24 * 60 + 50, "OUT", True)]
    got = {r.ticket_id: r.delay_sec for r in next_outbound(spark.createDataFrame(rows, TICKETS_SCHEMA)).collect()}
    assert got == {1: 1800, 4: None}

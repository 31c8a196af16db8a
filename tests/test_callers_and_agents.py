"""Caller reach, lasting shifts, names and logins against exact or hand-worked results."""

from __future__ import annotations

import datetime as dt
import os
from itertools import combinations

import numpy as np
import pytest

from switchboard.operators import agents, drift, fairness, shifts
from switchboard.plans import report_jobs
from switchboard.schemas import AGENT_SESSIONS_SCHEMA, TICKETS_SCHEMA
from tests.support import duck_connection


def at(clock: str, day: int = 5) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2026-10-{day:02} {clock}")


def tickets(spark, *rows: dict):
    base = dict.fromkeys(TICKETS_SCHEMA.fieldNames()) | {"status": "CLOSED", "campaign_id": 1, "agent_id": "a"}
    return spark.createDataFrame([tuple((base | {"ticket_id": i} | row).values()) for i, row in enumerate(rows)], TICKETS_SCHEMA)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_reach_is_close_to_the_exact_count(spark, data_root, size):
    folder = os.path.join(data_root, size)
    calls = (
        "SELECT client_id, source_number, unnest([('day', CAST(start_time AS DATE)), ('week', date_trunc('week', start_time)::DATE), "
        "('month', date_trunc('month', start_time)::DATE), ('all', NULL)]) AS p "
        "FROM call_tickets WHERE status <> 'RECORDING' AND start_time IS NOT NULL"
    )
    exact = duck_connection(folder).execute(
        f"SELECT p[1], p[2], false, client_id, count(DISTINCT source_number) FROM ({calls}) GROUP BY ALL "
        f"UNION ALL SELECT p[1], p[2], true, NULL, count(DISTINCT source_number) FROM ({calls}) GROUP BY ALL"
    ).fetchall()
    got = {tuple(r[:4]): r[4] for r in report_jobs.caller_reach(spark, folder).collect()}
    want = {tuple(r[:4]): r[4] for r in exact}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - n) <= max(1, 0.02 * n) for k, n in want.items())


def test_periods_equal_the_best_of_all_divisions():
    pick = np.random.default_rng(3)
    for case in range(20):
        shares = np.repeat(pick.choice([0.1, 0.25, 0.5], 3), [9, 8, 10])
        calls = pick.integers(5, 60, len(shares))
        unanswered = pick.binomial(calls, shares if case else 0)

        def score(starts):
            bounds = [*starts, len(calls)]
            sums = [(calls[a:b].sum(), unanswered[a:b].sum()) for a, b in zip(bounds, bounds[1:])]
            return sum(shifts._fit(np.array([n]), np.array([u]))[0] for n, u in sums) - 10 * (len(starts) - 1)

        divisions = [[0, *cuts] for k in range(3) for cuts in combinations(range(7, len(calls) - 6), k)]
        valid = [d for d in divisions if min(np.diff([*d, len(calls)])) >= 7]
        best = max(map(score, valid))
        assert shifts.periods(calls, unanswered) == min((len(d), d) for d in valid if score(d) >= best - 1e-9)[1]


def test_a_bad_day_is_no_shift(spark):
    answered = {"answer_time": "2026-10-05 10:00:00"}
    calls = []
    for day in range(1, 29):
        lost = {1: 10 if day > 14 else 2, 2: 20 if day == 10 else 4, 3: 0}
        for campaign in (1, 2) if day < 28 else (1, 2, 3):
            calls += [{"campaign_id": campaign, "start_time": at("10:00", day)} | (answered if i >= lost[campaign] else {}) for i in range(20)]
    found = shifts.abandonment_shifts(tickets(spark, *calls)).orderBy("campaign_id", "period_start").collect()
    assert [(r["campaign_id"], r["period_start"].day, r["period_end"].day) for r in found] == [(1, 1, 14), (1, 15, 28), (2, 1, 28), (3, 28, 28)]
    assert found[0]["change"] is None and found[1]["change"] == pytest.approx(0.4)


def test_names_one_edit_apart(spark):
    """The names are made up; the swapped, cut and accented ones are meant to be typing errors."""
    names = ["Lucia Dova"] * 3 + ["Lucía Dova", "LUCIA DOVA ", "Luica Dova", "Lucia Dov", "Luxa Dova", "Bo", "B", "oB", "", None, "N/A"]
    found = agents.agent_name_correction(tickets(spark, *[{"agent_name": n, "agent_id": f"a{i // 5}"} for i, n in enumerate(names)]))
    likely = {r["spelling"]: (r["likely_name"], r["same_agent"]) for r in found.collect()}
    good = "Lucia Dova"
    assert likely == {
        good: (good, True), "Lucía Dova": (good, True), "LUCIA DOVA ": (good, True), "Luica Dova": (good, False),
        "Lucia Dov": (good, False), "Luxa Dova": ("Luxa Dova", True), "Bo": ("B", True), "B": ("", False), "oB": ("B", False), "": ("", True),
    }


def test_calls_between_sessions(spark):
    rows = [
        ("a", at("08:00"), at("10:00")), ("a", at("09:00"), at("09:30")), ("a", at("12:00"), None), ("a", at("15:00"), at("14:00")),
        ("a", at("09:00", 6), at("10:00", 6)), ("a", at("20:00", 7), at("04:00", 8)), ("b", at("08:00"), None),
    ]
    sessions = spark.createDataFrame([(i, *row, "END") for i, row in enumerate(rows)], AGENT_SESSIONS_SCHEMA)
    taken = [("a", at(c, d)) for c, d in [("07:59", 5), ("09:45", 5), ("10:00", 5), ("14:00", 5), ("23:00", 5), ("10:30", 6), ("03:00", 8), ("05:00", 9)]]
    taken += [("b", at("08:00", 9)), ("c", at("08:00"))]
    calls = tickets(spark, *[{"agent_id": a, "queue_answer": t, "answer_time": "2026-10-05 10:00:00"} for a, t in taken])
    got = {(r["agent_id"], r["taken_at"]): (r["last_logout"], r["next_login"]) for r in agents.calls_outside_login(calls, sessions).collect()}
    assert got == {
        ("a", at("07:59")): (None, at("08:00")),
        ("a", at("10:00")): (at("10:00"), at("12:00")),
        ("a", at("10:30", 6)): (at("10:00", 6), at("20:00", 7)),
        ("a", at("05:00", 9)): (at("04:00", 8), None),
        ("c", at("08:00")): (None, None),
    }


def test_records_tell_changed_hours(spark):
    first = [{"start_time": at("10:00"), "agent_name": "x"}, {"start_time": at("11:00")}, {"start_time": at("12:00")}, {}]
    then = drift.hour_records(tickets(spark, *first))
    now = [{"start_time": at("10:00"), "campaign_name": "x"}, {"start_time": at("11:00")}, {"start_time": at("13:00")}, {}]
    got = {tuple(r) for r in drift.stale_hours(then, tickets(spark, *now)).collect()}
    day = at("10:00").date()
    assert got == {(day, 10, 1, 1), (day, 12, 1, 0), (day, 13, 0, 1)}
    assert drift.stale_hours(then, tickets(spark, *first).orderBy("start_time")).collect() == []


def test_adjusted_rates_minimise_the_stated_loss(spark):
    """Agents b and c are equally good, but c works the hard campaign; compared with a direct Newton solution."""
    calls, cells = [], []
    plan = {("a", 1, 9): (30, 12), ("b", 1, 9): (40, 32), ("b", 2, 10): (10, 4), ("c", 2, 10): (40, 16), ("c", 1, 9): (10, 8), ("d", 2, 9): (1, 1)}
    for (agent, campaign, hour), (n, won) in plan.items():
        row = {"agent_id": agent, "campaign_id": campaign, "start_time": at(f"{hour:02}:00")}
        calls += [row | ({"answer_time": "2026-10-05 10:00:00"} if i < won else {}) for i in range(n)]
        cells.append(((agent, campaign, hour), n, won))
    levels = [*"abcd", 1, 2, 9, 10]
    x = np.array([[1.0, *(k in key for k in levels)] for key, _, _ in cells])
    n, won = np.array([c[1] for c in cells]), np.array([c[2] for c in cells])
    penalty, beta = np.diag([0.0] + [1.0] * len(levels)), np.zeros(len(levels) + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        beta -= np.linalg.solve(x.T @ (x * (n * p * (1 - p))[:, None]) + penalty, x.T @ (n * p - won) + penalty @ beta)
    without_agent = x @ np.where(np.isin(range(len(beta)), [1, 2, 3, 4]), 0, beta)
    want = {a: float(n @ (1 / (1 + np.exp(-without_agent - beta[1 + i]))) / n.sum()) for i, a in enumerate("abcd")}
    got = {r["agent_id"]: r for r in fairness.fair_agent_comparison(tickets(spark, *calls)).collect()}
    assert {a: r["adjusted_rate"] for a, r in got.items()} == pytest.approx(want, abs=1e-7)
    gap = lambda rate: abs(got["b"][rate] - got["c"][rate])
    assert gap("adjusted_rate") < gap("answer_rate") / 5
    alike = fairness.fair_agent_comparison(tickets(spark, {"start_time": at("10:00")})).collect()
    assert [tuple(r) for r in alike] == [("a", 1, 0.0, 0.0)]
    assert fairness.fair_agent_comparison(tickets(spark).limit(0)).collect() == []

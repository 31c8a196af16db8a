"""Capacity reports on a few made-up calls and sessions, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from switchboard.operators import capacity
from switchboard.schemas import AGENT_SESSIONS_SCHEMA, TICKETS_SCHEMA


def at(clock: str, day: int = 5) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2026-10-{day:02} {clock}")


def tickets(spark, *rows: dict):
    base = dict.fromkeys(TICKETS_SCHEMA.fieldNames()) | {"status": "CLOSED", "campaign_id": 1, "agent_id": "\\N"}
    return spark.createDataFrame([tuple((base | {"ticket_id": i} | row).values()) for i, row in enumerate(rows)], TICKETS_SCHEMA)


ANSWERED = {"agent_id": "a", "answer_time": "2026-10-05 10:00:00"}


def rows_of(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


def test_peak_counts_calls_open_at_one_moment(spark):
    call = lambda start, end, **more: {"start_time": start, "end_time": end} | more
    calls = tickets(
        spark,
        call(at("10:00:00"), at("10:05:00")),
        call(at("10:05:00"), at("10:06:00")),
        call(at("10:04:59.5"), at("10:04:59.7")),
        call(at("23:00:00"), at("00:00:00", 8)),
        call(at("12:00:00", 6), at("12:00:00", 6)),
        call(at("10:04:00"), at("10:09:00"), status="RECORDING"),
    )
    expected = [(at("00:00:00", d).date(), n, moment) for d, n, moment in ((5, 2, at("10:04:59.5")), (6, 1, at("00:00:00", 6)), (7, 1, at("00:00:00", 7)))]
    assert rows_of(capacity.peak_concurrent_calls(calls.unionByName(calls))) == expected


def test_patience_counts_answered_callers_as_still_waiting(spark):
    waits = [(5, False), (5, True), (-3, False), (20, True), (30, False), (40, True)]
    calls = tickets(spark, *({"direction": "IN", "queue_time": s} | (ANSWERED if ok else {}) for s, ok in waits))
    got = rows_of(capacity.caller_patience_curve(calls))
    assert [r[:4] for r in got] == [(1, 0, 6, 1), (1, 5, 5, 1), (1, 30, 2, 1)]
    assert [r[4] for r in got] == pytest.approx([5 / 6, 4 / 6, 2 / 6])


def test_attempts_end_with_the_first_contact(spark):
    def call(number: str, minute: int, ok: bool = False) -> dict:
        return {"direction": "OUT", "source_number": number, "start_time": at(f"10:{minute:02}:00")} | (ANSWERED if ok else {})

    calls = tickets(spark, call("x", 1), call("x", 2), call("x", 3, True), call("x", 4), call("y", 1, True), call("z", 5))
    got = rows_of(capacity.outbound_attempt_yield(calls.unionByName(calls)))
    assert got == [(1, 1, 3, 1, 1 / 3, 1 / 3), (1, 2, 1, 0, 0.0, 1 / 3), (1, 3, 1, 1, 1.0, 2 / 3)]


def sessions(spark, *rows: tuple):
    return spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], AGENT_SESSIONS_SCHEMA)


def test_occupancy_counts_overlapping_sessions_once_and_splits_at_midnight(spark):
    logins = sessions(
        spark,
        ("a", at("10:00:00"), at("11:00:00"), "BREAK"),
        ("a", at("10:30:00"), at("10:40:00"), "END"),
        ("a", at("10:50:00"), at("11:30:00"), "END"),
        ("a", at("23:59:00"), at("00:01:00", 6), "END"),
        ("a", at("12:00:00"), None, None),
        ("\\N", at("12:00:00"), at("13:00:00"), None),
    )
    call = {"start_time": at("10:00:00"), "talk_time": 546, "post_call_time": 273}
    calls = tickets(spark, call | ANSWERED | {"is_answered": 1}, {"agent_id": "a"} | call, call | ANSWERED | {"talk_time": -1})
    got = rows_of(capacity.agent_occupancy(logins, calls))
    day = at("00:00:00").date()
    assert got[0] == ("a", day, 5460.0, 546, 273, 0.1, 0.05, pytest.approx(0.15))
    assert got[1] == ("a", day + dt.timedelta(1), 60.0, 0, 0, 0.0, 0.0, 0.0)


def test_pauses_run_to_the_next_login_of_the_day(spark):
    logins = sessions(
        spark,
        ("a", at("10:00:00"), at("12:00:00"), "lunch"),
        ("a", at("10:30:00"), at("11:00:00"), "BREAK"),
        ("a", at("12:30:00"), None, "END"),
        ("a", at("13:00:00"), at("14:00:00"), "END"),
        ("a", at("15:00:00"), at("16:00:00"), None),
        ("a", at("16:00:00"), at("16:30:00"), None),
        ("a", at("17:00:00"), at("18:00:00"), "BREAK"),
        ("a", at("09:00:00", 6), at("10:00:00", 6), "END"),
    )
    day, planned = at("00:00:00").date(), 5.5 * 3600 + 3600
    assert rows_of(capacity.agent_shrinkage(logins)) == [
        (day, "LUNCH", 1, 1, 1800.0, 1800 / planned),
        (day, "UNKNOWN", 1, 1, 1800.0, 1800 / planned),
    ]

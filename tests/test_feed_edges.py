"""Edge cases of exports, streams, sessions and clocks, with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from switchboard.functions.calls import event_time, from_event_time, ntz_micros
from switchboard.operators import activity, call_log, quality
from switchboard.plans import loads
from switchboard.schemas import TICKETS_SCHEMA
from switchboard.sources import dialer_export
from switchboard.sources.summary_store import read_summary
from switchboard.streaming import feeds
from switchboard.streaming.sinks import ChangelogTable


def test_line_loses_one_carriage_return_only(spark):
    lines = spark.createDataFrame([("a\r",), ("a\r\r",), ("a",), ("\r",)], "line string")
    assert [r[0] for r in lines.select(dialer_export.clean_line()).collect()] == ["a", "a\r", "a", ""]


def test_integer_with_a_carriage_return_is_rejected(spark):
    fields = ["\\N"] * len(TICKETS_SCHEMA)
    fields[0], fields[1] = "7", "12\r"
    lines = spark.createDataFrame([("f", 2, "\t".join(fields))], "file_name string, line_number long, line string")
    row = dialer_export.parse_export_lines(lines).first()
    assert not row["valid"] and row["reason"] == "bad_integer:client_id"


def test_profile_of_no_tickets_lists_every_column(spark):
    rows = quality.data_quality_profile(spark.createDataFrame([], TICKETS_SCHEMA)).collect()
    assert len(rows) == len(TICKETS_SCHEMA) and all(r["rows"] == r["distinct_count"] == 0 for r in rows)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_event_time_keeps_the_clock_hour_in_any_session_zone(spark, zone):
    # 02:30 does not exist in New York on that day.
    start = dt.datetime(2026, 3, 8, 2, 30, 0, 250000)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        calls = spark.createDataFrame([(start,)], "start_time timestamp_ntz").withColumn("at", event_time("start_time"))
        hours = calls.groupBy(F.window("at", "1 hour").alias("w")).count()
        assert calls.select(from_event_time("at")).first()[0] == start
        assert hours.select(from_event_time("w.start")).first()[0] == dt.datetime(2026, 3, 8, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_microseconds_before_and_after_the_epoch(spark):
    times = [dt.datetime(1969, 12, 31, 23, 59, 59, 999999), dt.datetime(2026, 10, 1, 0, 0, 0, 1)]
    rows = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz").select(ntz_micros("t")).collect()
    assert [r[0] for r in rows] == [-1, 1790812800000001]


def test_changelog_table_and_sessions_survive_an_empty_first_batch(spark, scratch):
    counts = spark.createDataFrame([("a", 1)], "k string, n long")
    table = ChangelogTable(f"{scratch}/table", ["k"])
    table(counts.limit(0), 0)
    assert table.latest(spark, counts.schema).collect() == []
    table(counts, 1)
    assert table.latest(spark, counts.schema).collect() == [("a", 1)]

    at = lambda minute: dt.datetime(2026, 10, 1, 9) + dt.timedelta(minutes=minute)
    schema = "ticket_id long, source_number string, start_time timestamp_ntz, answered int"
    calls = lambda *minutes: spark.createDataFrame([(m, "555", at(m), 1) for m in minutes], schema)
    refresh = feeds.SessionRefresh(f"{scratch}/sessions")
    refresh(calls(0).limit(0), 0)
    refresh(calls(0, 50), 1)
    assert feeds.current_sessions(spark, refresh.sessions_path).count() == 2
    # A late call between the two joins them; running the batch again changes nothing.
    for _ in range(2):
        refresh(calls(25), 2)
        assert [tuple(r) for r in feeds.current_sessions(spark, refresh.sessions_path).collect()] == [
            ("555", at(0), at(50), 3, 3)
        ]


def test_sessions_split_at_thirty_quiet_minutes(spark):
    at = lambda minute: dt.datetime(2026, 10, 1, 9) + dt.timedelta(minutes=minute)
    calls = [(i, "555", at(m), i % 2) for i, m in enumerate([0, 29, 58, 88, 200, 200])]
    sessions = activity.sessions_from_calls(
        spark.createDataFrame(calls, "ticket_id long, source_number string, start_time timestamp_ntz, answered int")
    )
    assert sorted(tuple(r)[1:] for r in sessions.collect()) == [
        (at(0), at(58), 3, 1), (at(88), at(88), 1, 1), (at(200), at(200), 2, 1),
    ]


def test_report_and_refresh_default_to_the_current_time(spark, scratch):
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    calls = spark.createDataFrame(
        [(1, now - dt.timedelta(days=1), "contestada", 5), (2, now - dt.timedelta(days=31), "contestada", 5)],
        "llamada_id long, fecha timestamp_ntz, estado string, duracion_segundos int",
    )
    assert call_log.daily_report(calls).agg(F.sum("total_llamadas")).first()[0] == 1
    tickets = spark.createDataFrame([], TICKETS_SCHEMA)
    clients = spark.createDataFrame([], "client_id long, name string")
    audit = loads.incremental_load(spark, tickets, clients, f"{scratch}/summary", time_zone="America/Lima")
    assert audit.skipped and abs(audit.threshold + dt.timedelta(hours=7) - now) <= dt.timedelta(hours=1, minutes=1)


def test_failed_full_load_leaves_the_table(spark, scratch):
    ticket = {f.name: None for f in TICKETS_SCHEMA} | {
        "ticket_id": 1, "create_date": dt.datetime(2026, 10, 1), "campaign_id": 1,
        "status": "CLOSED", "start_time": dt.datetime(2026, 10, 1, 9),
    }
    tickets = spark.createDataFrame([ticket], TICKETS_SCHEMA)
    clients = spark.createDataFrame([], "client_id long, name string")
    loads.full_load(spark, tickets, clients, f"{scratch}/summary")
    before = read_summary(spark, f"{scratch}/summary").collect()
    broken = tickets.withColumn("talk_time", F.raise_error(F.lit("lost input")).cast("int"))
    with pytest.raises(Exception, match="lost input"):
        loads.full_load(spark, broken, clients, f"{scratch}/summary")
    assert len(before) == 1 and read_summary(spark, f"{scratch}/summary").collect() == before

"""Dialer export parsing, merge and inventory against reference SQL, plus hand-made lines."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from switchboard.plans import export_jobs
from switchboard.schemas import EXPORT_LINES_SCHEMA
from switchboard.sources import dialer_export
from switchboard.sources.tables import read_export_lines
from tests.support import assert_same_rows, duck_connection

CASES = {
    "ingest_dialer_export": (export_jobs.ingest_dialer_export, dialer_export.INGEST_DIALER_EXPORT_SQL),
    "merge_dialer_export": (export_jobs.merge_dialer_export, dialer_export.MERGE_DIALER_EXPORT_SQL),
    "export_file_inventory": (export_jobs.export_file_inventory, dialer_export.EXPORT_FILE_INVENTORY_SQL),
    "export_revision_changes": (export_jobs.export_revision_changes, dialer_export.EXPORT_REVISION_CHANGES_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    got = job(spark, folder).collect()
    expected = duck_connection(folder).execute(sql).fetchall()
    assert_same_rows(got, expected, name)


def test_quarantine_matches_reference(spark, folder):
    parsed = dialer_export.parse_export_lines(read_export_lines(spark, folder))
    got = dialer_export.quarantined_lines(parsed).select("file_name", "line_number", "line").distinct().collect()
    expected = duck_connection(folder).execute(dialer_export.QUARANTINED_LINES_SQL).fetchall()
    assert_same_rows(got, expected, "quarantine")


HEADER = "\t".join(dialer_export.TICKET_COLUMNS)
GOOD = "\t".join(
    [
        "11", "5", "2026-10-01 10:00:05", "2026-10-01 10:00:00", "2026-10-01 10:00:02", "2026-10-01 10:01:00",
        "2026-10-01 10:00:00", "\\N", "+5691", "CLOSED ", "7", "Camp", "IN", "\\N", "Ana", "-1", "3", "2", "1",
        "MANUAL", "9", "VEN", "Venta",
    ]
)


def test_hand_made_lines(spark):
    # made-up export lines covering each rejection reason
    bad_month = GOOD.replace("2026-10-01 10:01:00", "2026-13-01 10:01:00")
    bad_int = GOOD.replace("\t-1\t3\t", "\t12s\t3\t")
    rows = [
        ("f.tsv", 1, "\ufeff" + HEADER),
        ("f.tsv", 2, GOOD + "\r"),
        ("f.tsv", 3, GOOD.rsplit("\t", 3)[0]),
        ("f.tsv", 4, bad_month),
        ("f.tsv", 5, bad_int),
        ("f.tsv", 6, GOOD + "\t"),
        ("f.tsv", 7, ""),
        ("f.tsv", 8, "\r"),
        ("f.tsv", 9, GOOD.replace("\t+5691\t", "\t\\N\t").replace("\t9\tVEN", "\t99999999999\tVEN")),
    ]
    lines = spark.createDataFrame(rows, EXPORT_LINES_SCHEMA)
    parsed = dialer_export.parse_export_lines(lines)
    verdict = {r["line_number"]: r["reason"] for r in parsed.select("line_number", "reason").collect()}
    assert set(verdict) == {2, 3, 4, 5, 6, 9}
    assert verdict[2] is None
    assert verdict[3].startswith("field_count")
    assert verdict[4] == "bad_timestamp:end_time"
    assert verdict[5] == "bad_integer:talk_time"
    assert verdict[6] == "field_count:24"
    assert verdict[9] == "bad_integer:post_call_time"
    good = dialer_export.valid_tickets(parsed).collect()
    assert len(good) == 1
    row = good[0]
    assert row["status"] == "CLOSED " and row["source_number"] == "+5691"
    assert row["agent_id"] is None and row["queue_answer"] is None and row["talk_time"] == -1
    assert row["end_time"].minute == 1


def test_lines_are_split_once(spark):
    lines = spark.createDataFrame([("f.tsv", 1, GOOD)], EXPORT_LINES_SCHEMA)
    tickets = dialer_export.valid_tickets(dialer_export.parse_export_lines(lines))
    plan = tickets._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1 and plan.count("regexp_replace(") == 1


def test_merge_prefers_latest_then_export(spark):
    from switchboard.schemas import TICKETS_SCHEMA
    import datetime as dt

    def ticket(tid, created, post):
        values = {c: None for c in dialer_export.TICKET_COLUMNS}
        values.update(ticket_id=tid, create_date=created, campaign_id=1, post_call_time=post)
        return tuple(values[c] for c in dialer_export.TICKET_COLUMNS)

    t0 = dt.datetime(2026, 10, 1, 10, 0, 0)
    t1 = t0 + dt.timedelta(hours=3)
    table = spark.createDataFrame([ticket(1, t0, 1), ticket(1, t0, 1), ticket(2, t1, 2), ticket(3, t0, 3)], TICKETS_SCHEMA)
    export = spark.createDataFrame([ticket(1, t1, 10), ticket(2, t0, 20), ticket(3, t0, 30), ticket(4, t0, 40)], TICKETS_SCHEMA)
    export = export.withColumn("file_name", F.lit("a.tsv")).withColumn("line_number", F.lit(2).cast("long"))
    merged = {r["ticket_id"]: r["post_call_time"] for r in dialer_export.merge_export(table, export).collect()}
    assert merged == {1: 10, 2: 2, 3: 30, 4: 40}
    rerun = dialer_export.merge_export(dialer_export.merge_export(table, export), export)
    assert {r["ticket_id"]: r["post_call_time"] for r in rerun.collect()} == merged


def test_ingest_report_counts(spark, folder, scratch):
    lines = read_export_lines(spark, folder)
    report = dialer_export.ingest_dialer_export(spark, lines, scratch)
    con = duck_connection(folder)
    valid = con.execute(f"SELECT count(*) FROM ({dialer_export.INGEST_DIALER_EXPORT_SQL})").fetchall()[0][0]
    invalid = con.execute(f"SELECT count(*) FROM ({dialer_export.QUARANTINED_LINES_SQL})").fetchall()[0][0]
    parsed = con.execute(f"SELECT count(*) FROM ({dialer_export.PARSED_LINES_SQL})").fetchall()[0][0]
    assert report.valid == valid
    assert report.skipped == lines.count() - parsed
    assert report.quarantined >= invalid

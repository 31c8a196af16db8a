"""Plan properties: pushed-down filters, pruned partitions, JVM-only expressions, ordering."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from switchboard.operators.call_log import daily_report
from switchboard.plans import export_jobs, loads, operator_jobs, report_jobs, summary_jobs
from switchboard.plans.loads import ntz_literal
from switchboard.sources.summary_store import read_summary
from switchboard.sources.tables import read_call_log, read_clients, read_tickets


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_lookback_filter_reaches_the_scan(spark, folder):
    tickets = read_tickets(spark, folder)
    window = tickets.where(F.col("start_time") >= ntz_literal(dt.datetime(2026, 12, 31, 16, 0)))
    text = plan_text(window.select("ticket_id"))
    assert "PushedFilters: [IsNotNull(start_time), GreaterThanOrEqual(start_time" in text
    assert "ReadSchema: struct<ticket_id:bigint,start_time:timestamp_ntz>" in text


def test_daily_report_filter_reaches_the_scan_and_orders_newest_first(spark, folder):
    report = daily_report(read_call_log(spark, folder), dt.datetime(2026, 12, 31, 12, 0))
    assert "GreaterThanOrEqual(fecha" in plan_text(report)
    dates = [r.fecha_llamada for r in report.collect()]
    assert dates == sorted(dates, reverse=True) and len(dates) == len(set(dates))


def test_summary_reads_prune_partitions(spark, folder, scratch):
    target = os.path.join(scratch, "summary")
    loads.full_load(spark, read_tickets(spark, folder), read_clients(spark, folder), target)
    recent = read_summary(spark, target).where(F.col("call_date") >= F.lit("2026-12-31").cast("date"))
    text = plan_text(recent)
    assert "PartitionFilters: [isnotnull(call_date" in text
    assert recent.select("call_date").distinct().count() == 1


def test_client_dimension_is_broadcast(spark, folder):
    text = plan_text(summary_jobs.hourly_summary_rows(spark, folder))
    assert "BroadcastHashJoin" in text and "BroadcastExchange" in text


@pytest.mark.parametrize(
    "job",
    [
        summary_jobs.hourly_summary_rows,
        report_jobs.repeat_callers,
        report_jobs.caller_sessions,
        report_jobs.qa_sample_per_agent,
        report_jobs.staffing_requirement,
        report_jobs.data_quality_profile,
        report_jobs.volume_anomalies,
    ],
)
def test_no_python_in_the_plan(spark, folder, job):
    text = plan_text(job(spark, folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_full_load_single_shuffle_before_write(spark, folder):
    text = plan_text(summary_jobs.hourly_summary_rows(spark, folder))
    assert text.count("Exchange hashpartitioning") == 1
    assert "PushedFilters: [IsNotNull(status), Not(EqualTo(status,RECORDING))]" in text


def _batch_jobs():
    jobs = []
    for module in (report_jobs, summary_jobs, operator_jobs, export_jobs):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "tables_dir"):
                    jobs.append((module.__name__.rsplit(".", 1)[-1], name, fn))
    return jobs


LAZY_JOBS = [j for j in _batch_jobs() if not j[1].startswith(("run_", "full_load", "ingest", "merge", "stage"))]


@pytest.mark.parametrize("module,name,job", LAZY_JOBS, ids=[f"{m}.{n}" for m, n, _ in LAZY_JOBS])
def test_no_pairwise_joins_or_python(spark, folder, module, name, job):
    text = plan_text(job(spark, folder))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in text, f"{module}.{name} plans {node}"

"""Load jobs that maintain the stored hourly summary.

* ``full_load`` rebuilds the whole table from every ticket.
* ``incremental_load`` recomputes a lookback window floored to the hour and
  replaces every stored row from that hour on (safe to rerun).
* ``incremental_load_by_keys`` reproduces the legacy refresh: an unaligned
  threshold, eight coarse ranges, delete-by-matching-keys, then insert.
* ``backfill_dates`` rebuilds a chosen range of call dates.
* ``repair_late_hours`` recomputes only the hours touched by late tickets.

Every job returns a ``LoadAudit``. Counts are gathered with ``Observation``
during the write itself, so auditing costs no extra pass over the tickets.
Observed counts are per task attempt: if a stage is re-run after an executor
is lost they can exceed the data, whereas rows written are counted from the
written table.
Partial jobs touch only the call_date partitions they replace; the target is
read with partition filters, so untouched dates are never scanned.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import os

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from switchboard.functions.calls import kept_call, local_now, ntz_micros
from switchboard.operators.base import base_master, kept_calls
from switchboard.operators.refresh import deleted_by_keys, matching_keys_condition
from switchboard.operators.summary import hourly_summary, legacy_summary
from switchboard.schemas import COARSE_BUCKETS, FINE_BUCKETS, LEGACY_SUMMARY_SCHEMA, SUMMARY_SCHEMA
from switchboard.session import remove_run_folder, run_folder
from switchboard.sources.summary_store import (
    date_literal,
    distinct_dates,
    empty_dates,
    overwrite_dates,
    publish_dates,
    read_summary,
    stage_rows,
    stored_dates,
)

DEFAULT_HOURS_BACK = 2


@dataclasses.dataclass
class LoadAudit:
    """What a load read, summarised, deleted and wrote."""

    job: str
    target: str
    rows_read: int = 0
    rows_kept: int = 0
    summary_rows: int = 0
    rows_deleted: int = 0
    rows_inserted: int = 0
    rows_written: int = 0
    ticket_rows: int = 0
    duplicate_client_ids: int = 0
    extra_join_rows: int = 0
    touched_hours: int = 0
    skipped: bool = False
    threshold: dt.datetime | None = None
    emptied_dates: list = dataclasses.field(default_factory=list)

    def as_row(self) -> dict:
        return dataclasses.asdict(self)


def ntz_literal(value: dt.datetime) -> F.Column:
    """A zone-less timestamp literal, independent of the session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def floor_hour(value: dt.datetime) -> dt.datetime:
    return value.replace(minute=0, second=0, microsecond=0)


def duplicate_client_id_count(clients: DataFrame) -> int:
    """Distinct client ids listed more than once (they multiply ticket rows)."""
    return clients.groupBy("client_id").count().where(F.col("count") > 1).count()


def _observed(obs: Observation) -> dict:
    """Observed values; none when the optimizer removed the observed plan as provably empty."""
    try:
        return obs.get
    except Py4JJavaError as error:
        # Spark then has a row without columns, which it can't convert.
        if "toPyRow" not in str(error):
            raise
        return {}


def _metric(obs: Observation, name: str) -> int:
    """An observed count; 0 over no rows."""
    return int(_observed(obs).get(name) or 0)


def full_load(
    spark: SparkSession,
    tickets: DataFrame,
    clients: DataFrame,
    target_path: str,
) -> LoadAudit:
    """Rebuilds the whole summary (fourteen ranges) and replaces the stored table.

    The summary is written once. Spark moves the new dates into place only when
    all tasks have ended, so a failure while aggregating leaves the stored table
    as it was; dates without calls are emptied afterwards. An empty source leaves
    an empty table. The audit reports rows read after the client join, rows kept
    after the status filter, summary rows written, and client ids listed more
    than once.
    """
    source_obs = Observation("tickets_read")
    read_obs = Observation("full_load_read")
    write_obs = Observation("full_load_written")
    observed_tickets = tickets.observe(source_obs, F.count(F.lit(1)).alias("ticket_rows"))
    base = base_master(observed_tickets, clients).observe(
        read_obs,
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(kept_call()).alias("rows_kept"),
    )
    summary = hourly_summary(kept_calls(base)).observe(
        write_obs,
        F.count(F.lit(1)).alias("rows"),
        F.collect_set("call_date").alias("dates"),
        F.count_if(F.col("call_date").isNull()).alias("undated"),
    )
    prior_dates = stored_dates(spark, target_path)
    overwrite_dates(summary.select(*SUMMARY_SCHEMA.fieldNames()).hint("rebalance", "call_date"), target_path)
    written = {*(_observed(write_obs).get("dates") or []), *([None] if _metric(write_obs, "undated") else [])}
    stale = [d for d in prior_dates if d not in written]
    empty_dates(spark, target_path, stale, SUMMARY_SCHEMA)
    audit = LoadAudit(job="full_load", target=target_path, emptied_dates=stale)
    audit.ticket_rows = _metric(source_obs, "ticket_rows")
    audit.rows_read = _metric(read_obs, "rows_read")
    audit.rows_kept = _metric(read_obs, "rows_kept")
    audit.summary_rows = _metric(write_obs, "rows")
    # Counted from the table, so a stage that is run again after a lost executor cannot inflate it.
    audit.rows_written = audit.rows_inserted = read_summary(spark, target_path).count()
    audit.duplicate_client_ids = duplicate_client_id_count(clients)
    audit.extra_join_rows = audit.rows_read - audit.ticket_rows
    return audit


def _observed_fresh(window: DataFrame, clients: DataFrame, buckets, with_rollup_columns: bool):
    read_obs = Observation("refresh_read")
    fresh_obs = Observation("refresh_fresh")
    base = base_master(window, clients).observe(read_obs, F.count(F.lit(1)).alias("rows_read"))
    fresh = hourly_summary(kept_calls(base), buckets, with_rollup_columns).observe(
        fresh_obs, F.count(F.lit(1)).alias("rows")
    )
    return fresh, read_obs, fresh_obs


def _replace(
    spark: SparkSession,
    audit: LoadAudit,
    target_path: str,
    affected_prior: DataFrame,
    removed: F.Column | None,
    fresh: DataFrame,
    schema,
    staging_path: str | None,
) -> None:
    """Stages carried-over rows plus fresh rows, then publishes the affected dates.

    ``removed`` marks the affected stored rows being replaced; None replaces
    all of them.
    """
    affected_dates = distinct_dates(affected_prior)
    if removed is None:
        audit.rows_deleted = affected_prior.count()
        merged = fresh.select(*schema.fieldNames())
    else:
        delete_obs = Observation("refresh_deleted")
        observed_prior = affected_prior.observe(delete_obs, F.count_if(removed).alias("deleted"))
        carried = observed_prior.where(~removed).select(*schema.fieldNames())
        merged = carried.unionByName(fresh.select(*schema.fieldNames()))
    own = None if staging_path else run_folder(spark, "staging")
    staged = stage_rows(merged, staging_path or own, schema)
    staged_dates = distinct_dates(staged)
    affected = list(dict.fromkeys(affected_dates + staged_dates))
    audit.emptied_dates = publish_dates(spark, staged, target_path, affected, schema, set(staged_dates))
    if own:
        remove_run_folder(spark, own)
    if removed is not None:
        audit.rows_deleted = _metric(delete_obs, "deleted")


def incremental_load(
    spark: SparkSession,
    tickets: DataFrame,
    clients: DataFrame,
    target_path: str,
    as_of: dt.datetime | None = None,
    hours_back: int = DEFAULT_HOURS_BACK,
    staging_path: str | None = None,
    time_zone: str = "UTC",
) -> LoadAudit:
    """Refreshes the summary from ``as_of - hours_back`` floored to the hour.

    Without ``as_of`` the current time in the call center's ``time_zone`` is
    taken, once.

    Every stored row from that hour on is replaced by the summary of tickets
    starting between the threshold and ``as_of``; earlier hours and NULL dates
    are kept. When no ticket starts at or after the threshold the target is
    left untouched.
    Rerunning with the same ``as_of`` gives the same table.
    """
    as_of = as_of or local_now(time_zone)
    threshold = floor_hour(as_of - dt.timedelta(hours=hours_back))
    audit = LoadAudit(job="incremental_load", target=target_path, threshold=threshold)
    from_threshold = tickets.where(F.col("start_time") >= ntz_literal(threshold))
    if from_threshold.isEmpty():
        audit.skipped = True
        return audit
    window = from_threshold.where(F.col("start_time") <= ntz_literal(as_of))
    fresh, read_obs, fresh_obs = _observed_fresh(window, clients, FINE_BUCKETS, True)
    prior = read_summary(spark, target_path, SUMMARY_SCHEMA)
    first_day = threshold.date()
    affected_prior = prior.where(F.col("call_date") >= date_literal(first_day))
    removed = ~((F.col("call_date") == date_literal(first_day)) & (F.col("call_hour") < F.lit(threshold.hour)))
    _replace(spark, audit, target_path, affected_prior, removed, fresh, SUMMARY_SCHEMA, staging_path)
    audit.rows_read = _metric(read_obs, "rows_read")
    audit.summary_rows = audit.rows_inserted = _metric(fresh_obs, "rows")
    return audit


def incremental_load_by_keys(
    spark: SparkSession,
    tickets: DataFrame,
    clients: DataFrame,
    target_path: str,
    as_of: dt.datetime,
    hours_back: int = DEFAULT_HOURS_BACK,
    staging_path: str | None = None,
) -> LoadAudit:
    """The legacy refresh, kept for comparison and migration.

    Tickets from ``as_of - hours_back`` (not aligned, no upper bound) are
    summarised with the eight coarse ranges; stored rows matching a fresh row
    on the eight keys (plain equality, stored NULL names read as 'N/A') are
    deleted and all fresh rows inserted. NULL keys never match, so their
    groups duplicate, and hours cut mid-way lose earlier calls.
    """
    threshold = as_of - dt.timedelta(hours=hours_back)
    audit = LoadAudit(job="incremental_load_by_keys", target=target_path, threshold=threshold)
    window = tickets.where(F.col("start_time") >= ntz_literal(threshold))
    if window.isEmpty():
        audit.skipped = True
        return audit
    fresh, read_obs, fresh_obs = _observed_fresh(window, clients, COARSE_BUCKETS, False)
    scratch = run_folder(spark, "legacy-refresh")
    staged_fresh = stage_rows(fresh, os.path.join(scratch, "fresh"), LEGACY_SUMMARY_SCHEMA)
    prior = read_summary(spark, target_path, LEGACY_SUMMARY_SCHEMA)
    affected_prior = prior.where(F.col("call_date") >= date_literal(threshold.date()))
    keys = staged_fresh.select(*[F.col(k).alias(f"fresh_{k}") for k in LEGACY_SUMMARY_SCHEMA.fieldNames()[:8]])
    cond = matching_keys_condition(affected_prior, keys)
    marked = affected_prior.join(
        keys.select(*keys.columns, F.lit(True).alias("fresh_match")).dropDuplicates(keys.columns), cond, "left"
    )
    marked = marked.select(*affected_prior.columns, F.coalesce("fresh_match", F.lit(False)).alias("matched"))
    delete_obs = Observation("legacy_deleted")
    observed = marked.observe(delete_obs, F.count_if(F.col("matched")).alias("deleted"))
    merged_prior = observed.where(~F.col("matched")).drop("matched")
    affected_dates = distinct_dates(affected_prior)
    merged = merged_prior.unionByName(staged_fresh)
    staged = stage_rows(merged, staging_path or os.path.join(scratch, "merged"), LEGACY_SUMMARY_SCHEMA)
    staged_dates = distinct_dates(staged)
    affected = list(dict.fromkeys(affected_dates + staged_dates))
    audit.emptied_dates = publish_dates(spark, staged, target_path, affected, LEGACY_SUMMARY_SCHEMA, set(staged_dates))
    remove_run_folder(spark, scratch)
    audit.rows_deleted = _metric(delete_obs, "deleted")
    audit.rows_read = _metric(read_obs, "rows_read")
    audit.summary_rows = audit.rows_inserted = _metric(fresh_obs, "rows")
    return audit


def backfill_dates(
    spark: SparkSession,
    tickets: DataFrame,
    clients: DataFrame,
    target_path: str,
    first_date: dt.date,
    last_date: dt.date,
    staging_path: str | None = None,
) -> LoadAudit:
    """Rebuilds the summary for call dates in [first_date, last_date] only.

    Other dates, and the NULL date, keep their rows; dates in the range that
    end up with no calls are emptied.
    """
    audit = LoadAudit(job="backfill_dates", target=target_path)
    start = dt.datetime.combine(first_date, dt.time())
    end = dt.datetime.combine(last_date + dt.timedelta(days=1), dt.time())
    window = tickets.where((F.col("start_time") >= ntz_literal(start)) & (F.col("start_time") < ntz_literal(end)))
    fresh, read_obs, fresh_obs = _observed_fresh(window, clients, FINE_BUCKETS, True)
    prior = read_summary(spark, target_path, SUMMARY_SCHEMA)
    affected_prior = prior.where(
        (F.col("call_date") >= date_literal(first_date)) & (F.col("call_date") <= date_literal(last_date))
    )
    _replace(spark, audit, target_path, affected_prior, None, fresh, SUMMARY_SCHEMA, staging_path)
    audit.rows_read = _metric(read_obs, "rows_read")
    audit.summary_rows = audit.rows_inserted = _metric(fresh_obs, "rows")
    return audit


def repair_late_hours(
    spark: SparkSession,
    tickets: DataFrame,
    clients: DataFrame,
    target_path: str,
    since: dt.datetime,
    staging_path: str | None = None,
) -> LoadAudit:
    """Recomputes only the hours touched by tickets that arrived at or after ``since``.

    A touched hour is the call hour of a late ticket's start_time; a late
    ticket without a start_time touches the NULL hour. Stored rows of touched
    hours are replaced by the summary of all tickets in those hours, whatever
    their arrival time; untouched hours keep their rows, so the result equals
    a full rebuild.
    """
    audit = LoadAudit(job="repair_late_hours", target=target_path, threshold=since)
    touched = (
        tickets.where(F.col("create_date") >= ntz_literal(since))
        .select(F.to_date("start_time").alias("t_date"), F.hour("start_time").alias("t_hour"))
        .distinct()
    )
    scratch = run_folder(spark, "touched_hours")
    touched = stage_rows_plain(touched, scratch)
    audit.touched_hours = touched.count()
    if audit.touched_hours == 0:
        remove_run_folder(spark, scratch)
        audit.skipped = True
        return audit
    recompute_hours(spark, audit, tickets, clients, target_path, touched, staging_path)
    remove_run_folder(spark, scratch)
    return audit


def recompute_hours(
    spark: SparkSession,
    audit: LoadAudit,
    tickets: DataFrame,
    clients: DataFrame,
    target_path: str,
    touched: DataFrame,
    staging_path: str | None = None,
) -> None:
    """Replaces the stored rows of the ``touched`` hours (``t_date``, ``t_hour``) by the summary of all their tickets.

    ``touched`` must be small and cheap to read. Only the dates it names are read and rewritten.
    """
    # Few dates, and never more than the calendar holds; both scans are cut to them.
    dates = [r[0] for r in touched.select("t_date").distinct().collect()]
    hour_of = F.to_date("start_time").eqNullSafe(F.col("t_date")) & F.hour("start_time").eqNullSafe(F.col("t_hour"))
    window = tickets.where(_starts_on(dates)).join(touched, hour_of, "left_semi")
    fresh, read_obs, fresh_obs = _observed_fresh(window, clients, FINE_BUCKETS, True)
    prior = read_summary(spark, target_path, SUMMARY_SCHEMA)
    affected_prior = prior.where(_one_of_dates("call_date", dates))
    flagged = affected_prior.join(
        touched.select("t_date", "t_hour", F.lit(True).alias("touched")),
        F.col("call_date").eqNullSafe(F.col("t_date")) & F.col("call_hour").eqNullSafe(F.col("t_hour")),
        "left",
    ).select(*SUMMARY_SCHEMA.fieldNames(), F.coalesce("touched", F.lit(False)).alias("touched"))
    _replace(spark, audit, target_path, flagged, F.col("touched"), fresh, SUMMARY_SCHEMA, staging_path)
    audit.rows_read = _metric(read_obs, "rows_read")
    audit.summary_rows = audit.rows_inserted = _metric(fresh_obs, "rows")


def _one_of_dates(column: str, dates: list[dt.date | None]) -> F.Column:
    known = F.col(column).isin([date_literal(d) for d in dates if d is not None])
    return known | F.col(column).isNull() if None in dates else known


def _starts_on(dates: list[dt.date | None]) -> F.Column:
    """Tickets that start on one of the dates, as ranges of start_time that reach the scan."""
    chosen = F.col("start_time").isNull() if None in dates else F.lit(False)
    days = sorted(d for d in dates if d is not None)
    firsts = [d for d in days if d - dt.timedelta(days=1) not in days]
    lasts = [d for d in days if d + dt.timedelta(days=1) not in days]
    for first, last in zip(firsts, lasts):
        start, end = (dt.datetime.combine(d, dt.time()) for d in (first, last + dt.timedelta(days=1)))
        chosen = chosen | ((F.col("start_time") >= ntz_literal(start)) & (F.col("start_time") < ntz_literal(end)))
    return chosen


def stage_rows_plain(rows: DataFrame, path: str) -> DataFrame:
    """Writes a small helper result once and reads it back (cuts its lineage)."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def summary_target(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for a summary table written by one run."""
    return os.path.join(run_folder(spark, purpose), "call_metrics_summary")


def legacy_deleted_rows(
    stored: DataFrame, tickets: DataFrame, clients: DataFrame, as_of: dt.datetime, hours_back: int = DEFAULT_HOURS_BACK
) -> DataFrame:
    """Stored legacy rows the key-matching refresh at ``as_of`` would delete."""
    threshold = as_of - dt.timedelta(hours=hours_back)
    fresh = legacy_summary(tickets.where(F.col("start_time") >= ntz_literal(threshold)), clients)
    return deleted_by_keys(stored, fresh)


def skip_empty_window(
    tickets: DataFrame,
    first_refresh: dt.datetime,
    last_refresh: dt.datetime,
    every: dt.timedelta = dt.timedelta(minutes=5),
    hours_back: int = DEFAULT_HOURS_BACK,
) -> DataFrame:
    """For each planned refresh time r, the tickets starting at or after r - hours_back.

    A ticket counts for every refresh whose threshold it reaches, i.e. for
    refreshes 0..k with k = floor((start - first threshold) / every). Tickets
    are counted per k (an aggregate, no join against the schedule) and each
    refresh sums the counts of k at or above its own index.
    """
    spark = tickets.sparkSession
    step = int(every.total_seconds() * 1_000_000)
    count = int((last_refresh - first_refresh) / every) + 1
    first_threshold = first_refresh - dt.timedelta(hours=hours_back)
    base = int((first_threshold - dt.datetime(1970, 1, 1)).total_seconds()) * 1_000_000
    k = F.least(F.floor((ntz_micros("start_time") - F.lit(base)) / F.lit(step)), F.lit(count - 1))
    per_k = (
        tickets.where(F.col("start_time") >= ntz_literal(first_threshold))
        .groupBy(k.cast("int").alias("k"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    schedule = spark.range(count).select(F.col("id").cast("int").alias("i"))
    times = F.lit(first_refresh.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz") + F.make_dt_interval(
        secs=F.col("i") * F.lit(every.total_seconds())
    )
    with_counts = schedule.join(per_k, F.col("k") == F.col("i"), "left").select(
        "i", F.coalesce("n", F.lit(0)).alias("n")
    )
    suffix = Window.partitionBy().orderBy(F.col("i").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    window_rows = F.sum("n").over(suffix)
    return with_counts.select(
        times.alias("refresh_time"), window_rows.cast("long").alias("window_rows")
    ).withColumn("will_write", F.col("window_rows") > 0)

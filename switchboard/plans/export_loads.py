"""From a dialer export to the dashboards: validate lines, merge tickets, refresh the summary hours they change."""

from __future__ import annotations

import dataclasses
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.plans.loads import LoadAudit, recompute_hours, stage_rows_plain
from switchboard.schemas import TICKET_COLUMNS, TICKETS_SCHEMA
from switchboard.session import remove_run_folder, run_folder
from switchboard.sources.dialer_export import ingest_dialer_export, merge_export


@dataclasses.dataclass
class ExportLoadAudit:
    """What became of an export's lines. ``tickets_path`` and ``quarantine_path`` hold the tables written."""

    lines_read: int
    lines_quarantined: int
    tickets_added: int
    tickets_revised: int
    hours_recomputed: int
    tickets_path: str
    quarantine_path: str
    summary: LoadAudit


def changed_tickets(tickets: DataFrame, merged: DataFrame, exported: DataFrame) -> DataFrame:
    """Tickets that ``exported`` rows added or revised: ``ticket_id``, ``added``, ``old_start`` and ``new_start``.

    Only exported ticket ids are looked up in the two states of the table. A ticket
    exported as it was already stored isn't a change. Of each row only its id, its first
    columns and a hash of all columns are shuffled, as both tables are large and wide.
    """
    ids = exported.select(F.col("ticket_id").alias("exported_id")).distinct()
    # Null columns don't alter a hash, so it also covers which ones are null.
    row_hash = F.xxhash64(*TICKET_COLUMNS, *[F.col(c).isNull() for c in TICKET_COLUMNS])
    version = F.struct("client_id", "create_date", "start_time", row_hash.alias("row_hash"))

    def versions(rows: DataFrame) -> DataFrame:
        # The ids are distinct, so this keeps each row once. Spark would move a semi-join below the hash, to whole rows.
        short = rows.select("ticket_id", version.alias("version"))
        return short.join(ids, F.col("ticket_id").eqNullSafe(F.col("exported_id"))).drop("exported_id")

    old = versions(tickets).groupBy(F.col("ticket_id").alias("old_id")).agg(F.max("version").alias("old"))
    new = versions(merged).withColumnRenamed("version", "new")
    both = new.join(old, F.col("ticket_id").eqNullSafe(F.col("old_id")), "left")
    return both.where(~F.col("new").eqNullSafe(F.col("old"))).select(
        "ticket_id",
        F.col("old").isNull().alias("added"),
        F.col("old.start_time").alias("old_start"),
        F.col("new.start_time").alias("new_start"),
    )


def load_export(
    spark: SparkSession, lines: DataFrame, tickets: DataFrame, clients: DataFrame, summary_path: str, out_dir: str
) -> ExportLoadAudit:
    """Brings the ticket table and its stored summary up to date with an export.

    Valid lines are merged into ``tickets`` (the newest version of each ticket wins)
    and written to ``out_dir`` as the new ticket table; rejected lines are quarantined
    there with a reason. A new or revised ticket changes the summary hour of its start,
    and a revised one also the hour that it started in before; those hours are
    recomputed from the merged tickets, and only their dates rewritten. A missing
    start time is an hour of its own.

    ``summary_path`` must hold the summary of ``tickets``. Loading the same export
    again, on top of the new ticket table and into another ``out_dir``, changes nothing.
    """
    report = ingest_dialer_export(spark, lines, out_dir)
    exported = spark.read.parquet(report.tickets_path)
    tickets_path = os.path.join(out_dir, "merged_tickets")
    merge_export(tickets, exported).write.parquet(tickets_path)
    merged = spark.read.schema(TICKETS_SCHEMA).parquet(tickets_path)

    scratch = run_folder(spark, "export-load")
    changed = stage_rows_plain(changed_tickets(tickets, merged, exported), os.path.join(scratch, "changed"))
    starts = changed.select(F.col("new_start").alias("start")).unionByName(
        changed.where("NOT added").select(F.col("old_start").alias("start"))
    )
    hours = starts.select(F.to_date("start").alias("t_date"), F.hour("start").alias("t_hour")).distinct()
    touched = stage_rows_plain(hours, os.path.join(scratch, "hours"))
    added, changes = changed.agg(F.count_if("added"), F.count("*")).first()
    summary = LoadAudit(job="load_export", target=summary_path, touched_hours=touched.count())
    if summary.touched_hours:
        recompute_hours(spark, summary, merged, clients, summary_path, touched)
    else:
        summary.skipped = True
    remove_run_folder(spark, scratch)
    return ExportLoadAudit(
        lines_read=lines.count(),
        lines_quarantined=report.quarantined,
        tickets_added=added,
        tickets_revised=changes - added,
        hours_recomputed=summary.touched_hours,
        tickets_path=tickets_path,
        quarantine_path=report.quarantine_path,
        summary=summary,
    )

"""Dialer export files: tab-separated ticket lines to typed tickets and a quarantine.

Each physical line arrives as (file_name, line_number, line). A line loses
one trailing carriage return and a leading byte-order mark; empty lines and
header lines (first field ``ticket_id``) are skipped. A data line must have
exactly 23 tab-separated fields in ticket-table order; ``\\N`` means NULL,
timestamps must be valid ``YYYY-MM-DD HH:MM:SS``, integers plain optionally
signed digits within range. Any other text is kept as written. Lines that
fail go to a quarantine with the first reason found.

Each line is cleaned and split once; the rest is a projection of built-in
expressions (regex match, ``try_cast``), so parsing runs inside whole-stage
code generation and scales with the number of lines.
"""

from __future__ import annotations

import dataclasses
import os

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from switchboard.schemas import NO_AGENT, TICKET_COLUMNS, TICKET_FIELDS

HEADER_FIRST_FIELD = "ticket_id"
FIELD_SEPARATOR = "\t"
BYTE_ORDER_MARK = "\ufeff"
TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
EXPORT_COLUMNS = TICKET_COLUMNS + ["file_name", "line_number"]
QUARANTINE_COLUMNS = ["file_name", "line_number", "line", "reason"]


def clean_line(line: str = "line") -> Column:
    """The line without one trailing carriage return and a leading byte-order mark."""
    text = F.col(line)
    no_cr = F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)
    return F.regexp_replace(no_cr, f"^{BYTE_ORDER_MARK}", "")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Adds ``text`` (cleaned line), ``fields`` and ``kind``: empty, header or data.

    Exploding an array of one element makes Spark clean and split each line once. As plain
    expressions they would be copied into later filters, once for each use of a field.
    """
    cleaned = lines.select("*", F.explode(F.array(clean_line())).alias("text"))
    with_text = cleaned.select("*", F.explode(F.array(F.split("text", FIELD_SEPARATOR, -1))).alias("fields"))
    kind = (
        F.when(F.col("text") == "", F.lit("empty"))
        .when(F.col("fields")[0] == HEADER_FIRST_FIELD, F.lit("header"))
        .otherwise(F.lit("data"))
    )
    return with_text.withColumn("kind", kind)


def _field(i: int) -> Column:
    raw = F.get(F.col("fields"), i)
    return F.when(raw == F.lit(NO_AGENT), F.lit(None).cast("string")).otherwise(raw)


def _typed(i: int, dtype: T.DataType) -> tuple[Column, Column]:
    """(value, is_valid) of field i converted to ``dtype``; NULL is valid."""
    raw = _field(i)
    if isinstance(dtype, T.TimestampNTZType):
        value = F.when(raw.rlike(TIMESTAMP_PATTERN), raw.try_cast("timestamp_ntz"))
        return value, raw.isNull() | value.isNotNull()
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        name = "bigint" if isinstance(dtype, T.LongType) else "int"
        converted = raw.try_cast(name)
        ok = raw.isNull() | (raw.rlike(INTEGER_PATTERN) & converted.isNotNull())
        return F.when(ok, converted), ok
    return raw, F.lit(True)


def parse_export_lines(lines: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """Every data line with its typed ticket columns, ``valid`` and ``reason``.

    ``classified`` may pass the lines already run through ``classify_lines``.
    """
    data = (classified if classified is not None else classify_lines(lines)).where(F.col("kind") == "data")
    typed = []
    checks = []
    for i, (name, dtype) in enumerate(TICKET_FIELDS):
        value, ok = _typed(i, dtype)
        typed.append(value.alias(name))
        checks.append((name, dtype, ok))
    count_ok = F.size("fields") == len(TICKET_FIELDS)
    reason = F.when(~count_ok, F.concat(F.lit("field_count:"), F.size("fields").cast("string")))
    for name, dtype, ok in checks:
        if isinstance(dtype, T.StringType):
            continue
        label = "bad_timestamp" if isinstance(dtype, T.TimestampNTZType) else "bad_integer"
        reason = reason.when(~ok, F.lit(f"{label}:{name}"))
    return data.select(
        *typed,
        "file_name",
        "line_number",
        "line",
        reason.alias("reason"),
    ).withColumn("valid", F.col("reason").isNull())


def valid_tickets(parsed: DataFrame) -> DataFrame:
    """Accepted lines as ticket rows; a file delivered twice gives its rows once."""
    return parsed.where(F.col("valid")).select(*EXPORT_COLUMNS).dropDuplicates()


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("valid")).select(*QUARANTINE_COLUMNS).dropDuplicates()


def export_tickets(parsed: DataFrame) -> DataFrame:
    """Distinct accepted ticket rows without their file position."""
    return valid_tickets(parsed).select(*TICKET_COLUMNS).dropDuplicates()


@dataclasses.dataclass
class IngestReport:
    valid: int
    skipped: int
    quarantined: int
    tickets_path: str
    quarantine_path: str


def ingest_dialer_export(spark: SparkSession, lines: DataFrame, out_dir: str) -> IngestReport:
    """Writes accepted tickets and quarantined lines as two Parquet tables.

    The parsed lines are written once to a staging table, so the raw lines are
    scanned and parsed a single time for both outputs and the counts; skipped
    lines are counted during that same pass.
    """
    skipped_obs = Observation("export_skipped")
    classified = classify_lines(lines).observe(skipped_obs, F.count_if(F.col("kind") != "data").alias("skipped"))
    parsed_path = os.path.join(out_dir, "parsed_lines")
    parsed = parse_export_lines(lines, classified)
    # Only rejected lines are needed as text.
    parsed.withColumn("line", F.when(~F.col("valid"), F.col("line"))).write.mode("overwrite").parquet(parsed_path)
    skipped = int(skipped_obs.get.get("skipped") or 0)
    parsed = spark.read.parquet(parsed_path)
    tickets_path = os.path.join(out_dir, "export_tickets")
    quarantine_path = os.path.join(out_dir, "quarantine")
    valid_tickets(parsed).write.mode("overwrite").parquet(tickets_path)
    quarantined_lines(parsed).write.mode("overwrite").parquet(quarantine_path)
    valid = spark.read.parquet(tickets_path).count()
    quarantined = spark.read.parquet(quarantine_path).count()
    return IngestReport(valid, skipped, quarantined, tickets_path, quarantine_path)


def merge_export(tickets: DataFrame, export_rows: DataFrame) -> DataFrame:
    """Upserts export tickets into the ticket table, one row per ticket id.

    The latest create_date wins; on equal create_date an export row beats a
    table row, then the greatest file name (by code point), then the greatest
    line number. Identical rows collapse. The winner is found with one
    ``max`` over a struct per ticket id, which Spark combines map-side.
    """
    table_side = tickets.select(
        *TICKET_COLUMNS,
        F.lit(0).alias("from_export"),
        F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("long").alias("line_number"),
    )
    export_side = export_rows.select(*TICKET_COLUMNS, F.lit(1).alias("from_export"), "file_name", "line_number")
    candidates = table_side.unionByName(export_side)
    ranked = F.struct(
        "create_date", "from_export", "file_name", "line_number", *[c for c in TICKET_COLUMNS if c != "create_date"]
    )
    best = candidates.groupBy("ticket_id").agg(F.max(ranked).alias("best"))
    return best.select(*[F.col(f"best.{c}").alias(c) if c != "ticket_id" else F.col("ticket_id") for c in TICKET_COLUMNS])


def revision_changes(tickets: DataFrame, export_rows: DataFrame) -> DataFrame:
    """For distinct export rows revising a stored ticket, the columns that changed. Repeated rows count once."""
    revisions = export_rows.select(*TICKET_COLUMNS).dropDuplicates()
    revised = tickets.join(revisions.select("ticket_id").distinct(), "ticket_id", "left_semi")
    stored = revised.dropDuplicates(["ticket_id"]).select(*[F.col(c).alias(f"old_{c}") for c in TICKET_COLUMNS])
    joined = revisions.join(stored, revisions["ticket_id"] == stored["old_ticket_id"])
    changed = F.array_compact(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"old_{c}")), F.lit(c)) for c in TICKET_COLUMNS])
    )
    return joined.select(
        "ticket_id",
        F.col("create_date").alias("new_create_date"),
        F.col("old_create_date"),
        changed.alias("changed_columns"),
    )


def file_inventory(lines: DataFrame) -> DataFrame:
    """Per export file: deliveries, lines, distinct lines, valid and invalid lines, CRLF use."""
    classified = classify_lines(lines)
    per_file = classified.groupBy("file_name").agg(
        F.count_if(F.col("kind") == "header").alias("deliveries"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("line_number", "line").alias("distinct_lines"),
        F.max(F.col("line").endswith("\r")).alias("has_crlf"),
    )
    parsed = parse_export_lines(lines).select("file_name", "line_number", "line", "valid").dropDuplicates(
        ["file_name", "line_number", "line"]
    )
    verdicts = parsed.groupBy("file_name").agg(
        F.count_if("valid").alias("valid"), F.count_if(~F.col("valid")).alias("invalid")
    )
    joined = per_file.join(verdicts, "file_name", "left")
    return joined.select(
        "file_name",
        "deliveries",
        "lines",
        "distinct_lines",
        F.coalesce("valid", F.lit(0)).cast("long").alias("valid"),
        F.coalesce("invalid", F.lit(0)).cast("long").alias("invalid"),
        "has_crlf",
    )


# Reference statements (DuckDB) of the export jobs above, over the raw lines.
def _duck_field(i: int) -> str:
    return f"CASE WHEN f[{i + 1}] = '\\N' THEN NULL ELSE f[{i + 1}] END"


def _duck_value_and_check(i: int, dtype: T.DataType) -> tuple[str, str]:
    v = _duck_field(i)
    if isinstance(dtype, T.TimestampNTZType):
        ok = (
            f"({v} IS NULL OR (regexp_full_match({v}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
            f"AND try_strptime({v}, '%Y-%m-%d %H:%M:%S') IS NOT NULL))"
        )
        return f"try_strptime({v}, '%Y-%m-%d %H:%M:%S')", ok
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        sql_type = "BIGINT" if isinstance(dtype, T.LongType) else "INTEGER"
        ok = f"({v} IS NULL OR (regexp_full_match({v}, '[+-]?\\d+') AND TRY_CAST({v} AS {sql_type}) IS NOT NULL))"
        return f"TRY_CAST({v} AS {sql_type})", ok
    return v, "true"


_PARTS = [_duck_value_and_check(i, t) for i, (_, t) in enumerate(TICKET_FIELDS)]
PARSED_LINES_SQL = (
    "WITH l AS (SELECT file_name, line_number, line, "
    "regexp_replace(regexp_replace(line, '\\r$', ''), '^' || chr(65279), '') AS text FROM dialer_export_lines), "
    "d AS (SELECT *, string_split(text, chr(9)) AS f FROM l WHERE text <> '' AND string_split(text, chr(9))[1] <> 'ticket_id') "
    "SELECT "
    + ", ".join(f"{value} AS {name}" for (value, _), (name, _) in zip(_PARTS, TICKET_FIELDS))
    + ", file_name, line_number, line, (len(f) = 23 AND "
    + " AND ".join(ok for _, ok in _PARTS)
    + ") AS valid FROM d"
)
INGEST_DIALER_EXPORT_SQL = (
    f"SELECT DISTINCT {', '.join(EXPORT_COLUMNS)} FROM ({PARSED_LINES_SQL}) p WHERE valid"
)
QUARANTINED_LINES_SQL = f"SELECT DISTINCT file_name, line_number, line FROM ({PARSED_LINES_SQL}) p WHERE NOT valid"
MERGE_DIALER_EXPORT_SQL = (
    f"WITH e AS ({INGEST_DIALER_EXPORT_SQL}), c AS ("
    f"SELECT {', '.join(TICKET_COLUMNS)}, 0 AS from_export, NULL::VARCHAR AS file_name, NULL::BIGINT AS line_number "
    f"FROM call_tickets UNION ALL SELECT {', '.join(TICKET_COLUMNS)}, 1, file_name, line_number FROM e), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY create_date DESC, from_export DESC, "
    "file_name DESC NULLS LAST, line_number DESC NULLS LAST) AS rn FROM c) "
    f"SELECT {', '.join(TICKET_COLUMNS)} FROM r WHERE rn = 1"
)
EXPORT_REVISION_CHANGES_SQL = (
    f"WITH e AS (SELECT DISTINCT {', '.join(TICKET_COLUMNS)} FROM ({INGEST_DIALER_EXPORT_SQL}) x), "
    "o AS (SELECT * FROM call_tickets QUALIFY row_number() OVER (PARTITION BY ticket_id) = 1) "
    "SELECT e.ticket_id, e.create_date AS new_create_date, o.create_date AS old_create_date, list_filter(["
    + ", ".join(f"CASE WHEN e.{c} IS DISTINCT FROM o.{c} THEN '{c}' END" for c in TICKET_COLUMNS)
    + "], lambda x: x IS NOT NULL) AS changed_columns FROM e JOIN o ON e.ticket_id = o.ticket_id"
)
EXPORT_FILE_INVENTORY_SQL = (
    "WITH l AS (SELECT *, regexp_replace(regexp_replace(line, '\\r$', ''), '^' || chr(65279), '') AS text "
    "FROM dialer_export_lines), "
    "a AS (SELECT file_name, count(*) FILTER (WHERE text <> '' AND string_split(text, chr(9))[1] = 'ticket_id')::BIGINT "
    "AS deliveries, count(*)::BIGINT AS lines, count(DISTINCT (line_number, line))::BIGINT AS distinct_lines, "
    "bool_or(suffix(line, chr(13))) AS has_crlf FROM l GROUP BY file_name), "
    f"p AS (SELECT DISTINCT file_name, line_number, line, valid FROM ({PARSED_LINES_SQL}) x), "
    "v AS (SELECT file_name, count(*) FILTER (WHERE valid)::BIGINT AS valid, count(*) FILTER (WHERE NOT valid)::BIGINT "
    "AS invalid FROM p GROUP BY file_name) "
    "SELECT a.file_name, deliveries, lines, distinct_lines, coalesce(valid, 0)::BIGINT AS valid, "
    "coalesce(invalid, 0)::BIGINT AS invalid, has_crlf FROM a LEFT JOIN v ON a.file_name = v.file_name"
)

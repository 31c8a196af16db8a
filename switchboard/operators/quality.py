"""Feed-health checks on tickets and clients.

These explain what distorts the summary: unknown clients, repeated client
listings, duplicate deliveries, split agent names, merged campaign names,
labels cut at 255 characters and tickets breaking timing rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchboard.functions.calls import ntz_micros
from switchboard.schemas import DEFAULT_LABEL, LABEL_LENGTH, NO_AGENT, TICKET_COLUMNS, ZERO_ANSWER_TIME


def orphan_client_tickets(tickets: DataFrame, clients: DataFrame) -> DataFrame:
    """Tickets per client id that is NULL or absent from the client table."""
    known = clients.select("client_id").distinct()
    orphans = tickets.join(known, "client_id", "left_anti")
    return orphans.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
    )


def duplicate_client_ids(tickets: DataFrame, clients: DataFrame) -> DataFrame:
    """Client ids listed more than once and how many ticket rows each multiplies."""
    repeated = (
        clients.groupBy("client_id")
        .agg(F.count(F.lit(1)).alias("listings"), F.count_distinct("name").alias("distinct_names"))
        .where(F.col("listings") >= 2)
    )
    per_client = tickets.groupBy("client_id").agg(F.count(F.lit(1)).alias("tickets"))
    joined = repeated.join(per_client, "client_id", "left")
    ticket_rows = F.coalesce(F.col("tickets"), F.lit(0)).cast("long")
    return joined.select(
        "client_id",
        "listings",
        "distinct_names",
        ticket_rows.alias("tickets"),
        (ticket_rows * (F.col("listings") - 1)).alias("extra_rows"),
    )


# Values the dialer uses in place of data, per column; other columns have none.
SENTINELS = {
    "agent_id": NO_AGENT,
    "answer_time": ZERO_ANSWER_TIME,
    "agent_name": DEFAULT_LABEL,
    "client_id": "-1",
}


def data_quality_profile(tickets: DataFrame) -> DataFrame:
    """Rows, NULLs, sentinels and exact distinct values for every ticket column.

    The table is unpivoted to (column, value-as-text) pairs and counted per
    pair first, so low-cardinality columns collapse map-side before the shuffle.
    """
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in TICKET_COLUMNS)
    long = tickets.selectExpr(f"stack({len(TICKET_COLUMNS)}, {pairs}) AS (column_name, value)")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    sentinel = F.lit(False)
    for column, value in SENTINELS.items():
        sentinel = sentinel | ((F.col("column_name") == column) & (F.col("value") == F.lit(value)))
    profile = per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
        F.sum(F.when(sentinel, F.col("n")).otherwise(0)).alias("sentinel_count"),
        F.count("value").alias("distinct_count"),
    )
    columns = tickets.sparkSession.createDataFrame([(c,) for c in TICKET_COLUMNS], "column_name string")
    counts = ("rows", "null_count", "sentinel_count", "distinct_count")
    return columns.join(profile, "column_name", "left").select(
        "column_name", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts]
    )


def duplicate_ticket_rows(tickets: DataFrame) -> DataFrame:
    """Ticket ids delivered more than once; identical when every copy is equal.

    Repeated ids are found from the ids alone; only their rows are then
    compared. Copies are identical exactly when the least and greatest full
    row agree under Spark's total row ordering (NULL equal to NULL).
    """
    repeated = (
        tickets.groupBy("ticket_id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    )
    copies = tickets.join(repeated.select("ticket_id"), "ticket_id", "left_semi")
    row = F.struct(*[F.col(c) for c in TICKET_COLUMNS])
    compared = copies.groupBy("ticket_id").agg(F.min(row).alias("lo"), F.max(row).alias("hi"))
    return repeated.join(compared, "ticket_id").select(
        "ticket_id", "copies", F.col("lo").eqNullSafe(F.col("hi")).alias("identical")
    )


def agent_name_conflicts(tickets: DataFrame) -> DataFrame:
    """Agent ids carrying several spellings of their name."""
    named = tickets.where(F.col("agent_id").isNotNull() & F.col("agent_name").isNotNull())
    grouped = named.groupBy("agent_id").agg(
        F.array_sort(F.collect_set("agent_name")).alias("names"), F.count(F.lit(1)).alias("tickets")
    )
    return grouped.select("agent_id", F.size("names").cast("long").alias("name_count"), "names", "tickets").where(
        F.col("name_count") >= 2
    )


def campaign_name_collisions(tickets: DataFrame) -> DataFrame:
    """Campaign names used by several campaign ids (the summary merges them)."""
    named = tickets.where(F.col("campaign_name").isNotNull())
    grouped = named.groupBy("campaign_name").agg(
        F.array_sort(F.collect_set("campaign_id")).alias("campaign_ids"), F.count(F.lit(1)).alias("tickets")
    )
    return grouped.where(F.size("campaign_ids") >= 2)


def timing_rules() -> list[tuple[str, F.Column]]:
    """Timing rules in report order: (name, broken when)."""
    return [
        ("no_start", F.col("start_time").isNull()),
        ("no_end", F.col("end_time").isNull()),
        ("end_before_start", F.col("end_time") < F.col("start_time")),
        ("negative_talk", F.col("talk_time") < 0),
        ("no_talk", F.col("talk_time").isNull()),
        ("no_status", F.col("status").isNull()),
    ]


def ticket_rule_violations(tickets: DataFrame) -> DataFrame:
    """Every ticket row breaking at least one timing rule, with the rules it breaks."""
    broken = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in timing_rules()]))
    flagged = tickets.select("ticket_id", "start_time", "status", broken.alias("violations"))
    return flagged.where(F.size("violations") > 0)


def late_ticket_report(tickets: DataFrame, horizon_hours: int = 2) -> DataFrame:
    """Per call date, tickets that arrived after the refresh horizon."""
    timed = tickets.where(F.col("start_time").isNotNull())
    delay = ntz_micros("create_date") - ntz_micros("start_time")
    whole_seconds = ((delay - delay % F.lit(1_000_000)) / F.lit(1_000_000)).cast("long")
    return timed.groupBy(F.to_date("start_time").alias("call_date")).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(delay > F.lit(horizon_hours * 3_600_000_000)).alias("late"),
        F.max(whole_seconds).alias("max_delay_sec"),
    )


def label_truncation_report(tickets: DataFrame) -> DataFrame:
    """Names longer than 255 characters and the distinct originals each cut merges."""
    long = tickets.selectExpr("stack(2, 'agent_name', agent_name, 'campaign_name', campaign_name) AS (column_name, value)")
    over = long.where(F.length("value") > LABEL_LENGTH)
    return over.groupBy("column_name", F.substring("value", 1, LABEL_LENGTH).alias("label")).agg(
        F.count_distinct("value").alias("originals"), F.count(F.lit(1)).alias("tickets")
    )


# Reference statements (DuckDB) of the checks above, over the raw tables.
ORPHAN_CLIENT_TICKETS_SQL = (
    "SELECT client_id, count(*)::BIGINT AS tickets, min(start_time) AS first_start, max(start_time) AS last_start "
    "FROM call_tickets t WHERE NOT EXISTS (SELECT 1 FROM client_accounts c WHERE c.client_id = t.client_id) "
    "GROUP BY client_id"
)
DUPLICATE_CLIENT_IDS_SQL = (
    "WITH r AS (SELECT client_id, count(*)::BIGINT AS listings, count(DISTINCT name)::BIGINT AS distinct_names "
    "FROM client_accounts GROUP BY client_id HAVING count(*) >= 2), "
    "t AS (SELECT client_id, count(*)::BIGINT AS tickets FROM call_tickets GROUP BY client_id) "
    "SELECT r.client_id, listings, distinct_names, coalesce(tickets, 0)::BIGINT AS tickets, "
    "(coalesce(tickets, 0) * (listings - 1))::BIGINT AS extra_rows FROM r LEFT JOIN t ON r.client_id = t.client_id"
)
_PROFILE_SENTINELS = (
    "CASE column_name WHEN 'agent_id' THEN '\\N' WHEN 'answer_time' THEN '0000-00-00 00:00:00' "
    "WHEN 'agent_name' THEN 'N/A' WHEN 'client_id' THEN '-1' END"
)
DATA_QUALITY_PROFILE_SQL = (
    "WITH s AS (SELECT " + ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in TICKET_COLUMNS)
    + " FROM call_tickets), l AS (SELECT * FROM s UNPIVOT INCLUDE NULLS (value FOR column_name IN ("
    + ", ".join(TICKET_COLUMNS)
    + "))) "
    "SELECT column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE value IS NULL)::BIGINT AS null_count, "
    f"count(*) FILTER (WHERE value = {_PROFILE_SENTINELS})::BIGINT AS sentinel_count, "
    "count(DISTINCT value)::BIGINT AS distinct_count FROM l GROUP BY column_name"
)
DUPLICATE_TICKET_ROWS_SQL = (
    "SELECT ticket_id, count(*)::BIGINT AS copies, count(DISTINCT t) = 1 AS identical "
    "FROM call_tickets t GROUP BY ticket_id HAVING count(*) >= 2"
)
AGENT_NAME_CONFLICTS_SQL = (
    "SELECT agent_id, count(DISTINCT agent_name)::BIGINT AS name_count, list_sort(list(DISTINCT agent_name)) AS names, "
    "count(*)::BIGINT AS tickets FROM call_tickets WHERE agent_id IS NOT NULL AND agent_name IS NOT NULL "
    "GROUP BY agent_id HAVING count(DISTINCT agent_name) >= 2"
)
CAMPAIGN_NAME_COLLISIONS_SQL = (
    "SELECT campaign_name, list_sort(list(DISTINCT campaign_id)) AS campaign_ids, count(*)::BIGINT AS tickets "
    "FROM call_tickets WHERE campaign_name IS NOT NULL GROUP BY campaign_name HAVING count(DISTINCT campaign_id) >= 2"
)
TICKET_RULE_VIOLATIONS_SQL = (
    "SELECT ticket_id, start_time, status, v AS violations FROM (SELECT *, list_filter(["
    "CASE WHEN start_time IS NULL THEN 'no_start' END, CASE WHEN end_time IS NULL THEN 'no_end' END, "
    "CASE WHEN end_time < start_time THEN 'end_before_start' END, CASE WHEN talk_time < 0 THEN 'negative_talk' END, "
    "CASE WHEN talk_time IS NULL THEN 'no_talk' END, CASE WHEN status IS NULL THEN 'no_status' END], lambda x: x IS NOT NULL) AS v "
    "FROM call_tickets) WHERE len(v) > 0"
)
LATE_TICKET_REPORT_SQL = (
    "SELECT CAST(start_time AS DATE) AS call_date, count(*)::BIGINT AS tickets, "
    "count(*) FILTER (WHERE create_date > start_time + INTERVAL 2 HOUR)::BIGINT AS late, "
    "max(trunc((epoch_us(create_date) - epoch_us(start_time)) / 1000000.0))::BIGINT AS max_delay_sec "
    "FROM call_tickets WHERE start_time IS NOT NULL GROUP BY ALL"
)
LABEL_TRUNCATION_REPORT_SQL = (
    "WITH l AS (SELECT 'agent_name' AS column_name, agent_name AS value FROM call_tickets UNION ALL "
    "SELECT 'campaign_name', campaign_name FROM call_tickets) "
    "SELECT column_name, substr(value, 1, 255) AS label, count(DISTINCT value)::BIGINT AS originals, "
    "count(*)::BIGINT AS tickets FROM l WHERE length(value) > 255 GROUP BY ALL"
)

"""Dashboard reports computed from the hourly summary.

All of them re-aggregate the summary, which is already small compared with
the tickets; averages are rolled up exactly from the stored sums and counts,
never averaged again. Ratios are doubles and a zero denominator gives NULL.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from switchboard.functions.calls import month_start, ratio
from switchboard.operators.summary import HOURLY_SUMMARY_SQL
from switchboard.schemas import FINE_BUCKETS, NO_AGENT, bucket_column

UNASSIGNED = "UNASSIGNED"


def abandonment_rates(summary: DataFrame) -> DataFrame:
    """Per date and fine range: abandoned calls and their share of all calls."""
    bucket_cols = [bucket_column(b[0]) for b in FINE_BUCKETS]
    daily = (
        summary.where(F.col("call_date").isNotNull())
        .groupBy("call_date")
        .agg(F.sum("total_calls").alias("total_calls"), *[F.sum(c).alias(c) for c in bucket_cols])
    )
    long = daily.unpivot(["call_date", "total_calls"], bucket_cols, "bucket_column", "abandoned")
    return long.select(
        "call_date",
        F.regexp_extract("bucket_column", r"^abandoned_(.*)_sec$", 1).alias("bucket"),
        F.col("abandoned").cast("long").alias("abandoned"),
        "total_calls",
        ratio("abandoned", "total_calls").alias("share"),
    )


def answered_vs_unanswered(summary: DataFrame) -> DataFrame:
    return (
        summary.groupBy("call_date", "direction")
        .agg(
            F.sum("total_calls").alias("total_calls"),
            F.sum("total_answered").alias("total_answered"),
            F.sum("total_unanswered").alias("total_unanswered"),
        )
        .withColumn("answer_rate", ratio("total_answered", "total_calls"))
    )


def hourly_distribution(summary: DataFrame) -> DataFrame:
    """Calls per hour of day and each hour's share; at most 24 rows share one window."""
    hourly = (
        summary.where(F.col("call_hour").isNotNull())
        .groupBy("call_hour")
        .agg(F.sum("total_calls").alias("calls"), F.sum("total_unanswered").alias("unanswered"))
    )
    return hourly.withColumn("share", ratio(F.col("calls"), F.sum("calls").over(Window.partitionBy())))


def _rolled_measures(with_unanswered: bool = True) -> list:
    cols = [F.sum("total_calls").alias("total_calls"), F.sum("total_answered").alias("total_answered")]
    if with_unanswered:
        cols.append(F.sum("total_unanswered").alias("total_unanswered"))
    cols += [
        F.sum("handle_time_sum_sec").alias("handle_time_sum_sec"),
        F.sum("handle_time_n").alias("handle_time_n"),
        F.sum("acw_sum_sec").alias("acw_sum_sec"),
        F.sum("acw_n").alias("acw_n"),
    ]
    return cols


def _averages() -> list:
    return [
        ratio("handle_time_sum_sec", "handle_time_n").alias("avg_handle_time_sec"),
        ratio("acw_sum_sec", "acw_n").alias("avg_after_call_work_sec"),
    ]


def agent_performance(summary: DataFrame) -> DataFrame:
    """Per agent id; the no-agent sentinel and NULL both report as UNASSIGNED."""
    agent = F.when(F.col("agent_id").isNull() | (F.col("agent_id") == F.lit(NO_AGENT)), F.lit(UNASSIGNED)).otherwise(
        F.col("agent_id")
    )
    rolled = summary.withColumn("agent_id", agent).groupBy("agent_id").agg(*_rolled_measures(False))
    return rolled.select(
        "agent_id",
        "total_calls",
        "total_answered",
        ratio("total_answered", "total_calls").alias("answer_rate"),
        *_averages(),
    )


def campaign_analysis(summary: DataFrame) -> DataFrame:
    rolled = summary.groupBy("campaign_name", "direction").agg(*_rolled_measures())
    return rolled.select(
        "campaign_name",
        "direction",
        "total_calls",
        "total_answered",
        "total_unanswered",
        ratio("total_answered", "total_calls").alias("answer_rate"),
        *_averages(),
    )


def client_names(clients: DataFrame) -> DataFrame:
    """One name per client id: the smallest non-NULL name by code point."""
    return clients.groupBy("client_id").agg(F.min("name").alias("client_name"))


def operational_kpis(summary: DataFrame, clients: DataFrame) -> DataFrame:
    """Daily KPIs per client; the name lookup has one row per id, so it never multiplies rows."""
    rolled = summary.groupBy("client_id", "call_date").agg(
        *_rolled_measures(), F.sum("abandoned_0_5_sec").alias("abandoned_short")
    )
    named = rolled.join(client_names(clients), "client_id", "left")
    return named.select(
        "client_id",
        "client_name",
        "call_date",
        "total_calls",
        "total_answered",
        "total_unanswered",
        ratio("total_answered", "total_calls").alias("answer_rate"),
        "abandoned_short",
        *_averages(),
    )


def rollup_averages(summary: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Exact TMO and ACW at a coarser grain (client and day by default)."""
    by = by or ["client_id", "call_date"]
    rolled = summary.groupBy(*by).agg(
        F.sum("handle_time_sum_sec").alias("handle_time_sum_sec"),
        F.sum("handle_time_n").alias("handle_time_n"),
        F.sum("acw_sum_sec").alias("acw_sum_sec"),
        F.sum("acw_n").alias("acw_n"),
    )
    return rolled.select(*by, "handle_time_sum_sec", "handle_time_n", "acw_sum_sec", "acw_n", *_averages())


def summary_subtotals(summary: DataFrame) -> DataFrame:
    """Totals per client, campaign and direction with subtotals and a grand total.

    level 3 is the full grouping, 2 drops direction, 1 keeps only the client
    and 0 is the grand total; level tells a subtotal from a NULL key.
    """
    rolled = summary.rollup("client_id", "campaign_name", "direction").agg(
        F.sum("total_calls").alias("total_calls"),
        F.sum("total_answered").alias("total_answered"),
        F.sum("total_unanswered").alias("total_unanswered"),
        F.grouping_id().alias("gid"),
    )
    level = F.lit(3) - F.bit_count("gid")
    return rolled.select(
        level.cast("int").alias("level"),
        "client_id",
        "campaign_name",
        "direction",
        "total_calls",
        "total_answered",
        "total_unanswered",
    )


def direction_pivot(summary: DataFrame) -> DataFrame:
    d = F.col("direction")
    return summary.groupBy("campaign_name").agg(
        F.sum(F.when(d == "IN", F.col("total_calls")).otherwise(0)).alias("calls_in"),
        F.sum(F.when(d == "OUT", F.col("total_calls")).otherwise(0)).alias("calls_out"),
        F.sum(F.when(d.isNull() | ~d.isin("IN", "OUT"), F.col("total_calls")).otherwise(0)).alias("calls_other"),
    )


def monthly_client_summary(summary: DataFrame) -> DataFrame:
    rolled = (
        summary.where(F.col("call_date").isNotNull())
        .groupBy("client_id", month_start("call_date").alias("month"))
        .agg(
            F.sum("total_calls").alias("total_calls"),
            F.sum("total_answered").alias("total_answered"),
            F.sum("total_unanswered").alias("total_unanswered"),
            F.sum("abandoned_0_5_sec").alias("abandoned_0_5_sec"),
            F.sum("abandoned_over_300_sec").alias("abandoned_over_300_sec"),
            F.sum("handle_time_sum_sec").alias("handle_time_sum_sec"),
            F.sum("handle_time_n").alias("handle_time_n"),
        )
    )
    return rolled.select(
        "client_id",
        "month",
        "total_calls",
        "total_answered",
        "total_unanswered",
        "abandoned_0_5_sec",
        "abandoned_over_300_sec",
        ratio("handle_time_sum_sec", "handle_time_n").alias("avg_handle_time_sec"),
    )


def summary_null_key_groups(summary: DataFrame) -> DataFrame:
    """Summary rows a key-matching refresh can never replace."""
    nullable = ["client_id", "direction", "marker_type", "agent_id", "call_date", "call_hour"]
    null_keys = sum((F.col(k).isNull().cast("int") for k in nullable), F.lit(0))
    return summary.select(
        "client_id",
        "direction",
        "marker_type",
        "agent_id",
        "agent_name",
        "campaign_name",
        "call_date",
        "call_hour",
        "total_calls",
        null_keys.cast("int").alias("null_keys"),
    ).where(F.col("null_keys") > 0)


def erlang_agents(traffic: F.Column, aht: F.Column, target: float = 0.8, answer_within_sec: int = 20) -> F.Column:
    """Smallest N > traffic whose Erlang C service level reaches ``target``.

    Erlang B is built up by its recursion B(n) = A B(n-1) / (n + A B(n-1)),
    C(N) = N B / (N - A (1 - B)), and the service level is
    1 - C exp(-(N - A) t / aht). Because C <= 1, N = floor(A) + 1 +
    ceil(ln(1 / (1 - target)) aht / t) always qualifies, which bounds the
    search exactly.
    """
    upper = F.floor(traffic) + F.lit(1) + F.ceil(F.lit(math.log(1.0 / (1.0 - target))) * aht / F.lit(answer_within_sec))
    steps = F.sequence(F.lit(1), upper.cast("int"))
    init = F.struct(F.lit(1.0).alias("b"), F.lit(None).cast("int").alias("n"))

    def step(acc, n):
        b = traffic * acc["b"] / (n + traffic * acc["b"])
        c = n * b / (n - traffic * (F.lit(1.0) - b))
        level = F.lit(1.0) - c * F.exp(-(n - traffic) * F.lit(answer_within_sec) / aht)
        hit = acc["n"].isNull() & (n > traffic) & (level >= F.lit(target))
        return F.struct(b.alias("b"), F.when(hit, n).otherwise(acc["n"]).alias("n"))

    return F.aggregate(steps, init, step)["n"]


def staffing_requirement(summary: DataFrame) -> DataFrame:
    """Agents per inbound campaign hour for 80% of calls answered within 20 seconds."""
    hourly = (
        summary.where((F.col("direction") == "IN") & F.col("call_date").isNotNull())
        .groupBy("campaign_name", "call_date", "call_hour")
        .agg(
            F.sum("total_calls").alias("calls"),
            F.sum("handle_time_sum_sec").alias("hs"),
            F.sum("handle_time_n").alias("hn"),
        )
    )
    aht = ratio("hs", "hn")
    valid = aht.isNotNull() & (aht > 0)
    with_aht = hourly.withColumn("aht_sec", F.when(valid, aht))
    with_traffic = with_aht.withColumn("traffic", F.col("calls") * F.col("aht_sec") / F.lit(3600.0))
    return with_traffic.select(
        "campaign_name",
        "call_date",
        "call_hour",
        "calls",
        "aht_sec",
        "traffic",
        F.when(F.col("aht_sec").isNotNull(), erlang_agents(F.col("traffic"), F.col("aht_sec")))
        .cast("int")
        .alias("agents_required"),
    )


# Reference statements (DuckDB) of the reports above, over the raw tables.
_S = "WITH summary AS ({summary}) "


def _with_summary(body: str) -> str:
    return _S.format(summary=HOURLY_SUMMARY_SQL) + body


_BUCKETS_UNION = " UNION ALL ".join(
    f"SELECT call_date, '{name}' AS bucket, sum({bucket_column(name)})::BIGINT AS abandoned, "
    f"sum(total_calls)::BIGINT AS total_calls FROM summary WHERE call_date IS NOT NULL GROUP BY call_date"
    for name, _, _ in FINE_BUCKETS
)
ABANDONMENT_RATES_SQL = _with_summary(
    f"SELECT call_date, bucket, abandoned, total_calls, abandoned::DOUBLE / NULLIF(total_calls, 0) AS share "
    f"FROM ({_BUCKETS_UNION}) b"
)
ANSWERED_VS_UNANSWERED_SQL = _with_summary(
    "SELECT call_date, direction, sum(total_calls)::BIGINT AS total_calls, sum(total_answered)::BIGINT AS total_answered, "
    "sum(total_unanswered)::BIGINT AS total_unanswered, "
    "sum(total_answered)::DOUBLE / NULLIF(sum(total_calls), 0) AS answer_rate FROM summary GROUP BY call_date, direction"
)
HOURLY_DISTRIBUTION_SQL = _with_summary(
    "SELECT call_hour, sum(total_calls)::BIGINT AS calls, sum(total_unanswered)::BIGINT AS unanswered, "
    "sum(total_calls)::DOUBLE / NULLIF(sum(sum(total_calls)) OVER (), 0) AS share "
    "FROM summary WHERE call_hour IS NOT NULL GROUP BY call_hour"
)
AGENT_PERFORMANCE_SQL = _with_summary(
    "SELECT agent_id, sum(total_calls)::BIGINT AS total_calls, sum(total_answered)::BIGINT AS total_answered, "
    "sum(total_answered)::DOUBLE / NULLIF(sum(total_calls), 0) AS answer_rate, "
    "sum(handle_time_sum_sec)::DOUBLE / NULLIF(sum(handle_time_n), 0) AS avg_handle_time_sec, "
    "sum(acw_sum_sec)::DOUBLE / NULLIF(sum(acw_n), 0) AS avg_after_call_work_sec "
    "FROM (SELECT * REPLACE (CASE WHEN agent_id IS NULL OR agent_id = '\\N' THEN 'UNASSIGNED' ELSE agent_id END AS agent_id) "
    "FROM summary) s GROUP BY agent_id"
)
CAMPAIGN_ANALYSIS_SQL = _with_summary(
    "SELECT campaign_name, direction, sum(total_calls)::BIGINT AS total_calls, sum(total_answered)::BIGINT AS total_answered, "
    "sum(total_unanswered)::BIGINT AS total_unanswered, "
    "sum(total_answered)::DOUBLE / NULLIF(sum(total_calls), 0) AS answer_rate, "
    "sum(handle_time_sum_sec)::DOUBLE / NULLIF(sum(handle_time_n), 0) AS avg_handle_time_sec, "
    "sum(acw_sum_sec)::DOUBLE / NULLIF(sum(acw_n), 0) AS avg_after_call_work_sec "
    "FROM summary GROUP BY campaign_name, direction"
)
OPERATIONAL_KPIS_SQL = _with_summary(
    "SELECT s.client_id, n.client_name, s.call_date, s.total_calls, s.total_answered, s.total_unanswered, "
    "s.total_answered::DOUBLE / NULLIF(s.total_calls, 0) AS answer_rate, s.abandoned_short, "
    "s.hs::DOUBLE / NULLIF(s.hn, 0) AS avg_handle_time_sec, s.acs::DOUBLE / NULLIF(s.acn, 0) AS avg_after_call_work_sec "
    "FROM (SELECT client_id, call_date, sum(total_calls)::BIGINT AS total_calls, sum(total_answered)::BIGINT AS total_answered, "
    "sum(total_unanswered)::BIGINT AS total_unanswered, sum(abandoned_0_5_sec)::BIGINT AS abandoned_short, "
    "sum(handle_time_sum_sec) AS hs, sum(handle_time_n) AS hn, sum(acw_sum_sec) AS acs, sum(acw_n) AS acn "
    "FROM summary GROUP BY client_id, call_date) s "
    "LEFT JOIN (SELECT client_id, min(name) AS client_name FROM client_accounts GROUP BY client_id) n "
    "ON s.client_id = n.client_id"
)
ROLLUP_AVERAGES_SQL = _with_summary(
    "SELECT client_id, call_date, sum(handle_time_sum_sec)::BIGINT AS handle_time_sum_sec, "
    "sum(handle_time_n)::BIGINT AS handle_time_n, sum(acw_sum_sec)::BIGINT AS acw_sum_sec, sum(acw_n)::BIGINT AS acw_n, "
    "sum(handle_time_sum_sec)::DOUBLE / NULLIF(sum(handle_time_n), 0) AS avg_handle_time_sec, "
    "sum(acw_sum_sec)::DOUBLE / NULLIF(sum(acw_n), 0) AS avg_after_call_work_sec "
    "FROM summary GROUP BY client_id, call_date"
)
SUMMARY_SUBTOTALS_SQL = _with_summary(
    "SELECT (3 - bit_count(GROUPING(client_id, campaign_name, direction)::INTEGER))::INTEGER AS level, "
    "client_id, campaign_name, direction, sum(total_calls)::BIGINT AS total_calls, "
    "sum(total_answered)::BIGINT AS total_answered, sum(total_unanswered)::BIGINT AS total_unanswered "
    "FROM summary GROUP BY ROLLUP (client_id, campaign_name, direction)"
)
DIRECTION_PIVOT_SQL = _with_summary(
    "SELECT campaign_name, sum(CASE WHEN direction = 'IN' THEN total_calls ELSE 0 END)::BIGINT AS calls_in, "
    "sum(CASE WHEN direction = 'OUT' THEN total_calls ELSE 0 END)::BIGINT AS calls_out, "
    "sum(CASE WHEN direction IS NULL OR direction NOT IN ('IN', 'OUT') THEN total_calls ELSE 0 END)::BIGINT AS calls_other "
    "FROM summary GROUP BY campaign_name"
)
MONTHLY_CLIENT_SUMMARY_SQL = _with_summary(
    "SELECT client_id, date_trunc('month', call_date)::DATE AS month, sum(total_calls)::BIGINT AS total_calls, "
    "sum(total_answered)::BIGINT AS total_answered, sum(total_unanswered)::BIGINT AS total_unanswered, "
    "sum(abandoned_0_5_sec)::BIGINT AS abandoned_0_5_sec, sum(abandoned_over_300_sec)::BIGINT AS abandoned_over_300_sec, "
    "sum(handle_time_sum_sec)::DOUBLE / NULLIF(sum(handle_time_n), 0) AS avg_handle_time_sec "
    "FROM summary WHERE call_date IS NOT NULL GROUP BY ALL"
)
SUMMARY_NULL_KEY_GROUPS_SQL = _with_summary(
    "SELECT client_id, direction, marker_type, agent_id, agent_name, campaign_name, call_date, call_hour, total_calls, "
    "((client_id IS NULL)::INTEGER + (direction IS NULL)::INTEGER + (marker_type IS NULL)::INTEGER + "
    "(agent_id IS NULL)::INTEGER + (call_date IS NULL)::INTEGER + (call_hour IS NULL)::INTEGER)::INTEGER AS null_keys "
    "FROM summary WHERE client_id IS NULL OR direction IS NULL OR marker_type IS NULL OR agent_id IS NULL "
    "OR call_date IS NULL OR call_hour IS NULL"
)

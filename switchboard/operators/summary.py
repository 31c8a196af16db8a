"""The hourly call-metrics summary: one aggregate for full, partial and streaming loads.

Grain: client_id, direction, marker_type, agent_id, agent_name, campaign_name,
call_date, call_hour. Measures: calls, answered and unanswered counts, the
abandonment ranges of talk_time, average handle time (TMO) and after-call work
(ACW), plus the sums and counts behind both averages so coarser reports can
roll them up exactly. Spark plans it as a partial aggregate before the
shuffle and a final one after, so a hot key (the unassigned agent, a big
client) is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchboard.functions.calls import bucket_aggregates, cut_label, exact_average, seconds_between
from switchboard.operators.base import BASE_MASTER_SQL, base_master, kept_calls
from switchboard.schemas import (
    COARSE_BUCKETS,
    FINE_BUCKETS,
    GRAIN_KEYS,
    bucket_column,
)

DIMENSION_KEYS = GRAIN_KEYS[:6]


def summary_inputs(kept: DataFrame, bucket_value: str = "talk_time", extra: tuple[str, ...] = ()) -> DataFrame:
    """Kept base rows reduced to the grain labels and the per-call measures."""
    return kept.select(
        *extra,
        "client_id",
        "direction",
        "marker_type",
        "agent_id",
        cut_label("agent_name").alias("agent_name"),
        cut_label("campaign_name").alias("campaign_name"),
        "start_time",
        "answered",
        "unanswered",
        F.col(bucket_value).alias("bucket_value"),
        seconds_between("start_time", "end_time").alias("handle_sec"),
        F.when(F.col("is_answered") == 1, F.col("post_call_time")).alias("acw_sec"),
    )


def summary_measures(buckets=FINE_BUCKETS) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_calls"),
        F.sum("answered").cast("long").alias("total_answered"),
        F.sum("unanswered").cast("long").alias("total_unanswered"),
        *bucket_aggregates(buckets, value_column="bucket_value", flag_column="unanswered"),
        F.sum("handle_sec").cast("long").alias("handle_time_sum_sec"),
        F.count("handle_sec").alias("handle_time_n"),
        F.sum("acw_sec").cast("long").alias("acw_sum_sec"),
        F.count("acw_sec").alias("acw_n"),
    ]


def finish_summary(
    grouped: DataFrame, buckets=FINE_BUCKETS, with_rollup_columns: bool = True, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Adds the two averages and orders the columns as the stored table."""
    cols = [F.col(k) for k in GRAIN_KEYS]
    cols += [F.col(c) for c in ("total_calls", "total_answered", "total_unanswered")]
    cols += [F.col(bucket_column(b[0])) for b in buckets]
    cols += [
        exact_average("handle_time_sum_sec", "handle_time_n").alias("avg_handle_time_sec"),
        exact_average("acw_sum_sec", "acw_n").alias("avg_after_call_work_sec"),
    ]
    if with_rollup_columns:
        cols += [F.col(c) for c in ("handle_time_sum_sec", "handle_time_n", "acw_sum_sec", "acw_n")]
    return grouped.select(*cols, *extra)


def hourly_summary(
    kept: DataFrame,
    buckets=FINE_BUCKETS,
    with_rollup_columns: bool = True,
    bucket_value: str = "talk_time",
) -> DataFrame:
    """Aggregates kept base rows to the hourly grain.

    NULL keys form their own groups; an hour without calls has no row. A NULL
    start_time gives NULL call_date and call_hour.
    """
    rows = summary_inputs(kept, bucket_value).select(
        *DIMENSION_KEYS,
        F.to_date("start_time").alias("call_date"),
        F.hour("start_time").alias("call_hour"),
        "answered",
        "unanswered",
        "bucket_value",
        "handle_sec",
        "acw_sec",
    )
    grouped = rows.groupBy(*GRAIN_KEYS).agg(*summary_measures(buckets))
    return finish_summary(grouped, buckets, with_rollup_columns)


def summarize_tickets(
    tickets: DataFrame,
    clients: DataFrame,
    buckets=FINE_BUCKETS,
    with_rollup_columns: bool = True,
) -> DataFrame:
    """Tickets to summary: client join, status filter, hourly aggregate."""
    return hourly_summary(kept_calls(base_master(tickets, clients)), buckets, with_rollup_columns)


def legacy_summary(tickets: DataFrame, clients: DataFrame) -> DataFrame:
    """The summary as the legacy refresh stores it: coarse ranges, no sums or counts."""
    return summarize_tickets(tickets, clients, COARSE_BUCKETS, with_rollup_columns=False)


def coarse_from_fine(summary: DataFrame) -> DataFrame:
    """Coarse ranges derived from stored fine ones.

    Each coarse range is the sum of the fine ranges lying inside it; the rule
    is computed from the two edge lists, not spelled out.
    """
    fine_edges = {name: (lo, hi) for name, lo, hi in FINE_BUCKETS}
    coarse_cols = []
    for name, lo, hi in COARSE_BUCKETS:
        parts = [
            F.col(bucket_column(f))
            for f, (flo, fhi) in fine_edges.items()
            if (lo is None or (flo is not None and flo >= lo)) and (hi is None or (fhi is not None and fhi <= hi))
        ]
        total = parts[0]
        for p in parts[1:]:
            total = total + p
        coarse_cols.append(total.alias(bucket_column(name)))
    return summary.select(
        *GRAIN_KEYS,
        "total_calls",
        "total_answered",
        "total_unanswered",
        *coarse_cols,
        "avg_handle_time_sec",
        "avg_after_call_work_sec",
        "handle_time_sum_sec",
        "handle_time_n",
        "acw_sum_sec",
        "acw_n",
    )


def duck_exact_average(total: str, count: str) -> str:
    """DuckDB text for total / count rounded half up (away from zero) to 6 places."""
    return (
        f"CASE WHEN {count} > 0 THEN CAST(CAST(sign({total}) * ((abs({total})::HUGEINT * 2000000 + {count}) "
        f"// (2 * {count})) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(14,6)) END"
    )


def _duck_range(lo, hi) -> str:
    if lo is None:
        return f"talk_time <= {hi}"
    if hi is None:
        return f"talk_time >= {lo}"
    return f"talk_time BETWEEN {lo} AND {hi}"


def duck_summary_sql(source: str, buckets=FINE_BUCKETS, with_rollup_columns: bool = True) -> str:
    """DuckDB statement of the hourly summary over ``source`` (a base-master relation)."""
    bucket_sql = ",\n    ".join(
        f"sum(CASE WHEN {_duck_range(lo, hi)} THEN unanswered ELSE 0 END)::BIGINT AS {bucket_column(name)}"
        for name, lo, hi in buckets
    )
    bucket_names = ", ".join(bucket_column(b[0]) for b in buckets)
    rollups = ", handle_time_sum_sec, handle_time_n, acw_sum_sec, acw_n" if with_rollup_columns else ""
    return f"""
WITH kept AS (
  SELECT client_id, direction, marker_type, agent_id,
    coalesce(substr(agent_name, 1, 255), 'N/A') AS agent_name,
    coalesce(substr(campaign_name, 1, 255), 'N/A') AS campaign_name,
    CAST(start_time AS DATE) AS call_date,
    CAST(hour(start_time) AS INTEGER) AS call_hour,
    answered, unanswered, talk_time,
    date_diff('second', start_time, end_time) AS handle_sec,
    CASE WHEN is_answered = 1 THEN post_call_time END AS acw_sec
  FROM ({source}) b WHERE status <> 'RECORDING'
), grouped AS (
  SELECT client_id, direction, marker_type, agent_id, agent_name, campaign_name, call_date, call_hour,
    count(*)::BIGINT AS total_calls,
    sum(answered)::BIGINT AS total_answered,
    sum(unanswered)::BIGINT AS total_unanswered,
    {bucket_sql},
    sum(handle_sec)::BIGINT AS handle_time_sum_sec,
    count(handle_sec)::BIGINT AS handle_time_n,
    sum(acw_sec)::BIGINT AS acw_sum_sec,
    count(acw_sec)::BIGINT AS acw_n
  FROM kept
  GROUP BY client_id, direction, marker_type, agent_id, agent_name, campaign_name, call_date, call_hour
)
SELECT client_id, direction, marker_type, agent_id, agent_name, campaign_name, call_date, call_hour,
  total_calls, total_answered, total_unanswered, {bucket_names},
  {duck_exact_average('handle_time_sum_sec', 'handle_time_n')} AS avg_handle_time_sec,
  {duck_exact_average('acw_sum_sec', 'acw_n')} AS avg_after_call_work_sec{rollups}
FROM grouped
"""


# Reference statement of the fourteen-range summary over the raw tables.
HOURLY_SUMMARY_SQL = duck_summary_sql(BASE_MASTER_SQL)

"""Reports over the separate call log (``llamadas``).

The daily report counts a call as answered only when its state is exactly
'contestada'; the quality reports show which spellings that misses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchboard.functions.calls import local_now

ANSWERED_STATE = "contestada"
UNKNOWN_STATE = "unknown"
DEFAULT_DAYS = 30


def strip_lower(column: str) -> F.Column:
    """State text with surrounding white space removed, lower-cased."""
    return F.lower(F.regexp_replace(F.col(column), r"^\s+|\s+$", ""))


def truncated_mean(total: F.Column, count: F.Column) -> F.Column:
    """Integer mean truncated toward zero; NULL when there are no values."""
    t = total.cast("long")
    n = count.cast("long")
    remainder = t % n
    return F.when(n > 0, ((t - remainder) / n).cast("long"))


def daily_totals(calls: DataFrame) -> DataFrame:
    """Calls, exact-'contestada' answers and truncated mean duration per calendar date."""
    daily = calls.where(F.col("fecha").isNotNull()).groupBy(F.to_date("fecha").alias("fecha_llamada"))
    agg = daily.agg(
        F.count(F.lit(1)).alias("total_llamadas"),
        F.count_if(F.col("estado") == ANSWERED_STATE).alias("llamadas_contestadas"),
        F.sum("duracion_segundos").alias("dur_sum"),
        F.count("duracion_segundos").alias("dur_n"),
    )
    return agg.select(
        "fecha_llamada",
        "total_llamadas",
        "llamadas_contestadas",
        truncated_mean(F.col("dur_sum"), F.col("dur_n")).alias("duracion_promedio"),
    )


def daily_report(
    calls: DataFrame, as_of: dt.datetime | None = None, days: int = DEFAULT_DAYS, time_zone: str = "UTC"
) -> DataFrame:
    """The last ``days`` days before ``as_of`` (time of day kept), newest date first.

    Without ``as_of`` the current time in the call center's ``time_zone`` is taken.
    """
    cut = (as_of or local_now(time_zone)) - dt.timedelta(days=days)
    recent = calls.where(F.col("fecha") >= F.lit(cut.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz"))
    return daily_totals(recent).orderBy(F.col("fecha_llamada").desc())


def call_log_quality(calls: DataFrame) -> DataFrame:
    """Every state spelling, its normal form and whether the daily report counts it."""
    per_state = calls.groupBy("estado").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("duracion_segundos").isNull()).alias("null_duration"),
        F.count_if(F.col("duracion_segundos") < 0).alias("negative_duration"),
    )
    return per_state.select(
        "estado",
        "rows",
        strip_lower("estado").alias("normalized"),
        F.coalesce(F.col("estado") == ANSWERED_STATE, F.lit(False)).alias("counted_answered"),
        "null_duration",
        "negative_duration",
    )


def daily_status_breakdown(calls: DataFrame) -> DataFrame:
    state = F.coalesce(strip_lower("estado"), F.lit(UNKNOWN_STATE))
    return (
        calls.where(F.col("fecha").isNotNull())
        .groupBy(F.to_date("fecha").alias("fecha_llamada"), state.alias("state"))
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.count_if(F.col("estado") == ANSWERED_STATE).alias("exact_contestada"),
            F.avg("duracion_segundos").alias("avg_duration"),
        )
    )


# Reference statements (DuckDB) of the reports above, over the raw tables.
_STRIP = "lower(regexp_replace(estado, '^\\s+|\\s+$', '', 'g'))"
DAILY_REPORT_SQL = (
    "SELECT CAST(fecha AS DATE) AS fecha_llamada, count(*)::BIGINT AS total_llamadas, "
    "count(*) FILTER (WHERE estado = 'contestada')::BIGINT AS llamadas_contestadas, "
    "CASE WHEN count(duracion_segundos) > 0 THEN trunc(sum(duracion_segundos)::DOUBLE / count(duracion_segundos)) END::BIGINT "
    "AS duracion_promedio FROM llamadas WHERE fecha >= TIMESTAMP '2026-12-01 12:00:00' GROUP BY ALL ORDER BY 1 DESC"
)
CALL_LOG_QUALITY_SQL = (
    f"SELECT estado, count(*)::BIGINT AS rows, {_STRIP} AS normalized, coalesce(estado = 'contestada', false) AS counted_answered, "
    "count(*) FILTER (WHERE duracion_segundos IS NULL)::BIGINT AS null_duration, "
    "count(*) FILTER (WHERE duracion_segundos < 0)::BIGINT AS negative_duration FROM llamadas GROUP BY estado"
)
DAILY_STATUS_BREAKDOWN_SQL = (
    f"SELECT CAST(fecha AS DATE) AS fecha_llamada, coalesce({_STRIP}, 'unknown') AS state, count(*)::BIGINT AS entries, "
    "count(*) FILTER (WHERE estado = 'contestada')::BIGINT AS exact_contestada, avg(duracion_segundos)::DOUBLE AS avg_duration "
    "FROM llamadas WHERE fecha IS NOT NULL GROUP BY ALL"
)

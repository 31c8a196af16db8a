"""Column expressions shared by every job.

All of them are built-in Catalyst expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from switchboard.schemas import (
    AVERAGE_TYPE,
    DEFAULT_LABEL,
    LABEL_LENGTH,
    NO_AGENT,
    RECORDING,
    ZERO_ANSWER_TIME,
    bucket_column,
)


def answered_flag(agent_id: str = "agent_id", answer_time: str = "answer_time") -> Column:
    """1 when an agent took the call and it has a real answer time, else 0.

    A NULL in either column makes the condition unknown, which counts as 0.
    """
    cond = (F.col(agent_id) != F.lit(NO_AGENT)) & (F.col(answer_time) != F.lit(ZERO_ANSWER_TIME))
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def kept_call() -> Column:
    """Tickets that count as calls: status present and not exactly RECORDING."""
    return F.col("status") != F.lit(RECORDING)


def cut_label(column: str) -> Column:
    """Names as grouped by the summary: first 255 characters, NULL as 'N/A'."""
    return F.coalesce(F.substring(F.col(column), 1, LABEL_LENGTH), F.lit(DEFAULT_LABEL))


def epoch_second(column: str | Column) -> Column:
    """Whole seconds since 1970-01-01 of a zone-less timestamp, fraction dropped.

    Built from calendar fields, so the session time zone never shifts it.
    """
    c = F.col(column) if isinstance(column, str) else column
    return (
        F.unix_date(F.to_date(c)).cast("long") * F.lit(86400)
        + F.hour(c) * F.lit(3600)
        + F.minute(c) * F.lit(60)
        + F.second(c)
    )


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Second boundaries crossed from start to end (00.9 to 01.1 is one)."""
    return epoch_second(end) - epoch_second(start)


def in_range(column: str, low: int | None, high: int | None) -> Column:
    c = F.col(column)
    if low is None:
        return c <= F.lit(high)
    if high is None:
        return c >= F.lit(low)
    return c.between(F.lit(low), F.lit(high))


def bucket_aggregates(buckets, value_column: str = "talk_time", flag_column: str = "unanswered") -> list[Column]:
    """One sum per range: flag_column summed over rows whose value lies in it."""
    return [
        F.sum(F.when(in_range(value_column, lo, hi), F.col(flag_column)).otherwise(F.lit(0)))
        .cast("long")
        .alias(bucket_column(name))
        for name, lo, hi in buckets
    ]


def exact_average(total: str | Column, count: str | Column) -> Column:
    """total / count as decimal(14,6), rounded half up once; NULL when count is 0."""
    t = F.col(total) if isinstance(total, str) else total
    n = F.col(count) if isinstance(count, str) else count
    quotient = t.cast("decimal(38,0)") / n.cast("decimal(38,0)")
    return F.when(n > 0, quotient.cast(AVERAGE_TYPE))


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Double ratio; a zero or NULL denominator gives NULL."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(num.cast("double"), den.cast("double"))


def month_start(column: str | Column) -> Column:
    c = F.col(column) if isinstance(column, str) else column
    return F.trunc(F.to_date(c), "month")


def week_start(column: str | Column) -> Column:
    """The Monday on or before the date."""
    c = F.col(column) if isinstance(column, str) else column
    d = F.to_date(c)
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))


def range_label(column: str, buckets) -> Column:
    """Name of the inclusive range holding the value; NULL for NULL (and for no range)."""
    expr = None
    for name, lo, hi in buckets:
        cond = in_range(column, lo, hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


_EPOCH = "1970-01-01 00:00:00"


def ntz_micros(column: str) -> F.Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp."""
    since = F.col(column) - F.lit(_EPOCH).cast("timestamp_ntz")
    return (since.cast("interval second").cast("decimal(18,6)") * 1_000_000).cast("long")


def event_time(column: str) -> F.Column:
    """A zone-less timestamp as the instant with the same calendar fields in UTC, whatever the session time zone."""
    return F.timestamp_micros(ntz_micros(column))


def from_event_time(instant: str) -> F.Column:
    """The zone-less timestamp that ``event_time`` turned into ``instant``."""
    seconds = (F.unix_micros(F.col(instant)) / 1_000_000).cast("decimal(18,6)")
    return F.lit(_EPOCH).cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def local_now(time_zone: str = "UTC") -> dt.datetime:
    """The call center's current wall-clock time, zone-less like its timestamps."""
    return dt.datetime.now(ZoneInfo(time_zone)).replace(tzinfo=None)

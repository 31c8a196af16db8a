"""Operational analytics computed directly from kept calls.

Kept calls are tickets whose status is present and not exactly RECORDING,
each repeated delivery counting, with the answered flag of the summary.
Windows run over already-aggregated rows (per day, hour or agent), whose
size is bounded by the calendar and the number of agents, never over raw
ticket rows of one hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from switchboard.functions.calls import (
    ntz_micros,
    cut_label,
    month_start,
    ratio,
    seconds_between,
    week_start,
)
from switchboard.operators.base import flag_calls, kept_flagged
from switchboard.schemas import NO_AGENT

HOUR_MICROS = 3_600_000_000


def with_agent(kept: DataFrame) -> DataFrame:
    """Kept calls taken by a known agent (not NULL, not the no-agent sentinel)."""
    return kept.where(F.col("agent_id").isNotNull() & (F.col("agent_id") != F.lit(NO_AGENT)))


def timed(kept: DataFrame) -> DataFrame:
    return kept.where(F.col("start_time").isNotNull())


def peak_hour_per_day(tickets: DataFrame) -> DataFrame:
    """The busiest hour of each day (earliest on ties) and its share of the day."""
    hourly = (
        timed(kept_flagged(tickets))
        .groupBy(F.to_date("start_time").alias("call_date"), F.hour("start_time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("calls"))
    )
    daily = hourly.groupBy("call_date").agg(
        F.max(F.struct(F.col("calls"), (-F.col("hour")).alias("neg_hour"))).alias("peak"),
        F.sum("calls").alias("day_calls"),
    )
    return daily.select(
        "call_date",
        (-F.col("peak.neg_hour")).cast("int").alias("peak_hour"),
        F.col("peak.calls").alias("peak_calls"),
        "day_calls",
        ratio(F.col("peak.calls"), F.col("day_calls")).alias("peak_share"),
    )


def top_agents_by_answered(tickets: DataFrame, top: int = 5) -> DataFrame:
    """The agents with most answered calls per client and month (ties by agent id)."""
    per_agent = (
        timed(with_agent(kept_flagged(tickets)))
        .groupBy("client_id", month_start("start_time").alias("month"), "agent_id")
        .agg(F.sum("answered").cast("long").alias("answered"))
    )
    w = Window.partitionBy("client_id", "month").orderBy(F.col("answered").desc(), F.col("agent_id").asc())
    ranked = per_agent.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= top).select(
        "client_id", "month", F.col("rank").cast("int").alias("rank"), "agent_id", "answered"
    )


def service_level(tickets: DataFrame, threshold_sec: int = 20) -> DataFrame:
    """Share of offered inbound calls answered within the threshold of queueing."""
    inbound = timed(kept_flagged(tickets)).where(F.col("direction") == "IN")
    daily = inbound.groupBy("campaign_id", F.to_date("start_time").alias("call_date")).agg(
        F.count(F.lit(1)).alias("offered"),
        F.sum("answered").cast("long").alias("answered"),
        F.count_if((F.col("answered") == 1) & (F.col("queue_time") <= threshold_sec)).alias("answered_in_time"),
    )
    return daily.withColumn("service_level", ratio("answered_in_time", "offered"))


def queue_wait_stats(tickets: DataFrame) -> DataFrame:
    return (
        kept_flagged(tickets)
        .groupBy("campaign_id", F.to_date("start_time").alias("call_date"))
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.avg("queue_time").alias("avg_queue_sec"),
            F.max("queue_time").alias("max_queue_sec"),
            F.avg("ring_time").alias("avg_ring_sec"),
        )
    )


def typification_distribution(tickets: DataFrame) -> DataFrame:
    """Outcome codes per campaign and month with their share of the campaign-month."""
    counts = (
        timed(kept_flagged(tickets))
        .groupBy("campaign_id", month_start("start_time").alias("month"), "typification_code")
        .agg(F.count(F.lit(1)).alias("calls"))
    )
    total = F.sum("calls").over(Window.partitionBy("campaign_id", "month"))
    return counts.withColumn("share", ratio(F.col("calls"), total))


def agent_daily_activity(tickets: DataFrame) -> DataFrame:
    return (
        timed(with_agent(kept_flagged(tickets)))
        .groupBy("agent_id", F.to_date("start_time").alias("call_date"))
        .agg(
            F.min("start_time").alias("first_start"),
            F.max("end_time").alias("last_end"),
            F.count(F.lit(1)).alias("calls"),
            F.sum("answered").cast("long").alias("answered"),
            F.sum(F.when(F.col("answered") == 1, F.col("talk_time"))).cast("long").alias("talk_seconds"),
            F.sum(F.when(F.col("is_answered") == 1, F.col("post_call_time"))).cast("long").alias("acw_seconds"),
        )
    )


def distinct_callers(tickets: DataFrame) -> DataFrame:
    """Exact distinct calling numbers per campaign and day."""
    return (
        timed(kept_flagged(tickets))
        .groupBy("campaign_id", F.to_date("start_time").alias("call_date"))
        .agg(F.count(F.lit(1)).alias("calls"), F.count_distinct("source_number").alias("callers"))
    )


def approx_distinct_callers(tickets: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct calling numbers per campaign and month."""
    return (
        timed(kept_flagged(tickets))
        .groupBy("campaign_id", month_start("start_time").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.approx_count_distinct("source_number", relative_sd).alias("callers_estimate"),
        )
    )


def distinct_tickets(kept: DataFrame) -> DataFrame:
    """One row per ticket: rows sharing a ticket id are identical copies."""
    return kept.dropDuplicates(["ticket_id"])


def repeat_calls(tickets: DataFrame, lookback_hours: int = 24) -> DataFrame:
    """Marks each distinct kept call that followed another call from its number.

    A call repeats when another call from the same number started strictly
    earlier and at most ``lookback_hours`` earlier. Calls are bucketed by
    number and clock hour: a call later than its bucket's first call repeats;
    the first calls of a bucket repeat when the latest call of the previous
    ``lookback_hours`` buckets is recent enough. Only per-bucket aggregates are
    windowed, so a hot number never lands in one task as raw rows.
    """
    calls = (
        distinct_tickets(timed(kept_flagged(tickets)))
        .where(F.col("source_number").isNotNull())
        .select("source_number", "start_time", ntz_micros("start_time").alias("t"))
        .withColumn("bucket", F.floor(F.col("t") / F.lit(HOUR_MICROS)))
    )
    buckets = calls.groupBy("source_number", "bucket").agg(F.min("t").alias("first_t"), F.max("t").alias("last_t"))
    earlier = (
        Window.partitionBy("source_number").orderBy("bucket").rangeBetween(-lookback_hours, -1)
    )
    buckets = buckets.withColumn("prev_last_t", F.max("last_t").over(earlier))
    joined = calls.join(buckets, ["source_number", "bucket"])
    lookback = F.lit(lookback_hours * HOUR_MICROS)
    repeat = (F.col("t") > F.col("first_t")) | (
        F.col("prev_last_t").isNotNull() & (F.col("t") - F.col("prev_last_t") <= lookback)
    )
    return joined.select("source_number", "start_time", repeat.alias("is_repeat"))


def repeat_callers(tickets: DataFrame) -> DataFrame:
    marked = repeat_calls(tickets)
    daily = marked.groupBy(F.to_date("start_time").alias("call_date")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if("is_repeat").alias("repeat_calls"),
        F.count_distinct("source_number").alias("callers"),
    )
    return daily.withColumn("repeat_share", ratio("repeat_calls", "calls"))


def weekday_hour_heatmap(tickets: DataFrame) -> DataFrame:
    kept = timed(kept_flagged(tickets))
    cells = kept.groupBy(
        (F.weekday(F.to_date("start_time")) + 1).cast("int").alias("weekday"),
        F.hour("start_time").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("calls"), F.sum("unanswered").cast("long").alias("unanswered"))
    days = kept.select(F.to_date("start_time").alias("d")).distinct()
    day_counts = days.groupBy((F.weekday("d") + 1).cast("int").alias("weekday")).agg(F.count(F.lit(1)).alias("days"))
    joined = cells.join(day_counts, "weekday")
    return joined.select(
        "weekday", "hour", "calls", "unanswered", "days", ratio("calls", "days").alias("avg_calls_per_day")
    )


def week_over_week_volume(tickets: DataFrame) -> DataFrame:
    weekly = (
        timed(kept_flagged(tickets))
        .groupBy("client_id", week_start("start_time").alias("week_start"))
        .agg(F.count(F.lit(1)).alias("calls"))
    )
    prev = weekly.select(
        F.col("client_id").alias("p_client"),
        F.date_add("week_start", 7).alias("p_week"),
        F.col("calls").alias("p_calls"),
    )
    joined = weekly.join(
        prev,
        weekly["client_id"].eqNullSafe(prev["p_client"]) & (weekly["week_start"] == prev["p_week"]),
        "left",
    )
    prev_calls = F.coalesce(F.col("p_calls"), F.lit(0)).cast("long")
    return joined.select(
        "client_id",
        "week_start",
        "calls",
        prev_calls.alias("prev_calls"),
        ratio(F.col("calls") - prev_calls, F.when(prev_calls != 0, prev_calls)).alias("change"),
    )


def daily_calls_per(tickets: DataFrame, key: str) -> DataFrame:
    return (
        timed(kept_flagged(tickets))
        .groupBy(key, F.to_date("start_time").alias("call_date"))
        .agg(F.count(F.lit(1)).alias("calls"))
    )


def moving_average_volume(tickets: DataFrame, days: int = 7) -> DataFrame:
    """Trailing moving average of daily calls per client; missing days count as 0."""
    daily = daily_calls_per(tickets, "client_id")
    w = Window.partitionBy("client_id").orderBy(F.unix_date("call_date")).rangeBetween(-(days - 1), 0)
    return daily.withColumn("ma7", F.sum("calls").over(w) / F.lit(float(days)))


def cumulative_monthly_calls(tickets: DataFrame) -> DataFrame:
    daily = daily_calls_per(tickets, "campaign_id")
    w = (
        Window.partitionBy("campaign_id", F.trunc("call_date", "month"))
        .orderBy("call_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumn("month_to_date", F.sum("calls").over(w))


def abandonment_trend(tickets: DataFrame) -> DataFrame:
    """Daily unanswered share and its change; the window spans one row per calendar day."""
    daily = (
        timed(kept_flagged(tickets))
        .groupBy(F.to_date("start_time").alias("call_date"))
        .agg(F.count(F.lit(1)).alias("calls"), F.sum("unanswered").cast("long").alias("unanswered"))
        .withColumn("share", ratio("unanswered", "calls"))
    )
    prev = F.lag("share").over(Window.partitionBy().orderBy("call_date"))
    return daily.withColumn("prev_share", prev).withColumn("delta", F.col("share") - F.col("prev_share"))


def volume_anomalies(tickets: DataFrame, weeks: int = 4, min_calls: int = 10, sigmas: float = 3.0) -> DataFrame:
    """Campaign hours far above the same weekday and hour of the previous weeks.

    Each hour's count is sent forward to the same hour 1..weeks weeks later,
    so the baseline is an equi-join, not a range join; missing weeks count 0.
    """
    hourly = (
        timed(kept_flagged(tickets))
        .groupBy("campaign_id", F.to_date("start_time").alias("call_date"), F.hour("start_time").alias("call_hour"))
        .agg(F.count(F.lit(1)).alias("calls"))
    )
    first_day = hourly.agg(F.min("call_date")).first()[0]
    if first_day is None:
        return hourly.select(
            "campaign_id", "call_date", "call_hour", "calls", F.lit(None).cast("double").alias("baseline"),
            F.lit(None).cast("double").alias("sd"),
        )
    shifted = hourly.select(
        "campaign_id",
        F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("k"),
        "call_date",
        "call_hour",
        "calls",
    ).select(
        F.col("campaign_id").alias("b_campaign"),
        F.date_add("call_date", F.col("k") * 7).alias("b_date"),
        F.col("call_hour").alias("b_hour"),
        F.col("calls").alias("b_calls"),
    )
    history = shifted.groupBy("b_campaign", "b_date", "b_hour").agg(
        F.sum("b_calls").alias("s"), F.sum(F.col("b_calls") * F.col("b_calls")).alias("ss")
    )
    eligible = hourly.where(F.col("call_date") >= F.date_add(F.lit(first_day.isoformat()).cast("date"), 28))
    joined = eligible.join(
        history,
        eligible["campaign_id"].eqNullSafe(history["b_campaign"])
        & (eligible["call_date"] == history["b_date"])
        & (eligible["call_hour"] == history["b_hour"]),
        "left",
    )
    s = F.coalesce(F.col("s"), F.lit(0)).cast("double")
    ss = F.coalesce(F.col("ss"), F.lit(0)).cast("double")
    baseline = s / F.lit(float(weeks))
    sd = F.sqrt(F.greatest(F.lit(0.0), (F.lit(float(weeks)) * ss - s * s) / F.lit(float(weeks * weeks))))
    scored = joined.select("campaign_id", "call_date", "call_hour", "calls", baseline.alias("baseline"), sd.alias("sd"))
    return scored.where(
        (F.col("calls") >= min_calls) & (F.col("calls") > F.col("baseline") + F.lit(sigmas) * F.col("sd"))
    )


def handle_time_percentiles(tickets: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of handle seconds per agent.

    ``percentile_approx`` keeps a mergeable sketch per agent, so a hot agent
    is combined map-side; with accuracy 10000 the rank error is n / 10000.
    """
    rows = with_agent(kept_flagged(tickets)).select(
        "agent_id", seconds_between("start_time", "end_time").alias("handle_sec")
    )
    rows = rows.where(F.col("handle_sec").isNotNull())
    agg = rows.groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("handle_sec", [0.5, 0.9], accuracy).alias("p"),
    )
    return agg.select("agent_id", "n", F.col("p")[0].cast("long").alias("p50"), F.col("p")[1].cast("long").alias("p90"))


def top_callers(tickets: DataFrame, top: int = 20) -> DataFrame:
    """The most frequent calling numbers; a top-k, so the limit is the feature."""
    per_number = (
        kept_flagged(tickets)
        .where(F.col("source_number").isNotNull())
        .groupBy("source_number")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.sum("answered").cast("long").alias("answered"),
            F.count_distinct("campaign_id").alias("campaigns"),
        )
    )
    leaders = per_number.orderBy(F.col("calls").desc(), F.col("source_number").asc()).limit(top)
    w = Window.partitionBy().orderBy(F.col("calls").desc(), F.col("source_number").asc())
    return leaders.select(
        F.row_number().over(w).cast("int").alias("rank"), "source_number", "calls", "answered", "campaigns"
    )


def qa_sample_per_agent(tickets: DataFrame, per_group: int = 3, seed: int = 7, salts: int = 64) -> DataFrame:
    """A seeded uniform sample of distinct answered tickets per agent and week.

    Each ticket gets a pseudo-random key from the seed and its id; the
    sample is the ``per_group`` smallest keys. Candidates are first cut to
    ``per_group`` per (agent, week, salt), which keeps the exact result while
    no task sorts a hot agent-week on its own.
    """
    eligible = distinct_tickets(timed(with_agent(kept_flagged(tickets))).where(F.col("answered") == 1)).select(
        "agent_id",
        week_start("start_time").alias("week_start"),
        "ticket_id",
        "start_time",
        F.xxhash64(F.lit(seed), F.col("ticket_id")).alias("draw"),
    )
    salted = eligible.withColumn("salt", F.pmod(F.col("draw"), F.lit(salts)))
    w1 = Window.partitionBy("agent_id", "week_start", "salt").orderBy("draw", "ticket_id")
    first_cut = salted.withColumn("r", F.row_number().over(w1)).where(F.col("r") <= per_group)
    w2 = Window.partitionBy("agent_id", "week_start").orderBy("draw", "ticket_id")
    final = first_cut.withColumn("r", F.row_number().over(w2)).where(F.col("r") <= per_group)
    return final.select("agent_id", "week_start", "ticket_id", "start_time")


def forecast_hourly_volume(tickets: DataFrame, weeks: int = 4) -> DataFrame:
    """Next week's hourly calls per campaign: the mean of the same weekday and hour
    over the last ``weeks`` complete weeks before the forecast start (missing
    hours count as 0). The forecast week starts the day after the last call date.
    """
    hourly = (
        timed(kept_flagged(tickets))
        .groupBy("campaign_id", F.to_date("start_time").alias("call_date"), F.hour("start_time").alias("call_hour"))
        .agg(F.count(F.lit(1)).alias("calls"))
    )
    last_day = hourly.agg(F.max("call_date")).first()[0]
    if last_day is None:
        return hourly.select(
            "campaign_id",
            F.col("call_date").alias("forecast_date"),
            "call_hour",
            F.lit(None).cast("double").alias("forecast_calls"),
        ).limit(0)
    last = F.lit(last_day.isoformat()).cast("date")
    recent = hourly.where(F.col("call_date") > F.date_sub(last, 7 * weeks))
    # history date d maps to the same weekday inside the forecast week
    days_back = F.datediff(last, F.col("call_date"))
    target = F.date_add(F.col("call_date"), ((F.floor(days_back / 7) + 1) * 7).cast("int"))
    return (
        recent.groupBy("campaign_id", target.alias("forecast_date"), "call_hour")
        .agg((F.sum("calls") / F.lit(float(weeks))).alias("forecast_calls"))
    )


def queue_time_abandonment(tickets: DataFrame) -> DataFrame:
    """Unanswered calls bucketed by queue wait instead of talk time."""
    ranges = [("q_0_5", None, 5), ("q_6_20", 6, 20), ("q_21_60", 21, 60), ("q_61_120", 61, 120), ("q_over_120", 121, None)]
    q = F.col("queue_time")
    cols = []
    for name, lo, hi in ranges:
        cond = q <= hi if lo is None else (q >= lo if hi is None else q.between(lo, hi))
        cols.append(F.sum(F.when(cond, F.col("unanswered")).otherwise(0)).cast("long").alias(name))
    return (
        kept_flagged(tickets)
        .groupBy(cut_label("campaign_name").alias("campaign_name"), F.to_date("start_time").alias("call_date"))
        .agg(F.sum("unanswered").cast("long").alias("unanswered"), *cols)
    )


def answer_flag_disagreement(tickets: DataFrame) -> DataFrame:
    flag = F.col("is_answered")
    return (
        kept_flagged(tickets)
        .groupBy(F.to_date("start_time").alias("call_date"))
        .agg(
            F.count(F.lit(1)).alias("kept_calls"),
            F.count_if((flag == 1) & (F.col("answered") == 0)).alias("flag_only"),
            F.count_if((F.col("answered") == 1) & (flag == 0)).alias("rule_only"),
            F.count_if(flag.isNull()).alias("flag_null"),
        )
    )


# Reference statements (DuckDB) of the reports above, over the raw tables.
_ANSWERED = "CASE WHEN agent_id <> '\\N' AND answer_time <> '0000-00-00 00:00:00' THEN 1 ELSE 0 END"
_KEPT = (
    f"WITH kept AS (SELECT *, {_ANSWERED} AS answered, 1 - {_ANSWERED} AS unanswered, "
    "CAST(start_time AS DATE) AS call_date, hour(start_time)::INTEGER AS call_hour "
    "FROM call_tickets WHERE status <> 'RECORDING') "
)
_AGENT = "agent_id IS NOT NULL AND agent_id <> '\\N'"

PEAK_HOUR_PER_DAY_SQL = _KEPT + (
    ", h AS (SELECT call_date, call_hour, count(*)::BIGINT AS c FROM kept WHERE start_time IS NOT NULL GROUP BY ALL), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY call_date ORDER BY c DESC, call_hour) AS rn, "
    "sum(c) OVER (PARTITION BY call_date)::BIGINT AS day_calls FROM h) "
    "SELECT call_date, call_hour AS peak_hour, c AS peak_calls, day_calls, c::DOUBLE / day_calls AS peak_share "
    "FROM r WHERE rn = 1"
)
TOP_AGENTS_BY_ANSWERED_SQL = _KEPT + (
    f", a AS (SELECT client_id, date_trunc('month', start_time)::DATE AS month, agent_id, sum(answered)::BIGINT AS answered "
    f"FROM kept WHERE {_AGENT} AND start_time IS NOT NULL GROUP BY ALL), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY client_id, month ORDER BY answered DESC, agent_id) AS rk FROM a) "
    "SELECT client_id, month, rk::INTEGER AS rank, agent_id, answered FROM r WHERE rk <= 5"
)
SERVICE_LEVEL_SQL = _KEPT + (
    "SELECT campaign_id, call_date, count(*)::BIGINT AS offered, sum(answered)::BIGINT AS answered, "
    "count(*) FILTER (WHERE answered = 1 AND queue_time <= 20)::BIGINT AS answered_in_time, "
    "(count(*) FILTER (WHERE answered = 1 AND queue_time <= 20))::DOUBLE / NULLIF(count(*), 0) AS service_level "
    "FROM kept WHERE direction = 'IN' AND start_time IS NOT NULL GROUP BY ALL"
)
QUEUE_WAIT_STATS_SQL = _KEPT + (
    "SELECT campaign_id, call_date, count(*)::BIGINT AS calls, avg(queue_time)::DOUBLE AS avg_queue_sec, "
    "max(queue_time)::INTEGER AS max_queue_sec, avg(ring_time)::DOUBLE AS avg_ring_sec FROM kept GROUP BY ALL"
)
TYPIFICATION_DISTRIBUTION_SQL = _KEPT + (
    ", c AS (SELECT campaign_id, date_trunc('month', start_time)::DATE AS month, typification_code, count(*)::BIGINT AS calls "
    "FROM kept WHERE start_time IS NOT NULL GROUP BY ALL) "
    "SELECT *, calls::DOUBLE / sum(calls) OVER (PARTITION BY campaign_id, month) AS share FROM c"
)
AGENT_DAILY_ACTIVITY_SQL = _KEPT + (
    "SELECT agent_id, call_date, min(start_time) AS first_start, max(end_time) AS last_end, count(*)::BIGINT AS calls, "
    "sum(answered)::BIGINT AS answered, sum(CASE WHEN answered = 1 THEN talk_time END)::BIGINT AS talk_seconds, "
    "sum(CASE WHEN is_answered = 1 THEN post_call_time END)::BIGINT AS acw_seconds "
    f"FROM kept WHERE {_AGENT} AND start_time IS NOT NULL GROUP BY ALL"
)
DISTINCT_CALLERS_SQL = _KEPT + (
    "SELECT campaign_id, call_date, count(*)::BIGINT AS calls, count(DISTINCT source_number)::BIGINT AS callers "
    "FROM kept WHERE start_time IS NOT NULL GROUP BY ALL"
)
REPEAT_CALLERS_SQL = _KEPT + (
    ", d AS (SELECT DISTINCT * FROM kept WHERE source_number IS NOT NULL AND start_time IS NOT NULL), "
    "m AS (SELECT d.*, EXISTS (SELECT 1 FROM d e WHERE e.source_number = d.source_number "
    "AND e.start_time < d.start_time AND e.start_time >= d.start_time - INTERVAL 24 HOUR) AS rep FROM d) "
    "SELECT call_date, count(*)::BIGINT AS calls, count(*) FILTER (WHERE rep)::BIGINT AS repeat_calls, "
    "count(DISTINCT source_number)::BIGINT AS callers, "
    "(count(*) FILTER (WHERE rep))::DOUBLE / count(*) AS repeat_share FROM m GROUP BY call_date"
)
WEEKDAY_HOUR_HEATMAP_SQL = _KEPT + (
    ", t AS (SELECT * FROM kept WHERE start_time IS NOT NULL), "
    "c AS (SELECT isodow(start_time)::INTEGER AS weekday, call_hour AS hour, count(*)::BIGINT AS calls, "
    "sum(unanswered)::BIGINT AS unanswered FROM t GROUP BY ALL), "
    "dd AS (SELECT isodow(call_date)::INTEGER AS weekday, count(DISTINCT call_date)::BIGINT AS days FROM t GROUP BY ALL) "
    "SELECT c.weekday, hour, calls, unanswered, days, calls::DOUBLE / days AS avg_calls_per_day "
    "FROM c JOIN dd ON c.weekday = dd.weekday"
)
WEEK_OVER_WEEK_VOLUME_SQL = _KEPT + (
    ", w AS (SELECT client_id, date_trunc('week', start_time)::DATE AS week_start, count(*)::BIGINT AS calls "
    "FROM kept WHERE start_time IS NOT NULL GROUP BY ALL) "
    "SELECT w.client_id, w.week_start, w.calls, coalesce(p.calls, 0)::BIGINT AS prev_calls, "
    "(w.calls - coalesce(p.calls, 0))::DOUBLE / NULLIF(coalesce(p.calls, 0), 0) AS change "
    "FROM w LEFT JOIN w p ON w.client_id IS NOT DISTINCT FROM p.client_id AND p.week_start = w.week_start - 7"
)
MOVING_AVERAGE_VOLUME_SQL = _KEPT + (
    ", d AS (SELECT client_id, call_date, count(*)::BIGINT AS calls FROM kept WHERE start_time IS NOT NULL GROUP BY ALL) "
    "SELECT client_id, call_date, calls, sum(calls) OVER (PARTITION BY client_id ORDER BY call_date "
    "RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)::DOUBLE / 7 AS ma7 FROM d"
)
CUMULATIVE_MONTHLY_CALLS_SQL = _KEPT + (
    ", d AS (SELECT campaign_id, call_date, count(*)::BIGINT AS calls FROM kept WHERE start_time IS NOT NULL GROUP BY ALL) "
    "SELECT campaign_id, call_date, calls, sum(calls) OVER (PARTITION BY campaign_id, date_trunc('month', call_date) "
    "ORDER BY call_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS month_to_date FROM d"
)
ABANDONMENT_TREND_SQL = _KEPT + (
    ", d AS (SELECT call_date, count(*)::BIGINT AS calls, sum(unanswered)::BIGINT AS unanswered, "
    "sum(unanswered)::DOUBLE / count(*) AS share FROM kept WHERE start_time IS NOT NULL GROUP BY ALL) "
    "SELECT *, lag(share) OVER (ORDER BY call_date) AS prev_share, share - lag(share) OVER (ORDER BY call_date) AS delta FROM d"
)
VOLUME_ANOMALIES_SQL = _KEPT + (
    ", h AS (SELECT campaign_id, call_date, call_hour, count(*)::BIGINT AS calls FROM kept "
    "WHERE start_time IS NOT NULL GROUP BY ALL), "
    "b AS (SELECT h.campaign_id, h.call_date, h.call_hour, h.calls, "
    "coalesce(p1.calls, 0) AS c1, coalesce(p2.calls, 0) AS c2, coalesce(p3.calls, 0) AS c3, coalesce(p4.calls, 0) AS c4 "
    "FROM h "
    "LEFT JOIN h p1 ON p1.campaign_id = h.campaign_id AND p1.call_hour = h.call_hour AND p1.call_date = h.call_date - 7 "
    "LEFT JOIN h p2 ON p2.campaign_id = h.campaign_id AND p2.call_hour = h.call_hour AND p2.call_date = h.call_date - 14 "
    "LEFT JOIN h p3 ON p3.campaign_id = h.campaign_id AND p3.call_hour = h.call_hour AND p3.call_date = h.call_date - 21 "
    "LEFT JOIN h p4 ON p4.campaign_id = h.campaign_id AND p4.call_hour = h.call_hour AND p4.call_date = h.call_date - 28 "
    "WHERE h.call_date >= (SELECT min(call_date) FROM h) + 28), "
    "s AS (SELECT campaign_id, call_date, call_hour, calls, (c1 + c2 + c3 + c4) / 4.0 AS baseline, "
    "sqrt(greatest(0, (4.0 * (c1*c1 + c2*c2 + c3*c3 + c4*c4) - (c1 + c2 + c3 + c4)^2) / 16.0)) AS sd FROM b) "
    "SELECT * FROM s WHERE calls >= 10 AND calls > baseline + 3 * sd"
)
TOP_CALLERS_SQL = _KEPT + (
    ", n AS (SELECT source_number, count(*)::BIGINT AS calls, sum(answered)::BIGINT AS answered, "
    "count(DISTINCT campaign_id)::BIGINT AS campaigns FROM kept WHERE source_number IS NOT NULL GROUP BY ALL) "
    "SELECT (row_number() OVER (ORDER BY calls DESC, source_number))::INTEGER AS rank, * FROM n "
    "ORDER BY calls DESC, source_number LIMIT 20"
)
QUEUE_TIME_ABANDONMENT_SQL = _KEPT + (
    "SELECT coalesce(substr(campaign_name, 1, 255), 'N/A') AS campaign_name, call_date, sum(unanswered)::BIGINT AS unanswered, "
    "sum(CASE WHEN queue_time <= 5 THEN unanswered ELSE 0 END)::BIGINT AS q_0_5, "
    "sum(CASE WHEN queue_time BETWEEN 6 AND 20 THEN unanswered ELSE 0 END)::BIGINT AS q_6_20, "
    "sum(CASE WHEN queue_time BETWEEN 21 AND 60 THEN unanswered ELSE 0 END)::BIGINT AS q_21_60, "
    "sum(CASE WHEN queue_time BETWEEN 61 AND 120 THEN unanswered ELSE 0 END)::BIGINT AS q_61_120, "
    "sum(CASE WHEN queue_time >= 121 THEN unanswered ELSE 0 END)::BIGINT AS q_over_120 FROM kept GROUP BY ALL"
)
ANSWER_FLAG_DISAGREEMENT_SQL = _KEPT + (
    "SELECT call_date, count(*)::BIGINT AS kept_calls, "
    "count(*) FILTER (WHERE is_answered = 1 AND answered = 0)::BIGINT AS flag_only, "
    "count(*) FILTER (WHERE answered = 1 AND is_answered = 0)::BIGINT AS rule_only, "
    "count(*) FILTER (WHERE is_answered IS NULL)::BIGINT AS flag_null FROM kept GROUP BY ALL"
)


SESSION_GAP_MICROS = 30 * 60 * 1_000_000


def session_calls(tickets: DataFrame) -> DataFrame:
    """Distinct timed calls with a calling number, all statuses, with the answered flag."""
    calls = flag_calls(tickets).where(F.col("source_number").isNotNull() & F.col("start_time").isNotNull())
    return distinct_tickets(calls).select("ticket_id", "source_number", "start_time", "answered")


def merge_sessions(pieces: DataFrame, gap_micros: int = SESSION_GAP_MICROS) -> DataFrame:
    """Joins parts of sessions of a number that lie less than ``gap_micros`` apart.

    A part is a session of some of the calls. More calls can only join sessions,
    never split them, so merging parts gives the sessions of all calls.
    """
    order = Window.partitionBy("source_number").orderBy("session_start", "last_call_start")
    before = F.max("last_call_start").over(order.rowsBetween(Window.unboundedPreceding, -1))
    gap = ntz_micros("session_start") - ntz_micros("before")
    starts = (F.col("before").isNull() | (gap >= F.lit(gap_micros))).cast("long")
    numbered = pieces.withColumn("before", before).withColumn("starts", starts)
    return (
        numbered.withColumn("session", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("source_number", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("last_call_start").alias("last_call_start"),
            F.sum("calls").alias("calls"),
            F.sum("answered").alias("answered"),
        )
        .drop("session")
    )


def sessions_from_calls(calls: DataFrame, gap_micros: int = SESSION_GAP_MICROS) -> DataFrame:
    """Contact sessions per number: a gap of ``gap_micros`` or more starts a new one.

    Sessions are formed within each number and clock hour, so a hot number is
    spread over its hours. Only these few rows are then merged per number.
    """
    in_hour = Window.partitionBy("source_number", "bucket").orderBy("t", "ticket_id")
    rows = calls.withColumn("t", ntz_micros("start_time")).withColumn("bucket", F.floor(F.col("t") / F.lit(HOUR_MICROS)))
    starts = (F.col("t") - F.lag("t").over(in_hour) >= F.lit(gap_micros)).cast("long")
    rows = rows.withColumn("starts", F.coalesce(starts, F.lit(0)))
    rows = rows.withColumn("part", F.sum("starts").over(in_hour.rowsBetween(Window.unboundedPreceding, 0)))
    pieces = rows.groupBy("source_number", "bucket", "part").agg(
        F.min("start_time").alias("session_start"),
        F.max("start_time").alias("last_call_start"),
        F.count(F.lit(1)).alias("calls"),
        F.sum("answered").cast("long").alias("answered"),
    )
    return merge_sessions(pieces.drop("bucket", "part"), gap_micros)


def caller_sessions(tickets: DataFrame) -> DataFrame:
    return sessions_from_calls(session_calls(tickets))


CALLER_SESSIONS_SQL = (
    f"WITH c AS (SELECT DISTINCT ticket_id, source_number, start_time, {_ANSWERED} AS answered FROM call_tickets "
    "WHERE source_number IS NOT NULL AND start_time IS NOT NULL), "
    "g AS (SELECT *, lag(start_time) OVER (PARTITION BY source_number ORDER BY start_time, ticket_id) AS prev FROM c), "
    "s AS (SELECT *, sum(CASE WHEN prev IS NULL OR start_time >= prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END) "
    "OVER (PARTITION BY source_number ORDER BY start_time, ticket_id ROWS UNBOUNDED PRECEDING) AS sid FROM g) "
    "SELECT source_number, min(start_time) AS session_start, max(start_time) AS last_call_start, count(*)::BIGINT AS calls, "
    "sum(answered)::BIGINT AS answered FROM s GROUP BY source_number, sid"
)


def next_outbound(tickets: DataFrame, horizon_hours: int = 24) -> DataFrame:
    """For each unanswered inbound kept call, the next outbound call to the same number.

    Calls are bucketed by number and clock hour. The next outbound call after
    t is either later in the same bucket (a window over that bucket) or the
    first outbound call of one of the following ``horizon_hours`` buckets (a
    window over per-bucket minima), so no task holds a hot number's raw rows
    across buckets. ``delay_sec`` is NULL when nobody called back in time.
    """
    calls = (
        distinct_tickets(timed(kept_flagged(tickets)))
        .where(F.col("source_number").isNotNull() & F.col("direction").isin("IN", "OUT"))
        .select(
            "ticket_id",
            "source_number",
            "start_time",
            "direction",
            "unanswered",
            ntz_micros("start_time").alias("t"),
        )
        .withColumn("bucket", F.floor(F.col("t") / F.lit(HOUR_MICROS)))
    )
    out_t = F.when(F.col("direction") == "OUT", F.col("t"))
    later_in_bucket = Window.partitionBy("source_number", "bucket").orderBy("t").rangeBetween(1, Window.unboundedFollowing)
    calls = calls.withColumn("next_out_same", F.min(out_t).over(later_in_bucket))
    firsts = calls.groupBy("source_number", "bucket").agg(F.min(out_t).alias("first_out"))
    ahead = Window.partitionBy("source_number").orderBy("bucket").rangeBetween(1, horizon_hours)
    firsts = firsts.withColumn("next_out_later", F.min("first_out").over(ahead))
    abandoned = calls.where((F.col("direction") == "IN") & (F.col("unanswered") == 1))
    joined = abandoned.join(firsts.select("source_number", "bucket", "next_out_later"), ["source_number", "bucket"])
    nxt = F.coalesce(F.col("next_out_same"), F.col("next_out_later"))
    delay = nxt - F.col("t")
    in_time = delay <= F.lit(horizon_hours * HOUR_MICROS)
    return joined.select(
        "ticket_id",
        "source_number",
        "start_time",
        F.when(in_time, ((delay - delay % F.lit(1_000_000)) / F.lit(1_000_000)).cast("long")).alias("delay_sec"),
    )


def callback_responsiveness(tickets: DataFrame) -> DataFrame:
    """Per day: abandoned inbound calls, how many got an outbound call back within 1 and 24 hours."""
    marked = next_outbound(tickets)
    return marked.groupBy(F.to_date("start_time").alias("call_date")).agg(
        F.count(F.lit(1)).alias("abandoned_inbound"),
        F.count_if(F.col("delay_sec") <= 3600).alias("called_back_1h"),
        F.count_if(F.col("delay_sec").isNotNull()).alias("called_back_24h"),
        F.percentile_approx("delay_sec", 0.5, 1000).cast("long").alias("median_delay_sec"),
    )


def queue_hour_abandonment(tickets: DataFrame) -> DataFrame:
    """Abandonment by the hour callers entered the queue, per campaign and day."""
    queued = kept_flagged(tickets).where(F.col("queue_date").isNotNull())
    grouped = queued.groupBy(
        "campaign_id", F.to_date("queue_date").alias("queue_day"), F.hour("queue_date").alias("queue_hour")
    ).agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum("unanswered").cast("long").alias("unanswered"),
        F.avg("queue_time").alias("avg_queue_sec"),
    )
    return grouped.withColumn("abandon_share", ratio("unanswered", "calls"))


CALLBACK_EXACT_SQL = (
    _KEPT
    + ", d AS (SELECT DISTINCT ON (ticket_id) * FROM kept WHERE start_time IS NOT NULL AND source_number IS NOT NULL "
    "AND direction IN ('IN', 'OUT')), "
    "a AS (SELECT ticket_id, source_number, start_time, (SELECT min(o.start_time) FROM d o WHERE o.source_number = d.source_number "
    "AND o.direction = 'OUT' AND o.start_time > d.start_time) AS nxt FROM d WHERE direction = 'IN' AND unanswered = 1) "
    "SELECT ticket_id, source_number, start_time, CASE WHEN nxt <= start_time + INTERVAL 24 HOUR THEN "
    "trunc((epoch_us(nxt) - epoch_us(start_time)) / 1000000.0)::BIGINT END AS delay_sec FROM a"
)
QUEUE_HOUR_ABANDONMENT_SQL = _KEPT + (
    "SELECT campaign_id, CAST(queue_date AS DATE) AS queue_day, hour(queue_date)::INTEGER AS queue_hour, "
    "count(*)::BIGINT AS calls, sum(unanswered)::BIGINT AS unanswered, avg(queue_time)::DOUBLE AS avg_queue_sec, "
    "sum(unanswered)::DOUBLE / count(*) AS abandon_share FROM kept WHERE queue_date IS NOT NULL GROUP BY ALL"
)
FORECAST_HOURLY_VOLUME_SQL = _KEPT + (
    ", h AS (SELECT campaign_id, call_date, call_hour, count(*) AS calls FROM kept WHERE start_time IS NOT NULL GROUP BY ALL), "
    "l AS (SELECT max(call_date) AS last FROM h), "
    "r AS (SELECT h.*, (h.call_date + 7 * (CAST(floor((l.last - h.call_date) / 7) AS INTEGER) + 1)) AS forecast_date "
    "FROM h, l WHERE h.call_date > l.last - 28) "
    "SELECT campaign_id, forecast_date, call_hour, sum(calls) / 4.0 AS forecast_calls FROM r GROUP BY ALL"
)

"""Reports for planning lines, staff and dialling: open calls, patience, attempts, occupancy and pauses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchboard.functions.calls import answered_flag, epoch_second, kept_call, ntz_micros
from switchboard.schemas import NO_AGENT

DAY = 86_400_000_000
PAUSE_OVER = "END"
UNKNOWN_REASON = "UNKNOWN"


def peak_concurrent_calls(tickets: DataFrame) -> DataFrame:
    """Per day, the most calls open at one moment and the first moment with that many.

    Starts and ends are summed per moment. Open calls are carried from minute to
    minute by the few minute totals, and counted within each minute on its own.
    """
    calls = tickets.where(kept_call() & (F.col("end_time") > F.col("start_time"))).distinct()
    first, last = F.to_date("start_time"), F.to_date("end_time")
    midnights = F.when(last > first, F.sequence(F.date_add(first, 1), last)).otherwise(F.array().cast("array<date>"))
    change = lambda moment, by: F.struct(moment.alias("moment"), F.lit(by).cast("long").alias("change"))
    changes = F.concat(
        F.array(change(F.col("start_time"), 1), change(F.col("end_time"), -1)),
        F.transform(midnights, lambda d: change(d.cast("timestamp_ntz"), 0)),
    )
    moments = calls.select(F.inline(changes)).groupBy("moment").agg(F.sum("change").alias("change"))
    moments = moments.withColumn("minute", F.floor(epoch_second("moment") / 60))
    earlier = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    # One row per minute of the calendar, so this window stays small.
    minutes = moments.groupBy("minute").agg(F.sum("change").alias("net"))
    opening = minutes.select("minute", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("opening"))
    so_far = Window.partitionBy("minute").orderBy("moment")
    is_open = (F.col("opening") + F.sum("change").over(so_far)).alias("open")
    counted = moments.join(opening, "minute").select("moment", is_open).where("open > 0")
    peak = F.min(F.struct((-F.col("open")).alias("less"), "moment"))
    return counted.groupBy(F.to_date("moment").alias("call_date")).agg(peak.alias("peak")).select(
        "call_date", (-F.col("peak.less")).alias("peak_calls"), F.col("peak.moment").alias("peak_at")
    )


def caller_patience_curve(tickets: DataFrame) -> DataFrame:
    """Share of inbound callers still willing to wait after each second at which someone gave up.

    A product-limit estimate: answered callers count as willing to wait until
    they were answered, so quick answers don't make callers look impatient.
    """
    inbound = tickets.where(kept_call() & (F.col("direction") == "IN") & F.col("queue_time").isNotNull())
    waits = inbound.groupBy("campaign_id", F.greatest("queue_time", F.lit(0)).alias("wait_sec")).agg(
        F.count("*").alias("calls"), F.sum(1 - answered_flag()).cast("long").alias("gave_up")
    )
    longest_first = Window.partitionBy("campaign_id").orderBy(F.desc("wait_sec"))
    shortest_first = Window.partitionBy("campaign_id").orderBy("wait_sec")
    at_risk = waits.withColumn("at_risk", F.sum("calls").over(longest_first)).where("gave_up > 0")
    still_waiting = F.product(1 - F.col("gave_up") / F.col("at_risk")).over(shortest_first)
    return at_risk.select("campaign_id", "wait_sec", "at_risk", "gave_up", still_waiting.alias("still_waiting"))


def outbound_attempt_yield(tickets: DataFrame) -> DataFrame:
    """Per campaign and attempt number, outbound attempts and first contacts, to decide when to stop dialling.

    Only the number of attempts up to its first contact matters of each dialled
    number, so calls are counted and never sorted.
    """
    dialled = kept_call() & (F.col("direction") == "OUT") & F.col("source_number").isNotNull() & F.col("start_time").isNotNull()
    number = ["campaign_id", "source_number"]
    calls = tickets.where(dialled).distinct().select(
        *number, F.struct("start_time", "ticket_id").alias("at"), answered_flag().alias("answered")
    )
    contacts = calls.where("answered = 1").groupBy(*number).agg(F.min("at").alias("contact"))
    tried = calls.join(contacts, number, "left").where("contact IS NULL OR at <= contact")
    numbers = tried.groupBy(*number).agg(
        F.count("*").cast("int").alias("attempt_no"), F.count_if(F.col("at") == F.col("contact")).alias("reached")
    )
    ended = numbers.groupBy("campaign_id", "attempt_no").agg(
        F.count("*").alias("numbers"), F.count_if(F.col("reached") > 0).alias("contacts")
    )
    every = ended.groupBy("campaign_id").agg(F.max("attempt_no").alias("most"), F.sum("numbers").alias("dialled"))
    steps = every.select("campaign_id", "dialled", F.explode(F.sequence(F.lit(1), "most")).alias("attempt_no"))
    filled = steps.join(ended, ["campaign_id", "attempt_no"], "left").na.fill(0, ["numbers", "contacts"])
    on = Window.partitionBy("campaign_id").orderBy(F.desc("attempt_no"))
    up_to = Window.partitionBy("campaign_id").orderBy("attempt_no")
    return filled.withColumn("attempts", F.sum("numbers").over(on)).select(
        "campaign_id",
        "attempt_no",
        "attempts",
        "contacts",
        (F.col("contacts") / F.col("attempts")).alias("contact_rate"),
        (F.sum("contacts").over(up_to) / F.col("dialled")).alias("reached_share"),
    )


def _ended_session() -> Column:
    return F.col("logout_time") > F.col("login_time")


def _logged_in(sessions: DataFrame) -> DataFrame:
    """``(agent_id, work_date, micros)``: time covered by at least one session, split at midnight."""
    login, logout = ntz_micros("login_time"), ntz_micros("logout_time")
    spans = sessions.where((F.col("agent_id") != NO_AGENT) & _ended_session()).select(
        "agent_id", login.alias("login"), logout.alias("logout")
    )
    days = F.sequence(F.floor(F.col("login") / DAY), F.floor((F.col("logout") - 1) / DAY))
    parts = spans.withColumn("day", F.explode(days)).select(
        "agent_id",
        "day",
        F.greatest("login", F.col("day") * DAY).alias("begin"),
        F.least("logout", (F.col("day") + 1) * DAY).alias("end"),
    )
    before = Window.partitionBy("agent_id", "day").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    new = F.greatest(F.col("end") - F.greatest("begin", F.max("end").over(before)), F.lit(0))
    return parts.withColumn("new", new).groupBy(
        "agent_id", F.date_from_unix_date(F.col("day").cast("int")).alias("work_date")
    ).agg(F.sum("new").alias("micros"))


def agent_occupancy(sessions: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per agent and day, the share of logged-in time spent talking and in after-call work."""
    positive = lambda column, when: F.sum(F.when(when, F.greatest(column, F.lit(0))).otherwise(0)).cast("long")
    work = (
        tickets.where(kept_call() & (F.col("agent_id") != NO_AGENT) & F.col("start_time").isNotNull())
        .distinct()
        .groupBy("agent_id", F.to_date("start_time").alias("work_date"))
        .agg(
            positive("talk_time", answered_flag() == 1).alias("talk_seconds"),
            positive("post_call_time", F.col("is_answered") == 1).alias("acw_seconds"),
        )
    )
    both = _logged_in(sessions).join(work, ["agent_id", "work_date"], "left").na.fill(0, ["talk_seconds", "acw_seconds"])
    seconds = F.col("micros") / 1e6
    talk, acw = F.col("talk_seconds") / seconds, F.col("acw_seconds") / seconds
    return both.select(
        "agent_id",
        "work_date",
        seconds.alias("logged_in_seconds"),
        "talk_seconds",
        "acw_seconds",
        talk.alias("talk_share"),
        acw.alias("acw_share"),
        (talk + acw).alias("occupancy"),
    )


def agent_shrinkage(sessions: DataFrame) -> DataFrame:
    """Per day and reason, working time that agents lost between sessions.

    A pause runs from the moment when an agent's sessions so far have all ended
    to the next login on the same day. It has the reason of the session that
    ended last.
    """
    logins = sessions.where((F.col("agent_id") != NO_AGENT) & F.col("login_time").isNotNull())
    before = Window.partitionBy("agent_id").orderBy("login_time", "session_id").rowsBetween(Window.unboundedPreceding, -1)
    reason = F.coalesce(F.upper("logout_reason"), F.lit(UNKNOWN_REASON)).alias("reason")
    ended = F.when(_ended_session(), F.struct("logout_time", "session_id", reason))
    pauses = (
        logins.withColumn("last", F.max(ended).over(before))
        .where(F.col("login_time") > F.col("last.logout_time"))
        .groupBy("agent_id", "last")
        .agg(F.min("login_time").alias("back"))
        .where((F.to_date("back") == F.to_date("last.logout_time")) & (F.col("last.reason") != PAUSE_OVER))
    )
    lost = pauses.groupBy(F.to_date("back").alias("work_date"), F.col("last.reason").alias("reason")).agg(
        F.count_distinct("agent_id").alias("agents"),
        F.count("*").alias("pauses"),
        F.sum(ntz_micros("back") - ntz_micros("last.logout_time")).alias("away"),
    )
    worked = _logged_in(sessions).groupBy("work_date").agg(F.sum("micros").alias("worked"))
    day = Window.partitionBy("work_date")
    planned = F.coalesce("worked", F.lit(0)) + F.sum("away").over(day)
    return lost.join(worked, "work_date", "left").select(
        "work_date", "reason", "agents", "pauses", (F.col("away") / 1e6).alias("away_seconds"), (F.col("away") / planned).alias("shrinkage")
    )

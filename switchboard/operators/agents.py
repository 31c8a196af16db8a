"""Checks of the agents behind calls: calls taken while logged out, and names typed in several ways."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchboard.operators.activity import with_agent
from switchboard.operators.base import kept_flagged
from switchboard.schemas import DEFAULT_LABEL

FOREVER = "9999-12-31 00:00:00"


def _session_ends(sessions: DataFrame) -> DataFrame:
    """One row per agent and login time: ``until``, and the latest recorded logout, NULL if none follows the login."""
    recorded = F.col("logout_time") > F.col("login_time")
    logins = sessions.groupBy("agent_id", "login_time").agg(
        F.max(F.when(recorded, F.col("logout_time"))).alias("logout"), F.max(F.coalesce(~recorded, F.lit(True))).alias("unrecorded")
    )
    following = F.lead("login_time").over(Window.partitionBy("agent_id").orderBy("login_time"))
    open_end = F.when(F.col("unrecorded"), F.coalesce(following, F.lit(FOREVER).cast("timestamp_ntz")))
    return logins.select("agent_id", "login_time", F.greatest("logout", open_end).alias("until"))


def calls_outside_login(tickets: DataFrame, sessions: DataFrame) -> DataFrame:
    """Answered calls that the agent took while no login session of theirs was open.

    A session without a usable logout lasts until the agent's next login. Calls,
    logins and logouts are put in order per agent and day; what earlier and later
    days contribute is one row per day. So no call is compared with every session,
    and an agent's history never has to be in order at once.
    """
    calls = kept_flagged(tickets).where("answered = 1 AND queue_answer IS NOT NULL")
    calls = calls.select("agent_id", F.col("queue_answer").alias("at"), "ticket_id").distinct()
    none = lambda name: F.lit(None).cast("timestamp_ntz").alias(name)
    no_call = F.lit(None).cast("long").alias("ticket_id")
    known = sessions.where("agent_id IS NOT NULL AND login_time IS NOT NULL")
    logins = _session_ends(known).select(
        "agent_id", F.col("login_time").alias("at"), no_call, "until", none("logout"), F.col("login_time").alias("login")
    )
    logouts = known.where("logout_time > login_time").select(
        "agent_id", F.col("logout_time").alias("at"), no_call, none("until"), F.col("logout_time").alias("logout"), none("login")
    )
    events = calls.select("*", none("until"), none("logout"), none("login")).unionByName(logins).unionByName(logouts)
    events = events.withColumns({"day": F.to_date("at"), "is_call": F.col("ticket_id").isNotNull()})

    days = events.groupBy("agent_id", "day").agg(F.max("until").alias("until"), F.max("logout").alias("logout"), F.min("login").alias("login"))
    past = Window.partitionBy("agent_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    future = Window.partitionBy("agent_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    around = days.select(
        "agent_id",
        "day",
        F.max("until").over(past).alias("until_before"),
        F.max("logout").over(past).alias("logout_before"),
        F.min("login").over(future).alias("login_after"),
    )
    # At the same moment, logins and logouts come before calls, and a later login is strictly later.
    whole = Window.partitionBy("agent_id", "day")
    so_far = whole.orderBy("at", "is_call").rowsBetween(Window.unboundedPreceding, 0)
    to_come = whole.orderBy(F.desc("at"), F.desc("is_call")).rowsBetween(Window.unboundedPreceding, 0)
    seen = events.select(
        "agent_id",
        "day",
        "ticket_id",
        "at",
        F.max("until").over(so_far).alias("until"),
        F.max("logout").over(so_far).alias("logout"),
        F.min("login").over(to_come).alias("login"),
    ).where("ticket_id IS NOT NULL")
    covered = F.greatest("until", "until_before") > F.col("at")
    return seen.join(around, ["agent_id", "day"]).where(~F.coalesce(covered, F.lit(False))).select(
        "ticket_id",
        "agent_id",
        F.col("at").alias("taken_at"),
        F.greatest("logout", "logout_before").alias("last_logout"),
        F.least("login", "login_after").alias("next_login"),
    )


CALLS_OUTSIDE_LOGIN_SQL = """
WITH c AS (
  SELECT DISTINCT ticket_id, agent_id, queue_answer AS taken_at FROM call_tickets
  WHERE status <> 'RECORDING' AND agent_id <> '\\N' AND answer_time <> '0000-00-00 00:00:00' AND queue_answer IS NOT NULL
), s AS (
  SELECT agent_id, login_time, logout_time, CASE WHEN logout_time > login_time THEN logout_time ELSE coalesce(
    (SELECT min(n.login_time) FROM agent_sessions n WHERE n.agent_id = a.agent_id AND n.login_time > a.login_time),
    TIMESTAMP '9999-12-31') END AS until
  FROM (SELECT DISTINCT * FROM agent_sessions) a
)
SELECT ticket_id, agent_id, taken_at,
  (SELECT max(logout_time) FROM s WHERE s.agent_id = c.agent_id AND logout_time > login_time AND logout_time <= taken_at) AS last_logout,
  (SELECT min(login_time) FROM s WHERE s.agent_id = c.agent_id AND login_time > taken_at) AS next_login
FROM c WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.agent_id = c.agent_id AND login_time <= taken_at AND taken_at < until)
"""


def _without_one(text: str) -> Column:
    """The text itself and every text made by leaving out one of its characters."""
    size = F.length(text)
    cut = F.transform(F.sequence(F.lit(1), size), lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, size)))
    return F.array_distinct(F.when(size > 0, F.concat(F.array(text), cut)).otherwise(F.array(text)))


def _one_edit(a: str, b: str) -> Column:
    """Equal, or one character added, left out, replaced, or swapped with its neighbour."""
    size = F.length(a)
    swapped = lambda i: F.concat(
        F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substring(a, i + 2, size)
    )
    swap = (size > 1) & F.exists(F.sequence(F.lit(1), F.greatest(size - 1, F.lit(1))), lambda i: swapped(i) == F.col(b))
    return (F.levenshtein(a, b) <= 1) | swap


def agent_name_correction(tickets: DataFrame) -> DataFrame:
    """For each spelling of an agent's name, the most used one that is at most one edit away.

    Names within one edit have a text in common after one character is left out of
    each, so candidates meet in a join on those texts and only they are compared.
    """
    named = with_agent(tickets).where(F.col("agent_name") != DEFAULT_LABEL).dropDuplicates(["ticket_id"])
    pairs = named.groupBy("agent_name", "agent_id").agg(F.count("*").alias("tickets"))
    plain = F.lower(F.regexp_replace("agent_name", r"(?U)^\s+|\s+$", ""))
    spellings = pairs.groupBy("agent_name").agg(F.sum("tickets").alias("tickets")).withColumn("plain", plain)
    # Spellings that differ in case or outer blanks only are as close to others as their best one.
    best = F.min(F.struct((-F.col("tickets")).alias("order"), "agent_name")).alias("best")
    names = spellings.groupBy("plain").agg(best)
    texts = names.select("plain", "best", F.explode(_without_one("plain")).alias("text"))
    other = texts.select(F.col("plain").alias("near"), F.col("best").alias("near_best"), "text")
    close = texts.join(other, "text").select("plain", "near", "near_best").distinct().where(_one_edit("plain", "near"))
    likely = close.groupBy("plain").agg(F.min("near_best")["agent_name"].alias("likely_name"))
    found = spellings.join(likely, "plain").select(F.col("agent_name").alias("spelling"), "tickets", "likely_name")

    agents = pairs.select(F.col("agent_name").alias("likely_name"), "agent_id")
    shared = found.join(pairs.select(F.col("agent_name").alias("spelling"), "agent_id"), "spelling").join(
        agents, ["likely_name", "agent_id"], "left_semi"
    )
    same = shared.select("spelling", F.lit(True).alias("same")).distinct()
    return found.join(same, "spelling", "left").select(
        "spelling", "tickets", "likely_name", F.coalesce("same", F.lit(False)).alias("same_agent")
    )


AGENT_NAME_CORRECTION_SQL = """
WITH t AS (
  SELECT DISTINCT * FROM call_tickets WHERE agent_id <> '\\N' AND agent_name <> 'N/A'
), s AS (
  SELECT agent_name, count(*)::BIGINT AS tickets, lower(regexp_replace(agent_name, '^\\s+|\\s+$', '', 'g')) AS plain
  FROM t GROUP BY agent_name
), n AS (
  SELECT a.agent_name AS spelling, a.tickets, b.agent_name AS likely_name FROM s a JOIN s b ON damerau_levenshtein(a.plain, b.plain) <= 1
  QUALIFY row_number() OVER (PARTITION BY a.agent_name ORDER BY b.tickets DESC, encode(b.agent_name)) = 1
)
SELECT *, EXISTS (
  SELECT 1 FROM t x JOIN t y ON x.agent_id = y.agent_id WHERE x.agent_name = n.spelling AND y.agent_name = n.likely_name
) AS same_agent FROM n
"""

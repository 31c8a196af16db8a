"""Client enrichment and the staged ticket rows every load starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchboard.functions.calls import answered_flag, kept_call
from switchboard.schemas import TICKET_COLUMNS

def client_lookup(clients: DataFrame) -> DataFrame:
    """Client id and name as they join tickets: every listing is kept."""
    return clients.select("client_id", F.col("name").alias("client_name"))


def enrich_clients(tickets: DataFrame, clients: DataFrame) -> DataFrame:
    """Left join of tickets to clients on client_id.

    A client id listed k times yields k rows per ticket; unmatched and NULL
    ids yield one row with a NULL client_name.
    """
    return tickets.join(client_lookup(clients), "client_id", "left")


def base_master(tickets: DataFrame, clients: DataFrame) -> DataFrame:
    """Every ticket with its client name and answered/unanswered flags, unfiltered."""
    answered = answered_flag()
    return enrich_clients(tickets, clients).select(
        answered.alias("answered"),
        (F.lit(1) - answered).alias("unanswered"),
        F.col("client_name"),
        *[F.col(c) for c in TICKET_COLUMNS],
    )


def kept_calls(base: DataFrame) -> DataFrame:
    """Drops tickets whose status is exactly RECORDING, and NULL statuses."""
    return base.where(kept_call())


def flag_calls(tickets: DataFrame) -> DataFrame:
    """Tickets with answered/unanswered flags and no client join."""
    answered = answered_flag()
    return tickets.withColumn("answered", answered).withColumn("unanswered", F.lit(1) - answered)


def kept_flagged(tickets: DataFrame) -> DataFrame:
    """Kept calls with their flags, for the reports that need no client."""
    return flag_calls(tickets.where(kept_call()))


BASE_MASTER_SQL = """
SELECT
  CASE WHEN t.agent_id <> '\\N' AND t.answer_time <> '0000-00-00 00:00:00' THEN 1 ELSE 0 END::INTEGER AS answered,
  (1 - CASE WHEN t.agent_id <> '\\N' AND t.answer_time <> '0000-00-00 00:00:00' THEN 1 ELSE 0 END)::INTEGER AS unanswered,
  c.name AS client_name,
  t.*
FROM call_tickets t LEFT JOIN client_accounts c ON t.client_id = c.client_id
"""

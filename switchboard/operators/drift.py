"""Find summary hours whose tickets changed since they were loaded, from a small record per hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchboard.schemas import TICKET_COLUMNS

HOUR = ["call_date", "call_hour"]


def hour_records(tickets: DataFrame) -> DataFrame:
    """Per call hour, the number of tickets and a fingerprint of all their columns, to be stored at load time.

    ``tickets`` holds each ticket once. The fingerprint is two sums of row hashes, so
    the order of rows doesn't matter and it is added up before the shuffle.
    """
    # A hash passes over NULLs, so it also takes in which columns are NULL.
    missing = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in TICKET_COLUMNS])
    total = lambda *seed: F.sum(F.xxhash64(missing, *TICKET_COLUMNS, *seed).cast("decimal(20,0)"))
    hours = tickets.groupBy(F.to_date("start_time").alias("call_date"), F.hour("start_time").alias("call_hour"))
    return hours.agg(F.count("*").alias("tickets"), total().alias("sum_one"), total(F.lit(1)).alias("sum_two"))


def stale_hours(stored: DataFrame, tickets: DataFrame) -> DataFrame:
    """Hours whose tickets are no longer those that ``stored`` records describe; NULL starts are an hour of their own."""
    then = stored.select(*[F.col(c).alias(f"then_{c}") for c in stored.columns])
    now = hour_records(tickets)
    same_hour = [F.col(c).eqNullSafe(F.col(f"then_{c}")) for c in HOUR]
    both = now.join(then, same_hour[0] & same_hour[1], "full")
    is_now = F.col("tickets").isNotNull()
    changed = [~F.col(c).eqNullSafe(F.col(f"then_{c}")) for c in ("tickets", "sum_one", "sum_two")]
    return both.where(changed[0] | changed[1] | changed[2]).select(
        *[F.when(is_now, F.col(c)).otherwise(F.col(f"then_{c}")).alias(c) for c in HOUR],
        F.coalesce("then_tickets", F.lit(0)).alias("tickets_then"),
        F.coalesce("tickets", F.lit(0)).alias("tickets_now"),
    )

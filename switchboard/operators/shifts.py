"""Find when a campaign's share of unanswered calls changed for good."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchboard.operators.base import kept_flagged

LEAST_DATES = 7
#: What a further period must improve the fit by; a single bad day doesn't.
PENALTY = 10.0


def _fit(calls: np.ndarray, unanswered: np.ndarray) -> np.ndarray:
    """Log-likelihood of the calls' outcomes under their own share; 0 where all ended alike."""
    part = lambda n: n * np.log(np.where(n > 0, n, 1) / calls)
    return part(unanswered) + part(calls - unanswered)


def periods(calls: np.ndarray, unanswered: np.ndarray) -> list[int]:
    """Starts of the consecutive periods that explain the daily counts best.

    The best division up to a date is the best of: a last period from some earlier
    date on, after the best division up to that one. Equal ones go to fewer periods,
    then to earlier starts.
    """
    n = len(calls)
    all_calls, all_unanswered = np.r_[0, np.cumsum(calls)], np.r_[0, np.cumsum(unanswered)]
    best = np.full(n + 1, -np.inf)
    best[0] = 0.0
    starts: list[list[int]] = [[] for _ in range(n + 1)]
    for end in range(LEAST_DATES, n + 1):
        begins = np.r_[0, np.arange(LEAST_DATES, end - LEAST_DATES + 1)]
        fits = _fit(all_calls[end] - all_calls[begins], all_unanswered[end] - all_unanswered[begins])
        scores = best[begins] + fits - PENALTY * (begins > 0)
        equal = begins[scores >= scores.max() - 1e-9]
        _, starts[end] = min((len(starts[b]), [*starts[b], int(b)]) for b in equal)
        best[end] = scores.max()
    return starts[n] or [0]


def _campaign_periods(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("call_date", ignore_index=True)
    starts = periods(days["calls"].to_numpy(), days["unanswered"].to_numpy())
    ends = [*starts[1:], len(days)]
    sums = [days.iloc[a:b][["calls", "unanswered"]].sum() for a, b in zip(starts, ends)]
    out = pd.DataFrame({
        "campaign_id": days["campaign_id"].iloc[0],
        "period_start": days["call_date"].iloc[starts].to_numpy(),
        "period_end": days["call_date"].iloc[[b - 1 for b in ends]].to_numpy(),
        "calls": [int(s["calls"]) for s in sums],
        "unanswered": [int(s["unanswered"]) for s in sums],
    })
    out["unanswered_share"] = out["unanswered"] / out["calls"]
    out["change"] = out["unanswered_share"].diff()
    return out


def abandonment_shifts(tickets: DataFrame) -> DataFrame:
    """One row per campaign and period with a steady share of unanswered calls; a steady campaign has one.

    Calls are counted per campaign and date first, so a task holds one row per date
    of a campaign, however many calls it has.
    """
    calls = kept_flagged(tickets).where("start_time IS NOT NULL").select("ticket_id", "campaign_id", "start_time", "unanswered")
    days = calls.distinct().groupBy("campaign_id", F.to_date("start_time").alias("call_date")).agg(
        F.count("*").alias("calls"), F.sum("unanswered").cast("long").alias("unanswered")
    )
    found = days.groupBy("campaign_id").applyInPandas(
        _campaign_periods,
        "campaign_id long, period_start date, period_end date, calls long, unanswered long, unanswered_share double, change double",
    )
    return found.withColumn("change", F.when(~F.isnan("change"), F.col("change")))

"""Row matching used by summary refreshes and their checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchboard.schemas import DEFAULT_LABEL, GRAIN_KEYS

PLAIN_KEYS = ["client_id", "direction", "marker_type", "agent_id", "call_date", "call_hour"]
LABEL_KEYS = ["agent_name", "campaign_name"]


def matching_keys_condition(stored: DataFrame, fresh_keys: DataFrame, prefix: str = "fresh_") -> Column:
    """The legacy refresh's delete condition.

    Six keys compare with plain equality, so a NULL on either side never
    matches; the two names compare with a stored NULL read as 'N/A'.
    ``fresh_keys`` carries the fresh keys under ``prefix``.
    """
    conds = [stored[k] == fresh_keys[f"{prefix}{k}"] for k in PLAIN_KEYS]
    conds += [F.coalesce(stored[k], F.lit(DEFAULT_LABEL)) == fresh_keys[f"{prefix}{k}"] for k in LABEL_KEYS]
    return reduce(lambda a, b: a & b, conds)


def null_safe_keys_condition(left: DataFrame, right: DataFrame, keys=GRAIN_KEYS, prefix: str = "r_") -> Column:
    """All keys equal, NULL matching NULL; ``right`` carries its keys under ``prefix``."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[f"{prefix}{k}"]) for k in keys])


def deleted_by_keys(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored rows the legacy refresh deletes: those some fresh row matches, each once."""
    keys = fresh.select(*[F.col(k).alias(f"fresh_{k}") for k in GRAIN_KEYS])
    return stored.join(keys, matching_keys_condition(stored, keys), "left_semi")


def refresh_loss(legacy: DataFrame, correct: DataFrame) -> DataFrame:
    """Per call hour: calls in the legacy result against a correct rebuild.

    ``lost`` is negative where the legacy refresh double counts;
    ``duplicate_groups`` counts key groups stored more than once in the hour.
    """
    hour = ["call_date", "call_hour"]
    legacy_groups = legacy.groupBy(*GRAIN_KEYS).agg(
        F.sum("total_calls").alias("calls"), F.count(F.lit(1)).alias("copies")
    )
    legacy_hours = legacy_groups.groupBy(*hour).agg(
        F.sum("calls").alias("legacy_calls"), F.count_if(F.col("copies") > 1).alias("duplicate_groups")
    )
    correct_hours = correct.groupBy(*hour).agg(F.sum("total_calls").alias("correct_calls"))
    joined = legacy_hours.alias("l").join(
        correct_hours.alias("c"),
        F.col("l.call_date").eqNullSafe(F.col("c.call_date")) & F.col("l.call_hour").eqNullSafe(F.col("c.call_hour")),
        "full",
    )
    legacy_calls = F.coalesce(F.col("legacy_calls"), F.lit(0)).cast("long")
    correct_calls = F.coalesce(F.col("correct_calls"), F.lit(0)).cast("long")
    return joined.select(
        F.coalesce(F.col("l.call_date"), F.col("c.call_date")).alias("call_date"),
        F.coalesce(F.col("l.call_hour"), F.col("c.call_hour")).alias("call_hour"),
        legacy_calls.alias("legacy_calls"),
        correct_calls.alias("correct_calls"),
        (correct_calls - legacy_calls).alias("lost"),
        F.coalesce(F.col("duplicate_groups"), F.lit(0)).cast("long").alias("duplicate_groups"),
    )


def reconcile(refreshed: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Summary rows that differ between a refreshed and a rebuilt table.

    Rows match on the eight keys with NULL equal to NULL; a matched pair
    differs when any measure differs (NULL-safe). ``side`` says which.
    """
    measures = [c for c in refreshed.columns if c not in GRAIN_KEYS]
    left = refreshed.select(*GRAIN_KEYS, F.struct(*measures).alias("m"), F.lit(True).alias("present"))
    right = rebuilt.select(
        *[F.col(k).alias(f"r_{k}") for k in GRAIN_KEYS], F.struct(*measures).alias("r_m"), F.lit(True).alias("r_present")
    )
    joined = left.join(right, null_safe_keys_condition(left, right), "full")
    side = (
        F.when(F.col("r_present").isNull(), F.lit("refreshed_only"))
        .when(F.col("present").isNull(), F.lit("rebuilt_only"))
        .when(~F.col("m").eqNullSafe(F.col("r_m")), F.lit("different"))
    )
    diff = joined.select(
        *[F.when(F.col("present"), F.col(k)).otherwise(F.col(f"r_{k}")).alias(k) for k in GRAIN_KEYS],
        side.alias("side"),
        F.col("m.total_calls").alias("refreshed_calls"),
        F.col("r_m.total_calls").alias("rebuilt_calls"),
    )
    return diff.where(F.col("side").isNotNull())


class ReconciliationError(AssertionError):
    """Raised when a refreshed summary disagrees with a rebuild."""


def assert_reconciled(diff: DataFrame) -> DataFrame:
    """Fails the run when any summary row differs; returns the (empty) difference."""
    if not diff.isEmpty():
        sample = [r.asDict() for r in diff.take(5)]
        raise ReconciliationError(f"refreshed summary differs from a rebuild, e.g. {sample}")
    return diff

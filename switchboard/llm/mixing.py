"""Order documents so that every prefix mixes their sources by target weights."""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1024
#: A schedule of more slots is joined by a shuffle.
BROADCAST_SLOTS = 500_000


def pfair_slots(shares: Mapping[str, int]) -> list[str]:
    """One period of a proportionate-fair schedule: which source fills each slot.

    With ``D`` the sum of the shares, block ``j`` of a source with share ``q``
    may run from slot ``floor(j*D/q)`` and must be placed before slot
    ``ceil((j+1)*D/q)``. Taking the earliest deadline first meets all deadlines,
    so after ``t`` slots each source is within one block of ``t*q/D``.
    """
    period = sum(shares.values())
    waiting = [(0, -(-period // q), source, 0) for source, q in shares.items() if q > 0]
    heapq.heapify(waiting)
    ready: list[tuple[int, str, int]] = []
    slots = []
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, deadline, source, j = heapq.heappop(waiting)
            heapq.heappush(ready, (deadline, source, j))
        _, source, j = heapq.heappop(ready)
        slots.append(source)
        q = shares[source]
        if j + 1 < q:
            heapq.heappush(waiting, ((j + 1) * period // q, -(-(j + 2) * period // q), source, j + 1))
    return slots


def tempered_shares(sizes: DataFrame, exponent: float = 0.5, total: int = 1000) -> DataFrame:
    """``sizes`` (one row a source, with its ``count``) with a ``share`` near ``total`` times its part of all ``count ** exponent``.

    Shares are integers of at least 1. An exponent below 1 flattens dominant sources.
    """
    weight = F.pow("count", F.lit(exponent))
    scale = sizes.agg(F.sum(weight)).first()[0] or 1.0
    return sizes.withColumn("share", F.greatest(F.lit(1), F.round(total * weight / scale)).cast("long"))


def mix_sources(docs: DataFrame, shares: Mapping[str, int] | None = None, carry: Sequence[str] = ()) -> DataFrame:
    """Give every document its ``position`` in the mixture, from 0 without gaps.

    ``shares`` are positive integer target weights by source; a source without
    one has share 1. Without ``shares`` they follow ``tempered_shares``. A block is
    one document, so each source stays within one document of its target in every
    prefix, until a source runs out; the rest then keep their relative weights.
    Every row is placed once. Within a source the order is pseudo-random and
    repeats from run to run.

    Returns ``doc_id``, ``source``, the ``carry`` columns and ``position``. A
    null source counts as the empty name. Repeated rows are placed like any
    other; columns of fixed width tell apart rows without an id.

    In a turn each source places as many documents as its share. The mix changes
    only at turns in which a source runs out, and its schedule for one turn is
    worked out in a task of its own. The driver holds those turns: at most about
    three times the square root of the number of documents.
    """
    if shares and min(shares.values()) < 1:
        raise ValueError("shares must be positive")
    spark = docs.sparkSession
    carried = [c for c in carry if c not in ("doc_id", "source")]
    long_types = ("string", "binary", "array", "map", "struct", "variant")
    fixed = [c for c, kind in docs.dtypes if c != "doc_id" and not kind.startswith(long_types)]
    named = docs.select(
        "doc_id", "source", *carried, F.coalesce("source", F.lit("")).alias("_name"), F.xxhash64("doc_id", *fixed).alias("_order")
    ).withColumn("_bucket", F.pmod("_order", F.lit(BUCKETS)))

    sizes = named.groupBy("_name").count()
    if shares is None:
        sources = tempered_shares(sizes)
    else:
        given = spark.createDataFrame(list(shares.items()), "_name string, share long")
        sources = sizes.join(given, "_name", "left").withColumn("share", F.coalesce("share", F.lit(1)))
    sources = sources.selectExpr("_name", "share", "count div share AS full", "count % share AS rest")

    # Each different number of full turns takes as many documents, so there are few.
    full = [r["full"] for r in sources.select("full").distinct().collect()]
    starts = np.unique([0, *full, *[f + 1 for f in full]])

    @F.pandas_udf("int")
    def segment_of(turn: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, turn, side="right") - 1)

    # A source has its whole share up to the segment in which it runs out, and there what is left.
    mixes = (
        sources.withColumn("last", segment_of("full"))
        .withColumn("_segment", F.explode(F.sequence(F.lit(0), F.col("last"))))
        .withColumn("blocks", F.when(F.col("_segment") < F.col("last"), F.col("share")).otherwise(F.col("rest")))
        .where("blocks > 0")
    )
    periods = np.zeros(len(starts), np.int64)
    for row in mixes.groupBy("_segment").agg(F.sum("blocks").alias("n")).collect():
        periods[row["_segment"]] = row["n"]
    firsts = np.r_[0, np.cumsum(periods[:-1] * np.diff(starts))]

    def schedule(mix: pd.DataFrame) -> pd.DataFrame:
        slots = pd.DataFrame({"_name": pfair_slots(dict(zip(mix["_name"], mix["blocks"].tolist())))})
        return slots.assign(_segment=mix["_segment"].iat[0], _block=slots.groupby("_name").cumcount(), _slot=slots.index)

    slots = mixes.select("_segment", "_name", "blocks").groupBy("_segment").applyInPandas(
        schedule, "_segment int, _name string, _block long, _slot long"
    )
    if periods.sum() <= BROADCAST_SLOTS:
        slots = F.broadcast(slots)

    @F.pandas_udf("long")
    def turn_position(turn: pd.Series, segment: pd.Series) -> pd.Series:
        return pd.Series(firsts[segment] + periods[segment] * (turn - starts[segment]))

    before = Window.partitionBy("_name").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = named.groupBy("_name", "_bucket").count().select(
        "_name", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy("_name", "_bucket").orderBy("_order", "doc_id", *carried)
    numbered = (
        named.withColumn("_row", F.row_number().over(within) - 1)
        .join(offsets, ["_name", "_bucket"])
        .join(sources.select("_name", "share"), "_name")
        .withColumn("_index", F.col("_row") + F.col("_offset"))
        .withColumns({"_turn": F.expr("_index div share"), "_block": F.col("_index") % F.col("share")})
        .withColumn("_segment", segment_of("_turn"))
    )
    placed = numbered.join(slots, ["_segment", "_name", "_block"])
    position = turn_position("_turn", "_segment") + F.col("_slot")
    return placed.select("doc_id", "source", *carried, position.alias("position"))

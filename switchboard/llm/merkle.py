"""A Merkle manifest of a table: one digest that vouches for every row, and proofs for single rows.

Whoever holds the root can check any row of a copy with the few digests of its
proof, without the rest of the table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchboard.llm.workspace import Workspace

FAN_OUT = 8
#: Digests of the other members of a run, before and after the proved one.
SIBLINGS = "array<struct<before: array<string>, after: array<string>>>"


def row_digest(*values: Column | str) -> Column:
    """SHA-256 of a row: each value as ``bytes:value``, a null as ``-``."""
    parts = []
    for value in values:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a row's digest and its proof."""
    return F.aggregate(
        path, leaf, lambda digest, s: F.sha2(F.concat(F.array_join(s["before"], ""), digest, F.array_join(s["after"], "")), 256)
    )


def siblings(path: Column) -> Column:
    """All digests of a proof as one text, from the row up to the root, each run from left to right."""
    return F.array_join(F.transform(path, lambda s: F.array_join(F.concat(s["before"], s["after"]), "")), "")


@dataclass(frozen=True)
class Manifest:
    """``leaves``: ``tree``, ``rank`` from 0 and ``leaf`` beside the caller's columns. ``records``: each inner
    ``digest`` with its ``children``. ``trees``: each tree's ``rank``, ``subroot`` and ``height``. ``root`` is
    null for an empty table."""

    leaves: DataFrame
    records: DataFrame
    trees: DataFrame
    root: str | None
    height: int


def _ranked(rows: DataFrame, tree: str, order: Sequence[str], work: Workspace) -> DataFrame:
    """``rows`` with their ``rank`` within ``tree`` and the tree's ``width``; a large tree is spread over many tasks."""
    # The high bits of the id number the sorted parts, the low bits the rows in each.
    placed = work.stage(
        rows.repartitionByRange(F.asc_nulls_first(tree), *order)
        .sortWithinPartitions(F.asc_nulls_first(tree), *order)
        .withColumn("_at", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_at", 33))
    )
    runs = placed.groupBy(tree, "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    # One row per tree and part.
    whole = Window.partitionBy(tree)
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        F.col(tree).alias("_tree"),
        F.col("_part").alias("_run"),
        (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_rows").over(whole).alias("width"),
    )
    same = F.col(tree).eqNullSafe(F.col("_tree")) & (F.col("_part") == F.col("_run"))
    return placed.join(runs, same).withColumn("rank", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_tree", "_run", "_shift")


def _climb(nodes: DataFrame, work: Workspace) -> tuple[list[DataFrame], DataFrame]:
    """Records of all levels above ``nodes`` (``tree``, ``rank``, ``width``, ``digest``), and each tree's top."""
    records, tops, height = [], [], 0
    while True:
        tops.append(nodes.where("width = 1").select("tree", F.col("digest").alias("subroot"), F.lit(height).alias("height")))
        wide = nodes.where("width > 1")
        if wide.isEmpty():
            break
        run = F.transform(F.array_sort(F.collect_list(F.struct("rank", "digest"))), lambda c: c["digest"])
        upper = wide.groupBy("tree", F.expr(f"rank div {FAN_OUT}").alias("rank")).agg(
            F.any_value(F.expr(f"(width + {FAN_OUT - 1}) div {FAN_OUT}")).alias("width"), run.alias("children")
        )
        nodes = work.stage(upper.withColumn("digest", F.sha2(F.array_join("children", ""), 256)))
        records.append(nodes.select("digest", "children"))
        height += 1
    every = tops[0]
    for more in tops[1:]:
        every = every.unionByName(more)
    return records, every


def build_manifest(rows: DataFrame, by: str, key: str, leaf: Column, work: Workspace, carry: Sequence[str] = ()) -> Manifest:
    """Digest ``rows`` in one tree per value of ``by``, and the trees' subroots in one more.

    In each tree the leaves ascend by ``key`` (nulls first, ties by digest) and every
    ``FAN_OUT`` neighbours form the next level, until one digest is left. Trees are
    ordered by name in bytes, null first. ``leaf`` is the digest of a row.
    The tables of the manifest live as long as ``work``.
    """
    digested = work.stage(rows.select(F.col(by).alias("tree"), F.col(key).alias("key"), leaf.alias("leaf"), *carry))
    leaves = work.stage(_ranked(digested, "tree", ("key", "leaf"), work))
    records, trees = _climb(leaves.select("tree", "rank", "width", F.col("leaf").alias("digest")), work)
    one = trees.select(F.lit(0).alias("all"), F.col("tree").alias("name"), "subroot", "height")
    trees = work.stage(_ranked(one, "all", ("name", "subroot"), work))
    upper, tops = _climb(trees.select(F.col("all").alias("tree"), "rank", "width", F.col("subroot").alias("digest")), work)
    top = tops.first()
    every = digested.select(F.col("leaf").alias("digest"), F.array("leaf").alias("children")).limit(0)
    for more in [*records, *upper]:
        every = every.unionByName(more)
    # Equal digests have equal children.
    stored = work.stage(every.dropDuplicates(["digest"]))
    trees = trees.select(F.col("name").alias("tree"), "rank", "subroot", "height")
    return Manifest(leaves, stored, trees, top and top["subroot"], top["height"] if top else 0)


def _without(children: Column, digit: Column) -> Column:
    """A path segment: the children that a descent passes by."""
    before = F.slice(children, F.lit(1), digit)
    after = F.slice(children, digit + 2, F.lit(FAN_OUT))
    return F.array(F.struct(before.alias("before"), after.alias("after")))


def _descend(at: DataFrame, records: DataFrame) -> DataFrame:
    """One level down from ``digest``: every child, with its rank and the segments passed so far, nearest first."""
    opened = at.join(records, "digest").select(*at.drop("digest").columns, "children", F.posexplode("children").alias("digit", "digest"))
    return opened.withColumns(
        {"rank": F.col("rank") * FAN_OUT + F.col("digit"), "path": F.concat(_without(F.col("children"), F.col("digit")), "path")}
    ).drop("children", "digit")


def prove(manifest: Manifest, work: Workspace) -> DataFrame:
    """``manifest.leaves`` with their ``subroot``, ``root`` and ``path``, the proof that ``fold`` takes.

    All requests descend from the root together: those that share the first digits of
    their rank (in base ``FAN_OUT``) are one row until their ways part. At each level a
    node's children are looked up by digest, and those not on the way become a segment.
    The segments are kept in reverse, from the leaf up. The last step looks a leaf's run
    up by its tree and rank, so only the runs carry paths through the shuffle.
    """
    spark = manifest.records.sparkSession
    start = [(manifest.root, 0, [])] if manifest.root else []
    at = spark.createDataFrame(start, f"digest string, rank long, path {SIBLINGS}")
    for _ in range(manifest.height):
        at = _descend(at, manifest.records)
    named = manifest.trees.select("rank", "tree", "subroot", "height")
    at = work.stage(at.join(named, "rank").withColumn("rank", F.lit(0).cast("long")))
    highest = at.agg(F.max("height")).first()[0] or 0
    lone = at.where("height = 0").withColumn("children", F.array("digest"))
    runs = [lone.drop("digest")]
    at = at.where("height > 0")
    for level in range(highest, 0, -1):
        # Lower trees join when the highest are down to their level.
        last = at.where("height = 1").join(manifest.records, "digest")
        runs.append(last.drop("digest"))
        at = work.stage(_descend(at.where("height > 1"), manifest.records).withColumn("height", F.col("height") - 1))
    every = runs[0]
    for more in runs[1:]:
        every = every.unionByName(more)
    every = every.select(F.col("tree").alias("_tree"), F.col("rank").alias("_run"), "height", "children", "path", "subroot")
    same = F.col("tree").eqNullSafe(F.col("_tree")) & (F.expr(f"rank div {FAN_OUT}") == F.col("_run"))
    digit = (F.col("rank") % FAN_OUT).cast("int")
    path = F.when(F.col("height") == 0, F.col("path")).otherwise(F.concat(_without(F.col("children"), digit), "path"))
    proved = manifest.leaves.join(every, same).withColumns({"path": path, "root": F.lit(manifest.root)})
    return proved.drop("_tree", "_run", "height", "children", "width")

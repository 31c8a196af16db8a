"""Remove lines that many documents share, keeping one copy of each."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchboard.llm.workspace import Workspace

BLANKS = " \t\n\v\f\r"
MIN_CHARS = 20
MIN_DOCS = 3


def _line_key(line: Column) -> Column:
    """The line without outer blanks and with A-Z in lower case; other letters keep their case."""
    bare = F.btrim(line, F.lit(BLANKS))
    ascii_only = F.octet_length(bare) == F.length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(
        F.translate(bare, string.ascii_uppercase, string.ascii_lowercase)
    )


def dedup_lines(
    docs: DataFrame, carry: Sequence[str] = (), min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS
) -> DataFrame:
    """Drop shared lines everywhere but in the largest ``doc_id`` holding them.

    A line counts by its key (see ``_line_key``). Keys of ``min_chars`` code
    points or more in ``min_docs`` different documents are shared. Returns
    ``doc_id``, the ``carry`` columns, ``text`` with the remaining lines in
    order, ``n_lines`` and ``n_dropped``.

    A null or empty text is one empty line. Rows with the same ``doc_id`` are
    one document for the count. A null ``doc_id`` counts as no document and
    never keeps a shared line. A document that loses every line stays, with an
    empty text. Other input columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_hash"), *carry)
    lines = docs.select("doc_id", "text_hash", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    keys = lines.select("doc_id", "text_hash", "pos", _line_key(F.col("line")).alias("key"))
    # Two differently seeded 64-bit hashes stand for the key, so shuffles stay narrow.
    hashed = keys.where(F.length("key") >= min_chars).select(
        "doc_id", "text_hash", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")
    )
    with Workspace(docs.sparkSession, "line-dedup") as work:
        shared = work.stage(
            hashed.groupBy("h1", "h2")
            .agg(F.count_distinct("doc_id").alias("n_docs"), F.max("doc_id").alias("keeper"))
            .where(F.col("n_docs") >= min_docs)
            .select("h1", "h2", "keeper")
        )
        drops = (
            hashed.join(shared, ["h1", "h2"])
            .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
            .groupBy("doc_id", "text_hash")
            .agg(F.collect_set("pos").alias("dropped"))
            .checkpoint()
        )
    drops = drops.select(F.col("doc_id").alias("drop_id"), F.col("text_hash").alias("drop_hash"), "dropped")
    joined = docs.join(
        drops, F.col("doc_id").eqNullSafe(F.col("drop_id")) & (F.col("text_hash") == F.col("drop_hash")), "left"
    )
    parts = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), "dropped")
    kept_text = F.array_join(F.transform(kept, lambda i: F.get(parts, i)), "\n")
    return joined.select(
        "doc_id",
        *carry,
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept_text).alias("text"),
        F.size(parts).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )

"""Byte-level BPE encoding of whole texts, long ones in overlapping windows, and exact decoding."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Split pattern published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WINDOW = 32_768
OVERLAP = 1_024


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def default_ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


_encodings: dict[str, object] = {}


def _encoding(path: str):
    """The tokenizer, loaded once for each Python worker."""
    import tiktoken

    if path not in _encodings:
        _encodings[path] = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={}
        )
    return _encodings[path]


def _slices(batch: pa.RecordBatch, text: str, most: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows of about ``most`` bytes, so that results stay small in memory."""
    ends = np.cumsum(pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, done + most)))
        yield batch.slice(start, end - start)
        start = end


def _with_column(batch: pa.RecordBatch, drop: str, name: str, values: pa.Array) -> pa.RecordBatch:
    names = [n for n in batch.schema.names if n != drop]
    return pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), values], [*names, name])


def encode_pieces(pieces: DataFrame, ranks_path: str) -> DataFrame:
    """Replace ``text`` by ``ids``, its token ids; a null text has none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks_path)
        for whole in batches:
            for batch in _slices(whole, "text"):
                ids = [
                    np.asarray(encoding.encode_ordinary(t or ""), dtype=np.int32)
                    for t in batch.column("text").to_pylist()
                ]
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                flat = np.concatenate([*ids, np.empty(0, np.int32)])
                yield _with_column(batch, "text", "ids", pa.ListArray.from_arrays(offsets, pa.array(flat)))

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema if f.name != "text")
    return pieces.mapInArrow(run, f"{kept}, ids array<int>")


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes that the ``ids`` stand for, one after the other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks_path)
        for batch in batches:
            column = batch.column("ids")
            offsets, flat = column.offsets.to_numpy(), column.values.to_numpy()
            decoded = [encoding.decode_bytes(flat[a:b].tolist()) for a, b in zip(offsets, offsets[1:])]
            yield _with_column(batch, "", "decoded", pa.array(decoded, pa.binary()))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{schema}, decoded binary")


def _windows(long_docs: DataFrame, window: int, overlap: int) -> DataFrame:
    """``(row_id, part, start, text)``: windows of ``window`` code points, each with ``overlap`` of the next."""
    count = F.ceil(F.length("text") / window).cast("int")
    parts = long_docs.select("row_id", "text", F.explode(F.sequence(F.lit(0), count - 1)).alias("part"))
    start = (F.col("part") * window).cast("long")
    return parts.select(
        "row_id", "part", start.alias("start"), F.expr(f"substring(text, part * {window} + 1, {window + overlap})").alias("text")
    )


def _add_boundaries(windows: DataFrame, window: int, overlap: int) -> DataFrame:
    """Pre-tokenise each window and add the boundaries in the zones that it shares with its neighbours."""
    import regex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(SPLIT_PATTERN)
        for batch in batches:
            heads, tails = [], []
            for text, start in zip(batch.column("text").to_pylist(), batch.column("start").to_pylist()):
                ends = [m.end() for m in split.finditer(text)]
                # The last boundary is where the window was cut, not one of the text.
                heads.append([start + e for e in ends[:-1] if e < overlap])
                tails.append([start + e for e in ends[:-1] if e > window])
            longs = pa.list_(pa.int64())
            batch = _with_column(batch, "", "head", pa.array(heads, longs))
            yield _with_column(batch, "", "tail", pa.array(tails, longs))

    return windows.mapInArrow(
        run, "row_id string, part int, start long, text string, head array<long>, tail array<long>"
    )


def split_long_texts(long_docs: DataFrame, window: int = WINDOW, overlap: int = OVERLAP) -> DataFrame:
    """Cut texts at true pre-token boundaries: ``(row_id, part, text)``.

    Windows are pre-tokenised in parallel. Splitting depends only on where it
    starts, so from the first boundary that two neighbours share on, they agree;
    the text is cut there. A text in which some neighbours share no boundary
    (a run without a break longer than the overlap) stays in one piece.
    """
    tasks = long_docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    windows = _windows(long_docs, window, overlap).repartition(int(tasks), "row_id", "part")
    marked = _add_boundaries(windows, window, overlap)
    order = Window.partitionBy("row_id").orderBy("part")
    seam = F.array_min(F.array_intersect("head", F.lag("tail").over(order)))
    whole = Window.partitionBy("row_id")
    cut = (
        marked.withColumn("seam", F.when(F.col("part") == 0, F.lit(0)).otherwise(seam))
        .withColumn("next_seam", F.lead("seam").over(order))
        .withColumn("broken", F.max(F.col("seam").isNull()).over(whole))
    )
    begin = F.col("seam") - F.col("start")
    size = F.coalesce(F.col("next_seam") - F.col("seam"), F.length("text"))
    pieces = cut.where(~F.col("broken")).select(
        "row_id", "part", F.substring("text", (begin + 1).cast("int"), size.cast("int")).alias("text")
    )
    body = F.array_sort(F.collect_list(F.struct("part", F.substring("text", F.lit(1), F.lit(window)).alias("text"))))
    unbroken = (
        cut.where("broken")
        .groupBy("row_id")
        .agg(F.array_join(F.transform(body, lambda p: p["text"]), "").alias("text"))
        .select("row_id", F.lit(0).alias("part"), "text")
    )
    return pieces.unionByName(unbroken)


def encode(
    docs: DataFrame, ranks_path: str, window: int = WINDOW, overlap: int = OVERLAP, carry: Sequence[str] = ()
) -> DataFrame:
    """``doc_id``, the ``carry`` columns and ``ids``: the token ids of each whole text, without special tokens.

    Texts of up to ``window`` code points are encoded where they lie. Longer
    ones are cut by ``split_long_texts``, encoded in parallel and joined again.
    A null text counts as empty and has no ids. Repeated rows give one row each.
    Other input columns are ignored. Rows come in no particular order.
    """
    texts = docs.select("doc_id", *carry, F.coalesce("text", F.lit("")).alias("text"))
    short = encode_pieces(texts.where(F.length("text") <= window), ranks_path)
    # Equal rows share a row id, so they are cut once and then joined to each copy.
    row_id = F.concat_ws("-", F.col("doc_id").cast("string"), F.sha2("text", 256))
    long_texts = texts.where(F.length("text") > window).withColumn("row_id", row_id)
    distinct = long_texts.select("row_id", "text").dropDuplicates(["row_id"])
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = split_long_texts(distinct, window, overlap).repartition(tasks, "row_id", "part")
    parts = F.array_sort(F.collect_list(F.struct("part", "ids")))
    joined = encode_pieces(pieces, ranks_path).groupBy("row_id").agg(
        F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids")
    )
    copies = long_texts.select("row_id", "doc_id", *carry)
    return short.unionByName(joined.join(copies, "row_id").select("doc_id", *carry, "ids"))

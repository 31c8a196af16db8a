"""The operators applied to whole tables of a folder: functions of ``(spark, tables_dir)``."""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.llm import (
    bpe,
    line_dedup,
    lm_scoring,
    merkle,
    mixing,
    neighbours,
    pii,
    prefix_trie,
    quality,
    secrets,
    token_files,
    vector_dedup,
)
from switchboard.llm.workspace import Workspace


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def _spans_text(spans: Column, kinds: tuple[str, ...] | None = None) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, kinds)) if kinds else None
    kind = (lambda s: F.get(names, s["kind"])) if kinds else (lambda s: s["kind"])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind(s), s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts and a digest of the strict spans, and all spans."""
    found = pii.find_personal_data(_read(spark, tables_dir, "documents"))
    strict = F.filter("spans", lambda s: s["strict"])
    count = lambda kind: F.size(F.filter(strict, lambda s: s["kind"] == pii.KINDS.index(kind))).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in pii.KINDS],
        F.sha2(_spans_text(strict, pii.KINDS), 256).alias("base_sha256"),
        _spans_text(F.col("spans"), pii.KINDS).alias("spans"),
    )


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes that they decode to."""
    path = bpe.default_ranks_path()
    coded = bpe.decode(bpe.encode(_read(spark, tables_dir, "documents"), path), path)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of each document; one document in seven is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return lm_scoring.score_texts(_read(spark, tables_dir, "documents"), held_out)


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document and whether it is accepted."""
    return quality.score_quality(_read(spark, tables_dir, "documents"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of each document in a mixture that tempers the dominant sources."""
    return mixing.mix_sources(_read(spark, tables_dir, "documents"))


def leaked_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in each document: counts and a digest of the known formats, and all spans."""
    found = secrets.find_secrets(_read(spark, tables_dir, "documents"))
    known = F.filter("spans", lambda s: s["kind"] != "random")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in secrets.KINDS[:3]],
        F.sha2(_spans_text(known), 256).alias("base_sha256"),
        _spans_text(F.col("spans")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings to every fiftieth one."""
    vectors = _read(spark, tables_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def near_equal_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of near-equal embeddings with the same label."""
    return vector_dedup.near_equal_vectors(_read(spark, tables_dir, "embeddings"))


def shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines dropped from each document because others share them, and a digest of what stays."""
    kept = line_dedup.dedup_lines(_read(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def _joined_sha256(rows: DataFrame) -> DataFrame:
    """``(node, ends_sha256)``: digest of each node's ascending ids, read as a stream, so that a large group takes no memory."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, None
        for batch in batches:
            done = []
            for key, conv_id in zip(batch["node"], batch["conv_id"]):
                if digest is None or key != node:
                    if digest is not None:
                        done.append((node, digest.hexdigest()))
                    node, digest = key, sha256(b"%d" % conv_id)
                else:
                    digest.update(b",%d" % conv_id)
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if digest is not None:
            yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])

    return rows.repartition("node").sortWithinPartitions("node", "conv_id").mapInPandas(run, "node binary, ends_sha256 string")


def conversation_prefixes(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Every distinct conversation prefix, with a digest of the conversations that end there.

    ``ids`` may list further conversations, which have no turns.
    """
    digested = prefix_trie.turn_digests(turns, ids)
    ends = _joined_sha256(digested.select("node", "conv_id"))
    return prefix_trie.prefix_trie(digested).join(ends, "node", "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def verified_documents(docs: DataFrame) -> DataFrame:
    """Check a copy of each document, its ``received_text``, against the Merkle manifest of the originals."""
    fields = ("doc_id", "source", "lang", "n_chars")
    rows = docs.select(*fields, "text", merkle.row_digest(*fields, "received_text").alias("received"))
    with Workspace(docs.sparkSession, "manifest") as work:
        leaf = merkle.row_digest(*fields, "text")
        manifest = merkle.build_manifest(rows, "lang", "doc_id", leaf, work, carry=("received",))
        proved = merkle.prove(manifest, work).withColumn("folded_root", merkle.fold(F.col("received"), F.col("path")))
        return proved.select(
            F.col("key").alias("doc_id"),
            "leaf",
            "subroot",
            "root",
            F.sha2(merkle.siblings(F.col("path")), 256).alias("proof_sha256"),
            "folded_root",
            (F.col("folded_root") == F.col("root")).alias("verified"),
        ).checkpoint()


def token_files_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as binary token files and report what they hold: each document's place, length and checksum."""
    with Workspace(spark, "token-files") as work:
        tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        docs = _read(spark, tables_dir, "documents")
        files = work.stage(token_files.write_token_files(docs, tokenizer, 2, os.path.join(work.folder, "ids")))
        content = token_files.read_token_files(files)
        return content.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")).checkpoint()

"""Score texts by a word-pair language model whose counts sit in log-frequency Bloom filters."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log, log10

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchboard.llm.words import mix
from switchboard.llm.workspace import Workspace

#: Texts are handled in chunks of about so many tokens.
CHUNK_TOKENS = 700_000
#: Words and pairs are dealt over shards, one for so many tokens of the corpus.
SHARD_TOKENS = 1_000_000
LEVEL_BASE = 1.5
#: Further levels of pairs: so many bits each, in a filter which holds this many bits an entry.
PROBES = 8
BITS_PER_ENTRY = 40
#: Presence of a pair: so many bits in each of so many words of the filter, which holds this many bits a pair.
#: Fewer than one unseen pair in a million then passes for a seen one.
PRESENT_BITS = 8
PRESENT_WORDS = 3
PRESENT_BITS_PER_PAIR = 40
DISCOUNT = 0.75
#: Share of the probability after a word that its seen pairs can have.
MOST_SEEN = 0.99
END = b""
#: Set in the level of a pair for one of the chunks that ask for it.
FIRST_TO_ASK = 128


def shard_count(tokens: int) -> int:
    """Shards for a corpus of so many tokens: more text makes more shards, not larger ones."""
    return 1 + tokens // SHARD_TOKENS


def tokens(text: str) -> list[bytes]:
    """Words between blanks, with A-Z in lower case, then the end of the text."""
    return [*text.encode("utf-8", "replace").lower().split(), END]


@dataclass(frozen=True)
class PairFilter:
    """Counts of word pairs, each kept as membership of its levels ``1 .. 1 + log_base(count)``.

    ``present`` holds level 1, at which all pairs are probed, in few words for speed;
    ``bits`` holds the others, which only pairs found there reach.
    """

    present: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, pairs: np.ndarray, counts: np.ndarray) -> PairFilter:
        """The filter of different ``pairs`` with their ``counts``."""
        more = np.floor(np.log(counts) / log(LEVEL_BASE) + 1e-9).astype(np.int64)
        present = np.zeros(max(1, -(-len(pairs) * PRESENT_BITS_PER_PAIR // 64)), np.uint64)
        bits = np.zeros(max(1, -(-int(more.sum()) * BITS_PER_ENTRY // 64)), np.uint64)
        for word, mask in present_masks(pairs, len(present)):
            np.bitwise_or.at(present, word, mask)
        level = 2
        while len(pairs := pairs[more > 0]):
            more = more[more > 0] - 1
            key, step = probe_keys(pairs, level)
            for _ in range(PROBES):
                np.bitwise_or.at(bits, *bit_places(key, len(bits)))
                key += step
            level += 1
        return cls(present, bits)

    def levels(self, pairs: np.ndarray) -> np.ndarray:
        """Each pair's highest level, found by probing level after level; 0 for absent pairs."""
        found = np.zeros(len(pairs), np.int64)
        left = np.arange(len(pairs))
        for word, mask in present_masks(pairs, len(self.present)):
            left = left[(self.present[word[left]] & mask[left]) == mask[left]]
        level = 1
        while len(left):
            found[left] = level
            level += 1
            key, step = probe_keys(pairs[left], level)
            for _ in range(PROBES):
                word, bit = bit_places(key, len(self.bits))
                hit = (self.bits[word] & bit) != 0
                left, key, step = left[hit], key[hit] + step[hit], step[hit]
        return found


def level_counts(levels: np.ndarray) -> np.ndarray:
    """The middle of the counts that share a level; levels 1 to 3 hold one count each."""
    return (np.ceil(LEVEL_BASE ** (levels - 1.0)) + np.ceil(LEVEL_BASE**levels) - 1) / 2


def present_masks(pairs: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of the presence filter that stand for each pair, with the bits set there."""
    keys = mix(pairs + np.uint64(1))
    for _ in range(PRESENT_WORDS):
        keys = mix(keys + np.uint64(0x9E3779B97F4A7C15))
        places, mask = mix(keys), np.zeros(len(pairs), np.uint64)
        for i in range(PRESENT_BITS):
            mask |= np.uint64(1) << ((places >> np.uint64(6 * i)) & np.uint64(63))
        yield (keys % np.uint64(size)).astype(np.int64), mask


def probe_keys(pairs: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """What stands for each pair at a level: the key of its first probe, and the step to each further one."""
    keys = mix(pairs + mix(np.array([level], np.uint64)))
    return keys, mix(keys) | np.uint64(1)


def bit_places(keys: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The word of a filter, and the bit in it, that each key stands for."""
    places = keys % np.uint64(size * 64)
    return (places >> np.uint64(6)).astype(np.int64), np.uint64(1) << (places & np.uint64(63))


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = len(self)
        return value


def _packed(ids: np.ndarray) -> bytes:
    """Compressed numbers, all their lowest bytes first, as the higher ones are mostly zeros."""
    return pa.compress(ids.view(np.uint8).reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)


def _unpacked(packed: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 4 * size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view(np.int32).ravel()


def _chunks(texts: DataFrame, most: int) -> DataFrame:
    """Texts in chunks of about ``most`` tokens: hashes of a chunk's different words, and each token's place among them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        made, size, numbers, rows, ids = 0, 0, _Numbers(), [], []

        def chunk() -> pa.RecordBatch:
            doc_ids, held, sizes = zip(*rows)
            words = np.fromiter(map(xxhash.xxh3_64_intdigest, numbers), np.uint64, len(numbers))
            columns = {
                "chunk": pa.array([first + made], pa.int64()),
                "doc_id": pa.array([doc_ids], pa.list_(pa.int64())),
                "held_out": pa.array([held], pa.list_(pa.bool_())),
                "sizes": pa.array([sizes], pa.list_(pa.int32())),
                "words": pa.array([words.tobytes()], pa.binary()),
                "tokens": pa.array([_packed(np.concatenate(ids))], pa.binary()),
            }
            return pa.RecordBatch.from_arrays([*columns.values()], [*columns])

        for batch in batches:
            for doc_id, held, text in zip(*(batch.column(c) for c in ("doc_id", "held_out", "text"))):
                words = tokens(text.as_py())
                ids.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
                rows.append((doc_id.as_py(), held.as_py(), len(words)))
                size += len(words)
                if size >= most:
                    yield chunk()
                    made, size, numbers, rows, ids = made + 1, 0, _Numbers(), [], []
        if rows:
            yield chunk()

    return texts.select("doc_id", "held_out", "text").mapInArrow(
        run, "chunk long, doc_id array<long>, held_out array<boolean>, sizes array<int>, words binary, tokens binary"
    )


class _Chunk:
    """A chunk's tokens, and its different pairs of neighbours within a text."""

    def __init__(self, sizes: np.ndarray, held_out: np.ndarray, words: bytes, tokens: bytes):
        self.words, self.ids = np.frombuffer(words, np.uint64), _unpacked(tokens, int(np.sum(sizes)))
        self.row = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        self.learnt = ~np.asarray(held_out, bool)[self.row]
        self.starts = np.flatnonzero(self.row[1:] == self.row[:-1])
        codes = self.ids[self.starts].astype(np.int64) * len(self.words) + self.ids[self.starts + 1]
        codes, self.pair = np.unique(codes, return_inverse=True)
        self.first, self.second = np.divmod(codes, len(self.words))

    def pair_keys(self) -> np.ndarray:
        return mix(self.words[self.first] * np.uint64(0x9E3779B97F4A7C15) + self.words[self.second])


def _dealt(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts ``keys`` by shard, and where each shard starts and ends in it."""
    shard = (keys % np.uint64(shards)).astype(np.int64)
    return np.argsort(shard, kind="stable"), np.r_[0, np.cumsum(np.bincount(shard, minlength=shards))]


def _questions(chunk: int, keys: np.ndarray, shards: int, **values: np.ndarray) -> pd.DataFrame:
    """A row for each shard that holds some of the ``keys``, with these and their ``values``."""
    order, ends = _dealt(keys, shards)
    asked = np.flatnonzero(np.diff(ends))
    columns = {name: column[order] for name, column in {"keys": keys, **values}.items()}
    cut = {name: [column[ends[s] : ends[s + 1]].tobytes() for s in asked] for name, column in columns.items()}
    return pd.DataFrame({"chunk": chunk, "shard": asked, **cut})


def _answers(keys: np.ndarray, shards: int, found: list[bytes], dtype: type) -> np.ndarray:
    """What the shards found for each of the ``keys``."""
    values = np.empty(len(keys), dtype)
    values[_dealt(keys, shards)[0]] = np.frombuffer(b"".join(found), dtype)
    return values


def _joined(questions: pd.DataFrame, column: str, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(questions[column]), dtype)


def _split(questions: pd.DataFrame, values: np.ndarray) -> list[bytes]:
    """``values``, one for each key asked for, cut by question."""
    ends = np.r_[0, np.cumsum(questions["keys"].map(len).to_numpy() // 8)]
    return [values[a:b].tobytes() for a, b in zip(ends, ends[1:])]


def _pair_levels(chunks: DataFrame, shards: int) -> DataFrame:
    """``(chunk, levels)``: the level of each of a chunk's pairs in the filter of the pair's shard."""

    def questions_of(name: int, *parts) -> pd.DataFrame:
        chunk = _Chunk(*parts)
        n = np.bincount(chunk.pair, chunk.learnt[chunk.starts], len(chunk.first)).astype(np.int32)
        return _questions(name, chunk.pair_keys(), shards, n=n)

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from (questions_of(*row) for row in batch.itertuples(index=False))

    def answer(questions: pd.DataFrame) -> pd.DataFrame:
        pairs, at, place = np.unique(_joined(questions, "keys", np.uint64), return_index=True, return_inverse=True)
        n = np.bincount(place, _joined(questions, "n", np.int32), len(pairs))
        found = PairFilter.of(pairs[n > 0], n[n > 0]).levels(pairs).astype(np.uint8)
        levels = found[place]
        levels[at] |= FIRST_TO_ASK
        return questions[["chunk", "shard"]].assign(levels=_split(questions, levels))

    asked = chunks.select("chunk", "sizes", "held_out", "words", "tokens").mapInPandas(
        ask, "chunk long, shard long, keys binary, n binary"
    )
    found = asked.groupBy("shard").applyInPandas(answer, "chunk long, shard long, levels binary")
    return found.groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("shard", "levels")))["levels"].alias("levels"))


def _word_totals(chunks: DataFrame, shards: int) -> DataFrame:
    """``(chunk, shard, different, n, seen)``: for a chunk's words, their counts and the discounted counts of their pairs.

    ``different`` is the number of words of the shard that occur in training texts.
    """

    def questions_of(name: int, *parts) -> pd.DataFrame:
        chunk = _Chunk(*parts[:-1])
        levels = _answers(chunk.pair_keys(), shards, parts[-1], np.uint8)
        # Each pair counts in one chunk only.
        own = levels > FIRST_TO_ASK
        mass = level_counts(levels[own] & (FIRST_TO_ASK - 1)) - DISCOUNT
        n = np.bincount(chunk.ids, chunk.learnt, len(chunk.words)).astype(np.int64)
        seen = np.bincount(chunk.first[own], mass, len(chunk.words)).astype(np.float64)
        return _questions(name, chunk.words, shards, n=n, seen=seen)

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from (questions_of(*row) for row in batch.itertuples(index=False))

    def answer(questions: pd.DataFrame) -> pd.DataFrame:
        words, place = np.unique(_joined(questions, "keys", np.uint64), return_inverse=True)
        n = np.bincount(place, _joined(questions, "n", np.int64), len(words)).astype(np.int64)
        seen = np.bincount(place, _joined(questions, "seen", np.float64), len(words))
        return questions[["chunk", "shard"]].assign(
            different=int((n > 0).sum()), n=_split(questions, n[place]), seen=_split(questions, seen[place])
        )

    asked = chunks.select("chunk", "sizes", "held_out", "words", "tokens", "levels").mapInPandas(
        ask, "chunk long, shard long, keys binary, n binary, seen binary"
    )
    return asked.groupBy("shard").applyInPandas(answer, "chunk long, shard long, different long, n binary, seen binary")


def _scores(chunks: DataFrame, shards: int, total: int, distinct: int) -> DataFrame:
    """A row for each text of the ``chunks``, which hold what all shards found."""

    scale = total + distinct + 1

    def scored(cell: dict[str, pa.Scalar]) -> pa.RecordBatch:
        sizes, held_out = (cell[c].values.to_numpy(zero_copy_only=False) for c in ("sizes", "held_out"))
        chunk = _Chunk(sizes, held_out, cell["words"].as_py(), cell["tokens"].as_py())
        levels = _answers(chunk.pair_keys(), shards, cell["levels"].as_py(), np.uint8) & (FIRST_TO_ASK - 1)
        n = _answers(chunk.words, shards, cell["n"].as_py(), np.int64)
        seen = _answers(chunk.words, shards, cell["seen"].as_py(), np.float64)
        # Middles of counts can add up to more than their first word's; some probability must be left for other words.
        context = np.maximum(np.maximum(n, seen / MOST_SEEN), 1)
        own = np.where(levels > 0, level_counts(levels) - DISCOUNT, 0) / context[chunk.first]
        gain = np.log10(own / ((n + 1) / scale)[chunk.second] + (1 - seen / context)[chunk.first])
        add = lambda rows, values: np.bincount(rows, values, len(sizes)).astype(np.float64)
        base = add(chunk.row, np.log10(n + 1)[chunk.ids]) - sizes * log10(scale)
        columns = {
            "doc_id": cell["doc_id"].values,
            "held_out": pa.array(held_out.astype(bool)),
            "n_tokens": pa.array(sizes.astype(np.int64)),
            "n_known": pa.array(add(chunk.row, (n > 0)[chunk.ids]).astype(np.int64)),
            "train_tokens": pa.array(np.full(len(sizes), total, np.int64)),
            "base_score": pa.array(base),
            "score": pa.array(base + add(chunk.row[chunk.starts], gain[chunk.pair])),
        }
        return pa.RecordBatch.from_arrays([*columns.values()], [*columns])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield scored({name: batch.column(name)[i] for name in batch.schema.names})

    return chunks.mapInArrow(
        run,
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )


def score_texts(docs: DataFrame, held_out: Column, chunk_tokens: int = CHUNK_TOKENS) -> DataFrame:
    """Score every text with a model learnt from the rows where ``held_out`` is not true.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that occur
    in training texts), ``train_tokens``, ``base_score`` (log10 probability under
    add-one word frequencies) and ``score`` (under the pair model).

    The probability of a word after another is the discounted, quantised count of
    the pair over the first word's count, plus a share of the word's own frequency,
    such that the probabilities after each word sum to one. Every pair of the
    training texts counts, whatever the size of the corpus.

    Words and pairs are dealt over shards by their hashes. Each chunk of texts asks
    a shard for its different words and pairs, so that no table has to fit one
    machine. Words are told apart by 64-bit hashes.

    A null text is empty: its only token is the end. Repeated rows give one row
    each and count as often. Other columns are ignored.
    """
    texts = docs.select(
        F.col("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.coalesce("text", F.lit("")).alias("text")
    )
    with Workspace(docs.sparkSession, "lm-scoring") as work:
        chunks = work.stage(_chunks(texts, chunk_tokens))
        size = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)
        learnt = F.aggregate(
            F.arrays_zip("sizes", "held_out"), F.lit(0).cast("long"), lambda a, b: a + F.when(b["held_out"], 0).otherwise(b["sizes"])
        )
        every, total = chunks.agg(F.coalesce(F.sum(size), F.lit(0)), F.coalesce(F.sum(learnt), F.lit(0))).first()
        shards = shard_count(every)
        levels = work.stage(_pair_levels(chunks, shards))
        # Texts without pairs can fill a chunk, which then has no levels.
        paired = chunks.join(levels, "chunk", "left").withColumn("levels", F.coalesce("levels", F.array().cast("array<binary>")))
        totals = work.stage(_word_totals(paired, shards))
        distinct = totals.groupBy("shard").agg(F.max("different").alias("n")).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        found = F.sort_array(F.collect_list(F.struct("shard", "n", "seen")))
        words = totals.groupBy("chunk").agg(found.alias("found")).select("chunk", F.col("found.n").alias("n"), F.col("found.seen").alias("seen"))
        return _scores(paired.join(words, "chunk"), shards, total, distinct).checkpoint()

"""Score text quality with a linear model trained on the combined votes of heuristic labellers."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = frozenset(
    "the of and to in a is that it for der die und das ist den von zu mit le la les de et des un une du est que en el los las y por con".split()
)
#: Each labeller says that a text is poor if the share of such words in it exceeds the bound.
LABELLERS = {"repeated": 0.1, "symbols": 0.1, "bare": 0.1, "capitals": 0.2, "uncommon": 0.95, "unvaried": 0.7}
#: Shares say little about shorter texts, on which labellers see no fault.
MIN_WORDS = 12
FEATURES = 4096
#: Most documents on which the linear model is fitted.
TRAIN_ROWS = 20_000

_TAIL = re.compile(r"[^\w\s]{2,}$")
_RUNS = re.compile(r"(.)\1+")


class _Words(dict):
    """Remembers each word's feature, flags and hash, packed into one integer; bounded in size."""

    def __missing__(self, word: str) -> int:
        if len(self) >= 200_000:
            self.clear()
        shape = "".join("A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c for c in word[:40])
        shape = _RUNS.sub(r"\1+", shape)
        flags = (
            bool(_TAIL.search(word))
            | (not any(map(str.isalnum, word))) << 1
            | (len(word) > 1 and word.isupper()) << 2
            | (word.strip(".,;:").lower() in FUNCTION_WORDS and not word.isupper()) << 3
        )
        feature = xxhash.xxh3_64_intdigest(shape) % (FEATURES - 1)
        value = self[word] = (xxhash.xxh3_64_intdigest(word) >> 24) << 16 | flags << 12 | feature
        return value


def _pack(text: str, cache: _Words) -> np.ndarray:
    words = text.split()
    return np.fromiter(map(cache.__getitem__, words), np.int64, len(words))


def _describe(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Feature numbers and their shares of the text, and the labellers' votes as bits."""
    n = len(words)
    if not n:
        return np.empty(0, np.int64), np.empty(0), 0
    repeats = int((words[1:] == words[:-1]).sum())
    counts = np.bincount(words & (FEATURES - 1), minlength=FEATURES)
    counts[FEATURES - 1] = repeats
    features = counts.nonzero()[0]
    votes = 0
    if n >= MIN_WORDS:
        flag = [int((words >> (12 + i) & 1).sum()) / n for i in range(4)]
        # Variety is that of the text's stretches, as any long text repeats words.
        stretch = words[: n // MIN_WORDS * MIN_WORDS].reshape(-1, MIN_WORDS)
        sets = np.sort(stretch, axis=1)
        same = float((sets[:, 1:] == sets[:, :-1]).mean())
        shares = (repeats / n, flag[0], flag[1], flag[2], 1 - flag[3], same)
        votes = sum((share > bound) << i for i, (share, bound) in enumerate(zip(shares, LABELLERS.values())))
    return features, counts[features] / n, votes


def _texts(column: pa.Array, rows: int = 256) -> Iterator[str]:
    """The column's texts, a null one as empty; only a few at a time become Python strings, as a batch can be large."""
    for start in range(0, len(column), rows):
        for text in column.slice(start, rows).to_pylist():
            yield text or ""


def _described(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cache = _Words()
        for batch in batches:
            rows = [_describe(_pack(text, cache)) for text in batch["text"]]
            yield pd.DataFrame(rows, columns=["features", "shares", "votes"])

    return docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        run, "features array<int>, shares array<double>, votes int"
    )


def _count_votes(docs: DataFrame) -> dict[int, int]:
    """How many texts got each combination of votes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _Words()
        for batch in batches:
            votes = [_describe(_pack(text, cache))[2] for text in _texts(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([pa.array(votes, pa.int32())], ["votes"])

    votes = docs.select("text").mapInArrow(run, "votes int")
    return {r["votes"]: r["count"] for r in votes.groupBy("votes").count().collect()}


def poor_given_votes(counts: dict[int, int], rounds: int = 100) -> dict[int, float]:
    """Probability that a text with given votes is poor, by expectation-maximisation.

    Votes are taken as independent given the true class. Each labeller's hit and
    false-alarm rates start as those of a good labeller and are re-estimated
    until they settle; no true label is used.
    """
    patterns = np.array(sorted(counts))
    n = np.array([counts[p] for p in patterns], float)
    votes = (patterns[:, None] >> np.arange(len(LABELLERS)) & 1).astype(float)
    share, hits, alarms = 0.2, np.full(len(LABELLERS), 0.6), np.full(len(LABELLERS), 0.02)
    for _ in range(rounds):
        odds = np.log(share / (1 - share)) + votes @ np.log(hits / alarms) + (1 - votes) @ np.log((1 - hits) / (1 - alarms))
        poor = 1 / (1 + np.exp(-odds))
        # The added counts stand for a few texts on which labellers behaved as at the start.
        share = (n @ poor + 2) / (n.sum() + 10)
        hits = ((n * poor) @ votes + 6) / (n @ poor + 10)
        alarms = ((n * (1 - poor)) @ votes + 0.2) / (n @ (1 - poor) + 10)
    return dict(zip(patterns.tolist(), poor.tolist()))


@dataclass(frozen=True)
class QualityModel:
    """Weights of the hashed word shapes; a text's score is their mean over its words, plus the bias."""

    weights: np.ndarray
    bias: float


def train(docs: DataFrame, train_rows: int = TRAIN_ROWS) -> QualityModel:
    """Fit the linear model to labels that the votes imply.

    Votes of all documents are counted to estimate the labellers. The linear
    model is then fitted on a pseudo-random sample of up to ``train_rows`` of
    them, by gradient steps on the logistic loss. Without documents every text
    gets a score of 0.
    """
    counts = _count_votes(docs)
    weights, bias, total = np.zeros(FEATURES), 0.0, sum(counts.values())
    if not total:
        return QualityModel(weights, bias)
    poor = poor_given_votes(counts)
    sample = docs.select("text") if total <= train_rows else docs.select("text").sample(0.9 * train_rows / total, seed=7)
    rows = _described(sample).limit(train_rows).toPandas()
    good = 1 - rows["votes"].map(poor).to_numpy()
    sizes = rows["features"].map(len).to_numpy()
    row = np.repeat(np.arange(len(rows)), sizes)
    column = np.concatenate([*rows["features"], np.empty(0, np.int64)]).astype(np.int64)
    share = np.concatenate([*rows["shares"], np.empty(0)])
    squares = np.full(FEATURES, 1e-8)
    bias_squares = 1e-8
    for _ in range(300):
        score = np.bincount(row, share * weights[column], len(rows)) + bias
        error = (1 / (1 + np.exp(-score)) - good) / max(len(rows), 1)
        slope = np.bincount(column, share * error[row], FEATURES) + 1e-6 * weights
        squares += slope**2
        bias_squares += error.sum() ** 2
        weights -= 0.5 * slope / np.sqrt(squares)
        bias -= 0.5 * error.sum() / np.sqrt(bias_squares)
    return QualityModel(weights, float(bias))


def score_quality(docs: DataFrame, model: QualityModel | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """``(doc_id, carry columns, quality, accepted)``: the log-odds that a text is good, and whether they are 0 or more.

    The model is trained on ``docs`` if none is given. A null, empty or blank
    text has no fault to see and gets the model's bias as its score. Repeated
    rows give one row each. Other columns are ignored.
    """
    model = train(docs) if model is None else model

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = _Words()
        for batch in batches:
            scores = []
            for text in _texts(batch):
                packed = _pack(text, cache)
                repeats = (packed[1:] == packed[:-1]).sum() * model.weights[-1]
                scores.append((model.weights[packed & (FEATURES - 1)].sum() + repeats) / max(len(packed), 1) + model.bias)
            yield pa.array(scores, pa.float64())

    # Only texts go to Python and only scores come back. As "non-deterministic", a score isn't worked out again for a later filter.
    scored = docs.select("doc_id", "text", *[c for c in carry if c not in ("doc_id", "text")])
    scored = scored.withColumn("quality", score.asNondeterministic()("text")).withColumn("accepted", F.col("quality") >= 0)
    return scored if "text" in carry else scored.drop("text")

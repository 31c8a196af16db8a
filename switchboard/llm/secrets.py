"""Find credentials in texts by known formats and by how random a string looks."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Known formats, in the order in which kinds are listed.
ASSIGN = re.compile(
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
KINDS = ("assign", "access", "hex", "random")

#: Strings that may be secrets of no known format.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
SIZE = len(ALPHABET) + 1
#: Mean log-likelihood ratio per character (natural logarithm) from which a string counts as random.
MIN_RATIO = 0.7
#: Share of an ordinary identifier's character pairs that may be any.
UNUSUAL = 0.05
WORD = re.compile("[A-Za-z]+|[0-9]+")

_CODES = np.full(256, SIZE - 1, np.int64)
_CODES[list(ALPHABET.encode())] = np.arange(len(ALPHABET))

Span = tuple[int, int, str]


def known_spans(text: str) -> list[Span]:
    """Spans ``(start, end, kind)`` of the known formats, by start and then kind."""
    spans = []
    lower = text.lower()
    if any(word in lower for word in KEYWORDS):
        spans += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    if _has_long_word(text):
        spans += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def _has_long_word(text: str) -> bool:
    return max(map(len, text.split()), default=0) >= 20


def _pairs(text: str) -> np.ndarray:
    """Codes of the character pairs; characters outside the alphabet share one code."""
    codes = _CODES[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)]
    return codes[:-1] * SIZE + codes[1:]


def as_identifiers(text: str) -> str:
    """The words of a text written as programs, paths and addresses write names, one style a line."""
    snake = "_".join(WORD.findall(text)).lower()
    camel = snake.title().replace("_", "")
    return "\n".join([snake, snake.upper(), camel, snake.replace("_", "-"), snake.replace("_", "/")])


def learn_pairs(docs: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of each character pair, random string against ordinary identifier.

    The labelled samples are the values that known formats mark as secrets, and
    identifiers made of the words of all other text. Every document is counted;
    only sums over the fixed alphabet reach the driver. A share of both models is
    a uniform choice of characters: half of the random one, so that formats that
    no sample shows are recognised too, and ``UNUSUAL`` of the ordinary one, so
    that a few rare pairs don't make a name look random.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((2, SIZE * SIZE), np.int64)
        for batch in batches:
            for text in batch["text"]:
                rest, at = [], 0
                for start, end, kind in known_spans(text):
                    value = ASSIGN.match(text, start)[2] if kind == "assign" else text[start:end]
                    sums[1] += np.bincount(_pairs(value), minlength=SIZE * SIZE)
                    rest.append(text[at:start])
                    at = max(at, end)
                ordinary = as_identifiers(" ".join([*rest, text[at:]]))
                sums[0] += np.bincount(_pairs(ordinary), minlength=SIZE * SIZE)
        secret, pair = np.nonzero(sums)
        yield pd.DataFrame({"secret": secret, "pair": pair, "n": sums[secret, pair]})

    texts = docs.where("text IS NOT NULL").select("text")
    rows = texts.mapInPandas(count, "secret int, pair int, n long").groupBy("secret", "pair").agg(F.sum("n").alias("n"))
    sums = np.zeros((2, SIZE, SIZE))
    for row in rows.collect():
        sums[row["secret"]].flat[row["pair"]] = row["n"]
    ordinary, learned = ((s + 0.5) / (s + 0.5).sum(axis=1, keepdims=True) for s in sums)
    ratios = np.log(0.5 * learned + 0.5 / SIZE) - np.log((1 - UNUSUAL) * ordinary + UNUSUAL / SIZE)
    # Rules and padding repeat one character, which random strings hardly do.
    np.fill_diagonal(ratios, np.minimum(np.diag(ratios), 0))
    return ratios


def find_secrets(docs: DataFrame, ratios: np.ndarray | None = None, min_ratio: float = MIN_RATIO) -> DataFrame:
    """``(doc_id, spans)``: every secret of each whole text as ``(start, end, kind)``, by start and then kind.

    Kinds ``assign`` (a value given to a password-like name), ``access`` (an
    access key id) and ``hex`` follow their formats. Kind ``random`` is any other
    run of 20 or more key characters whose character pairs are likelier in
    random strings than in identifiers (``learn_pairs``). It never overlaps a span
    of a known format. Offsets count code points, the end is exclusive.

    A null text has no spans. Repeated rows give one row each. Other columns
    are ignored.
    """
    ratios = learn_pairs(docs) if ratios is None else ratios

    def random_spans(text: str, known: list[Span]) -> Iterator[Span]:
        for m in CANDIDATE.finditer(text):
            if ratios.flat[_pairs(m[0])].mean() >= min_ratio:
                if not any(start < m.end() and m.start() < end for start, end, _ in known):
                    yield m.start(), m.end(), "random"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text in batch["text"]:
                spans = known_spans(text)
                if _has_long_word(text):
                    spans = sorted([*spans, *random_spans(text, spans)], key=lambda s: (s[0], KINDS.index(s[2])))
                found.append([{"start": a, "end": b, "kind": k} for a, b, k in spans])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": found})

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(run, "doc_id long, spans array<struct<start:int,end:int,kind:string>>")

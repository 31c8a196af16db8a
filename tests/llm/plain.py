"""Direct, single-process versions of the operators' results, for comparison on small inputs."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from math import floor, log, log10

import numpy as np

BLANKS = " \t\n\v\f\r"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def personal_data(text: str | None) -> dict[str, list[tuple[int, int]]]:
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and _luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    return {k: [m.span() for m in re.finditer(p, text or "") if ok(m)] for k, (p, ok) in rules.items()}


def known_secrets(text: str | None) -> list[tuple[int, int, str]]:
    text = text or ""
    assign = r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    assign = assign.replace("(?ai:", "(?i:")
    spans = [(m.start(), 0, m.end(), "assign") for m in re.finditer(assign, text, re.ASCII) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(start, end, kind) for start, _, end, kind in sorted(spans)]


def without_shared_lines(docs: list[tuple[int, str | None]]) -> dict[int, tuple[int, int, str]]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = lambda line: line.strip(BLANKS).translate(lower)
    holders = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)].add(doc_id)
    out = {}
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < 3 or max(holders[key(x)]) == doc_id]
        out[doc_id] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def word_scores(docs: list[tuple[int, str | None]]) -> dict[int, tuple[bool, int, int, int, float]]:
    tokens = {i: [*(text or "").encode().lower().split(), b""] for i, text in docs}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in tokens}
    counts = Counter(t for i, words in tokens.items() if not held[i] for t in words)
    total, scale = sum(counts.values()), sum(counts.values()) + len(counts) + 1
    return {
        i: (held[i], len(words), sum(w in counts for w in words), total, sum(log10((counts[w] + 1) / scale) for w in words))
        for i, words in tokens.items()
    }


def pair_scores(docs: list[tuple[int, str | None]]) -> dict[int, float]:
    """Pair model with discounted counts, each replaced by the middle of those with the same whole logarithm to base 1.5."""
    tokens = {i: [*(text or "").encode().lower().split(), b""] for i, text in docs}
    learnt = [words for i, words in tokens.items() if zlib.crc32(str(i).encode()) % 7 != 2]
    counts = Counter(t for words in learnt for t in words)
    pairs = Counter(pair for words in learnt for pair in zip(words, words[1:]))
    scale = sum(counts.values()) + len(counts) + 1
    alike = {}
    for n in range(1, max(pairs.values()) * 2):
        alike.setdefault(floor(log(n, 1.5) + 1e-9), []).append(n)
    own = {p: (alike[k][0] + alike[k][-1]) / 2 - 0.75 for p, n in pairs.items() for k in [floor(log(n, 1.5) + 1e-9)]}
    seen = Counter()
    for (a, _), mass in own.items():
        seen[a] += mass

    def after(a: bytes, b: bytes) -> float:
        context = max(counts[a], seen[a] / 0.99, 1)
        return own.get((a, b), 0) / context + (1 - seen[a] / context) * (counts[b] + 1) / scale

    return {
        i: log10((counts[words[0]] + 1) / scale) + sum(log10(after(a, b)) for a, b in zip(words, words[1:]))
        for i, words in tokens.items()
    }


def shingle_classes(docs: list[tuple[int, str | None]], similarity: float = 0.8) -> dict[int, int]:
    """Classes of documents whose sets of five-word runs overlap by at least ``similarity``."""
    runs, parent = {}, {i: i for i, _ in docs}

    def find(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for i, text in docs:
        words = re.sub(r"[!-/:-@\[-`{-~]", "", (text or "").lower()).split()
        runs[i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    ids = sorted(runs)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            shared = len(runs[a] & runs[b])
            if shared and shared / (len(runs[a]) + len(runs[b]) - shared) >= similarity:
                low, high = sorted((find(a), find(b)))
                parent[high] = low
    return {i: find(i) for i in ids}


def cosines(vectors: np.ndarray) -> np.ndarray:
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    return units @ units.T


def groups_of(near: np.ndarray, ids: list[int]) -> dict[int, tuple[int, int]]:
    """``id: (links, smallest id reachable)`` of a boolean matrix of links."""
    near = near.copy()
    np.fill_diagonal(near, False)
    labels = np.array(ids)
    while True:
        after = np.array([min([labels[i], *labels[near[i]]]) for i in range(len(ids))])
        if (after == labels).all():
            return {i: (int(n), int(label)) for i, n, label in zip(ids, near.sum(1), labels)}
        labels = after

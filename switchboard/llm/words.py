"""Words of a text as 64-bit hashes, for numpy."""

from __future__ import annotations

import string

import numpy as np
import xxhash

_DROP = string.punctuation.encode()


class WordHashes(dict):
    """Remembers hashes of frequent words; starts anew when full, so its memory is bounded."""

    def __init__(self, most: int = 200_000):
        super().__init__()
        self.most = most

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, text: str) -> np.ndarray:
        """Hashes of the words in lower case, without ASCII punctuation."""
        words = text.lower().encode().translate(None, _DROP).split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def labelled_shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the runs of ``size`` words in text order, repeats told apart by their occurrence number.

    A shorter text with any word is one run.
    """
    if not len(words):
        return words
    size = min(size, len(words))
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + words[i : i + len(runs)]
    order = np.argsort(runs, kind="stable")
    ranked = runs[order]
    at = np.arange(len(runs))
    first = np.maximum.accumulate(np.where(np.r_[True, ranked[1:] != ranked[:-1]], at, 0))
    occurrence = np.empty(len(runs), np.uint64)
    occurrence[order] = at - first
    return mix(runs + occurrence * np.uint64(0xD1B54A32D192ED03))

"""Hashes of words and of runs of words, computed with numpy inside tasks."""

from __future__ import annotations

import numpy as np
import xxhash

#: Words whose hashes a worker keeps; the table is emptied when full.
MAX_WORDS = 300_000

ODD = 0x9E3779B97F4A7C15
INVERSE = pow(ODD, -1, 1 << 64)


class WordHashes(dict):
    """64-bit hashes of words, looked up by word."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MAX_WORDS:
            self.clear()
        self[word] = h = xxhash.xxh3_64_intdigest(word)
        return h

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all of them."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Powers:
    """Powers of an odd number and of its inverse modulo 2**64, as many as the
    longest text so far needed."""

    up = down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up), 4096)
            steps = np.full((2, size), [[ODD], [INVERSE]], dtype=np.uint64)
            steps[:, 0] = 1
            self.up, self.down = np.multiply.accumulate(steps, axis=1)
        return self.up[:n], self.down[:n]


class RunHashes:
    """Hashes of any runs of one text's words, each from two differences of
    running sums."""

    def __init__(self, words: np.ndarray, powers: Powers):
        self.up, down = powers.upto(len(words) + 1)
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(mixed(words) * down[:-1], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Of the words from ``start`` to before ``end``."""
        return mixed((self.sums[end] - self.sums[start]) * self.up[start] + (end - start).astype(np.uint64))

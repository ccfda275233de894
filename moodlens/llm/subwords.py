"""Hashed words and character n-grams of a text, as numpy arrays.

A text is turned into an array of code points once; every n-gram and word is
then a sum of shifted columns of that array, so no Python loop runs per word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_SPACE = np.array([chr(i).isspace() for i in range(0x3002)])
_ODD = np.random.default_rng(20).integers(1 << 62, (1 << 63) - 1, 96).astype(np.uint64) | np.uint64(1)


@dataclass(frozen=True)
class Subwords:
    """Hashes words and their n-grams of ``shortest`` to ``longest`` characters into ``2 ** bits`` buckets.

    A word's ends count as a character of its n-grams, so a prefix differs from
    the same letters inside a word.
    """

    bits: int = 18
    shortest: int = 3
    longest: int = 5
    repeats: bool = True

    def _bucket(self, mixed: np.ndarray) -> np.ndarray:
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _ODD[95]
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def buckets(self, text: str | None) -> np.ndarray:
        """One entry for each word, each n-gram and, if wanted, each word that equals the one before."""
        points = np.frombuffer(f" {text or ''} ".encode("utf-32-le", "surrogatepass"), "<u4")
        space = _SPACE[np.minimum(points, 0x3001)]
        inner = ~space
        starts = np.flatnonzero(inner[1:] & space[:-1]) + 1
        if not len(starts):
            return np.zeros(0, np.int64)
        points = np.where(space, 32, points).astype(np.uint64)
        found = []
        for n in range(self.shortest, self.longest + 1):
            last = len(points) - n + 1
            if last <= 0:
                break
            whole = inner[1:last + 1].copy()
            for k in range(2, n - 1):
                whole &= inner[k:last + k]
            at = np.flatnonzero(whole)
            mixed = np.full(len(at), n, np.uint64)
            for k in range(n):
                mixed += points[at + k] * _ODD[k]
            found.append(self._bucket(mixed))
        place = np.arange(len(points)) - np.repeat(np.append(0, starts), np.diff(np.append(np.append(0, starts), len(points))))
        words = np.add.reduceat(np.where(space, np.uint64(0), points * _ODD[16 + place % 64]), starts)
        found.append(self._bucket(words))
        if self.repeats:
            found.append(np.zeros(int((words[1:] == words[:-1]).sum()), np.int64))
        return np.concatenate(found)

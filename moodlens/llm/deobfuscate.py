"""Undo leetspeak, spacing and repetition by a noisy-channel decoder.

The writer meant letters; the channel replaced some by look-alike symbols, put
separators between them or repeated them. Each odd stretch of text becomes a
lattice of the letters it may stand for, and the Viterbi algorithm picks the
path that a character trigram model, counted over the corpus, finds likeliest.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np

#: Letters that a symbol may stand for.
LOOK_ALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
               "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l"}
SEPARATORS = " .-_*~"
#: Model classes: 0 for anything but a letter, 1-26 a-z, 27-58 the letters from à to ÿ, 59 other letters.
CLASSES = 60
#: Costs in nats of a symbol for a letter, of a separator, and of writing a letter more often than meant.
SWAP, GAP, EXTRA = 1.0, 0.1, 0.5
#: Nats a character from which a reading is no language: disguised words cost 2 to 5, random keys 6 or more.
RANDOM = 5.5
REMEMBERED = 100_000

_ODD = re.compile(
    r"(?<!\S)(?:[^\W_](?: [^\W_]){2,}(?!\S)"          # s p a c e d
    r"|(?=\S*?(?:[0-9@$!|+(€£]|([^\W\d_])\1\1|[^\W_][.\-_*~][^\W_][.\-_*~][^\W_]))\S+)")
_CORE = re.compile(r"^([\"'#,.;:?%&]*)(.*[\w@$]|)(.*)$", re.S)
_LINK = re.compile(r"\W*(?:[a-z]+://|www\.|\w[\w-]+(?:\.[\w-]{2,})+[:/])")


def _class_table() -> np.ndarray:
    table = np.zeros(0x10000, np.int64)
    for code in range(128, len(table)):
        if chr(code).isalpha():
            table[code] = 59
    for code in range(0xE0, 0x100):
        table[code] = 27 + code - 0xE0
    for k in range(26):
        table[97 + k] = k + 1
    return table


_CLASS = _class_table()


def letter_classes(text: str) -> np.ndarray:
    """Model class of each character of ``text`` in lower case."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    return _CLASS[np.minimum(points, 0xFFFF)]


def trigram_counts(texts: Iterable[str | None]) -> np.ndarray:
    """How often each three classes follow one another, as a flat array of ``CLASSES ** 3``."""
    total = np.zeros(CLASSES ** 3, np.int64)
    for text in texts:
        if text:
            seen = letter_classes(f"  {text} ")
            total += np.bincount((seen[:-2] * CLASSES + seen[1:-1]) * CLASSES + seen[2:], minlength=len(total))
    return total


@dataclass
class Deobfuscator:
    """Restores texts; ``cost`` holds minus the log probability of a class after two others."""

    cost: np.ndarray
    _known: dict[str, str] = field(default_factory=dict)

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Deobfuscator:
        """Trigram shares smoothed by bigram shares, those by letter shares."""
        three = counts.reshape(CLASSES, CLASSES, CLASSES).astype(float)
        one = three.sum((0, 1)) + 1
        two = three.sum(0) + 5 * one / one.sum()
        three = three + 5 * (two / two.sum(1, keepdims=True))[None]
        return cls(-np.log(three / three.sum(2, keepdims=True)).astype(np.float32))

    def __getstate__(self) -> dict:
        return {"cost": self.cost, "_known": {}}

    def restore(self, text: str | None) -> str:
        """``text`` in lower case with its odd stretches decoded; the rest is kept."""
        return _ODD.sub(self._stretch, (text or "").lower())

    def _stretch(self, match: re.Match) -> str:
        stretch = match[0]
        known = self._known.get(stretch)
        if known is None:
            if len(self._known) >= REMEMBERED:
                self._known.clear()
            known = self._known[stretch] = self._read(stretch)
        return known

    def _read(self, stretch: str) -> str:
        """``stretch`` decoded. Links are kept, and so are keys and numbers, unless their characters are spaced out."""
        before, core, after = _CORE.match(stretch).groups()
        if not any(c.isalpha() for c in core) or _LINK.match(stretch):
            return stretch
        whole = stretch[len(before):].rstrip(".,;:?\"'#%&*")  # a closing symbol may be a letter
        cost, letters = min(self.decode(x) for x in {core, whole})
        if " " not in stretch and cost >= RANDOM * sum(c not in SEPARATORS for c in core):
            return stretch
        return f"{before}{letters}{after}"

    def decode(self, word: str) -> tuple[float, str]:
        """Cost and letters of the likeliest path through the lattice of ``word``."""
        # a path is its cost and its last letters, linked to those before them
        paths: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
        for run in re.finditer(r"(.)\1*", word, re.S):
            symbol, times = run[1], len(run[0])
            if symbol in SEPARATORS:
                paths = {state: (cost + GAP, way) for state, (cost, way) in paths.items()}
                continue
            choices = [(c, SWAP) for c in LOOK_ALIKES.get(symbol, "")] or [(symbol, 0.0)]
            step: dict[tuple[int, int], tuple[float, tuple]] = {}
            for letter, swap in choices:
                kind = int(_CLASS[min(ord(letter), 0xFFFF)])
                for meant in {1, min(times, 2)}:
                    for (a, b), (cost, way) in paths.items():
                        cost += swap * times + EXTRA * (times - meant)
                        for _ in range(meant):
                            cost += float(self.cost[a, b, kind])
                            a, b = b, kind
                        if (a, b) not in step or cost < step[a, b][0]:
                            step[a, b] = (cost, (way, letter * meant))
            paths = step
        return min((cost + float(self.cost[a, b, 0]), _letters(way)) for (a, b), (cost, way) in paths.items())


def _letters(way: tuple) -> str:
    parts = []
    while way:
        way, letters = way
        parts.append(letters)
    return "".join(reversed(parts))

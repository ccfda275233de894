"""Counts of n-grams as weighted acyclic automata.

A sequence of symbols is a path from the root, and the weight of its last state
is its count. States are stored by level, sorted by their path, so building,
cutting, union and composition are array operations on whole levels.
"""

from __future__ import annotations

import pickle
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def _smallest(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max()) if len(values) else 0))


def _alphabet(symbols: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """The distinct symbols in byte order, and the place of each given one among them."""
    coded = symbols.dictionary_encode()
    order = pc.sort_indices(coded.dictionary).to_numpy()
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return coded.dictionary.take(pa.array(order)).to_pylist(), place[coded.indices.to_numpy()]


class CountAutomaton:
    """``levels`` holds for each state its parent (a place in the level above), its symbol and its weight."""

    def __init__(self, symbols: list[bytes], levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]):
        self.symbols, self.levels = symbols, levels

    @classmethod
    def _grown(cls, symbols: list[bytes], steps: Iterable) -> CountAutomaton:
        """Adds a level for each step ``parents, symbols, weights``; its generator gets the new state of each entry back."""
        levels, states = [], None
        while True:
            try:
                parent, symbol, weight = steps.send(states)
            except StopIteration:
                return cls(symbols, levels)
            paths, states = np.unique(parent * len(symbols) + symbol, return_inverse=True)
            weights = np.bincount(states, weight, len(paths)).astype(np.int64)
            levels.append((paths // max(1, len(symbols)), paths % max(1, len(symbols)), weights))

    @classmethod
    def of_words(cls, heads: pa.Array, lengths: list[int], words: pa.Array, longest: int, stop: bytes, at_once: int = 1 << 20) -> Iterator[CountAutomaton]:
        """Counts all sequences of up to ``longest`` words without ``stop``, below the head of their text.

        ``lengths`` says how many of the words belong to each head. An automaton
        covers the sequences that start at ``at_once`` places.
        """
        symbols, ids = _alphabet(pa.concat_arrays([heads, words]))
        head = np.repeat(ids[:len(heads)], lengths)
        ids = np.append(ids[len(heads):], np.full(longest, -1))
        at = bisect_left(symbols, stop)
        if at < len(symbols) and symbols[at] == stop:
            ids[ids == at] = -1

        def steps(places: np.ndarray) -> Iterator:
            states = yield np.zeros(len(places), np.int64), head[places], None
            for k in range(longest):
                further = ids[places + k] >= 0
                places, states = places[further], states[further]
                states = yield states, ids[places + k], None

        for first in range(0, len(head), at_once):
            yield cls._grown(symbols, steps(first + np.flatnonzero(ids[first:min(first + at_once, len(head))] >= 0)))

    @classmethod
    def union(cls, automata: list[CountAutomaton]) -> CountAutomaton:
        """Weights of equal paths are summed."""
        symbols, ids = _alphabet(pa.array([x for a in automata for x in a.symbols], pa.binary()))
        starts = np.cumsum([0] + [len(a.symbols) for a in automata])[:-1]

        def steps() -> Iterator:
            above, states = np.zeros(len(automata), np.int64), np.zeros(len(automata), np.int64)
            for level in zip(*(a.levels for a in automata), strict=True):
                states = yield (np.concatenate([states[first + parent] for first, (parent, _, _) in zip(above, level, strict=True)]),
                                np.concatenate([ids[first + symbol] for first, (_, symbol, _) in zip(starts, level, strict=True)]),
                                np.concatenate([weight for _, _, weight in level]))
                above = np.cumsum([0] + [len(parent) for parent, _, _ in level])[:-1]

        return cls._grown(symbols, steps())

    def _before(self, bound: tuple[bytes, ...]) -> list[int]:
        """How many states of each level have a path before ``bound``; a path is before its continuations."""
        counts, state, there = [], 0, True
        for depth, (parent, symbol, _) in enumerate(self.levels):
            first, end = np.searchsorted(parent, [state, state + there])
            if there:
                wanted = bisect_left(self.symbols, bound[depth])
                there = wanted < len(self.symbols) and self.symbols[wanted] == bound[depth]
                first += np.searchsorted(symbol[first:end], wanted)
                there = bool(there and first < end and symbol[first] == wanted)
            state = int(first)
            counts.append(state + (there and depth + 1 < len(self.levels)))
        return counts

    def cut(self, bounds: list[tuple[bytes, ...]]) -> Iterator[tuple[int, CountAutomaton]]:
        """Parts by range of paths, with the number of the range. States that only lead into a range weigh nothing there."""
        before = [0] * len(self.levels)
        for part, bound in enumerate([*bounds, None]):
            end = self._before(bound) if bound else [len(x[0]) for x in self.levels]
            if end != before:
                levels, needed = [], None
                for (parent, symbol, weight), a, b in reversed(list(zip(self.levels, before, end, strict=True))):
                    first = a if needed is None else min(a, needed)
                    if levels:
                        levels[0] = (levels[0][0] - first, *levels[0][1:])
                    levels.insert(0, (parent[first:b], symbol[first:b], np.where(np.arange(first, b) < a, 0, weight[first:b])))
                    needed = int(parent[first]) if first < b else None
                yield part, CountAutomaton(self.symbols, levels)
            before = end

    def frequent(self, least: int) -> CountAutomaton:
        """Only states that weigh ``least`` or lead to such; all of the first level stay."""
        levels, needed = [], np.zeros(0, np.int64)
        for depth, (parent, symbol, weight) in reversed(list(enumerate(self.levels))):
            stay = weight >= (least if depth else 0)
            stay[needed] = True
            if levels:
                levels[0] = ((np.cumsum(stay) - 1)[levels[0][0]], *levels[0][1:])
            levels.insert(0, (parent[stay], symbol[stay], weight[stay]))
            needed = parent[stay]
        return CountAutomaton(self.symbols, levels)

    def paths(self, depth: int) -> tuple[list[np.ndarray], np.ndarray]:
        """The symbols of all paths of ``depth`` symbols, as a column for each place, and their weights."""
        symbols, columns = np.array([*self.symbols, None], object)[:-1], []
        state = np.arange(len(self.levels[depth - 1][0]))
        for parent, symbol, _ in reversed(self.levels[:depth]):
            columns.insert(0, symbols[symbol[state]])
            state = parent[state]
        return columns, self.levels[depth - 1][2]

    def composed(self, paths: list[tuple[bytes, ...]]) -> list[int]:
        """The weight here of each path; zero if there is none.

        The paths are walked together, a level at a time.
        """
        place = {x: k for k, x in enumerate(self.symbols)}
        weights, open_, states = np.zeros(len(paths), np.int64), np.arange(len(paths)), np.zeros(len(paths), np.int64)
        for depth, (parent, symbol, weight) in enumerate(self.levels):
            further = np.array([len(paths[x]) > depth and paths[x][depth] in place for x in open_], bool)
            open_, states = open_[further], states[further]
            asked = states * len(self.symbols) + np.array([place[paths[x][depth]] for x in open_], np.int64)
            known = parent * len(self.symbols) + symbol
            states = np.searchsorted(known, asked)
            found = states < len(known)
            found[found] = known[states[found]] == asked[found]
            open_, states = open_[found], states[found]
            last = np.array([len(paths[x]) == depth + 1 for x in open_], bool)
            weights[open_[last]] = weight[states[last]]
        return weights.tolist()

    def to_bytes(self) -> bytes:
        """Only symbols in use; for each state of a level the number of its continuations, not their parents."""
        used, ids = np.unique(np.concatenate([symbol for _, symbol, _ in self.levels]), return_inverse=True)
        levels, above, start = [], 1, 0
        for parent, symbol, weight in self.levels:
            levels.append(tuple(map(_smallest, (np.bincount(parent, minlength=above), ids[start:start + len(symbol)], weight))))
            above, start = len(symbol), start + len(symbol)
        return pickle.dumps(([self.symbols[x] for x in used], levels), 5)

    @classmethod
    def from_bytes(cls, data: bytes) -> CountAutomaton:
        symbols, levels = pickle.loads(data)
        return cls(symbols, [(np.repeat(np.arange(len(further)), further), symbol.astype(np.int64), weight.astype(np.int64)) for further, symbol, weight in levels])

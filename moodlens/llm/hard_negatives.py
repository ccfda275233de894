"""Hard negatives for contrastive training: texts of another label that an anchor resembles almost as much as its own kind.

Every vector is stored with a summary of its segments: for 1, 4 and 16 segments
the mean and the deviation (both scaled by the root of the segment's length).
For two vectors, the product of the means plus or minus the product of the
deviations bounds their inner product. A search first bounds all rows by one
segment, then those that may still be among the results by 4 and by 16, and
computes exact products only for the rest.

Rows and anchors are dealt into groups of bounded size, and each group of
anchors meets each group of rows in one task, whatever the labels.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodlens.config import run_folder

#: Components are multiplied by this and rounded down, so that products are exact whole numbers.
SCALE = 256
#: Whole components are held within plus or minus this, so that products fit 64 bits up to 32,768 dimensions.
LARGEST = 1 << 24
SEGMENTS = (1, 4, 16)
#: Rows and anchors that meet in one task.
ROWS, ANCHORS = 8192, 2048
#: Share of the norms' product that rounding may take from a bound.
ROUNDING = 1e-5


def summaries(vectors: np.ndarray) -> np.ndarray:
    """Per row the scaled means of all segments, coarse to fine, then their deviations. The width is a multiple of 16."""
    means, deviations = [], []
    for count in SEGMENTS:
        parts = vectors.reshape(len(vectors), count, -1).astype(np.float64)
        mean = parts.mean(2, keepdims=True)
        means.append(mean[:, :, 0] * np.sqrt(parts.shape[2]))
        deviations.append(np.sqrt(((parts - mean) ** 2).sum(2)))
    return np.concatenate(means + deviations, axis=1).astype(np.float32)


def _summarised(rows: DataFrame, width: int) -> DataFrame:
    """``vec_id, label, vector, summary`` of the usable rows, with vectors filled up with zeros to ``width``."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = np.zeros((len(batch), width))
            for row, vector in zip(vectors, batch["embedding"], strict=True):
                row[:len(vector)] = vector
            fine = np.isfinite(vectors).all(1)
            whole = np.clip(np.floor(SCALE * vectors[fine]), -LARGEST, LARGEST).astype(np.int32)
            yield pd.DataFrame({"vec_id": batch["vec_id"][fine], "label": batch["label"][fine],
                                "vector": [x.tobytes() for x in whole], "summary": [x.tobytes() for x in summaries(whole)]})

    return (rows.where("vec_id is not null and label is not null and embedding is not null")
            .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"))
            .mapInPandas(pack, "vec_id long, label long, vector binary, summary binary"))


class Block:
    """The rows of one task as matrices."""

    def __init__(self, rows: pd.DataFrame):
        order = np.argsort(rows["vec_id"].to_numpy(), kind="stable")
        self.ids, self.labels = rows["vec_id"].to_numpy()[order], rows["label"].to_numpy()[order]
        self.vectors = np.frombuffer(b"".join(rows["vector"]), np.int32).reshape(len(rows), -1)[order]
        self.means, self.deviations = np.split(np.frombuffer(b"".join(rows["summary"]), np.float32).reshape(len(rows), -1)[order], 2, axis=1)

    def scores(self, other: Block, k: int, places: np.ndarray, needed: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Exact products of the ``k``-th row of ``other`` with those rows at ``places`` that ``needed(lower, upper)`` keeps at every level."""
        start = 0
        for count in SEGMENTS:
            level = slice(start, start + count)
            middle = self.means[places, level] @ other.means[k, level]
            reach = self.deviations[places, level] @ other.deviations[k, level]
            reach = reach + ROUNDING * (np.abs(middle) + reach) + 1e-3
            places = places[needed(middle - reach, middle + reach)]
            start += count
        return places, self.vectors[places].astype(np.int64) @ other.vectors[k].astype(np.int64)


def _kth(values: np.ndarray, k: int) -> float:
    """The ``k``-th largest value; less than all if there are fewer."""
    return np.partition(values, len(values) - k)[len(values) - k] if len(values) >= k else -np.inf


def _best(places: np.ndarray, scores: np.ndarray, k: int) -> list[int]:
    """The first ``k`` by score, then by id: places are in the order of ids."""
    return np.argsort(-scores, kind="stable")[:k].tolist() if len(places) else []


def nearest_of_label(rows: Block, anchors: Block, k: int) -> Iterator[tuple[int, int, int]]:
    """For each anchor its ``k`` best other rows of the same label: ``anchor_id, id, score``."""
    of_label = {x: np.flatnonzero(rows.labels == x) for x in np.unique(anchors.labels)}
    for a, anchor in enumerate(anchors.ids):
        places = of_label[anchors.labels[a]]
        places, scores = rows.scores(anchors, a, places[rows.ids[places] != anchor], lambda lower, upper: upper >= _kth(lower, k))
        for x in _best(places, scores, k):
            yield int(anchor), int(rows.ids[places[x]]), int(scores[x])


def just_below(rows: Block, anchors: Block, limits: list[np.ndarray], k: int, percent: int) -> Iterator[tuple[int, int, int, int]]:
    """For each anchor and each of its limits the ``k`` best rows of other labels that score from ``percent`` of the limit up to it.

    Gives ``anchor_id, limit, id, score``.
    """
    of_others = {x: np.flatnonzero(rows.labels != x) for x in np.unique(anchors.labels)}
    for a, anchor in enumerate(anchors.ids):
        wanted = np.unique(limits[a][limits[a] >= 0])  # below zero, the range is empty
        if not len(wanted):
            continue

        def needed(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
            least = min(max(percent / 100 * x - 1e-3 * (1 + x), _kth(lower[upper <= x], k)) for x in wanted.tolist())
            return (upper >= least) & (lower <= wanted[-1])

        places, scores = rows.scores(anchors, a, of_others[anchors.labels[a]], needed)
        for limit in wanted.tolist():
            fit = np.flatnonzero((100 * scores >= percent * limit) & (scores <= limit))
            for x in _best(places[fit], scores[fit], k):
                yield int(anchor), limit, int(rows.ids[places[fit[x]]]), int(scores[fit[x]])


def _first(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` have ``vec_id, label, embedding``; other columns are not read. An
    anchor's positives are the rows of its label with the highest scores; for
    each, the negatives are the best rows of other labels that score at least
    ``percent`` of it and at most as much. Smaller ids win ties. A pair without
    negatives gives no row.

    Rows with a null id, label or vector, or with a component that is null or
    not finite, take no part. Shorter vectors are filled up with zeros. Of
    anchors with the same id, that with the smallest label, then vector, is
    used, and no row with its id is its positive; other repeated rows each count.
    """
    spark = rows.sparkSession
    count, width = rows.agg(F.count("*"), F.max(F.size("embedding"))).first()
    path = run_folder(spark, "hard_negatives")
    _summarised(rows, 16 * max(1, -(-(width or 0) // 16))).write.parquet(path)
    anchors = spark.read.parquet(path).where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector", "summary")).alias("x")).select("vec_id", "x.*")
    row_groups, anchor_groups = -(-count // ROWS) or 1, -(-anchors.count() // ANCHORS) or 1

    def every(groups: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))

    dealt = spark.read.parquet(path).withColumn("r", F.pmod(F.xxhash64("vec_id"), F.lit(row_groups)).cast("int")).withColumn("a", every(anchor_groups)).groupBy("r", "a")

    def meet(anchors: DataFrame, search: Callable, schema: str) -> DataFrame:
        def task(near: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
            found = search(near, asked) if len(near) and len(asked) else []
            return pd.DataFrame(found, columns=[x.split()[0] for x in schema.split(", ")])

        asked = anchors.withColumn("a", F.pmod(F.xxhash64("vec_id"), F.lit(anchor_groups)).cast("int")).withColumn("r", every(row_groups))
        return dealt.cogroup(asked.groupBy("r", "a")).applyInPandas(task, schema)

    def same(near: pd.DataFrame, asked: pd.DataFrame) -> list:
        return list(nearest_of_label(Block(near), Block(asked), positives))

    def others(near: pd.DataFrame, asked: pd.DataFrame) -> list:
        asked = asked.sort_values("vec_id", kind="stable")
        return list(just_below(Block(near), Block(asked), asked["limits"].tolist(), negatives, percent))

    best = _first(meet(anchors, same, "anchor_id long, id long, score long"), ["anchor_id"], positives)
    best.write.parquet(f"{path}-positives")
    best = spark.read.parquet(f"{path}-positives")
    limits = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("score").alias("limits"))  # at most ``positives`` of them
    below = _first(meet(anchors.join(limits, "vec_id"), others, "anchor_id long, positive_score long, id long, score long"), ["anchor_id", "positive_score"], negatives)
    return (best.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
            .join(below.withColumnsRenamed({"id": "negative_id", "score": "negative_score"}), ["anchor_id", "positive_score"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))

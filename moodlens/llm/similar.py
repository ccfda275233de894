"""Documents that share most of their word n-grams: a Jaccard join by size-banded tiles.

A set goes to tiles: a band of set sizes with one of several min-hash keys. Sets
at the threshold meet in some tile but for a chance of (1 - 0.75 ** 3) ** 34,
about 8e-9. What meets is compared by hashed bitmaps, whose bit counts bound the
overlap from above, and then exactly; see ``overlap``.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from moodlens.llm.overlap import ODD, least_hashes, mixed, overlapping_groups, without_copies
from moodlens.sources.tables import table_path

#: Two sets link when 100 times their overlap is at least so many times their union.
PERCENT = 75
TILES, KEYS_PER_TILE = 34, 3
#: Sizes in a band differ by at most this factor.
BAND = 4

_HALVES = ((ODD[8:8 + TILES * KEYS_PER_TILE, None] >> np.uint64(32)) | np.uint64(1)).astype(np.uint32)


def bands(n: int) -> list[int]:
    """Bands of a set size: its own, and the next if a set there could still link."""
    own = int(math.log(n + 0.5, BAND))
    return [own, own + 1] if 100 * n >= PERCENT * BAND ** (own + 1) else [own]


def tile_keys(grams: np.ndarray) -> np.ndarray:
    """One key per tile and band, each from the smallest n-grams under ``KEYS_PER_TILE`` hash functions of 32 bits."""
    smallest = least_hashes(grams, _HALVES).reshape(TILES, -1)
    keys = np.arange(TILES, dtype=np.uint64)
    for k in range(KEYS_PER_TILE):
        keys = mixed(keys * ODD[k] + smallest[:, k])
    return np.concatenate([mixed(keys + np.uint64(band)) for band in bands(len(grams))])


def similar_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, n_shingles, component_id, group`` for each row of ``docs``, as ``overlap.overlapping_groups`` describes."""
    return overlapping_groups(docs, PERCENT, tile_keys)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document's set of n-grams and the group of similar documents it belongs to."""
    return similar_groups(spark.read.parquet(table_path(data_dir, "documents"))).select("doc_id", "n_shingles", "component_id")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One of each group of similar ``docs``, with all its columns, as ``overlap.without_copies`` chooses it."""
    return without_copies(docs, similar_groups(docs))

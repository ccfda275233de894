"""Near copies of documents by tensored min-hash banding.

Tables need many keys of several min-hashes each. Here two small collections of
half keys are computed, and each pair of a half from either makes the key of one
table: 10 + 10 halves of 2 min-hashes give 100 tables for 40 hash functions
instead of 400. Sets at the threshold share no table with a chance of about
2 * (1 - 0.85 ** 2) ** 10, which is 5e-6; at 95% it is 2e-10. All links are confirmed on full sets;
see ``overlap``.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.llm.overlap import ODD, least_hashes, mixed, overlapping_groups
from moodlens.sources.tables import table_path

#: Two sets link when 100 times their overlap is at least so many times their union.
PERCENT = 85
#: Half keys in each of the two collections, and min-hashes in a half key.
HALVES, HASHES = 10, 2

_FACTORS = (ODD[64:64 + 2 * HALVES * HASHES, None] & np.uint64(0xFFFFFFFF)).astype(np.uint32) | np.uint32(1)


def half_keys(grams: np.ndarray) -> np.ndarray:
    """The half keys of both collections, one after the other."""
    smallest = least_hashes(grams, _FACTORS).reshape(2 * HALVES, HASHES)
    keys = np.arange(2 * HALVES, dtype=np.uint64)
    for k in range(HASHES):
        keys = mixed(keys * ODD[k] + smallest[:, k])
    return keys


def near_copies(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs``: the first of each group is kept.

    ``overlap.overlapping_groups`` describes the columns. A row without an id is kept
    if no row of its group has one.
    """
    tensored = F.flatten(F.transform(F.slice("keys", 1, HALVES), lambda a: F.transform(F.slice("keys", HALVES + 1, HALVES), lambda b: F.xxhash64(a, b))))
    return (overlapping_groups(docs, PERCENT, half_keys, tensored)
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to, and whether it is the one to keep."""
    return near_copies(spark.read.parquet(table_path(data_dir, "documents")))

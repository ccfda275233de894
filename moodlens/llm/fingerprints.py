"""Order MinHash fingerprints, which follow the edit distance of texts.

Each k-mer is numbered by its occurrence, so repeats count. Every sketch ranks
the numbered k-mers by a hash of its own, keeps the smallest few, puts them in
the order in which they stand in the text and hashes that tuple. Two texts
agree in a sketch if they share these k-mers in this order.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodlens.sources.tables import table_path

_ODD = np.random.default_rng(3).integers(1 << 62, (1 << 63) - 1, 512).astype(np.uint64) | np.uint64(1)
_AT_ONCE = 1 << 16


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _ODD[500]
    return x ^ (x >> np.uint64(29))


@dataclass(frozen=True)
class OrderMinHash:
    """``sketches`` hashed tuples of ``kept`` k-mers of ``k`` characters."""

    k: int = 8
    kept: int = 2
    sketches: int = 64

    def fingerprint(self, text: str | None) -> str:
        """Four hexadecimal digits per sketch. A text shorter than ``k`` is one k-mer; an empty or null one gives zeros."""
        points = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
        if not len(points):
            return "0000" * self.sketches
        width = min(self.k, len(points))
        grams = np.zeros(len(points) - width + 1, np.uint64)
        for i in range(width):
            grams += points[i:i + len(grams)] * _ODD[i]
        grams = _mixed(grams)
        order = np.argsort(grams, kind="stable")
        ordered = grams[order]
        first = np.append(True, ordered[1:] != ordered[:-1])
        numbers = np.empty(len(grams), np.uint64)
        places = np.arange(len(grams))
        numbers[order] = places - np.maximum.accumulate(np.where(first, places, 0))
        numbered = _mixed(grams + numbers * _ODD[499])
        parts, rows = [], max(1, _AT_ONCE // len(grams))
        for start in range(0, self.sketches, rows):
            ranked = numbered * _ODD[64 + start:64 + min(start + rows, self.sketches), None]
            kept = []
            for _ in range(min(self.kept, len(grams))):
                kept.append(ranked.argmin(1))
                np.put_along_axis(ranked, kept[-1][:, None], np.uint64(2 ** 64 - 1), 1)
            tuples = np.zeros(len(ranked), np.uint64)
            for place in np.sort(np.stack(kept), 0):
                tuples = _mixed(tuples * _ODD[498] + grams[place])
            parts.append(tuples >> np.uint64(48))
        return np.concatenate(parts).astype(">u2").tobytes().hex()


def likeness(a: str, b: str) -> float:
    """Share of sketches in which two fingerprints agree."""
    one, two = (np.frombuffer(bytes.fromhex(x), ">u2") for x in (a, b))
    return float((one == two).mean())


def fingerprint(text: Column, method: OrderMinHash | None = None) -> Column:
    """Fingerprint of each whole text."""
    method = method or OrderMinHash()

    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([method.fingerprint(x) for x in texts], dtype=object)

    return of(text)


def with_next(docs: DataFrame, columns: list[str], ranges: int | None = None) -> DataFrame:
    """``docs`` with ``next_<column>``: the values of the row with the next smaller ``doc_id``.

    The last row is followed by the first. Equal ids are ordered by text, null
    ids come last. Rows are dealt into ``ranges`` of ids, and the first row of
    each range is also sent to the range before it, so no task sees all rows.
    """
    spark = docs.sparkSession
    ranges = ranges or 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.withColumn("_at", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))))
    cuts = sorted(set(docs.select("_at").approxQuantile("_at", [k / ranges for k in range(1, ranges)], 0.25 / ranges)))
    split = Bucketizer(splits=[-float("inf"), *(cuts or [0.0]), float("inf")], inputCol="_at", outputCol="_range")
    tops = split.transform(docs.select("_at")).groupBy("_range").agg(F.max("_at").alias("_top")).orderBy(F.desc("_range")).collect()
    guests = spark.createDataFrame([(r["_top"], tops[k - 1]["_range"]) for k, r in enumerate(tops)], "_top long, _guest double")
    dealt = (split.transform(docs).join(F.broadcast(guests), F.col("_at") == F.col("_top"), "left")
             .withColumn("_place", F.explode(F.array_compact(F.array(
                 F.struct(F.col("_range").alias("range"), F.lit(False).alias("guest")),
                 F.when(F.col("_guest").isNotNull(), F.struct(F.col("_guest").alias("range"), F.lit(True).alias("guest"))))))))
    order = Window.partitionBy("_place.range").orderBy("_place.guest", F.desc("_at"), "text")
    return (dealt.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
            .where("not _place.guest").drop("_at", "_range", "_top", "_guest", "_place"))


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it, and how alike they are.

    The edit replaces the last third of the text by the start of the next
    document's. ``near_edited`` compares the document with its edited version,
    ``near_next`` with the next document. A null text is an empty one.
    """
    docs = (spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("fingerprint", fingerprint(F.col("text"))))
    method = OrderMinHash()

    @F.pandas_udf("edited_sha256 string, edited_fingerprint string, near_edited double, near_next double")
    def compared(edited: pd.Series, own: pd.Series, following: pd.Series) -> pd.DataFrame:
        rows = []
        for text, a, b in zip(edited, own, following, strict=True):
            changed = method.fingerprint(text)
            rows.append((hashlib.sha256(text.encode()).hexdigest(), changed, likeness(a, changed), likeness(a, b)))
        return pd.DataFrame(rows, columns=["edited_sha256", "edited_fingerprint", "near_edited", "near_next"])

    n, cut = F.length("text"), F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - cut), F.substring("next_text", F.lit(1), cut))
    return (with_next(docs, ["text", "fingerprint"])
            .select("doc_id", n.cast("long").alias("n_chars"), "fingerprint",
                    compared(edited, F.col("fingerprint"), F.col("next_fingerprint")).alias("found"))
            .select("doc_id", "n_chars", "found.edited_sha256", "fingerprint", "found.edited_fingerprint", "found.near_edited", "found.near_next"))

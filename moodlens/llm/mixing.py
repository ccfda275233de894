"""Mix sources to target weights by repeating documents.

Words are summed per source, each source gets a target, and the ratio of the
two is how often its documents are repeated: the whole part of it always, plus
one more copy with the probability of the rest, drawn from a hash of id and text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.sources.tables import table_path

#: Weights of the sources in order of name, repeating; a null source comes last.
WEIGHTS = (3, 1, 2)
#: Words of the mix for each word of the input.
BUDGET = 1.5
#: No source, and so no document, is repeated more often.
MOST_REPEATS = 2
SEED = 17
#: Draws to choose from, so that sources of few documents come near their target too.
SEEDS = 64


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_out(sizes: Mapping[str | None, int], weights: Sequence[float] = WEIGHTS, budget: float = BUDGET,
              most: float = MOST_REPEATS) -> dict[str | None, float]:
    """Target words of each source.

    Sources share ``budget`` times all words by weight. A target stops at
    ``most`` times its source's words; what is left over is shared among the
    others by weight, until no target is above its limit.
    """
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {name: weights[k % len(weights)] for k, name in enumerate(names)}
    left, targets, open_ = budget * sum(sizes.values()), {}, set(names)
    while open_:
        unit = left / sum(weight[x] for x in open_)
        full = {x for x in open_ if unit * weight[x] >= most * sizes[x]}
        if not full:
            return targets | {x: unit * weight[x] for x in open_}
        targets |= {x: float(most * sizes[x]) for x in full}
        left, open_ = max(0.0, left - sum(targets[x] for x in full)), open_ - full
    return targets


def _draw(seed: Column | int) -> Column:
    """A number from 0 to 1 for the document in ``row``."""
    return F.pmod(F.xxhash64(F.lit(seed), "row.doc_id", F.xxhash64("row.text")), F.lit(1 << 40)) / F.lit(float(1 << 40))


def with_copies(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """For each of ``docs``: ``row`` with all its columns, its ``size``, ``source_size`` and ``target`` of its source, and ``copies``.

    Of ``SEEDS`` hash seeds from ``seed`` on, each source uses the one with which its
    draws come nearest to its target. Rows that repeat both id and text draw
    alike, so they stay or go together. The driver holds one row per source.
    """
    spark = docs.sparkSession
    sized = docs.select(F.struct("*").alias("row"), word_count(F.col("text")).alias("size"))
    sizes = {r["source"]: r["n"] for r in sized.groupBy("row.source").agg(F.sum("size").alias("n")).collect()}
    targets = share_out(sizes)
    sources = [(s, n, targets[s], targets[s] / n if n else 0.0) for s, n in sizes.items()]
    schema = "source string, source_size long, target double, rate double"

    def joined(per_source: DataFrame) -> DataFrame:
        return sized.join(F.broadcast(per_source), F.col("row.source").eqNullSafe(per_source["source"]))

    part = F.col("rate") - F.floor("rate")
    taken = [F.sum(F.when(_draw(seed + k) < part, F.col("size")).otherwise(0)).alias(str(k)) for k in range(SEEDS)]
    drawn = {r["source"]: r[1:] for r in joined(spark.createDataFrame(sources, schema)).groupBy(F.col("row.source").alias("source")).agg(*taken).collect()}
    chosen = [(s, n, target, rate, seed + min(range(SEEDS), key=lambda k: abs(drawn[s][k] - (rate - int(rate)) * n))) for s, n, target, rate in sources]
    return (joined(spark.createDataFrame(chosen, schema + ", seed int"))
            .select("row", "size", "source_size", "target", (F.floor("rate") + (_draw(F.col("seed")) < part).cast("long")).alias("copies")))


def mixed(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """The mix: each document as often as it is taken, with the columns of ``docs``."""
    return with_copies(docs, seed).where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of every document: ``doc_id, size, source_size, target, taken``.

    Sizes are in words; ``taken`` counts repeats.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "source", "text")
    return with_copies(docs).select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mix of ``docs`` with all their columns, whatever the data folder holds."""
    return mixed(docs)

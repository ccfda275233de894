"""Labelled documents for training the classifiers, and the rows kept out of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One in so many documents is held out of every training, chosen by a checksum of its id.
FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training. A null id is held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == 0, F.lit(True))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> tuple[list[str | None], list[int]]:
    """Whole texts and labels of at most ``max_rows`` labelled documents that are not held out.

    The rows are chosen by a hash of their id, so a larger table gives another
    sample of the same size. Rows with a null label are left out; of repeated
    ids one row is taken.
    """
    chosen = (labels.where(~held_out(F.col("doc_id")) & F.col(label).isNotNull())
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("_label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .groupBy("doc_id").agg(F.max("text").alias("text"), F.max("_label").alias("_label"))
            .orderBy("doc_id").collect())
    return [r["text"] for r in rows], [r["_label"] for r in rows]

"""A table keyed by post id where the first arrival of a key wins.

The table is Parquet, partitioned by the batch that inserted each row.  A
merge writes only the partitions of the batches it receives (dynamic
partition overwrite), so re-running a batch -- after a failure, a restart
or on request -- replaces exactly its own rows and never duplicates them.
The stored keys are the durable "seen ids" of a stream: a copy of a post
that arrives in a later batch is never inserted again, however late.

Merging several batches at once gives the same table as merging them one
after another in batch order: each key is inserted by the earliest batch
that carries it, with its first row there by the given ordering.

With a ``rank`` column, a row of a later batch that ranks before the stored
one takes its place: it is appended, and the stored row is noted in a second
small table, which reads leave out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodlens.config import path_exists

BATCH_COL = "batch"


class FirstArrivalTable:
    """Upsert target: one row per ``key``, the first row of its first batch, or the one of the smallest ``rank``."""

    def __init__(self, spark: SparkSession, path: str, key: str = "tweet_id", rank: str | None = None):
        self.spark = spark
        self.path = path
        self.key = key
        self.rank = rank
        self._replaced = path.rstrip("/") + "_replaced"
        self._schema: T.StructType | None = None

    def read(self) -> DataFrame:
        stored = self._stored()
        if stored is not None:
            return stored
        if self._schema is None:
            raise ValueError(f"nothing has been merged into {self.path} yet")
        return self.spark.createDataFrame([], self._schema)

    def _stored(self) -> DataFrame | None:
        if not path_exists(self.spark, self.path):
            return None
        return self.current(self.spark.read.parquet(self.path))

    def current(self, stored: DataFrame) -> DataFrame:
        """``stored``, rows with key and batch derived from the table's, without those whose row was replaced since."""
        if self.rank and path_exists(self.spark, self._replaced):
            # the schema is stated, since merges that replace nothing leave no file to take it from
            schema = T.StructType([stored.schema[self.key], T.StructField("stored_batch", T.StringType())])
            gone = self.spark.read.schema(schema).parquet(self._replaced).select(self.key, F.col("stored_batch").alias(BATCH_COL))
            stored = stored.join(gone, [self.key, BATCH_COL], "left_anti")
        return stored

    def merge(self, rows: DataFrame, batch: Column, order: list[Column]) -> DataFrame:
        """Insert the keys of ``rows`` not stored by another batch; return the inserted rows.

        ``batch`` orders batches (an hour, a micro-batch id, ...); inside the
        incoming batches a key keeps its row with the smallest (batch,
        ``order``).  Stored rows of the incoming batches are replaced, rows
        of other batches are kept unchanged.  Columns whose names start with
        an underscore are not stored.
        """
        # partition values get a letter prefix so they are read back as strings
        incoming = (rows.withColumn("_batch_order", batch)
                    .withColumn(BATCH_COL, F.concat(F.lit("b"), batch.cast("string"))))
        w = Window.partitionBy(self.key).orderBy(F.col("_batch_order"), *order)
        first = (incoming.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1))
        stored = self._stored()
        if stored is not None:
            # Post ids grow with time, so the keys of a batch span a narrow
            # range: restricting stored keys to it lets Parquet statistics skip
            # most of the table before the anti-join.
            bounds = rows.agg(F.min(self.key).alias("lo"), F.max(self.key).alias("hi")).first()
            if bounds["lo"] is not None:
                batches = incoming.select(BATCH_COL).distinct()
                other = (stored.filter(F.col(self.key).between(bounds["lo"], bounds["hi"]))
                         .join(batches, BATCH_COL, "left_anti"))
                if self.rank:
                    other = other.select(self.key, F.col(self.rank).alias("_stored_rank"), F.col(BATCH_COL).alias("_stored_batch"))
                    first = (first.join(other, self.key, "left")
                             .filter(F.col("_stored_batch").isNull() | (F.col(self.rank) < F.col("_stored_rank"))))
                else:
                    first = first.join(other.select(self.key), self.key, "left_anti")
        keep = [c for c in first.columns if not c.startswith("_")]
        out = first.select(*keep)
        self._schema = out.schema
        if "_stored_batch" in first.columns:
            # noted before the new rows are written: a re-run after a failure in between writes both again
            (first.filter("_stored_batch is not null").select(self.key, F.col("_stored_batch").alias("stored_batch"), BATCH_COL)
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_COL).parquet(self._replaced))
        # rebalancing gives each small batch one file and splits a large one over many tasks
        (out.hint("rebalance", BATCH_COL).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH_COL).parquet(self.path))
        written = self.read()
        return written.join(incoming.select(BATCH_COL).distinct(), BATCH_COL, "left_semi")

"""Structured Streaming jobs over landed posts.

Sources read landed Parquet files with the declared post schema in file
(arrival) order.  Every job keeps its progress in a checkpoint folder, so a
stopped job resumes after its last committed micro-batch:

* stateless jobs (source, filter and clean, classify) append to a Parquet
  sink, whose commit log makes output exactly-once;
* jobs that must see each post once merge every micro-batch into a table
  keyed by tweet_id (first arrival wins), which holds whole posts only where
  they are the job's result; the stored ids are the durable state of seen
  posts, so a copy arriving later -- however late -- is dropped, and inside a
  batch the order is explicit (earliest ``received_at``, or file and row
  position) rather than shuffle order;
* results, reports and count increments of a batch are written under its
  batch id, so a re-run batch replaces its own output and never doubles it;
* running counts are the sums of the stored per-batch increments.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodlens.config import path_exists, run_folder
from moodlens.functions import text as tx
from moodlens.operators.classifier import SentimentModel
from moodlens.plans.dual import DUAL_COLUMNS, english_tagged, label_pair_counts, score_posts, write_reports
from moodlens.operators.sentences import LexiconScorer
from moodlens.plans.training import corpus_model, kept_model, lexicon_scorer, train_and_evaluate
from moodlens.sources.corpus import read_corpus_lines
from moodlens.sources.tables import Tables
from moodlens.sources.tweets import TWEET_COLUMNS, posts, quarantined_rows, read_tweet_stream, usable_rows
from moodlens.streaming.tables import FirstArrivalTable


@dataclass
class StreamRun:
    """Where a streaming job keeps its checkpoint and output."""

    checkpoint: str
    output: str
    spark: SparkSession | None = None
    max_files_per_trigger: int | None = None
    # replay: process what has landed and stop; otherwise run on a
    # processing-time trigger until ``timeout_seconds`` have passed
    replay: bool = True
    interval: str = "5 seconds"
    timeout_seconds: float | None = 100.0
    # format of the landed files: "parquet" or "json" (JSON lines)
    source_format: str = "parquet"
    # where the run's classifier is kept; by default beside its checkpoint
    model_path: str | None = None

    @staticmethod
    def fresh(spark: SparkSession, job: str) -> "StreamRun":
        """A new run in a fresh folder below the checkpoint root."""
        root = run_folder(spark, job)
        return StreamRun(os.path.join(root, "checkpoint"), os.path.join(root, "output"), spark)

    @staticmethod
    def at(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> "StreamRun":
        """A run kept below ``root``; starting it again resumes from its checkpoint."""
        return StreamRun(os.path.join(root, "checkpoint"), os.path.join(root, "output"), spark,
                         max_files_per_trigger)

    def model(self, spark: SparkSession, data_dir: str) -> SentimentModel:
        """The run's classifier: saved at the first start and loaded at every restart, so results never mix two models."""
        path = self.model_path or self.checkpoint.rstrip("/") + "_model"
        return kept_model(spark, path, lambda: corpus_model(spark, data_dir).model)

    def source(self, spark: SparkSession, path: str) -> DataFrame:
        return read_tweet_stream(spark, path, self.max_files_per_trigger, self.source_format)


def run_until_done(query: StreamingQuery, timeout_seconds: float | None = None) -> None:
    """Wait for the query to finish (replay) or for the timeout, then stop it."""
    try:
        if timeout_seconds is None:
            query.awaitTermination()
        else:
            query.awaitTermination(timeout_seconds)
    finally:
        query.stop()


def _trigger(writer, replay: bool, interval: str):
    return writer.trigger(availableNow=True) if replay else writer.trigger(processingTime=interval)


def append_to_parquet(stream: DataFrame, run: StreamRun) -> None:
    """Append a stateless stream to Parquet with exactly-once commits."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", run.checkpoint).option("path", run.output))
    run_until_done(_trigger(writer, run.replay, run.interval).start(),
                   None if run.replay else run.timeout_seconds)


# -- stateless jobs ------------------------------------------------------------------


def filter_and_clean(stream: DataFrame) -> DataFrame:
    """English posts with a tag, with their cleaned text (stateless)."""
    return english_tagged(stream).select("tweet_id", "text", tx.clean_text("text").alias("clean_text"))


def post_stream_source(spark: SparkSession, data_dir: str, run: StreamRun | None = None) -> DataFrame:
    """Land every delivered row, unchanged, through a checkpointed stream."""
    run = run or StreamRun.fresh(spark, "post_stream_source")
    stream = run.source(spark, Tables(spark, data_dir).path("tweets"))
    append_to_parquet(stream, run)
    return _read_batches(spark, run.output, stream.schema).select(*TWEET_COLUMNS)


def stream_filter_clean(spark: SparkSession, data_dir: str, run: StreamRun | None = None) -> DataFrame:
    """English tagged posts with cleaned text, appended as they land."""
    run = run or StreamRun.fresh(spark, "stream_filter_clean")
    cleaned = filter_and_clean(run.source(spark, Tables(spark, data_dir).path("tweets")))
    append_to_parquet(cleaned, run)
    return _read_batches(spark, run.output, cleaned.schema)


def classify_stream(stream: DataFrame, model: SentimentModel) -> DataFrame:
    """Classifier labels of the English tagged posts of a stream (stateless)."""
    return (model.predict(filter_and_clean(stream), "clean_text")
            .select("tweet_id", "clean_text", "nb_label", "nb_sentiment"))


def stream_nb_predict(spark: SparkSession, data_dir: str, run: StreamRun | None = None) -> DataFrame:
    """Classify English tagged posts as they land with a model fitted beforehand."""
    run = run or StreamRun.fresh(spark, "stream_nb_predict")
    model = run.model(spark, data_dir)  # ready before the stream starts
    stream = run.source(spark, Tables(spark, data_dir).path("tweets"))
    classified = classify_stream(stream, model)
    append_to_parquet(classified, run)
    return _read_batches(spark, run.output, classified.schema)


# -- once per post --------------------------------------------------------------------


def with_file_order(stream: DataFrame) -> DataFrame:
    """Add ``_file_order``: (file time, file path, start of the part of the file that one task reads)."""
    return stream.withColumn("_file_order", F.struct(
        F.col("_metadata.file_modification_time"), F.col("_metadata.file_path"), F.col("_metadata.file_block_start")))


def _new_posts_writer(run: StreamRun, then):
    """foreachBatch function: call ``then(new_posts, batch_id)`` with the posts that no earlier batch had.

    Of the copies in a batch the one received first counts.  The run keeps the
    ids it has seen, not the posts, so a copy arriving in a later batch is
    dropped whatever its delay.
    """
    seen = FirstArrivalTable(run.spark, os.path.join(run.output, "seen"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        first = posts(batch).persist()
        try:
            inserted = seen.merge(first.select("tweet_id"), F.lit(batch_id), [F.col("tweet_id")])
            then(first.join(inserted, "tweet_id", "left_semi"), batch_id)
        finally:
            first.unpersist()

    return write_batch


def _run_batches(stream: DataFrame, run: StreamRun, write_batch) -> None:
    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", run.checkpoint)
    run_until_done(_trigger(writer, run.replay, run.interval).start(),
                   None if run.replay else run.timeout_seconds)


def stream_dedupe_tweets(spark: SparkSession, data_dir: str, run: StreamRun | None = None) -> DataFrame:
    """Every post once: its first row in arrival (file) order; later copies dropped."""
    run = run or StreamRun.fresh(spark, "stream_dedupe_tweets")
    stream = with_file_order(run.source(spark, Tables(spark, data_dir).path("tweets")))
    table = FirstArrivalTable(spark, os.path.join(run.output, "posts"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # tasks read rows in file order, whatever the format, so these numbers rise within a part of a file
        rows = usable_rows(batch.withColumn("_row", F.monotonically_increasing_id())).persist()
        try:
            table.merge(rows, F.lit(batch_id), [F.col("_file_order"), F.col("_row")])
        finally:
            rows.unpersist()

    _run_batches(stream, run, write_batch)
    return table.read().select(*TWEET_COLUMNS)


def _write_batch_table(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one batch's rows to their own folder (re-running replaces them)."""
    df.write.mode("overwrite").parquet(os.path.join(folder, f"batch_id={batch_id}"))


def _read_batches(spark: SparkSession, folder: str, schema) -> DataFrame:
    """All stored batches, or an empty table when no batch has written yet."""
    stored = path_exists(spark, folder) and spark.read.schema(schema).parquet(folder)
    return stored if stored else spark.createDataFrame([], schema)


def stream_dual_sentiment(spark: SparkSession, data_dir: str, run: StreamRun | None = None) -> DataFrame:
    """Dual-score posts as they land into a results table keyed by tweet_id.

    The model is fitted before the stream starts.  Each micro-batch is
    reduced to the posts not seen before (a post's earliest delivery in its
    first batch wins); these are scored, and their results and reports are
    written under the batch id, so every write is idempotent.
    With ``run.replay`` off it runs on a processing-time trigger and stops
    after ``run.timeout_seconds``.
    """
    run = run or StreamRun.fresh(spark, "stream_dual_sentiment")
    model = run.model(spark, data_dir)
    stream = run.source(spark, Tables(spark, data_dir).path("tweets"))
    _run_batches(stream, run, scored_posts_writer(run, model, lexicon_scorer(spark, data_dir)))
    return scored_posts(run)


def scored_posts_writer(run: StreamRun, model: SentimentModel, scorer: LexiconScorer):
    """foreachBatch function: score the posts that no earlier batch had, into results and readable reports."""
    results, reports = os.path.join(run.output, "results"), os.path.join(run.output, "reports")

    def score_new(new_posts: DataFrame, batch_id: int) -> None:
        scored = score_posts(new_posts, model, scorer).select(*DUAL_COLUMNS).persist()
        try:
            _write_batch_table(scored, results, batch_id)
            write_reports(scored, reports, batch_id)
        finally:
            scored.unpersist()

    return _new_posts_writer(run, score_new)


def scored_posts(run: StreamRun) -> DataFrame:
    """The results table of ``scored_posts_writer``."""
    schema = "tweet_id bigint, text string, clean_text string, nlp_sentiment string, nb_sentiment string"
    return _read_batches(run.spark, os.path.join(run.output, "results"), schema).select(*DUAL_COLUMNS)


@dataclass
class Service:
    """Locations of a sentiment service: what it reads, and where it keeps its model, results and progress."""

    posts: str
    corpus: str
    lexicon: str
    model: str
    results: str
    checkpoint: str


def run_service(spark: SparkSession, at: Service, wait_seconds: float | None = 100.0, files_per_batch: int | None = None) -> DataFrame:
    """Train once, score posts as they land, and stop after the wait; without one, when all landed posts are scored.

    The first start trains and evaluates the classifier and saves it; every
    later start loads it, whatever has become of the corpus, and goes on after
    the last finished batch. Returns one row on all starts together:
    ``accuracy`` of the model on hold-out rows (null if there were none, or if the model came from
    elsewhere), ``n_received`` rows read, ``n_posts`` different posts, and
    ``n_scored`` rows of the results table.
    """
    run = StreamRun(at.checkpoint, at.results, spark, files_per_batch, replay=wait_seconds is None, timeout_seconds=wait_seconds)
    evaluation, received = at.model.rstrip("/") + "_evaluation", os.path.join(at.results, "received")

    def fit() -> SentimentModel:
        trained = train_and_evaluate(read_corpus_lines(spark, at.corpus))
        trained.report.write.mode("overwrite").parquet(evaluation)  # before the model, which says that both are there
        return trained.model

    model = kept_model(spark, at.model, fit)
    score = scored_posts_writer(run, model, LexiconScorer.of_any_size(spark.read.parquet(at.lexicon)))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _write_batch_table(batch.agg(F.count(F.lit(1)).alias("n_rows")), received, batch_id)
        score(batch, batch_id)

    _run_batches(run.source(spark, at.posts), run, write_batch)
    accuracy = spark.read.parquet(evaluation).select("accuracy") if path_exists(spark, evaluation) else spark.range(1).select(F.lit(None).cast("double").alias("accuracy"))
    seen = os.path.join(run.output, "seen")
    figures = (_read_batches(spark, received, "n_rows bigint").agg(F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_received")),
               _read_batches(spark, seen, "tweet_id bigint").agg(F.count(F.lit(1)).alias("n_posts")),
               scored_posts(run).agg(F.count(F.lit(1)).alias("n_scored")))
    n_received, n_posts, n_scored = (x.first()[0] for x in figures)
    return accuracy.select("accuracy", *(F.lit(n).cast("bigint").alias(name) for name, n in (("n_received", n_received), ("n_posts", n_posts), ("n_scored", n_scored))))


def sentiment_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole service over a data folder's landed posts, in a fresh folder: train, score all, report on the work."""
    tables, root = Tables(spark, data_dir), run_folder(spark, "sentiment_service")
    inputs = (tables.path(name) for name in ("tweets", "corpus_lines", "lexicon"))
    return run_service(spark, Service(*inputs, *(os.path.join(root, name) for name in ("model", "results", "checkpoint"))), wait_seconds=None)


def _running_counts(spark: SparkSession, run: StreamRun, counts_of, keys: list[str], schema: str,
                    stream: DataFrame) -> DataFrame:
    """Per-batch count increments of newly inserted posts, summed into running counts."""
    folder = os.path.join(run.output, "increments")

    def add(new_posts: DataFrame, batch_id: int) -> None:
        _write_batch_table(counts_of(new_posts), folder, batch_id)

    _run_batches(stream, run, _new_posts_writer(run, add))
    return (_read_batches(spark, folder, schema + ", batch_id int")
            .groupBy(*keys).agg(F.sum("n_posts").alias("n_posts")))


def stream_tag_counts(spark: SparkSession, data_dir: str, run: StreamRun | None = None) -> DataFrame:
    """Running number of distinct posts per hashtag over the stream."""
    run = run or StreamRun.fresh(spark, "stream_tag_counts")

    def counts_of(new_posts: DataFrame) -> DataFrame:
        return (new_posts.select(F.explode(tx.hashtags("text")).alias("tag"))
                .groupBy("tag").agg(F.count(F.lit(1)).alias("n_posts")))

    stream = run.source(spark, Tables(spark, data_dir).path("tweets"))
    return _running_counts(spark, run, counts_of, ["tag"], "tag string, n_posts bigint", stream)


def stream_model_agreement(spark: SparkSession, data_dir: str, run: StreamRun | None = None) -> DataFrame:
    """Running posts per (lexicon label, classifier label) over the stream."""
    run = run or StreamRun.fresh(spark, "stream_model_agreement")
    tables = Tables(spark, data_dir)
    model = run.model(spark, data_dir)  # ready before the stream starts
    scorer = lexicon_scorer(spark, data_dir)

    def counts_of(new_posts: DataFrame) -> DataFrame:
        return (score_posts(new_posts, model, scorer).groupBy("nlp_sentiment", "nb_sentiment")
                .agg(F.count(F.lit(1)).alias("n_posts")))

    stream = run.source(spark, tables.path("tweets"))
    return _running_counts(spark, run, counts_of, ["nlp_sentiment", "nb_sentiment"],
                           "nlp_sentiment string, nb_sentiment string, n_posts bigint", stream)


def stream_hourly_sentiment(spark: SparkSession, data_dir: str, run: StreamRun | None = None,
                            lateness: str = "48 hours") -> DataFrame:
    """Scored posts per UTC hour of writing and pair of labels, counted as they land.

    Spark remembers a post's id until the watermark, ``lateness`` behind the
    latest post, has passed it by as much again; a post written before the
    watermark is dropped, so the figures of an hour settle when it passes.
    Each batch adds its own counts, and hours still open show theirs so far.
    """
    run = run or StreamRun.fresh(spark, "stream_hourly_sentiment")
    model = run.model(spark, data_dir)  # ready before the stream starts
    scorer = lexicon_scorer(spark, data_dir)
    folder = os.path.join(run.output, "increments")

    def add(new_posts: DataFrame, batch_id: int) -> None:
        scored = score_posts(new_posts, model, scorer).withColumn("hour", tx.utc_hour("created_at"))
        _write_batch_table(label_pair_counts(scored, "hour"), folder, batch_id)

    delivered = usable_rows(english_tagged(run.source(spark, Tables(spark, data_dir).path("tweets"))))
    _run_batches(delivered.withWatermark("created_at", lateness).dropDuplicatesWithinWatermark(["tweet_id"]), run, add)
    schema = "hour timestamp, nlp_sentiment string, nb_sentiment string, n_posts bigint, batch_id int"
    return (_read_batches(spark, folder, schema).groupBy("hour", "nlp_sentiment", "nb_sentiment")
            .agg(F.sum("n_posts").alias("n_posts")))


def stream_arrival_lag(spark: SparkSession, data_dir: str, run: StreamRun | None = None,
                       interval_seconds: int = 5) -> DataFrame:
    """How long after writing the scored posts landed, per trigger interval of arrival.

    Each post counts once, with its earliest arrival, whatever batch brings
    it. Intervals are counted from midnight UTC; a lag is negative where a
    post landed before its stated time.
    """
    run = run or StreamRun.fresh(spark, "stream_arrival_lag")
    table = FirstArrivalTable(spark, os.path.join(run.output, "posts"), rank="received_at")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = usable_rows(batch).select("tweet_id", "created_at", "received_at",
                                         (tx.is_english("lang") & tx.has_tag("text")).alias("scored")).persist()
        try:
            table.merge(rows, F.lit(batch_id), [F.col("received_at")])
        finally:
            rows.unpersist()

    _run_batches(run.source(spark, Tables(spark, data_dir).path("tweets")), run, write_batch)
    arrived = F.unix_micros("received_at")
    start = arrived - F.pmod(F.pmod(arrived, F.lit(86_400_000_000)), F.lit(interval_seconds * 1_000_000))
    lag = arrived - F.unix_micros("created_at")  # whole numbers, so the mean does not depend on their order
    return (table.read().filter("scored").select(F.timestamp_micros(start).alias("batch_start"), lag.alias("lag"))
            .groupBy("batch_start").agg(F.count(F.lit(1)).alias("n_posts"), (F.avg("lag") / 1_000_000).alias("avg_lag_seconds"),
                                        (F.max("lag") / 1_000_000).alias("max_lag_seconds")))


# -- upserts ---------------------------------------------------------------------------


def ingest_batch(rows: DataFrame, posts_table: FirstArrivalTable, quarantine_path: str, batch: F.Column) -> DataFrame:
    """Quarantine unusable rows and merge the others into the posts table."""
    bad = quarantined_rows(rows).withColumn("batch", F.concat(F.lit("b"), batch.cast("string")))
    bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch") \
        .parquet(quarantine_path)
    return posts_table.merge(usable_rows(rows), batch, [F.col("received_at")])


def ingest_tweets(spark: SparkSession, data_dir: str, run: StreamRun | None = None) -> DataFrame:
    """Land delivered posts into the posts table through a checkpointed stream.

    Unusable rows (no tweet_id or created_at) go to a quarantine folder with
    their reason; each micro-batch is merged into the posts table keyed by
    tweet_id, keeping the earliest arrival.
    """
    run = run or StreamRun.fresh(spark, "ingest_tweets")
    table = FirstArrivalTable(spark, os.path.join(run.output, "posts"), rank="received_at")
    quarantine = os.path.join(run.output, "quarantine")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            ingest_batch(rows, table, quarantine, F.lit(batch_id))
        finally:
            rows.unpersist()

    _run_batches(run.source(spark, Tables(spark, data_dir).path("tweets")), run, write_batch)
    return table.read().select(*TWEET_COLUMNS)


def tweet_sentiment_upsert(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge hourly arrival batches of scored posts into a table keyed by tweet_id.

    Batches are the UTC hours of ``received_at``.  Each batch is first
    merged into a posts table, where a post's earliest delivery wins even if its
    hour lands late; only the posts a batch inserted are filtered, scored and
    written to the results under that batch.  Hours that are new, or have got
    more rows, since the last call are merged in one pass; the others are left
    as they are.  The model is saved with the table, so all rows have the same.
    """
    tables = Tables(spark, data_dir)
    root = table_path or run_folder(spark, "tweet_sentiment_upsert")
    results, merged = os.path.join(root, "results"), os.path.join(root, "merged_hours")
    rows = usable_rows(tables.tweets()).withColumn("_hour", F.unix_seconds(tx.utc_hour("received_at")))
    pending = rows.groupBy("_hour").agg(F.count(F.lit(1)).alias("n_rows"))
    if path_exists(spark, merged):
        pending = pending.join(spark.read.parquet(merged), ["_hour", "n_rows"], "left_anti")
    pending = pending.persist()
    table = FirstArrivalTable(spark, os.path.join(root, "posts"), rank="received_at")
    try:
        if not path_exists(spark, results) or not pending.isEmpty():
            model = kept_model(spark, os.path.join(root, "model"), lambda: corpus_model(spark, data_dir).model)
            new_posts = table.merge(rows.join(pending, "_hour", "left_semi"), F.col("_hour"), [F.col("received_at")])
            scored = score_posts(new_posts, model, lexicon_scorer(spark, data_dir)).select(
                *DUAL_COLUMNS, F.col("received_at").alias("first_received_at"), "batch")
            (scored.hint("rebalance", "batch").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch").parquet(results))
            pending.write.mode("append").parquet(merged)
    finally:
        pending.unpersist()
    return table.current(spark.read.parquet(results)).select(*DUAL_COLUMNS, "first_received_at")


# -- DuckDB SQL stating the expected result, for tests ------------------------

def _upsert_sql() -> str:
    from moodlens.plans.dual import DUAL_SENTIMENT_SQL
    from moodlens.sources.tweets import POSTS_CTE_SQL

    return f"""SELECT d.*, p.received_at AS first_received_at
FROM ({DUAL_SENTIMENT_SQL}) d JOIN (WITH {POSTS_CTE_SQL} SELECT * FROM posts) p USING (tweet_id)"""


TWEET_SENTIMENT_UPSERT_SQL = _upsert_sql()

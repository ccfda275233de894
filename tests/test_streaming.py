"""Streaming jobs: a multi-file replay equals the batch result, and a restart
after more files land neither loses nor repeats anything."""

import os

import duckdb
import pytest

from frames import spark_rows
from moodlens.plans import dual, reports
from moodlens.sources.tables import Tables
from moodlens.streaming import jobs
from moodlens.streaming.jobs import StreamRun


def land(source_dir: str, target_dir: str, parts: int) -> list[str]:
    """Split the delivered rows into ``parts`` files in arrival order, one landing folder."""
    landing = os.path.join(target_dir, "tweets.parquet")
    os.makedirs(landing)
    for name in ("lexicon", "corpus_lines", "tweet_grades"):
        os.symlink(os.path.join(source_dir, f"{name}.parquet"), os.path.join(target_dir, f"{name}.parquet"))
    con = duckdb.connect()
    src = os.path.join(source_dir, "tweets.parquet")
    n = con.execute(f"SELECT count(*) FROM '{src}'").fetchone()[0]
    files = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        f = os.path.join(target_dir, f"part-{i}.parquet")
        con.execute(f"COPY (SELECT * EXCLUDE (r) FROM (SELECT *, row_number() OVER () - 1 AS r FROM '{src}') "
                    f"WHERE r >= {lo} AND r < {hi}) TO '{f}' (FORMAT parquet)")
        files.append(f)
    return files


def publish(files, landing, start=0):
    for i, f in enumerate(files):
        dst = os.path.join(landing, os.path.basename(f))
        os.rename(f, dst)
        os.utime(dst, (1_700_000_000 + start + i, 1_700_000_000 + start + i))


@pytest.fixture()
def landed(tmp_path, sf0001):
    files = land(sf0001, str(tmp_path), 3)
    return str(tmp_path), files


def test_replay_and_restart_equal_batch(spark, landed, tmp_path):
    data_dir, files = landed
    landing = os.path.join(data_dir, "tweets.parquet")
    run_root = str(tmp_path / "run")
    publish(files[:2], landing)
    run = StreamRun.at(spark, run_root, max_files_per_trigger=1)
    first = jobs.stream_dual_sentiment(spark, data_dir, run=run)
    assert first.count() > 0
    publish(files[2:], landing, start=10)
    jobs.stream_dual_sentiment(spark, data_dir, run=run)
    again = jobs.stream_dual_sentiment(spark, data_dir, run=run)  # nothing new: no change
    want, cols = spark_rows(dual.dual_sentiment(spark, data_dir))
    got, _ = spark_rows(again.select(*cols))
    assert got == want
    assert again.count() == again.select("tweet_id").distinct().count()


def test_running_counts_equal_batch(spark, landed):
    data_dir, files = landed
    publish(files, os.path.join(data_dir, "tweets.parquet"))
    run = StreamRun.fresh(spark, "test_tag_counts")
    run.max_files_per_trigger = 1
    got, cols = spark_rows(jobs.stream_tag_counts(spark, data_dir, run=run))
    want, _ = spark_rows(reports.hashtag_counts(spark, data_dir).select(*cols))
    assert got == want
    run2 = StreamRun.fresh(spark, "test_agreement")
    run2.max_files_per_trigger = 1
    got, cols = spark_rows(jobs.stream_model_agreement(spark, data_dir, run=run2))
    want, _ = spark_rows(dual.model_agreement(spark, data_dir).select(*cols))
    assert got == want


def test_dedupe_keeps_first_in_file_order(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    got, cols = spark_rows(jobs.stream_dedupe_tweets(spark, odd))
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rel = con.execute(f"""SELECT * EXCLUDE (r, k) FROM (
        SELECT *, file_row_number AS r, row_number() OVER (PARTITION BY tweet_id ORDER BY file_row_number) AS k
        FROM read_parquet('{os.path.join(odd, 'tweets.parquet')}', file_row_number = true)
        WHERE tweet_id IS NOT NULL AND created_at IS NOT NULL) WHERE k = 1""")
    names = [d[0] for d in rel.description]
    from frames import rows
    want = rows([dict(zip(names, r)) for r in rel.fetchall()], cols)
    assert got == want


def test_dedupe_reads_json_lines_in_file_order(spark, tmp_path):
    # made-up posts: the copy that stands first stays, though it was received later
    landing = tmp_path / "tweets.parquet"
    landing.mkdir()
    post = '{"tweet_id": %d, "created_at": "2024-01-01T00:00:00Z", "received_at": "2024-01-01T0%d:00:00Z", "text": "%s"}\n'
    (landing / "a.json").write_text(post % (1, 5, "first") + post % (2, 1, "other") + post % (1, 2, "copy"))
    run = StreamRun.fresh(spark, "test_dedupe_json")
    run.source_format = "json"
    found = jobs.stream_dedupe_tweets(spark, str(tmp_path), run=run)
    assert sorted((r["tweet_id"], r["text"]) for r in found.collect()) == [(1, "first"), (2, "other")]


def test_a_single_file_named_by_uri_is_streamed(spark, sf0001):
    data = "file://" + os.path.abspath(sf0001)
    assert jobs.stream_filter_clean(spark, data).count() == jobs.stream_filter_clean(spark, sf0001).count() > 0


def test_counting_streams_store_ids_only(spark, sf0001):
    run = StreamRun.fresh(spark, "test_seen")
    jobs.stream_tag_counts(spark, sf0001, run=run)
    assert set(spark.read.parquet(os.path.join(run.output, "seen")).columns) == {"tweet_id", "batch"}


def test_stateless_stream_equals_batch(spark, landed):
    data_dir, files = landed
    publish(files, os.path.join(data_dir, "tweets.parquet"))
    run = StreamRun.fresh(spark, "test_filter_clean")
    run.max_files_per_trigger = 2
    got = jobs.stream_filter_clean(spark, data_dir, run=run)
    tweets = Tables(spark, data_dir).tweets()
    from moodlens.streaming.jobs import filter_and_clean
    assert spark_rows(got)[0] == spark_rows(filter_and_clean(tweets).select(*got.columns))[0]


def test_upsert_is_idempotent(spark, sf0001, tmp_path):
    path = str(tmp_path / "upsert")
    first, cols = spark_rows(jobs.tweet_sentiment_upsert(spark, sf0001, table_path=path))
    second, _ = spark_rows(jobs.tweet_sentiment_upsert(spark, sf0001, table_path=path))
    assert first == second
    want, _ = spark_rows(dual.dual_sentiment(spark, sf0001))
    assert [r[:5] for r in first] == want


def test_timed_run_stops_after_wait(spark, landed):
    data_dir, files = landed
    publish(files, os.path.join(data_dir, "tweets.parquet"))
    run = StreamRun.fresh(spark, "test_timed")
    run.replay, run.interval, run.timeout_seconds = False, "1 second", 25.0
    got = jobs.stream_filter_clean(spark, data_dir, run=run)
    assert not any(q.isActive for q in spark.streams.active)
    from moodlens.streaming.jobs import filter_and_clean
    want = filter_and_clean(Tables(spark, data_dir).tweets())
    assert spark_rows(got)[0] == spark_rows(want.select(*got.columns))[0]


def test_reports_read_landed_posts(spark, sf0001):
    from moodlens.sources.tables import use_landed_posts

    run = StreamRun.fresh(spark, "test_landed")
    jobs.ingest_tweets(spark, sf0001, run=run)
    want, cols = spark_rows(dual.model_agreement(spark, sf0001))
    use_landed_posts(sf0001, os.path.join(run.output, "posts"))
    try:
        got, _ = spark_rows(dual.model_agreement(spark, sf0001).select(*cols))
        plan = dual.dual_sentiment(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    finally:
        use_landed_posts(sf0001, None)
    assert got == want
    assert "Exchange" not in plan


def test_json_landing(spark, sf0001, tmp_path):
    from moodlens.sources.tweets import read_tweets

    data = tmp_path / "data"
    tweets = read_tweets(spark, os.path.join(sf0001, "tweets.parquet"))
    (tweets.repartition(3).write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .json(str(data / "tweets.parquet")))  # JSON lines under the usual table name
    for name in ("lexicon", "corpus_lines"):
        os.symlink(os.path.join(sf0001, f"{name}.parquet"), str(data / f"{name}.parquet"))
    assert spark_rows(read_tweets(spark, str(data / "tweets.parquet"), "json"))[0] == spark_rows(tweets)[0]
    run = StreamRun.fresh(spark, "test_json")
    run.source_format = "json"
    got, cols = spark_rows(jobs.stream_dual_sentiment(spark, str(data), run=run))
    assert got == spark_rows(dual.dual_sentiment(spark, sf0001).select(*cols))[0]


def test_empty_landing_gives_empty_results(spark, sf0001, tmp_path):
    data = tmp_path / "data"
    (data / "tweets.parquet").mkdir(parents=True)
    for name in ("lexicon", "corpus_lines"):
        os.symlink(os.path.join(sf0001, f"{name}.parquet"), str(data / f"{name}.parquet"))
    for job in (jobs.post_stream_source, jobs.stream_filter_clean, jobs.stream_nb_predict,
                jobs.stream_dual_sentiment, jobs.stream_tag_counts):
        assert job(spark, str(data)).count() == 0

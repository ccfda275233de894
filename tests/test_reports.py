"""Reports without expected-result SQL: checked against exact versions or their laws."""

from pyspark.sql import functions as F

from moodlens.plans import dual, grades, reports


def test_review_sample(spark, sf001):
    scored = dual.dual_sentiment(spark, sf001)
    sizes = {(r[0], r[1]): r[2] for r in scored.groupBy("nlp_sentiment", "nb_sentiment").count().collect()}
    sample = dual.review_sample(spark, sf001)
    got = {(r[0], r[1]): r[2] for r in sample.groupBy("nlp_sentiment", "nb_sentiment").count().collect()}
    assert got == {k: min(20, n) for k, n in sizes.items()}
    assert sample.select("tweet_id").distinct().count() == sample.count()
    assert sorted(sample.collect()) == sorted(dual.review_sample(spark, sf001).collect())
    assert sample.join(scored, list(scored.columns), "left_anti").count() == 0  # rows unchanged


def test_approx_distinct_users(spark, sf001):
    exact = {r["tag"]: (r["n_posts"], r["n_users"]) for r in reports.hashtag_counts(spark, sf001).collect()}
    approx = {r["tag"]: (r["n_posts"], r["approx_users"]) for r in
              reports.approx_distinct_users_per_tag(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    close = 0
    for tag, (n, u) in exact.items():
        a = approx[tag][1]
        assert approx[tag][0] == n and a >= 1
        assert abs(a - u) <= max(2, 0.25 * u)
        close += abs(a - u) <= max(1, 0.05 * u)
    assert close >= 0.95 * len(exact)


def test_heavy_hitters(spark, sf001):
    n = reports._posts(spark, sf001).count()
    exact = {r["tag"]: r["n_posts"] for r in reports.hashtag_counts(spark, sf001).collect()}
    got = {r["tag"]: r["est_posts"] for r in reports.approx_hashtag_heavy_hitters(spark, sf001).collect()}
    assert {t for t, c in exact.items() if c >= 0.001 * n} <= got.keys()
    assert all(exact[t] >= 0.0005 * n and abs(got[t] - exact[t]) <= 0.0005 * n and got[t] <= n for t in got)


def test_sentiment_quantiles(spark, sf001):
    from moodlens.functions import text as tx
    from moodlens.operators.sentences import LexiconScorer
    from moodlens.sources.tables import Tables

    t = Tables(spark, sf001)
    scored = (LexiconScorer(t.lexicon()).detect(t.posts().filter(tx.is_english("lang")), "tweet_id", "text")
              .filter(F.col("n_sentences") > 0).select(tx.utc_day("created_at").alias("day"), "weighted_class"))
    values = {}
    for r in scored.collect():
        values.setdefault(r["day"], []).append(r["weighted_class"])
    for r in reports.approx_sentiment_quantiles(spark, sf001).collect():
        vals = sorted(values[r["day"]])
        n = len(vals)
        assert r["n_posts"] == n and r["q25"] <= r["q50"] <= r["q75"]
        for q, v in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            assert v in vals
            assert sum(x < v for x in vals) <= q * n + 0.01 * n
            assert sum(x <= v for x in vals) >= q * n - 0.01 * n


def test_graded_fit(spark, sf0001):
    r = grades.graded_nb_fit(spark, sf0001).first()
    assert r["n_train"] > 0 and r["n_test"] >= r["n_correct"] >= 0
    assert r["accuracy"] is None or 0.0 <= r["accuracy"] <= 1.0


def test_daily_hashtag_sentiment_sums_to_totals(spark, sf001):
    daily = dual.daily_hashtag_sentiment(spark, sf001)
    per_tag = {r["tag"]: r["n_posts"] for r in daily.groupBy("tag").agg(F.sum("n_posts").alias("n_posts")).collect()}
    total = {r["tag"]: r["n_posts"] for r in dual.hashtag_sentiment(spark, sf001).collect()}
    assert per_tag == total
    weighted = {r["tag"]: r["w"] for r in daily.groupBy("tag").agg(
        F.sum(F.col("share_nb_positive") * F.col("n_posts")).alias("w")).collect()}
    shares = {r["tag"]: r["share_nb_positive"] * r["n_posts"] for r in dual.hashtag_sentiment(spark, sf001).collect()}
    assert all(abs(weighted[t] - shares[t]) < 1e-6 for t in total)

"""Physical plans: the shapes the jobs rely on at scale."""

from moodlens.plans import dual, posts, reports
from moodlens.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _all_plans(df) -> str:
    qe = df._jdf.queryExecution()
    return qe.optimizedPlan().toString() + qe.executedPlan().toString()


def test_no_python_udfs(spark, sf0001):
    for job in (dual.dual_sentiment, dual.user_sentiment, posts.detect_sentiment, posts.nb_predict,
                reports.hashtag_counts, reports.tag_cooccurrence, reports.vocabulary_drift):
        text = _all_plans(job(spark, sf0001))
        assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_classifier_scoring_does_not_shuffle(spark, sf0001):
    from moodlens.plans.training import corpus_model

    model = corpus_model(spark, sf0001).model
    scored = model.predict(Tables(spark, sf0001).tweets(), "text")
    assert "Exchange" not in _plan(scored)


def test_terms_are_counted_inside_each_row(spark, sf0001):
    from moodlens.operators.features import term_counts
    from moodlens.plans.training import corpus_model

    model = corpus_model(spark, sf0001).model
    a, b = model.vocabulary[:2]
    rows = spark.createDataFrame([(1, f"{a} {b.upper()}, {a} zzunknown"), (None, b), (3, None), (4, "zzunknown")], "id bigint, text string")
    counts = term_counts(model, rows, "id", "text")
    assert sorted(counts.collect(), key=str) == sorted([(1, a, 2), (1, b, 1), (None, b, 1)], key=str)
    assert "Aggregate" not in _plan(counts) and "Exchange hashpartitioning" not in _plan(counts)


def test_posts_shuffle_once_with_partial_top1_and_pruned_scan(spark, sf0001):
    plan = _plan(dual.dual_sentiment(spark, sf0001))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "WindowGroupLimit" in plan and "Partial" in plan
    read = plan[plan.index("ReadSchema"):]
    assert "user_id" not in read.split("\n")[0] and "source" not in read.split("\n")[0]


def test_language_filter_pushed_to_scan(spark, sf0001):
    plan = _plan(posts.language_filter(spark, sf0001))
    assert "PushedFilters: [IsNotNull(lang), EqualTo(lang,en)]" in plan


def test_top_k_limited_before_shuffle(spark, sf0001):
    plan = _plan(reports.top_hashtags_daily(spark, sf0001))
    assert "WindowGroupLimit" in plan


def test_skewed_groups_are_combined_map_side(spark, sf0001):
    for job in (reports.hashtag_counts, dual.user_sentiment, reports.tag_cooccurrence):
        plan = _plan(job(spark, sf0001))
        assert "partial_" in plan


def test_review_sample_limits_strata_before_shuffle(spark, sf0001):
    plan = _plan(dual.review_sample(spark, sf0001))
    assert "WindowGroupLimit" in plan


def test_vocabulary_join_is_broadcast(spark, sf0001):
    from moodlens.plans import corpus

    for job in (corpus.term_frequency, reports.vocabulary_drift):
        plan = _plan(job(spark, sf0001))
        assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan

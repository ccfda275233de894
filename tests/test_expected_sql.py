"""Each query against SQL stating its expected result, run by DuckDB over the same tables."""

import os

import pytest

from frames import duck, duck_rows, spark_rows
from moodlens.plans import corpus, dual, grades, posts, reports
from moodlens.streaming import jobs as streaming

CASES = {
    "language_filter": (posts.language_filter, posts.LANGUAGE_FILTER_SQL),
    "extract_tags": (posts.extract_tags, posts.EXTRACT_TAGS_SQL),
    "has_tag_filter": (posts.has_tag_filter, posts.HAS_TAG_FILTER_SQL),
    "clean_text": (posts.clean_text, posts.CLEAN_TEXT_SQL),
    "clean_text_strict": (posts.clean_text_strict, posts.CLEAN_TEXT_STRICT_SQL),
    "split_sentences": (posts.split_sentences, posts.SPLIT_SENTENCES_SQL),
    "sentence_sentiment": (posts.sentence_sentiment, posts.SENTENCE_SENTIMENT_SQL),
    "detect_sentiment": (posts.detect_sentiment, posts.DETECT_SENTIMENT_SQL),
    "main_sentiment": (posts.main_sentiment, posts.MAIN_SENTIMENT_SQL),
    "average_sentiment": (posts.average_sentiment, posts.AVERAGE_SENTIMENT_SQL),
    "weighted_sentiment": (posts.weighted_sentiment, posts.WEIGHTED_SENTIMENT_SQL),
    "sentiment_bucket": (posts.sentiment_bucket_labels, posts.SENTIMENT_BUCKET_SQL),
    "nb_predict": (posts.nb_predict, posts.NB_PREDICT_SQL),
    "hashtag_counts": (reports.hashtag_counts, reports.HASHTAG_COUNTS_SQL),
    "mention_counts": (reports.mention_counts, reports.MENTION_COUNTS_SQL),
    "top_hashtags_daily": (reports.top_hashtags_daily, reports.TOP_HASHTAGS_DAILY_SQL),
    "trending_hashtags": (reports.trending_hashtags, reports.TRENDING_HASHTAGS_SQL),
    "tag_cooccurrence": (reports.tag_cooccurrence, reports.TAG_COOCCURRENCE_SQL),
    "language_mix": (reports.language_mix, reports.LANGUAGE_MIX_SQL),
    "late_arrivals": (reports.late_arrivals, reports.LATE_ARRIVALS_SQL),
    "lexicon_coverage": (reports.lexicon_coverage, reports.LEXICON_COVERAGE_SQL),
    "labelled_tsv_scan": (corpus.labelled_tsv_scan, corpus.LABELLED_TSV_SCAN_SQL),
    "corpus_validation_report": (corpus.corpus_validation_report, corpus.CORPUS_VALIDATION_REPORT_SQL),
    "label_names": (corpus.label_names, corpus.LABEL_NAMES_SQL),
    "tokenize": (corpus.tokenize, corpus.TOKENIZE_SQL),
    "remove_stop_words": (corpus.remove_stop_words, corpus.REMOVE_STOP_WORDS_SQL),
    "remove_domain_stop_words": (corpus.remove_domain_stop_words, corpus.REMOVE_DOMAIN_STOP_WORDS_SQL),
    "train_test_split": (corpus.train_test_split, corpus.TRAIN_TEST_SPLIT_SQL),
    "vocabulary": (corpus.vocabulary, corpus.VOCABULARY_SQL),
    "term_frequency": (corpus.term_frequency, corpus.TERM_FREQUENCY_SQL),
    "idf_weights": (corpus.idf_weights, corpus.IDF_WEIGHTS_SQL),
    "tf_idf": (corpus.tf_idf, corpus.TF_IDF_SQL),
    "nb_fit": (corpus.nb_fit, corpus.NB_FIT_SQL),
    "nb_accuracy": (corpus.nb_accuracy, corpus.NB_ACCURACY_SQL),
    "nb_confusion_matrix": (corpus.nb_confusion_matrix, corpus.NB_CONFUSION_MATRIX_SQL),
    "dual_sentiment": (dual.dual_sentiment, dual.DUAL_SENTIMENT_SQL),
    "model_agreement": (dual.model_agreement, dual.MODEL_AGREEMENT_SQL),
    "hourly_sentiment": (dual.hourly_sentiment, dual.HOURLY_SENTIMENT_SQL),
    "hashtag_sentiment": (dual.hashtag_sentiment, dual.HASHTAG_SENTIMENT_SQL),
    "daily_hashtag_sentiment": (dual.daily_hashtag_sentiment, dual.DAILY_HASHTAG_SENTIMENT_SQL),
    "mention_sentiment": (dual.mention_sentiment, dual.MENTION_SENTIMENT_SQL),
    "user_sentiment": (dual.user_sentiment, dual.USER_SENTIMENT_SQL),
    "nb_grades_evaluation": (grades.nb_grades_evaluation, grades.NB_GRADES_EVALUATION_SQL),
    "lexicon_grades_evaluation": (grades.lexicon_grades_evaluation, grades.LEXICON_GRADES_EVALUATION_SQL),
    "nb_class_metrics": (lambda s, d: corpus.nb_class_metrics(s, d).drop("f1"), corpus.NB_CLASS_METRICS_SQL),
    "nb_top_terms": (corpus.nb_top_terms, corpus.NB_TOP_TERMS_SQL),
    "train_and_evaluate": (corpus.train_and_evaluate_job, corpus.TRAIN_AND_EVALUATE_SQL),
    "model_save": (corpus.model_save, corpus.MODEL_SAVE_SQL),
    "scorer_accuracy_on_corpus": (corpus.scorer_accuracy_on_corpus, corpus.SCORER_ACCURACY_ON_CORPUS_SQL),
    "nb_class_probabilities": (posts.nb_class_probabilities, posts.NB_CLASS_PROBABILITIES_SQL),
    "model_load": (posts.model_load, posts.MODEL_LOAD_SQL),
    "load_or_fit": (posts.load_or_fit, posts.MODEL_LOAD_SQL),
    "feature_model": (posts.feature_model, posts.FEATURE_MODEL_SQL),
    "vocabulary_drift": (reports.vocabulary_drift, reports.VOCABULARY_DRIFT_SQL),
    "ingest_tweets": (streaming.ingest_tweets, posts.INGEST_TWEETS_SQL),
    "post_stream_source": (streaming.post_stream_source, posts.POST_STREAM_SOURCE_SQL),
    "stream_filter_clean": (streaming.stream_filter_clean, posts.STREAM_FILTER_CLEAN_SQL),
    "stream_dual_sentiment": (streaming.stream_dual_sentiment, dual.DUAL_SENTIMENT_SQL),
    "stream_model_agreement": (streaming.stream_model_agreement, dual.MODEL_AGREEMENT_SQL),
    "stream_tag_counts": (streaming.stream_tag_counts, reports.STREAM_TAG_COUNTS_SQL),
    "tweet_sentiment_upsert": (streaming.tweet_sentiment_upsert, streaming.TWEET_SENTIMENT_UPSERT_SQL),
}

DATASETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, name, dataset):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    job, sql = CASES[name]
    got, cols = spark_rows(job(spark, data_dir))
    want = duck_rows(duck(data_dir), sql, cols)
    assert len(got) == len(want), f"{name}: {len(got)} rows, expected {len(want)}"
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, f"{name}: {len(diff)} differing rows, e.g. {diff[:3]}"

"""What people post about: themes found in the posts themselves, and the mood of each."""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from moodlens.config import reliable_checkpoints
from moodlens.functions import text as tx
from moodlens.operators.classifier import default_stop_words
from moodlens.operators.themes import learnt, main_theme
from moodlens.plans.comparison import lexicon_negative, lexicon_positive
from moodlens.plans.dual import dual_frame

THEMES, SEED = 8, 7
#: The model knows the most frequent words of those in at least so many different texts, and in at most such a share of them.
WORDS, LEAST_TEXTS, MOST_TEXTS = 1 << 15, 5, 0.2
#: Words that describe a theme.
SHOWN = 10


def themed(posts: DataFrame, themes: int = THEMES, least_texts: int = LEAST_TEXTS) -> tuple[DataFrame, DataFrame]:
    """The ``posts`` (``words``, an array or null) with their ``theme``, and the ``terms`` that mark each ``theme``.

    A theme is a mix of words that posts draw from (latent Dirichlet allocation),
    and a post gets the one that most of it comes from. Posts with the same words
    are learnt from once, so an account that repeats itself makes no theme of its
    own. Posts without a known word have no theme (null). Themes count from 0 in no particular order.
    """
    texts = posts.select(F.array_sort(F.array_distinct("words")).alias("words")).where("size(words) > 0").distinct().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        vectorizer = CountVectorizer(inputCol="words", outputCol="_counts", vocabSize=WORDS, minDF=least_texts, maxDF=MOST_TEXTS)
        # among so few texts, a word that is frequent enough is too frequent
        counts = vectorizer.fit(texts) if MOST_TEXTS * texts.count() >= least_texts else None
        if counts is None or not counts.vocabulary:
            return posts.withColumn("theme", F.lit(None).cast("int")), posts.sparkSession.createDataFrame([], "theme int, terms array<string>")
        known = F.unwrap_udt("_counts")
        mixes = learnt(counts.transform(texts).select(known["indices"].alias("words")), counts.vocabulary, themes, SEED)
    finally:
        texts.unpersist()
    counted = counts.transform(posts.withColumn("words", F.coalesce("words", F.array().cast("array<string>"))))
    described = [(theme, [counts.vocabulary[i] for i in (-mix).argsort(kind="stable")[:SHOWN]]) for theme, mix in enumerate(mixes)]
    return (counted.withColumn("theme", main_theme(mixes)(known["indices"], known["values"])).drop("_counts"),
            posts.sparkSession.createDataFrame(described, "theme int, terms array<string>"))


def theme_moods(scored: DataFrame, terms: DataFrame) -> DataFrame:
    """A row per theme of ``scored`` posts, and one for those without: its size, words and mood.

    The mood is the share of posts that the lexicon scorer finds positive less that of
    negative ones; ``mood_difference`` compares it with the mood of all posts.
    """
    sides = scored.groupBy("theme").agg(
        F.count("*").alias("n_posts"), F.countDistinct("user_id").alias("n_users"), F.count_if(lexicon_positive()).alias("up"),
        F.count_if(lexicon_negative()).alias("down"), (F.count_if(F.col("nb_sentiment") == "POSITIVE") / F.count("*")).alias("share_nb_positive"))
    every = Window.partitionBy()  # a row per theme
    mood = (F.col("up") - F.col("down")) / F.col("n_posts")
    overall = (F.sum("up").over(every) - F.sum("down").over(every)) / F.sum("n_posts").over(every)
    return (sides.withColumns({"mood": mood, "mood_difference": mood - overall}).join(F.broadcast(terms), "theme", "left")
            .select("theme", "terms", "n_posts", "n_users", "mood", "mood_difference", "share_nb_positive"))


def post_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The themes of the English tagged posts, found without naming any beforehand, and how the mood of each differs."""
    words = tx.without_stop_words(tx.tokens("clean_text"), default_stop_words())
    reliable_checkpoints(spark)
    # read twice: for its words, then for its mood
    scored = dual_frame(spark, data_dir).select("user_id", "weighted_class", "nb_sentiment", words.alias("words")).persist(StorageLevel.DISK_ONLY)
    try:
        return theme_moods(*themed(scored)).checkpoint()  # a row per theme
    finally:
        scored.unpersist()

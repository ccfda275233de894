"""What the links between accounts, and between words, tell: who is at the
centre of the conversation, and which words the lexicon lacks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from moodlens.config import reliable_checkpoints
from moodlens.functions import text as tx
from moodlens.operators.classifier import default_stop_words
from moodlens.operators.company import both_ways, shared_texts
from moodlens.operators.spreading import balanced, settled
from moodlens.plans.dual import english_tagged
from moodlens.sources.tables import Tables

#: The part of its influence, or of its company's mood, that a node passes on.
PASSED_ON = 0.85
TOLERANCE = 1e-8


def account_name(screen_name: str = "screen_name") -> Column:
    """The name by which posts mention an author."""
    return F.concat(F.lit("@"), F.lower(screen_name))


def account_influence(posts: DataFrame) -> DataFrame:
    """``account, n_mentioning, influence`` for each account that writes or is mentioned in ``posts`` (``account, mentions``).

    Influence is the share of time that a reader spends on an account who
    follows a random mention of its posts with a chance of ``PASSED_ON``, and
    otherwise, or where there is none, goes to any account. Up to a factor this is
    the solution with the same start for each account, so accounts that mention
    nobody need no round of their own.
    """
    posts = posts.withColumn("mentions", F.array_remove("mentions", F.col("account")))
    links = posts.select("account", F.explode("mentions").alias("b")).groupBy("account", "b").agg(F.count("*").alias("weight"))
    sizes = links.groupBy("account").agg(F.sum("weight").alias("all"))
    shares = links.join(sizes, "account").select(F.col("account").alias("a"), "b", (PASSED_ON * F.col("weight") / F.col("all")).alias("share"))
    accounts = posts.select("account").distinct().union(links.select("b").distinct()).distinct()
    found = settled(shares, accounts.select(F.col("account").alias("node"), F.lit(1.0).alias("value")), TOLERANCE, F.avg)
    mentioning = links.groupBy(F.col("b").alias("node")).agg(F.count("*").alias("n_mentioning"))
    whole = found.agg(F.sum("value")).first()[0]
    return (found.join(mentioning, "node", "left")
            .select(F.col("node").alias("account"), F.coalesce("n_mentioning", F.lit(0)).alias("n_mentioning"), (F.col("value") / F.lit(whole)).alias("influence")))


def influential_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account with the number of others that mention it and its influence; all influences add up to 1."""
    posts = Tables(spark, data_dir).posts(mentions=tx.mentions("text"))
    return account_influence(posts.select(account_name().alias("account"), "mentions"))


def moods_by_company(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``term, n_posts, polarity, score`` for each word of ``posts`` (``words``, distinct): how positive its company is.

    4 is neutral. A word's score is drawn to the mean of the words it shares
    posts with, weighted by the number of these posts; lexicon terms count there
    with their polarity, others with their own score.
    """
    reliable_checkpoints(posts.sparkSession)
    pairs = shared_texts(posts.select(F.sort_array("words").alias("words"))).checkpoint()
    terms = lexicon.select(F.lower("term").alias("term"), F.col("polarity").cast("int").alias("polarity"))
    words = pairs.where("a = b").select(F.col("a").alias("term"), F.col("n").alias("n_posts")).join(terms, "term", "left").checkpoint()
    company = both_ways(pairs).join(words.select(F.col("term").alias("a"), "polarity"), "a")
    sizes = company.groupBy("b").agg(F.sum("n").alias("size"), (PASSED_ON * F.coalesce(F.sum(F.col("n") * F.col("polarity")), F.lit(0))).alias("given"))
    nodes = words.join(sizes.withColumnRenamed("b", "term"), "term", "left").checkpoint()
    # dealt out by word once, not in every round
    links = company.where("polarity is null").select("a", "b", "n").repartition("a").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        found = balanced(links, nodes.where("polarity is null and size > 0").select(F.col("term").alias("node"), "size", "given"), PASSED_ON, TOLERANCE)
        others = (links.join(found.withColumnRenamed("node", "a"), "a").groupBy(F.col("b").alias("term"))
                  .agg((PASSED_ON * F.sum(F.col("n") * F.col("value"))).alias("others")).checkpoint())
    finally:
        links.unpersist()
    score = 4 + F.coalesce((F.col("given") + F.coalesce("others", F.lit(0.0))) / F.col("size"), F.lit(0.0))
    return nodes.join(others, "term", "left").select("term", "n_posts", "polarity", score.alias("score"))


def lexicon_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each word of the English tagged posts with a score from the company it keeps, to find words that the lexicon lacks."""
    tables = Tables(spark, data_dir)
    words = tx.without_stop_words(tx.tokens(tx.clean_text("text")), default_stop_words())
    return moods_by_company(english_tagged(tables.posts()).select(F.array_distinct(words).alias("words")), tables.lexicon())

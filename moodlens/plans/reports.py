"""Reports over the posts: tags, mentions, trends, languages, lateness and
how much of the wording the two scorers know.

Every report is a small number of aggregations over the deduplicated posts.
Skew: one automated account can hold a tenth of all posts with identical
tags, so every aggregation here is a hash aggregation with a partial
(map-side) phase -- a hot key is reduced to one row per map task before the
shuffle -- and distinct counts are planned as two-level aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodlens.functions import text as tx
from moodlens.operators.classifier import filtered_tokens
from moodlens.plans.training import corpus_model, lexicon_scorer
from moodlens.sources.tables import Tables
from moodlens.sources.tweets import POSTS_CTE_SQL, usable_rows
from moodlens.plans import corpus as corpus_sql


def _posts(spark: SparkSession, data_dir: str, **derived: Column) -> DataFrame:
    """The posts with ``derived`` columns, computed before deduplicating so that no text is shuffled for them."""
    return Tables(spark, data_dir).posts(**derived)


def post_hashtags(posts: DataFrame) -> DataFrame:
    """``tweet_id, user_id, created_at, tag``: one row per entry of a post's ``tags``."""
    return posts.select("tweet_id", "user_id", "created_at", F.explode("tags").alias("tag"))


def post_mentions(posts: DataFrame) -> DataFrame:
    """``tweet_id, user_id, mention``: one row per entry of a post's ``mentions``."""
    return posts.select("tweet_id", "user_id", F.explode("mentions").alias("mention"))


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and distinct authors per hashtag."""
    return (post_hashtags(_posts(spark, data_dir, tags=tx.hashtags("text"))).groupBy("tag")
            .agg(F.count(F.lit(1)).alias("n_posts"), F.count_distinct("user_id").alias("n_users")))


def mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and distinct authors per mentioned account."""
    return (post_mentions(_posts(spark, data_dir, mentions=tx.mentions("text"))).groupBy("mention")
            .agg(F.count(F.lit(1)).alias("n_posts"), F.count_distinct("user_id").alias("n_users")))


def daily_tag_counts(posts: DataFrame) -> DataFrame:
    """``day, tag, n_posts`` per UTC day of writing."""
    return (post_hashtags(posts).withColumn("day", tx.utc_day("created_at"))
            .groupBy("day", "tag").agg(F.count(F.lit(1)).alias("n_posts")))


def top_hashtags_daily(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most used hashtags per day, ties by tag.

    The rank filter is applied per map task before the shuffle by day
    (partial top-k), so at most ``n`` rows per day and task move.
    """
    w = Window.partitionBy("day").orderBy(F.col("n_posts").desc(), F.col("tag").asc())
    return (daily_tag_counts(_posts(spark, data_dir, tags=tx.hashtags("text")))
            .withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("day", "rank", "tag", "n_posts"))


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hashtag's posts per day against the previous calendar day."""
    daily = daily_tag_counts(_posts(spark, data_dir, tags=tx.hashtags("text")))
    w = Window.partitionBy("tag").orderBy("day")
    prev_day = F.lag("day").over(w)
    prev_n = F.lag("n_posts").over(w)
    out = daily.withColumn("prev_posts", F.when(prev_day == F.date_sub(F.col("day"), 1), prev_n).otherwise(F.lit(0))
                           .cast("bigint"))
    return out.select("day", "tag", "n_posts", "prev_posts",
                      ((F.col("n_posts") + 1) / (F.col("prev_posts") + 1)).alias("growth"))


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts carrying both hashtags, per unordered pair of different hashtags.

    Each tag of a post is paired with those after it, one tag at a time, and
    the pairs are counted with a map-side partial aggregation.
    """
    tags = _posts(spark, data_dir, tags=tx.hashtags("text")).select("tags", F.posexplode("tags").alias("pos", "one"))
    later = F.slice("tags", F.col("pos") + 2, F.size("tags"))
    return (tags.select("one", F.explode(later).alias("two"))
            .groupBy(F.least("one", "two").alias("tag_a"), F.greatest("one", "two").alias("tag_b"))
            .agg(F.count(F.lit(1)).alias("n_posts")))


def language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts, tagged posts and distinct authors per day and language code."""
    posts = _posts(spark, data_dir, tagged=tx.has_tag("text")).withColumn("day", tx.utc_day("created_at"))
    return posts.groupBy("day", "lang").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if("tagged").alias("n_tagged"),
        F.count_distinct("user_id").alias("n_users"))


def late_arrivals(spark: SparkSession, data_dir: str, late_after_seconds: int = 3600) -> DataFrame:
    """Per day of writing: posts, late posts, largest delay and redelivered posts.

    One aggregation per tweet_id yields both the earliest delivery and the
    number of deliveries, then one per day.
    """
    rows = usable_rows(Tables(spark, data_dir).tweets())
    per_post = rows.groupBy("tweet_id").agg(
        F.min("received_at").alias("received_at"),
        F.min_by("created_at", "received_at").alias("created_at"),
        F.count(F.lit(1)).alias("deliveries"))
    delay = (F.unix_micros("received_at") - F.unix_micros("created_at"))
    return (per_post.withColumn("day", tx.utc_day("created_at"))
            .groupBy("day").agg(
                F.count(F.lit(1)).alias("n_posts"),
                F.count_if(delay > F.lit(late_after_seconds * 1_000_000)).alias("n_late"),
                F.floor(F.max(delay) / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
                F.count_if(F.col("deliveries") > 1).alias("redelivered")))


def vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of English posts: tokens after stop words, and how many the classifier knows."""
    model = corpus_model(spark, data_dir).model
    vocab = F.broadcast(model.term_table(spark).select("term", F.lit(True).alias("known")))
    posts = (_posts(spark, data_dir).filter(tx.is_english("lang"))
             .select(tx.utc_day("created_at").alias("day"),
                     F.posexplode_outer(filtered_tokens("text", model.stop_words)).alias("pos", "term")))
    tokens = posts.join(vocab, "term", "left")
    return tokens.groupBy("day").agg(
        F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).alias("n_posts"),
        F.count("term").alias("n_tokens"),
        F.count_if(F.col("known")).alias("n_known"),
    ).withColumn("known_share", F.try_divide(F.col("n_known").cast("double"), F.col("n_tokens")))


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of English posts: tokens, tokens in the lexicon and lexicon terms seen."""
    tables = Tables(spark, data_dir)
    lexicon = tables.lexicon().select(F.lower("term").alias("term"), F.lit(True).alias("matched"))
    if lexicon_scorer(spark, data_dir).inline:  # at most INLINE_LEXICON_LIMIT terms
        lexicon = F.broadcast(lexicon)
    tokens = (tables.posts().filter(tx.is_english("lang"))
              .select(tx.utc_day("created_at").alias("day"), F.explode_outer(tx.tokens("text")).alias("term"))
              .join(lexicon, "term", "left"))
    return tokens.groupBy("day").agg(
        F.count("term").alias("n_tokens"),
        F.count_if(F.col("matched")).alias("n_matched"),
        F.count_distinct(F.when(F.col("matched"), F.col("term"))).alias("n_terms_seen"),
    ).withColumn("match_share", F.try_divide(F.col("n_matched").cast("double"), F.col("n_tokens"))) \
        .select("day", "n_tokens", "n_matched", "match_share", "n_terms_seen")


# -- approximate reports ----------------------------------------------------------


def approx_distinct_users_per_tag(spark: SparkSession, data_dir: str, log_size: int = 14) -> DataFrame:
    """Exact posts and a sketched number of distinct authors per hashtag.

    A tag's HyperLogLog sketch takes a few bytes for a few authors and grows
    to at most ``2 ** log_size`` buckets, whatever its audience.
    """
    return (post_hashtags(_posts(spark, data_dir, tags=tx.hashtags("text"))).groupBy("tag")
            .agg(F.count(F.lit(1)).alias("n_posts"),
                 F.greatest(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log_size)), F.lit(1)).cast("bigint").alias("approx_users")))


#: Tags that the frequent-items sketch tracks, and tags it may report.
TRACKED_TAGS, REPORTED_TAGS = 1 << 16, 20_000


def approx_hashtag_heavy_hitters(spark: SparkSession, data_dir: str, share: float = 0.001) -> DataFrame:
    """Hashtags carried by about ``share`` of all posts or more, with estimated counts.

    One pass keeps a frequent-items sketch of ``TRACKED_TAGS`` tags and the
    number of posts. Tags within a quarter of ``share`` below it are listed
    too, as an estimate may be too low by that.
    """
    tags = _posts(spark, data_dir, tags=tx.hashtags("text")).select(F.posexplode_outer("tags").alias("pos", "tag"))
    found = tags.agg(F.expr(f"approx_top_k(tag, {REPORTED_TAGS}, {TRACKED_TAGS})").alias("top"),
                     F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("n_all"))
    return (found.select("n_all", F.inline("top")).where(F.col("item").isNotNull() & (F.col("count") >= 0.75 * share * F.col("n_all")))
            .select(F.col("item").alias("tag"), F.least("count", "n_all").alias("est_posts")))


def approx_sentiment_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Daily quartiles of the weighted lexicon score of English posts with sentences.

    Uses the Greenwald-Khanna summary of ``percentile_approx``: each day's
    quartiles come from a bounded summary, with rank error 1/accuracy.
    """
    tables = Tables(spark, data_dir)
    posts = tables.posts().filter(tx.is_english("lang"))
    scored = lexicon_scorer(spark, data_dir).detect(posts, "tweet_id", "text")
    # Posts without sentences are left out by conditional aggregation (the
    # summary skips nulls) rather than a filter, which the optimizer would
    # push below the scoring projection and so score every post twice.
    has = F.col("n_sentences") > 0
    q = F.percentile_approx(F.when(has, F.col("weighted_class")), [0.25, 0.5, 0.75], accuracy)
    return (scored.groupBy(tx.utc_day("created_at").alias("day"))
            .agg(F.count_if(has).alias("n_posts"), q.alias("q"))
            .filter(F.col("n_posts") > 0)
            .select("day", "n_posts", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                    F.col("q")[2].alias("q75")))


# -- DuckDB SQL stating the expected result, for tests ------------------------

_DAY_SQL = "(DATE '1970-01-01' + CAST(epoch_us(created_at) // 86400000000 AS INTEGER))"
_HASHTAGS_SQL = ("list_distinct(list_filter(list_transform(string_split(coalesce(text, ''), ' '), lambda x: lower(x)), "
                 "lambda x: starts_with(x, '#')))")
_POST_TAGS_CTE_SQL = f"""post_tags AS (
  SELECT tweet_id, user_id, {_DAY_SQL} AS day, unnest({_HASHTAGS_SQL}) AS tag FROM posts)"""

HASHTAG_COUNTS_SQL = f"""WITH {POSTS_CTE_SQL}, {_POST_TAGS_CTE_SQL}
SELECT tag, count(*) AS n_posts, count(DISTINCT user_id) AS n_users FROM post_tags GROUP BY tag"""

MENTION_COUNTS_SQL = f"""WITH {POSTS_CTE_SQL},
mentions AS (
  SELECT DISTINCT tweet_id, user_id, regexp_extract(tok, '^(@[A-Za-z0-9_]+)', 1) AS mention
  FROM (SELECT tweet_id, user_id, unnest(string_split(coalesce(text, ''), ' ')) AS tok FROM posts)
  WHERE starts_with(tok, '@'))
SELECT lower(mention) AS mention, count(DISTINCT tweet_id) AS n_posts, count(DISTINCT user_id) AS n_users
FROM mentions WHERE mention <> '' GROUP BY lower(mention)"""

TOP_HASHTAGS_DAILY_SQL = f"""WITH {POSTS_CTE_SQL}, {_POST_TAGS_CTE_SQL},
daily AS (SELECT day, tag, count(*) AS n_posts FROM post_tags GROUP BY day, tag)
SELECT day, CAST(rank AS INTEGER) AS rank, tag, n_posts FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY n_posts DESC, tag) AS rank FROM daily)
WHERE rank <= 10"""

TRENDING_HASHTAGS_SQL = f"""WITH {POSTS_CTE_SQL}, {_POST_TAGS_CTE_SQL},
daily AS (SELECT day, tag, count(*) AS n_posts FROM post_tags GROUP BY day, tag)
SELECT d.day, d.tag, d.n_posts, coalesce(p.n_posts, 0) AS prev_posts,
       (d.n_posts + 1) / (coalesce(p.n_posts, 0) + 1) AS growth
FROM daily d LEFT JOIN daily p ON p.tag = d.tag AND p.day = d.day - 1"""

TAG_COOCCURRENCE_SQL = f"""WITH {POSTS_CTE_SQL}, {_POST_TAGS_CTE_SQL}
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_posts
FROM post_tags a JOIN post_tags b ON a.tweet_id = b.tweet_id AND a.tag < b.tag
GROUP BY a.tag, b.tag"""

LANGUAGE_MIX_SQL = f"""WITH {POSTS_CTE_SQL}
SELECT {_DAY_SQL} AS day, lang, count(*) AS n_posts,
       count(*) FILTER (WHERE regexp_matches(text, '(^| )[#@]')) AS n_tagged,
       count(DISTINCT user_id) AS n_users
FROM posts GROUP BY ALL"""

LATE_ARRIVALS_SQL = f"""WITH {POSTS_CTE_SQL},
deliveries AS (SELECT tweet_id, count(*) AS n FROM tweets
               WHERE tweet_id IS NOT NULL AND created_at IS NOT NULL GROUP BY tweet_id)
SELECT {_DAY_SQL} AS day, count(*) AS n_posts,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(created_at) > 3600000000) AS n_late,
       CAST(floor(max(epoch_us(received_at) - epoch_us(created_at)) / 1000000) AS BIGINT) AS max_delay_seconds,
       count(*) FILTER (WHERE d.n > 1) AS redelivered
FROM posts JOIN deliveries d USING (tweet_id) GROUP BY ALL"""

LEXICON_COVERAGE_SQL = f"""WITH {POSTS_CTE_SQL},
toks AS (SELECT {_DAY_SQL} AS day, unnest(regexp_extract_all(lower(coalesce(text, '')), '[a-z0-9_]+')) AS term
         FROM posts WHERE lang = 'en'),
days AS (SELECT DISTINCT {_DAY_SQL} AS day FROM posts WHERE lang = 'en')
SELECT days.day, count(t.term) AS n_tokens, count(l.term) AS n_matched,
       CASE WHEN count(t.term) = 0 THEN NULL ELSE count(l.term) / count(t.term) END AS match_share,
       count(DISTINCT l.term) AS n_terms_seen
FROM days LEFT JOIN toks t ON t.day = days.day LEFT JOIN lexicon l ON l.term = t.term
GROUP BY days.day"""

VOCABULARY_DRIFT_SQL = f"""WITH {corpus_sql.ROWS_CTE_SQL}, {POSTS_CTE_SQL},
en AS (SELECT tweet_id, {_DAY_SQL} AS day,
              list_filter(regexp_extract_all(lower(coalesce(text, '')), '[a-z0-9_]+'),
                          lambda t: NOT list_contains({corpus_sql.STOP_LIST_SQL}, t)) AS toks
       FROM posts WHERE lang = 'en'),
known AS (SELECT day, count(*) AS n_known FROM (SELECT day, unnest(toks) AS term FROM en) JOIN vocab USING (term)
          GROUP BY day)
SELECT day, count(*) AS n_posts, sum(len(toks)) AS n_tokens, coalesce(max(k.n_known), 0) AS n_known,
       CASE WHEN sum(len(toks)) = 0 THEN NULL ELSE coalesce(max(k.n_known), 0) / sum(len(toks)) END AS known_share
FROM en LEFT JOIN known k USING (day) GROUP BY day"""

STREAM_TAG_COUNTS_SQL = f"SELECT tag, n_posts FROM ({HASHTAG_COUNTS_SQL})"

"""Sentence-level sentiment with a polarity lexicon, and its per-post roll-ups.

Each sentence gets a class from 0 (very negative) to 4 (very positive):
``min(4, max(0, 2 + sum of lexicon polarity over its tokens))``.  A post is
summarised by the class of its longest sentence (first wins ties), the mean
class, the length-weighted mean class, and a six-way label of the weighted
mean, floored into bands.

Two execution strategies give the same rows:

* **inline** (default when the lexicon has at most ``INLINE_LEXICON_LIMIT``
  terms): the lexicon becomes literal term sets inside the expression (hash
  sets after optimization) and every post is scored by array functions in a
  single narrow projection -- no explode, no join and no shuffle, whatever
  the number of posts;
* **join**: sentences and tokens are exploded, joined to the lexicon and
  aggregated back per sentence and per post.  Used for lexicons too large to
  inline; it shuffles on (post, sentence) and post.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlens.functions import text as tx

# A lexicon scored inline may have at most this many terms.
INLINE_LEXICON_LIMIT = 10_000

NOT_UNDERSTOOD = "NOT_UNDERSTOOD"
VERY_NEGATIVE = "VERY_NEGATIVE"
NEGATIVE = "NEGATIVE"
NEUTRAL = "NEUTRAL"
POSITIVE = "POSITIVE"
VERY_POSITIVE = "VERY_POSITIVE"

ROLLUP_COLUMNS = ["n_sentences", "main_class", "avg_class", "weighted_class", "nlp_sentiment"]


def sentiment_bucket(score, zero_is_very_negative: bool = False, has_sentences: Column | None = None) -> Column:
    """Six-way label of a weighted score; bands are floored, never rounded.

    s <= 0 and anything outside [0, 5) (null and NaN too) is NOT_UNDERSTOOD.
    With ``zero_is_very_negative``, an exact 0 from a post that has sentences
    is VERY_NEGATIVE instead.
    """
    s = F.col(score) if isinstance(score, str) else score
    zero_label = F.lit(NOT_UNDERSTOOD)
    if zero_is_very_negative:
        flag = has_sentences if has_sentences is not None else F.lit(True)
        zero_label = F.when((s == 0) & flag, F.lit(VERY_NEGATIVE)).otherwise(F.lit(NOT_UNDERSTOOD))
    return (F.when(s.isNull() | F.isnan(s), F.lit(NOT_UNDERSTOOD))
            .when(s <= 0, zero_label)
            .when(s < 1, F.lit(VERY_NEGATIVE))
            .when(s < 2, F.lit(NEGATIVE))
            .when(s < 3, F.lit(NEUTRAL))
            .when(s < 4, F.lit(POSITIVE))
            .when(s < 5, F.lit(VERY_POSITIVE))
            .otherwise(F.lit(NOT_UNDERSTOOD)))


def clamp_class(score: Column) -> Column:
    return F.least(F.lit(4), F.greatest(F.lit(0), F.lit(2) + score)).cast("int")


def split_into_sentences(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, pos, sentence, n_chars``: one row per sentence, in order (narrow)."""
    return (df.select(F.col(id_col), F.posexplode(tx.sentences(text_col)).alias("pos", "sentence"))
            .withColumn("n_chars", F.length("sentence").cast("int")))


@dataclass
class LexiconScorer:
    """Scores sentences with a ``(term, polarity)`` lexicon of unique terms.

    ``method`` is the caller's choice: ``'inline'`` embeds the terms in the
    expressions and needs no shuffle, ``'join'`` takes lexicons of any size.
    """

    lexicon: DataFrame
    method: str = "inline"

    def __post_init__(self):
        if self.method not in ("inline", "join"):
            raise ValueError(f"method must be 'inline' or 'join', not {self.method!r}")
        self._groups: dict[int, list[str]] = {}
        self._loaded = False

    @classmethod
    def of_any_size(cls, lexicon: DataFrame) -> LexiconScorer:
        """Inline up to ``INLINE_LEXICON_LIMIT`` terms; a larger lexicon is joined."""
        large = lexicon.limit(INLINE_LEXICON_LIMIT + 1).count() > INLINE_LEXICON_LIMIT
        return cls(lexicon, "join" if large else "inline").load()

    @property
    def inline(self) -> bool:
        return self.method == "inline"

    def load(self) -> LexiconScorer:
        """Fetch the terms for inline scoring; more than ``INLINE_LEXICON_LIMIT`` are an error."""
        if self.inline and not self._loaded:
            pairs = (self.lexicon.select(F.lower("term").alias("term"), F.col("polarity").cast("int"))
                     .limit(INLINE_LEXICON_LIMIT + 1).collect())
            if len(pairs) > INLINE_LEXICON_LIMIT:
                raise ValueError(f"the lexicon has over {INLINE_LEXICON_LIMIT} terms; use method='join'")
            for term, polarity in pairs:
                self._groups.setdefault(int(polarity), []).append(term)
            self._loaded = True
        return self

    def _polarity(self, token: Column) -> Column:
        """Polarity of one token (0 when not in the lexicon).

        Built from ``IN`` lists, which the optimizer turns into hash sets: one
        set lookup for "any term", then one per polarity value.
        """
        self.load()
        all_terms = [t for ts in self._groups.values() for t in ts]
        if not all_terms:
            return F.lit(0)
        by_polarity = None
        for polarity, terms in sorted(self._groups.items()):
            cond = token.isin(*terms)
            by_polarity = (F.when(cond, F.lit(polarity)) if by_polarity is None
                           else by_polarity.when(cond, F.lit(polarity)))
        return F.when(token.isin(*all_terms), by_polarity.otherwise(F.lit(0))).otherwise(F.lit(0))

    def _token_score(self, sentence: Column) -> Column:
        return F.aggregate(tx.tokens(sentence), F.lit(0), lambda acc, t: acc + self._polarity(t))

    def sentence_class(self, sentence: Column) -> Column:
        """Class 0..4 of one sentence (inline method only)."""
        return clamp_class(self._token_score(sentence))

    # -- per sentence --------------------------------------------------------
    def sentence_classes(self, df: DataFrame, id_col: str, text_col: str) -> DataFrame:
        """``id, pos, sentence, n_chars, sentence_class`` per sentence."""
        sents = split_into_sentences(df, id_col, text_col)
        if self.inline:
            return sents.withColumn("sentence_class", self.sentence_class(F.col("sentence")))
        lex = self.lexicon.select(F.lower("term").alias("term"), F.col("polarity").cast("int").alias("polarity"))
        scores = (sents.select(id_col, "pos", F.explode(tx.tokens("sentence")).alias("term"))
                  .join(lex, "term")
                  .groupBy(id_col, "pos").agg(F.sum("polarity").alias("_score")))
        return (sents.join(scores, [id_col, "pos"], "left")
                .withColumn("sentence_class", clamp_class(F.coalesce(F.col("_score"), F.lit(0))))
                .drop("_score"))

    # -- per post ------------------------------------------------------------
    def detect(self, df: DataFrame, id_col: str, text_col: str,
               zero_is_very_negative: bool = False) -> DataFrame:
        """``df`` plus n_sentences, main_class, avg_class, weighted_class, nlp_sentiment.

        Every input row is kept; a text without sentences (null or empty too)
        gets 0, -1, -1.0, -1.0 and NOT_UNDERSTOOD.  ``id_col`` must be unique
        (it is used only by the join strategy).
        """
        if self.inline:
            parts = F.transform(tx.sentences(text_col), lambda s, i: F.struct(
                F.length(s).cast("int").alias("n_chars"), (-i).alias("neg_pos"),
                self.sentence_class(s).alias("cls")))
            scored = df.withColumn("_parts", parts)
            p = F.col("_parts")
            n = F.size(p)
            total = F.aggregate(p, F.lit(0).cast("bigint"), lambda a, x: a + x["cls"])
            weighted = F.aggregate(p, F.lit(0).cast("bigint"), lambda a, x: a + x["cls"] * x["n_chars"])
            length = F.aggregate(p, F.lit(0).cast("bigint"), lambda a, x: a + x["n_chars"])
            out = scored.select(
                "*",
                n.cast("int").alias("n_sentences"),
                F.coalesce(F.array_max(p)["cls"], F.lit(-1)).cast("int").alias("main_class"),
                F.when(n > 0, total.cast("double") / n).otherwise(F.lit(-1.0)).alias("avg_class"),
                F.when(n > 0, weighted.cast("double") / length).otherwise(F.lit(-1.0)).alias("weighted_class"),
            ).drop("_parts")
        else:
            per_sentence = self.sentence_classes(df, id_col, text_col)
            rollup = per_sentence.groupBy(id_col).agg(
                F.count(F.lit(1)).cast("int").alias("n_sentences"),
                F.max(F.struct("n_chars", (-F.col("pos")).alias("neg_pos"), "sentence_class"))
                .getField("sentence_class").alias("main_class"),
                F.avg("sentence_class").alias("avg_class"),
                (F.sum(F.col("sentence_class") * F.col("n_chars")) / F.sum("n_chars")).alias("weighted_class"))
            out = (df.join(rollup, id_col, "left")
                   .withColumn("n_sentences", F.coalesce("n_sentences", F.lit(0)))
                   .withColumn("main_class", F.coalesce("main_class", F.lit(-1)).cast("int"))
                   .withColumn("avg_class", F.coalesce("avg_class", F.lit(-1.0)))
                   .withColumn("weighted_class", F.coalesce("weighted_class", F.lit(-1.0))))
        return out.withColumn("nlp_sentiment", sentiment_bucket(
            F.col("weighted_class"), zero_is_very_negative, F.col("n_sentences") > 0))

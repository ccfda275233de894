"""TF-IDF features and the multinomial Naive Bayes text classifier.

The fitted unit is one MLlib ``PipelineModel``:

    RegexTokenizer(\\W+, lower-case) -> StopWordsRemover -> CountVectorizer
    -> IDF -> NaiveBayes(multinomial)

so a whole table (or a stream) is scored by a single narrow ``transform``
with no shuffle; the model travels to the executors inside the plan.  The
model's parameters (vocabulary, IDF, priors, term likelihoods) are bounded by
the vocabulary cap and are exposed as small DataFrames for reporting.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel, IDF, IDFModel, RegexTokenizer, StopWordsRemover
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.config import put_in_place, settle
from moodlens.functions import text as tx

DEFAULT_VOCAB_SIZE = 1 << 18
DEFAULT_SMOOTHING = 1.0

# Film titles common in movie-review corpora, listed as extra stop words
# next to the default English list (optional; off by default).
DOMAIN_STOP_WORDS = ["da", "vinci", "code", "mission", "impossible", "harry", "potter", "brokeback", "mountain"]

INPUT_COL = "sentence"
_PREDICT_INPUT = "_nb_text"


# Spark MLlib's default English stop words, in its order: the list that
# StopWordsRemover.loadDefaultStopWords("english") returns (181 words).
ENGLISH_STOP_WORDS = """
i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she her
hers herself it its itself they them their theirs themselves what which who whom this that these
those am is are was were be been being have has had having do does did doing a an the and but if or
because as until while of at by for with about against between into through during before after
above below to from up down in out on off over under again further then once here there when where
why how all any both each few more most other some such no nor not only own same so than too very s
t can will just don should now i'll you'll he'll she'll we'll they'll i'd you'd he'd she'd we'd
they'd i'm you're he's she's it's we're they're i've we've you've they've isn't aren't wasn't
weren't haven't hasn't hadn't don't doesn't didn't won't wouldn't shan't shouldn't mustn't can't
couldn't cannot could here's how's let's ought that's there's what's when's where's who's why's
would
""".split()


def default_stop_words() -> list[str]:
    """The default English stop-word list (181 words)."""
    return list(ENGLISH_STOP_WORDS)


def stop_words_with_domain() -> list[str]:
    return default_stop_words() + DOMAIN_STOP_WORDS


def filtered_tokens(text, stop_words: list[str] | None = None):
    """Column: the classifier's tokens of ``text`` with stop words removed."""
    return tx.without_stop_words(tx.tokens(text), stop_words if stop_words is not None else default_stop_words())


def feature_pipeline(stop_words: list[str] | None = None, vocab_size: int = DEFAULT_VOCAB_SIZE) -> Pipeline:
    """Tokenizer, stop-word removal, vocabulary and IDF as one estimator."""
    return Pipeline(stages=[
        RegexTokenizer(inputCol=INPUT_COL, outputCol="words", pattern=r"\W+", toLowercase=True),
        StopWordsRemover(inputCol="words", outputCol="filtered",
                         stopWords=stop_words if stop_words is not None else default_stop_words()),
        CountVectorizer(inputCol="filtered", outputCol="features", vocabSize=vocab_size, minDF=1.0),
        IDF(inputCol="features", outputCol="idfFeatures", minDocFreq=0),
    ])


def as_input(df: DataFrame, text_col: str) -> DataFrame:
    """Expose ``text_col`` (null as empty) as the model's input column."""
    return df.withColumn(INPUT_COL, tx.text_or_empty(F.col(text_col)))


@dataclass
class SentimentModel:
    """A fitted feature pipeline plus classifier, saved and loaded as one unit."""

    pipeline: PipelineModel

    # -- parts -------------------------------------------------------------
    @property
    def vectorizer(self) -> CountVectorizerModel:
        return next(s for s in self.pipeline.stages if isinstance(s, CountVectorizerModel))

    @property
    def idf_model(self) -> IDFModel:
        return next(s for s in self.pipeline.stages if isinstance(s, IDFModel))

    @property
    def classifier(self) -> NaiveBayesModel:
        return next(s for s in self.pipeline.stages if isinstance(s, NaiveBayesModel))

    @property
    def stop_words(self) -> list[str]:
        return next(s for s in self.pipeline.stages if isinstance(s, StopWordsRemover)).getStopWords()

    @property
    def vocabulary(self) -> list[str]:
        return list(self.vectorizer.vocabulary)

    @property
    def num_classes(self) -> int:
        return self.classifier.numClasses

    # -- persistence -------------------------------------------------------
    def save(self, path: str) -> None:
        """Write the whole unit, replacing any model already at ``path``, which is kept beside it.

        The unit is written elsewhere and then moved, so there is a whole model at any time.
        """
        spark, made = SparkSession.active(), f"{path.rstrip('/')}_{uuid.uuid4().hex}"
        self.pipeline.write().save(made)
        put_in_place(spark, made, path)

    @staticmethod
    def load(path: str) -> "SentimentModel":
        """Read a unit written by :meth:`save`; a missing model raises."""
        settle(SparkSession.active(), path)
        return SentimentModel(PipelineModel.load(path))

    # -- scoring -------------------------------------------------------------
    def predict(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add ``score_<c>`` per class, ``nb_label`` and ``nb_sentiment``.

        score_c = log prior(c) + sum_t tfidf(t) * log theta(c, t); the label
        is the arg-max (lowest class on a tie).  Narrow: no shuffle.
        """
        source = df.withColumn(_PREDICT_INPUT, tx.text_or_empty(F.col(text_col)))
        scored = self._scoring_pipeline().transform(source)
        raw = vector_to_array(F.col("rawPrediction"))
        return scored.select(
            *[F.col(c) for c in df.columns],
            *[raw[i].alias(f"score_{i}") for i in range(self.num_classes)],
            F.col("nb_label"),
            tx.label_name(F.col("nb_label")).alias("nb_sentiment"),
        )

    def _scoring_pipeline(self) -> PipelineModel:
        """The fitted stages reading a private input column, without probabilities (built once)."""
        cached = self.__dict__.get("_scoring")
        if cached is None:
            stages = []
            for stage in self.pipeline.stages:
                if isinstance(stage, RegexTokenizer):
                    stage = stage.copy().setInputCol(_PREDICT_INPUT)
                elif isinstance(stage, NaiveBayesModel):
                    stage = stage.copy().setProbabilityCol("").setPredictionCol("nb_label")
                stages.append(stage)
            cached = self.__dict__["_scoring"] = PipelineModel(stages)
        return cached

    # -- parameters as tables ----------------------------------------------
    def term_table(self, spark: SparkSession) -> DataFrame:
        """``term_index, term, idf, n_docs`` for every vocabulary term (built once per session)."""
        tables = self.__dict__.setdefault("_term_tables", {})
        if id(spark) not in tables:
            tables[id(spark)] = self._build_term_table(spark)
        return tables[id(spark)]

    def _build_term_table(self, spark: SparkSession) -> DataFrame:
        idf = self.idf_model
        pdf = pd.DataFrame({
            "term_index": np.arange(len(self.vocabulary), dtype=np.int32),
            "term": self.vocabulary,
            "idf": idf.idf.toArray().astype(float),
            "n_docs": np.asarray(idf.docFreq, dtype=np.int64),
        })
        return spark.createDataFrame(pdf, "term_index int, term string, idf double, n_docs bigint")

    def parameter_table(self, spark: SparkSession) -> DataFrame:
        """``label, term, idf, prior, theta`` per class and vocabulary term."""
        clf = self.classifier
        k, v = clf.numClasses, len(self.vocabulary)
        theta = clf.theta.toArray()
        pi = clf.pi.toArray()
        idf = self.idf_model.idf.toArray()
        pdf = pd.DataFrame({
            "label": np.repeat(np.arange(k, dtype=float), v),
            "term": np.tile(np.asarray(self.vocabulary, dtype=object), k),
            "idf": np.tile(idf.astype(float), k),
            "prior": np.repeat(pi.astype(float), v),
            "theta": theta.reshape(-1).astype(float),
        })
        return spark.createDataFrame(pdf, "label double, term string, idf double, prior double, theta double")

    @property
    def num_docs(self) -> int:
        return int(self.idf_model.numDocs)


def fit_features(rows: DataFrame, text_col: str = INPUT_COL, stop_words: list[str] | None = None,
                 vocab_size: int = DEFAULT_VOCAB_SIZE) -> PipelineModel:
    """Fit tokenizer, stop words, vocabulary and IDF on ``rows``."""
    return feature_pipeline(stop_words, vocab_size).fit(as_input(rows, text_col))


def _features_part(features: PipelineModel, kind):
    return next(s for s in features.stages if isinstance(s, kind))


def class_term_sums(features: PipelineModel, train_rows: DataFrame, num_classes: int,
                    text_col: str = INPUT_COL, label_col: str = "label") -> DataFrame:
    """Per class: the TF-IDF sums of every vocabulary term and the row count.

    ``label, m array<double> (by term index), n_c``.  One aggregation of
    term occurrences per (class, term), combined on the map side, so a very
    common term never concentrates in one task; a term's sum is its
    occurrences times its IDF.  The result has classes x vocabulary values,
    bounded by the vocabulary cap.
    """
    spark = train_rows.sparkSession
    vocab = _features_part(features, CountVectorizerModel).vocabulary
    idf = _features_part(features, IDFModel).idf.toArray()
    stop_words = _features_part(features, StopWordsRemover).getStopWords()
    v = len(vocab)
    terms = spark.createDataFrame(pd.DataFrame({
        "term_index": np.arange(v, dtype=np.int32), "term": list(vocab), "idf": idf.astype(float)}),
        "term_index int, term string, idf double")
    known = F.broadcast(terms)  # bounded by the vocabulary cap
    rows = train_rows.select(F.col(label_col).cast("double").alias("label"),
                             filtered_tokens(text_col, stop_words).alias("tokens"))
    occurrences = (rows.select("label", F.explode("tokens").alias("term"))
                   .join(known.select("term", "term_index"), "term")
                   .groupBy("label", "term_index").agg(F.count(F.lit(1)).alias("occ")))
    sizes = rows.groupBy("label").agg(F.count(F.lit(1)).alias("n_c"))
    labels = F.array(*[F.lit(float(c)) for c in range(num_classes)])
    grid = known.select("term_index", "idf", F.explode(labels).alias("label"))
    sums = (grid.join(occurrences, ["label", "term_index"], "left")
            .select("label", "term_index", (F.coalesce(F.col("occ"), F.lit(0)) * F.col("idf")).alias("m")))
    vectors = (sums.groupBy("label")
               .agg(F.sort_array(F.collect_list(F.struct("term_index", "m"))).alias("entries"))
               .select("label", F.transform("entries", lambda e: e["m"]).alias("m")))
    return vectors.join(sizes, "label")


def fit_classifier(features: PipelineModel, train_rows: DataFrame, num_classes: int,
                   text_col: str = INPUT_COL, label_col: str = "label",
                   smoothing: float = DEFAULT_SMOOTHING) -> SentimentModel:
    """Fit multinomial Naive Bayes on the TF-IDF of ``train_rows``.

    The per-class sums come from a map-side-combined aggregation
    (:func:`class_term_sums`), see :func:`fit_on_sums`.
    """
    return fit_on_sums(features, class_term_sums(features, train_rows, num_classes, text_col, label_col), num_classes, smoothing)


def fit_on_sums(features: PipelineModel, sums: DataFrame, num_classes: int, smoothing: float = DEFAULT_SMOOTHING) -> SentimentModel:
    """Fit multinomial Naive Bayes on the sums of each class (``label, m, n_c``, see :func:`class_term_sums`).

    MLlib fits two weighted rows per class --
    the sum vector with weight 1 and a zero vector with weight ``n_c - 1`` --
    which gives the priors and term likelihoods of a fit on all rows, without
    merging a vocabulary-sized vector from every input partition in one task.
    Labels must be ``0 .. num_classes-1`` and every class must occur, since
    the classifier numbers classes by the labels it sees.
    """
    v = len(_features_part(features, CountVectorizerModel).vocabulary)
    fit_rows = sums.select("label", F.inline(F.array(
        F.struct(array_to_vector(F.col("m")).alias("features"), F.lit(1.0).alias("weight")),
        F.struct(array_to_vector(F.array_repeat(F.lit(0.0), v)).alias("features"),
                 (F.col("n_c") - 1).cast("double").alias("weight"))))).filter(F.col("weight") > 0)
    nb = NaiveBayes(featuresCol="features", labelCol="label", weightCol="weight",
                    modelType="multinomial", smoothing=smoothing)
    model = nb.fit(fit_rows)
    if model.numClasses != num_classes:
        raise ValueError(
            f"training rows hold {model.numClasses} classes, expected all of 0..{num_classes - 1}")
    model.setFeaturesCol("idfFeatures").setPredictionCol("nb_label")
    return SentimentModel(PipelineModel(list(features.stages) + [model]))


def train_model(feature_rows: DataFrame, train_rows: DataFrame, num_classes: int = 2,
                text_col: str = INPUT_COL, stop_words: list[str] | None = None,
                vocab_size: int = DEFAULT_VOCAB_SIZE, smoothing: float = DEFAULT_SMOOTHING) -> SentimentModel:
    """Fit features on ``feature_rows`` and the classifier on ``train_rows``."""
    features = fit_features(feature_rows, text_col, stop_words, vocab_size)
    return fit_classifier(features, train_rows, num_classes, text_col, smoothing=smoothing)


# -- split -------------------------------------------------------------------

SPLIT_SEED = 1234
TRAIN_SHARE_CUT = "cccd"  # first four hex digits below this: 80% of the hash space


def split_side(id_col: str = "line_id", seed: int = SPLIT_SEED) -> F.Column:
    """'train' or 'test' from a seeded MD5 of the row id (partitioning-free)."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))
    return F.when(F.substring(digest, 1, 4) < F.lit(TRAIN_SHARE_CUT), F.lit("train")).otherwise(F.lit("test"))


def fold_of(id_col: str = "line_id", folds: int = 5) -> F.Column:
    """Fold number 0..folds-1 from the MD5 of 'fold:' and the row id."""
    digest = F.md5(F.concat(F.lit("fold:"), F.col(id_col).cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(folds)).cast("int")


# -- evaluation --------------------------------------------------------------

def accuracy_summary(predictions: DataFrame, label_col: str = "label") -> DataFrame:
    """One row: ``n_test, n_correct, accuracy`` (null accuracy on no rows)."""
    return predictions.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(F.col(label_col) == F.col("nb_label")).alias("n_correct"),
    ).withColumn("accuracy", F.try_divide(F.col("n_correct").cast("double"), F.col("n_test")))


def confusion_matrix(predictions: DataFrame, label_col: str = "label") -> DataFrame:
    return (predictions.groupBy(F.col(label_col).alias("label"), "nb_label")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def class_metrics(confusion: DataFrame, classes: list[float]) -> DataFrame:
    """Precision, recall and F1 per class from a confusion table.

    The confusion table has at most K*K rows, so the per-class sums are a
    tiny aggregate; every class in ``classes`` gets a row.
    """
    spark = confusion.sparkSession
    cls = spark.createDataFrame([(float(c),) for c in classes], "label double")
    cm = confusion.alias("cm")
    support = cm.groupBy("label").agg(F.sum("n_rows").alias("support"))
    predicted = cm.groupBy(F.col("nb_label").alias("label")).agg(F.sum("n_rows").alias("n_predicted"))
    tp = cm.filter(F.col("label") == F.col("nb_label")).select("label", F.col("n_rows").alias("tp"))
    out = (F.broadcast(cls).join(support, "label", "left").join(predicted, "label", "left")
           .join(tp, "label", "left"))
    support_c = F.coalesce(F.col("support"), F.lit(0)).cast("bigint")
    tp_c = F.coalesce(F.col("tp"), F.lit(0)).cast("double")
    precision = F.try_divide(tp_c, F.coalesce(F.col("n_predicted"), F.lit(0)).cast("double"))
    recall = F.try_divide(tp_c, support_c.cast("double"))
    out = out.select("label", support_c.alias("support"), precision.alias("precision"), recall.alias("recall"))
    f1 = F.try_divide(F.lit(2.0) * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    # a zero denominator gives null, never NaN
    return out.withColumn("f1", F.when(F.col("precision") + F.col("recall") != 0, f1))


def class_probabilities(scored: DataFrame) -> DataFrame:
    """Two-class probabilities from scores: prob_0 = 1 / (1 + exp(s1 - s0))."""
    p0 = F.lit(1.0) / (F.lit(1.0) + F.exp(F.col("score_1") - F.col("score_0")))
    return (scored.withColumn("prob_0", p0)
            .withColumn("prob_1", F.lit(1.0) - F.col("prob_0"))
            .withColumn("nb_label", F.when(F.col("prob_1") > F.col("prob_0"), F.lit(1.0)).otherwise(F.lit(0.0))))


def top_terms(parameters: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` terms with the largest theta lift per class (two classes).

    lift(c, t) = theta(c, t) - theta(other, t); ties by term ascending.
    The ranking window is partitioned by class over the vocabulary, which is
    bounded by the vocabulary cap.
    """
    from pyspark.sql import Window

    wide = (parameters.groupBy("term")
            .agg(F.max(F.when(F.col("label") == 0.0, F.col("theta"))).alias("t0"),
                 F.max(F.when(F.col("label") == 1.0, F.col("theta"))).alias("t1")))
    lifts = wide.select("term", F.inline(F.array(
        F.struct(F.lit(0.0).alias("label"), (F.col("t0") - F.col("t1")).alias("lift")),
        F.struct(F.lit(1.0).alias("label"), (F.col("t1") - F.col("t0")).alias("lift")))))
    # Lifts that are equal in exact arithmetic can differ in the last bits
    # (summation order); ranking on the lift rounded to 1e-9 lets such ties
    # fall to the term, as intended.
    w = Window.partitionBy("label").orderBy(F.round("lift", 9).desc(), F.col("term").asc())
    return (lifts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("label", "rank", "term", "lift"))


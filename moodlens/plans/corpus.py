"""Jobs over the labelled corpus: parsing, features as tables, training,
evaluation and model reports.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodlens.config import run_folder
from moodlens.functions import text as tx
from moodlens.operators import features as feat
from moodlens.operators.classifier import (
    SentimentModel,
    class_metrics,
    confusion_matrix,
    default_stop_words,
    fold_of,
    split_side,
    stop_words_with_domain,
    top_terms,
)
from moodlens.plans.training import corpus_model, labelled_with_side, lexicon_scorer, train_and_evaluate
from moodlens.sources import corpus as corpus_src
from moodlens.sources.tables import Tables


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).corpus_lines()


# -- parsing ------------------------------------------------------------------


def labelled_tsv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, label, sentence`` of every well-formed corpus line."""
    return corpus_src.labelled_sentences(_lines(spark, data_dir))


def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines set aside by the scan: ``line_id, source_file, line, reason``."""
    return corpus_src.parse_corpus(_lines(spark, data_dir)).malformed


def corpus_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable and unusable lines per source file and reason."""
    return corpus_src.validation_report(_lines(spark, data_dir))


def label_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class name of each parsed line's label."""
    rows = labelled_tsv_scan(spark, data_dir)
    return rows.select("line_id", "label", tx.label_name("label").alias("label_name"))


# -- tokens -------------------------------------------------------------------


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased ASCII word tokens of each parsed sentence."""
    return feat.token_lists(labelled_tsv_scan(spark, data_dir), "line_id", "sentence")


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens without the default English stop words."""
    return feat.filtered_lists(labelled_tsv_scan(spark, data_dir), "line_id", "sentence", default_stop_words())


def remove_domain_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens without the default stop words and the nine film-title words."""
    return feat.filtered_lists(labelled_tsv_scan(spark, data_dir), "line_id", "sentence", stop_words_with_domain())


# -- features as tables ---------------------------------------------------------


def _training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_src.training_rows(_lines(spark, data_dir))


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known terms with their occurrences and documents over the training rows."""
    model = corpus_model(spark, data_dir).model
    return feat.vocabulary_table(model, _training_rows(spark, data_dir), "line_id", "sentence")


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of every known term in every training row."""
    model = corpus_model(spark, data_dir).model
    return feat.term_counts(model, _training_rows(spark, data_dir), "line_id", "sentence")


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed inverse document frequency of every known term."""
    return feat.idf_table(spark, corpus_model(spark, data_dir).model)


def tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF value of every known term in every training row."""
    model = corpus_model(spark, data_dir).model
    return feat.tf_idf_table(model, _training_rows(spark, data_dir), "line_id", "sentence")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side ('train' or 'test') of every training row from a seeded hash of its id."""
    return _training_rows(spark, data_dir).select("line_id", split_side("line_id").alias("side"))


# -- training and the model ------------------------------------------------------


def nb_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log prior and log term likelihood per class and known term."""
    return corpus_model(spark, data_dir).model.parameter_table(spark).select("label", "term", "prior", "theta")


def train_and_evaluate_job(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Train on the corpus, report hold-out accuracy and save the model."""
    path = model_path or os.path.join(run_folder(spark, "train_and_evaluate"), "model")
    return train_and_evaluate(_lines(spark, data_dir), model_path=path).report


def train_and_evaluate_no_leak(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """As the training job, with vocabulary and IDF fitted on the training side only."""
    path = model_path or os.path.join(run_folder(spark, "train_and_evaluate_no_leak"), "model")
    result = train_and_evaluate(_lines(spark, data_dir), model_path=path, fit_features_on="train")
    return result.report.select("n_train", "n_test", "n_correct", "accuracy")


def model_save(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Save the corpus model as one unit and report the parameters read back."""
    path = model_path or os.path.join(run_folder(spark, "model_save"), "model")
    corpus_model(spark, data_dir).model.save(path)
    return SentimentModel.load(path).parameter_table(spark)


def _test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    result = corpus_model(spark, data_dir)
    return result.test_predictions


def nb_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out rows, correct predictions and accuracy."""
    return corpus_model(spark, data_dir).report.select("n_test", "n_correct", "accuracy")


def nb_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out rows per (true class, predicted class)."""
    return confusion_matrix(_test_predictions(spark, data_dir))


def nb_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 per class on the hold-out rows."""
    return class_metrics(nb_confusion_matrix(spark, data_dir), [0.0, 1.0])


def nb_top_terms(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The terms that most favour each class."""
    return top_terms(corpus_model(spark, data_dir).model.parameter_table(spark), n)


# -- model selection ----------------------------------------------------------------

SMOOTHING_GRID = (0.1, 0.5, 1.0, 2.0, 5.0)


def smoothing_search(model: SentimentModel, rows: DataFrame, grid=SMOOTHING_GRID, folds: int = 5) -> DataFrame:
    """Mean held-out accuracy of Naive Bayes per smoothing, by k-fold cross-validation.

    All folds and smoothings are evaluated in one distributed pass instead
    of ``len(grid) * folds`` separate fits: per-(fold, class, term) TF-IDF
    sums give each fold's training statistics, and each held-out row is
    scored for every smoothing from one join of its terms to those
    statistics.  Features are those of ``model`` (fitted on all rows).
    """
    spark = rows.sparkSession
    k = 2
    v = len(model.vocabulary)
    meta = rows.select("line_id", "label", fold_of("line_id", folds).alias("fold"))
    tfidf = feat.tf_idf_table(model, rows, "line_id", "sentence").join(meta, "line_id")
    # per-fold, per-class sums, then summed over the *other* folds
    other_folds = F.filter(F.sequence(F.lit(0), F.lit(folds - 1)), lambda f: f != F.col("fold"))
    per_fold = tfidf.groupBy("fold", "label", "term").agg(F.sum("value").alias("m"))
    train_m = (per_fold.select(F.explode(other_folds).alias("held_out"), "label", "term", "m")
               .groupBy("held_out", F.col("term").alias("_term"))
               .agg(*[F.sum(F.when(F.col("label") == c, F.col("m")).otherwise(0.0)).alias(f"m{c}")
                      for c in range(k)]))
    class_tot = (per_fold.select(F.explode(other_folds).alias("held_out"), "label", "m")
                 .groupBy("held_out").agg(*[F.sum(F.when(F.col("label") == c, F.col("m")).otherwise(0.0))
                                             .alias(f"mt{c}") for c in range(k)]))
    counts = (meta.select(F.explode(other_folds).alias("held_out"), "label")
              .groupBy("held_out").agg(F.count(F.lit(1)).alias("n"),
                                       *[F.count_if(F.col("label") == c).alias(f"n{c}") for c in range(k)]))
    # per held-out row: sum_t x * ln(m_c + s) and sum_t x, for every s
    # The statistics hold folds x vocabulary rows (bounded by the vocabulary
    # cap); broadcasting them keeps rows of a very common term from meeting
    # in one task.
    terms = tfidf.join(F.broadcast(train_m), (F.col("fold") == F.col("held_out")) & (F.col("term") == F.col("_term")), "left")
    sums = [F.sum(F.col("value") * F.log(F.coalesce(F.col(f"m{c}"), F.lit(0.0)) + F.lit(s))).alias(f"x{c}_{i}")
            for i, s in enumerate(grid) for c in range(k)]
    per_row = terms.groupBy("line_id").agg(F.sum("value").alias("xsum"), *sums)
    scored = (meta.join(per_row, "line_id", "left")
              .join(F.broadcast(class_tot.withColumnRenamed("held_out", "fold")), "fold", "left")
              .join(F.broadcast(counts.withColumnRenamed("held_out", "fold")), "fold", "left"))
    out = []
    for i, s in enumerate(grid):
        score = []
        for c in range(k):
            prior = F.log((F.col(f"n{c}") + F.lit(s)) / (F.col("n") + F.lit(k * s)))
            like = (F.coalesce(F.col(f"x{c}_{i}"), F.lit(0.0))
                    - F.coalesce(F.col("xsum"), F.lit(0.0)) * F.log(F.col(f"mt{c}") + F.lit(v * s)))
            score.append(prior + like)
        pred = F.when(score[1] > score[0], F.lit(1.0)).otherwise(F.lit(0.0))
        out.append(F.struct(F.lit(float(s)).alias("smoothing"), (pred == F.col("label")).alias("correct")))
    per_fold_acc = (scored.select("fold", F.inline(F.array(*out)))
                    .groupBy("smoothing", "fold")
                    .agg(F.avg(F.col("correct").cast("double")).alias("accuracy")))
    mean = per_fold_acc.groupBy("smoothing").agg(F.avg("accuracy").alias("mean_accuracy"))
    best = Window.orderBy(F.col("mean_accuracy").desc(), F.col("smoothing").asc())
    return (mean.withColumn("best", F.row_number().over(best) == 1)
            .select("smoothing", "mean_accuracy", "best"))


def nb_smoothing_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold cross-validated accuracy per smoothing on the corpus."""
    model = corpus_model(spark, data_dir).model
    return smoothing_search(model, _training_rows(spark, data_dir))


# -- the two scorers on the corpus ---------------------------------------------


def scorer_accuracy_on_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out accuracy of the classifier and of the lexicon scorer."""
    tables = Tables(spark, data_dir)
    result = corpus_model(spark, data_dir)
    test = labelled_with_side(tables.corpus_lines()).filter(F.col("side") == "test")
    scored = lexicon_scorer(spark, data_dir).detect(
        result.model.predict(test, "sentence"), "line_id", "sentence")
    wc = F.col("weighted_class")
    lex_ok = ((F.col("label") == 1.0) & (wc > 2)) | ((F.col("label") == 0.0) & (wc >= 0) & (wc < 2))
    totals = scored.agg(F.count(F.lit(1)).alias("n_rows"),
                        F.count_if(F.col("nb_label") == F.col("label")).alias("nb_ok"),
                        F.count_if(lex_ok).alias("lex_ok"))
    rows = totals.select(F.inline(F.array(
        F.struct(F.lit("classifier").alias("scorer"), F.col("n_rows"), F.col("nb_ok").alias("n_correct")),
        F.struct(F.lit("lexicon").alias("scorer"), F.col("n_rows"), F.col("lex_ok").alias("n_correct")))))
    return rows.withColumn("accuracy", F.try_divide(F.col("n_correct").cast("double"), F.col("n_rows")))


# -- DuckDB SQL stating the expected result, for tests ------------------------

STOP_LIST_SQL = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in default_stop_words()) + "]"

_PARSED_CTE_SQL = r"""parsed AS (
  SELECT line_id, source_file, line, fields[2] AS sentence,
         regexp_replace(fields[1], '^\s+|\s+$', '', 'g') AS label_text
  FROM (SELECT *, string_split(regexp_replace(regexp_replace(line, '\r$', ''), '\t+$', ''), chr(9)) AS fields
        FROM corpus_lines)),
labelled AS (
  SELECT line_id, source_file, line, sentence,
         CASE WHEN regexp_full_match(label_text, '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?')
                   AND isfinite(TRY_CAST(label_text AS DOUBLE)) THEN TRY_CAST(label_text AS DOUBLE) END AS label
  FROM parsed)"""

ROWS_CTE_SQL = f"""{_PARSED_CTE_SQL},
rows AS (
  SELECT line_id, label, sentence,
         CASE WHEN substr(md5('1234:' || CAST(line_id AS VARCHAR)), 1, 4) < 'cccd' THEN 'train' ELSE 'test' END AS side,
         list_filter(regexp_extract_all(lower(sentence), '[a-z0-9_]+'), lambda t: NOT list_contains({STOP_LIST_SQL}, t))
           AS filtered
  FROM labelled WHERE sentence IS NOT NULL AND label IN (0.0, 1.0)),
toks AS (SELECT line_id, unnest(filtered) AS term FROM rows),
tf AS (SELECT line_id, term, count(*) AS count FROM toks GROUP BY ALL),
vocab AS (SELECT term, sum(count) AS n_occurrences, count(*) AS n_docs FROM tf GROUP BY term),
idf AS (SELECT term, ln(((SELECT count(*) FROM rows) + 1) / (n_docs + 1)) AS idf FROM vocab),
x AS (SELECT line_id, term, tf.count * idf.idf AS value FROM tf JOIN idf USING (term)),
classes AS (SELECT label, count(*) AS n_c FROM rows WHERE side = 'train' GROUP BY label),
m AS (SELECT r.label, x.term, sum(x.value) AS m FROM x JOIN rows r USING (line_id) WHERE r.side = 'train' GROUP BY ALL),
mt AS (SELECT label, sum(m) AS mt FROM m GROUP BY label),
nb AS (
  SELECT c.label, v.term,
         ln((c.n_c + 1) / ((SELECT sum(n_c) FROM classes) + 2)) AS prior,
         ln((coalesce(m.m, 0) + 1) / (mt.mt + (SELECT count(*) FROM vocab))) AS theta
  FROM classes c CROSS JOIN vocab v JOIN mt ON mt.label = c.label
  LEFT JOIN m ON m.label = c.label AND m.term = v.term)"""


def nb_scores_sql(relation: str) -> str:
    """Scores of ``relation(id, text)`` under the model of the rows CTE."""
    return f"""(
  SELECT d.id,
         (SELECT prior FROM nb WHERE label = 0.0 LIMIT 1) + coalesce(sum(s.v * s.t0), 0) AS score_0,
         (SELECT prior FROM nb WHERE label = 1.0 LIMIT 1) + coalesce(sum(s.v * s.t1), 0) AS score_1
  FROM {relation} d LEFT JOIN (
    SELECT q.id, q.term, q.cnt * idf.idf AS v, n0.theta AS t0, n1.theta AS t1
    FROM (SELECT id, term, count(*) AS cnt FROM (
            SELECT id, unnest(list_filter(regexp_extract_all(lower(coalesce(text, '')), '[a-z0-9_]+'),
                                          lambda t: NOT list_contains({STOP_LIST_SQL}, t))) AS term
            FROM {relation}) GROUP BY ALL) q
    JOIN idf USING (term)
    JOIN nb n0 ON n0.term = q.term AND n0.label = 0.0
    JOIN nb n1 ON n1.term = q.term AND n1.label = 1.0) s ON s.id = d.id
  GROUP BY d.id)"""


LABELLED_TSV_SCAN_SQL = f"""WITH {_PARSED_CTE_SQL}
SELECT line_id, label, sentence FROM labelled WHERE label IS NOT NULL AND sentence IS NOT NULL"""

CORPUS_VALIDATION_REPORT_SQL = f"""WITH {_PARSED_CTE_SQL}
SELECT source_file, status, count(*) AS n_lines, count(DISTINCT line) AS n_distinct FROM (
  SELECT source_file, line,
         CASE WHEN sentence IS NULL THEN 'no_sentence' WHEN label IS NULL THEN 'bad_label'
              WHEN label NOT IN (0.0, 1.0) THEN 'other_label' ELSE 'ok' END AS status
  FROM labelled) GROUP BY ALL"""

LABEL_NAMES_SQL = f"""WITH {_PARSED_CTE_SQL}
SELECT line_id, label, CASE WHEN label = 1.0 THEN 'POSITIVE' WHEN label = 0.0 THEN 'NEGATIVE' ELSE 'NEUTRAL' END
       AS label_name
FROM labelled WHERE label IS NOT NULL AND sentence IS NOT NULL"""

TOKENIZE_SQL = f"""WITH {_PARSED_CTE_SQL}
SELECT line_id, regexp_extract_all(lower(sentence), '[a-z0-9_]+') AS tokens
FROM labelled WHERE label IS NOT NULL AND sentence IS NOT NULL"""

REMOVE_STOP_WORDS_SQL = f"""WITH {_PARSED_CTE_SQL}
SELECT line_id, list_filter(regexp_extract_all(lower(sentence), '[a-z0-9_]+'),
                            lambda t: NOT list_contains({STOP_LIST_SQL}, t)) AS filtered
FROM labelled WHERE label IS NOT NULL AND sentence IS NOT NULL"""

REMOVE_DOMAIN_STOP_WORDS_SQL = REMOVE_STOP_WORDS_SQL.replace(
    STOP_LIST_SQL, "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in stop_words_with_domain()) + "]")

TRAIN_TEST_SPLIT_SQL = f"WITH {ROWS_CTE_SQL} SELECT line_id, side FROM rows"
VOCABULARY_SQL = f"WITH {ROWS_CTE_SQL} SELECT term, n_occurrences, n_docs FROM vocab"
TERM_FREQUENCY_SQL = f"WITH {ROWS_CTE_SQL} SELECT line_id, term, count FROM tf"
IDF_WEIGHTS_SQL = f"WITH {ROWS_CTE_SQL} SELECT term, idf FROM idf"
TF_IDF_SQL = f"WITH {ROWS_CTE_SQL} SELECT line_id, term, value FROM x"
NB_FIT_SQL = f"WITH {ROWS_CTE_SQL} SELECT label, term, prior, theta FROM nb"

_TEST_PREDICTIONS_SQL = f"""WITH {ROWS_CTE_SQL},
test AS (SELECT line_id AS id, sentence AS text, label FROM rows WHERE side = 'test'),
pred AS (SELECT t.id, t.label, CASE WHEN s.score_1 > s.score_0 THEN 1.0 ELSE 0.0 END AS nb_label
         FROM test t JOIN {nb_scores_sql('test')} s USING (id))"""

NB_ACCURACY_SQL = f"""{_TEST_PREDICTIONS_SQL}
SELECT count(*) AS n_test, count(*) FILTER (WHERE nb_label = label) AS n_correct,
       CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE nb_label = label) / count(*) END AS accuracy
FROM pred"""

NB_CONFUSION_MATRIX_SQL = f"""{_TEST_PREDICTIONS_SQL}
SELECT label, nb_label, count(*) AS n_rows FROM pred GROUP BY ALL"""

NB_CLASS_METRICS_SQL = f"""{_TEST_PREDICTIONS_SQL},
cls AS (SELECT * FROM (VALUES (0.0), (1.0)) v(label))
SELECT c.label,
       (SELECT count(*) FROM pred p WHERE p.label = c.label) AS support,
       CASE WHEN (SELECT count(*) FROM pred p WHERE p.nb_label = c.label) = 0 THEN NULL ELSE
         (SELECT count(*) FROM pred p WHERE p.label = c.label AND p.nb_label = c.label)
         / (SELECT count(*) FROM pred p WHERE p.nb_label = c.label) END AS precision,
       CASE WHEN (SELECT count(*) FROM pred p WHERE p.label = c.label) = 0 THEN NULL ELSE
         (SELECT count(*) FROM pred p WHERE p.label = c.label AND p.nb_label = c.label)
         / (SELECT count(*) FROM pred p WHERE p.label = c.label) END AS recall
FROM cls c"""

NB_TOP_TERMS_SQL = f"""WITH {ROWS_CTE_SQL},
wide AS (SELECT term, max(theta) FILTER (WHERE label = 0.0) AS t0, max(theta) FILTER (WHERE label = 1.0) AS t1
         FROM nb GROUP BY term),
lifts AS (SELECT 0.0 AS label, term, t0 - t1 AS lift FROM wide UNION ALL SELECT 1.0, term, t1 - t0 FROM wide)
SELECT label, CAST(rank AS INTEGER) AS rank, term, lift FROM (
  SELECT *, row_number() OVER (PARTITION BY label ORDER BY round(lift, 9) DESC, term) AS rank FROM lifts)
WHERE rank <= 20"""

TRAIN_AND_EVALUATE_SQL = f"""{_TEST_PREDICTIONS_SQL}
SELECT (SELECT count(*) FROM corpus_lines) AS n_lines,
       (SELECT count(*) FROM corpus_lines) - (SELECT count(*) FROM rows) AS n_malformed,
       (SELECT count(*) FROM rows WHERE side = 'train') AS n_train,
       count(*) AS n_test, count(*) FILTER (WHERE nb_label = label) AS n_correct,
       CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE nb_label = label) / count(*) END AS accuracy
FROM pred"""

MODEL_SAVE_SQL = f"""WITH {ROWS_CTE_SQL}
SELECT nb.label, nb.term, idf.idf, nb.prior, nb.theta FROM nb JOIN idf USING (term)"""

SCORER_ACCURACY_ON_CORPUS_SQL = rf"""{_TEST_PREDICTIONS_SQL},
sents AS (
  SELECT t.id, t.label, generate_subscripts(s, 1) AS pos, unnest(s) AS sentence
  FROM (SELECT id, label, regexp_extract_all(text,
          '[^.!? \t\r\n](?:[^.!?]*[^.!? \t\r\n])?(?:[ \t\r\n]*[.!?]+)?') AS s FROM test) t),
cls AS (
  SELECT s.id, s.pos, length(s.sentence) AS n, CAST(least(4, greatest(0, 2 + coalesce(sum(l.polarity), 0))) AS INTEGER)
         AS c
  FROM sents s LEFT JOIN (SELECT id, pos, unnest(regexp_extract_all(lower(sentence), '[a-z0-9_]+')) AS term
                          FROM sents) t ON t.id = s.id AND t.pos = s.pos
  LEFT JOIN lexicon l ON l.term = t.term GROUP BY s.id, s.pos, s.sentence),
w AS (SELECT t.id, t.label, coalesce(sum(c * n) / sum(n), -1.0) AS wc FROM test t LEFT JOIN cls USING (id)
      GROUP BY t.id, t.label)
SELECT 'classifier' AS scorer, count(*) AS n_rows, count(*) FILTER (WHERE nb_label = label) AS n_correct,
       CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE nb_label = label) / count(*) END AS accuracy
FROM pred
UNION ALL
SELECT 'lexicon', count(*), count(*) FILTER (WHERE (label = 1.0 AND wc > 2) OR (label = 0.0 AND wc >= 0 AND wc < 2)),
       CASE WHEN count(*) = 0 THEN NULL ELSE
         count(*) FILTER (WHERE (label = 1.0 AND wc > 2) OR (label = 0.0 AND wc >= 0 AND wc < 2)) / count(*) END
FROM w"""

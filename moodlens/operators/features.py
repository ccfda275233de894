"""The classifier's features as tables: tokens, vocabulary, counts, TF-IDF.

These mirror what the fitted MLlib feature stages compute, as rows that can
be inspected and joined: one row per (row id, term) instead of a sparse
vector.  Terms are named by a join with the fitted model's term table, which
is bounded by the vocabulary cap and therefore broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.functions import text as tx
from moodlens.operators.classifier import SentimentModel, filtered_tokens


def token_lists(rows: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, tokens``: lower-cased ASCII word runs of the text (narrow)."""
    return rows.select(id_col, tx.tokens(text_col).alias("tokens"))


def filtered_lists(rows: DataFrame, id_col: str, text_col: str, stop_words: list[str] | None = None) -> DataFrame:
    """``id, filtered``: tokens without stop words (narrow)."""
    return rows.select(id_col, filtered_tokens(text_col, stop_words).alias("filtered"))


def term_counts(model: SentimentModel, rows: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, term, count`` for every vocabulary term occurring in a row.

    The fitted vectorizer counts the terms inside each row, so nothing is
    shuffled or held beyond the row; the vocabulary table only names them.
    """
    vectorizer = model.vectorizer.copy().setInputCol("_tokens").setOutputCol("_counts")
    counts = F.unwrap_udt("_counts")
    found = vectorizer.transform(rows.select(id_col, filtered_tokens(text_col, model.stop_words).alias("_tokens"))).select(
        id_col, F.inline(F.arrays_zip(counts["indices"].alias("term_index"), counts["values"].alias("n"))))
    terms = model.term_table(rows.sparkSession).select("term_index", "term")
    return found.join(F.broadcast(terms), "term_index").select(id_col, "term", F.col("n").cast("bigint").alias("count"))


def vocabulary_table(model: SentimentModel, fit_rows: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``term, n_occurrences, n_docs`` over the rows the vocabulary was fitted on."""
    return (term_counts(model, fit_rows, id_col, text_col)
            .groupBy("term")
            .agg(F.sum("count").alias("n_occurrences"), F.count(F.lit(1)).alias("n_docs")))


def idf_table(spark: SparkSession, model: SentimentModel) -> DataFrame:
    """``term, idf``: ln((N + 1) / (n_docs + 1)) from the fitted IDF stage."""
    return model.term_table(spark).select("term", "idf")


def tf_idf_table(model: SentimentModel, rows: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, term, value``: count times idf, not normalised."""
    terms = model.term_table(rows.sparkSession).select("term", "idf")
    counts = term_counts(model, rows, id_col, text_col)
    return (counts.join(F.broadcast(terms), "term")
            .select(id_col, "term", (F.col("count") * F.col("idf")).alias("value")))


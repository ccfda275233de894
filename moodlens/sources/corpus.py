"""The labelled sentence corpus: raw ``label<TAB>sentence`` lines.

Lines are parsed with column expressions only, so the scan is a single
narrow stage however large the corpus is.  Lines that cannot be parsed are
set aside with their ``line_id`` instead of failing the job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"

STATUS_OK = "ok"
STATUS_NO_SENTENCE = "no_sentence"
STATUS_BAD_LABEL = "bad_label"
STATUS_OTHER_LABEL = "other_label"


def read_corpus_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def parse_columns(line="line") -> dict[str, F.Column]:
    """Expressions for ``label`` (double or null) and ``sentence`` (or null).

    One trailing CR and then any trailing tabs are dropped before the line is
    split at tabs; the label is the first field without surrounding white
    space and must be a finite decimal number; the sentence is the second
    field as is.  Later fields are ignored.  Only string functions touch the
    whole line (the optimizer may repeat these expressions inside filters);
    the one regular expression runs on the short label field.
    """
    raw = F.col(line) if isinstance(line, str) else line
    no_cr = F.when(raw.endswith("\r"), F.substring(raw, F.lit(1), F.length(raw) - 1)).otherwise(raw)
    fields = F.split(F.rtrim(no_cr, F.lit("\t")), "\t", -1)
    label_text = F.btrim(F.get(fields, 0), F.lit(" \n\u000b\f\r"))
    value = label_text.try_cast("double")
    finite = label_text.rlike(DECIMAL_PATTERN) & (F.abs(value) < F.lit(float("inf")))
    return {
        "label": F.when(finite, value),
        "sentence": F.get(fields, 1),
    }


def line_status(label: F.Column, sentence: F.Column) -> F.Column:
    """Validation status of a parsed line."""
    return (F.when(sentence.isNull(), F.lit(STATUS_NO_SENTENCE))
            .when(label.isNull(), F.lit(STATUS_BAD_LABEL))
            .when(~label.isin(0.0, 1.0), F.lit(STATUS_OTHER_LABEL))
            .otherwise(F.lit(STATUS_OK)))


@dataclass
class ParsedCorpus:
    """Well-formed rows (``line_id, label, sentence``) and set-aside lines."""

    rows: DataFrame
    malformed: DataFrame


def parse_corpus(lines: DataFrame) -> ParsedCorpus:
    """Parse raw corpus lines; malformed ones go to ``malformed`` with their line_id."""
    cols = parse_columns("line")
    parsed = lines.select("line_id", "source_file", "line",
                          cols["label"].alias("label"), cols["sentence"].alias("sentence"))
    good = parsed.filter(F.col("label").isNotNull() & F.col("sentence").isNotNull())
    bad = (parsed.filter(F.col("label").isNull() | F.col("sentence").isNull())
           .select("line_id", "source_file", "line",
                   line_status(F.col("label"), F.col("sentence")).alias("reason")))
    return ParsedCorpus(good.select("line_id", "label", "sentence"), bad)


def labelled_sentences(lines: DataFrame) -> DataFrame:
    """``line_id, label, sentence`` for every well-formed line (repeats kept)."""
    return parse_corpus(lines).rows


def training_rows(lines: DataFrame) -> DataFrame:
    """Well-formed lines whose label is 0 or 1: the classifier's training rows."""
    return labelled_sentences(lines).filter(F.col("label").isin(0.0, 1.0))


def validation_report(lines: DataFrame) -> DataFrame:
    """Lines and distinct raw lines per (source_file, status)."""
    cols = parse_columns("line")
    status = line_status(cols["label"], cols["sentence"])
    return (lines.select("source_file", "line", status.alias("status"))
            .groupBy("source_file", "status")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.count_distinct("line").alias("n_distinct")))

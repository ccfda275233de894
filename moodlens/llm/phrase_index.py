"""A positional inverted index of documents, searched for passages of a test set.

The index is a table with one row per segment of documents: the segment's
distinct words, and for each word the sorted positions at which it stands.
Segments are independent, so building and searching need no shuffle. A phrase
is searched from its rarest word in the segment: the positions of the others,
moved by their distance in the phrase, are intersected with it one by one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.config import run_folder
from moodlens.llm.overlap import without_texts
from moodlens.sources.tables import table_path

#: Words of a passage that have to follow one another.
WINDOW = 10
#: Bytes of text in a segment; a longer document is a segment of its own.
SEGMENT = 1 << 21
#: Distinct phrases that one pass over the index searches; a larger test set takes more passes.
PHRASES_AT_ONCE = 200_000
#: Free positions between documents, so that no match crosses them. Slack must be less than half of it.
GAP = 64

INDEX = "segment string, doc_ids array<long>, starts array<long>, lengths array<long>, terms array<binary>, ends array<int>, positions binary"
#: Letters to lower case, digits and bytes of other characters unchanged, all else to spaces.
_TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters in lower case, digits and non-ASCII characters, in UTF-8."""
    return (text or "").encode("utf-8", "replace").translate(_TO_WORDS).split()


def windows(words: Sequence[bytes], size: int = WINDOW) -> list[tuple[bytes, ...]]:
    """All ``size`` consecutive words; fewer words are one window, none have none."""
    return [tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))] if words else []


def build_index(docs: DataFrame, path: str) -> DataFrame:
    """Index the whole texts of ``docs`` at ``path``, which must not exist, and read the index back."""

    def segment_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[tuple[int | None, list[bytes]]] = []
        size = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                waiting.append((None if pd.isna(doc_id) else int(doc_id), words_of(text)))
                size += len(text or "")
                if size >= SEGMENT:
                    yield _segment(waiting)
                    waiting, size = [], 0
        if waiting:
            yield _segment(waiting)

    # ids as strings, as pandas would turn a column of longs with nulls into doubles
    (docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(segment_rows, INDEX)
     .withColumn("segment", F.expr("uuid()")).write.option("compression", "zstd").parquet(path))
    return docs.sparkSession.read.schema(INDEX).parquet(path)


def _segment(docs: list[tuple[int | None, list[bytes]]]) -> pd.DataFrame:
    numbers: dict[bytes, int] = {}
    terms = np.array([numbers.setdefault(word, len(numbers)) for _, words in docs for word in words], np.int64)
    lengths = np.array([len(words) for _, words in docs])
    starts = np.cumsum(lengths + GAP) - lengths
    positions = np.arange(len(terms)) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    order = np.argsort(terms, kind="stable")
    return pd.DataFrame({
        "segment": [""], "doc_ids": [[doc_id for doc_id, _ in docs]], "starts": [starts], "lengths": [lengths], "terms": [list(numbers)],
        "ends": [np.cumsum(np.bincount(terms, minlength=len(numbers))).astype(np.int32)], "positions": [positions[order].astype("<i4").tobytes()]})


def find_phrase(phrase: Sequence[bytes], postings: dict[bytes, np.ndarray], slack: int = 0) -> np.ndarray:
    """Where ``phrase`` starts. With ``slack``, each word may stand so many words from its place, seen from the rarest."""
    lists = sorted(((postings.get(word), k) for k, word in enumerate(phrase)), key=lambda x: 0 if x[0] is None else len(x[0]))
    if lists[0][0] is None:
        return np.zeros(0, np.int64)
    found = lists[0][0] - lists[0][1]
    for positions, offset in lists[1:]:
        at = np.searchsorted(positions, found + (offset - slack))
        found = found[positions[np.minimum(at, len(positions) - 1)] - (found + offset) <= slack] if slack else found[
            positions[np.minimum(at, len(positions) - 1)] == found + offset]
        if not len(found):
            break
    return found


def search(index: DataFrame, phrases: dict[tuple[bytes, ...], list[str]], slack: int = 0) -> DataFrame:
    """One row per document of the index: its place in it, and what was found.

    ``phrases`` maps word tuples to the ids of the items that hold them.
    Returns ``segment, slot, doc_id, n_words, items, hits``; ``hits`` are the
    numbers of the words inside any match.
    """
    if not 0 <= slack < GAP // 2:
        raise ValueError(f"slack must be from 0 to {GAP // 2 - 1}")

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = Counter(word for phrase in phrases for word in phrase)
        by_rarest: dict[bytes, list[tuple[bytes, ...]]] = {}
        for phrase in phrases:
            by_rarest.setdefault(min(phrase, key=vocabulary.__getitem__), []).append(phrase)
        for batch in batches:
            for row in batch.itertuples():
                positions, ends = np.frombuffer(row.positions, "<i4").astype(np.int64), np.append(0, row.ends)
                postings = {term: positions[ends[k]:ends[k + 1]] for k, term in enumerate(row.terms) if term in vocabulary}
                items: list[set[str]] = [set() for _ in row.starts]
                hits: list[set[int]] = [set() for _ in row.starts]
                for phrase in chain.from_iterable(by_rarest.get(word, ()) for word in postings):
                    if all(word in postings for word in phrase):
                        for start in find_phrase(phrase, postings, slack):
                            slot = int(np.searchsorted(row.starts, max(0, start) + slack, "right")) - 1
                            first = int(start - row.starts[slot])
                            items[slot].update(phrases[phrase])
                            hits[slot].update(range(max(0, first), min(int(row.lengths[slot]), first + len(phrase))))
                yield pd.DataFrame({"segment": row.segment, "slot": range(len(items)), "n_words": row.lengths,
                                    "doc_id": pd.array([None if pd.isna(x) else int(x) for x in row.doc_ids], "Int64"),
                                    "items": [sorted(x) for x in items], "hits": [sorted(x) for x in hits]})

    return index.mapInPandas(look, "segment string, slot int, doc_id long, n_words long, items array<string>, hits array<int>")


def blocks_of_phrases(items: Iterable[tuple[object, str | None]], size: int = WINDOW,
                      at_once: int = PHRASES_AT_ONCE) -> Iterator[dict[tuple[bytes, ...], list[str]]]:
    """The windows of all items with the ids, if any, of those that hold them, in blocks of about ``at_once``."""
    block: dict[tuple[bytes, ...], list[str]] = {}
    for item, text in items:
        for window in set(windows(words_of(text), size)):
            block.setdefault(window, []).extend([] if item is None else [str(item)])
        if len(block) >= at_once:
            yield block
            block = {}
    yield block


def contamination(docs: DataFrame, benchmark: DataFrame, slack: int = 0) -> DataFrame:
    """How much of each document of ``docs`` stands in ``benchmark``.

    Returns ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``,
    one row per row of ``docs``, whatever other columns either table has. Null
    and empty texts have no words and match nothing; so do items without words.
    Items without an id count as hits but not among the items. The driver holds
    one block of phrases at a time. The index and what was found stay in new
    folders below the checkpoint folder.
    """
    spark = docs.sparkSession
    index = build_index(docs, run_folder(spark, "phrase-index"))
    path = run_folder(spark, "phrases-found")
    for k, block in enumerate(blocks_of_phrases(benchmark.select("item_id", "text").toLocalIterator())):
        search(index, block, slack).where((F.size("hits") > 0) | F.lit(k == 0)).write.parquet(f"{path}/block={k}")
    found = spark.read.parquet(path)
    names = F.array_sort(F.array_distinct(F.flatten(F.collect_list("items"))))
    return (found.groupBy("segment", "slot")
            .agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), names.alias("items"),
                 F.size(F.array_distinct(F.flatten(F.collect_list("hits")))).cast("long").alias("n_hit"))
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of the benchmark in every document."""
    return contamination(spark.read.parquet(table_path(data_dir, "documents")), spark.read.parquet(table_path(data_dir, "benchmark")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The ``docs`` that hold no passage of the benchmark, with all their columns.

    The text alone decides, so documents are found again by a hash of it,
    whatever their ids. A null text holds no passage.
    """
    keyed = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    found = contamination(keyed, spark.read.parquet(table_path(data_dir, "benchmark"))).where("contaminated")
    return without_texts(docs, found.select(F.col("doc_id").alias("key")))

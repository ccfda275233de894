"""How often words share a text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: So many pairs are added up at once in a task; a text with more of them is taken alone.
PAIRS = 1 << 22


def _counted(texts: pa.Table) -> pa.RecordBatch:
    """The ``a, b, n`` of some texts."""
    words = texts["words"].combine_chunks()
    terms = words.flatten().dictionary_encode()
    names, size = terms.dictionary, len(terms.dictionary)
    text, code = pc.list_parent_indices(words).to_numpy(), terms.indices.to_numpy().astype(np.int64)
    at, step, pairs = np.arange(len(code)), 0, []
    while len(at):  # each word with itself, with the next one of its text, with the one after that
        pairs.append(code[at] * size + code[at + step])
        step += 1
        at = at[at + step < len(code)]
        at = at[text[at] == text[at + step]]
    counts = pa.array(np.concatenate(pairs)).value_counts()
    pair = counts.field("values").to_numpy()
    return pa.RecordBatch.from_arrays([names.take(pa.array(pair // size)), names.take(pa.array(pair % size)), counts.field("counts")], ["a", "b", "n"])


def added_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ``a, b, n`` of all texts in ``batches``, added up over ``PAIRS`` pairs at a time."""
    held, pairs = [], 0
    for batch in batches:
        sizes = pc.list_value_length(batch["words"]).to_numpy().astype(np.int64)
        start = 0
        for row, more in enumerate((sizes * (sizes + 1) // 2).tolist()):
            if pairs and pairs + more > PAIRS:
                yield _counted(pa.Table.from_batches([*held, batch.slice(start, row - start)]))
                held, pairs, start = [], 0, row
            pairs += more
        held.append(batch.slice(start))
    if pairs:
        yield _counted(pa.Table.from_batches(held))


def shared_texts(texts: DataFrame) -> DataFrame:
    """``a, b, n``: in how many texts the words ``a <= b`` are both; with ``a = b``, in how many that word is.

    ``texts`` has ``words``, sorted and distinct: strings, or numbers that stand for them.
    """
    word = texts.schema["words"].dataType.elementType.simpleString()
    return texts.select("words").mapInArrow(added_up, f"a {word}, b {word}, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


def both_ways(pairs: DataFrame) -> DataFrame:
    """``a, b, n`` of two different words, once from each side."""
    pairs = pairs.where("a != b")
    return pairs.select("a", "b", "n").union(pairs.select("b", "a", "n"))

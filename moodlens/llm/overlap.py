"""Groups of documents whose sets of word n-grams overlap, found through keys that similar sets share.

A caller says how to derive keys from a set, so that sets at the threshold share
one with near certainty. Then:

1. Each text becomes the set of its hashed n-grams. Equal sets are one node.
2. Of the nodes with the same key, all are first paired with the one that meets
   most others, so a group of near copies costs one pair per copy.
3. Only the nodes of keys that are not all in one group by then are compared
   with one another, in cells of bounded size.
4. Hashed bitmaps of two sets bound their overlap from above; pairs that may
   still link get the exact intersection of their sorted n-grams.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlens.config import reliable_checkpoints, run_folder
from moodlens.llm.components import connected_components

WORDS = 5
#: Bits of a bitmap for each n-gram of the largest set that is compared, and of all bitmaps of a cell together.
BITS_PER_GRAM, BITS_PER_CELL = 16, 1 << 28
#: Nodes and n-grams that a cell takes from each side; one set alone may have more n-grams.
CELL, CELL_GRAMS = 4000, 1 << 20
#: Bits of the table that says which rows may be wanted: 4 MB, whatever the input.
PLACES = 1 << 25

ODD = np.random.default_rng(8).integers(1 << 62, (1 << 63) - 1, 256).astype(np.uint64) | np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * ODD[255]
    x = (x ^ (x >> np.uint64(29))) * ODD[254]
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None, size: int = WORDS) -> np.ndarray:
    """Sorted hashes of the distinct ``size`` consecutive words, in 64 bits.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    Fewer words are one n-gram; a text without words, or null, has none.
    """
    data = np.frombuffer(b" " + (text or "").encode("utf-8", "replace").lower() + b" ", np.uint8)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    if not len(starts):
        return np.zeros(0, np.uint64)
    place = np.arange(len(data), dtype=np.int64) - np.repeat(np.append(0, starts), np.diff(np.append(np.append(0, starts), len(data))))
    letters = mixed(data.astype(np.uint64) + np.uint64(1) + place.astype(np.uint64) * np.uint64(257))
    words = mixed(np.add.reduceat(np.where(space, np.uint64(0), letters), starts))
    count = max(1, len(words) - size + 1)
    found = np.full(count, min(size, len(words)), np.uint64)
    for k in range(min(size, len(words))):
        found += words[k:k + count] * ODD[k]
    return np.unique(mixed(found))


def least_hashes(grams: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The smallest of the n-grams under hash functions of 32 bits, each given by an odd factor."""
    halves, smallest = (grams >> np.uint64(32)).astype(np.uint32), np.full(len(factors), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(halves), 2048):
        np.minimum(smallest, (halves[at:at + 2048] * factors).min(1), out=smallest)
    return smallest.astype(np.uint64)


def may_be_in(rows: DataFrame, key: Column, keys: DataFrame, how: str) -> DataFrame:
    """The ``rows`` whose ``key`` may be among the ``key`` of ``keys`` (``left_semi``), or is not (``left_anti``), without shuffling them.

    The bits of all keys are broadcast in a table of fixed size. The larger
    ``keys`` is, the more other rows pass for wanted; an exact join must follow.
    """
    place = F.pmod(key, F.lit(PLACES))
    bits = (keys.select(F.pmod("key", F.lit(PLACES)).alias("place")).groupBy(F.bitmap_bucket_number("place").alias("_bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("_bits")))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring(F.col("_bits"), F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    used = (F.floor(byte / F.pow(F.lit(2), at % 8)) % 2 == 1)
    return rows.join(F.broadcast(bits), (F.bitmap_bucket_number(place) == F.col("_bucket")) & used, how)


def without_texts(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs``, with all columns, but for those whose ``xxhash64(text)`` is a ``key`` of ``gone``. Few of the others are shuffled."""
    reliable_checkpoints(docs.sparkSession)
    gone = gone.distinct().checkpoint()
    whole = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text"))
    doubtful = may_be_in(whole, F.col("text"), gone, "left_semi").join(gone, F.col("text") == F.col("key"), "left_anti")
    return may_be_in(whole, F.col("text"), gone, "left_anti").union(doubtful).select("row.*")


def _sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``node, grams``: the packed n-grams of the ``wanted`` nodes, from one text of each (``node, text_key``)."""

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([shingles(x).tobytes() for x in texts], dtype=object)

    texts = may_be_in(docs.select("text", F.xxhash64("text").alias("text_key")), F.col("text_key"), wanted.select(F.col("text_key").alias("key")), "left_semi")
    return texts.join(wanted, "text_key").dropDuplicates(["node"]).select("node", packed("text").alias("grams"))


def bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """A row of bytes for each set: which of its hashed bits are used."""
    width = 64 * max(1, min(-(-BITS_PER_GRAM * max(map(len, sets)) // 64), BITS_PER_CELL // 64 // len(sets)))
    rows = np.zeros((len(sets), width // 8), np.uint8)
    for row, grams in zip(rows, sets, strict=True):
        used = np.zeros(width, bool)
        used[grams % np.asarray(width, grams.dtype)] = True
        row[:] = np.packbits(used)
    return rows.view(np.uint64)


def may_link(n: int, sizes: np.ndarray, bits: np.ndarray, others: np.ndarray, percent: int) -> np.ndarray:
    """Whether a set of size ``n`` can link with each of the others: a bit that only one side uses is an n-gram that the other lacks."""
    only_here = np.bitwise_count(bits & ~others).sum(1, dtype=np.int64)
    only_there = np.bitwise_count(others & ~bits).sum(1, dtype=np.int64)
    return (100 + percent) * np.minimum(n - only_here, sizes - only_there) >= percent * (n + sizes)


def linked(one: np.ndarray, two: np.ndarray, percent: int) -> bool:
    """Exact test of two sorted sets."""
    small, large = sorted((one, two), key=len)
    at = np.minimum(np.searchsorted(large, small), len(large) - 1)
    return (100 + percent) * int((large[at] == small).sum()) >= percent * (len(small) + len(large))


def links_across(groups: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Places of linked sets in different groups; groups that these links join are not compared further."""
    names, group, members = np.unique(groups, return_inverse=True, return_counts=True)
    if len(names) < 2:
        return []
    sizes, bits, found = np.array([len(x) for x in sets]), bitmaps(sets), []
    for here in np.flatnonzero(group != members.argmax()):
        open_ = group != group[here]
        near = np.flatnonzero(open_ & (100 * np.minimum(sizes, sizes[here]) >= percent * np.maximum(sizes, sizes[here])))
        near = near[may_link(sizes[here], sizes[near], bits[here], bits[near], percent)]
        for there in near:
            if group[there] != group[here] and linked(sets[here], sets[there], percent):
                found.append((int(here), int(there)))
                group[group == group[there]] = group[here]
    return found


def _described(docs: DataFrame, keys_of: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Per row: id, a hash of the text, set size, node and keys."""

    @F.pandas_udf("n long, node long, keys array<long>")
    def describe(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                grams = shingles(text)
                if len(grams):
                    node = mixed(np.uint64(len(grams)) + mixed(grams * ODD[251]).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0]
                    rows.append((len(grams), int(node), keys_of(grams).view(np.int64)))
                else:
                    rows.append((0, None, []))
            yield pd.DataFrame(rows, columns=["n", "node", "keys"]).astype({"node": "Int64"})

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), describe("text").alias("d")).select("doc_id", "text_key", "d.*")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``a, b`` of ``pairs`` whose sets link: bitmaps first, then exact intersection."""

    @F.pandas_udf("boolean")
    def link(one: pd.Series, two: pd.Series) -> pd.Series:
        result = []
        for x, y in zip(one, two, strict=True):
            a, b = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            bits = bitmaps([a, b])
            result.append(bool(may_link(len(a), np.array([len(b)]), bits[0], bits[1:], percent)[0]) and linked(a, b, percent))
        return pd.Series(result, dtype=bool)

    return (pairs.join(sets.selectExpr("node a", "grams grams_a"), "a").join(sets.selectExpr("node b", "grams grams_b"), "b")
            .where(link("grams_a", "grams_b")).select("a", "b"))


def _across(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of nodes that share a place, link and are in different groups, as far as they are needed to connect these.

    The nodes of a place (``key, node, n, component``) are dealt into blocks, and
    each two blocks meet in a cell. Cells compare whole n-gram hashes, so their
    links are exact.
    """
    blocks = placed.groupBy("key").agg(F.ceil(F.greatest(F.count("*") / CELL, F.sum("n") / CELL_GRAMS)).cast("int").alias("blocks"))
    dealt = (placed.join(blocks, "key").withColumn("mine", F.pmod(F.hash("node"), "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("key", F.least("mine", "other").alias("x"), F.greatest("mine", "other").alias("y"), "node", "component"))

    def join(cell: pd.DataFrame) -> pd.DataFrame:
        found = links_across(cell["component"].to_numpy(), [np.frombuffer(x, np.uint64) for x in cell["grams"]], percent)
        nodes = cell["node"].to_numpy()
        return pd.DataFrame([(nodes[i], nodes[j]) for i, j in found], columns=["a", "b"])

    return dealt.join(sets, "node").groupBy("key", "x", "y").applyInPandas(join, "a long, b long").distinct()


def overlapping_groups(docs: DataFrame, percent: int, keys_of: Callable[[np.ndarray], np.ndarray], keys: Column | None = None) -> DataFrame:
    """``doc_id, text_key, n_shingles, component_id, group`` for each row of ``docs``.

    Two sets link when 100 times their overlap is at least ``percent`` times their
    union. ``keys_of`` derives the numbers to keep of a set, and ``keys`` an array of
    its keys from these, in column ``keys``; by default they are the keys.

    ``component_id`` is the smallest id that links lead to, the own included;
    rows without words link to nothing. ``group`` tells groups apart even if
    ids repeat, and is null for rows without words. Ids may be null, which counts as larger
    than all others, or repeated. Only ``doc_id`` and ``text`` are read.
    """
    spark = docs.sparkSession
    reliable_checkpoints(spark)
    path = run_folder(spark, "overlapping")
    _described(docs, keys_of).write.parquet(path)
    rows = spark.read.parquet(path)
    nodes = (rows.where("n > 0").groupBy("node")
             .agg(F.min("doc_id").alias("least_id"), F.min(F.struct("text_key", "n", "keys")).alias("d")).select("node", "least_id", "d.*"))
    keyed = nodes.select("node", "n", F.explode(F.col("keys") if keys is None else keys).alias("key"))
    shared = keyed.join(keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1"), "key").checkpoint()
    sets = _sets(docs, shared.select("node").distinct().join(nodes.select("node", "text_key"), "node")).checkpoint()
    # the node that meets most others is likely to link with most of them
    meetings = shared.groupBy("node").agg(F.sum("size").alias("met"))
    ranked = shared.join(meetings, "node").select("key", "node", "n", "met")
    hubs = ranked.groupBy("key").agg(F.max(F.struct("met", "node", "n")).alias("hub")).select("key", F.col("hub.node").alias("a"), F.col("hub.n").alias("size_a"))
    pairs = (shared.join(hubs, "key").where(f"a != node and 100 * least(n, size_a) >= {percent} * greatest(n, size_a)")
             .select("a", F.col("node").alias("b")).distinct())
    links = _verified(pairs, sets, percent).checkpoint()
    placed = shared.select("key", "node", "n").join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    apart = placed.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.min("node").alias("least")).where("x != y")
    # nodes that meet under one key mostly meet under many: those keys become one place, named by their smallest node
    met = placed.join(apart.select("key", "least"), "key").select(F.col("least").alias("key"), "node", "n", "component").distinct()
    links = links.union(_across(met, sets, percent)).checkpoint()
    groups = connected_components(links).join(nodes.select("node", "least_id"), "node")
    ids = groups.groupBy("component").agg(F.min("least_id").alias("component_id"))
    found = groups.join(ids, "component").select("node", "component", "component_id")
    return (rows.select("doc_id", "text_key", "n", "node").join(nodes.select("node", "least_id"), "node", "left").join(found, "node", "left")
            .select("doc_id", "text_key", F.col("n").alias("n_shingles"), F.coalesce("component_id", "least_id", "doc_id").alias("component_id"),
                    F.coalesce("component", "node").alias("group")))


def without_copies(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """One document of each of the ``groups`` of ``docs``: that with the smallest id, null being the largest, then the smallest hash of its text.

    Documents without words all stay. Rows that repeat both id and text count
    once. All columns stay as they are. Only rows that may belong to a group of
    several are shuffled.
    """
    groups = groups.withColumn("own", F.when(F.col("group").isNull(), F.struct("doc_id", "text_key"))).drop("component_id", "n_shingles")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("first")
    several = groups.groupBy("group", "own").agg(first, F.count("*").alias("rows")).where("rows > 1")
    members = (groups.join(several.select("group", "own", F.struct("first.doc_id", "first.text_key").alias("stays")), (groups["group"].eqNullSafe(several["group"])) & groups["own"].eqNullSafe(several["own"]))
               .select("doc_id", "text_key", (F.struct("doc_id", "text_key").eqNullSafe(F.col("stays"))).alias("stays")).distinct().checkpoint())
    whole = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))
    known = members.select(F.col("text_key").alias("key"))
    asked = may_be_in(whole, F.col("text"), known, "left_semi").dropDuplicates(["text", "id"])
    gone = members.where("not stays").select("doc_id", "text_key")
    kept = asked.join(gone, (asked["text"] == gone["text_key"]) & asked["id"].eqNullSafe(gone["doc_id"]), "left_anti")
    return may_be_in(whole, F.col("text"), known, "left_anti").select("row.*").union(kept.select("row.*"))

"""Values that spread over the weighted links of a graph until they settle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlens.config import reliable_checkpoints

#: Rounds in one job; each round is one shuffle of at most a value a link.
ROUNDS = 8


def settled(links: DataFrame, start: DataFrame, tolerance: float, difference: Callable[[Column], Column] = F.max) -> DataFrame:
    """``node, value`` with value(b) = start(b) + the sum of share * value(a) over the links ``a, b, share``.

    ``start`` has a row ``node, value`` for every node. The shares must lose a
    part at every step, so that there is one solution: either those that leave
    each node or those that reach it add up to less than 1. Rounds go on until
    ``difference`` of all changes over ``ROUNDS`` of them is within ``tolerance``.
    """
    reliable_checkpoints(links.sparkSession)
    links = links.select(F.col("a").alias("node"), "b", "share").checkpoint()
    start = start.select("node", F.col("value").cast("double").alias("value")).checkpoint()
    now = start
    while True:
        before = now
        for _ in range(ROUNDS):
            arriving = links.join(now, "node").select(F.col("b").alias("node"), (F.col("share") * F.col("value")).alias("value"))
            now = start.union(arriving).groupBy("node").agg(F.sum("value").alias("value"))
        now = now.checkpoint()
        change = F.abs(F.col("value") - F.col("old"))
        moved = now.join(before.withColumnRenamed("value", "old"), "node").agg(difference(change)).first()[0]
        if moved is None or moved <= tolerance:
            return now


def balanced(links: DataFrame, nodes: DataFrame, passed: float, tolerance: float) -> DataFrame:
    """``node, value`` with size * value(b) = given(b) + ``passed`` * the sum of n * value(a) over the links ``a, b, n``.

    ``nodes`` has ``node, size, given`` for each node whose value counts; links to
    others are passed over. Links are the same both ways, and those of a node add up to ``size`` at most, so
    that conjugate gradients, scaled by ``size``, need far fewer rounds than values that
    just spread. No value is further than ``tolerance`` from the solution.
    """
    reliable_checkpoints(links.sparkSession)
    state = nodes.select("node", F.col("size").cast("double").alias("size"), F.lit(0.0).alias("value"), F.col("given").cast("double").alias("rest"),
                         (F.col("given") / F.col("size")).alias("way"))
    state = state.checkpoint()
    while True:
        arriving = links.join(state.select(F.col("node").alias("a"), "way"), "a").groupBy("b").agg(F.sum(F.col("n") * F.col("way")).alias("sum"))
        state = (state.join(arriving.withColumnRenamed("b", "node"), "node", "left")
                 .withColumn("pull", F.col("size") * F.col("way") - passed * F.coalesce("sum", F.lit(0.0))).drop("sum").checkpoint())
        rest, way, pull, size = (F.col(c) for c in ("rest", "way", "pull", "size"))
        off, left, along, mixed, square = state.agg(F.max(F.abs(rest / size)), F.sum(rest * rest / size), F.sum(way * pull), F.sum(rest * pull / size),
                                                    F.sum(pull * pull / size)).first()
        if not off or off <= tolerance * (1 - passed):
            return state.select("node", "value")
        step = left / along
        turn = max(left - 2 * step * mixed + step * step * square, 0.0) / left
        now = rest - step * pull
        state = state.select("node", "size", (F.col("value") + step * way).alias("value"), now.alias("rest"), (now / size + turn * way).alias("way"))

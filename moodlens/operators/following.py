"""The first marked row that comes later, for each row of a sequence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_next(rows: DataFrame, keys: list[str], span: Column, order: str, mark: str, name: str) -> DataFrame:
    """``rows`` with column ``name``: the ``mark`` of the first later row of the same ``keys`` that has one, else null.

    ``order`` must be unique among the rows of a key, and ``span`` a number that
    never falls with it, such as the day. A key's rows are dealt to tasks by
    span, so one key may hold a large part of all rows: a row first looks in its
    own span, then takes the first mark of the next span that has any.
    """
    rows = rows.withColumn("_span", span)
    later = Window.partitionBy(*keys, "_span").orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, -1)
    later_spans = Window.partitionBy(*keys).orderBy(F.col("_span").desc()).rowsBetween(Window.unboundedPreceding, -1)
    spans = (rows.groupBy(*keys, "_span").agg(F.min_by(mark, F.when(F.col(mark).isNotNull(), F.col(order))).alias("_first"))
             .withColumn("_beyond", F.last("_first", ignorenulls=True).over(later_spans)).drop("_first"))
    return (rows.withColumn("_within", F.last(mark, ignorenulls=True).over(later))
            .join(spans, [*keys, "_span"], "left")
            .withColumn(name, F.coalesce("_within", "_beyond")).drop("_span", "_within", "_beyond"))

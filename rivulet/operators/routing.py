"""Row routing, fan-out, merging of differently shaped streams, and repartitioning.

All narrow expressions except ``repartition_rows``, which is the one place a
caller asks for an exchange explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def route(df: DataFrame, cases: Sequence[tuple[str, Column]], default: str, col: str = "route") -> DataFrame:
    """Tag each row with the name of the first case whose predicate holds, else ``default``.

    Every row gets exactly one route; select routes with ``where(col.isin(...))``
    or write them in one pass with ``partitionBy(col)``.
    """
    expr = None
    for name, pred in cases:
        expr = F.when(pred, F.lit(name)) if expr is None else expr.when(pred, F.lit(name))
    return df.withColumn(col, F.lit(default) if expr is None else expr.otherwise(F.lit(default)))


def expand_rows(df: DataFrame, extras: Column, itself: Column, keep: Sequence[str], value: str = "value",
                pos: str = "pos") -> DataFrame:
    """Fan each row out into the rows of array ``extras`` followed by ``itself``, numbered from 0."""
    rows = F.concat(F.coalesce(extras, F.array().cast("array<string>")), F.array(itself))
    return df.select(*keep, F.posexplode(rows).alias(pos, value))


def connect(left: DataFrame, right: DataFrame, left_exprs: Sequence[Column], right_exprs: Sequence[Column],
            side: str = "side", names: tuple[str, str] = ("left", "right")) -> DataFrame:
    """Merge two streams of different shapes: map each side to a common shape, tag it, union."""
    lft = left.select(F.lit(names[0]).alias(side), *left_exprs)
    rgt = right.select(F.lit(names[1]).alias(side), *right_exprs)
    return lft.unionByName(rgt, allowMissingColumns=True)


def repartition_rows(df: DataFrame, n: int, by: Sequence[str] = (), partition_id: Column | None = None) -> DataFrame:
    """Spread rows over ``n`` partitions: by key hash (``by``), by an explicit partition number
    (``partition_id``, a value in ``[0, n)``), or round-robin when neither is given."""
    if partition_id is not None:
        return df.repartitionById(n, partition_id)
    if by:
        return df.repartition(n, *by)
    return df.repartition(n)

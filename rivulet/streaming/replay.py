"""Replay a stored table as a stream, in arrival order, in bounded batches.

A table is cut into slices by ranges of an ordering column. The slices are
committed one after another into a landing folder, and the consumer runs after
each commit and stops, so every slice border is a restart from its checkpoint.
A micro-batch always takes a whole slice: a file source doesn't keep the order
of the files within a slice, and a watermark that moved between two of them
would discard rows as late that are not. The number of slices follows from the
table's size, which keeps micro-batches bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ROWS_PER_SLICE = 50_000_000


def slice_bounds(df: DataFrame, order_col: str, slices: int, rel_error: float = 0.001) -> list[float]:
    """Inner cut points that split ``order_col`` into ``slices`` ordered ranges."""
    if slices <= 1:
        return []
    probs = [i / slices for i in range(1, slices)]
    return sorted(set(df.approxQuantile(order_col, probs, min(rel_error, 0.1 / slices))))


def stage_slices(df: DataFrame, folder: str, order_col: str, bounds: list[float], first: int, last: int) -> None:
    """Commit slices ``first`` to ``last`` (inclusive, 0-based) of ``df`` into ``folder``, in order."""
    edges = [None, *bounds, None]
    for i in range(first, last + 1):
        lo, hi = edges[i], edges[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(order_col) > F.lit(lo))
        if hi is not None:
            cond = cond & (F.col(order_col) <= F.lit(hi))
        df.where(cond).write.mode("append").parquet(folder)


def replay_in_slices(df: DataFrame, folder: str, order_col: str, slices: int, run, most: int = ROWS_PER_SLICE) -> None:
    """Commit ``df`` slice by slice in ``order_col`` order, calling ``run()`` after each commit.

    There are at least ``slices`` slices, and more where one would hold over
    ``most`` rows.
    """
    replay_together([(df, folder)], order_col, slices, run, most=most)


def replay_together(tables: list[tuple[DataFrame, str]], order_col: str, slices: int, run, ahead: int = 0,
                    most: int = ROWS_PER_SLICE) -> None:
    """As ``replay_in_slices``, for several tables and their folders: each commit has a slice of all.

    With ``ahead``, the first table's slices are committed that many runs before those of the others.
    """
    slices = max(slices, *(-(-df.count() // most) for df, _ in tables))
    bounds = [slice_bounds(df, order_col, slices) for df, _ in tables]
    waits = [0, *[ahead] * (len(tables) - 1)]
    for _, folder in tables:  # a stream can start on a folder without rows, but not without the folder
        tables[0][0].sparkSession.createDataFrame([], "none int").write.mode("append").parquet(folder)
    for i in range(max(map(len, bounds)) + 1 + ahead):
        for (df, folder), cuts, wait in zip(tables, bounds, waits):
            if 0 <= i - wait <= len(cuts):
                stage_slices(df, folder, order_col, cuts, i - wait, i - wait)
        run()


def read_landing(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """The landing folder as a stream; a micro-batch takes all that has landed."""
    return spark.readStream.schema(schema).parquet(folder)

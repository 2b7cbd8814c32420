"""Time windows, count windows and rankings over event tables.

Time windows are epoch-aligned and half-open, ``[start, start + size)``, with
times in epoch milliseconds. Empty windows emit nothing.

Sliding windows are computed pane by pane: rows are first aggregated into
panes of ``gcd(size, slide)``, and only the small pane table is fanned out to
the ``size / slide`` windows that contain each pane. That happens after the
panes of neighbouring windows were brought together, so the shuffle stays
proportional to the number of (key, pane) pairs instead of being multiplied by
the window overlap.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.ordered import BLOCK_COLUMN, MAX_BLOCK_ROWS, Blocks, floor_div, over_preceding, running


STRETCH_WINDOWS = 8


def window_start(ts: Column | str, size: int) -> Column:
    """Start of the ``size``-millisecond tumbling window holding ``ts``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return c - F.pmod(c, F.lit(size))


def _partial(kind: str, col: Column, name: str) -> Column:
    return {"count": F.count, "sum": F.sum, "max": F.max, "min": F.min}[kind](col).alias(name)


def _combine(kind: str, name: str) -> Column:
    fn = {"count": F.sum, "sum": F.sum, "max": F.max, "min": F.min}[kind]
    out = fn(F.col(name))
    if kind == "count":
        out = out.cast("long")
    return out.alias(name)


def tumbling(df: DataFrame, ts: str, size: int, keys: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """Aggregate per key and tumbling window; adds ``window_start`` and ``window_end``."""
    return (df.groupBy(*keys, window_start(ts, size).alias("window_start")).agg(*aggs)
            .withColumn("window_end", F.col("window_start") + F.lit(size)))


def window_starts(ts: Column, size: int, slide: int) -> Column:
    """Array of the starts of all sliding windows that contain ``ts``."""
    last = window_start(ts, slide)
    n = -(-size // slide)
    starts = F.array(*[last - F.lit(j * slide) for j in range(n)])
    return F.filter(starts, lambda s: s > ts - F.lit(size))


def sliding(df: DataFrame, ts: str, size: int, slide: int, keys: Sequence[str],
            measures: dict[str, tuple[str, Column]]) -> DataFrame:
    """Decomposable aggregates per key and sliding window, computed through panes.

    ``measures`` maps an output name to ``(kind, column)``, kind being
    ``count``, ``sum``, ``max`` or ``min``.
    """
    pane = gcd(size, slide)
    panes = df.groupBy(*keys, window_start(ts, pane).alias("__pane")).agg(
        *[_partial(kind, col, name) for name, (kind, col) in measures.items()])
    # A stretch of time holds the windows that start in it. Only panes near its end are needed in the next one too.
    stretch = STRETCH_WINDOWS * size
    first = floor_div(window_start(F.col("__pane"), slide) - F.lit((-(-size // slide) - 1) * slide), stretch)
    placed = panes.withColumn("__stretch", F.explode(F.sequence(first, floor_div("__pane", stretch))))
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() * -(-size // slide) // MAX_BLOCK_ROWS))
    fanned = (placed.repartition(tasks, *keys, "__stretch")
              .withColumn("window_start", F.explode(window_starts(F.col("__pane"), size, slide)))
              .where(floor_div("window_start", stretch) == F.col("__stretch")))
    return (fanned.groupBy(*keys, "__stretch", "window_start")
            .agg(*[_combine(kind, name) for name, (kind, _) in measures.items()]).drop("__stretch")
            .withColumn("window_end", F.col("window_start") + F.lit(size)))


def cumulate(df: DataFrame, ts: str, step: int, size: int, keys: Sequence[str],
             measures: dict[str, tuple[str, Column]]) -> DataFrame:
    """Cumulating windows: all steps of a base window share its start and grow by ``step``.

    A row counts in every step that ends after it. Rows are aggregated per
    step slice first; each slice is then fanned out to the steps that include
    it, which is at most ``size / step`` small rows per key.
    """
    if size % step:
        raise ValueError("size must be a multiple of step")
    n = size // step
    # A base window's rows stay together from here on, in tasks of a bounded number of rows.
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // MAX_BLOCK_ROWS))
    placed = df.withColumn("window_start", window_start(ts, size)).repartition(tasks, *keys, "window_start")
    slices = placed.groupBy(*keys, "window_start", window_start(ts, step).alias("__slice")).agg(
        *[_partial(kind, col, name) for name, (kind, col) in measures.items()])
    base = F.col("window_start")
    idx = ((F.col("__slice") - base) / F.lit(step)).cast("int")
    ends = F.transform(F.sequence(idx + 1, F.lit(n)), lambda j: base + j * F.lit(step))
    fanned = slices.withColumn("window_end", F.explode(ends))
    return fanned.groupBy(*keys, "window_start", "window_end").agg(
        *[_combine(kind, name) for name, (kind, _) in measures.items()])


def top_n(df: DataFrame, partition: Sequence[str], order: Sequence[Column], n: int,
          rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows per partition in ``order``, numbered from 1.

    Spark limits each partition to ``n`` rows before the shuffle
    (``WindowGroupLimit``), so a window with many items moves little data.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def sessions(df: DataFrame, keys: Sequence[str], ts: str, gap: int, tiebreak: str,
             block: int | Blocks | None = None) -> DataFrame:
    """Gap sessions per key: consecutive rows (in ``ts`` order) at most ``gap`` apart merge.

    Adds ``session_start`` (first ``ts`` of the row's session). Computed with
    blocked scans, so a hot key is spread over many tasks.
    """
    order = [ts, tiebreak]
    blocks = block if isinstance(block, Blocks) else Blocks(ts, block)
    with_prev = over_preceding(df, keys, order, 1, {"__prev_ts": lambda w: F.lag(ts, 1).over(w)}, blocks,
                               keep_block=True)
    starts = with_prev.withColumn(
        "__start", F.when(F.col("__prev_ts").isNull() | (F.col(ts) - F.col("__prev_ts") > gap), F.col(ts)))
    out = running(starts, keys, order, {"session_start": ("max", F.col("__start"))}, BLOCK_COLUMN)
    return out.drop("__prev_ts", "__start")


def row_numbers(df: DataFrame, keys: Sequence[str], seq: str, name: str = "rn",
                block_size: int | None = None, keep_block: bool = False) -> DataFrame:
    """Number each key's rows 1, 2, ... in ``seq`` order (blocked, skew-safe)."""
    return running(df, keys, [seq], {name: ("count", F.lit(1))}, Blocks(seq, block_size), keep_block=keep_block)


def count_tumble(df: DataFrame, keys: Sequence[str], seq: str, n: int, aggs: Sequence[Column],
                 block_size: int | None = None) -> DataFrame:
    """Aggregate each complete group of ``n`` consecutive rows per key; the tail is dropped.

    Adds ``group_no`` (1, 2, ...). ``aggs`` run over the rows of one group.
    """
    numbered = row_numbers(df, keys, seq, "__rn", block_size)
    grouped = numbered.withColumn("group_no", F.floor((F.col("__rn") - 1) / F.lit(n)).cast("long") + 1)
    return (grouped.groupBy(*keys, "group_no").agg(F.count(F.lit(1)).alias("__size"), *aggs)
            .where(F.col("__size") == n).drop("__size"))

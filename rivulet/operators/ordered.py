"""Ordered per-key computations that stay parallel when one key is hot.

A plain ``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to
one task. When a single user or account holds a third of a 100 TB table, that
task never finishes. The helpers here split each key's rows into *blocks* of
bounded size along the ordering (a range of ``seq`` or of event time), so the
heavy lifting is always partitioned by ``(key, block)``:

* ``running`` computes prefix aggregates (count, sum, max, min, first, last) in
  two levels: per-block partial aggregates and a prefix over the small table
  of blocks give one *carry* row per block, which is unioned ahead of the
  block's rows; one window over ``(key, block)`` then finishes the job. The
  rows themselves are shuffled once.
* ``over_preceding`` evaluates window functions whose frame reaches at most
  ``k`` rows back (``lag``, ``rowsBetween(-k, 0)``). Each block receives the
  last ``k`` rows before it as *ghost* rows, so frames that cross a block edge
  see the same rows as on one long partition. The ghosts are found with a
  top-k per block, which Spark limits before the shuffle.
* ``over_time_range`` does the same for frames that reach a fixed time span
  back, with time-aligned blocks of at least that span.

With no keys, a block is a slice of the global order, so global running values
(watermarks, a running leader) never collapse into one partition either.
Block widths come from the data (``block_size_for``: at most about a million
rows per block even if one key owned every row, and enough blocks for every
core when there are no keys) or are given explicitly, e.g. tiny in tests so
that block edges are exercised. Blocks sized from the data cut only the keys
that have more rows than fit one block: everybody else's few rows stay
together, and need no carry or ghost rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

SEQ_BLOCK = 1 << 20
TIME_BLOCK_MS = 1_000
MAX_BLOCK_ROWS = 1 << 20
BLOCKS_PER_CORE = 4

_BLK = "__blk"
_GHOST = "__ghost"


def floor_div(col: Column | str, n: int) -> Column:
    """Integer floor division by a positive constant, exact for negative values too."""
    c = F.col(col) if isinstance(col, str) else col
    return ((c - F.pmod(c, F.lit(n))) / F.lit(n)).cast("long")


def seq_block(col: str = "seq", size: int = SEQ_BLOCK) -> Column:
    return floor_div(col, size)


def time_block(col: str = "ts", size_ms: int = TIME_BLOCK_MS) -> Column:
    return floor_div(col, size_ms)


def block_size_for(df: DataFrame, order_col: str, min_size: int = 1, max_rows: int = MAX_BLOCK_ROWS,
                   spread: bool = True, blocks_per_core: int = BLOCKS_PER_CORE) -> int:
    """A block width along ``order_col`` (a sequence number or epoch time) sized from the data.

    Narrow enough that a block would hold at most ``max_rows`` rows even if
    one key owned every row at the usual density. With ``spread`` (for
    scans without keys, whose only parallelism is the blocks) also narrow
    enough for about ``blocks_per_core`` blocks per core.

    Density is taken where most rows are: between the first and last
    hundredth. A few rows with a wrong date then get blocks of their own
    instead of stretching everybody else's. One small aggregate is collected;
    call it on a stored table, where it reads a single column.
    """
    return _rows_and_size(df, order_col, min_size, max_rows, spread, blocks_per_core)[1]


def _rows_and_size(df: DataFrame, order_col: str, min_size: int, max_rows: int = MAX_BLOCK_ROWS, spread: bool = True,
                   blocks_per_core: int = BLOCKS_PER_CORE) -> tuple[int, int]:
    n, ends = df.agg(F.count(F.col(order_col)), F.percentile_approx(order_col, [0.01, 0.99], 1000)).first()
    if not n:
        return 0, max(min_size, 1)
    span = int(ends[1]) - int(ends[0]) + 1
    size = max(1, (max_rows * span) // n)
    if spread:
        cores = df.sparkSession.sparkContext.defaultParallelism
        size = min(size, math.ceil(span / max(1, cores * blocks_per_core)))
    return n, max(min_size, size)


UNCUT = -(1 << 63)


def busy_keys(df: DataFrame, keys: Sequence[str], max_rows: int) -> list[int]:
    """Hashes of the keys with more than ``max_rows`` rows. There is at most one for each ``max_rows`` rows of ``df``."""
    counts = df.groupBy(F.xxhash64(*keys).alias("key")).agg(F.count(F.lit(1)).alias("n"))
    return [row["key"] for row in counts.where(F.col("n") > max_rows).select("key").collect()]


class Blocks:
    """Blocks along ``col`` of width ``size``; ``size=None`` sizes them from the data.

    A given ``size`` cuts the rows of every key. Otherwise only keys with more rows than fit a
    block are cut, and the rows of any other key are all in block ``UNCUT``.
    """

    def __init__(self, col: str, size: int | None = None, min_size: int = 1) -> None:
        self.col, self.size, self.min_size = col, size, min_size
        self.busy: list[int] | None = None
        self.tasks: int | None = None

    def width(self, df: DataFrame) -> int:
        """The width for scans with keys, where every key is cut."""
        return self.size or block_size_for(df, self.col, self.min_size, spread=False)

    def sized(self, df: DataFrame, keys: Sequence[str]) -> "Blocks":
        """These blocks with a size, for reuse when ``df`` is the stored table behind a derived one."""
        if self.size is not None:
            return self
        # Without keys all rows of a block meet in a task, and some tasks get several blocks.
        most = MAX_BLOCK_ROWS if keys else MAX_BLOCK_ROWS // 4
        rows, size = _rows_and_size(df, self.col, self.min_size, most, spread=not keys)
        found = Blocks(self.col, size, self.min_size)
        found.tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // most))
        if keys:
            found.busy = busy_keys(df, keys, MAX_BLOCK_ROWS) if rows > MAX_BLOCK_ROWS else []
        return found

    def column(self, df: DataFrame, keys: Sequence[str]) -> Column:
        sized = self.sized(df, keys)
        number = floor_div(self.col, sized.size)
        if sized.busy is None:
            return number
        return F.when(F.xxhash64(*keys).isin(sized.busy), number).otherwise(F.lit(UNCUT))

    def cut(self, keys: Sequence[str]) -> Column:
        """As ``is_cut`` for sized blocks, by the key alone, so that Spark applies it before any shuffle by key."""
        return F.lit(True) if self.busy is None else F.xxhash64(*keys).isin(self.busy)

    def gather(self, df: DataFrame, part: Sequence[str]) -> DataFrame:
        """``df`` with the rows of each key and block together, in tasks of about a million rows if their number is known."""
        return df.repartition(self.tasks, *part) if self.tasks else df


BLOCK_COLUMN = _BLK


def is_cut() -> Column:
    """Whether a row's key can have rows in other blocks."""
    return ~F.col(_BLK).eqNullSafe(F.lit(UNCUT))


def _with_block(df: DataFrame, block: "Column | Blocks | str", keys: Sequence[str]) -> tuple[DataFrame, Blocks, Column]:
    """``df`` with the block number in ``__blk``, the blocks as far as they are known, and which rows' keys are cut.

    Passing the name ``BLOCK_COLUMN`` reuses the block column a previous scan
    kept (``keep_block=True``); its rows are then already partitioned by
    (key, block), so Spark does not shuffle them again.
    """
    if isinstance(block, str):
        if block != _BLK:
            raise ValueError(f"a block given by name must be {_BLK!r}")
        return df, Blocks(_BLK), is_cut()
    if isinstance(block, Blocks):
        block = block.sized(df, keys)
        return df.withColumn(_BLK, block.column(df, keys)), block, block.cut(keys)
    return df.withColumn(_BLK, block), Blocks(_BLK), F.lit(True)


def null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``cols`` where NULL equals NULL, keeping the left side's copies of those columns."""
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in cols else F.col(c) for c in right.columns])
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(renamed[f"__r_{c}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__r_{c}" for c in cols])


def _order_cols(order: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in order]


def running(df: DataFrame, keys: Sequence[str], order: Sequence[str],
            aggs: dict[str, tuple[str, Column]], block: "Column | Blocks | str", exclusive: bool = False,
            keep_block: bool = False) -> DataFrame:
    """Add per-key running aggregates in ``order``.

    ``aggs`` maps an output name to ``(kind, column)`` with kind one of
    ``count`` (non-NULL values), ``sum``, ``max``, ``min``, ``first`` and
    ``last`` (value of the first or last row in order, NULL included). The
    frame runs from the key's first row to the current row, or to the row
    before it when ``exclusive``. ``block`` must never decrease along
    ``order`` within a key.

    Each block gets one extra *carry* row, placed before its rows, holding the
    aggregate of all earlier blocks of the key; a single window over
    ``(key, block)`` then yields the running values. The carry rows come from
    a small table (partial aggregates per block and a prefix over blocks), so
    the rows themselves are shuffled once.
    """
    keys, order = list(keys), list(order)
    d, placed, cut = _with_block(df, block, keys)
    part = keys + [_BLK]
    okey = F.struct(*_order_cols(order))

    value, partial, carry_fn, window_fn = {}, {}, {}, {}
    for name, (kind, col) in aggs.items():
        if kind == "count":
            value[name] = F.when(col.isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long")
            partial[name], carry_fn[name], window_fn[name] = F.count(col), F.sum, F.sum
        elif kind in ("sum", "max", "min"):
            agg = {"sum": F.sum, "max": F.max, "min": F.min}[kind]
            value[name] = col
            partial[name], carry_fn[name], window_fn[name] = agg(col), agg, agg
        elif kind == "first":
            value[name] = col
            partial[name] = F.min_by(F.struct(col.alias("v")), okey)
            carry_fn[name], window_fn[name] = F.first, F.first
        elif kind == "last":
            value[name] = col
            partial[name] = F.max_by(F.struct(col.alias("v")), okey)
            carry_fn[name], window_fn[name] = F.last, F.last
        else:
            raise ValueError(f"unknown running aggregate {kind!r}")

    blocks = d.where(cut).groupBy(*part).agg(F.count(F.lit(1)).alias("__p__n"),
                                  *[p.alias(f"__pa_{n}") for n, p in partial.items()])
    wb = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(_BLK) \
        .rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select(*part, F.sum("__p__n").over(wb).alias("__c__n"), *[
        carry_fn[n](F.col(f"__pa_{n}")).over(wb).alias(f"__v_{n}") for n in aggs])
    carry_rows = carried.where(F.col("__c__n") > 0).select(
        *part, *[(F.col(f"__v_{n}.v") if aggs[n][0] in ("first", "last") else F.col(f"__v_{n}")).alias(f"__v_{n}")
                 for n in aggs], F.lit(0).alias("__real"))
    real_rows = d.select("*", *[value[n].alias(f"__v_{n}") for n in aggs], F.lit(1).alias("__real"))
    both = placed.gather(real_rows.unionByName(carry_rows, allowMissingColumns=True), part)

    hi = -1 if exclusive else Window.currentRow
    w = Window.partitionBy(*part).orderBy(F.col("__real"), *_order_cols(order)) \
        .rowsBetween(Window.unboundedPreceding, hi)
    out = both
    for name, (kind, _) in aggs.items():
        val = window_fn[name](F.col(f"__v_{name}")).over(w)
        if kind == "count":
            val = F.coalesce(val, F.lit(0)).cast("long")
        out = out.withColumn(name, val)
    out = out.where(F.col("__real") == 1).drop("__real", *[f"__v_{n}" for n in aggs])
    return out if keep_block else out.drop(_BLK)


def over_preceding(df: DataFrame, keys: Sequence[str], order: Sequence[str], k: int,
                   exprs: dict[str, Callable[[WindowSpec], Column]], block: "Column | Blocks | str",
                   keep_block: bool = False) -> DataFrame:
    """Add window columns whose frames reach at most ``k`` rows back.

    Each entry of ``exprs`` receives the window spec partitioned by key and
    ordered by ``order`` and returns a column, e.g.
    ``lambda w: F.lag("ts", 2).over(w)`` or
    ``lambda w: F.sum("ts").over(w.rowsBetween(-3, 0))``.
    Results equal those over one partition per key.
    """
    keys, order = list(keys), list(order)
    d, placed, cut = _with_block(df, block, keys)
    part = keys + [_BLK]
    cols = [c for c in df.columns if c != _BLK]
    desc = Window.partitionBy(*part).orderBy(*[F.col(c).desc() for c in order])
    tails = (d.where(cut).withColumn("__rn", F.row_number().over(desc)).where(F.col("__rn") <= k)
             .groupBy(*part).agg(F.collect_list(F.struct(*[F.col(c) for c in cols])).alias("__tail")))
    # The k rows before a block lie in at most k earlier non-empty blocks.
    wb = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(_BLK).rowsBetween(-k, -1)
    carried = tails.select(*part, F.flatten(F.collect_list("__tail").over(wb)).alias("__prev"))
    carried = carried.select(
        *part,
        F.expr(f"""slice(array_sort(__prev, (a, b) -> case
                    when struct({', '.join('a.' + c for c in order)}) < struct({', '.join('b.' + c for c in order)}) then -1
                    when struct({', '.join('a.' + c for c in order)}) > struct({', '.join('b.' + c for c in order)}) then 1
                    else 0 end),
                  greatest(size(__prev) - {k} + 1, 1), {k})""").alias("__prev"))
    ghosts = (carried.select(F.col(_BLK), F.explode("__prev").alias("__g"))
              .select(*[F.col("__g").getField(c).alias(c) for c in cols], F.col(_BLK))
              .withColumn(_GHOST, F.lit(True)))
    real = d.select(*cols, _BLK).withColumn(_GHOST, F.lit(False))
    both = placed.gather(real.unionByName(ghosts), part)
    w = Window.partitionBy(*part).orderBy(*_order_cols(order))
    out = both
    for name, fn in exprs.items():
        out = out.withColumn(name, fn(w))
    out = out.where(~F.col(_GHOST)).drop(_GHOST)
    return out if keep_block else out.drop(_BLK)


def over_time_range(df: DataFrame, keys: Sequence[str], ts: str, span: int,
                    exprs: dict[str, Callable[[WindowSpec], Column]], block_size: int | None = None,
                    tiebreak: Sequence[str] = ()) -> DataFrame:
    """Add window columns whose frames reach at most ``span`` back in ``ts``.

    Blocks are time-aligned slices of ``block_size >= span``; each row is also
    copied as a ghost into the next block when it lies within ``span`` of that
    block's start. ``exprs`` receive a window spec partitioned by key and
    ordered by ``ts`` (then ``tiebreak``); range frames use ``ts`` itself.
    """
    if block_size is None:
        block_size = block_size_for(df, ts, min_size=span, spread=not keys)
    if block_size < span:
        raise ValueError("block_size must be at least the frame span")
    keys = list(keys)
    blk = floor_div(ts, block_size)
    next_start = (blk + 1) * F.lit(block_size)
    targets = F.when(F.col(ts) >= next_start - F.lit(span),
                     F.array(F.struct(blk.alias("b"), F.lit(False).alias("g")),
                             F.struct((blk + 1).alias("b"), F.lit(True).alias("g")))) \
        .otherwise(F.array(F.struct(blk.alias("b"), F.lit(False).alias("g"))))
    d = (df.withColumn("__t", F.explode(targets))
         .withColumn(_BLK, F.col("__t.b")).withColumn(_GHOST, F.col("__t.g")).drop("__t"))
    w = Window.partitionBy(*keys, _BLK).orderBy(F.col(ts), *[F.col(c) for c in tiebreak])
    out = d
    for name, fn in exprs.items():
        out = out.withColumn(name, fn(w))
    return out.where(~F.col(_GHOST)).drop(_BLK, _GHOST)

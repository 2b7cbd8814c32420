"""Watermarks and late rows on tables, in arrival order.

The watermark before a row is the largest event time among rows that arrived
earlier, minus a delay. It is a global running maximum over the arrival
order, computed with a blocked scan (``rivulet.operators.ordered.running``),
so it never needs a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.ordered import Blocks, running


def with_watermark_columns(df: DataFrame, delay: int, ts: str = "ts", seq: str = "seq",
                           block_size: int | None = None) -> DataFrame:
    """Add ``wm_before`` (NULL for the first row) and ``wm_after`` in ``seq`` order."""
    out = running(df, [], [seq], {"__max_before": ("max", F.col(ts))}, Blocks(seq, block_size),
                  exclusive=True)
    return (out.withColumn("wm_before", F.col("__max_before") - F.lit(delay))
            .withColumn("wm_after", F.greatest(F.col("__max_before"), F.col(ts)) - F.lit(delay))
            .drop("__max_before"))


def mark_late(df: DataFrame, size: int, delay: int, lateness: int, ts: str = "ts", seq: str = "seq",
              block_size: int | None = None) -> DataFrame:
    """Add ``window_start`` (tumbling, ``size`` ms), ``wm_before`` and ``late``.

    A row is late when the watermark before it has reached its window's end
    plus the allowed ``lateness``: its window has been finalised and dropped.
    """
    out = with_watermark_columns(df, delay, ts, seq, block_size) \
        .withColumn("window_start", F.col(ts) - F.pmod(F.col(ts), F.lit(size)))
    late = F.coalesce(F.col("wm_before") >= F.col("window_start") + F.lit(size + lateness), F.lit(False))
    return out.withColumn("late", late)


def behind_watermark(df: DataFrame, delay: int, ts: str = "ts", seq: str = "seq",
                     block_size: int | None = None) -> DataFrame:
    """Add ``behind``: the row's event time is earlier than the watermark before it."""
    out = with_watermark_columns(df, delay, ts, seq, block_size)
    return out.withColumn("behind", F.coalesce(F.col(ts) < F.col("wm_before"), F.lit(False)))


def longest_delay(df: DataFrame, ts: str = "ts", seq: str = "seq") -> int:
    """The longest time by which a row's event time lies behind an earlier arrival's; 0 if none does.

    A stream's watermark has to stay further behind than this to drop no row.
    """
    late = with_watermark_columns(df, 0, ts, seq).agg(F.max(F.col("wm_before") - F.col(ts))).first()[0]
    return max(late or 0, 0)

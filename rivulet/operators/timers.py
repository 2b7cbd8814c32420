"""Timers that are armed again by the first row after they fired.

Each firing depends on the one before, yet a key's history need not pass
through one task: a block of it turns the last firing before the block into
the last firing that the block arms. These maps are found for all blocks in
parallel, chained over the small table of blocks, and then every block lists
its own firings. Firings that start from different rows soon coincide, so a
block's map has few entries.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.fold import KeyedProcess, keyed_fold
from rivulet.operators.ordered import Blocks, is_cut, null_safe_join


def _last_firings(times: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray]:
    """Which firing is a block's last, by the row that arms its first: up to row time ``until``, it is ``last``."""
    after = np.searchsorted(times, times + period, "right")
    reach = min(int(after[0]) + 1, len(times))  # a timer from before the block fires before that row
    row = np.where(after < len(times), after, np.arange(len(times)))
    while (row[row] != row).any():
        row = row[row]
    last = times[row[:reach]] + period
    ends = np.append(np.flatnonzero(last[1:] != last[:-1]), reach - 1)
    return times[ends], last[ends]


def _firings(times: np.ndarray, period: int, before: float) -> np.ndarray:
    """Firings armed by a block's rows after the firing at ``before``; NaN if there was none."""
    following = np.searchsorted(times, times + period, "right").tolist()
    armed, at = [], 0 if np.isnan(before) else int(np.searchsorted(times, int(before), "right"))
    while at < len(times):
        armed.append(at)
        at = following[at]
    return times[armed] + period


class _Chain(KeyedProcess):
    """The last firing before each of a key's blocks."""

    def process(self, key, before, row, timers):
        place = 0 if before is None else bisect_right(row["__until"], before)
        last = int(row["__last"][place]) if place < len(row["__last"]) else before
        return last, [(*key, row["__blk"], before)]


def firings(df: DataFrame, keys: Sequence[str], ts: str, period: int, block: Blocks) -> DataFrame:
    """Per key, ``fire_ts``: ``period`` after the first row, then after the first row later than the last firing."""
    keys = list(keys)
    part = [*keys, "__blk"]
    times = (df.withColumn("__blk", block.column(df, keys)).groupBy(*part)
             .agg(F.sort_array(F.collect_set(ts)).alias("__times")))
    types = ", ".join(f"`{name}` {kind}" for name, kind in times.select(*part).dtypes)

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            maps = [_last_firings(np.asarray(t), period) for t in batch.pop("__times")]
            yield batch.assign(__until=[until for until, _ in maps], __last=[last for _, last in maps])

    def fire(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_firings(np.asarray(t), period, b) for t, b in zip(batch["__times"], batch["__before"].astype(float))]
            yield batch[keys].assign(fire_ts=found)

    # Only a key whose rows are cut into blocks has firings before a block.
    cut, whole = times.where(is_cut()), times.where(~is_cut()).withColumn("__before", F.lit(None).cast("long"))
    maps = cut.mapInPandas(summarise, f"{types}, __until array<long>, __last array<long>")
    entries = keyed_fold(maps, keys, ["__blk"], _Chain, f"{types}, __before long")
    key_types = ", ".join(f"`{name}` {kind}" for name, kind in times.select(*keys).dtypes)
    return (null_safe_join(cut, entries, part).unionByName(whole).mapInPandas(fire, f"{key_types}, fire_ts array<long>")
            .withColumn("fire_ts", F.explode("fire_ts")))

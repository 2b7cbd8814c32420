"""Stream-style joins on tables: window, interval, versioned-rule and external-lookup joins.

* ``interval_join`` adds a time bucket to the equi-join key. A hot key is then
  split over as many join tasks as its time range has buckets, instead of one.
* ``version_intervals`` turns a last-write-wins control stream into validity
  intervals ``[valid_from, valid_to)``; ``attach_versions`` joins facts to the
  version in effect at their time. The interval table is broadcast only after
  its row count has been checked; beyond the limit Spark plans a shuffle join
  on the equality keys.
* ``async_enrich`` calls an external service from each task with a bounded
  number of calls in flight and a per-call timeout.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator, Sequence
from threading import Event, Thread

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.ordered import floor_div

BROADCAST_ROW_LIMIT = 1_000_000

log = logging.getLogger(__name__)


def small_enough(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most ``max_rows + 1``)."""
    return df.limit(max_rows + 1).count() <= max_rows


def maybe_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only when the row count is proven small."""
    return F.broadcast(df) if small_enough(df, max_rows) else df


def interval_join(left: DataFrame, right: DataFrame, on: Sequence[tuple[str, str]], l_ts: str, r_ts: str,
                  lo: int, hi: int, bucket: int | None = None) -> DataFrame:
    """Pairs with equal keys and ``l_ts + lo <= r_ts <= l_ts + hi`` (both bounds inclusive).

    ``on`` lists (left column, right column) equality pairs. Right rows fall
    in one time bucket; left rows are copied to the (at most two) buckets
    their range touches, so every pair is found exactly once.
    """
    size = bucket or max(hi - lo, 1)
    r = right.withColumn("__bucket", floor_div(r_ts, size))
    span = F.sequence(floor_div(F.col(l_ts) + F.lit(lo), size), floor_div(F.col(l_ts) + F.lit(hi), size))
    lft = left.withColumn("__bucket", F.explode(span))
    cond = (lft["__bucket"] == r["__bucket"]) & r[r_ts].between(lft[l_ts] + F.lit(lo), lft[l_ts] + F.lit(hi))
    for lc, rc in on:
        cond = cond & (lft[lc] == r[rc])
    return lft.join(r, cond, "inner").drop(lft["__bucket"]).drop(r["__bucket"])


def version_intervals(rules: DataFrame, names: Sequence[str], payload: Sequence[str],
                      version: str = "rule_id", ts: str = "ts") -> DataFrame:
    """Validity intervals of a last-write-wins control stream.

    At time ``t`` the version in effect for a name is its row with the largest
    ``version`` among rows with ``ts <= t``. Returns one row per name and
    change point: ``names``, ``valid_from``, ``valid_to`` (NULL: open end),
    ``version`` and ``payload`` columns. Meant for small control tables.
    """
    names = list(names)
    best = F.max(F.struct(F.col(version).alias(version), *[F.col(c).alias(c) for c in payload]))
    upto = (Window.partitionBy(*names) if names else Window.partitionBy()).orderBy(ts) \
        .rangeBetween(Window.unboundedPreceding, 0)
    points = (rules.select(*names, ts, best.over(upto).alias("__v"))
              .dropDuplicates([*names, ts]))
    nxt = (Window.partitionBy(*names) if names else Window.partitionBy()).orderBy(ts)
    return points.select(*names, F.col(ts).alias("valid_from"), F.lead(ts).over(nxt).alias("valid_to"),
                         F.col(f"__v.{version}").alias(version), *[F.col(f"__v.{c}").alias(c) for c in payload])


def in_effect(ts: Column, intervals: DataFrame) -> Column:
    """Condition: ``ts`` lies in an interval row of ``intervals``."""
    return (ts >= intervals["valid_from"]) & (intervals["valid_to"].isNull() | (ts < intervals["valid_to"]))


def attach_versions(facts: DataFrame, intervals: DataFrame, fact_ts: str, on: Sequence[tuple[Column, str]],
                    how: str = "inner", max_broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join facts to the versions in effect at ``fact_ts`` whose columns equal the given fact columns.

    ``on`` lists (fact column expression, interval column) equality pairs.
    """
    iv = maybe_broadcast(intervals, max_broadcast_rows)
    cond = in_effect(facts[fact_ts], iv)
    for fact_col, iv_col in on:
        cond = cond & (fact_col == iv[iv_col])
    return facts.join(iv, cond, how)


def async_enrich(df: DataFrame, lookup: Callable[[dict], str | None], out_col: str, schema: str,
                 capacity: int = 20, timeout_s: float = 10.0, ordered: bool = True,
                 failures=None) -> DataFrame:
    """Add ``out_col`` from an external ``lookup`` called concurrently inside each task.

    At most ``capacity`` calls are waited for at a time in each task. A call
    that raises or runs past ``timeout_s``, counted from its own start, yields
    NULL and is added to the ``failures`` accumulator; others go on meanwhile.
    Rows are never dropped or repeated; with ``ordered`` the output keeps the
    input order of each task.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            calls = _Calls(lookup, pdf.to_dict("records"), capacity, timeout_s)
            calls.finish()
            for i, problem in calls.problems:
                log.warning("lookup failed for row %d: %s", i, problem)
                if failures is not None:
                    failures.add(1)
            out = pdf.copy()
            out[out_col] = calls.results
            yield out if ordered else out.iloc[calls.settled]

    return df.mapInPandas(run, schema)


class _Calls:
    """Lookups of one batch of rows, made by ``capacity`` threads that take the next row as soon as they are free.

    Threads share no lock, which would cost more than a quick lookup. Who removes a row's start
    from ``started``, its caller or the one who finds that it has timed out, settles the row.
    """

    def __init__(self, lookup: Callable[[dict], str | None], records: list[dict], capacity: int, timeout_s: float) -> None:
        self.lookup, self.capacity, self.timeout_s = lookup, capacity, timeout_s
        self.waiting = enumerate(records)
        self.results: list[str | None] = [None] * len(records)
        self.settled: list[int] = []
        self.problems: list[tuple[int, object]] = []
        self.started: dict[int, float] = {}
        self.over = Event()

    def finish(self) -> None:
        """Return when every row has its answer or has timed out."""
        for _ in range(min(self.capacity, len(self.results))):
            if len(self.settled) < len(self.results):
                self._start()
        while len(self.settled) < len(self.results):
            now = time.monotonic()
            starts = list(self.started.items())
            for i, start in starts:
                if now - start >= self.timeout_s and self.started.pop(i, None) is not None:
                    self._settle(i, None, "timed out")
                    # A hung call keeps its thread, which ends with the worker, but not its place among the calls.
                    self._start()
            self.over.wait(max(0.001, min((start for _, start in starts), default=now) + self.timeout_s - now))

    def _start(self) -> None:
        Thread(target=self._call, daemon=True).start()

    def _settle(self, i: int, value: str | None, problem: object) -> None:
        self.results[i] = value
        if problem is not None:
            self.problems.append((i, problem))
        self.settled.append(i)

    def _call(self) -> None:
        for i, record in self.waiting:
            self.started[i] = time.monotonic()
            value = problem = None
            try:
                value = self.lookup(record)
            except Exception as error:
                problem = error
            if self.started.pop(i, None) is None:
                return
            self._settle(i, value, problem)
        if len(self.settled) == len(self.results):
            self.over.set()

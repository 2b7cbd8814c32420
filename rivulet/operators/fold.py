"""User logic per key in order, with keyed state, event-time timers and hooks.

``keyed_fold`` hash-partitions rows by key, sorts each partition by key and
order, and streams the sorted rows through ``mapInPandas``. A key's state
lives only while its rows pass by, so memory per task is one key's state,
never a whole group; state and timers carry across Arrow batches.

This is the form for true recurrences, where each step depends on the
previous state in a way no associative scan captures (a state machine, a
threshold chain, a timer chain). Every row of one key goes through one task
in order, which is what such logic requires.

Timers are event-time timers on the fold's time column: before a row with
time ``t`` is processed, all of the key's timers earlier than ``t`` fire in
time order; the remaining timers fire when the key's rows end.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


class KeyedProcess:
    """Override the hooks you need; every hook returns the output rows (tuples) it emits."""

    def open(self) -> None:
        """Called once per task before any row."""

    def start_key(self, key: tuple) -> Any:
        """Initial state of a key."""
        return None

    def process(self, key: tuple, state: Any, row: Any, timers: "Timers") -> tuple[Any, Iterable[tuple]]:
        """Handle one row; return the new state and the rows to emit."""
        return state, ()

    def on_timer(self, key: tuple, state: Any, when: int, timers: "Timers") -> tuple[Any, Iterable[tuple]]:
        """Handle a fired timer; return the new state and the rows to emit."""
        return state, ()

    def finish_key(self, key: tuple, state: Any) -> Iterable[tuple]:
        """Called after a key's last row and timers; returns the rows to emit."""
        return ()

    def close(self) -> Iterable[tuple]:
        """Called once per task after the last row."""
        return ()


class Timers:
    """Event-time timers of the current key; equal times collapse into one timer."""

    def __init__(self) -> None:
        self._heap: list[int] = []
        self._set: set[int] = set()

    def register(self, when: int) -> None:
        if when not in self._set:
            self._set.add(when)
            heapq.heappush(self._heap, when)

    def delete(self, when: int) -> None:
        if when in self._set:
            self._set.discard(when)
            self._heap.remove(when)
            heapq.heapify(self._heap)

    def pending(self) -> bool:
        return bool(self._heap)

    def pop_before(self, t: int | None) -> Iterator[int]:
        while self._heap and (t is None or self._heap[0] < t):
            when = heapq.heappop(self._heap)
            self._set.discard(when)
            yield when


def keyed_fold(df: DataFrame, keys: Sequence[str], order: Sequence[str],
               make_process: Callable[[], KeyedProcess], schema: str, time_col: str | None = None,
               num_partitions: int | None = None) -> DataFrame:
    """Run ``make_process()`` per task over each key's rows in ``order``; returns the emitted rows."""
    keys, order = list(keys), list(order)
    parts = df.repartition(num_partitions, *keys) if num_partitions else df.repartition(*keys)
    ordered = parts.sortWithinPartitions(*[F.col(c) for c in keys + order])
    columns = df.columns
    key_idx = [columns.index(k) for k in keys]
    time_idx = columns.index(time_col) if time_col else None
    out_names = DataType.fromDDL(schema).names

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        proc = make_process()
        proc.open()
        current: tuple | None = None
        state: Any = None
        timers = Timers()

        def fire(upto: int | None, out: list) -> None:
            nonlocal state
            for when in timers.pop_before(upto):
                state, rows = proc.on_timer(current, state, when, timers)
                out.extend(rows)

        for pdf in batches:
            out: list[tuple] = []
            for row in pdf.itertuples(index=False, name=None):
                key = tuple(row[i] for i in key_idx)
                if key != current:
                    if current is not None:
                        fire(None, out)
                        out.extend(proc.finish_key(current, state))
                    current, timers = key, Timers()
                    state = proc.start_key(key)
                if time_idx is not None:
                    fire(row[time_idx], out)
                state, rows = proc.process(current, state, _Row(columns, row), timers)
                out.extend(rows)
            if out:
                yield pd.DataFrame.from_records(out, columns=out_names)
        tail: list[tuple] = []
        if current is not None:
            fire(None, tail)
            tail.extend(proc.finish_key(current, state))
        tail.extend(proc.close())
        if tail:
            yield pd.DataFrame.from_records(tail, columns=out_names)

    return ordered.mapInPandas(run, schema)


class _Row:
    """Read-only access to a row's fields by name or attribute."""

    __slots__ = ("_cols", "_values")

    def __init__(self, cols: list[str], values: tuple) -> None:
        self._cols, self._values = cols, values

    def __getitem__(self, name: str) -> Any:
        return self._values[self._cols.index(name)]

    def __getattr__(self, name: str) -> Any:
        try:
            return self._values[self._cols.index(name)]
        except ValueError:
            raise AttributeError(name) from None

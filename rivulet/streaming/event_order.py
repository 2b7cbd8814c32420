"""Keyed stream jobs that see rows in order of event time and act when something stays away.

Rows arrive roughly, not exactly, in order of event time. ``in_event_order``
holds rows in list state until the watermark has passed them, and then hands
each key's rows in order to the job's rules. Rules remember rows in a second
list and can name a time by which they act if nothing else has happened by
then: a payment that didn't come, a wait that is over.

Nothing depends on where micro-batches are cut or how far the watermark jumps
between them, so a job can be stopped and restarted anywhere. The watermark's
delay must be longer than any row is late; Spark drops rows behind it.
"""

from __future__ import annotations

from collections import defaultdict, namedtuple
from collections.abc import Iterable, Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import StructType

from rivulet.streaming.jobs import run_foreach_batch
from rivulet.streaming.stored import Parts

EVENT_TIME = "event_time"


class EventRules:
    """What a job does with the rows of one key. ``kept`` is the list of rows it remembers, as tuples.

    ``kept_schema`` describes those tuples and ``output`` the rows that the hooks return.
    """

    kept_schema: str
    output: str

    def order(self, row: Row) -> tuple:
        """Sort key of rows; it must begin with the event time."""
        return row.ts, row.seq

    def row(self, key: tuple, kept: list[tuple], row: Row) -> Iterable[tuple]:
        """Handle the next row; change ``kept`` in place."""
        return ()

    def due(self, kept: list[tuple]) -> int | None:
        """The time from which ``overdue`` has to act, or None. Rows before that time are handled first."""
        return None

    def overdue(self, key: tuple, kept: list[tuple]) -> Iterable[tuple]:
        """Act on the time that ``due`` named. Afterwards, ``due`` must name a later one or None."""
        return ()


class _EventOrder(StatefulProcessor):
    """Holds the rows of one part of the keys, and what the rules remember of each key in it.

    A request to the state store takes much longer than handling a row, so no key has a state of
    its own: what is stored begins with the key, and is told apart once rows are due.
    """

    def __init__(self, rules: EventRules, schema: StructType) -> None:
        self.rules, self.schema = rules, schema
        self.kept_schema = StructType([schema[0], *StructType.fromDDL(rules.kept_schema)])
        self.make = Row(*schema.names)
        self.made = Row(*StructType.fromDDL(rules.output).names)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", self.schema)
        self.kept = handle.getListState("kept", self.kept_schema)
        self.acted = set()

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        firsts = []
        for some in batched(rows, 10_000):
            self.waiting.appendList([tuple(row[name] for name in self.schema.names) for row in some])
            firsts.append(min(row.ts for row in some))
        self.handle.registerTimer(min(firsts))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        if key in self.acted:  # by another timer that expired in this micro-batch
            return iter(())
        self.acted.add(key)
        passed = timerValues.getCurrentWatermarkInMs()
        ready, rest = defaultdict(list), []
        for row in map(lambda stored: self.make(*stored), self.waiting.get()):
            if row.ts <= passed:
                ready[row[0]].append(row)
            else:
                rest.append(row)
        before = [tuple(row) for row in self.kept.get()]
        kept = defaultdict(list)
        for owner, *row in before:
            kept[owner].append(tuple(row))
        out = []
        for owner in {**kept, **ready}:
            for row in sorted(ready.get(owner, ()), key=self.rules.order):
                self._act((owner,), kept[owner], row.ts, out)
                out.extend(self.rules.row((owner,), kept[owner], row))
            self._act((owner,), kept[owner], passed, out)
        after = [(owner, *row) for owner, own in kept.items() for row in own]
        if ready:
            _store(self.waiting, [tuple(row) for row in rest])
        if after != before:
            _store(self.kept, after)
        times = [*(row.ts for row in rest), *(due for own in kept.values() if (due := self.rules.due(own)) is not None)]
        if times:
            self.handle.registerTimer(min(times))
        return iter([self.made(*row) for row in out])

    def _act(self, key, kept: list[tuple], now: int, out: list) -> None:
        while (due := self.rules.due(kept)) is not None and due <= now:
            out.extend(self.rules.overdue(key, kept))

    def close(self) -> None:
        return None


def _store(state, rows: list[tuple]) -> None:
    if rows:
        state.put(rows)
    else:
        state.clear()


def timed(stream: DataFrame, delay_ms: int, ts_ms: str = "ts") -> DataFrame:
    """The stream with a watermark on its time in milliseconds, which stays at most ``delay_ms`` behind.

    A union of timed streams goes by the slowest of them.
    """
    return stream.withColumn(EVENT_TIME, F.timestamp_millis(ts_ms)).withWatermark(EVENT_TIME, f"{delay_ms} milliseconds")


def in_event_order(stream: DataFrame, key: str, rules: EventRules, parts: int = 4096) -> DataFrame:
    """Apply ``rules`` to each key's rows in order of event time.

    ``stream`` comes from ``timed`` and has its time in ``ts``. Start the query
    within ``rocksdb_state``. Keys are dealt by hash to ``parts`` parts, which have
    a state each; a started job needs to keep that number.
    """
    fields = [field for field in stream.schema if field.name != EVENT_TIME]
    schema = StructType(sorted(fields, key=lambda field: field.name != key))
    return stream.withColumn("key_part", F.pmod(F.hash(key), F.lit(parts))).groupBy("key_part").transformWithState(
        statefulProcessor=_EventOrder(rules, schema), outputStructType=rules.output, outputMode="Append", timeMode="EventTime")


def run_in_event_order(stream: DataFrame, key: str, rules: EventRules, folder: str, delay_ms: int,
                       outputs: dict[str, str] | None = None) -> None:
    """As ``in_event_order`` for very many keys or very busy ones; results go to ``folder``, a table per output.

    Rows that wait, and what the rules remember, are stored tables. Spark sorts the rows that are
    due by key and time, and a task passes through them, so no key's rows are held in memory and no
    key needs requests to a state store. No row may be ``delay_ms`` or more behind the latest one before it.
    """
    spark, outputs = stream.sparkSession, outputs or {"results": "true"}
    names, output = stream.columns, StructType.fromDDL(rules.output)
    waiting = Parts(spark, f"{folder}/waiting", ", ".join(f"`{name}` {kind}" for name, kind in stream.dtypes))
    held = f"`{key}` {stream.schema[key].dataType.simpleString()}, kept array<{StructType.fromDDL(rules.kept_schema).simpleString()}>"
    memory = Parts(spark, f"{folder}/memory", held)
    results = {name: Parts(spark, f"{folder}/{name}", rules.output) for name in outputs}
    schema = StructType.fromDDL(f"result {output.simpleString()}, {held}")

    def add(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where("ts is not null").unionByName(waiting.part(batch_id - 1))
        latest = rows.agg(F.max("ts")).first()[0]
        passed = -2**63 if latest is None else latest - delay_ms
        waiting.put(rows.where(F.col("ts") > passed), batch_id)
        due = rows.where(F.col("ts") <= passed).unionByName(memory.part(batch_id - 1), allowMissingColumns=True)
        # What is remembered of a key has no time and comes first.
        ordered = due.repartition(key).sortWithinPartitions(key, "ts")
        acted = ordered.mapInArrow(lambda batches: _apply(batches, key, names, rules, passed, schema), schema).persist()
        for name, takes in outputs.items():
            results[name].put(acted.where("result is not null").select("result.*").where(takes), batch_id)
        memory.put(acted.where("kept is not null").drop("result"), batch_id)
        acted.unpersist()

    run_foreach_batch(stream, add, f"{folder}/_checkpoint")


def _apply(batches: Iterable[pa.RecordBatch], key: str, names: list[str], rules: EventRules, passed: int,
           schema: StructType) -> Iterator[pa.RecordBatch]:
    """Results of the rules, and what they remember of each key after the time ``passed``, from rows sorted by key and time."""
    make, output, fields = namedtuple("Event", names), schema["result"].dataType.names, schema["kept"].dataType.elementType.names
    place, arrow = names.index(key), to_arrow_schema(schema)

    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(batch.column("kept").to_pylist(), *(batch.column(name).to_pylist() for name in names))

    def act(owner: tuple, kept: list[tuple], now: int) -> Iterator[tuple]:
        while (due := rules.due(kept)) is not None and due <= now:
            yield from rules.overdue(owner, kept)

    def found() -> Iterator[dict]:
        for value, own in groupby(rows(), lambda row: row[place + 1]):
            owner, kept = (value,), []
            for _, same_time in groupby(own, lambda row: row[names.index("ts") + 1]):
                same_time = list(same_time)
                if same_time[0][0] is not None:
                    kept = [tuple(row[field] for field in fields) for row in same_time[0][0]]
                    continue
                for event in sorted((make(*row[1:]) for row in same_time), key=rules.order):
                    for result in (*act(owner, kept, event.ts), *rules.row(owner, kept, event)):
                        yield {"result": dict(zip(output, result))}
            for result in act(owner, kept, passed):
                yield {"result": dict(zip(output, result))}
            if kept:
                yield {key: value, "kept": [dict(zip(fields, row)) for row in kept]}

    for some in batched(found(), 10_000):
        yield pa.RecordBatch.from_pylist(list(some), schema=arrow)

"""What a stream knows about each key right now: recent readings, and counts per item.

State here is updated in place as rows arrive; nothing waits for a watermark.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

STATUS = "car_id long, last_ts long, speed int, distance double, recent_speed double"


class RecentReadings(StatefulProcessor):
    """Keeps each car's ``most`` latest readings by time, in list state, and reports them after each batch.

    Of several readings of one time the first to arrive counts. One that is
    older than all kept ones changes nothing, so copies and late rows do no harm.
    """

    def __init__(self, most: int = 10) -> None:
        self.most = most
        self.made = Row("car_id", "last_ts", "speed", "distance", "recent_speed")

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.recent = handle.getListState("recent", "ts long, speed int, distance double")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        before = [tuple(row) for row in self.recent.get()]
        recent = {row[0]: (-1, *row) for row in before}
        for row in rows:  # in no order within a batch
            if row.ts not in recent or row.seq < recent[row.ts][0]:
                recent[row.ts] = row.seq, row.ts, row.speed, row.distance
            if len(recent) > 100 * self.most:
                recent = self._latest(recent)
        kept = [row[1:] for row in self._latest(recent).values()]
        if kept != before:
            self.recent.put(kept)
        speeds = [speed for _, speed, _ in kept if speed is not None]
        yield self.made(key[0], *kept[-1], sum(speeds) / len(speeds) if speeds else None)

    def _latest(self, recent: dict[int, tuple]) -> dict[int, tuple]:
        return {ts: recent[ts] for ts in sorted(recent)[-self.most:]}

    def close(self) -> None:
        return None


def fleet_status(readings: DataFrame) -> DataFrame:
    """Each car's latest reading and mean speed of its last ten, for all cars with new readings. Update mode."""
    return readings.select("car_id", "seq", "ts", "speed", "distance").groupBy("car_id").transformWithState(
        statefulProcessor=RecentReadings(), outputStructType=STATUS, outputMode="Update", timeMode="None")


class ItemCounts(StatefulProcessor):
    """Counts each key's rows per item, in map state that stores many items in one value.

    A request to the state store takes much longer than counting a row, so an item isn't stored
    alone: a key's items are dealt by hash to parts of about ``most`` items at the most. Most keys
    have one part. A batch reads and writes the parts whose items it brings, and deals all of a
    key's items anew only when they have outgrown their parts. ``read_map_state`` returns them singly.
    """

    def __init__(self, most: int = 1000) -> None:
        self.most = most

    def init(self, handle: StatefulProcessorHandle) -> None:
        # ``parts`` and ``size``, the numbers of the key's parts and items, are kept current in part 0.
        self.counts = handle.getMapState("counts", "part int", "item array<string>, n array<long>, parts int, size long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        new = Counter()
        for row in rows:
            for item, n in zip(row.item, row.n):
                new[item] += n
        first, parts, size = self._stored(0)
        changed = {0: first}
        for item, n in new.items():
            part = self._part_of(item, parts)
            if part not in changed:
                changed[part] = self._stored(part)[0]
            size += item not in changed[part]
            changed[part][item] = changed[part].get(item, 0) + n
        if size > parts * self.most:
            known = [changed[part] if part in changed else self._stored(part)[0] for part in range(parts)]
            while size > parts * self.most:
                parts *= 2
            changed = {part: {} for part in range(parts)}
            for counts in known:
                for item, n in counts.items():
                    changed[self._part_of(item, parts)][item] = n
        for part, counts in changed.items():
            self.counts.updateValue((part,), (list(counts), list(counts.values()), parts, size))
        return iter(())

    def _stored(self, part: int) -> tuple[dict[str | None, int], int, int]:
        if not self.counts.containsKey((part,)):
            return {}, 1, 0
        items, counts, parts, size = self.counts.getValue((part,))
        return dict(zip(items, counts)), parts, size

    def _part_of(self, item: str | None, parts: int) -> int:
        return crc32((item or "").encode()) % parts if parts > 1 else 0

    def close(self) -> None:
        return None


def _counted(batches: Iterator[pa.RecordBatch], size: int = 64 << 20) -> Iterator[pa.RecordBatch]:
    """Counts of ``key`` and ``item`` in every ``size`` bytes of rows: a row per key, with its items and their counts."""

    def counted() -> Iterator[pa.RecordBatch]:
        pairs = pa.Table.from_batches(waiting).group_by(["key", "item"]).aggregate([([], "count_all")])
        lists = pairs.group_by("key").aggregate([("item", "list"), ("count_all", "list")])
        yield from lists.select(["key", "item_list", "count_all_list"]).rename_columns(["key", "item", "n"]).to_batches(max_chunksize=1000)

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(batch.nbytes for batch in waiting) >= size:
            yield from counted()
            waiting.clear()
    if waiting:
        yield from counted()


def count_items(stream: DataFrame, key: str, item: str) -> DataFrame:
    """A job without output, whose state counts the rows per ``key`` and ``item``.

    Rows of a micro-batch are counted before they reach the state, which takes them one by one.
    A key's items are dealt to up to eight tasks for it, so that a busy key is no task's alone.
    """
    kind = stream.schema[key].dataType.simpleString()
    rows = stream.select(F.col(key).alias("key"), F.col(item).alias("item")).repartition("key", F.pmod(F.hash("item"), F.lit(8)))
    counts = rows.mapInArrow(_counted, f"key {kind}, item array<string>, n array<long>").withColumnRenamed("key", key)
    return counts.groupBy(key).transformWithState(
        statefulProcessor=ItemCounts(), outputStructType="none int", outputMode="Update", timeMode="None")


def read_map_state(spark: SparkSession, checkpoint: str, name: str) -> DataFrame:
    """The entries of a job's map state as last committed: ``key``, ``user_map_key`` and ``user_map_value``.

    Counts that ``count_items`` stores together come back as an entry per item, with ``item`` and ``n``.
    The list states of ``in_event_order`` come back as an entry per row, with ``key`` and ``list_element``.
    """
    stored = spark.read.format("statestore").option("stateVarName", name).load(checkpoint)
    if stored.schema["key"].dataType.names == ["key_part"]:
        return stored.withColumn("key", F.struct(f"list_element.{stored.schema['list_element'].dataType.names[0]}"))
    if "user_map_key" not in stored.columns or stored.schema["user_map_key"].dataType.names != ["part"]:
        return stored
    items = F.explode(F.arrays_zip("user_map_value.item", "user_map_value.n"))
    return stored.withColumn("__entry", items).withColumns({
        "user_map_key": F.struct("__entry.item"), "user_map_value": F.struct("__entry.n")}).drop("__entry")

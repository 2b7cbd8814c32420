"""Sinks into external systems: search index, key-value hash and list, batched writers,
keyed topics and relational tables.

Each sink shapes the payload with native expressions and hands it to a client
created inside the task (``make_client``), so no connection object is
shipped from the driver. Clients follow small protocols:

* search index: ``bulk(index, docs)``;
* key-value store: ``hset(name, pairs)`` and ``lpush(key, values)``;
* batched writer: ``write(rows, flush_id)``, where ``flush_id`` is stable for
  the same rows on a retry, so a writer can make flushes idempotent;
* every client: ``close()``.

``FolderStore`` is a client that keeps everything as files in a shared folder.
It lets the jobs run and be read back where no such service is reachable; the
network transports themselves are the deployment's own clients.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Iterable

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class FolderStore:
    """Search-index, key-value and batch-writer client backed by JSON-lines files.

    Files are written under a temporary name and renamed, and are named by
    task partition and flush number, so a retried task replaces its own files
    instead of adding to them. Batched writers flush a few rows at a time, so
    the flushes of a client share one file, a line each, which takes the name
    of the first and appears when the client is closed.
    """

    def __init__(self, folder: str) -> None:
        scheme, _, path = folder.rpartition("://")
        if scheme not in ("", "file"):
            raise ValueError(f"FolderStore needs a mounted folder, not {folder}")
        self.folder = path.removeprefix("file:")
        ctx = TaskContext.get()
        self.part = ctx.partitionId() if ctx is not None else 0
        self.seq = 0
        self.sent = None

    def _write(self, area: str, name: str, records: Iterable[dict]) -> None:
        target_dir = os.path.join(self.folder, area)
        os.makedirs(target_dir, exist_ok=True)
        tmp = os.path.join(target_dir, f".{name}.{uuid.uuid4().hex}.tmp")
        with open(tmp, "w", encoding="utf-8") as out:
            for rec in records:
                out.write(json.dumps(rec, ensure_ascii=False) + "\n")
        os.replace(tmp, os.path.join(target_dir, f"{name}.jsonl"))

    def _next(self) -> str:
        self.seq += 1
        return f"part-{self.part:05d}-{self.seq:012d}"

    def bulk(self, index: str, docs: list[str]) -> None:
        self._write(f"index={index}", self._next(), ({"doc": d} for d in docs))

    def hset(self, name: str, pairs: list[tuple[str, str | None]]) -> None:
        self._write(f"hash={name}", self._next(), ({"field": k, "value": v} for k, v in pairs))

    def lpush(self, key_values: list[tuple[str, str]]) -> None:
        """Push values to the front of their lists, in the given order."""
        self._write("lists", self._next(), ({"key": k, "value": v} for k, v in key_values))

    def write(self, rows: list[dict], flush_id: str) -> None:
        if self.sent is None:
            target_dir = os.path.join(self.folder, "batches")
            os.makedirs(target_dir, exist_ok=True)
            self.target = os.path.join(target_dir, f"{flush_id}.jsonl")
            self.sent = open(os.path.join(target_dir, f".{flush_id}.{uuid.uuid4().hex}.tmp"), "w", encoding="utf-8")
        self.sent.write(json.dumps({"flush_id": flush_id, "rows": rows}, ensure_ascii=False) + "\n")

    def close(self) -> None:
        if self.sent is not None:
            self.sent.close()
            os.replace(self.sent.name, self.target)
            self.sent = None


def sink_search_index(df: DataFrame, make_client: Callable[[], object], index: str, field: str, value: str,
                      bulk_size: int = 500) -> None:
    """Send one document per row, ``{<field>: <value>}`` as compact JSON, in bulk requests.

    Documents carry no id, so repeats stay repeated documents.
    """
    docs = df.select(F.to_json(F.create_map(F.col(field), F.col(value))).alias("doc"))

    def send(rows) -> None:
        client = make_client()
        batch: list[str] = []
        for row in rows:
            batch.append(row.doc)
            if len(batch) >= bulk_size:
                client.bulk(index, batch)
                batch = []
        if batch:
            client.bulk(index, batch)
        client.close()

    docs.foreachPartition(send)


def read_search_index(spark: SparkSession, folder: str, index: str) -> DataFrame:
    return spark.read.schema("doc string").json(os.path.join(folder, f"index={index}"))


def sink_kv_hash(df: DataFrame, make_client: Callable[[], object], name: str, field: str, value: str,
                 seq: str, batch_size: int = 1000) -> None:
    """Set ``field := value`` in one hash for every row, as overwriting writes in ``seq`` order leave it.

    Only the last write per field survives overwriting writes, so the
    value with the largest ``seq`` per field is computed first (a partial
    aggregation) and written once per field.
    """
    last = df.groupBy(field).agg(F.max_by(F.col(value), F.col(seq)).alias("__value"))

    def send(rows) -> None:
        client = make_client()
        pairs: list[tuple[str, str | None]] = []
        for row in rows:
            pairs.append((row[0], row[1]))
            if len(pairs) >= batch_size:
                client.hset(name, pairs)
                pairs = []
        if pairs:
            client.hset(name, pairs)
        client.close()

    last.select(field, "__value").foreachPartition(send)


def read_kv_hash(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema("field string, value string").json(os.path.join(folder, f"hash={name}"))


def sink_kv_list(df: DataFrame, make_client: Callable[[], object], key: str, value: str, seq: str,
                 batch_size: int = 1000) -> None:
    """Push every row's ``value`` onto the front of the list under ``key``, in ``seq`` order.

    Pushes to one list must happen in order, so each key's rows go to one
    task, sorted by ``seq``; different keys push in parallel.
    """
    ordered = df.select(key, value, seq).repartition(key).sortWithinPartitions(key, seq)

    def send(rows) -> None:
        client = make_client()
        batch: list[tuple[str, str]] = []
        for row in rows:
            batch.append((row[0], row[1]))
            if len(batch) >= batch_size:
                client.lpush(batch)
                batch = []
        if batch:
            client.lpush(batch)
        client.close()

    ordered.foreachPartition(send)


def read_kv_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Lists pushed through ``FolderStore``, newest first: ``key, values``.

    Push order is the file order, then the line order within a file.
    """
    raw = spark.read.schema("key string, value string").json(os.path.join(folder, "lists"))
    located = raw.select("key", "value", F.input_file_name().alias("__file"),
                         F.monotonically_increasing_id().alias("__line"))
    return located.groupBy("key").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("__file", "__line", "value")), asc=False),
                    lambda s: s["value"]).alias("values"))


def sink_batched(df: DataFrame, make_client: Callable[[], object], size: int = 10, batch_id: int = 0) -> None:
    """Hand rows to a writer in flushes of ``size`` rows; the last flush of a task may be shorter.

    Each flush is named by (batch, partition, flush number), so a retried task
    rewrites the same flushes and nothing is delivered twice. No rows stay
    buffered after a task, so a restart cannot lose a buffered tail.
    """
    cols = df.columns

    def send(rows) -> None:
        client = make_client()
        part = TaskContext.get().partitionId()
        buffer: list[dict] = []
        flushes = 0
        for row in rows:
            buffer.append({c: row[c] for c in cols})
            if len(buffer) == size:
                client.write(buffer, f"batch-{batch_id:08d}-part-{part:05d}-flush-{flushes:08d}")
                flushes, buffer = flushes + 1, []
        if buffer:
            client.write(buffer, f"batch-{batch_id:08d}-part-{part:05d}-flush-{flushes:08d}")
        client.close()

    df.foreachPartition(send)


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The rows that ``FolderStore`` received from ``sink_batched``."""
    return spark.read.schema(f"rows array<struct<{schema}>>").json(os.path.join(folder, "batches")).selectExpr("inline(rows)")


def sink_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 1000,
              mode: str = "append") -> None:
    """Plain INSERTs of every row into a relational table, sent in JDBC batches."""
    df.write.mode(mode).option("batchsize", batch_size).jdbc(url, table, properties=properties or {})


def sink_keyed_log(df: DataFrame, folder: str, key: str, value: str, batch_id: int) -> None:
    """Append ``key``/``value`` records of one batch to a keyed log (a compacted topic stand-in).

    A batch is written to its own folder in overwrite mode, so replaying the
    batch after a failure replaces it instead of repeating it.
    """
    df.select(F.col(key).alias("key"), F.col(value).alias("value")) \
        .write.mode("overwrite").parquet(os.path.join(folder, f"batch_id={batch_id}"))


def read_keyed_log_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The latest value per key of a keyed log: later batches replace earlier ones."""
    log = spark.read.parquet(folder)
    return log.groupBy("key").agg(F.max_by("value", "batch_id").alias("value"))


def sink_kafka(df: DataFrame, servers: str, topic: str, key: str | None, value: str) -> None:
    """Append string records to a Kafka topic (at least once). Needs the Spark Kafka connector."""
    cols = [F.col(value).cast("string").alias("value")]
    if key is not None:
        cols.insert(0, F.col(key).cast("string").alias("key"))
    df.select(*cols).write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()


def csv_key_value(df: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Records for a keyed topic: ``key`` and the row's ``fields`` as one CSV text value."""
    return df.select(F.col(key).cast("string").alias("key"), F.to_csv(F.struct(*fields)).alias("value"))

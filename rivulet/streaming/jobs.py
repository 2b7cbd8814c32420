"""Structured Streaming forms of the jobs: windowed counts, archives, keyed state.

Every query keeps its progress and state in a checkpoint folder, so it can
be stopped at any point and started again from where it left off; file sinks
commit a micro-batch's files only together with its checkpoint entry, so a
restart neither loses nor repeats output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.ordered import floor_div


def windowed_counts(stream: DataFrame, key: str, ts_ms: str, size_ms: int, delay_ms: int) -> DataFrame:
    """Per key and tumbling event-time window, the row count; rows with a NULL key are not counted.

    Rows with a NULL key are grouped too and dropped only from the output, by
    a test on an aggregate: a filter on the key itself would be pushed below
    the watermark, and those rows would no longer move event time forward. In
    append mode a window is emitted once, when the watermark passes its end.
    """
    timed = stream.withColumn("__event_time", F.timestamp_millis(ts_ms)) \
        .withWatermark("__event_time", f"{delay_ms} milliseconds")
    counted = timed.groupBy(key, F.window("__event_time", f"{size_ms} milliseconds").alias("__w")) \
        .agg(F.count(F.lit(1)).alias("cnt"), F.count(key).alias("__keyed"))
    return counted.where(F.col("__keyed") > 0).select(
        key, F.unix_millis("__w.start").alias("window_start"), F.unix_millis("__w.end").alias("window_end"), "cnt")


def run_to_files(df: DataFrame, path: str, checkpoint: str, mode: str = "append",
                 partition_by: list[str] | None = None, fmt: str = "parquet") -> None:
    """Process everything available now into files, then stop; progress stays in ``checkpoint``."""
    writer = (df.writeStream.format(fmt).option("path", path).option("checkpointLocation", checkpoint)
              .outputMode(mode).trigger(availableNow=True))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.start().awaitTermination()


def run_to_noop(df: DataFrame, checkpoint: str, mode: str = "update") -> None:
    """Process everything available now into a discarding sink, keeping state in ``checkpoint``."""
    (df.writeStream.format("noop").option("checkpointLocation", checkpoint).outputMode(mode)
     .trigger(availableNow=True).start().awaitTermination())


def run_foreach_batch(df: DataFrame, handler, checkpoint: str, mode: str = "append") -> None:
    """Process everything available now through ``handler(batch_df, batch_id)``.

    Handlers write idempotently per ``batch_id`` (for example one folder per
    batch in overwrite mode), so a replayed batch replaces its earlier output.
    """
    (df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).outputMode(mode)
     .trigger(availableNow=True).start().awaitTermination())


def run_to_outputs(df: DataFrame, folder: str, outputs: dict[str, str], mode: str = "append") -> None:
    """Process everything available now into one folder of files per output, then stop.

    ``outputs`` names each output, with a condition on the rows it takes. A micro-batch
    has a folder of its own in each, which a repeated batch replaces. Progress
    and state stay in ``folder/_checkpoint``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        for name, takes in outputs.items():
            batch.where(takes).write.mode("overwrite").parquet(f"{folder}/{name}/batch_id={batch_id}")
        batch.unpersist()

    run_foreach_batch(df, write, f"{folder}/_checkpoint", mode)


def read_state(spark: SparkSession, checkpoint: str, operator_id: int = 0) -> DataFrame:
    """The latest committed state of a stateful operator: one row per state key (``key``, ``value``)."""
    return spark.read.format("statestore").option("operatorId", operator_id).load(checkpoint)


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


class rocksdb_state:
    """Context manager: queries started inside keep keyed state in RocksDB (needed by
    ``transformWithStateInPandas``; it also spills to disk). The session's previous
    setting is restored on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    def __enter__(self) -> "rocksdb_state":
        self.previous = self.spark.conf.get(STATE_PROVIDER_KEY, None)
        self.spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)
        return self

    def __exit__(self, *exc) -> None:
        if self.previous is None:
            self.spark.conf.unset(STATE_PROVIDER_KEY)
        else:
            self.spark.conf.set(STATE_PROVIDER_KEY, self.previous)


def deduplicated_records(stream: DataFrame) -> DataFrame:
    """Drop redelivered records: those with a partition and offset seen before, however long ago.

    A watermark would bound the memory of seen offsets, but would also discard
    records that arrive late for the first time. Keep the state in RocksDB.
    """
    return stream.dropDuplicates(["msg_partition", "msg_offset"])


def interval_join_stream(left: DataFrame, right: DataFrame, keys: tuple[str, str], times: tuple[str, str],
                         lo_ms: int, hi_ms: int, delay_ms: int) -> DataFrame:
    """Pairs of rows with equal keys whose right time lies ``lo_ms`` to ``hi_ms`` after the left one.

    Both sides have watermarks, so rows that can find no more partners leave the state. The join
    key has a time bucket, as in ``rivulet.operators.joins.interval_join``: a row meets only the
    rows of its key from about its own time, and a busy key is spread over the tasks.
    """
    delay = f"{delay_ms} milliseconds"
    size = max(hi_ms - lo_ms, 1)
    span = F.sequence(floor_div(F.col(times[0]) + lo_ms, size), floor_div(F.col(times[0]) + hi_ms, size))
    left = left.withColumn("__left_time", F.timestamp_millis(times[0])).withWatermark("__left_time", delay) \
        .withColumn("__left_bucket", F.explode(span))
    right = right.withColumn("__right_time", F.timestamp_millis(times[1])).withWatermark("__right_time", delay) \
        .withColumn("__right_bucket", floor_div(times[1], size))
    near = F.expr(f"__right_time between __left_time + interval {lo_ms / 1000} seconds and __left_time + interval {hi_ms / 1000} seconds")
    same = (left[keys[0]] == right[keys[1]]) & (F.col("__left_bucket") == F.col("__right_bucket"))
    return left.join(right, same & near).drop("__left_time", "__right_time", "__left_bucket", "__right_bucket")


def top_n_stream(stream: DataFrame, item: str, ts_ms: str, size_ms: int, slide_ms: int, n: int,
                 delay_ms: int) -> DataFrame:
    """Streaming top-``n`` items per sliding window, ties by item, in append mode.

    Two chained stateful aggregations: counts per (window, item), then per
    window the first ``n`` of the sorted (count, item) list. Each window is
    emitted once, after the watermark passes its end. Rows with a NULL item
    move the watermark but are not counted.
    """
    timed = stream.withColumn("__event_time", F.timestamp_millis(ts_ms)) \
        .withWatermark("__event_time", f"{delay_ms} milliseconds")
    counts = timed.groupBy(F.window("__event_time", f"{size_ms} milliseconds", f"{slide_ms} milliseconds")
                           .alias("__w"), item) \
        .agg(F.count(F.lit(1)).alias("cnt"), F.count(item).alias("__keyed"))
    ranked = counts.where(F.col("__keyed") > 0).groupBy("__w").agg(
        F.slice(F.sort_array(F.collect_list(F.struct((-F.col("cnt")).alias("neg"), F.col(item).alias("item")))),
                1, n).alias("__top"))
    return ranked.select(F.unix_millis("__w.start").alias("window_start"), F.unix_millis("__w.end").alias("window_end"),
                         F.posexplode("__top").alias("__pos", "__t")).select(
        "window_start", "window_end", (F.col("__pos") + 1).alias("rank"), F.col("__t.item").alias(item),
        (-F.col("__t.neg")).alias("cnt"))

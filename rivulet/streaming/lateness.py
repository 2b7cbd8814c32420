"""Windowed counts with allowed lateness on a stream, with late rows diverted to a side output.

Spark's watermark only moves between micro-batches and drops late rows
silently. Here each micro-batch classifies its rows itself:

* the watermark before a row is the largest event time of all earlier rows
  minus the delay: the high-water mark of earlier batches (kept per batch id,
  so a replayed batch reads the same value) combined with a running maximum
  over the batch in arrival order;
* a row whose window ended more than the allowed lateness before that
  watermark is diverted to the side output;
* the other rows add count deltas, stored per hour of window start;
* windows that got new rows after they closed, or that closed in this batch,
  are emitted with their total so far, reading only the hours that the
  lateness could still reach before this batch.

Every batch writes its outputs into folders named by batch id in overwrite
mode, so a replay after a failure replaces them. Micro-batches must follow each
other in arrival order; where they are cut then makes no difference.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.lateness import mark_late
from rivulet.streaming.jobs import run_foreach_batch

HOUR = 3_600_000


class LateCountsSink:
    """Folders of one allowed-lateness job: ``late``, ``deltas``, ``emitted`` and ``marks``."""

    def __init__(self, spark: SparkSession, folder: str, key: str, size: int, delay: int, lateness: int) -> None:
        self.spark, self.folder, self.key = spark, folder, key
        self.size, self.delay, self.lateness = size, delay, lateness

    def path(self, area: str, *parts: str) -> str:
        return os.path.join(self.folder, area, *parts)

    def _previous_mark(self, batch_id: int) -> int | None:
        """The high-water mark after the latest earlier batch (marks are cumulative)."""
        try:
            marks = self.spark.read.parquet(self.path("marks"))
        except AnalysisException:
            return None
        return marks.where(F.col("batch_id") < batch_id).agg(F.max("high")).first()[0]

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        prev_high = self._previous_mark(batch_id)
        batch = batch.persist()
        marked = mark_late(batch, self.size, self.delay, self.lateness)
        if prev_high is not None:
            carried = F.lit(prev_high - self.delay)
            wm = F.greatest(F.col("wm_before"), carried)
            marked = marked.withColumn("wm_before", wm).withColumn(
                "late", F.coalesce(wm >= F.col("window_start") + F.lit(self.size + self.lateness), F.lit(False)))
        marked = marked.persist()
        marked.where("late").drop("late").write.mode("overwrite").parquet(self.path("late", f"batch_id={batch_id}"))
        deltas = (marked.where(~F.col("late") & F.col(self.key).isNotNull())
                  .groupBy(self.key, "window_start").agg(F.count(F.lit(1)).alias("delta"))
                  .withColumn("hour", F.col("window_start") - F.pmod("window_start", F.lit(HOUR))))
        deltas.write.mode("overwrite").partitionBy("hour").parquet(self.path("deltas", f"batch_id={batch_id}"))
        highs = [h for h in (prev_high, marked.agg(F.max("ts")).first()[0]) if h is not None]
        high = max(highs) if highs else None
        self.spark.createDataFrame([(high,)], "high long").write.mode("overwrite") \
            .parquet(self.path("marks", f"batch_id={batch_id}"))
        if high is not None:
            self._emit(batch_id, deltas, None if prev_high is None else prev_high - self.delay, high - self.delay)
        marked.unpersist()
        batch.unpersist()

    def _emit(self, batch_id: int, deltas: DataFrame, wm_before: int | None, wm_after: int) -> None:
        """Totals of windows that closed in this batch or got rows after closing."""
        end = F.col("window_start") + F.lit(self.size)
        closed_now = (end <= F.lit(wm_after)) & (F.lit(wm_before).isNull() | (end > F.lit(wm_before)))
        touched_closed = end <= F.lit(wm_after)
        recent = self.spark.read.parquet(self.path("deltas"))
        if wm_before is not None:  # older windows closed before and can't have got rows since
            oldest = wm_before - self.size - self.lateness
            recent = recent.where(F.col("hour") >= F.lit(oldest - oldest % HOUR))
        totals = recent.groupBy(self.key, "window_start").agg(F.sum("delta").alias("cnt"))
        updated = deltas.where(touched_closed).select(self.key, "window_start")
        due = totals.where(closed_now).select(self.key, "window_start").unionByName(updated).distinct()
        emitted = due.join(totals, [self.key, "window_start"]).select(
            self.key, "window_start", end.alias("window_end"), F.col("cnt").cast("long").alias("cnt"))
        emitted.write.mode("overwrite").parquet(self.path("emitted", f"batch_id={batch_id}"))

    def final_counts(self) -> DataFrame:
        """Each window's count after all its allowed late updates."""
        deltas = self.spark.read.parquet(self.path("deltas"))
        return deltas.groupBy(self.key, "window_start").agg(F.sum("delta").cast("long").alias("cnt")) \
            .select(self.key, "window_start", (F.col("window_start") + F.lit(self.size)).alias("window_end"), "cnt")

    def diverted(self) -> DataFrame:
        return self.spark.read.parquet(self.path("late"))


def run_late_counts(stream: DataFrame, sink: LateCountsSink, checkpoint: str) -> None:
    """Process what is available through ``sink`` and stop; progress stays in ``checkpoint``."""
    run_foreach_batch(stream, sink.handle, checkpoint)

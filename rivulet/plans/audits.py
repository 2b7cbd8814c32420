"""Data-quality audits over sequenced events, repartitioning, a load test and chained SQL.

The audits check what a producer that numbers its events per key promises:
consecutive numbers (no loss, no duplicates), and, once events are windowed,
gap-free windows whose maxima never fall, with every event in exactly the
expected number of sliding windows. All checks are aggregates or blocked
scans, so skewed keys are spread over many tasks.
"""

from __future__ import annotations

import logging
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.joins import interval_join
from rivulet.operators.patterns import sequence_audit
from rivulet.operators.routing import repartition_rows
from rivulet.operators.ordered import Blocks, block_size_for, over_time_range, running
from rivulet.operators.windows import sliding, window_starts
from rivulet.sources.tables import read_table

SECOND = 1_000

LOG = logging.getLogger(__name__)


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sequenced_events")


def sequence_semantics_audit(spark: SparkSession, data_dir: str, block_size: int | None = None) -> DataFrame:
    """Rows whose step from the key's previous number breaks exactly-once (step != 1)
    or at-least-once (step > 1) delivery; the previous number starts at 0."""
    ev = _events(spark, data_dir).select("seq", "key", "sequence_number")
    flagged = sequence_audit(ev, ["key"], "seq", "sequence_number", Blocks("seq", block_size))
    return flagged.select("seq", "key", "mode", "prev", "sequence_number")


SEQUENCE_SEMANTICS_AUDIT_SQL = """
WITH p AS (SELECT seq, key, sequence_number,
                  coalesce(lag(sequence_number) OVER (PARTITION BY key ORDER BY seq), 0) AS prev
           FROM sequenced_events)
SELECT seq, key, 'exactly_once' AS mode, prev, sequence_number FROM p WHERE sequence_number - prev <> 1
UNION ALL SELECT seq, key, 'at_least_once', prev, sequence_number FROM p WHERE sequence_number - prev > 1
"""


def sliding_window_audit(spark: SparkSession, data_dir: str, slide: int = SECOND, factor: int = 3,
                         block_ms: int | None = None) -> DataFrame:
    """Audit sliding windows of ``factor * slide`` ms every ``slide`` ms over each key's events.

    Findings, one row each (``key, window_start, window_end, check, sequence_number, detail``):

    * ``gap``: a window's sequence numbers are not consecutive (a number is
      missing or repeated);
    * ``falling_max``: a window's largest number is below the largest number
      of the key's earlier windows;
    * ``window_count``: a (key, number) is not in exactly ``factor`` windows,
      as happens when an event is repeated or re-sent with another time.
    """
    size = slide * factor
    ev = _events(spark, data_dir).select("key", "event_time", "sequence_number")
    member = ev.withColumn("window_start", F.explode(window_starts(F.col("event_time"), size, slide)))
    per_window = member.groupBy("key", "window_start").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("sequence_number").alias("nd"),
        F.min("sequence_number").alias("lo"), F.max("sequence_number").alias("hi"))
    gaps = per_window.where((F.col("n") != F.col("nd")) | (F.col("hi") - F.col("lo") + 1 != F.col("n"))).select(
        "key", "window_start", F.lit("gap").alias("check"), F.lit(None).cast("long").alias("sequence_number"),
        F.format_string("%d rows, %d distinct numbers from %d to %d", "n", "nd", "lo", "hi").alias("detail"))
    block_width = block_ms or block_size_for(ev, "event_time", spread=False)
    prior = running(per_window, ["key"], ["window_start"], {"__prior": ("max", F.col("hi"))},
                    Blocks("window_start", block_width), exclusive=True)
    falling = prior.where(F.col("hi") < F.col("__prior")).select(
        "key", "window_start", F.lit("falling_max").alias("check"), F.col("hi").alias("sequence_number"),
        F.format_string("window maximum %d is below earlier maximum %d", "hi", "__prior").alias("detail"))
    counts = member.groupBy("key", "sequence_number").agg(
        F.count(F.lit(1)).alias("n"), F.min("window_start").alias("window_start"))
    wrong = counts.where(F.col("n") != factor).select(
        "key", "window_start", F.lit("window_count").alias("check"), "sequence_number",
        F.format_string("in %d windows instead of %d", "n", F.lit(factor)).alias("detail"))
    return (gaps.unionByName(falling).unionByName(wrong)
            .withColumn("window_end", F.col("window_start") + F.lit(size))
            .select("key", "window_start", "window_end", "check", "sequence_number", "detail"))


def custom_repartition(spark: SparkSession, data_dir: str, partitions: int = 2) -> DataFrame:
    """Move each event to partition ``key mod 2`` (non-negative) and report where it landed."""
    ev = _events(spark, data_dir).select("seq", "key")
    moved = repartition_rows(ev, partitions, partition_id=F.pmod(F.col("key"), F.lit(partitions)).cast("int"))
    return moved.select("seq", "key", F.spark_partition_id().alias("part"))


CUSTOM_REPARTITION_SQL = "SELECT seq, key, CAST(((key % 2) + 2) % 2 AS INTEGER) AS part FROM sequenced_events"


def keyed_sliding_sum(events: DataFrame, buckets: int = 10_000, size: int = 2_500, slide: int = 500) -> DataFrame:
    """Per key bucket and sliding window, the number of events (each counts 1)."""
    bucketed = events.select(F.pmod(F.col("key"), F.lit(buckets)).alias("key"), "event_time")
    out = sliding(bucketed, "event_time", size, slide, ["key"], {"value_sum": ("count", F.lit(1))})
    return out.select("key", "window_start", "value_sum")


def keyed_sliding_sum_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load test: sliding 2.5-second sums every 0.5 s over 10,000 key buckets.

    The sums go to a discarding sink first, and the time that this took to the log.
    """
    sums = keyed_sliding_sum(_events(spark, data_dir))
    started = time.perf_counter()
    sums.write.format("noop").mode("overwrite").save()
    LOG.info("keyed sliding sums took %.3f s", time.perf_counter() - started)
    return sums


KEYED_SLIDING_SUM_LOAD_SQL = """
WITH b AS (SELECT ((key % 10000) + 10000) % 10000 AS key,
                  event_time - (((event_time % 500) + 500) % 500) - 500 * k AS window_start
           FROM sequenced_events, (SELECT unnest(range(5)) AS k))
SELECT key, window_start, count(*) AS value_sum FROM b GROUP BY key, window_start
"""


def chained_window_sql(spark: SparkSession, data_dir: str, span: int = 10 * SECOND, size: int = 10 * SECOND,
                       total_size: int = 20 * SECOND, busy_at: int = 3, block_ms: int | None = None) -> DataFrame:
    """A chain of windowed steps over keyed events, mixing the DataFrame API and SQL over views.

    1. Range count: per event, the key's events in the preceding ``span`` ms.
    2. SQL over a view: per key and ``size`` tumbling window, the event count,
       the peak range count and a CASE level (busy when ``busy_at`` or more).
    3. Interval join: each busy window with the key's events from its start
       to one window past its end.
    4. SQL over a view: a global ``total_size`` tumbling sum per window start.
    Returns per global window: busy windows, joined events and the summed
    range counts of the events.
    """
    suffix = uuid.uuid4().hex[:8]
    ev = _events(spark, data_dir).select("seq", "key", "event_time")
    ranged = over_time_range(ev, ["key"], "event_time", span,
                             {"range_cnt": lambda w: F.count(F.lit(1)).over(w.rangeBetween(-span, 0))}, block_ms)
    ranged.createOrReplaceTempView(f"ranged_{suffix}")
    levels = spark.sql(f"""
        SELECT key, event_time - pmod(event_time, {size}) AS window_start, count(*) AS cnt,
               max(range_cnt) AS peak, CASE WHEN count(*) >= {busy_at} THEN 'busy' ELSE 'quiet' END AS level
        FROM ranged_{suffix} GROUP BY key, event_time - pmod(event_time, {size})""")
    busy = levels.where(F.col("level") == "busy").select(
        F.col("key").alias("w_key"), F.col("window_start").alias("w_start"), "peak")
    joined = interval_join(busy, ranged, [("w_key", "key")], "w_start", "event_time", 0, 2 * size - 1)
    joined.createOrReplaceTempView(f"joined_{suffix}")
    levels.createOrReplaceTempView(f"levels_{suffix}")
    return spark.sql(f"""
        SELECT g.window_start, g.window_start + {total_size} AS window_end, g.busy_windows,
               coalesce(j.joined_events, 0) AS joined_events, coalesce(j.range_total, 0) AS range_total
        FROM (SELECT window_start - pmod(window_start, {total_size}) AS window_start,
                     count_if(level = 'busy') AS busy_windows
              FROM levels_{suffix} GROUP BY 1) g
        LEFT JOIN (SELECT w_start - pmod(w_start, {total_size}) AS window_start, count(*) AS joined_events,
                          sum(range_cnt) AS range_total
                   FROM joined_{suffix} GROUP BY 1) j USING (window_start)""")


CHAINED_WINDOW_SQL_SQL = """
WITH ranged AS (
  SELECT seq, key, event_time, count(*) OVER (PARTITION BY key ORDER BY event_time
                                              RANGE BETWEEN 10000 PRECEDING AND CURRENT ROW) AS range_cnt
  FROM sequenced_events),
levels AS (
  SELECT key, event_time - (((event_time % 10000) + 10000) % 10000) AS window_start, count(*) AS cnt,
         CASE WHEN count(*) >= 3 THEN 'busy' ELSE 'quiet' END AS level FROM ranged GROUP BY 1, 2),
joined AS (
  SELECT l.window_start AS w_start, r.range_cnt FROM levels l JOIN ranged r
    ON l.key = r.key AND r.event_time BETWEEN l.window_start AND l.window_start + 19999 WHERE l.level = 'busy'),
g AS (SELECT window_start - (((window_start % 20000) + 20000) % 20000) AS window_start,
             count(*) FILTER (WHERE level = 'busy') AS busy_windows FROM levels GROUP BY 1),
j AS (SELECT w_start - (((w_start % 20000) + 20000) % 20000) AS window_start, count(*) AS joined_events,
             sum(range_cnt) AS range_total FROM joined GROUP BY 1)
SELECT g.window_start, g.window_start + 20000 AS window_end, busy_windows,
       coalesce(joined_events, 0) AS joined_events, coalesce(range_total, 0)::BIGINT AS range_total
FROM g LEFT JOIN j USING (window_start)
"""

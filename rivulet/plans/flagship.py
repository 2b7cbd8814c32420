"""Most frequent event types per sliding window on the shared events table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.windows import sliding, top_n
from rivulet.sources.tables import read_table

HOUR_US = 3_600_000_000


def top_event_types(events: DataFrame, size_us: int = 2 * HOUR_US, slide_us: int = HOUR_US,
                    n: int = 2) -> DataFrame:
    """The ``n`` most frequent event types per sliding window of timestamp ``ts``.

    Counts are built per hour pane and fanned out to the two windows holding
    each pane; ranking keeps ``n`` rows per window, ties broken by type (NULL
    first).
    """
    counts = sliding(events.select(F.unix_micros("ts").alias("us"), "event_type"), "us", size_us, slide_us,
                     ["event_type"], {"cnt": ("count", F.lit(1))})
    ranked = top_n(counts, ["window_start"], [F.col("cnt").desc(), F.col("event_type").asc_nulls_first()], n)
    return ranked.select(F.timestamp_micros("window_start").alias("window_start"),
                         F.timestamp_micros("window_end").alias("window_end"),
                         F.col("rank").cast("int").alias("rank"), "event_type", "cnt")


def flagship_top_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two most frequent event types in each 2-hour window sliding hourly."""
    return top_event_types(read_table(spark, data_dir, "events"))


FLAGSHIP_TOP_EVENT_TYPES_SQL = """
WITH hits AS (
  SELECT event_type, date_trunc('hour', ts) - INTERVAL (h) HOUR AS window_start
  FROM events, (SELECT unnest([0, 1]) AS h)
  WHERE ts IS NOT NULL
), counts AS (
  SELECT window_start, event_type, count(*) AS cnt FROM hits GROUP BY window_start, event_type
)
SELECT window_start, window_start + INTERVAL 2 HOUR AS window_end, rank, event_type, cnt
FROM (SELECT *, row_number() OVER (PARTITION BY window_start
                                   ORDER BY cnt DESC, event_type ASC NULLS FIRST) AS rank FROM counts)
WHERE rank <= 2
"""

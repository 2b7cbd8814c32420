"""Windowed click metrics over page views and car readings.

Each job reads whole tables and returns one DataFrame. Sliding windows go
through panes (see ``rivulet.operators.windows``); distinct counts are
pre-aggregated per (window, user) by Spark's two-phase distinct aggregation,
so a hot user never concentrates raw rows in one task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.ordered import BLOCK_COLUMN, block_size_for, over_preceding
from rivulet.operators.windows import (
    count_tumble, cumulate, row_numbers, sessions, sliding, top_n, tumbling, window_start,
)
from rivulet.session import new_output_dir
from rivulet.sources.tables import read_table

SECOND = 1_000
HOUR = 3_600_000
DAY = 86_400_000


def _views(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_views")


def url_view_count_window(spark: SparkSession, data_dir: str, size: int = 10 * SECOND) -> DataFrame:
    """Views per URL and 10-second tumbling window; every row counts, none is late."""
    views = _views(spark, data_dir).where(F.col("url").isNotNull())
    return tumbling(views, "ts", size, ["url"], [F.count(F.lit(1)).alias("cnt")]) \
        .select("url", "window_start", "window_end", "cnt")


URL_VIEW_COUNT_WINDOW_SQL = """
SELECT url, ts - (((ts % 10000) + 10000) % 10000) AS window_start,
       ts - (((ts % 10000) + 10000) % 10000) + 10000 AS window_end, count(*) AS cnt
FROM page_views WHERE url IS NOT NULL GROUP BY ALL
"""


def top_urls_sliding(spark: SparkSession, data_dir: str, size: int = 10 * SECOND, slide: int = 5 * SECOND,
                     n: int = 2) -> DataFrame:
    """The ``n`` most viewed URLs per sliding window, ties by URL in code point order."""
    views = _views(spark, data_dir).where(F.col("url").isNotNull())
    counts = sliding(views, "ts", size, slide, ["url"], {"cnt": ("count", F.lit(1))})
    ranked = top_n(counts, ["window_start"], [F.col("cnt").desc(), F.col("url").asc()], n)
    return ranked.select("window_start", "window_end", F.col("rank").cast("int"), "url", "cnt")


TOP_URLS_SLIDING_SQL = """
WITH hits AS (
  SELECT url, ts - (((ts % 5000) + 5000) % 5000) - 5000 * k AS window_start
  FROM page_views, (SELECT unnest([0, 1]) AS k) WHERE url IS NOT NULL
), counts AS (SELECT window_start, url, count(*) AS cnt FROM hits GROUP BY ALL)
SELECT window_start, window_start + 10000 AS window_end, rank, url, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, url) AS rank FROM counts)
WHERE rank <= 2
"""


def top_users_tumbling(spark: SparkSession, data_dir: str, size: int = 10 * SECOND, n: int = 2) -> DataFrame:
    """The ``n`` most active users per tumbling window, ties by name in code point order."""
    counts = tumbling(_views(spark, data_dir), "ts", size, ["user_name"], [F.count(F.lit(1)).alias("cnt")])
    ranked = top_n(counts, ["window_start"], [F.col("cnt").desc(), F.col("user_name").asc()], n)
    return ranked.select("window_start", "window_end", F.col("rank").cast("int"), "user_name", "cnt")


TOP_USERS_TUMBLING_SQL = """
WITH counts AS (
  SELECT ts - (((ts % 10000) + 10000) % 10000) AS window_start, user_name, count(*) AS cnt
  FROM page_views GROUP BY ALL)
SELECT window_start, window_start + 10000 AS window_end, rank, user_name, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, user_name) AS rank FROM counts)
WHERE rank <= 2
"""


def click_sessions(spark: SparkSession, data_dir: str, gap: int = 3, block_ms: int | None = None) -> DataFrame:
    """Per-user gap sessions: rows at most ``gap`` ms apart (in ts order) share a session."""
    views = _views(spark, data_dir).select("seq", "user_name", "ts")
    tagged = sessions(views, ["user_name"], "ts", gap, "seq", block_ms)
    return (tagged.groupBy("user_name", "session_start")
            .agg((F.max("ts") + F.lit(gap)).alias("session_end"), F.count(F.lit(1)).alias("cnt")))


CLICK_SESSIONS_SQL = """
WITH marked AS (
  SELECT user_name, ts, seq, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > 3 THEN 1 ELSE 0 END AS s
  FROM page_views WINDOW w AS (PARTITION BY user_name ORDER BY ts, seq)
), numbered AS (
  SELECT user_name, ts, sum(s) OVER (PARTITION BY user_name ORDER BY ts, seq
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM marked)
SELECT user_name, min(ts) AS session_start, max(ts) + 3 AS session_end, count(*) AS cnt
FROM numbered GROUP BY user_name, sid
"""


CUMULATIVE_TABLE_DDL = """
CREATE TABLE {name} (user_name STRING, window_start BIGINT, window_end BIGINT, cnt BIGINT)
USING parquet LOCATION '{location}'
"""


def cumulative_user_counts(spark: SparkSession, data_dir: str, step: int = 5 * SECOND,
                           size: int = 10 * SECOND) -> DataFrame:
    """Per user, cumulative counts of non-NULL URLs in steps of 5 s up to 10 s per base window.

    The result is inserted into a declared output table, which is returned.
    """
    out = cumulate(_views(spark, data_dir), "ts", step, size, ["user_name"], {"cnt": ("count", F.col("url"))})
    name = f"cumulative_user_counts_{uuid.uuid4().hex[:12]}"
    spark.sql(CUMULATIVE_TABLE_DDL.format(name=name, location=new_output_dir(spark, name)))
    out.select("user_name", "window_start", "window_end", "cnt").write.insertInto(name)
    return spark.table(name)


CUMULATIVE_USER_COUNTS_SQL = """
WITH base AS (
  SELECT user_name, url, ts, ts - (((ts % 10000) + 10000) % 10000) AS b FROM page_views
), steps AS (
  SELECT user_name, url, ts, b, b + 5000 * k AS window_end FROM base, (SELECT unnest([1, 2]) AS k)
  WHERE b + 5000 * k > ts
)
SELECT user_name, b AS window_start, window_end, count(url) AS cnt FROM steps GROUP BY ALL
"""


def window_unique_visitors(spark: SparkSession, data_dir: str, size: int = 10 * SECOND) -> DataFrame:
    """Exact distinct users and views per tumbling window."""
    return tumbling(_views(spark, data_dir), "ts", size, [],
                    [F.count_distinct("user_name").alias("uv"), F.count(F.lit(1)).alias("pv")]) \
        .select("window_start", "window_end", "uv", "pv")


WINDOW_UNIQUE_VISITORS_SQL = """
SELECT ts - (((ts % 10000) + 10000) % 10000) AS window_start,
       ts - (((ts % 10000) + 10000) % 10000) + 10000 AS window_end,
       count(DISTINCT user_name) AS uv, count(*) AS pv
FROM page_views GROUP BY 1, 2
"""


def window_pv_per_uv(spark: SparkSession, data_dir: str, size: int = 10 * SECOND,
                     slide: int = 2 * SECOND) -> DataFrame:
    """Views per distinct user in sliding windows.

    Views are counted per (window, user) through panes, so each window then
    has exactly one row per distinct user: the ratio is a plain sum over
    count, with no distinct aggregation.
    """
    per_user = sliding(_views(spark, data_dir), "ts", size, slide, ["user_name"], {"pv": ("count", F.lit(1))})
    return (per_user.groupBy("window_start", "window_end")
            .agg((F.sum("pv") / F.count(F.lit(1))).cast("double").alias("ratio"))
            .select("window_start", "window_end", "ratio"))


WINDOW_PV_PER_UV_SQL = """
WITH hits AS (
  SELECT user_name, ts - (((ts % 2000) + 2000) % 2000) - 2000 * k AS window_start
  FROM page_views, (SELECT unnest([0, 1, 2, 3, 4]) AS k))
SELECT window_start, window_start + 10000 AS window_end,
       count(*)::DOUBLE / count(DISTINCT user_name) AS ratio
FROM hits GROUP BY window_start
"""


def window_mean_timestamp(spark: SparkSession, data_dir: str, size: int = 10 * SECOND) -> DataFrame:
    """Per user and tumbling window, the integer mean event time (truncated, no overflow)."""
    out = tumbling(_views(spark, data_dir), "ts", size, ["user_name"],
                   [F.sum(F.col("ts").cast("decimal(38,0)")).alias("__s"), F.count(F.lit(1)).alias("__n")])
    return out.select("user_name", "window_start", "window_end", truncated_div("__s", "__n").alias("avg_ts"))


def truncated_div(num: str, den: str):
    """``num / den`` truncated toward zero as bigint; NULL when ``den`` is 0 or NULL."""
    return F.expr(f"CAST(CAST({num} AS DECIMAL(38,0)) DIV NULLIF(CAST({den} AS DECIMAL(38,0)), 0) AS BIGINT)")


WINDOW_MEAN_TIMESTAMP_SQL = """
SELECT user_name, ts - (((ts % 10000) + 10000) % 10000) AS window_start,
       ts - (((ts % 10000) + 10000) % 10000) + 10000 AS window_end,
       CAST(trunc(sum(ts::HUGEINT) / count(*)) AS BIGINT) AS avg_ts
FROM page_views GROUP BY ALL
"""


def window_contents(spark: SparkSession, data_dir: str, size: int = 10 * SECOND) -> DataFrame:
    """Per user and tumbling window: count, earliest and latest time and member seqs in order."""
    out = tumbling(_views(spark, data_dir), "ts", size, ["user_name"],
                   [F.count(F.lit(1)).alias("cnt"), F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts"),
                    F.sort_array(F.collect_list("seq")).alias("members")])
    return out.select("user_name", "window_start", "window_end", "cnt", "min_ts", "max_ts", "members")


WINDOW_CONTENTS_SQL = """
SELECT user_name, ts - (((ts % 10000) + 10000) % 10000) AS window_start,
       ts - (((ts % 10000) + 10000) % 10000) + 10000 AS window_end,
       count(*) AS cnt, min(ts) AS min_ts, max(ts) AS max_ts, list(seq ORDER BY seq) AS members
FROM page_views GROUP BY ALL
"""


def daily_url_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per URL over 1-day windows sliding by 1 hour (hourly panes fanned out 24 times)."""
    views = _views(spark, data_dir).where(F.col("url").isNotNull())
    return sliding(views, "ts", DAY, HOUR, ["url"], {"cnt": ("count", F.lit(1))}) \
        .select("url", "window_start", "window_end", "cnt")


DAILY_URL_COUNTS_HOURLY_SQL = """
WITH panes AS (
  SELECT url, ts - (((ts % 3600000) + 3600000) % 3600000) AS pane, count(*) AS c
  FROM page_views WHERE url IS NOT NULL GROUP BY ALL)
SELECT url, pane - 3600000 * k AS window_start, pane - 3600000 * k + 86400000 AS window_end, sum(c)::BIGINT AS cnt
FROM panes, (SELECT unnest(range(24)) AS k) GROUP BY ALL
"""


def hourly_click_report(spark: SparkSession, data_dir: str, size: int = HOUR) -> DataFrame:
    """Per hour: views, distinct users, NULL-URL views, and the top URL with its count."""
    views = _views(spark, data_dir)
    totals = tumbling(views, "ts", size, [], [
        F.count(F.lit(1)).alias("pv"), F.count_distinct("user_name").alias("uv"),
        F.count(F.when(F.col("url").isNull(), 1)).alias("null_urls")])
    per_url = views.where(F.col("url").isNotNull()).groupBy(
        window_start("ts", size).alias("window_start"), "url").agg(F.count(F.lit(1)).alias("c"))
    best = per_url.groupBy("window_start").agg(
        F.min(F.struct((-F.col("c")).alias("neg"), F.col("url").alias("url"))).alias("b"))
    best = best.select("window_start", F.col("b.url").alias("top_url"), (-F.col("b.neg")).alias("top_cnt"))
    return (totals.join(best, "window_start", "left")
            .select("window_start", "window_end", "pv", "uv", "null_urls", "top_url", "top_cnt"))


HOURLY_CLICK_REPORT_SQL = """
WITH v AS (SELECT *, ts - (((ts % 3600000) + 3600000) % 3600000) AS window_start FROM page_views),
totals AS (
  SELECT window_start, count(*) AS pv, count(DISTINCT user_name) AS uv, count(*) - count(url) AS null_urls
  FROM v GROUP BY window_start),
per_url AS (SELECT window_start, url, count(*) AS c FROM v WHERE url IS NOT NULL GROUP BY ALL),
best AS (
  SELECT window_start, url AS top_url, c AS top_cnt FROM (
    SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY c DESC, url) AS r FROM per_url) WHERE r = 1)
SELECT t.window_start, t.window_start + 3600000 AS window_end, pv, uv, null_urls, top_url, top_cnt
FROM totals t LEFT JOIN best b USING (window_start)
"""


def approx_window_uv(spark: SparkSession, data_dir: str, size: int = HOUR, lg_entries: int = 12) -> DataFrame:
    """Approximate distinct users per window with a mergeable theta sketch.

    The sketch keeps at most ``2 ** lg_entries`` hashes per window, so memory
    per window is fixed however many users it has; below that many distinct
    users the estimate is exact, above it the relative standard error is
    about ``2 ** (-lg_entries / 2)`` (1.6%). Sketches are merged partially
    before the shuffle, and the result does not depend on row order.
    """
    out = tumbling(_views(spark, data_dir), "ts", size, [],
                   [F.theta_sketch_agg("user_name", lg_entries).alias("__sk")])
    return out.select("window_start", "window_end",
                      F.theta_sketch_estimate("__sk").cast("double").alias("uv_estimate"))


def global_window_totals(spark: SparkSession, data_dir: str, size: int = 2 * SECOND) -> DataFrame:
    """Unkeyed totals over all cars per tumbling window, partially aggregated before the shuffle."""
    cars = read_table(spark, data_dir, "car_telemetry")
    return tumbling(cars, "ts", size, [], [
        F.sum("speed").alias("speed_sum"), F.max("speed").alias("max_speed"),
        F.count(F.lit(1)).alias("readings")]).select(
        "window_start", "window_end", "speed_sum", "max_speed", "readings")


GLOBAL_WINDOW_TOTALS_SQL = """
SELECT ts - (((ts % 2000) + 2000) % 2000) AS window_start, ts - (((ts % 2000) + 2000) % 2000) + 2000 AS window_end,
       sum(speed)::BIGINT AS speed_sum, max(speed) AS max_speed, count(*) AS readings
FROM car_telemetry GROUP BY 1, 2
"""


def count_window_average(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Per user, the integer mean event time of each complete group of ``n`` views in arrival order."""
    out = count_tumble(_views(spark, data_dir), ["user_name"], "seq", n,
                       [F.min("seq").alias("first_seq"),
                        F.sum(F.col("ts").cast("decimal(38,0)")).alias("__s")])
    return out.select("user_name", "group_no", "first_seq",
                      F.expr(f"CAST(__s DIV {n} AS BIGINT)").alias("avg_ts"))


COUNT_WINDOW_AVERAGE_SQL = """
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY user_name ORDER BY seq) AS rn FROM page_views)
SELECT user_name, ((rn - 1) // 5 + 1)::BIGINT AS group_no, min(seq) AS first_seq,
       CAST(trunc(sum(ts::HUGEINT) / 5) AS BIGINT) AS avg_ts
FROM numbered GROUP BY user_name, (rn - 1) // 5 HAVING count(*) = 5
"""


def count_sliding_speed(spark: SparkSession, data_dir: str, n: int = 10, every: int = 5,
                        block_size: int | None = None) -> DataFrame:
    """Per car, on every ``every``-th reading, readings and speed sum over its last ``n`` readings."""
    cars = read_table(spark, data_dir, "car_telemetry").select("seq", "car_id", "speed")
    size = block_size or block_size_for(cars, "seq", spread=False)
    numbered = row_numbers(cars, ["car_id"], "seq", "rn", size, keep_block=True)
    framed = over_preceding(numbered, ["car_id"], ["seq"], n - 1, {
        "readings": lambda w: F.count(F.lit(1)).over(w.rowsBetween(1 - n, 0)).cast("int"),
        "speed_sum": lambda w: F.sum("speed").over(w.rowsBetween(1 - n, 0)).cast("long"),
    }, BLOCK_COLUMN)
    return framed.where(F.col("rn") % every == 0).select("car_id", "seq", "readings", "speed_sum")


COUNT_SLIDING_SPEED_SQL = """
SELECT car_id, seq, readings::INTEGER AS readings, speed_sum::BIGINT AS speed_sum FROM (
  SELECT car_id, seq, row_number() OVER w AS rn,
         count(*) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS readings,
         sum(speed) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS speed_sum
  FROM car_telemetry WINDOW w AS (PARTITION BY car_id ORDER BY seq))
WHERE rn % 5 = 0
"""

"""Per-row running values over page views: counts, maxima, changelogs, watermarks.

Everything ordered per user (or globally) runs through the blocked scans in
``rivulet.operators.ordered``: per-(user, block) partitions of bounded size,
plus a small carried prefix per block. A hot user or a global running value
therefore never lands in a single task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.operators.lateness import mark_late, with_watermark_columns
from rivulet.operators.ordered import BLOCK_COLUMN, Blocks, over_preceding, over_time_range, running
from rivulet.operators.windows import window_start
from rivulet.sources.tables import read_table

SECOND = 1_000
HOUR = 3_600_000


def _views(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_views")


def running_click_count(spark: SparkSession, data_dir: str, block_size: int | None = None) -> DataFrame:
    """Per view: the user's running view count and running total of URL characters (code points)."""
    views = _views(spark, data_dir)
    out = running(views, ["user_name"], ["seq"], {
        "cnt": ("count", F.lit(1)),
        "url_chars": ("sum", F.coalesce(F.length("url"), F.lit(0)).cast("long")),
    }, Blocks("seq", block_size))
    return out.select("seq", "user_name", "cnt", "url_chars")


RUNNING_CLICK_COUNT_SQL = """
SELECT seq, user_name, count(*) OVER w AS cnt, sum(coalesce(length(url), 0)) OVER w AS url_chars
FROM page_views WINDOW w AS (PARTITION BY user_name ORDER BY seq ROWS UNBOUNDED PRECEDING)
"""


def running_max_keep_first(spark: SparkSession, data_dir: str, block_size: int | None = None) -> DataFrame:
    """Per view: the user's running maximum ts, carried on the user's first row's URL."""
    out = running(_views(spark, data_dir), ["user_name"], ["seq"], {
        "first_url": ("first", F.col("url")), "max_ts": ("max", F.col("ts"))}, Blocks("seq", block_size))
    return out.select("seq", "user_name", "first_url", "max_ts")


RUNNING_MAX_KEEP_FIRST_SQL = """
SELECT seq, user_name, first_value(url) OVER w AS first_url, max(ts) OVER w AS max_ts
FROM page_views WINDOW w AS (PARTITION BY user_name ORDER BY seq ROWS UNBOUNDED PRECEDING)
"""


def running_max_row(spark: SparkSession, data_dir: str, block_size: int | None = None) -> DataFrame:
    """Per view: the user's row with the latest ts so far; the earlier row wins ties."""
    pick = F.struct(F.col("ts").alias("ts"), (-F.col("seq")).alias("neg_seq"), F.col("seq").alias("seq"),
                    F.col("url").alias("url"))
    out = running(_views(spark, data_dir), ["user_name"], ["seq"], {"best": ("max", pick)},
                  Blocks("seq", block_size))
    return out.select("seq", "user_name", F.col("best.seq").alias("max_seq"), F.col("best.url").alias("url"),
                      F.col("best.ts").alias("ts"))


RUNNING_MAX_ROW_SQL = """
SELECT seq, user_name, b.seq AS max_seq, b.url AS url, b.ts AS ts FROM (
  SELECT seq, user_name, max({'ts': ts, 'neg_seq': -seq, 'seq': seq, 'url': url}) OVER
         (PARTITION BY user_name ORDER BY seq ROWS UNBOUNDED PRECEDING) AS b FROM page_views)
"""


def user_state_profile(spark: SparkSession, data_dir: str, block_size: int | None = None) -> DataFrame:
    """Per view: the row itself, the user's first URL, views so far and whether seen before."""
    out = running(_views(spark, data_dir), ["user_name"], ["seq"], {
        "first_url": ("first", F.col("url")), "cnt": ("count", F.lit(1))}, Blocks("seq", block_size))
    return out.select("seq", "user_name", "url", "ts", "first_url", "cnt",
                      (F.col("cnt") > 1).alias("seen_before"))


USER_STATE_PROFILE_SQL = """
SELECT seq, user_name, url, ts, first_value(url) OVER w AS first_url, count(*) OVER w AS cnt,
       count(*) OVER w > 1 AS seen_before
FROM page_views WINDOW w AS (PARTITION BY user_name ORDER BY seq ROWS UNBOUNDED PRECEDING)
"""


def changelog_user_counts(spark: SparkSession, data_dir: str, block_size: int | None = None) -> DataFrame:
    """Per-user count of non-NULL URLs as a changelog: ``+I`` first, then ``-U``/``+U`` per change."""
    out = running(_views(spark, data_dir), ["user_name"], ["seq"], {
        "rows": ("count", F.lit(1)), "after": ("count", F.col("url"))}, Blocks("seq", block_size))
    changed = F.col("url").isNotNull()
    before = F.col("after") - F.when(changed, 1).otherwise(0)
    ops = (F.when(F.col("rows") == 1, F.array(F.struct(F.lit("+I").alias("op"), F.col("after").alias("cnt"))))
           .when(changed, F.array(F.struct(F.lit("-U").alias("op"), before.alias("cnt")),
                                  F.struct(F.lit("+U").alias("op"), F.col("after").alias("cnt"))))
           .otherwise(F.array()))
    return (out.select("seq", "user_name", F.explode(ops).alias("c"))
            .select("seq", "user_name", "c.op", "c.cnt"))


CHANGELOG_USER_COUNTS_SQL = """
WITH r AS (
  SELECT seq, user_name, url, count(*) OVER w AS rows, count(url) OVER w AS after
  FROM page_views WINDOW w AS (PARTITION BY user_name ORDER BY seq ROWS UNBOUNDED PRECEDING))
SELECT seq, user_name, '+I' AS op, after AS cnt FROM r WHERE rows = 1
UNION ALL SELECT seq, user_name, '-U', after - 1 FROM r WHERE rows > 1 AND url IS NOT NULL
UNION ALL SELECT seq, user_name, '+U', after FROM r WHERE rows > 1 AND url IS NOT NULL
"""


def running_top_user(spark: SparkSession, data_dir: str, block_size: int | None = None) -> DataFrame:
    """After every view, the user with the most views so far; a tie goes to the newer holder.

    Per-user running counts come from a keyed scan; the leader is a global
    running maximum of (count, seq), computed over blocks of the arrival order.
    """
    views = _views(spark, data_dir).select("seq", "user_name")
    keyed = Blocks("seq", block_size)
    whole = Blocks("seq", block_size).sized(views, [])
    counted = running(views, ["user_name"], ["seq"], {"cnt": ("count", F.lit(1))}, keyed)
    lead = F.struct(F.col("cnt").alias("cnt"), F.col("seq").alias("seq"), F.col("user_name").alias("user"))
    out = running(counted, [], ["seq"], {"lead": ("max", lead)}, whole)
    return out.select("seq", F.col("lead.user").alias("leader"), F.col("lead.cnt").alias("leader_cnt"))


RUNNING_TOP_USER_SQL = """
WITH c AS (SELECT seq, user_name, count(*) OVER (PARTITION BY user_name ORDER BY seq ROWS UNBOUNDED PRECEDING) AS cnt
           FROM page_views)
SELECT seq, m.u AS leader, m.c AS leader_cnt FROM (
  SELECT seq, max({'c': cnt, 's': seq, 'u': user_name}) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS m FROM c)
"""


def expiring_click_count(spark: SparkSession, data_dir: str, ttl_ms: int = HOUR,
                         block_size: int | None = None) -> DataFrame:
    """Running view count per user that restarts when the user was idle (arrival time) for ``ttl_ms``."""
    views = _views(spark, data_dir).select("seq", "user_name", "arrived_at")
    block = Blocks("seq", block_size).sized(views, ["user_name"])
    prev = over_preceding(views, ["user_name"], ["seq"], 1,
                          {"__prev": lambda w: F.lag("arrived_at", 1).over(w)}, block, keep_block=True)
    restart = F.col("__prev").isNull() | (
        F.unix_micros("arrived_at") - F.unix_micros("__prev") >= F.lit(ttl_ms * 1000))
    numbered = running(prev.withColumn("__restart", restart), ["user_name"], ["seq"],
                       {"__rn": ("count", F.lit(1))}, BLOCK_COLUMN, keep_block=True)
    anchored = running(numbered, ["user_name"], ["seq"],
                       {"__from": ("max", F.when(F.col("__restart"), F.col("__rn")))}, BLOCK_COLUMN)
    return anchored.select("seq", "user_name", (F.col("__rn") - F.col("__from") + 1).alias("cnt"))


EXPIRING_CLICK_COUNT_SQL = """
WITH p AS (
  SELECT seq, user_name, arrived_at, lag(arrived_at) OVER w AS prev, row_number() OVER w AS rn
  FROM page_views WINDOW w AS (PARTITION BY user_name ORDER BY seq)),
r AS (SELECT *, max(CASE WHEN prev IS NULL OR arrived_at >= prev + INTERVAL 1 HOUR THEN rn END)
                OVER (PARTITION BY user_name ORDER BY seq ROWS UNBOUNDED PRECEDING) AS f FROM p)
SELECT seq, user_name, rn - f + 1 AS cnt FROM r
"""


def over_rows_mean_ts(spark: SparkSession, data_dir: str, preceding: int = 3,
                      block_ms: int | None = None) -> DataFrame:
    """Per view: integer mean ts of the user's current and 3 preceding views in (ts, seq) order."""
    views = _views(spark, data_dir).select("seq", "user_name", "ts")
    out = over_preceding(views, ["user_name"], ["ts", "seq"], preceding, {
        "__s": lambda w: F.sum(F.col("ts").cast("decimal(38,0)")).over(w.rowsBetween(-preceding, 0)),
        "__n": lambda w: F.count(F.lit(1)).over(w.rowsBetween(-preceding, 0)),
    }, Blocks("ts", block_ms))
    return out.select("seq", "user_name", "ts", F.expr("CAST(__s DIV __n AS BIGINT)").alias("avg_ts"))


OVER_ROWS_MEAN_TS_SQL = """
SELECT seq, user_name, ts, CAST(trunc(sum(ts::HUGEINT) OVER w / count(*) OVER w) AS BIGINT) AS avg_ts
FROM page_views WINDOW w AS (PARTITION BY user_name ORDER BY ts, seq ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
"""


def over_range_count(spark: SparkSession, data_dir: str, span: int = 10 * SECOND,
                     block_ms: int | None = None) -> DataFrame:
    """Per view: the user's views with ts in ``[ts - span, ts]``, equal times included."""
    views = _views(spark, data_dir).select("seq", "user_name", "ts")
    out = over_time_range(views, ["user_name"], "ts", span,
                          {"cnt": lambda w: F.count(F.lit(1)).over(w.rangeBetween(-span, 0))}, block_ms)
    return out.select("seq", "user_name", "ts", "cnt")


OVER_RANGE_COUNT_SQL = """
SELECT seq, user_name, ts, count(*) OVER (PARTITION BY user_name ORDER BY ts
                                          RANGE BETWEEN 10000 PRECEDING AND CURRENT ROW) AS cnt
FROM page_views
"""


def group_count_having(spark: SparkSession, data_dir: str, min_views: int = 2) -> DataFrame:
    """Per user: views and non-NULL URLs, keeping users with at least ``min_views`` views."""
    return (_views(spark, data_dir).groupBy("user_name")
            .agg(F.count(F.lit(1)).alias("views"), F.count("url").alias("urls"))
            .where(F.col("views") >= min_views))


GROUP_COUNT_HAVING_SQL = """
SELECT user_name, count(*) AS views, count(url) AS urls FROM page_views GROUP BY user_name HAVING count(*) >= 2
"""


def stacked_view_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home-page views per user, written in SQL over a view stacked on a view of page views."""
    suffix = uuid.uuid4().hex[:8]
    base, home = f"page_views_{suffix}", f"home_views_{suffix}"
    _views(spark, data_dir).createOrReplaceTempView(base)
    spark.sql(f"SELECT * FROM {base} WHERE url = './home'").createOrReplaceTempView(home)
    return spark.sql(f"SELECT user_name, count(*) AS cnt FROM {home} GROUP BY user_name")


STACKED_VIEW_QUERY_SQL = """
SELECT user_name, count(*) AS cnt FROM page_views WHERE url = './home' GROUP BY user_name
"""


def event_watermark(spark: SparkSession, data_dir: str, delay: int = 2 * SECOND,
                    block_size: int | None = None) -> DataFrame:
    """Per view in arrival order: the watermark before and after it, and whether it is behind."""
    out = with_watermark_columns(_views(spark, data_dir).select("seq", "ts"), delay, block_size=block_size)
    behind = F.coalesce(F.col("ts") < F.col("wm_before"), F.lit(False))
    return out.select("seq", "ts", "wm_before", "wm_after", behind.alias("behind"))


EVENT_WATERMARK_SQL = """
SELECT seq, ts, wm_before, greatest(coalesce(wm_before, ts - 2000), ts - 2000) AS wm_after,
       coalesce(ts < wm_before, false) AS behind
FROM (SELECT seq, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS wm_before
      FROM page_views)
"""


def late_click_counts(spark: SparkSession, data_dir: str, size: int = 10 * SECOND, delay: int = 2 * SECOND,
                      lateness: int = 60 * SECOND, block_size: int | None = None) -> DataFrame:
    """Final URL counts per window after allowed lateness; rows too late for their window are left out.

    A row is too late when the watermark before it (largest earlier ts minus
    ``delay``) has reached its window end plus ``lateness``. Those rows are
    returned by ``diverted_late_clicks``.
    """
    marked = _late_marked(spark, data_dir, size, delay, lateness, block_size)
    kept = marked.where(~F.col("late") & F.col("url").isNotNull())
    return (kept.groupBy("url", "window_start").agg(F.count(F.lit(1)).alias("cnt"))
            .select("url", "window_start", (F.col("window_start") + F.lit(size)).alias("window_end"), "cnt"))


def diverted_late_clicks(spark: SparkSession, data_dir: str, size: int = 10 * SECOND, delay: int = 2 * SECOND,
                         lateness: int = 60 * SECOND, block_size: int | None = None) -> DataFrame:
    """The side output of ``late_click_counts``: views that arrived after their window expired."""
    marked = _late_marked(spark, data_dir, size, delay, lateness, block_size)
    return marked.where(F.col("late")).select("seq", "user_name", "url", "ts", "window_start", "wm_before")


def _late_marked(spark, data_dir, size, delay, lateness, block_size) -> DataFrame:
    views = _views(spark, data_dir).select("seq", "user_name", "url", "ts")
    return mark_late(views, size, delay, lateness, block_size=block_size)


LATE_CLICK_COUNTS_SQL = """
WITH w AS (
  SELECT url, ts - (((ts % 10000) + 10000) % 10000) AS window_start,
         max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS wm
  FROM page_views)
SELECT url, window_start, window_start + 10000 AS window_end, count(*) AS cnt FROM w
WHERE url IS NOT NULL AND NOT coalesce(wm >= window_start + 70000, false) GROUP BY url, window_start
"""


def late_click_updates(spark: SparkSession, data_dir: str, size: int = 10 * SECOND, delay: int = 2 * SECOND,
                       lateness: int = 60 * SECOND, block_size: int | None = None) -> DataFrame:
    """Every count that ``late_click_counts`` emits for a URL and window, in the order of its corrections.

    The first, with ``late_seq`` NULL, counts the views that arrived before the
    watermark passed the window's end; each view accepted later gives one more.
    """
    marked = _late_marked(spark, data_dir, size, delay, lateness, block_size)
    after_end = F.coalesce(F.col("wm_before") >= F.col("window_start") + F.lit(size), F.lit(False))
    kept = marked.where(~F.col("late") & F.col("url").isNotNull()).withColumn("after_end", after_end)
    on_time = kept.where(~F.col("after_end")).groupBy("url", "window_start").agg(F.count(F.lit(1)).alias("on_time"))
    nth = F.row_number().over(Window.partitionBy("url", "window_start").orderBy("seq"))
    updates = (kept.where("after_end").withColumn("nth", nth).join(on_time, ["url", "window_start"], "left")
               .select("url", "window_start", (F.coalesce("on_time", F.lit(0)) + F.col("nth")).alias("cnt"),
                       F.col("seq").alias("late_seq")))
    first = on_time.select("url", "window_start", F.col("on_time").alias("cnt"), F.lit(None).cast("long").alias("late_seq"))
    return first.unionByName(updates).select(
        "url", "window_start", (F.col("window_start") + F.lit(size)).alias("window_end"), "cnt", "late_seq")


LATE_CLICK_UPDATES_SQL = """
WITH w AS (
  SELECT seq, url, ts - (((ts % 10000) + 10000) % 10000) AS window_start,
         max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS wm
  FROM page_views),
k AS (SELECT *, coalesce(wm >= window_start + 10000, false) AS late FROM w
      WHERE url IS NOT NULL AND NOT coalesce(wm >= window_start + 70000, false)),
c AS (SELECT *, count(*) FILTER (NOT late) OVER (PARTITION BY url, window_start)
             + count(*) FILTER (late) OVER (PARTITION BY url, window_start ORDER BY seq) AS cnt FROM k)
SELECT url, window_start, window_start + 10000 AS window_end, count(*) AS cnt, NULL::BIGINT AS late_seq
FROM k WHERE NOT late GROUP BY url, window_start
UNION ALL SELECT url, window_start, window_start + 10000, cnt, seq FROM c WHERE late
"""


def event_time_followups(spark: SparkSession, data_dir: str, after: int = 10 * SECOND) -> DataFrame:
    """Every view as an arrival, plus one timer per user and distinct ``ts + after``."""
    views = _views(spark, data_dir).select("seq", "user_name", "ts")
    arrivals = views.select(F.lit("arrival").alias("kind"), "seq", "user_name", F.col("ts").alias("at_ts"))
    timers = (views.select("user_name", (F.col("ts") + F.lit(after)).alias("at_ts")).distinct()
              .select(F.lit("timer").alias("kind"), F.lit(None).cast("long").alias("seq"), "user_name", "at_ts"))
    return arrivals.unionByName(timers)


EVENT_TIME_FOLLOWUPS_SQL = """
SELECT 'arrival' AS kind, seq, user_name, ts AS at_ts FROM page_views
UNION ALL
SELECT DISTINCT 'timer', NULL::BIGINT, user_name, ts + 10000 FROM page_views
"""

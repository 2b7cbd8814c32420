"""Row-level jobs: projections, filters, fan-out, routing and scalar function families.

All of these are narrow transformations (no shuffle) made of built-in
expressions, so each runs as one whole-stage-generated scan per file split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.strings import register_string_hash, split_dropping_trailing, utf16_length
from rivulet.operators.routing import connect, expand_rows, route
from rivulet.operators.windows import window_start
from rivulet.session import new_output_dir
from rivulet.sources.tables import read_table

HOT_USER = "Mira"


def _views(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_views")


def _text(col: Column) -> Column:
    """Text of a value as the click records print it: NULL becomes ``null``."""
    return F.coalesce(col.cast("string"), F.lit("null"))


def click_line(user: Column, url: Column, ts: Column) -> Column:
    """``user, url, ts`` with NULLs printed as ``null``."""
    return F.concat(_text(user), F.lit(", "), _text(url), F.lit(", "), _text(ts))


def click_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename and derive fields one-to-one: user, path without query, event time."""
    return _views(spark, data_dir).select(
        "seq", F.col("user_name").alias("user"), F.substring_index("url", "?", 1).alias("path"),
        F.timestamp_millis("ts").alias("event_time"))


CLICK_PROJECTION_SQL = """
SELECT seq, user_name AS "user", split_part(url, '?', 1) AS path, make_timestamp(ts * 1000) AS event_time
FROM page_views
"""


def click_filter(spark: SparkSession, data_dir: str, user: str = HOT_USER) -> DataFrame:
    """The given user's views (exact name) with an even event time."""
    return _views(spark, data_dir).where((F.col("user_name") == user) & (F.col("ts") % 2 == 0)) \
        .select("seq", "user_name", "url", "ts")


CLICK_FILTER_SQL = "SELECT seq, user_name, url, ts FROM page_views WHERE user_name = 'Mira' AND ts % 2 = 0"


def click_field_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three string rows per view: user (pos 0), URL (pos 1) and time (pos 2)."""
    return _views(spark, data_dir).select(
        "seq", F.posexplode(F.array("user_name", "url", F.col("ts").cast("string"))).alias("pos", "value"))


CLICK_FIELD_FLATTEN_SQL = """
SELECT seq, 0 AS pos, user_name AS value FROM page_views
UNION ALL SELECT seq, 1, url FROM page_views
UNION ALL SELECT seq, 2, CAST(ts AS VARCHAR) FROM page_views
"""


def conditional_row_expansion(spark: SparkSession, data_dir: str, user: str = HOT_USER) -> DataFrame:
    """Fan each view out: an extra line for the hot user, two for cart views, then the view itself."""
    v = _views(spark, data_dir)
    extra = (F.when(F.col("user_name") == user,
                    F.array(F.concat(F.col("user_name"), F.lit(" clicks "), _text(F.col("url")))))
             .when(F.col("url") == "./cart", F.array(F.col("user_name"), F.col("user_name"))))
    return expand_rows(v, extra, click_line(F.col("user_name"), F.col("url"), F.col("ts")), ["seq"])


CONDITIONAL_ROW_EXPANSION_SQL = """
SELECT seq, 0 AS pos, user_name || ' clicks ' || coalesce(url, 'null') AS value FROM page_views WHERE user_name = 'Mira'
UNION ALL SELECT seq, 0, user_name FROM page_views WHERE user_name <> 'Mira' AND url = './cart'
UNION ALL SELECT seq, 1, user_name FROM page_views WHERE user_name <> 'Mira' AND url = './cart'
UNION ALL SELECT seq, CASE WHEN user_name = 'Mira' THEN 1 WHEN url = './cart' THEN 2 ELSE 0 END,
                 user_name || ', ' || coalesce(url, 'null') || ', ' || ts FROM page_views
"""


def user_route_split(spark: SparkSession, data_dir: str, user: str = HOT_USER) -> DataFrame:
    """Route each view to exactly one output (the hot user, cart views, else main), writing one
    folder per route, and read the routes back."""
    routed = route(_views(spark, data_dir), [("hot", F.col("user_name") == user),
                                             ("cart", F.col("url") == "./cart")], "main")
    folder = new_output_dir(spark, "user-route-split")
    routed.select("seq", "user_name", "url", "ts", "route").write.partitionBy("route").parquet(folder)
    return spark.read.parquet(folder).select("seq", "route")


def read_routes(spark: SparkSession, folder: str, routes: list[str]) -> DataFrame:
    """Read back selected routes of a routed folder; partition pruning skips the others."""
    return spark.read.parquet(folder).where(F.col("route").isin(routes))


USER_ROUTE_SPLIT_SQL = """
SELECT seq, CASE WHEN user_name = 'Mira' THEN 'hot' WHEN url = './cart' THEN 'cart' ELSE 'main' END AS route
FROM page_views
"""


def string_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower case, trimmed name, URL length in code points, 6-character URL prefix and a label."""
    return _views(spark, data_dir).select(
        "seq", F.lower("user_name").alias("user_lower"), F.trim("user_name").alias("user_trim"),
        F.length("url").alias("url_len"), F.substring("url", 1, 6).alias("url_head"),
        F.concat(F.col("user_name"), F.lit(":"), F.col("url")).alias("label"))


def time_columns(spark: SparkSession, data_dir: str, size: int = 10_000) -> DataFrame:
    """Event time, second truncation, UTC date, formatted text, window bounds and rowtime."""
    v = _views(spark, data_dir)
    event_time = F.timestamp_millis("ts")
    start = window_start("ts", size)
    utc_wall = F.to_utc_timestamp(event_time, F.current_timezone())
    return v.select(
        "seq", event_time.alias("event_time"),
        F.timestamp_seconds(F.floor(F.col("ts") / 1000)).alias("event_sec"),
        F.date_from_unix_date(F.floor(F.col("ts") / 86_400_000).cast("int")).alias("day"),
        F.date_format(utc_wall, "yyyy-MM-dd HH:mm:ss.SSS").alias("text"),
        F.timestamp_millis(start).alias("window_start"),
        F.timestamp_millis(start + F.lit(size)).alias("window_end"),
        F.timestamp_millis(start + F.lit(size - 1)).alias("rowtime"))


TIME_COLUMNS_SQL = """
SELECT seq, make_timestamp(ts * 1000) AS event_time, make_timestamp((ts // 1000) * 1000000) AS event_sec,
       CAST(make_timestamp(ts * 1000) AS DATE) AS day,
       strftime(make_timestamp(ts * 1000), '%Y-%m-%d %H:%M:%S.%g') AS text,
       make_timestamp((ts - (((ts % 10000) + 10000) % 10000)) * 1000) AS window_start,
       make_timestamp((ts - (((ts % 10000) + 10000) % 10000) + 10000) * 1000) AS window_end,
       make_timestamp((ts - (((ts % 10000) + 10000) % 10000) + 9999) * 1000) AS rowtime
FROM page_views
"""


def nested_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a struct, a list and a map per view, and project a field back out of the struct."""
    event = F.struct(F.col("user_name").alias("user"), F.col("url").alias("url"), F.col("ts").alias("ts"))
    return _views(spark, data_dir).select(
        "seq", event.alias("event"), F.array("user_name", "url").alias("fields"),
        F.create_map("user_name", "url").alias("kv")).withColumn("url_again", F.col("event.url"))


def url_hash_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per view, the 32-bit polynomial hash of the URL through a registered SQL function."""
    name = register_string_hash(spark, "url_hash_code")
    return _views(spark, data_dir).select("seq", "url", F.call_function(name, F.col("url")).alias("hash"))


def url_lateral_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each non-NULL URL split at '?', every piece joined to its view with its UTF-16 length."""
    v = _views(spark, data_dir).where(F.col("url").isNotNull())
    pieces = v.select("seq", "user_name", "url",
                      F.posexplode(split_dropping_trailing(F.col("url"), "[?]")).alias("pos", "word"))
    return pieces.withColumn("length", utf16_length(F.col("word")))


def numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arithmetic, modulo, truncating division, maximum, casts and a CASE band per car reading."""
    speed = F.col("speed")
    known = speed.isNotNull()
    return read_table(spark, data_dir, "car_telemetry").select(
        "seq", (speed + 5).alias("plus5"), (speed % 7).alias("mod7"),
        F.expr("CAST(speed DIV 3 AS INT)").alias("div3"),
        F.when(known, F.greatest(speed, F.lit(50))).alias("at_least_50"),
        F.col("distance").cast("long").alias("metres"),
        F.when(speed < 50, "slow").when(speed < 120, "normal").when(known, "fast").alias("band"))


NUMERIC_COLUMNS_SQL = """
SELECT seq, speed + 5 AS plus5, speed % 7 AS mod7, CAST(trunc(speed / 3) AS INTEGER) AS div3,
       CASE WHEN speed IS NOT NULL THEN greatest(speed, 50) END AS at_least_50,
       CAST(trunc(distance) AS BIGINT) AS metres,
       CASE WHEN speed < 50 THEN 'slow' WHEN speed < 120 THEN 'normal' WHEN speed IS NOT NULL THEN 'fast' END AS band
FROM car_telemetry
"""


def connect_orders_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order events and page views mapped to one shape (side, seq, user, detail, ts) and merged."""
    orders = read_table(spark, data_dir, "order_events")
    return connect(orders, _views(spark, data_dir),
                   [F.col("seq"), F.col("user_id").alias("user"),
                    F.concat(F.col("event_type"), F.lit(":"), F.col("order_id")).alias("detail"), F.col("ts")],
                   [F.col("seq"), F.col("user_name").alias("user"), F.col("url").alias("detail"), F.col("ts")],
                   names=("order", "view"))


CONNECT_ORDERS_VIEWS_SQL = """
SELECT 'order' AS side, seq, user_id AS "user", event_type || ':' || order_id AS detail, ts FROM order_events
UNION ALL SELECT 'view', seq, user_name, url, ts FROM page_views
"""


def weighted_mean(value: str, weight: str) -> Column:
    """Aggregate: ``sum(value * weight) / sum(weight)`` truncated toward zero, exact; NULL for zero weight.

    Built from two decimal sums, so Spark aggregates it partially before the
    shuffle like any built-in aggregate.
    """
    num = F.sum(F.col(value).cast("decimal(20,0)") * F.col(weight).cast("decimal(20,0)"))
    den = F.sum(F.col(weight).cast("decimal(20,0)"))
    return F.call_function("div", num, F.nullif(den, F.lit(0))).cast("long")


def weighted_speed_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per car, the integer speed-weighted mean of reading times (readings with a speed only)."""
    cars = read_table(spark, data_dir, "car_telemetry").where(F.col("speed").isNotNull())
    return cars.groupBy("car_id").agg(weighted_mean("ts", "speed").alias("avg_ts"))


WEIGHTED_SPEED_AVERAGE_SQL = """
SELECT car_id, CASE WHEN sum(speed) = 0 THEN NULL
                    ELSE CAST(trunc(sum(ts::HUGEINT * speed) / sum(speed)) AS BIGINT) END AS avg_ts
FROM car_telemetry WHERE speed IS NOT NULL GROUP BY car_id
"""

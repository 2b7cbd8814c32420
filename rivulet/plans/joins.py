"""Joins between event streams stored as tables: interval, window, reconciliation, lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.joins import async_enrich, interval_join
from rivulet.operators.windows import window_start
from rivulet.sources.tables import read_table

SECOND = 1_000


def order_click_interval_join(spark: SparkSession, data_dir: str, lo: int = -5 * SECOND,
                              hi: int = 10 * SECOND) -> DataFrame:
    """Each order creation paired with the same user's views from 5 s before to 10 s after it."""
    creates = read_table(spark, data_dir, "order_events").where(F.col("event_type") == "create").select(
        "user_id", "order_id", F.col("seq").alias("order_seq"), F.col("ts").alias("order_ts"))
    views = read_table(spark, data_dir, "page_views").select(
        "user_name", F.col("seq").alias("view_seq"), "url", F.col("ts").alias("view_ts"))
    pairs = interval_join(creates, views, [("user_id", "user_name")], "order_ts", "view_ts", lo, hi)
    return pairs.select("user_id", "order_id", "order_seq", "order_ts", "view_seq", "url", "view_ts")


ORDER_CLICK_INTERVAL_JOIN_SQL = """
SELECT o.user_id, o.order_id, o.seq AS order_seq, o.ts AS order_ts, v.seq AS view_seq, v.url, v.ts AS view_ts
FROM order_events o JOIN page_views v ON o.user_id = v.user_name AND v.ts BETWEEN o.ts - 5000 AND o.ts + 10000
WHERE o.event_type = 'create'
"""


def order_click_window_join(spark: SparkSession, data_dir: str, size: int = 5 * SECOND) -> DataFrame:
    """All pairs of a user's order events and views that fall in the same tumbling window."""
    orders = read_table(spark, data_dir, "order_events").select(
        "user_id", window_start("ts", size).alias("window_start"), F.col("seq").alias("order_seq"),
        "event_type", F.col("ts").alias("order_ts"))
    views = read_table(spark, data_dir, "page_views").select(
        F.col("user_name").alias("user_id"), window_start("ts", size).alias("window_start"),
        F.col("seq").alias("view_seq"), F.col("ts").alias("view_ts"))
    return orders.join(views, ["user_id", "window_start"]).select(
        "user_id", "window_start", "order_seq", "event_type", "view_seq", "order_ts", "view_ts")


ORDER_CLICK_WINDOW_JOIN_SQL = """
SELECT o.user_id, o.ts - (((o.ts % 5000) + 5000) % 5000) AS window_start, o.seq AS order_seq, o.event_type,
       v.seq AS view_seq, o.ts AS order_ts, v.ts AS view_ts
FROM order_events o JOIN page_views v ON o.user_id = v.user_name
  AND o.ts - (((o.ts % 5000) + 5000) % 5000) = v.ts - (((v.ts % 5000) + 5000) % 5000)
"""


def _latest(cond, col: str):
    """Value of ``col`` on the row with the largest ``seq`` among rows where ``cond`` holds."""
    return F.max_by(F.col(col), F.when(cond, F.col("seq")))


def reconcile(payments: DataFrame, app_wait: int, provider_wait: int) -> DataFrame:
    """Match app payments with provider confirmations per order.

    Per order and channel only the latest row (largest ``seq``) counts. A pair
    matches when ``app_ts - provider_wait <= provider_ts <= app_ts + app_wait``;
    otherwise each side present is reported alone. One aggregation per order,
    partially aggregated before the shuffle.
    """
    is_app = F.col("channel") == "app"
    is_provider = F.col("channel") == "third-party"
    sides = payments.groupBy("order_id").agg(
        F.max(F.when(is_app, F.col("seq"))).alias("__app_seq"),
        F.max(F.when(is_provider, F.col("seq"))).alias("__prov_seq"),
        _latest(is_app, "ts").alias("app_ts"), _latest(is_provider, "ts").alias("provider_ts"),
        _latest(is_provider, "status").alias("status"))
    has_app, has_prov = F.col("__app_seq").isNotNull(), F.col("__prov_seq").isNotNull()
    matched = has_app & has_prov & F.col("provider_ts").between(
        F.col("app_ts") - F.lit(provider_wait), F.col("app_ts") + F.lit(app_wait))
    rows = (F.when(matched, F.array(F.struct(F.lit("matched").alias("result"), F.col("app_ts").alias("a"),
                                             F.col("provider_ts").alias("p"), F.col("status").alias("s"))))
            .otherwise(F.concat(
                F.when(has_app, F.array(F.struct(F.lit("app_only").alias("result"), F.col("app_ts").alias("a"),
                                                 F.lit(None).cast("long").alias("p"),
                                                 F.lit(None).cast("string").alias("s"))))
                 .otherwise(F.array().cast("array<struct<result:string,a:bigint,p:bigint,s:string>>")),
                F.when(has_prov, F.array(F.struct(F.lit("provider_only").alias("result"),
                                                  F.lit(None).cast("long").alias("a"),
                                                  F.col("provider_ts").alias("p"), F.col("status").alias("s"))))
                 .otherwise(F.array().cast("array<struct<result:string,a:bigint,p:bigint,s:string>>")))))
    return sides.select("order_id", F.explode(rows).alias("r")).select(
        "order_id", "r.result", F.col("r.a").alias("app_ts"), F.col("r.p").alias("provider_ts"),
        F.col("r.s").alias("status"))


def payment_reconciliation(spark: SparkSession, data_dir: str, app_wait: int = 5 * SECOND,
                           provider_wait: int = 0) -> DataFrame:
    """Matched, app-only and provider-only payments per order."""
    return reconcile(read_table(spark, data_dir, "payment_events"), app_wait, provider_wait)


def payment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unmatched payments of ``payment_reconciliation``, the rows to alert on."""
    return payment_reconciliation(spark, data_dir).where(F.col("result") != "matched")


PAYMENT_RECONCILIATION_SQL = """
WITH a AS (SELECT order_id, arg_max_null(ts, seq) AS app_ts FROM payment_events WHERE channel = 'app' GROUP BY 1),
p AS (SELECT order_id, arg_max_null(ts, seq) AS provider_ts, arg_max_null(status, seq) AS status
      FROM payment_events WHERE channel = 'third-party' GROUP BY 1),
j AS (SELECT coalesce(a.order_id, p.order_id) AS order_id, app_ts, provider_ts, status,
             a.order_id IS NOT NULL AND p.order_id IS NOT NULL AND provider_ts BETWEEN app_ts AND app_ts + 5000 AS m,
             a.order_id IS NOT NULL AS ha, p.order_id IS NOT NULL AS hp
      FROM a FULL JOIN p ON a.order_id = p.order_id)
SELECT order_id, 'matched' AS result, app_ts, provider_ts, status FROM j WHERE m
UNION ALL SELECT order_id, 'app_only', app_ts, NULL, NULL FROM j WHERE NOT m AND ha
UNION ALL SELECT order_id, 'provider_only', NULL, provider_ts, status FROM j WHERE NOT m AND hp
"""


PAYMENT_ALERTS_SQL = f"SELECT * FROM ({PAYMENT_RECONCILIATION_SQL}) WHERE result <> 'matched'"


def stand_in_lookup(row: dict) -> str:
    """Stand-in for the external service: ``key-`` and the row's seq modulo 10."""
    return f"key-{int(row['seq']) % 10}"


def async_lookup_enrichment(spark: SparkSession, data_dir: str, capacity: int = 20, timeout_s: float = 10.0,
                            ordered: bool = True, failures=None) -> DataFrame:
    """Each view enriched by an external lookup, at most ``capacity`` calls in flight per task.

    Failed or timed-out lookups give NULL and are added to the caller's ``failures`` accumulator.
    """
    views = read_table(spark, data_dir, "page_views").select("seq", "user_name")
    return async_enrich(views, stand_in_lookup, "lookup", "seq long, user_name string, lookup string",
                        capacity=capacity, timeout_s=timeout_s, ordered=ordered, failures=failures)


ASYNC_LOOKUP_ENRICHMENT_SQL = "SELECT seq, user_name, 'key-' || (seq % 10) AS lookup FROM page_views"

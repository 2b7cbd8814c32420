"""Streaming jobs that keep what they know in stored tables.

Keyed state in memory is the wrong place for a whole archive, or for rows that
wait for a rule nobody has written yet. These jobs keep both as tables that
grow by one part per micro-batch. A batch reads the parts before its own and
writes only its own, which a repeated batch replaces, so a job can be stopped
anywhere without losing or repeating a row. Rows must arrive in ascending
``seq`` from batch to batch, in any order within one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rivulet.operators.joins import attach_versions, version_intervals
from rivulet.operators.ordered import Blocks, floor_div, over_preceding
from rivulet.streaming.jobs import run_foreach_batch

HOUR = 3_600_000


class Parts:
    """A table with one part per micro-batch."""

    def __init__(self, spark: SparkSession, folder: str, schema: str) -> None:
        self.spark, self.folder = spark, folder
        self.schema = StructType.fromDDL(f"{schema}, batch_id long")
        # The first batch finds a table without rows.
        spark.createDataFrame([], StructType.fromDDL(schema)).write.mode("ignore").parquet(f"{folder}/batch_id=-1")

    def put(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.folder}/batch_id={batch_id}")

    def upto(self, batch_id: int) -> DataFrame:
        """All parts up to that of ``batch_id``, with their number as ``batch_id``."""
        return self.spark.read.schema(self.schema).parquet(self.folder).where(F.col("batch_id") <= batch_id)

    def part(self, batch_id: int) -> DataFrame:
        return self.upto(batch_id).where(F.col("batch_id") == batch_id).drop("batch_id")


def archive_once(views: DataFrame, folder: str) -> None:
    """Archive each page view once, in ``folder/views``, however late its copies come.

    Rows with equal user, URL and time are copies; the one that arrived first stays. Only the
    archive's rows from the time range of a batch are compared with it.
    """
    archive = Parts(views.sparkSession, f"{folder}/views", "seq long, user_name string, url string, ts long, arrived_at timestamp")

    def add(batch: DataFrame, batch_id: int) -> None:
        low, high = batch.agg(F.min("ts"), F.max("ts")).first()
        first = (batch.groupBy("user_name", "url", "ts").agg(F.min(F.struct("seq", "arrived_at")).alias("first"))
                 .select("first.seq", "user_name", "url", "ts", "first.arrived_at"))
        known = archive.upto(batch_id - 1).where(F.col("ts").between(F.lit(low), F.lit(high)) | F.col("ts").isNull())
        same = [first[c].eqNullSafe(known[c]) for c in ("user_name", "url", "ts")]
        archive.put(first.join(known, same, "left_anti"), batch_id)

    run_foreach_batch(views, add, f"{folder}/_checkpoint")


def _merged(spans: DataFrame, keys: list[str], gap: int) -> DataFrame:
    """Spans of time (``first``, ``last``) with ``n`` rows, merged per key where they are at most ``gap`` apart."""
    order = Window.partitionBy(*keys).orderBy("first")
    known = spans.withColumn("reach", F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1)))
    opens = F.col("reach").isNull() | (F.col("first") - F.col("reach") > gap)
    started = known.withColumn("start", F.max(F.when(opens, F.col("first"))).over(order))
    return started.groupBy(*keys, F.col("start").alias("first")).agg(F.max("last").alias("last"), F.sum("n").alias("n"))


def sessions_stream(stream: DataFrame, key: str, ts_ms: str, gap_ms: int, delay_ms: int, folder: str,
                    block_ms: int | None = None) -> None:
    """Write to ``folder/sessions`` each key's sessions of rows at most ``gap_ms`` apart, once no row can join them.

    ``read_sessions`` returns them. No row may be ``delay_ms`` or more behind the latest one before
    it. A batch merges its rows with the sessions that the batch before left open, so most sessions
    begin and end within a batch and are never looked up. It does so in blocks of time, which spread
    a busy key over the tasks; only what touches the edge of a block is then merged across blocks.
    """
    kind = stream.schema[key].dataType.simpleString()
    found = Parts(stream.sparkSession, f"{folder}/sessions", f"`{key}` {kind}, first long, last long, n long, closed boolean")

    def add(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col(ts_ms).isNotNull()).select(key, F.col(ts_ms).alias("first"), F.col(ts_ms).alias("last"), F.lit(1).cast("long").alias("n"))
        size = Blocks("first", block_ms, min_size=gap_ms + 1).width(new)
        block, end = F.col("block"), (F.col("block") + 1) * size
        left = found.part(batch_id - 1).where("not closed").drop("closed")
        # An open session has a piece in each of its blocks; the first one holds its count.
        pieces = left.withColumn("block", F.explode(F.sequence(floor_div("first", size), floor_div("last", size)))).select(
            key, F.greatest("first", block * size).alias("first"), F.least("last", end).alias("last"),
            F.when(F.col("first") >= block * size, F.col("n")).otherwise(0).alias("n"), "block")
        spans = _merged(new.withColumn("block", floor_div("first", size)).unionByName(pieces), [key, "block"], gap_ms).persist()
        at_edge = (F.col("first") - block * size <= gap_ms) | (end - F.col("last") <= gap_ms)
        sessions = spans.where(~at_edge).drop("block").unionByName(_merged(spans.where(at_edge), [key], gap_ms))
        latest = spans.agg(F.max("last")).first()[0]
        found.put(sessions.withColumn("closed", F.col("last") + gap_ms < F.lit(latest) - delay_ms), batch_id)
        spans.unpersist()

    run_foreach_batch(stream, add, f"{folder}/_checkpoint")


def read_sessions(spark: SparkSession, folder: str, key: str, gap_ms: int) -> DataFrame:
    """The closed sessions that ``sessions_stream`` has written; each ends ``gap_ms`` after its last row."""
    closed = spark.read.parquet(f"{folder}/sessions").where("closed")
    return closed.select(key, F.col("first").alias("session_start"), (F.col("last") + gap_ms).alias("session_end"), F.col("n").alias("cnt"))


def _report(counts: DataFrame, size: int) -> DataFrame:
    """Traffic of each window, from views per window, user and URL."""
    totals = counts.groupBy("window_start").agg(
        F.sum("views").alias("pv"), F.count_distinct("user_name").alias("uv"),
        F.sum(F.when(F.col("url").isNull(), F.col("views")).otherwise(0)).alias("null_urls"))
    top = (counts.where("url is not null").groupBy("window_start", "url").agg(F.sum("views").alias("n"))
           .groupBy("window_start").agg(F.min(F.struct((-F.col("n")).alias("less"), "url")).alias("top")))
    return totals.join(top, "window_start", "left").select(
        "window_start", (F.col("window_start") + size).alias("window_end"), "pv", "uv", "null_urls",
        F.col("top.url").alias("top_url"), (-F.col("top.less")).alias("top_cnt"))


def report_hours(views: DataFrame, folder: str, size: int = HOUR) -> None:
    """Keep a report of the page views of each hour up to date; ``read_hours`` returns it.

    A batch stores its counts per hour, user and URL, and reports anew the hours that it has rows of.
    """
    spark = views.sparkSession
    counts = Parts(spark, f"{folder}/counts", "window_start long, user_name string, url string, views long")
    report = Parts(spark, f"{folder}/report", _REPORT)

    def add(batch: DataFrame, batch_id: int) -> None:
        start = (floor_div("ts", size) * size).alias("window_start")
        counts.put(batch.groupBy(start, "user_name", "url").agg(F.count(F.lit(1)).alias("views")), batch_id)
        changed = counts.part(batch_id).select("window_start").distinct()
        report.put(_report(counts.upto(batch_id).join(changed, "window_start", "left_semi"), size), batch_id)

    run_foreach_batch(views, add, f"{folder}/_checkpoint")


_REPORT = "window_start long, window_end long, pv long, uv long, null_urls long, top_url string, top_cnt long"


def read_hours(spark: SparkSession, folder: str) -> DataFrame:
    """The report that ``report_hours`` keeps: the newest row of each hour."""
    rows = spark.read.schema(StructType.fromDDL(f"{_REPORT}, batch_id long")).parquet(f"{folder}/report")
    names = StructType.fromDDL(_REPORT).names
    return rows.groupBy("window_start").agg(F.max_by(F.struct(names), "batch_id").alias("newest")).select("newest.*")


def order_click_windows(orders: DataFrame, views: DataFrame, folder: str, delays: tuple[int, int], size: int = 5_000) -> None:
    """Write to ``folder/pairs`` each order event with each view of the same user in the same window.

    Either stream may be ahead. No row may be as far behind the latest one of its stream as that
    stream's delay says. A batch stores the rows of windows that can still gain rows, and forgets the others.
    """
    spark = orders.sparkSession
    row = "is_order boolean, user_id string, seq long, event_type string, ts long, window_start long"
    waiting = Parts(spark, f"{folder}/waiting", row)
    pairs = Parts(spark, f"{folder}/pairs", "user_id string, window_start long, order_seq long, event_type string, view_seq long, order_ts long, view_ts long")
    both = orders.select(F.lit(True).alias("is_order"), "user_id", "seq", "event_type", "ts").unionByName(
        views.select(F.lit(False).alias("is_order"), F.col("user_name").alias("user_id"), "seq", F.lit(None).cast("string").alias("event_type"), "ts"))

    def add(batch: DataFrame, batch_id: int) -> None:
        new = batch.withColumn("window_start", floor_div("ts", size) * size).withColumn("new", F.lit(True))
        rows = new.unionByName(waiting.part(batch_id - 1).withColumn("new", F.lit(False)))
        placed = ["user_id", "window_start"]
        ordered = rows.where("is_order").select(*placed, F.col("seq").alias("order_seq"), "event_type", F.col("ts").alias("order_ts"), F.col("new").alias("new_order"))
        viewed = rows.where("not is_order").select(*placed, F.col("seq").alias("view_seq"), F.col("ts").alias("view_ts"), F.col("new").alias("new_view"))
        pairs.put(ordered.join(viewed, placed).where("new_order or new_view").select(
            *placed, "order_seq", "event_type", "view_seq", "order_ts", "view_ts"), batch_id)
        # The latest row of a stream always waits, so it is known here even if the stream has brought nothing new.
        latest = rows.agg(F.max(F.when(F.col("is_order"), F.col("ts"))), F.max(F.when(~F.col("is_order"), F.col("ts")))).first()
        passed = None if None in tuple(latest) else min(ts - delay for ts, delay in zip(latest, delays))
        waiting.put(rows.drop("new").where(F.lit(True) if passed is None else F.col("window_start") + size > passed), batch_id)

    run_foreach_batch(both, add, f"{folder}/_checkpoint")


def match_changing_patterns(actions: DataFrame, rules: DataFrame, folder: str) -> None:
    """Write to ``folder/alerts`` each action that completes the pattern in force at its time.

    Both inputs are streams, and either may be ahead. Rules arrive in order of their time, so an
    action is judged once a rule of a later time has been read, of whatever kind; until then a
    pattern that applies to it may still come. A pattern is a pair of actions that an account
    takes one directly after the other.
    """
    spark = actions.sparkSession
    control = Parts(spark, f"{folder}/rules", "rule_id long, kind string, first string, second string, ts long")
    last = Parts(spark, f"{folder}/last", "seq long, user_id string, action string")
    pairs = Parts(spark, f"{folder}/pairs", "seq long, user_id string, before string, action string, ts long")
    alerts = Parts(spark, f"{folder}/alerts", "seq long, user_id string, first_action string, second_action string")
    both = actions.select("seq", "user_id", "action", "ts").unionByName(
        rules.select("rule_id", "kind", "first", "second", "ts"), allowMissingColumns=True)

    def add(batch: DataFrame, batch_id: int) -> None:
        control.put(batch.where("rule_id is not null").select("rule_id", "kind", "first", "second", "ts"), batch_id)
        new = batch.where("rule_id is null").select("seq", "user_id", "action", "ts", F.lit(True).alias("new"))
        rows = new.unionByName(last.part(batch_id - 1).withColumn("new", F.lit(False)), allowMissingColumns=True)
        followed = over_preceding(rows, ["user_id"], ["seq"], 1, {"before": lambda w: F.lag("action", 1).over(w)}, Blocks("seq", None))
        pairs.put(followed.where("new").select("seq", "user_id", "before", "action", "ts"), batch_id)
        last.put(rows.groupBy("user_id").agg(F.max(F.struct("seq", "action")).alias("last"))
                 .select("last.seq", "user_id", "last.action"), batch_id)

        known = control.upto(batch_id)
        judged, now = known.agg(F.max(F.when(F.col("batch_id") < batch_id, F.col("ts"))), F.max("ts")).first()
        waited = (F.col("batch_id") == batch_id) | (F.lit(True) if judged is None else F.col("ts") >= judged)
        due = pairs.upto(batch_id).where(waited & (F.col("ts") < F.lit(now))).drop("batch_id")
        patterns = version_intervals(known.where("kind = 'action_pair' and second is not null"), [], ["first", "second"])
        found = attach_versions(due, patterns, "ts", [(due["before"], "first"), (due["action"], "second")])
        alerts.put(found.select("seq", "user_id", F.col("first").alias("first_action"), F.col("second").alias("second_action")), batch_id)

    run_foreach_batch(both, add, f"{folder}/_checkpoint")

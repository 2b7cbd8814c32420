"""Sequence patterns, rule matching and keyed recurrences.

Patterns that look a bounded number of rows back (three failed logins) use
blocked window frames; "next matching row" patterns (create then pay, buffered
rule pairs) become suffix minima over a reversed order, also blocked. Only
true recurrences run rows through Python in order, per block, since their steps
compose (a state machine, a timer chain, a distance threshold chain).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.chains import threshold_firings
from rivulet.operators.fold import KeyedProcess, keyed_fold
from rivulet.operators.joins import attach_versions, interval_join, version_intervals
from rivulet.operators.lateness import behind_watermark
from rivulet.operators.machines import invalid_transitions
from rivulet.operators.ordered import Blocks, block_size_for, floor_div, over_preceding, running
from rivulet.operators.patterns import consecutive_matches, followed_by
from rivulet.operators.timers import firings
from rivulet.sources.tables import read_table

SECOND = 1_000
MINUTE = 60_000


def login_fail_alerts(spark: SparkSession, data_dir: str, within: int = 10 * SECOND,
                      block_ms: int | None = None) -> DataFrame:
    """Three consecutive failed logins of an account (in (ts, seq) order) spanning under ``within`` ms.

    Each match is found at its third row by looking two rows back; matches overlap.
    """
    acts = read_table(spark, data_dir, "account_actions").select("seq", "user_id", "action", "ts")
    hits = consecutive_matches(acts, ["user_id"], "ts", "seq", F.col("action") == "fail", 3, within,
                               ["seq"], Blocks("ts", block_ms))
    return hits.select(
        "user_id", F.col("seq_2").alias("first_seq"), F.col("seq_1").alias("second_seq"),
        F.col("seq").alias("third_seq"), F.col("ts_2").alias("first_ts"), F.col("ts_1").alias("second_ts"),
        F.col("ts").alias("third_ts"))


LOGIN_FAIL_ALERTS_SQL = """
SELECT user_id, s2 AS first_seq, s1 AS second_seq, seq AS third_seq, t2 AS first_ts, t1 AS second_ts, ts AS third_ts
FROM (SELECT *, lag(seq, 1) OVER w AS s1, lag(seq, 2) OVER w AS s2, lag(action, 1) OVER w AS a1,
             lag(action, 2) OVER w AS a2, lag(ts, 1) OVER w AS t1, lag(ts, 2) OVER w AS t2
      FROM account_actions WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq))
WHERE action = 'fail' AND a1 = 'fail' AND a2 = 'fail' AND ts - t2 < 10000
"""


def late_login_rows(spark: SparkSession, data_dir: str, delay: int = 0, block_size: int | None = None) -> DataFrame:
    """Side output of ``login_fail_alerts`` on streams: rows behind the watermark in arrival order."""
    acts = read_table(spark, data_dir, "account_actions")
    return behind_watermark(acts, delay, block_size=block_size).where("behind").drop("behind")


def order_pay_timeout(spark: SparkSession, data_dir: str, within: int = 15 * MINUTE,
                      block_ms: int | None = None) -> DataFrame:
    """Each order creation with its next payment within ``within`` ms, else a timeout.

    The next payment after a row is a running minimum of payment (ts, seq)
    over the order's rows in reversed (ts, seq) order.
    """
    ev = read_table(spark, data_dir, "order_events").select("seq", "order_id", "user_id", "event_type", "ts")
    pairs = followed_by(ev, ["order_id"], "ts", "seq", F.col("event_type") == "create",
                        F.col("event_type") == "pay", within, Blocks("__nts", block_ms))
    return pairs.select(
        "order_id", "user_id", F.col("seq").alias("create_seq"), F.col("ts").alias("create_ts"),
        F.when(F.col("matched"), "paid").otherwise("timeout").alias("result"),
        F.col("then_seq").alias("pay_seq"), F.col("then_ts").alias("pay_ts"))


def order_pay_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The separate timeout output of ``order_pay_timeout``."""
    return order_pay_timeout(spark, data_dir).where(F.col("result") == "timeout")


ORDER_PAY_TIMEOUT_SQL = """
WITH c AS (SELECT * FROM order_events WHERE event_type = 'create'),
p AS (SELECT * FROM order_events WHERE event_type = 'pay'),
nxt AS (
  SELECT c.seq AS create_seq, min({'ts': p.ts, 'seq': p.seq}) AS n FROM c JOIN p
    ON c.order_id = p.order_id AND (p.ts > c.ts OR (p.ts = c.ts AND p.seq > c.seq))
  GROUP BY c.seq)
SELECT c.order_id, c.user_id, c.seq AS create_seq, c.ts AS create_ts,
       CASE WHEN n IS NOT NULL AND n.ts - c.ts < 900000 THEN 'paid' ELSE 'timeout' END AS result,
       CASE WHEN n IS NOT NULL AND n.ts - c.ts < 900000 THEN n.seq END AS pay_seq,
       CASE WHEN n IS NOT NULL AND n.ts - c.ts < 900000 THEN n.ts END AS pay_ts
FROM c LEFT JOIN nxt ON c.seq = nxt.create_seq
"""


def _rules(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return read_table(spark, data_dir, "broadcast_rules").where(F.col("kind") == kind)


def rule_pair_matching(spark: SparkSession, data_dir: str, block_size: int | None = None) -> DataFrame:
    """Per colour and rule, each buffered first-shape item paired with the next second-shape item.

    An item of the rule's first shape waits in the (colour, rule) buffer until
    the next item of its second shape, which pairs with everything buffered
    and empties it. So each first item pairs with exactly the next later
    second item of its buffer: a suffix minimum, not a fold.
    """
    items = read_table(spark, data_dir, "shape_items").select("seq", "color", "shape", "ts")
    rules = _rules(spark, data_dir, "shape_pair").where(F.col("second").isNotNull())
    iv = version_intervals(rules, ["rule_name"], ["first", "second"])
    as_first = attach_versions(items, iv, "ts", [(items["shape"], "first")]).select(
        "seq", "color", "rule_name", F.lit(0).alias("__kind"))
    as_second = attach_versions(items, iv, "ts", [(items["shape"], "second")]).select(
        "seq", "color", "rule_name", F.lit(1).alias("__kind"))
    marks = as_first.unionByName(as_second).withColumn("__nseq", -F.col("seq"))
    size = block_size or block_size_for(items.select((-F.col("seq")).alias("__nseq")), "__nseq", spread=False)
    closer = F.when(F.col("__kind") == 1, F.col("seq"))
    nxt = running(marks, ["color", "rule_name"], ["__nseq", "__kind"], {"__second": ("min", closer)},
                  Blocks("__nseq", size), exclusive=True)
    return nxt.where((F.col("__kind") == 0) & F.col("__second").isNotNull()).select(
        "color", "rule_name", F.col("seq").alias("first_seq"), F.col("__second").alias("second_seq"))


_RULE_VERSIONS_SQL = """
rv AS (
  SELECT i.seq, i.color, i.shape, r.rule_name,
         max({'rule_id': r.rule_id, 'first': r.first, 'second': r.second}) AS v
  FROM shape_items i JOIN rules r ON r.ts <= i.ts GROUP BY i.seq, i.color, i.shape, r.rule_name)
"""

RULE_PAIR_MATCHING_SQL = f"""
WITH rules AS (SELECT * FROM broadcast_rules WHERE kind = 'shape_pair' AND second IS NOT NULL),
{_RULE_VERSIONS_SQL},
marks AS (
  SELECT seq, color, rule_name, 0 AS k FROM rv WHERE shape = v.first
  UNION ALL SELECT seq, color, rule_name, 1 FROM rv WHERE shape = v.second)
SELECT f.color, f.rule_name, f.seq AS first_seq, min(s.seq) AS second_seq
FROM marks f JOIN marks s ON f.color = s.color AND f.rule_name = s.rule_name AND s.k = 1 AND s.seq > f.seq
WHERE f.k = 0 GROUP BY f.color, f.rule_name, f.seq
"""


def latest_rule_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape items enriched with the rules in effect at their time whose first shape is the item's."""
    items = read_table(spark, data_dir, "shape_items").select("seq", "color", "shape", "ts")
    iv = version_intervals(_rules(spark, data_dir, "shape_pair"), ["rule_name"], ["first", "second"])
    joined = attach_versions(items, iv, "ts", [(items["shape"], "first")], how="left")
    return joined.select("seq", "color", "shape", "rule_name", "second")


LATEST_RULE_ENRICHMENT_SQL = f"""
WITH rules AS (SELECT * FROM broadcast_rules WHERE kind = 'shape_pair'),
{_RULE_VERSIONS_SQL},
hits AS (SELECT seq, rule_name, v.second AS second FROM rv WHERE shape = v.first)
SELECT i.seq, i.color, i.shape, h.rule_name, h.second FROM shape_items i LEFT JOIN hits h USING (seq)
"""


def action_pattern_detection(spark: SparkSession, data_dir: str, block_size: int | None = None) -> DataFrame:
    """Accounts whose previous and current actions equal the newest action pattern in effect."""
    acts = read_table(spark, data_dir, "account_actions").select("seq", "user_id", "action", "ts")
    prev = over_preceding(acts, ["user_id"], ["seq"], 1, {"__prev": lambda w: F.lag("action", 1).over(w)},
                          Blocks("seq", block_size))
    patterns = _rules(spark, data_dir, "action_pair").where(F.col("second").isNotNull())
    iv = version_intervals(patterns, [], ["first", "second"])
    hits = attach_versions(prev, iv, "ts", [(prev["__prev"], "first"), (prev["action"], "second")])
    return hits.select("seq", "user_id", F.col("first").alias("first_action"), F.col("second").alias("second_action"))


ACTION_PATTERN_DETECTION_SQL = """
WITH p AS (SELECT * FROM broadcast_rules WHERE kind = 'action_pair' AND second IS NOT NULL),
a AS (SELECT *, lag(action) OVER (PARTITION BY user_id ORDER BY seq) AS prev FROM account_actions),
cur AS (SELECT a.seq, max({'rule_id': p.rule_id, 'first': p.first, 'second': p.second}) AS v
        FROM a JOIN p ON p.ts <= a.ts GROUP BY a.seq)
SELECT a.seq, a.user_id, v.first AS first_action, v.second AS second_action
FROM a JOIN cur USING (seq) WHERE a.prev = v.first AND a.action = v.second
"""


# Valid moves of the per-address state machine: (state, event) -> next state.
# Reaching Terminal returns the address to Initial; every other pair is invalid.
TRANSITIONS = {
    ("Initial", "a"): "W",
    ("Initial", "c"): "X",
    ("W", "b"): "Y",
    ("X", "b"): "Y",
    ("X", "d"): "Z",
    ("Y", "e"): "Z",
    ("Z", "g"): "Terminal",
}


STATES = ["Initial", "W", "X", "Y", "Z"]


def dotted_ipv4(col) -> F.Column:
    """A signed 32-bit address read as unsigned and written as dotted decimal."""
    return F.concat_ws(".", *[F.shiftrightunsigned(col, s).bitwiseAND(255).cast("string") for s in (24, 16, 8, 0)])


def state_machine_alerts(spark: SparkSession, data_dir: str, block_size: int | None = None) -> DataFrame:
    """Alerts for events invalid in their address's current state; invalid events leave it unchanged.

    Each address's history is split into blocks that are summarised, chained
    and replayed in parallel, so one busy address does not serialise the job.
    """
    events = read_table(spark, data_dir, "machine_events").select("seq", "source_address", "type")
    size = block_size or block_size_for(events, "seq", spread=False)
    alerts = invalid_transitions(events, ["source_address"], "seq", "type", TRANSITIONS, STATES, "Initial", "Terminal",
                                 ["seq", "source_address"], "seq long, source_address int, state string, event string",
                                 Blocks("seq", size))
    return alerts.select("seq", dotted_ipv4(F.col("source_address")).alias("address"), "state", "event")


def car_top_speed(spark: SparkSession, data_dir: str, threshold: float = 50.0, span: int = 10 * SECOND,
                  block_size: int | None = None) -> DataFrame:
    """Per car, whenever distance grew by more than ``threshold`` since the last firing, the fastest
    reading of the last ``span`` ms (earliest arrival wins ties).

    Firings are found block by block, so a busy car is spread over many tasks; each is then joined to
    the readings around it.
    """
    cars = read_table(spark, data_dir, "car_telemetry").where(F.col("speed").isNotNull()) \
        .select("seq", "car_id", "speed", "distance", "ts")
    blocks = Blocks("seq", block_size).sized(cars, ["car_id"])
    latest = running(cars, ["car_id"], ["seq"], {"now": ("max", F.col("ts"))}, blocks)
    fired = threshold_firings(latest.select("car_id", "seq", "distance", "now"), "car_id", "seq", "distance", threshold, blocks)
    fired = fired.select(F.col("car_id").alias("car"), F.col("seq").alias("fire_seq"), "now")
    near = interval_join(fired, cars, [("car", "car_id")], "now", "ts", 1 - span, 0).where("seq <= fire_seq")
    best = F.min(F.struct((-F.col("speed")).alias("slow"), "seq", "speed", "distance", "ts")).alias("best")
    return near.groupBy("car_id", "fire_seq").agg(best).select("car_id", "fire_seq", "best.seq", "best.speed", "best.distance", "best.ts")


def periodic_pv_report(spark: SparkSession, data_dir: str, period: int = 10 * SECOND,
                       block_ms: int | None = None) -> DataFrame:
    """Per user, the cumulative view count at ``period`` ms after each view that finds no pending report.

    Reports and counts are both found block by block, so a busy user is spread over many tasks.
    """
    views = read_table(spark, data_dir, "page_views").select("user_name", "ts")
    blocks = Blocks("ts", block_ms).sized(views, ["user_name"])
    reports = firings(views, ["user_name"], "ts", period, blocks)
    both = views.withColumn("report", F.lit(0)).unionByName(
        reports.select("user_name", F.col("fire_ts").alias("ts"), F.lit(1).alias("report")))
    counted = running(both, ["user_name"], ["ts", "report"], {"cnt": ("count", F.when(F.col("report") == 0, 1))}, blocks)
    return counted.where(F.col("report") == 1).select("user_name", F.col("ts").alias("fire_ts"), "cnt")


class _HandMadeWindows(KeyedProcess):
    """Tumbling-window counts kept in keyed state and emitted by a timer at each window's end."""

    def __init__(self, size: int) -> None:
        self.size = size
        self.keys_seen = 0

    def open(self):
        self.keys_seen = 0

    def start_key(self, key):
        self.keys_seen += 1
        return {}

    def process(self, key, counts, row, timers):
        start = int(row.ts) - int(row.ts) % self.size
        counts[start] = counts.get(start, 0) + 1
        timers.register(start + self.size - 1)
        return counts, ()

    def on_timer(self, key, counts, when, timers):
        start = when + 1 - self.size
        return counts, [(key[0], start, start + self.size, counts.pop(start))]


def keyed_fold_udf(spark: SparkSession, data_dir: str, size: int = 10 * SECOND) -> DataFrame:
    """User logic per key with state, timers and hooks: per-user tumbling counts built by hand.

    No window crosses a span of 360 windows, so each user's spans are folded apart, in parallel.
    """
    views = read_table(spark, data_dir, "page_views").select("seq", "user_name", "ts")
    views = views.withColumn("span", floor_div("ts", 360 * size))
    return keyed_fold(views, ["user_name", "span"], ["ts", "seq"], lambda: _HandMadeWindows(size),
                      "user_name string, window_start long, window_end long, cnt long", time_col="ts")


KEYED_FOLD_UDF_SQL = """
SELECT user_name, ts - (((ts % 10000) + 10000) % 10000) AS window_start,
       ts - (((ts % 10000) + 10000) % 10000) + 10000 AS window_end, count(*) AS cnt
FROM page_views GROUP BY ALL
"""


ORDER_PAY_TIMEOUTS_SQL = f"SELECT * FROM ({ORDER_PAY_TIMEOUT_SQL}) WHERE result = 'timeout'"

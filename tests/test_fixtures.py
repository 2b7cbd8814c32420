"""Operators on small hand-made inputs with known answers.

The inputs are made up for the tests, but for the sessions and the count
windows: those are recorded results that the operators must reproduce.
"""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from rivulet.functions.strings import tokenize
from rivulet.operators.joins import interval_join
from rivulet.operators.lateness import mark_late
from rivulet.operators.machines import invalid_transitions
from rivulet.operators.ordered import Blocks, over_preceding
from rivulet.operators.patterns import consecutive_matches, followed_by, sequence_audit
from rivulet.operators.windows import count_tumble, cumulate, sessions, sliding, top_n, tumbling
from rivulet.plans.joins import reconcile
from rivulet.plans.patterns import STATES, TRANSITIONS

CLICKS = [("Nora", "/garden", 700), ("Timo", "/tools", 1900), ("Nora", "/seeds", 2600), ("Ines", "/garden", 4100),
          ("Nora", "/garden", 5200), ("Ines", "/tools", 7400), ("Timo", "/seeds", 9900), ("Nora", "/tools", 11_300),
          ("Ines", "/seeds", 12_500), ("Ines", "/garden", 12_800), ("Nora", "/seeds", 21_000)]
LINES = ["red apple", "green apple", "apple and pear", "one red pear"]


@pytest.fixture(scope="module")
def clicks(spark):
    return spark.createDataFrame([(i + 1, u, url, ts) for i, (u, url, ts) in enumerate(CLICKS)],
                                 "seq long, user string, url string, ts long")


def test_counts_per_user(clicks):
    got = {r.user: r.cnt for r in clicks.groupBy("user").agg(F.count(F.lit(1)).alias("cnt")).collect()}
    assert got == {"Nora": 5, "Timo": 2, "Ines": 4}


def test_tumbling_windows(clicks):
    got = {(r.window_start, r.user): r.cnt
           for r in tumbling(clicks, "ts", 10_000, ["user"], [F.count(F.lit(1)).alias("cnt")]).collect()}
    assert got == {(0, "Nora"): 3, (0, "Timo"): 2, (0, "Ines"): 2, (10_000, "Nora"): 1, (10_000, "Ines"): 2,
                   (20_000, "Nora"): 1}


def test_sliding_windows(clicks):
    rows = sliding(clicks, "ts", 10_000, 5_000, ["user"], {"cnt": ("count", F.lit(1))}).collect()
    assert Counter(r.window_start for r in rows) == {-5_000: 3, 0: 3, 5_000: 3, 10_000: 2, 15_000: 1, 20_000: 1}


def test_cumulating_windows(clicks):
    rows = cumulate(clicks, "ts", 5_000, 10_000, ["user"], {"cnt": ("count", F.lit(1))}).collect()
    assert Counter(r.window_end for r in rows) == {5_000: 3, 10_000: 3, 15_000: 2, 20_000: 2, 25_000: 1, 30_000: 1}


def test_distinct_users_and_top_two(clicks):
    uv = {r.window_start: r.uv for r in
          tumbling(clicks, "ts", 10_000, [], [F.count_distinct("user").alias("uv")]).collect()}
    assert uv == {0: 3, 10_000: 2, 20_000: 1}
    counts = tumbling(clicks, "ts", 10_000, ["user"], [F.count(F.lit(1)).alias("cnt")])
    top = top_n(counts, ["window_start"], [F.col("cnt").desc(), F.col("user")], 2).collect()
    assert sorted((r.window_start, r.rank, r.user) for r in top) == [
        (0, 1, "Nora"), (0, 2, "Ines"), (10_000, 1, "Ines"), (10_000, 2, "Nora"), (20_000, 1, "Nora")]


@pytest.mark.parametrize("block", [1, 1000, 100_000])
def test_mean_of_current_and_three_preceding(clicks, block):
    out = over_preceding(clicks, ["user"], ["ts", "seq"], 3, {
        "s": lambda w: F.sum("ts").over(w.rowsBetween(-3, 0)),
        "n": lambda w: F.count(F.lit(1)).over(w.rowsBetween(-3, 0))}, Blocks("ts", block))
    nora = sorted((r.ts, r.s // r.n) for r in out.where("user = 'Nora'").collect())
    assert [m for _, m in nora] == [700, 1650, 2833, 4950, 10_025]


def test_word_count(spark):
    lines = spark.createDataFrame([(w,) for w in LINES], "line string")
    tokens = lines.select(F.explode(tokenize(F.col("line"), "word")).alias("w"))
    counts = {r.w: r.c for r in tokens.groupBy("w").agg(F.count(F.lit(1)).alias("c")).collect()}
    assert counts == {"apple": 3, "red": 2, "pear": 2, "green": 1, "and": 1, "one": 1}


@pytest.mark.parametrize("block", [2, 5, None])
def test_sessions_with_gap(spark, block):
    rows = [("a", 1, 1), ("b", 1, 1), ("b", 3, 1), ("b", 5, 1), ("c", 6, 1), ("a", 10, 1), ("c", 11, 1)]
    df = spark.createDataFrame([(i, k, ts, n) for i, (k, ts, n) in enumerate(rows)],
                               "seq long, key string, ts long, n int")
    tagged = sessions(df, ["key"], "ts", 3, "seq", block)
    got = sorted((r.key, r.session_start, r.total) for r in
                 tagged.groupBy("key", "session_start").agg(F.sum("n").alias("total")).collect())
    assert got == [("a", 1, 1), ("a", 10, 1), ("b", 1, 3), ("c", 6, 1), ("c", 11, 1)]


def test_count_windows(spark):
    df = spark.createDataFrame([(1, 1, 3), (2, 1, 5), (3, 1, 7), (4, 1, 4), (5, 1, 2)], "seq long, k long, v long")
    out = count_tumble(df, ["k"], "seq", 2, [F.expr("CAST(sum(v) DIV 2 AS BIGINT)").alias("avg")])
    assert sorted((r.k, r.avg) for r in out.collect()) == [(1, 4), (1, 5)]


def test_window_join(spark):
    left = spark.createDataFrame([("x", 1200), ("x", 3900), ("y", 4700), ("y", 8000)], "k string, ts long")
    right = spark.createDataFrame([("x", 600), ("y", 100), ("y", 6100), ("y", 9000), ("x", 5300)], "k string, ts long")
    left, right = (df.withColumn("w", F.col("ts") - F.pmod("ts", F.lit(5000))) for df in (left, right))
    pairs = left.join(right, ["k", "w"]).collect()
    assert Counter((p.k, p.w) for p in pairs) == {("x", 0): 2, ("y", 0): 1, ("y", 5000): 2}


def test_interval_join(spark):
    orders = spark.createDataFrame([("Ines", 30_000), ("Timo", 42_000), ("Ines", 90_000)], "user string, order_ts long")
    clicks = spark.createDataFrame([("Ines", 24_000), ("Ines", 26_000), ("Ines", 33_000), ("Ines", 39_000), ("Ines", 41_000),
                                    ("Timo", 45_000), ("Nora", 42_000)], "name string, click_ts long")
    got = sorted((r.user, r.order_ts, r.click_ts) for r in
                 interval_join(orders, clicks, [("user", "name")], "order_ts", "click_ts", -5000, 10000).collect())
    assert got == [("Ines", 30_000, 26_000), ("Ines", 30_000, 33_000), ("Ines", 30_000, 39_000), ("Timo", 42_000, 45_000)]


def test_reconciliation(spark):
    payments = spark.createDataFrame([
        (1, "p-10", "third-party", "success", 500), (2, "p-11", "app", None, 1500), (3, "p-10", "app", None, 2200),
        (4, "p-12", "app", None, 7000), (5, "p-12", "third-party", "success", 9100)],
        "seq long, order_id string, channel string, status string, ts long")
    got = sorted((r.order_id, r.result) for r in reconcile(payments, 5000, 0).collect())
    assert got == [("p-10", "app_only"), ("p-10", "provider_only"), ("p-11", "app_only"), ("p-12", "matched")]
    got = sorted((r.order_id, r.result) for r in reconcile(payments, 5000, 2000).collect())
    assert got == [("p-10", "matched"), ("p-11", "app_only"), ("p-12", "matched")]


def test_consecutive_failed_logins(spark):
    logins = spark.createDataFrame([
        (1, "u7", "fail", 1000), (2, "u8", "fail", 1500), (3, "u8", "success", 2500), (4, "u7", "fail", 4000),
        (5, "u8", "fail", 5000), (6, "u8", "fail", 5500), (7, "u7", "fail", 9500), (8, "u7", "success", 9900)],
        "seq long, user string, action string, ts long")
    hits = consecutive_matches(logins, ["user"], "ts", "seq", F.col("action") == "fail", 3, 10_000, ["seq"])
    assert [(r.user, r.ts_2, r.ts_1, r.ts) for r in hits.collect()] == [("u7", 1000, 4000, 9500)]


def test_create_followed_by_pay(spark):
    events = spark.createDataFrame([
        (1, "t1", "create", 5000), (2, "t2", "create", 8000), (3, "t2", "pay", 20_000), (4, "t3", "create", 30_000),
        (5, "t1", "modify", 400_000), (6, "t3", "pay", 1_000_000)], "seq long, order_id string, kind string, ts long")
    got = followed_by(events, ["order_id"], "ts", "seq", F.col("kind") == "create", F.col("kind") == "pay", 900_000)
    assert sorted((r.order_id, r.matched) for r in got.collect()) == [
        ("t1", False), ("t2", True), ("t3", False)]


def test_sequence_audit(spark):
    df = spark.createDataFrame([(1, 7, 1), (2, 7, 2), (3, 7, 2), (4, 7, 5)], "seq long, key long, n long")
    got = sorted((r.mode, r.prev, r.n) for r in sequence_audit(df, ["key"], "seq", "n").collect())
    assert got == [("at_least_once", 2, 5), ("exactly_once", 2, 2), ("exactly_once", 2, 5)]


def test_late_rows_are_diverted(spark):
    df = spark.createDataFrame([(i + 1, ts) for i, ts in enumerate([1000, 12000, 3000, 72000, 4000])], "seq long, ts long")
    marked = mark_late(df, 10_000, 2_000, 60_000).collect()
    assert [r.ts for r in marked if r.late] == [4000]
    first = [r for r in marked if not r.late and r.window_start == 0]
    assert len(first) == 2


@pytest.mark.parametrize("block", [1, 2, 100])
def test_state_machine(spark, block):
    df = spark.createDataFrame([(i + 1, 42, e) for i, e in enumerate("afbegg")], "seq long, addr int, type string")
    alerts = invalid_transitions(df, ["addr"], "seq", "type", TRANSITIONS, STATES, "Initial", "Terminal",
                                 ["seq"], "seq long, state string, event string", Blocks("seq", block))
    assert sorted((r.state, r.event) for r in alerts.collect()) == [("Initial", "g"), ("W", "f")]

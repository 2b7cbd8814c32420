"""Only keys with very many rows are cut into blocks, and tasks stay small however many rows there are."""

import pytest
from pyspark.sql import functions as F

from rivulet.operators import ordered, windows
from rivulet.operators.ordered import Blocks, running
from rivulet.operators.timers import firings


@pytest.fixture()
def views(spark, monkeypatch):
    """Made-up views: ``busy`` has 60, and 20 users have 3 each, far apart. A block holds at most 10."""
    monkeypatch.setattr(ordered, "MAX_BLOCK_ROWS", 10)
    monkeypatch.setattr(windows, "MAX_BLOCK_ROWS", 10)
    rows = [("busy", 2 * i) for i in range(60)] + [(f"user{i % 20}", 2 * i + 1) for i in range(60)]
    return spark.createDataFrame(rows, "user string, ts long")


def by_user(views):
    found = {}
    for user, ts in sorted(map(tuple, views.collect())):
        found.setdefault(user, []).append(ts)
    return found


def test_only_a_busy_key_is_cut(views):
    cut = views.withColumn("blk", Blocks("ts").column(views, ["user"])).groupBy("user").agg(F.count_distinct("blk").alias("n"))
    blocks = {row.user: row.n for row in cut.collect()}
    assert blocks.pop("busy") >= 6
    assert set(blocks.values()) == {1}


def test_running_counts_with_and_without_cuts(views):
    counted = running(views, ["user"], ["ts"], {"n": ("count", F.lit(1))}, Blocks("ts"))
    want = {(user, ts, i) for user, times in by_user(views).items() for i, ts in enumerate(times, 1)}
    assert {(row.user, row.ts, row.n) for row in counted.collect()} == want
    assert counted.rdd.getNumPartitions() >= 12


def test_a_running_value_over_all_rows_has_small_tasks(views):
    latest = running(views, [], ["ts"], {"most": ("max", F.col("ts"))}, Blocks("ts").sized(views, []))
    assert all(row.most == row.ts for row in latest.collect())
    assert latest.rdd.getNumPartitions() >= 12


def test_timers_with_and_without_cuts(views):
    want = set()
    for user, times in by_user(views).items():
        due = None
        for ts in times:
            if due is None or ts > due:
                due = ts + 7
                want.add((user, due))
    found = [tuple(row) for row in firings(views, ["user"], "ts", 7, Blocks("ts")).select("user", "fire_ts").collect()]
    assert len(found) == len(want) and set(found) == want


@pytest.mark.parametrize("size, slide", [(10, 2), (10, 4), (3, 5)])
def test_sliding_windows_have_small_tasks(views, size, slide):
    moved = views.withColumn("ts", F.col("ts") - 50)
    found = windows.sliding(moved, "ts", size, slide, ["user"], {"n": ("count", F.lit(1))})
    want = {}
    for user, times in by_user(moved).items():
        for ts in times:
            for start in range(-200, 200):
                if start % slide == 0 and start <= ts < start + size:
                    want[user, start, start + size] = want.get((user, start, start + size), 0) + 1
    assert sorted((r.user, r.window_start, r.window_end, r.n) for r in found.collect()) == sorted((*k, n) for k, n in want.items())
    assert found.rdd.getNumPartitions() >= 12 * -(-size // slide)


def test_sessions_without_a_busy_key_shuffle_rows_once(views):
    calm = views.where("user != 'busy'").withColumn("seq", F.col("ts"))
    found = windows.sessions(calm, ["user"], "ts", 40, "seq", Blocks("ts").sized(calm, ["user"]))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert {row.session_start for row in found.where("user = 'user3'").collect()} == {7}

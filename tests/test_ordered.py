"""The blocked ordered computations equal plain per-key windows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rivulet.operators.ordered import over_preceding, over_time_range, running, seq_block, time_block


def _rows(n=200):
    users = ["a", "b", "a", None, "c", "a", "a", "b"]
    out = []
    for i in range(n):
        user = users[(i * 7) % len(users)]
        ts = 1000 + (i * 37) % 500 + (i // 10) * 100
        url = None if i % 5 == 0 else f"u{i % 3}"
        out.append((i + 1, user, url, ts))
    return out


@pytest.fixture(scope="module")
def df(spark):
    return spark.createDataFrame(_rows(), "seq long, user string, url string, ts long")


@pytest.mark.parametrize("block_size", [1, 3, 50, 1 << 20])
@pytest.mark.parametrize("exclusive", [False, True])
def test_running_matches_window(df, block_size, exclusive):
    aggs = {"cnt": ("count", F.lit(1)), "urls": ("count", F.col("url")), "s": ("sum", F.col("ts")),
            "mx": ("max", F.col("ts")), "mn": ("min", F.col("ts")),
            "fu": ("first", F.col("url")), "lu": ("last", F.col("url"))}
    got = running(df, ["user"], ["seq"], aggs, seq_block("seq", block_size), exclusive=exclusive)
    hi = -1 if exclusive else 0
    w = Window.partitionBy("user").orderBy("seq").rowsBetween(Window.unboundedPreceding, hi)
    want = df.select(
        "seq", F.count(F.lit(1)).over(w).alias("cnt"), F.count("url").over(w).alias("urls"),
        F.sum("ts").over(w).alias("s"), F.max("ts").over(w).alias("mx"), F.min("ts").over(w).alias("mn"),
        F.first("url").over(w).alias("fu"), F.last("url").over(w).alias("lu"))
    cols = ["seq", "cnt", "urls", "s", "mx", "mn", "fu", "lu"]
    assert sorted(got.select(cols).collect()) == sorted(want.collect())


@pytest.mark.parametrize("block_size", [1, 2, 7, 1 << 20])
def test_running_global(df, block_size):
    got = running(df, [], ["seq"], {"mx": ("max", F.col("ts"))}, seq_block("seq", block_size), exclusive=True)
    w = Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("seq", F.max("ts").over(w).alias("mx"))
    assert sorted(got.select("seq", "mx").collect()) == sorted(want.collect())


@pytest.mark.parametrize("block_size", [1, 2, 5, 1 << 20])
def test_over_preceding_matches_window(df, block_size):
    exprs = {"p1": lambda w: F.lag("url", 1).over(w), "p2": lambda w: F.lag("ts", 2).over(w),
             "s3": lambda w: F.sum("ts").over(w.rowsBetween(-3, 0)),
             "c3": lambda w: F.count(F.lit(1)).over(w.rowsBetween(-3, 0))}
    got = over_preceding(df, ["user"], ["ts", "seq"], 3, exprs, time_block("ts", block_size))
    w = Window.partitionBy("user").orderBy("ts", "seq")
    want = df.select("seq", *[fn(w).alias(n) for n, fn in exprs.items()])
    assert sorted(got.select("seq", *exprs).collect()) == sorted(want.collect())
    assert got.count() == df.count()


@pytest.mark.parametrize("block_size", [100, 150, 1000])
def test_over_time_range_matches_window(df, block_size):
    exprs = {"cnt": lambda w: F.count(F.lit(1)).over(w.rangeBetween(-100, 0))}
    got = over_time_range(df, ["user"], "ts", 100, exprs, block_size)
    w = Window.partitionBy("user").orderBy("ts").rangeBetween(-100, 0)
    want = df.select("seq", F.count(F.lit(1)).over(w).alias("cnt"))
    assert sorted(got.select("seq", "cnt").collect()) == sorted(want.collect())


def test_cumulating_windows_shuffle_rows_once(spark, capfd):
    """Rows of a base window meet in one task, which holds a bounded number of rows; steps need no second shuffle."""
    from rivulet.operators.windows import cumulate

    rows = spark.range(40).selectExpr("id % 3 AS user", "id * 700 AS ts")
    found = cumulate(rows, "ts", 5000, 10_000, ["user"], {"n": ("count", F.lit(1))})
    want = {}
    for i in range(40):
        start = i * 700 // 10_000 * 10_000
        for end in (start + 5000, start + 10_000):
            if i * 700 < end:
                want[i % 3, start, end] = want.get((i % 3, start, end), 0) + 1
    assert {tuple(r)[:3]: r.n for r in found.collect()} == want
    found.select("*").explain()
    assert capfd.readouterr().out.count("Exchange hashpartitioning") == 1

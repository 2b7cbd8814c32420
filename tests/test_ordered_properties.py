"""Property tests: blocked scans equal plain per-key windows on random rows and block sizes."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from rivulet.operators.ordered import Blocks, over_preceding, running

ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", None, "c"]), st.integers(-50, 50),
                          st.one_of(st.none(), st.integers(-5, 5))), min_size=0, max_size=60)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _df(spark, rows):
    data = [(i + 1, k, ts, v) for i, (k, ts, v) in enumerate(rows)]
    return spark.createDataFrame(data, "seq long, k string, ts long, v long")


@SETTINGS
@given(rows=ROWS, block=st.integers(1, 20), exclusive=st.booleans())
def test_running_equals_window(spark, rows, block, exclusive):
    df = _df(spark, rows)
    aggs = {"n": ("count", F.col("v")), "s": ("sum", F.col("v")), "mx": ("max", F.col("ts")),
            "f": ("first", F.col("v")), "l": ("last", F.col("v"))}
    got = running(df, ["k"], ["seq"], aggs, Blocks("seq", block), exclusive=exclusive)
    w = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1 if exclusive else 0)
    want = df.select("seq", F.count("v").over(w).alias("n"), F.sum("v").over(w).alias("s"),
                     F.max("ts").over(w).alias("mx"), F.first("v").over(w).alias("f"), F.last("v").over(w).alias("l"))
    assert sorted(got.select("seq", *aggs).collect()) == sorted(want.collect())


@SETTINGS
@given(rows=ROWS, block=st.integers(1, 30), k=st.integers(1, 4))
def test_preceding_frames_equal_window(spark, rows, block, k):
    df = _df(spark, rows)
    exprs = {"p": lambda w: F.lag("v", k).over(w), "s": lambda w: F.sum("ts").over(w.rowsBetween(-k, 0))}
    got = over_preceding(df, ["k"], ["ts", "seq"], k, exprs, Blocks("ts", block))
    w = Window.partitionBy("k").orderBy("ts", "seq")
    want = df.select("seq", *[fn(w).alias(n) for n, fn in exprs.items()])
    assert sorted(got.select("seq", "p", "s").collect()) == sorted(want.collect())

"""Routing, fan-out, merging and repartitioning on small made-up rows."""

from pyspark.sql import functions as F

from rivulet.operators.routing import connect, expand_rows, repartition_rows, route


def test_route_takes_first_matching_case(spark):
    df = spark.createDataFrame([("Mira", "./cart"), ("Ann", "./cart"), ("Ann", None)], "u string, url string")
    routed = route(df, [("hot", F.col("u") == "Mira"), ("cart", F.col("url") == "./cart")], "main")
    assert [r.route for r in routed.collect()] == ["hot", "cart", "main"]


def test_expand_rows_numbers_extras_then_row(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "seq long, u string")
    extras = F.when(F.col("u") == "a", F.array(F.lit("x"), F.lit("y")))
    out = expand_rows(df, extras, F.col("u"), ["seq"]).collect()
    assert sorted((r.seq, r.pos, r.value) for r in out) == [(1, 0, "x"), (1, 1, "y"), (1, 2, "a"), (2, 0, "b")]


def test_connect_maps_both_sides(spark):
    left = spark.createDataFrame([(1, "x")], "a long, b string")
    right = spark.createDataFrame([("y", 2.5)], "c string, d double")
    out = connect(left, right, [F.col("b").alias("name"), F.col("a").cast("double").alias("num")],
                  [F.col("c").alias("name"), F.col("d").alias("num")])
    assert sorted(tuple(r) for r in out.collect()) == [("left", "x", 1.0), ("right", "y", 2.5)]


def test_repartition_by_parity(spark):
    df = spark.range(20).withColumn("k", F.col("id") - 7)
    moved = repartition_rows(df, 2, partition_id=F.pmod("k", F.lit(2)).cast("int"))
    parts = moved.select("k", F.spark_partition_id().alias("p")).collect()
    assert all(r.p == r.k % 2 for r in parts) and len(parts) == 20

"""Streaming jobs give the batch results after being stopped and restarted from their checkpoints."""

import os

import pytest
from tests.oracle import normalised, spark_rows


@pytest.fixture(scope="module")
def folder(spark, data_dir, tmp_path_factory):
    """The stream tables cut into many files, which a file source reads in no fixed order."""
    out = tmp_path_factory.mktemp("many-files")
    for name in ("page_views", "topic_messages", "machine_events"):
        table = spark.read.parquet(os.path.join(data_dir, "sf0.01", f"{name}.parquet"))
        table.repartitionByRange(32, table.columns[0]).write.parquet(f"{out}/{name}.parquet")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "400k")
    yield str(out)
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_top_urls_stream_equals_batch(spark, data_dir):
    from pyspark.sql import functions as F

    from rivulet.plans.click_windows import top_urls_sliding
    from rivulet.session import new_output_dir
    from rivulet.sources.tables import PAGE_VIEWS, read_table
    from rivulet.streaming.jobs import run_to_files, top_n_stream
    from rivulet.streaming.replay import read_landing, replay_in_slices

    folder = os.path.join(data_dir, "sf0.001")
    base = new_output_dir(spark, "top-stream-test")
    landing, out, checkpoint = (os.path.join(base, p) for p in ("landing", "out", "checkpoint"))
    views = read_table(spark, folder, "page_views")

    def run():
        stream = read_landing(spark, landing, PAGE_VIEWS)
        run_to_files(top_n_stream(stream, "url", "ts", 10_000, 5_000, 2, 15 * 60_000), out, checkpoint)

    replay_in_slices(views, landing, "seq", 2, run)
    # Two end-of-input rows made up for the test: NULL URL, an hour after the last view,
    # so the watermark passes every window and the last windows are emitted.
    for extra in (1, 2):
        end = views.agg((F.max("seq") + extra).alias("seq"), (F.max("ts") + 3_600_000).alias("ts"))
        end.select("seq", F.lit("").alias("user_name"), F.lit(None).cast("string").alias("url"), "ts",
                   F.current_timestamp().alias("arrived_at")).write.mode("append").parquet(landing)
        run()
    got = normalised(spark_rows(spark.read.parquet(out)))
    want = normalised(spark_rows(top_urls_sliding(spark, folder)))
    assert got == want and got


def test_all_windows_that_close_within_one_batch_are_emitted(spark, tmp_path):
    from rivulet.streaming.lateness import LateCountsSink

    minute = 60_000
    rows = [(i, "u", "./home", i * 7 * minute) for i in range(60)]  # seven hours, made up for the test
    sink = LateCountsSink(spark, str(tmp_path / "sink"), "url", 10_000, 2_000, minute)
    views = spark.createDataFrame(rows, "seq long, user_name string, url string, ts long")
    sink.handle(views.where("seq < 30"), 0)
    sink.handle(views.where("seq >= 30"), 1)
    emitted = spark.read.parquet(str(tmp_path / "sink" / "emitted"))
    assert emitted.select("window_start").distinct().count() == 59  # all but the last, which is still open


def test_busy_user_is_joined_by_time(spark, tmp_path, capfd):
    """A join by user alone would read every view of the one user for each of the user's orders."""
    from rivulet.streaming.jobs import interval_join_stream
    from rivulet.streaming.replay import read_landing

    order, view = "user string, o long, o_ts long", "name string, v long, v_ts long"
    for name, columns in (("orders", ("user", "o", "o_ts")), ("views", ("name", "v", "v_ts"))):
        spark.range(50).selectExpr(f"'u' AS {columns[0]}", f"id AS {columns[1]}", f"id * 1000 + 20000 AS {columns[2]}").write.parquet(f"{tmp_path}/{name}")
    from pyspark.sql.types import StructType

    pairs = interval_join_stream(read_landing(spark, f"{tmp_path}/orders", StructType.fromDDL(order)),
                                 read_landing(spark, f"{tmp_path}/views", StructType.fromDDL(view)), ("user", "name"), ("o_ts", "v_ts"), -2000, 3000, 1000)
    query = pairs.writeStream.format("memory").queryName("busy_pairs").option("checkpointLocation", f"{tmp_path}/c").trigger(availableNow=True).start()
    query.awaitTermination()
    assert sorted((r.o, r.v) for r in spark.table("busy_pairs").collect()) == [(o, v) for o in range(50) for v in range(50) if -2 <= v - o <= 3]
    query.explain()
    join = next(line for line in capfd.readouterr().out.splitlines() if "StreamingSymmetricHashJoin" in line)
    assert "__left_bucket" in join.split("]")[0]

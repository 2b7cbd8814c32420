"""State that streams keep up to date: recent readings and maps. All rows are made up."""

from collections import Counter

from rivulet.sources.tables import CAR_TELEMETRY, PAGE_VIEWS
from rivulet.streaming.jobs import rocksdb_state, run_to_noop, run_to_outputs
from rivulet.streaming.latest import count_items, fleet_status, read_map_state
from rivulet.streaming.replay import read_landing


def in_batches(spark, tmp_path, schema, batches, run):
    landing = str(tmp_path / "landing")
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        with rocksdb_state(spark):
            run(read_landing(spark, landing, schema))


def test_recent_readings_ignore_copies_and_take_late_ones_in(spark, tmp_path):
    first = [(i, 7, i, float(i), i * 1000) for i in range(1, 13)]
    second = [(20, 7, 99, 99.0, 12_000), (21, 7, None, 12.5, 12_500), (22, 7, 50, 3.5, 3_500), (23, 7, 60, 0.5, 500), (24, 8, None, 1.0, 5)]
    in_batches(spark, tmp_path, CAR_TELEMETRY, [first, second],
               lambda cars: run_to_outputs(fleet_status(cars), str(tmp_path / "out"), {"status": "true"}, mode="update"))
    rows = spark.read.parquet(str(tmp_path / "out" / "status")).where("batch_id = 1").drop("batch_id").collect()
    kept = [50, *range(4, 13)]  # the ten latest end with 12.5 s, which has no speed; that of 3.5 s just misses them
    assert {r.car_id: tuple(r)[1:] for r in rows} == {7: (12_500, None, 12.5, sum(kept[1:]) / 9), 8: (5, None, 1.0, None)}


def test_map_state_is_read_back(spark, tmp_path):
    batches = [[(1, "a", None, 0, None), (2, "a", "x", 0, None)], [(3, "a", "x", 0, None), (4, "b", "x", 0, None)]]
    checkpoint = str(tmp_path / "checkpoint")
    in_batches(spark, tmp_path, PAGE_VIEWS, batches, lambda views: run_to_noop(count_items(views, "user_name", "url"), checkpoint))
    with rocksdb_state(spark):
        found = read_map_state(spark, checkpoint, "counts").collect()
    assert {(r.key.user_name, r.user_map_key["item"], r.user_map_value.n) for r in found} == {("a", None, 1), ("a", "x", 2), ("b", "x", 1)}


def test_map_state_stores_items_together(spark, tmp_path):
    """Requests to the state store take longest, so their number must not grow with that of the items."""
    first = [(i, "busy", f"/{i % 3000}", 0, None) for i in range(5000)] + [(i, None, None, 0, None) for i in range(3)]
    second = [(i, "busy", f"/{i}", 0, None) for i in range(2990, 9000)] + [(i, None, "", 0, None) for i in range(2)]
    checkpoint = str(tmp_path / "checkpoint")
    in_batches(spark, tmp_path, PAGE_VIEWS, [first, second], lambda views: run_to_noop(count_items(views, "user_name", "url"), checkpoint))
    with rocksdb_state(spark):
        found = read_map_state(spark, checkpoint, "counts").collect()
        values = spark.read.format("statestore").option("stateVarName", "counts").load(checkpoint).count()
    expected = Counter((row[1], row[2]) for row in first + second)
    assert Counter({(r.key.user_name, r.user_map_key["item"]): r.user_map_value.n for r in found}) == expected
    assert len(found) == len(expected) and values <= 17

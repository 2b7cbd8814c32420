"""Jobs whose results SQL cannot state, checked against plain Python versions of their definitions."""

import json
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from rivulet.plans import click_columns, click_windows, patterns
from rivulet.plans.patterns import TRANSITIONS
from tests.oracle import normalised, spark_rows

SCALES = ["sf0.01", "odd"]


def _rows(folder, table, columns=None):
    return pq.read_table(os.path.join(folder, f"{table}.parquet"), columns=columns).to_pylist()


def _dotted(addr):
    u = addr & 0xFFFFFFFF
    return ".".join(str((u >> s) & 255) for s in (24, 16, 8, 0))


def expected_state_machine_alerts(rows):
    state = defaultdict(lambda: "Initial")
    out = []
    for r in sorted(rows, key=lambda r: r["seq"]):
        addr = r["source_address"]
        target = TRANSITIONS.get((state[addr], r["type"]))
        if target is None:
            out.append((r["seq"], _dotted(addr), state[addr], r["type"]))
        else:
            state[addr] = "Initial" if target == "Terminal" else target
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_state_machine_alerts(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    got = normalised(spark_rows(patterns.state_machine_alerts(spark, folder)))
    want = normalised(expected_state_machine_alerts(_rows(folder, "machine_events")))
    assert got == want and got


def expected_car_top_speed(rows, threshold=50.0, span=10_000):
    per_car = defaultdict(list)
    for r in rows:
        if r["speed"] is not None:
            per_car[r["car_id"]].append(r)
    out = []
    for car, rs in per_car.items():
        rs.sort(key=lambda r: r["seq"])
        ref = None
        seen = []
        for r in rs:
            seen.append(r)
            if ref is None:
                ref = r["distance"]
                continue
            if r["distance"] - ref > threshold:
                ref = r["distance"]
                t = max(x["ts"] for x in seen)
                cands = [x for x in seen if x["ts"] > t - span]
                best = min(cands, key=lambda x: (-x["speed"], x["seq"]))
                out.append((car, r["seq"], best["seq"], best["speed"], best["distance"], best["ts"]))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_car_top_speed(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    got = normalised(spark_rows(patterns.car_top_speed(spark, folder)))
    want = normalised(expected_car_top_speed(_rows(folder, "car_telemetry")))
    assert got == want and got


def expected_periodic_reports(rows, period=10_000):
    per_user = defaultdict(list)
    for r in rows:
        per_user[r["user_name"]].append(r["ts"])
    out = []
    for user, ts in per_user.items():
        ts.sort()
        fire = None
        for t in ts:
            if fire is not None and t > fire:
                out.append((user, fire, sum(1 for x in ts if x <= fire)))
                fire = None
            if fire is None:
                fire = t + period
        if fire is not None:
            out.append((user, fire, len(ts)))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_periodic_pv_report(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    got = normalised(spark_rows(patterns.periodic_pv_report(spark, folder)))
    want = normalised(expected_periodic_reports(_rows(folder, "page_views", ["user_name", "ts"])))
    assert got == want and got


@pytest.mark.parametrize("block_ms", [700, 10_000, 60_000])
def test_periodic_pv_report_with_small_blocks(spark, data_dir, block_ms):
    folder = os.path.join(data_dir, "sf0.001")
    got = normalised(spark_rows(patterns.periodic_pv_report(spark, folder, block_ms=block_ms)))
    want = normalised(expected_periodic_reports(_rows(folder, "page_views", ["user_name", "ts"])))
    assert got == want and got


def _distinct_records(folder, topic):
    seen = {}
    for r in _rows(folder, "topic_messages"):
        if r["topic"] == topic:
            seen[(r["msg_partition"], r["msg_offset"])] = r
    return list(seen.values())


def _strict(msg):
    def no_repeats(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("repeated key")
        return dict(pairs)

    def no_constants(name):
        raise ValueError(name)

    try:
        return True, json.loads(msg, object_pairs_hook=no_repeats, parse_constant=no_constants)
    except (ValueError, TypeError):
        return False, None


@pytest.mark.parametrize("scale", SCALES)
def test_approx_window_uv_within_bounds(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    users = defaultdict(set)
    for r in _rows(folder, "page_views", ["user_name", "ts"]):
        users[r["ts"] - r["ts"] % 3_600_000].add(r["user_name"])
    got = {r.window_start: r.uv_estimate for r in click_windows.approx_window_uv(spark, folder).collect()}
    assert set(got) == set(users)
    for start, names in users.items():
        exact = len(names)
        if exact <= 100:
            assert got[start] == exact
        else:
            assert abs(got[start] - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", SCALES)
def test_string_and_nested_columns(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    views = {r["seq"]: r for r in _rows(folder, "page_views")}
    for r in click_columns.string_columns(spark, folder).collect():
        v = views[r.seq]
        url = v["url"]
        assert r.user_lower == v["user_name"].lower()
        assert r.user_trim == v["user_name"].strip(" ")
        assert r.url_len == (None if url is None else len(url))
        assert r.url_head == (None if url is None else url[:6])
        assert r.label == (None if url is None else f"{v['user_name']}:{url}")
    for r in click_columns.nested_columns(spark, folder).collect():
        v = views[r.seq]
        assert (r.event.user, r.event.url, r.event.ts) == (v["user_name"], v["url"], v["ts"])
        assert r.fields == [v["user_name"], v["url"]] and r.kv == {v["user_name"]: v["url"]}
        assert r.url_again == v["url"]


@pytest.mark.parametrize("scale", SCALES)
def test_url_lateral_split_and_hash(spark, data_dir, scale):
    from tests.test_functions import java_hash, java_split

    folder = os.path.join(data_dir, scale)
    views = _rows(folder, "page_views")
    want = []
    for v in views:
        if v["url"] is None:
            continue
        for pos, piece in enumerate(java_split(v["url"], r"\?")):
            want.append((v["seq"], v["user_name"], v["url"], pos, piece, len(piece.encode("utf-16-be")) // 2))
    assert normalised(spark_rows(click_columns.url_lateral_split(spark, folder))) == normalised(want)
    hashes = [(v["seq"], v["url"], None if v["url"] is None else java_hash(v["url"])) for v in views]
    assert normalised(spark_rows(click_columns.url_hash_code(spark, folder))) == normalised(hashes)


@pytest.mark.parametrize("scale", SCALES)
def test_search_documents(spark, data_dir, scale):
    from rivulet.plans import sinks

    folder = os.path.join(data_dir, scale)
    want = sorted(json.dumps({v["user_name"]: v["url"]}, ensure_ascii=False, separators=(",", ":"))
                  for v in _rows(folder, "page_views"))
    got = sorted(r.doc for r in sinks.search_index_documents(spark, folder).collect())
    assert [json.loads(d) for d in got] == [json.loads(d) for d in want]


@pytest.mark.parametrize("block_size", [1, 7, 100])
def test_state_machine_alerts_with_small_blocks(spark, data_dir, block_size):
    folder = os.path.join(data_dir, "sf0.001")
    got = normalised(spark_rows(patterns.state_machine_alerts(spark, folder, block_size=block_size)))
    want = normalised(expected_state_machine_alerts(_rows(folder, "machine_events")))
    assert got == want and got


def test_generated_orders_stream_matches_batch(spark, tmp_path):
    import time

    from rivulet.sources.files import generated_orders, generated_orders_stream

    query = (generated_orders_stream(spark, rows_per_second=50, seed=3).writeStream.format("memory")
             .queryName("generated_orders_probe").option("checkpointLocation", str(tmp_path / "ck")).start())
    try:
        deadline = time.time() + 60
        while time.time() < deadline and spark.table("generated_orders_probe").count() < 20:
            time.sleep(1)
    finally:
        query.stop()
    streamed = spark.table("generated_orders_probe")
    numbers = streamed.select("order_number")
    batch = generated_orders(numbers, "order_number", 3)
    assert streamed.count() >= 20
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))

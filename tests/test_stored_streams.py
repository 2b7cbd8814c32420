"""Streams that keep stored tables: results don't depend on where they stop. All rows are made up."""

import random
from collections import Counter

import pytest

from rivulet.session import new_output_dir
from rivulet.sources.tables import ORDER_EVENTS, PAGE_VIEWS
from rivulet.streaming.replay import read_landing, replay_together
from rivulet.streaming.stored import archive_once, match_changing_patterns, order_click_windows, read_hours, read_sessions, report_hours, sessions_stream

VIEW = "seq long, user_name string, url string, ts long, arrived_at timestamp"
ACTION = "seq long, user_id string, action string, ts long"
RULE = "seq long, rule_id long, kind string, first string, second string, ts long"


def replay(spark, job, tables, slices, ahead=0):
    """Run ``job`` after each slice of the tables; returns the folder that it keeps."""
    folder = new_output_dir(spark, "stored")
    landings = [(table, f"{folder}/in{i}") for i, table in enumerate(tables)]
    replay_together(landings, "seq", slices,
                    lambda: job(*(read_landing(spark, path, table.schema) for table, path in landings), f"{folder}/kept"), ahead)
    return f"{folder}/kept"


def views(seed):
    draw = random.Random(seed)
    return [(i, draw.choice(["a", "A", None]), draw.choice(["./x", "./y", None]), draw.randrange(-3, 9) * 900_000, None) for i in range(60)]


@pytest.mark.parametrize("slices", [1, 4])
def test_archive_keeps_the_first_copy_of_each_view(spark, slices):
    rows = views(1)
    kept = replay(spark, archive_once, [spark.createDataFrame(rows, VIEW)], slices)
    first = {}
    for row in rows:
        first.setdefault(row[1:4], row)
    found = spark.read.parquet(f"{kept}/views").select("seq", "user_name", "url", "ts", "arrived_at").collect()
    assert sorted(map(tuple, found)) == sorted(first.values())


@pytest.mark.parametrize("slices", [1, 4])
def test_hourly_report_follows_new_views(spark, slices):
    rows = views(2)
    found = read_hours(spark, replay(spark, report_hours, [spark.createDataFrame(rows, VIEW)], slices)).collect()
    hours = {row[3] // 3_600_000 * 3_600_000 for row in rows}
    assert len(found) == len(hours)
    for r in found:
        inside = [row for row in rows if r.window_start <= row[3] < r.window_end]
        urls = Counter(row[2] for row in inside if row[2])
        top = min(urls, key=lambda u: (-urls[u], u), default=None)
        assert (r.pv, r.uv, r.null_urls) == (len(inside), len({row[1] for row in inside} - {None}), sum(row[2] is None for row in inside))
        assert (r.top_url, r.top_cnt) == (top, urls.get(top))


@pytest.mark.parametrize(("slices", "rules_first", "ahead"), [(1, True, 0), (3, True, 2), (3, False, 3)])
def test_actions_wait_for_the_patterns_of_their_time(spark, slices, rules_first, ahead):
    draw = random.Random(3)
    actions = [(i, draw.choice("uvw"), draw.choice(["cart", "buy", "fail"]), i * 10 + draw.randrange(-30, 30)) for i in range(80)]
    rules = [(1, 1, "action_pair", "cart", "buy", 100), (2, 2, "shape_pair", "x", "y", 200), (3, 3, "action_pair", "fail", None, 300),
             (4, 4, "action_pair", "fail", "fail", 400), (5, 5, "action_pair", "buy", "cart", 600), (6, 6, None, None, None, 10_000)]
    tables = [spark.createDataFrame(rules, RULE), spark.createDataFrame(actions, ACTION)]
    job = match_changing_patterns
    if rules_first:
        kept = replay(spark, lambda r, a, folder: job(a, r, folder), tables, slices, ahead)
    else:
        kept = replay(spark, job, tables[::-1], slices, ahead)
    expected, last = [], {}
    for seq, user, action, ts in actions:
        pattern = max((r for r in rules if r[2] == "action_pair" and r[4] and r[5] <= ts), default=None)
        if pattern and (last.get(user), action) == pattern[3:5]:
            expected.append((seq, user, *pattern[3:5]))
        last[user] = action
    found = spark.read.parquet(f"{kept}/alerts").select("seq", "user_id", "first_action", "second_action").collect()
    assert expected and sorted(map(tuple, found)) == expected


@pytest.mark.parametrize("cuts", [[300], [90, 91, 180, 300]])
def test_sessions_do_not_depend_on_cuts_or_blocks(spark, tmp_path, cuts):
    """Sessions longer than a block, or open over several batches, stay whole; closed ones are kept by no state store."""
    draw = random.Random(5)
    rows = [(i, draw.choice(["a", "b", None]), None, 3 * i - draw.randrange(40), None) for i in range(300)]  # made up
    landing, folder = str(tmp_path / "landing"), str(tmp_path / "kept")
    start = 0
    for stop, some in [*((cut, None) for cut in cuts), (301, [(300, "end", None, 10_000, None)])]:
        spark.createDataFrame(some or rows[start:stop], PAGE_VIEWS).coalesce(1).write.mode("append").parquet(landing)
        sessions_stream(read_landing(spark, landing, PAGE_VIEWS), "user_name", "ts", 5, 50, folder, block_ms=7)
        start = stop
    want = []
    for user in ("a", "b", None):
        times = sorted(ts for _, name, _, ts, _ in rows if name == user)
        edges = [0, *(i for i in range(1, len(times)) if times[i] - times[i - 1] > 5), len(times)]
        want += [(user, times[a], times[b - 1] + 5, b - a) for a, b in zip(edges, edges[1:])]
    found = [tuple(row) for row in read_sessions(spark, folder, "user_name", 5).collect()]
    assert sorted(found, key=str) == sorted(want, key=str)
    assert not (tmp_path / "kept" / "_checkpoint" / "state").exists()


@pytest.mark.parametrize("slices, ahead", [(1, 0), (4, 0), (3, 2)])
def test_window_pairs_whichever_stream_is_ahead(spark, slices, ahead):
    """Rows are up to 3 s late. Only windows that can still gain rows are stored, whatever has come before."""
    draw = random.Random(3)
    orders = [(i, draw.choice(["a", "b", None]), None, "create", 900 * i - draw.randrange(3000)) for i in range(100)]
    seen = [(i, draw.choice(["a", "b", None]), None, 900 * i - draw.randrange(3000), None) for i in range(100)]
    kept = replay(spark, lambda o, v, folder: order_click_windows(o, v, folder, (3001 + 900, 3001 + 900)),
                  [spark.createDataFrame(orders, ORDER_EVENTS), spark.createDataFrame(seen, PAGE_VIEWS)], slices, ahead)
    want = [(o[1], o[4] // 5000 * 5000, o[0], "create", v[0], o[4], v[3])
            for o in orders for v in seen if o[1] and o[1] == v[1] and o[4] // 5000 == v[3] // 5000]
    found = spark.read.parquet(f"{kept}/pairs").drop("batch_id").collect()
    assert sorted(map(tuple, found)) == sorted(want)
    last = spark.read.parquet(f"{kept}/waiting").groupBy("batch_id").count().orderBy("batch_id").collect()[-1]
    assert last["count"] < 30

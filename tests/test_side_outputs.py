"""Word jobs, side outputs and the window audit against plain Python versions of their definitions."""

import logging
import os
import re
from collections import Counter, defaultdict
from datetime import timezone

import pyarrow.parquet as pq
import pytest

from rivulet.plans import audits, click_running, patterns
from tests.oracle import normalised

SCALES = ["sf0.01", "odd"]
WS = "[ \t\n\x0b\x0c\r]"


def _rows(folder, table):
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


def _records(folder, topic):
    seen = {}
    for r in _rows(folder, "topic_messages"):
        if r["topic"] == topic:
            seen[(r["msg_partition"], r["msg_offset"])] = r
    return list(seen.values())


def _micros(dt):
    return int(dt.replace(tzinfo=dt.tzinfo or timezone.utc).timestamp() * 1_000_000)


def _window_counts(folder, split, keep=lambda t: True):
    counts = Counter()
    for r in _records(folder, "words"):
        if r["msg"] is None:
            continue
        start = _micros(r["arrived_at"]) // 5_000_000 * 5_000_000
        for t in split(r["msg"]):
            if keep(t):
                counts[(start, t)] += 1
    return [(s, s + 5_000_000, w, c) for (s, w), c in counts.items()]


def _late_seqs(rows, size, delay, lateness):
    late, high = [], None
    for r in sorted(rows, key=lambda r: r["seq"]):
        start = r["ts"] - r["ts"] % size
        if high is not None and high - delay >= start + size + lateness:
            late.append(r["seq"])
        high = r["ts"] if high is None else max(high, r["ts"])
    return sorted(late)


@pytest.mark.parametrize("scale", SCALES)
def test_diverted_late_clicks(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    got = sorted(r.seq for r in click_running.diverted_late_clicks(spark, folder).collect())
    assert got == _late_seqs(_rows(folder, "page_views"), 10_000, 2_000, 60_000)


@pytest.mark.parametrize("scale", SCALES)
def test_late_login_rows(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    rows = sorted(_rows(folder, "account_actions"), key=lambda r: r["seq"])
    want, high = [], None
    for r in rows:
        if high is not None and r["ts"] < high:
            want.append(r["seq"])
        high = r["ts"] if high is None else max(high, r["ts"])
    assert sorted(r.seq for r in patterns.late_login_rows(spark, folder).collect()) == want


@pytest.mark.parametrize("scale", SCALES)
def test_sliding_window_audit(spark, data_dir, scale, slide=1_000, factor=3):
    folder = os.path.join(data_dir, scale)
    size = slide * factor
    members = defaultdict(list)
    per_number = Counter()
    first_window = {}
    for r in _rows(folder, "sequenced_events"):
        last = r["event_time"] - r["event_time"] % slide
        for j in range(factor):
            start = last - j * slide
            members[(r["key"], start)].append(r["sequence_number"])
            per_number[(r["key"], r["sequence_number"])] += 1
            first_window[(r["key"], r["sequence_number"])] = min(first_window.get((r["key"], r["sequence_number"]), start), start)
    want = []
    for (key, start), nums in members.items():
        if len(set(nums)) != len(nums) or max(nums) - min(nums) + 1 != len(nums):
            want.append((key, start, "gap", None))
    per_key = defaultdict(list)
    for (key, start), nums in members.items():
        per_key[key].append((start, max(nums)))
    for key, windows in per_key.items():
        best = None
        for start, hi in sorted(windows):
            if best is not None and hi < best:
                want.append((key, start, "falling_max", hi))
            best = hi if best is None else max(best, hi)
    for (key, number), n in per_number.items():
        if n != factor:
            want.append((key, first_window[(key, number)], "window_count", number))
    got = [(r.key, r.window_start, r.check, r.sequence_number)
           for r in audits.sliding_window_audit(spark, folder, slide=slide, factor=factor).collect()]
    assert normalised(got) == normalised(want)
    assert all(r.window_end == r.window_start + size for r in audits.sliding_window_audit(spark, folder).collect())


def test_load_test_logs_its_time(spark, data_dir, caplog):
    with caplog.at_level(logging.INFO, "rivulet.plans.audits"):
        assert audits.keyed_sliding_sum_load(spark, os.path.join(data_dir, "sf0.001")).columns == ["key", "window_start", "value_sum"]
    assert any("sliding sums took" in r.getMessage() for r in caplog.records)

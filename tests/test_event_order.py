"""Stream jobs that handle rows in order of event time. All rows are made up."""

import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import Row

from rivulet.operators.lateness import longest_delay
from rivulet.plans import live
from rivulet.sources.tables import ORDER_EVENTS, PAGE_VIEWS, PAYMENT_EVENTS
from rivulet.streaming.alerts import CartReminders, FailedLogins, LoginNotices, OrderPayments, PaymentMatches
from rivulet.streaming.event_order import EVENT_TIME, in_event_order, timed
from rivulet.streaming.jobs import rocksdb_state, run_to_noop, run_to_outputs
from rivulet.streaming.latest import read_map_state
from rivulet.streaming.replay import read_landing


def applied(rules, rows):
    """What ``rules`` say about one key's rows, with all of them at hand and time running on to the end."""
    kept, out = [], []
    for row in [*sorted(rows, key=rules.order), None]:
        while (due := rules.due(kept)) is not None and (row is None or due <= row.ts):
            out.extend(rules.overdue(("k",), kept))
        if row is not None:
            out.extend(rules.row(("k",), kept, row))
    assert not kept or rules.due(kept) is None
    return out


def made_up(seed, span, **choices):
    draw = random.Random(seed)
    return [Row(seq=i, ts=draw.randrange(span), **{k: draw.choice(v) for k, v in choices.items()}) for i in range(40)]


@pytest.mark.parametrize("seed", range(20))
def test_failed_logins_and_notices(seed):
    rows = sorted(made_up(seed, 60, action=["fail", "fail", "fail", "success"]), key=lambda r: (r.ts, r.seq))
    triples = [t for t in zip(rows, rows[1:], rows[2:]) if all(r.action == "fail" for r in t) and t[2].ts - t[0].ts < 5]
    assert applied(FailedLogins(5), rows) == [("k", *(r.seq for r in t), *(r.ts for r in t)) for t in triples]
    notices = []
    for _, _, last in triples:
        if notices and last.ts < notices[-1][2] + 20:
            notices[-1][3] += 1
        else:
            notices.append(["k", last.seq, last.ts, 0])
    assert applied(LoginNotices(5, 20), rows) == [tuple(n) for n in notices]


@pytest.mark.parametrize("seed", range(20))
def test_order_payments(seed):
    rows = sorted(made_up(seed, 60, event_type=["create", "pay", "modify"], user_id=["u", "v"]), key=lambda r: (r.ts, r.seq))
    want = []
    for i, row in enumerate(rows):
        if row.event_type == "create":
            pay = next((r for r in rows[i + 1:] if r.event_type == "pay"), None)
            paid = pay is not None and pay.ts - row.ts < 7
            want.append(("k", row.user_id, row.seq, row.ts, *(("paid", pay.seq, pay.ts) if paid else ("timeout", None, None))))
    assert sorted(applied(OrderPayments(7), rows), key=str) == sorted(want, key=str)


def matched(rows, wait):
    """Matches of one order's payments, from the rules in words: find each confirmation's latest payment before it."""
    rows = sorted(rows, key=lambda r: (r.ts, r.channel != "app", r.seq))
    out, used = [], set()
    for i, row in enumerate(rows):
        before = next((r for r in reversed(rows[:i]) if r.channel == "app"), None)
        if row.channel == "app":
            after = next((r for r in rows[i + 1:]), None)
            if after is None or after.ts > row.ts + wait:
                out.append((row.seq, "app_only", row.ts, None, None))
        elif before is not None and before.seq not in used and row.ts <= before.ts + wait:
            used.add(before.seq)
            out.append((row.seq, "matched", before.ts, row.ts, row.status))
        else:
            out.append((row.seq, "provider_only", None, row.ts, row.status))
    return sorted(out)


@pytest.mark.parametrize("seed", range(20))
def test_payment_matches(seed):
    rows = made_up(seed, 200, channel=["app", "third-party"], status=["success", "fail"])
    assert sorted((seq, *rest) for seq, _, *rest in applied(PaymentMatches(5), rows)) == matched(rows, 5)


def test_cart_reminders():
    row = Row("seq", "ts", "is_order")
    rows = [row(1, 0, False), row(2, 3, False), row(3, 9, True), row(4, 10, False), row(5, 20, True), row(6, 20, False), row(7, 25, True), row(8, 25, False)]
    # The view at 10 has waited 10 when the order comes, one at 20 starts to wait, and its order comes at 25 after the last view.
    assert applied(CartReminders(10), rows) == [("k", 4, 10, 20)]


@pytest.mark.parametrize("slices", [[200], [70, 71, 130]])
def test_stream_equals_rules_wherever_it_is_cut(spark, tmp_path, slices):
    draw = random.Random(7)
    rows = [Row(seq=i, order_id=f"o{draw.randrange(12)}", channel=draw.choice(["app", "third-party"]), status=None,
                ts=10_000_000 + 1000 * i - draw.randrange(30_000)) for i in range(200)]
    table = spark.createDataFrame([(r.seq, r.order_id, r.channel, r.status, r.ts) for r in rows], PAYMENT_EVENTS)
    delay = longest_delay(table) + 1
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")

    def run(some):
        spark.createDataFrame(some, PAYMENT_EVENTS).coalesce(1).write.mode("append").parquet(landing)
        with rocksdb_state(spark):
            run_to_outputs(live.payment_matches(timed(read_landing(spark, landing, PAYMENT_EVENTS), delay)), out, live.PAYMENT_OUTPUTS)

    plain = [(r.seq, r.order_id, r.channel, r.status, r.ts) for r in rows]
    for start, stop in zip([0, *slices], [*slices, 200]):
        if stop > start:
            run(plain[start:stop])
    for extra in (200, 201):  # two end rows let every wait run out
        run([(extra, None, None, None, 20_000_000)])
    orders = defaultdict(list)
    for row in rows:
        orders[row.order_id].append(row)
    want = sorted(result for order in orders.values() for result in matched(order, 5000))
    got = [spark.read.parquet(os.path.join(out, part)).drop("batch_id") for part in live.PAYMENT_OUTPUTS]
    found = got[0].unionByName(got[1]).select("seq", "result", "app_ts", "provider_ts", "status").collect()
    assert sorted(tuple(r) for r in found) == want
    assert {r.result for r in got[1].collect()} == {"app_only", "provider_only"}


def test_only_carts_and_orders_wait(spark, tmp_path):
    """Other views move time forward, but none of them is kept."""
    views, orders, checkpoint = (str(tmp_path / name) for name in ("views", "orders", "checkpoint"))
    rows = [(i, "u", "./cart" if i == 7 else "./home", 10_000_000 + i, None) for i in range(50)]
    spark.createDataFrame(rows, PAGE_VIEWS).write.parquet(views)
    spark.createDataFrame([(1, "v", "o", "create", 10_000_000), (2, "w", "o", "pay", 10_000_001)], ORDER_EVENTS).write.parquet(orders)
    with rocksdb_state(spark):
        run_to_noop(live.cart_reminders(timed(read_landing(spark, views, PAGE_VIEWS), 60_000), timed(read_landing(spark, orders, ORDER_EVENTS), 60_000)),
                    checkpoint, mode="append")
        found = read_map_state(spark, checkpoint, "waiting").collect()
    assert sorted(r.key.user_name or "" for r in found) == ["u", "v"]


@pytest.mark.parametrize("slices", [[200], [70, 71, 130, 200]])
def test_orders_need_no_state_store_and_may_be_cut_anywhere(spark, tmp_path, slices):
    """Payments of made-up orders: sorted rows go through the rules, and what waits is a stored table."""
    draw = random.Random(9)
    rows = [(i, f"u{i % 3}", draw.choice(["a", "b", "c", None]), draw.choice(["create", "pay", "modify"]), 60_000 * i - draw.randrange(200_000))
            for i in range(200)]
    landing, folder = str(tmp_path / "landing"), str(tmp_path / "kept")
    for start, stop in zip([0, *slices], [*slices, 201]):
        some = rows[start:stop] or [(2**62 + 1, None, None, None, 10**9)]
        spark.createDataFrame(some, ORDER_EVENTS).coalesce(1).write.mode("append").parquet(landing)
        live.order_payments(read_landing(spark, landing, ORDER_EVENTS), folder, 300_000)
    want = []
    for order in ("a", "b", "c", None):
        events = [Row(seq=r[0], user_id=r[1], event_type=r[3], ts=r[4]) for r in rows if r[2] == order]
        rules = OrderPayments()
        want += [(order, *result[1:]) for result in applied(rules, [*events, Row(seq=2**62, user_id=None, event_type=None, ts=10**9)])]
    found = [tuple(r) for part in live.ORDER_OUTPUTS for r in spark.read.parquet(f"{folder}/{part}").drop("batch_id").collect()]
    assert sorted(found, key=str) == sorted(want, key=str)
    assert not os.path.exists(f"{folder}/_checkpoint/state")


def test_keys_of_a_part_share_one_state(spark, tmp_path):
    """Made-up payments of 500 orders, one without an id: far fewer states than keys, and each key's rows are told apart."""
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    ids = [None, *(f"o{i}" for i in range(499))]
    paid = [(i, order, "app", None, 10_000_000 + i) for i, order in enumerate(ids)]
    confirmed = [(1000 + i, order, "third-party", "success", 10_001_000 + i) for i, order in enumerate(ids) if i % 2 == 0]
    for rows in (paid, confirmed + confirmed[:1], [(5000, "end", "app", None, 20_000_000)]):
        spark.createDataFrame(rows, PAYMENT_EVENTS).write.mode("append").parquet(landing)
        stream = timed(read_landing(spark, landing, PAYMENT_EVENTS), 60_000).select("order_id", "seq", "ts", "channel", "status", EVENT_TIME)
        with rocksdb_state(spark):
            run_to_outputs(in_event_order(stream, "order_id", PaymentMatches(), parts=8), out, {"results": "true"})
        if rows is paid:
            stored = spark.read.format("statestore").option("stateVarName", "waiting").load(f"{out}/_checkpoint")
            assert stored.select("key").distinct().count() == 8
            assert {r.key.order_id for r in read_map_state(spark, f"{out}/_checkpoint", "waiting").collect()} == set(ids)
    found = [(r.order_id, r.result, r.app_ts, r.provider_ts) for r in spark.read.parquet(f"{out}/results").collect()]
    want = [(order, "matched", 10_000_000 + i, 10_001_000 + i) if i % 2 == 0 else (order, "app_only", 10_000_000 + i, None) for i, order in enumerate(ids)]
    assert sorted(found, key=str) == sorted([*want, (None, "provider_only", None, 10_001_000)], key=str)

"""Alerts and reports on live streams.

Every function takes streams of a table's rows, made by
``rivulet.streaming.event_order.timed`` where it says so, and returns the
stream of results. Run it with ``run_to_outputs`` or ``run_to_files``, within
``rocksdb_state``; each can be stopped anywhere and started again. Functions with
a ``folder`` run the job themselves and write their results there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.sources.topics import parse_clicks
from rivulet.streaming.alerts import CartReminders, FailedLogins, LoginNotices, OrderPayments, PaymentMatches
from rivulet.streaming.event_order import EVENT_TIME, in_event_order, run_in_event_order, timed

#: Outputs of ``order_payments`` and ``payment_matches``: reports, and what somebody should look into.
ORDER_OUTPUTS = {"paid": "result = 'paid'", "timeouts": "result = 'timeout'"}
PAYMENT_OUTPUTS = {"matched": "result = 'matched'", "alerts": "result <> 'matched'"}


def login_fail_alerts(actions: DataFrame, folder: str, delay: int) -> None:
    """Three consecutive failed logins of an account within 10 seconds, written to ``folder/results``."""
    run_in_event_order(actions.select("user_id", "seq", "ts", "action"), "user_id", FailedLogins(), folder, delay)


def login_notices(actions: DataFrame, folder: str, delay: int) -> None:
    """At most one notice an hour and account about such logins, written to ``folder/results``."""
    run_in_event_order(actions.select("user_id", "seq", "ts", "action"), "user_id", LoginNotices(), folder, delay)


def order_payments(orders: DataFrame, folder: str, delay: int) -> None:
    """Every creation as paid, or as timed out after 15 minutes, written to a table for each of ``ORDER_OUTPUTS``."""
    run_in_event_order(orders.select("order_id", "seq", "ts", "user_id", "event_type"), "order_id", OrderPayments(), folder, delay, ORDER_OUTPUTS)


def payment_matches(payments: DataFrame) -> DataFrame:
    """App payments and their confirmations, matched or alone, from a timed stream of both."""
    return in_event_order(payments.select("order_id", "seq", "ts", "channel", "status", EVENT_TIME), "order_id", PaymentMatches())


def cart_reminders(views: DataFrame, orders: DataFrame) -> DataFrame:
    """A reminder 15 minutes after a user opened the cart without ordering, from timed streams of views and orders.

    The slower stream decides when a wait is over.
    """
    opened, ordered = F.col("url") == "./cart", F.col("event_type") == "create"
    views = _relevant(views, opened & F.col("user_name").isNotNull()).select("user_name", "seq", "ts", F.lit(False).alias("is_order"), EVENT_TIME)
    orders = _relevant(orders, ordered & F.col("user_id").isNotNull()).select(
        F.col("user_id").alias("user_name"), "seq", "ts", F.lit(True).alias("is_order"), EVENT_TIME)
    return in_event_order(views.unionByName(orders), "user_name", CartReminders())


def _relevant(stream: DataFrame, condition: Column) -> DataFrame:
    """The rows of a timed stream that meet ``condition``, while all of them tell how far it has come.

    A test of the event time can't be moved ahead of the watermark, as one of other columns would be.
    """
    return stream.where(F.when(condition, F.col(EVENT_TIME)).isNotNull())


def click_traffic(views: DataFrame, messages: DataFrame, delays: tuple[int, int], size: int = 10_000) -> DataFrame:
    """Clicks per URL and window from page views and from the clicks topic, once both have passed the window.

    Both streams have a watermark of their own, and the slower one decides.
    Redelivered messages must have been dropped before.
    """
    clicks = parse_clicks(messages.where("topic = 'clicks'")).where("valid")
    views = timed(views.select("url", "ts", F.lit(1).alias("viewed")), delays[0])
    clicks = timed(clicks.select("url", "ts", F.lit(0).alias("viewed")), delays[1])
    found = views.unionByName(clicks).groupBy("url", F.window(EVENT_TIME, f"{size} milliseconds").alias("w")).agg(
        F.sum("viewed").cast("long").alias("view_clicks"), F.sum(1 - F.col("viewed")).cast("long").alias("topic_clicks"),
        F.count("url").alias("n"))
    # Views without a URL move event time too, so they are left out only here.
    return found.where("n > 0").select("url", F.unix_millis("w.start").alias("window_start"), F.unix_millis("w.end").alias("window_end"),
                                       "view_clicks", "topic_clicks")

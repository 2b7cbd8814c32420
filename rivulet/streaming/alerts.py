"""Alerts and reminders on live streams: rules for ``rivulet.streaming.event_order``.

Each class says which rows of a key it remembers and when it reports. Times are
epoch milliseconds.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Row

from rivulet.streaming.event_order import EventRules

MINUTE = 60_000


class FailedLogins(EventRules):
    """Three consecutive failed logins of one account in less than ``span`` ms; alerts may overlap."""

    kept_schema = "seq long, ts long"
    output = "user_id string, first_seq long, second_seq long, third_seq long, first_ts long, second_ts long, third_ts long"

    def __init__(self, span: int = 10_000) -> None:
        self.span = span

    def row(self, key: tuple, kept: list[tuple], row: Row) -> Iterable[tuple]:
        if row.action != "fail":
            kept.clear()
            return
        kept.append((row.seq, row.ts))
        if len(kept) == 3:
            if kept[2][1] - kept[0][1] < self.span:
                seqs, times = zip(*kept)
                yield (key[0], *seqs, *times)
            del kept[0]

    def due(self, kept: list[tuple]) -> int | None:
        return kept[-1][1] + self.span if kept else None

    def overdue(self, key: tuple, kept: list[tuple]) -> Iterable[tuple]:
        kept.clear()  # too old for any alert to come
        return ()


class LoginNotices(EventRules):
    """At most one notice per account and ``pause`` ms about its repeated failed logins.

    A notice is reported when its pause is over, with the number of alerts
    that it held back. What is kept is the failed logins, and first the notice
    whose pause is running, marked by its ``held`` number.
    """

    kept_schema = "seq long, ts long, held long"
    output = "user_id string, notice_seq long, notice_ts long, held_back long"

    def __init__(self, span: int = 10_000, pause: int = 60 * MINUTE) -> None:
        self.logins, self.pause = FailedLogins(span), pause

    def _split(self, kept: list[tuple]) -> tuple[tuple | None, list[tuple]]:
        notice = kept[0] if kept and kept[0][2] is not None else None
        return notice, [(seq, ts) for seq, ts, held in kept if held is None]

    def row(self, key: tuple, kept: list[tuple], row: Row) -> Iterable[tuple]:
        notice, fails = self._split(kept)
        for alert in self.logins.row(key, fails, row):
            # One alert ends with this row. During a pause, it is held back.
            notice = (alert[3], alert[6], 0) if notice is None else (*notice[:2], notice[2] + 1)
        kept[:] = [*([notice] if notice else []), *((*fail, None) for fail in fails)]
        return ()

    def due(self, kept: list[tuple]) -> int | None:
        notice, fails = self._split(kept)
        return min((t for t in (notice and notice[1] + self.pause, self.logins.due(fails)) if t is not None), default=None)

    def overdue(self, key: tuple, kept: list[tuple]) -> Iterable[tuple]:
        now = self.due(kept)
        notice, fails = self._split(kept)
        if self.logins.due(fails) == now:
            fails = []
        if notice and notice[1] + self.pause == now:
            yield (key[0], *notice)
            notice = None
        kept[:] = [*([notice] if notice else []), *((*fail, None) for fail in fails)]


class OrderPayments(EventRules):
    """Each creation of an order with its next payment, or ``timeout`` once ``wait`` ms pass without one."""

    kept_schema = "seq long, ts long, user_id string"
    output = "order_id string, user_id string, create_seq long, create_ts long, result string, pay_seq long, pay_ts long"

    def __init__(self, wait: int = 15 * MINUTE) -> None:
        self.wait = wait

    def row(self, key: tuple, kept: list[tuple], row: Row) -> Iterable[tuple]:
        if row.event_type == "create":
            kept.append((row.seq, row.ts, row.user_id))
        elif row.event_type == "pay":
            for seq, ts, user in kept:
                yield key[0], user, seq, ts, "paid", row.seq, row.ts
            kept.clear()

    def due(self, kept: list[tuple]) -> int | None:
        return kept[0][1] + self.wait if kept else None

    def overdue(self, key: tuple, kept: list[tuple]) -> Iterable[tuple]:
        seq, ts, user = kept.pop(0)
        yield key[0], user, seq, ts, "timeout", None, None


class PaymentMatches(EventRules):
    """Payments in the app matched with the provider's confirmation within ``wait`` ms, bounds included.

    A payment that is repeated while it waits starts to wait anew. Confirmations
    don't wait: without a waiting payment they are ``provider_only``.
    """

    kept_schema = "seq long, ts long"
    output = "seq long, order_id string, result string, app_ts long, provider_ts long, status string"

    def __init__(self, wait: int = 5_000) -> None:
        self.wait = wait

    def order(self, row: Row) -> tuple:
        return row.ts, row.channel != "app", row.seq

    def row(self, key: tuple, kept: list[tuple], row: Row) -> Iterable[tuple]:
        if row.channel == "app":
            kept[:] = [(row.seq, row.ts)]
        elif kept:
            yield row.seq, key[0], "matched", kept.pop()[1], row.ts, row.status
        else:
            yield row.seq, key[0], "provider_only", None, row.ts, row.status

    def due(self, kept: list[tuple]) -> int | None:
        return kept[0][1] + self.wait + 1 if kept else None

    def overdue(self, key: tuple, kept: list[tuple]) -> Iterable[tuple]:
        seq, ts = kept.pop()
        yield seq, key[0], "app_only", ts, None, None


class CartReminders(EventRules):
    """A reminder to each user who opened the cart and created no order within ``wait`` ms.

    Rows are views of the cart and creations of orders, told apart by ``is_order``.
    """

    kept_schema = "seq long, ts long"
    output = "user_name string, cart_seq long, cart_ts long, remind_ts long"

    def __init__(self, wait: int = 15 * MINUTE) -> None:
        self.wait = wait

    def order(self, row: Row) -> tuple:
        return row.ts, row.is_order, row.seq

    def row(self, key: tuple, kept: list[tuple], row: Row) -> Iterable[tuple]:
        if row.is_order:
            kept.clear()
        elif not kept:
            kept.append((row.seq, row.ts))
        return ()

    def due(self, kept: list[tuple]) -> int | None:
        return kept[0][1] + self.wait if kept else None

    def overdue(self, key: tuple, kept: list[tuple]) -> Iterable[tuple]:
        seq, ts = kept.pop()
        yield key[0], seq, ts, ts + self.wait

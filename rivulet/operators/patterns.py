"""Sequence patterns over keyed event tables, as DataFrame operators.

* ``consecutive_matches``: ``n`` adjacent rows of a key (in its order) that
  all satisfy a predicate and span less than a time limit. Each match is
  found at its last row by looking ``n - 1`` rows back with a blocked frame.
* ``followed_by``: for every row of a first kind, the next row of a second
  kind of the same key, within a time limit, else a timeout. The next row
  is a running minimum over the key's rows in reversed order.
* ``sequence_audit``: steps between consecutive sequence numbers per key,
  flagged under exactly-once and at-least-once rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.ordered import Blocks, over_preceding, running


def consecutive_matches(df: DataFrame, keys: Sequence[str], ts: str, seq: str, matches: Column, n: int,
                        within: int, carry: Sequence[str], block: Blocks | None = None) -> DataFrame:
    """Rows ending a run of ``n`` adjacent matching rows (order ``ts, seq``) with span ``< within``.

    Adds ``{c}_{j}`` for each column ``c`` in ``carry`` and ``j`` steps back
    (1 .. n-1); the current row is step 0. Matches overlap.
    """
    carry = list(dict.fromkeys([*carry, ts]))
    marked = df.withColumn("__hit", matches)
    look = {}
    for j in range(1, n):
        look[f"__hit_{j}"] = (lambda j: lambda w: F.lag("__hit", j).over(w))(j)
        for c in carry:
            look[f"{c}_{j}"] = (lambda c, j: lambda w: F.lag(c, j).over(w))(c, j)
    out = over_preceding(marked, keys, [ts, seq], n - 1, look, block or Blocks(ts))
    cond = F.col("__hit")
    for j in range(1, n):
        cond = cond & F.coalesce(F.col(f"__hit_{j}"), F.lit(False))
    cond = cond & (F.col(ts) - F.col(f"{ts}_{n - 1}") < within)
    return out.where(cond).drop("__hit", *[f"__hit_{j}" for j in range(1, n)])


def followed_by(df: DataFrame, keys: Sequence[str], ts: str, seq: str, first: Column, then: Column,
                within: int, block: Blocks | None = None) -> DataFrame:
    """Each ``first`` row with its next later ``then`` row (order ``ts, seq``) if that comes
    less than ``within`` after it; adds ``matched`` (bool), ``then_seq`` and ``then_ts``."""
    rev = df.withColumn("__nts", -F.col(ts)).withColumn("__nseq", -F.col(seq)) \
        .withColumn("__first", first).withColumn("__then", then)
    nxt_row = F.when(F.col("__then"), F.struct(F.col(ts).alias("ts"), F.col(seq).alias("seq")))
    nxt = running(rev, keys, ["__nts", "__nseq"], {"__next": ("min", nxt_row)}, block or Blocks("__nts"),
                  exclusive=True)
    firsts = nxt.where(F.col("__first"))
    ok = F.col("__next").isNotNull() & (F.col("__next.ts") - F.col(ts) < within)
    return firsts.select(
        *df.columns, ok.alias("matched"), F.when(ok, F.col("__next.seq")).alias("then_seq"),
        F.when(ok, F.col("__next.ts")).alias("then_ts"))


def sequence_audit(df: DataFrame, keys: Sequence[str], seq: str, number: str, block: Blocks | None = None) -> DataFrame:
    """Rows whose step from the key's previous number (0 before the first) breaks a delivery rule.

    One row per flagged row and mode: ``exactly_once`` when the step is not 1,
    ``at_least_once`` when it is above 1; adds ``mode`` and ``prev``.
    """
    prev = over_preceding(df, keys, [seq], 1, {"prev": lambda w: F.lag(number, 1, 0).over(w)},
                          block or Blocks(seq))
    step = F.col(number) - F.col("prev")
    modes = F.filter(F.array(F.when(step != 1, F.lit("exactly_once")), F.when(step > 1, F.lit("at_least_once"))),
                     lambda m: m.isNotNull())
    return prev.withColumn("mode", F.explode(modes))

"""Per-key finite state machines over long histories, split into parallel blocks.

A machine's step for one event is a function from states to states, and such
functions compose associatively. So a key's history can be cut into blocks
of its order: each block is first summarised, in parallel, as the end state
it reaches from every possible start state; a pass over the small table of
block summaries chains them into each block's entry state; finally every
block is replayed from its entry state, again in parallel. A key that holds
a third of all rows is then as parallel as its number of blocks, while each
block is still processed in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.fold import KeyedProcess, keyed_fold
from rivulet.operators.ordered import Blocks, null_safe_join


class _Machine:
    def __init__(self, transitions: dict, states: list[str], initial: str, terminal: str | None) -> None:
        self.transitions, self.states = transitions, states
        self.initial, self.terminal = initial, terminal

    def step(self, state: str, event: str) -> tuple[str, bool]:
        """Next state and whether the event was valid; invalid events leave the state unchanged."""
        target = self.transitions.get((state, event))
        if target is None:
            return state, False
        return (self.initial if target == self.terminal else target), True


class _Summarise(KeyedProcess):
    def __init__(self, machine: _Machine, event_col: str) -> None:
        self.m, self.event_col = machine, event_col

    def start_key(self, key):
        return list(self.m.states)

    def process(self, key, ends, row, timers):
        event = row[self.event_col]
        return [self.m.step(s, event)[0] for s in ends], ()

    def finish_key(self, key, ends):
        return [(*key, ends)]


class _Chain(KeyedProcess):
    def __init__(self, machine: _Machine) -> None:
        self.m = machine

    def start_key(self, key):
        return self.m.initial

    def process(self, key, state, row, timers):
        ends = dict(zip(self.m.states, row["__ends"]))
        return ends[state], [(*key, row["__blk"], state)]


class _Replay(KeyedProcess):
    def __init__(self, machine: _Machine, event_col: str, out_cols: Sequence[str]) -> None:
        self.m, self.event_col, self.out_cols = machine, event_col, list(out_cols)

    def process(self, key, state, row, timers):
        if state is None:
            state = row["__entry"]
        event = row[self.event_col]
        nxt, valid = self.m.step(state, event)
        out = () if valid else [(*[row[c] for c in self.out_cols], state, event)]
        return nxt, out


def invalid_transitions(df: DataFrame, keys: Sequence[str], seq: str, event_col: str, transitions: dict,
                        states: Sequence[str], initial: str, terminal: str | None, out_cols: Sequence[str],
                        out_schema: str, block: Blocks) -> DataFrame:
    """Rows whose event is invalid in their key's current state, with that state.

    ``transitions`` maps (state, event) to the next state; reaching
    ``terminal`` returns the key to ``initial``. ``out_schema`` lists
    ``out_cols`` followed by the state and event columns.
    """
    keys = list(keys)
    machine = _Machine(transitions, list(states), initial, terminal)
    blocked = df.withColumn("__blk", block.column(df, keys))
    part = keys + ["__blk"]
    key_types = ", ".join(f"{k} {t}" for k, t in blocked.select(*part).dtypes)
    summaries = keyed_fold(blocked.select(*part, seq, event_col), part, [seq],
                           lambda: _Summarise(machine, event_col), f"{key_types}, __ends array<string>")
    entries = keyed_fold(summaries, keys, ["__blk"], lambda: _Chain(machine), f"{key_types}, __entry string")
    with_entry = null_safe_join(blocked, entries, part)
    return keyed_fold(with_entry, part, [seq], lambda: _Replay(machine, event_col, out_cols), out_schema)

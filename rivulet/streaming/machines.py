"""A per-key state machine on a stream with ``transformWithStateInPandas``.

Each key's current state lives in value state in the state store, so it
survives a stop and restart from the checkpoint. Within a micro-batch a key's
rows are applied in ``seq`` order; batches must arrive in ``seq`` order, as a
replay slice by slice or an ordered topic partition provides.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

ALERT_SCHEMA = "seq long, source_address int, state string, event string"


class TransitionChecker(StatefulProcessor):
    """Applies ``transitions`` ((state, event) -> next) per key; invalid events raise an alert
    and leave the state unchanged; ``terminal`` returns the key to ``initial``."""

    def __init__(self, transitions: dict, initial: str = "Initial", terminal: str = "Terminal") -> None:
        self.transitions, self.initial, self.terminal = transitions, initial, terminal

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.current = handle.getValueState("current", "state string")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows)).sort_values("seq")
        state = self.current.get()[0] if self.current.exists() else self.initial
        alerts = []
        for seq, event in zip(batch["seq"].tolist(), batch["type"].tolist()):
            target = self.transitions.get((state, event))
            if target is None:
                alerts.append((seq, key[0], state, event))
            else:
                state = self.initial if target == self.terminal else target
        self.current.update((state,))
        yield pd.DataFrame.from_records(alerts, columns=["seq", "source_address", "state", "event"])

    def close(self) -> None:
        return None


def transition_alerts_stream(events: DataFrame, transitions: dict) -> DataFrame:
    """Streaming alerts for events invalid in their key's current state."""
    return events.groupBy("source_address").transformWithStateInPandas(
        statefulProcessor=TransitionChecker(transitions), outputStructType=ALERT_SCHEMA,
        outputMode="Append", timeMode="None")

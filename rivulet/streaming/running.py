"""Per-row running values on a stream with ``transformWithStateInPandas``.

The user's running view count and URL-character total live in value state,
so they carry across micro-batches and restarts. Within a micro-batch a
user's rows are applied in ``seq`` order; batches must arrive in ``seq`` order.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

RUNNING_SCHEMA = "seq long, user_name string, cnt long, url_chars long"


class RunningClickCounter(StatefulProcessor):
    def init(self, handle: StatefulProcessorHandle) -> None:
        self.totals = handle.getValueState("totals", "cnt long, url_chars long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows)).sort_values("seq")
        cnt, chars = self.totals.get() if self.totals.exists() else (0, 0)
        out = []
        for seq, url in zip(batch["seq"].tolist(), batch["url"].tolist()):
            cnt += 1
            chars += 0 if url is None or (isinstance(url, float) and url != url) else len(url)
            out.append((seq, key[0], cnt, chars))
        self.totals.update((cnt, chars))
        yield pd.DataFrame.from_records(out, columns=["seq", "user_name", "cnt", "url_chars"])

    def close(self) -> None:
        return None


def running_click_counts_stream(views: DataFrame) -> DataFrame:
    """Streaming per-view running count and URL characters (code points) per user."""
    return views.select("seq", "user_name", "url").groupBy("user_name").transformWithStateInPandas(
        statefulProcessor=RunningClickCounter(), outputStructType=RUNNING_SCHEMA, outputMode="Append",
        timeMode="None")

"""The buffered writer across a stop in the middle of a micro-batch."""

import json
import os
from functools import partial

import pytest

from rivulet.plans.sinks import deliver_batches
from rivulet.sinks.external import FolderStore, read_batches
from rivulet.streaming.replay import read_landing


def test_rows_buffered_at_a_stop_arrive_once(spark, tmp_path):
    rows = spark.range(95).selectExpr("id AS seq", "concat('u', id) AS user_name")
    rows.repartition(2).write.parquet(str(tmp_path / "landing"))
    stopped = str(tmp_path / "stopped")

    class StopsOnce(FolderStore):
        """Fails at its third flush, the first time."""

        flushes = 0

        def write(self, batch, flush_id):
            self.flushes += 1
            if self.flushes == 3 and not os.path.exists(stopped):
                open(stopped, "w").close()
                raise ConnectionError("made up for the test")
            FolderStore.write(self, batch, flush_id)

    def run():
        stream = read_landing(spark, str(tmp_path / "landing"), rows.schema)
        deliver_batches(stream, partial(StopsOnce, str(tmp_path)), str(tmp_path / "checkpoint"))

    with pytest.raises(Exception, match="made up for the test"):
        run()
    assert read_batches(spark, str(tmp_path), "seq long").count() < 95
    run()
    assert sorted(r.seq for r in read_batches(spark, str(tmp_path), "seq long").collect()) == list(range(95))
    files = [path.read_text().splitlines() for path in (tmp_path / "batches").glob("*.jsonl")]
    sizes = [len(json.loads(flush)["rows"]) for flushes in files for flush in flushes]
    assert max(sizes) == 10 and sum(size < 10 for size in sizes) <= 2
    assert len(files) <= 2 < len(sizes)  # as many as tasks, not as flushes

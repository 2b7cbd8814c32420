"""Export jobs: every page view written to a sink and read back from it.

Each job writes into a fresh folder under the session's shared checkpoint
folder and returns what the sink holds afterwards, so a run proves the
round trip. External systems are reached through clients made inside each
task; here they are ``FolderStore`` stand-ins.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.plans.click_columns import click_line
from rivulet.session import new_output_dir
from rivulet.sinks.external import (
    FolderStore, read_batches, read_kv_hash, read_kv_lists, read_search_index, sink_batched, sink_kv_hash,
    sink_kv_list, sink_search_index,
)
from rivulet.sinks.files import read_csv, read_text, sink_csv, sink_text
from rivulet.sources.tables import read_table
from rivulet.streaming.jobs import run_foreach_batch
from rivulet.streaming.replay import read_landing, replay_in_slices


def _views(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_views")


def click_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every view as a ``user, url, ts`` UTF-8 line appended to a folder, read back."""
    folder = new_output_dir(spark, "click-text-export")
    lines = _views(spark, data_dir).select(click_line(F.col("user_name"), F.col("url"), F.col("ts")).alias("line"))
    sink_text(lines, "line", folder, mode="append")
    return read_text(spark, folder)


CLICK_TEXT_EXPORT_SQL = """
SELECT user_name || ', ' || coalesce(url, 'null') || ', ' || ts AS line FROM page_views
"""


def csv_export_overwrite(spark: SparkSession, data_dir: str, sep: str = "|") -> DataFrame:
    """User and URL of every view written as delimited text in overwrite mode (twice), read back."""
    folder = new_output_dir(spark, "csv-export")
    rows = _views(spark, data_dir).select("user_name", "url")
    for _ in range(2):
        sink_csv(rows, folder, sep=sep, mode="overwrite")
    return read_csv(spark, folder, "user_name string, url string", sep=sep)


CSV_EXPORT_OVERWRITE_SQL = "SELECT user_name, url FROM page_views"


def search_index_documents(spark: SparkSession, data_dir: str, index: str = "clicks") -> DataFrame:
    """One ``{user: url}`` document per view sent to a search index in bulk, read back as sent."""
    folder = new_output_dir(spark, "search-index")
    sink_search_index(_views(spark, data_dir), partial(FolderStore, folder), index, "user_name", "url")
    return read_search_index(spark, folder, index)


def last_url_per_user(spark: SparkSession, data_dir: str, name: str = "last_url") -> DataFrame:
    """The key-value hash after every view wrote ``user := url`` in arrival order."""
    folder = new_output_dir(spark, "kv-hash")
    sink_kv_hash(_views(spark, data_dir), partial(FolderStore, folder), name, "user_name", "url", "seq")
    return read_kv_hash(spark, folder, name).select(F.col("field").alias("user_name"), F.col("value").alias("url"))


LAST_URL_PER_USER_SQL = """
SELECT user_name, url FROM (
  SELECT user_name, url, row_number() OVER (PARTITION BY user_name ORDER BY seq DESC) AS rn FROM page_views)
WHERE rn = 1
"""


def url_history_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's list after pushing every non-NULL URL to its front in arrival order."""
    folder = new_output_dir(spark, "kv-lists")
    views = _views(spark, data_dir).where(F.col("url").isNotNull())
    sink_kv_list(views, partial(FolderStore, folder), "user_name", "url", "seq")
    return read_kv_lists(spark, folder).select(F.col("key").alias("user_name"), F.col("values").alias("urls"))


URL_HISTORY_NEWEST_FIRST_SQL = """
SELECT user_name, list(url ORDER BY seq DESC) AS urls FROM page_views WHERE url IS NOT NULL GROUP BY user_name
"""


def deliver_batches(stream: DataFrame, make_client: Callable[[], object], checkpoint: str, size: int = 10) -> None:
    """Hand a stream's rows to an external writer in flushes of ``size`` rows, up to what has landed.

    Rows leave the source's log only when their whole micro-batch is flushed. A job that stops with
    rows still buffered reads them again at its next start, and repeats the same flushes by name.
    """
    run_foreach_batch(stream, lambda batch, number: sink_batched(batch, make_client, size, number), checkpoint)


def buffered_batch_sink(spark: SparkSession, data_dir: str, size: int = 10, slices: int = 2) -> DataFrame:
    """Every view handed to an external writer in flushes of ``size`` rows, by a stream restarted after
    each slice of the table; what the writer received."""
    folder = new_output_dir(spark, "buffered-sink")
    views = _views(spark, data_dir).select("seq", "user_name", "url", "ts")

    def run() -> None:
        deliver_batches(read_landing(spark, f"{folder}/landing", views.schema), partial(FolderStore, folder),
                        f"{folder}/checkpoint", size)

    replay_in_slices(views, f"{folder}/landing", "seq", slices, run)
    return read_batches(spark, folder, "seq long, user_name string, url string, ts long")


BUFFERED_BATCH_SINK_SQL = "SELECT seq, user_name, url, ts FROM page_views"

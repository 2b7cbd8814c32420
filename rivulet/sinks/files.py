"""File sinks: text lines, delimited text with overwrite, and partitioned archives.

Writers take the target folder as an argument. Readers that go with them
read the folder back with the same options, so a round trip is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_CSV_OPTIONS = {
    "quoteAll": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "multiLine": "true",
}


def sink_text(df: DataFrame, col: str, folder: str, mode: str = "append", max_lines_per_file: int = 1_000_000) -> None:
    """Write one UTF-8 line per row from string column ``col``; a file rolls over after
    ``max_lines_per_file`` lines (a streaming file sink also rolls per micro-batch)."""
    df.select(col).write.mode(mode).option("maxRecordsPerFile", max_lines_per_file).text(folder)


def read_text(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of every text file in ``folder``, one row per line, column ``line``."""
    return spark.read.text(folder).withColumnRenamed("value", "line")


def sink_csv(df: DataFrame, folder: str, sep: str = "|", mode: str = "overwrite") -> None:
    """Write delimited text. Every value is quoted, so separators, quotes and line breaks
    survive, and NULL (written unquoted and empty) stays distinguishable from ``""``."""
    df.write.mode(mode).options(sep=sep, **_CSV_OPTIONS).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: str, sep: str = "|") -> DataFrame:
    """Read a folder written by ``sink_csv`` back with the same options."""
    return spark.read.schema(schema).options(sep=sep, **_CSV_OPTIONS).csv(folder)


def sink_partitioned(df: DataFrame, folder: str, by: list[str], mode: str = "append") -> None:
    """Write parquet with one directory per value of ``by`` (values are path-escaped by Spark)."""
    df.write.mode(mode).partitionBy(*by).parquet(folder)

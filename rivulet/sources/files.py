"""File scans and generated tables.

* ``scan_text``: one row per line of every text file in a folder.
* ``scan_csv``: header-less delimited files with a fixed schema; blanks around
  fields are ignored, missing or unparsable fields become NULL.
* ``scan_versions``: several stored versions of a table read under the newest
  schema; a column a version does not store takes its declared default,
  while NULLs that a version does store stay NULL.
* ``generated_orders``: a repeatable table of random typed orders, each row a
  pure function of (seed, order number), so any partitioning gives the same
  rows; the same expressions run over ``spark.range`` or the rate stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DAY_MS = 86_400_000
GENERATED_START_MS = 1_714_953_600_000  # 2024-05-06 00:00 UTC


def scan_text(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.text(folder).withColumnRenamed("value", "line")


def scan_csv(spark: SparkSession, folder: str, schema: str, sep: str = ",") -> DataFrame:
    return (spark.read.schema(schema)
            .options(sep=sep, header="false", ignoreLeadingWhiteSpace="true", ignoreTrailingWhiteSpace="true",
                     mode="PERMISSIVE")
            .csv(folder))


def scan_versions(spark: SparkSession, paths: list[str], schema: StructType, defaults: dict) -> DataFrame:
    """Union of table versions under ``schema``; columns missing from a version take ``defaults``."""
    out = None
    for path in paths:
        stored = set(spark.read.parquet(path).columns)
        version = spark.read.parquet(path).select(*[
            (F.col(f.name) if f.name in stored else F.lit(defaults.get(f.name))).cast(f.dataType).alias(f.name)
            for f in schema.fields])
        out = version if out is None else out.unionByName(version)
    return out


def _hash(seed: int, n: Column, *salt) -> Column:
    return F.xxhash64(F.lit(seed), n, *[F.lit(s) for s in salt])


def _letters(seed: int, n: Column, tag: str, max_len: int = 20) -> Column:
    length = F.pmod(_hash(seed, n, tag, "len"), F.lit(max_len)) + 1
    chars = F.transform(F.sequence(F.lit(1), length.cast("int")),
                        lambda i: F.call_function("chr", F.pmod(_hash(seed, n, tag, i), F.lit(26)) + 97))
    return F.initcap(F.array_join(chars, ""))


def generated_orders(ids: DataFrame, id_col: str, seed: int) -> DataFrame:
    """Typed random orders keyed by ``id_col``: price, buyer name and order time.

    Values depend only on (seed, id): price in [0, 1,000,000] with cents,
    names of 1 to 20 letters, times within one day from 2024-05-06 UTC.
    """
    n = F.col(id_col).cast("long")
    price = (F.pmod(_hash(seed, n, "price"), F.lit(100_000_001)) / 100).cast("decimal(32,2)")
    buyer = F.struct(_letters(seed, n, "first").alias("first_name"), _letters(seed, n, "last").alias("last_name"))
    when = F.timestamp_millis(F.lit(GENERATED_START_MS) + F.pmod(_hash(seed, n, "time"), F.lit(DAY_MS)))
    return ids.select(n.alias("order_number"), price.alias("price"), buyer.alias("buyer"), when.alias("order_time"))


def generated_orders_stream(spark: SparkSession, rows_per_second: int, seed: int) -> DataFrame:
    """The same generator as an unbounded stream at a fixed row rate (order numbers 0, 1, ...)."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    return generated_orders(rate, "value", seed)

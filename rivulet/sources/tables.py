"""Typed readers for the event tables.

Schemas are fixed before a job starts and never inferred from data. Parquet
readers are given the schema explicitly, so a reader only touches the columns
a job selects (Catalyst prunes the rest) and filters reach the scan.

Event times are epoch milliseconds (``bigint``) in the event-stream tables.
The shared ``events`` table stores wall-clock UTC times without a zone; the
loader turns them into proper UTC timestamps so that time windows and
watermarks accept them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PAGE_VIEWS = _schema(("seq", LongType()), ("user_name", StringType()), ("url", StringType()),
                     ("ts", LongType()), ("arrived_at", TimestampType()))
TOPIC_MESSAGES = _schema(("msg_partition", IntegerType()), ("msg_offset", LongType()),
                         ("topic", StringType()), ("msg_key", StringType()), ("msg", StringType()),
                         ("arrived_at", TimestampType()))
PAYMENT_EVENTS = _schema(("seq", LongType()), ("order_id", StringType()), ("channel", StringType()),
                         ("status", StringType()), ("ts", LongType()))
ACCOUNT_ACTIONS = _schema(("seq", LongType()), ("user_id", StringType()), ("ip", StringType()),
                          ("action", StringType()), ("ts", LongType()))
ORDER_EVENTS = _schema(("seq", LongType()), ("user_id", StringType()), ("order_id", StringType()),
                       ("event_type", StringType()), ("ts", LongType()))
CAR_TELEMETRY = _schema(("seq", LongType()), ("car_id", LongType()), ("speed", IntegerType()),
                        ("distance", DoubleType()), ("ts", LongType()))
SEQUENCED_EVENTS = _schema(("seq", LongType()), ("key", LongType()), ("event_time", LongType()),
                           ("sequence_number", LongType()), ("payload", StringType()))
MACHINE_EVENTS = _schema(("seq", LongType()), ("source_address", IntegerType()), ("type", StringType()))
SHAPE_ITEMS = _schema(("seq", LongType()), ("color", StringType()), ("shape", StringType()),
                      ("ts", LongType()))
BROADCAST_RULES = _schema(("rule_id", LongType()), ("kind", StringType()), ("rule_name", StringType()),
                          ("first", StringType()), ("second", StringType()), ("ts", LongType()))
EVENTS = _schema(("event_id", LongType()), ("ts", TimestampNTZType()), ("user_id", LongType()),
                 ("event_type", StringType()), ("value", DoubleType()), ("props", StringType()))

SCHEMAS: dict[str, StructType] = {
    "page_views": PAGE_VIEWS,
    "topic_messages": TOPIC_MESSAGES,
    "payment_events": PAYMENT_EVENTS,
    "account_actions": ACCOUNT_ACTIONS,
    "order_events": ORDER_EVENTS,
    "car_telemetry": CAR_TELEMETRY,
    "sequenced_events": SEQUENCED_EVENTS,
    "machine_events": MACHINE_EVENTS,
    "shape_items": SHAPE_ITEMS,
    "broadcast_rules": BROADCAST_RULES,
    "events": EVENTS,
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.parquet(table_path(base_dir, name))
    if name == "events":
        df = df.withColumn("ts", utc_from_wall_clock(F.col("ts")))
    return df


def utc_from_wall_clock(col):
    """Read a zone-less timestamp as UTC wall-clock time, whatever the session zone."""
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), col).cast(TimestampType())


def millis_to_timestamp(col):
    """Epoch milliseconds to a UTC timestamp with millisecond precision."""
    return F.timestamp_millis(col)

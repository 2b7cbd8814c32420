"""Typed ingestion of raw message-queue records.

Raw records arrive as strings with their topic, partition and offset.
Redelivered records repeat a whole earlier row, so every parser first keeps
one record per ``(msg_partition, msg_offset)``. Each parser returns every
record with its typed fields, a ``valid`` flag and a ``reason`` for rejects,
so callers can write the clean rows and the quarantine in one pass.

Validation is strict and written as native expressions (regular expressions
plus ``try_cast``), never Python: a malformed record is routed, not thrown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.json import json_type, strict_json

INTEGER_TEXT = "^[+-]?[0-9]+$"
DECIMAL_TEXT = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def topic_records(messages: DataFrame, topic: str) -> DataFrame:
    """Records of one topic, one per (partition, offset); redeliveries are dropped."""
    return messages.where(F.col("topic") == topic).dropDuplicates(["msg_partition", "msg_offset"])


def _field(fields: Column, i: int) -> Column:
    """The ``i``-th (0-based) piece, or NULL when there are fewer pieces."""
    return F.try_element_at(fields, F.lit(i + 1))


def _trim_blanks(col: Column) -> Column:
    return F.trim(col, F.lit(" \t"))


def _int_or_null(text: Column, dtype: str) -> Column:
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(dtype))


def _first_failure(*checks: tuple[Column, str]) -> Column:
    out = None
    for bad, reason in checks:
        out = F.when(bad, F.lit(reason)) if out is None else out.when(bad, F.lit(reason))
    return out.otherwise(F.lit(None).cast("string"))


def parse_clicks(records: DataFrame) -> DataFrame:
    """``user, url, ts`` records: three comma-separated fields, trimmed of spaces and tabs.

    Adds ``user_name``, ``url``, ``ts``, ``valid`` and ``reason``.
    """
    fields = F.split(F.col("msg"), ",", -1)
    user, url, ts_text = (_trim_blanks(_field(fields, i)) for i in range(3))
    ts = _int_or_null(ts_text, "bigint")
    reason = _first_failure(
        (F.col("msg").isNull(), "null message"),
        (F.size(fields) != 3, "expected 3 fields"),
        (user == "", "empty user"),
        (url == "", "empty url"),
        (ts.isNull(), "ts is not a bigint"),
    )
    return records.select(
        "msg_partition", "msg_offset", "msg", "arrived_at",
        F.when(reason.isNull(), user).alias("user_name"),
        F.when(reason.isNull(), url).alias("url"),
        F.when(reason.isNull(), ts).alias("ts"),
        reason.isNull().alias("valid"), reason.alias("reason"))


def parse_car_speeds(records: DataFrame) -> DataFrame:
    """``(car_id,speed,distance,ts)`` records; fields trimmed of spaces.

    Adds ``car_id``, ``speed``, ``distance``, ``ts``, ``valid`` and ``reason``.
    """
    msg = F.col("msg")
    wrapped = msg.startswith("(") & msg.endswith(")") & (F.length(msg) >= 2)
    inner = F.when(wrapped, F.expr("substring(msg, 2, length(msg) - 2)"))
    fields = F.split(inner, ",", -1)
    f = [F.trim(_field(fields, i)) for i in range(4)]
    car_id = _int_or_null(f[0], "bigint")
    speed = _int_or_null(f[1], "int")
    distance = F.when(f[2].rlike(DECIMAL_TEXT), f[2].try_cast("double"))
    ts = _int_or_null(f[3], "bigint")
    reason = _first_failure(
        (msg.isNull(), "null message"),
        (~wrapped, "missing parentheses"),
        (F.size(fields) != 4, "expected 4 fields"),
        (car_id.isNull(), "car_id is not a bigint"),
        (speed.isNull(), "speed is not an int"),
        (distance.isNull(), "distance is not a number"),
        (ts.isNull(), "ts is not a bigint"),
    )
    ok = reason.isNull()
    return records.select(
        "msg_partition", "msg_offset", "msg", "arrived_at",
        F.when(ok, car_id).alias("car_id"), F.when(ok, speed).alias("speed"),
        F.when(ok, distance).alias("distance"), F.when(ok, ts).alias("ts"),
        ok.alias("valid"), reason.alias("reason"))


META_TYPE = "struct<ip:string,tags:array<string>>"


def parse_actions(records: DataFrame) -> DataFrame:
    """JSON action messages with an integer ``userId``, a string ``action`` and optional ``meta``.

    Adds ``user_id``, ``action``, ``meta``, ``valid`` and ``reason``.
    """
    v = strict_json(F.col("msg"))
    root = F.schema_of_variant(v)
    uid_type, action_type = json_type(v, "$.userId"), json_type(v, "$.action")
    reason = _first_failure(
        (v.isNull(), "not strict JSON"),
        (~root.startswith("OBJECT"), "not a JSON object"),
        (uid_type.isNull(), "missing userId"),
        (uid_type != "BIGINT", "userId is not an integer"),
        (action_type.isNull() | (action_type == "VOID"), "missing action"),
        (action_type != "STRING", "action is not a string"),
    )
    ok = reason.isNull()
    return records.select(
        "msg_partition", "msg_offset", "msg", "arrived_at",
        F.when(ok, F.try_variant_get(v, "$.userId", "bigint")).alias("user_id"),
        F.when(ok, F.try_variant_get(v, "$.action", "string")).alias("action"),
        F.when(ok, F.try_variant_get(v, "$.meta", META_TYPE)).alias("meta"),
        ok.alias("valid"), reason.alias("reason"))


def parse_word_frequencies(records: DataFrame) -> DataFrame:
    """``word,frequency,ts`` records with integer numbers free of any white space.

    Adds ``word``, ``frequency``, ``ts``, ``valid`` and ``reason``.
    """
    fields = F.split(F.col("msg"), ",", -1)
    word = _field(fields, 0)
    freq = _int_or_null(_field(fields, 1), "bigint")
    ts = _int_or_null(_field(fields, 2), "bigint")
    reason = _first_failure(
        (F.col("msg").isNull(), "null message"),
        (F.size(fields) != 3, "expected 3 fields"),
        (word == "", "empty word"),
        (freq.isNull(), "frequency is not an integer"),
        (ts.isNull(), "ts is not an integer"),
    )
    ok = reason.isNull()
    return records.select(
        "msg_partition", "msg_offset", "msg", "arrived_at",
        F.when(ok, word).alias("word"), F.when(ok, freq).alias("frequency"),
        F.when(ok, ts).alias("ts"), ok.alias("valid"), reason.alias("reason"))


def valid_clicks(messages: DataFrame) -> DataFrame:
    """The typed, valid records of the clicks topic."""
    parsed = parse_clicks(topic_records(messages, "clicks"))
    return parsed.where("valid").select("msg_partition", "msg_offset", "user_name", "url", "ts", "arrived_at")


def scan_kafka(spark, servers: str, topic: str, starting: str = "earliest", stream: bool = True):
    """Records of a Kafka topic as the landing schema (partition, offset, topic, key, value as text).

    Needs the Spark Kafka connector on the classpath. A streaming reader
    resumes from its checkpoint, not from consumer-group offsets.
    """
    reader = spark.readStream if stream else spark.read
    raw = (reader.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
           .option("startingOffsets", starting).load())
    return raw.select(
        F.col("partition").alias("msg_partition"), F.col("offset").alias("msg_offset"), "topic",
        F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("msg"),
        F.col("timestamp").alias("arrived_at"))

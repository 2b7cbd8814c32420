"""String functions against plain Python definitions, on made-up rows including odd ones."""

import re

import pytest
from pyspark.sql import functions as F

from rivulet.functions.strings import register_string_hash, string_hash, tokenize, utf16_length

# Made-up strings for the test: empty, blanks only, separators at the ends,
# tabs and other white space, non-ASCII letters and a character beyond U+FFFF.
SAMPLES = ["", " ", "   ", "a", "a b", " a  b ", "a\tb\x0bc\x0cd\re\nf", "Hello, World!", "Straße Café",
           "x😀y", "😀", "./prod?id=12", "?", "a??b??", "İstanbul KELVIN K", "  lead", "trail  ", None]


def java_hash(s):
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) % 2**32
    return h - 2**32 if h >= 2**31 else h


def java_split(s, pattern):
    if s == "":
        return [""]
    parts = re.split(pattern, s)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def word_split(s):
    return [t for t in re.split(r"[^A-Za-z0-9_]+", s.lower()) if t]


@pytest.fixture(scope="module")
def samples(spark):
    return spark.createDataFrame([(i, s) for i, s in enumerate(SAMPLES)], "i int, s string")


def test_string_hash_matches_java_definition(spark, samples):
    name = register_string_hash(spark, "test_string_hash")
    rows = samples.select("i", string_hash("s").alias("a"), F.call_function(name, F.col("s")).alias("b")).collect()
    for r in rows:
        s = SAMPLES[r.i]
        want = None if s is None else java_hash(s)
        assert r.a == want and r.b == want, (s, r.a, r.b, want)


def test_utf16_length(samples):
    for r in samples.select("i", utf16_length(F.col("s")).alias("n")).collect():
        s = SAMPLES[r.i]
        assert r.n == (None if s is None else len(s.encode("utf-16-be")) // 2)


@pytest.mark.parametrize("mode,pattern", [("space", " "), ("ws", "[ \t\n\x0b\x0c\r]"), ("word", None)])
def test_tokenize_modes(samples, mode, pattern):
    for r in samples.select("i", tokenize(F.col("s"), mode).alias("t")).collect():
        s = SAMPLES[r.i]
        if s is None:
            assert r.t is None
            continue
        want = word_split(s) if mode == "word" else java_split(s, pattern)
        assert r.t == want, (mode, s, r.t, want)


def test_text_after_a_json_value_makes_it_invalid(spark):
    from rivulet.functions.json import strict_json

    bad = ["{}]{}", '{"a":1}],[{"b":2}', "{},0]{}", "{} x", "{},{}", '{}, "a"', "3", '"a"', ""]
    good = ["{}", " [1, 2] ", '{"a": {"b": [1]}}\n']
    rows = spark.createDataFrame([(m,) for m in bad + good], "msg string").select("msg", strict_json(F.col("msg")).isNotNull().alias("ok"))
    assert {r.msg for r in rows.collect() if r.ok} == set(good)


def test_hung_lookups_time_out_alone(spark):
    import time

    from rivulet.operators.joins import async_enrich

    def lookup(row):  # two of the twelve calls hang
        time.sleep(30 if row["seq"] in (1, 2) else 0.01)
        return str(row["seq"])

    failures = spark.sparkContext.accumulator(0)
    rows = async_enrich(spark.range(12).select(F.col("id").alias("seq")).coalesce(1), lookup, "found", "seq long, found string",
                        capacity=2, timeout_s=1.0, failures=failures).collect()
    assert [r.found for r in rows] == [None if i in (1, 2) else str(i) for i in range(12)]
    assert failures.value == 2


def test_lookups_share_few_threads(spark):
    import threading

    from rivulet.operators.joins import async_enrich

    def lookup(row):
        if row["seq"] % 100 == 0:
            raise ConnectionError("made up for the test")
        return str(threading.get_native_id())

    failures = spark.sparkContext.accumulator(0)
    found = [r.found for r in async_enrich(spark.range(2000).select(F.col("id").alias("seq")).coalesce(1), lookup, "found",
                                           "seq long, found string", capacity=4, failures=failures).collect()]
    assert len(found) == 2000 and [i for i, f in enumerate(found) if f is None] == list(range(0, 2000, 100))
    assert len(set(found) - {None}) <= 4 and failures.value == 20

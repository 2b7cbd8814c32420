import random
import re

import pytest

from rivulet.llm import repeated_passages
from tests.llm.rows import odd_documents

WORDS = re.compile("[^\x20\x09-\x0d]+")


def by_hand(docs, window):
    """Numbers of words and of removed words, and the kept text, found by comparing all windows."""
    order = lambda i: float("inf") if i is None else i
    split = [(order(i), WORDS.findall(t or "")) for i, t in docs]
    first = {}
    for i, words in split:
        for at in range(len(words) - window + 1):
            run = tuple(words[at:at + window])
            first[run] = min(first.get(run, i), i)
    out = []
    for (i, _), (key, words) in zip(docs, split, strict=True):
        gone = {at + j for at in range(len(words) - window + 1) if first[tuple(words[at:at + window])] < key for j in range(window)}
        out.append((i, len(words), len(gone), " ".join(w for at, w in enumerate(words) if at not in gone)))
    return sorted(out, key=str)


def removed(df):
    return sorted((tuple(r) for r in df.select("doc_id", "n_words", "n_removed", "kept_text").collect()), key=str)


def made_up(seed, count=120):
    """Texts over few words, in which passages recur, with copies and repeated words."""
    draw = random.Random(seed)
    phrases = [draw.choices("abcdé", k=draw.randint(1, 12)) for _ in range(12)]
    texts = [draw.choice(" \n\t").join(w for _ in range(draw.randint(0, 6)) for w in draw.choice(phrases)) for _ in range(count)]
    return [(i, t) for i, t in enumerate(texts + texts[:5] + ["a " * 700, "b " + "a " * 650, None])]


@pytest.mark.parametrize("portion", [8 << 20, 300])
@pytest.mark.parametrize("window", [3, 5, 13])
def test_equals_comparing_all_windows(spark, monkeypatch, window, portion):
    monkeypatch.setattr(repeated_passages, "SORT_BYTES", portion)
    docs = made_up(window)
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    with_small_batches = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    try:
        assert removed(repeated_passages.remove_repeats(table, window)) == by_hand(docs, window)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", with_small_batches)


def test_odd_rows_and_empty_tables(spark):
    long_text = "\t".join(f"w{i % 50}" for i in range(90))
    docs = odd_documents(spark, [(None, long_text, "en", "a"), (None, long_text + " x", "en", "a"), (20, " " + long_text, "en", "a"),
                                 (20, "other " + long_text, "en", "a"), (21, long_text, "en", "a"), (21, long_text, "en", "a")])
    docs = docs.selectExpr("*", "'other' as start", "'other' as kept_text")
    got = repeated_passages.remove_repeats(docs)
    assert got.columns == [*(c for c in docs.columns if c not in ("n_words", "kept_text")), "n_words", "n_removed", "kept_text"]
    assert removed(got) == by_hand([(r.doc_id, r.text) for r in docs.collect()], 13)
    assert repeated_passages.remove_repeats(docs.limit(0)).count() == 0

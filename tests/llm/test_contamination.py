import random
import re

import pyarrow as pa

from rivulet.llm import contamination
from rivulet.llm.words import NOT_ALPHANUMERIC, hash_words
from tests.llm.rows import odd_documents


def by_hand(text, items, window):
    """Every word of every window, found by comparing all runs of words."""
    split = lambda t: re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").encode().lower())
    words, hit, found = split(text), set(), set()
    for name, item in items:
        item = split(item)
        size = min(window, len(item))
        windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if item else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(name)
    return sorted(hit), found


def test_automaton_equals_comparing_all_runs():
    draw = random.Random(5)
    for _ in range(400):
        letters, window = "abc"[:draw.randint(1, 3)], draw.randint(1, 5)
        items = [(str(i), " ".join(draw.choices(letters, k=draw.randint(0, 9)))) for i in range(draw.randint(0, 5))]
        automaton = contamination.ItemAutomaton([i for i, _ in items], [t for _, t in items], window)
        text = " ".join(draw.choices(letters + "x", k=draw.randint(0, 25)))
        assert automaton.hits(hash_words(pa.array([text]), NOT_ALPHANUMERIC).hashes) == by_hand(text, items, window)


def test_blocks_of_items_give_the_same_hits_as_one(spark, monkeypatch):
    items = [("b", "One two three"), ("a", "one TWO three!"), ("c", "five six"), ("d", None), ("e", ""), (None, "é")]
    docs = odd_documents(spark, [(10, "zero one two three four", "en", "a")])
    table = spark.createDataFrame(items, "item_id string, text string")
    results = []
    for size in (1 << 20, 8):
        monkeypatch.setattr(contamination, "BLOCK_BYTES", size)
        found = contamination.find_items(docs, table, window=3)
        assert found.columns[:4] == ["doc_id", "text", "lang", "source"]
        results.append({r.doc_id: (list(r.hit_words), list(r.hit_items), r.n_words) for r in found.collect()})
    assert results[0] == results[1]
    assert results[0][10] == ([1, 2, 3], ["a", "b"], 5)
    assert results[0][5] == ([0, 1, 2, 4, 5], ["a", "b", "c"], 6)
    assert results[0][1] == results[0][2] == ([], [], 0)


def test_empty_tables(spark):
    docs, items = odd_documents(spark), spark.createDataFrame([], "item_id string, text string")
    assert contamination.find_items(docs, items).where("size(hit_words) > 0").count() == 0
    assert contamination.find_items(docs.limit(0), items).count() == 0


def test_long_passages_are_cut_out(spark):
    # The texts are made up.
    item = " ".join(f"item{i}" for i in range(40))
    before, after = " ".join(f"é{i}" for i in range(900)), " ".join(f"b{i}" for i in range(900))
    phrase = " ".join(f"item{i}" for i in range(13))
    rows = [(1, f"{before}. {item.upper()}! {after}"), (2, f"{before} {phrase} {after}"), (3, None), (4, f"{before}\n{item}."),
            (5, f"one {phrase}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = contamination.find_items(docs, spark.createDataFrame([("a", item)], "item_id string, text string"))
    cut = contamination.remove_spans(found)
    assert cut.columns == docs.columns
    assert {r.doc_id: r.text for r in cut.collect()} == {
        1: f"{before}. {after}", 2: rows[1][1], 3: None, 4: f"{before}\n", 5: "one "}

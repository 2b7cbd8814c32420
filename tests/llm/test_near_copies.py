import random
import re

from rivulet.llm import near_copies
from tests.llm.rows import SCHEMA, odd_documents, sentences


def shingles(text):
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def by_hand(rows):
    """Class and links of each id from all pairs."""
    sets = {row[0]: shingles(row[1]) for row in rows}
    linked = {a: {b for b, y in sets.items() if a != b and x and len(x & y) >= 0.8 * len(x | y)} for a, x in sets.items()}
    classes = {}
    for start in sorted(sets):
        reach = [start]
        while reach:
            a = reach.pop()
            if a not in classes:
                classes[a] = start
                reach += linked[a]
    return {a: (classes[a], len(linked[a])) for a in sets}


def edited(text, draw, share):
    words = text.split()
    return " ".join("changed" if draw.random() < share else w for w in words)


def documents():
    """Random texts, exact copies, and near copies with one to a few words changed."""
    draw = random.Random(3)
    texts = [t for t in sentences(2, 25, words=200)]
    for text in texts[:8]:
        texts += [text.upper(), *(edited(text, draw, share) for share in (0.005, 0.01, 0.02, 0.05) for _ in range(5))]
    return [(100 + i, t, "en", "a") for i, t in enumerate(texts)]


def found(docs):
    rows = near_copies.near_copies(docs).collect()
    assert len(rows) == docs.count()
    return {r.doc_id: (r.class_id, r.links) for r in rows}


def test_links_and_classes_equal_all_pairs(spark):
    docs = odd_documents(spark, documents())
    assert found(docs) == by_hand([(r.doc_id, r.text) for r in docs.collect()])


def test_splitting_buckets_and_blocks_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "SMALL", 4)
    monkeypatch.setattr(near_copies, "BLOCK", 3)
    rows = documents()
    assert found(spark.createDataFrame(rows, SCHEMA)) == by_hand(rows)


def test_empty_table(spark):
    assert near_copies.near_copies(odd_documents(spark).limit(0)).count() == 0

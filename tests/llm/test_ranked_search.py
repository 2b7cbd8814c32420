import math
import re
from collections import Counter

import pytest

from rivulet.llm import ranked_search
from tests.llm.rows import odd_documents, sentences

TERMS = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def by_hand(docs, queries, most=10):
    """Scores of all documents for all queries, one by one."""
    terms = [(i, Counter(TERMS.findall((t or "").encode().lower()))) for i, t in docs]
    terms = [(i, t) for i, t in terms if t]
    length = sum(t.total() for _, t in terms)
    df = Counter(w for _, t in terms for w in t)
    found = []
    for item, text in queries:
        scores = []
        for i, t in terms:
            m = 10 + 90 * t.total() * len(terms) // length
            score = sum(math.floor(1000 * math.log((2 * len(terms) + 2) / (2 * df[w] + 1))) * (10**9 * t[w] // (1000 * t[w] + 8 * m))
                        for w in set(TERMS.findall((text or "").encode().lower())) if w in t)
            scores += [(-score, i is None, i)] * (score > 0)
        found += [(item, rank + 1, i, -score) for rank, (score, _, i) in enumerate(sorted(scores, key=lambda x: x[:2] + (x[2] or 0,))[:most])]
    return found


def ranked(df):
    return sorted(tuple(r) for r in df.select("item_id", "rank", "doc_id", "score").collect())


@pytest.fixture
def made_up():
    docs = list(enumerate(sentences(1, 300, alphabet="abc")))
    queries = list(enumerate(sentences(2, 30, words=8, alphabet="abc")))
    return docs, queries


@pytest.mark.parametrize(("block", "bundle"), [(4096, 256), (7, 4)])
def test_equals_scoring_every_document(spark, made_up, monkeypatch, block, bundle):
    monkeypatch.setattr(ranked_search, "BLOCK_DOCS", block)
    monkeypatch.setattr(ranked_search, "BUNDLE", bundle)
    docs, queries = made_up
    found = ranked_search.search(spark.createDataFrame(docs, "doc_id long, text string"),
                                 spark.createDataFrame(queries, "item_id long, text string"))
    assert ranked(found) == sorted(by_hand(docs, queries))


def test_queries_in_several_passes(spark, made_up, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 200)
    docs, queries = made_up
    found = ranked_search.search(spark.createDataFrame(docs, "doc_id long, text string"),
                                 spark.createDataFrame(queries, "item_id long, text string"))
    assert ranked(found) == sorted(by_hand(docs, queries))


def test_odd_rows_and_empty_tables(spark):
    docs = odd_documents(spark, [(None, "one TWO zwölf", "de", "a")])
    queries = spark.createDataFrame([("a", "Two, zwölf!"), ("b", None), ("c", ""), (None, "one one")], "item_id string, text string")
    found = ranked_search.search(docs, queries)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    want = by_hand(rows, [tuple(r) for r in queries.collect()])
    assert sorted(map(str, found.select("item_id", "rank", "doc_id", "score").collect())) == sorted(
        f"Row(item_id={i!r}, rank={r}, doc_id={d}, score={s})" for i, r, d, s in want)
    assert ranked_search.search(docs.limit(0), queries).count() == 0
    assert ranked_search.search(docs, queries.limit(0)).count() == 0

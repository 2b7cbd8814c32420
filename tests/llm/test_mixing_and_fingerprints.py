import pytest
from pyspark.sql import functions as F

from rivulet.llm import fingerprints, mixing
from tests.llm.rows import odd_documents, sentences


def targets_by_hand(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    """Share out the total again and again, until no source is above its limit."""
    weight = {name: weights[i % len(weights)] for i, name in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    targets, left, open_sources = {}, share * sum(sizes.values()), set(sizes)
    while True:
        total = sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if left * weight[s] / total >= most * sizes[s]}
        if not full:
            return targets | {s: left * weight[s] / total for s in open_sources}
        targets |= {s: most * sizes[s] for s in full}
        left -= sum(targets[s] for s in full)
        open_sources -= full


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 100, "c": 1, None: 30}, {"a": 5}, {"a": 0, "b": 7, "ä": 9, "Z": 1000, "y": 3}])
def test_targets_equal_sharing_again_and_again(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, size long")
    found = {r.source: r.target for r in mixing.source_targets(table).collect()}
    assert found == pytest.approx(targets_by_hand(sizes))


def test_mix_meets_its_targets(spark):
    docs = odd_documents(spark, [(100 + i, t, "en", "abc"[i % 3]) for i, t in enumerate(sentences(7, 1500))])
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count()
    assert {r.doc_id: r.taken for r in rows} == {r.doc_id: r.taken for r in mixing.mix_sources(docs.repartition(3)).collect()}
    for source in ("a", "b", "c", None):
        own = [r for r in rows if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=max(0.01 * own[0].target, 6))
        assert all(r.copies in (0, 1, 2) and r.taken == r.copies * r.size for r in own)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_fingerprints_tell_reused_from_other_texts(spark):
    texts = sentences(8, 60, words=300)
    rows = [(100 + i, t, "en", "a") for i, t in enumerate(texts)] + [(500, texts[0], "en", "a")]
    docs = odd_documents(spark, rows)
    flags = fingerprints.outside_band(docs, "text", (0.1, 30))  # few texts, so every term is in many of a hundred
    docs = docs.withColumn("half", F.concat(F.substring("text", F.lit(1), (F.length("text") / 2).cast("int")), F.lit(" new end")))
    own, half = (fingerprints.fingerprint(F.col(c), flags) for c in ("text", "half"))
    docs = fingerprints.with_next(docs.withColumn("own", own).withColumn("part", half), "doc_id", ["own", "doc_id"])
    found = {r.doc_id: r for r in docs.select(
        "doc_id", "next_doc_id", fingerprints.as_text(F.col("own")).alias("own"), fingerprints.likeness(F.col("own"), F.col("own")).alias("same"),
        fingerprints.likeness(F.col("own"), F.col("part")).alias("part"),
        fingerprints.likeness(F.col("own"), F.col("next_own")).alias("next")).collect()}
    ids = sorted(found, reverse=True)
    assert [found[i].next_doc_id for i in ids] == ids[1:] + ids[:1]
    assert found[100].own == found[500].own and found[5].own == found[6].own and found[1].own == found[2].own
    assert all(r.same == 1 for r in found.values())
    long_ones = [found[100 + i] for i, t in enumerate(texts) if len(t.split()) > 60]
    assert sum(r.part > r.next for r in long_ones) > 0.9 * len(long_ones)


def test_next_of_an_empty_table(spark):
    docs = odd_documents(spark).limit(0)
    assert fingerprints.with_next(docs, "doc_id", ["text"]).count() == 0
    assert sum(fingerprints.outside_band(docs, "text")) == 0


@pytest.mark.parametrize(("ids", "following"), [([None], [None]), ([None, None], [None, None]), ([None, 7, 3], [7, 3, None])])
def test_null_ids_follow_all_others(spark, ids, following):
    docs = fingerprints.with_next(spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string"), "doc_id", ["text"])
    assert {(r.doc_id, r.next_text) for r in docs.collect()} == set(zip(ids, map(str, following), strict=True))


def test_only_part_of_a_source_is_sorted(spark, monkeypatch):
    """A source at twice its size has nothing left to draw, so none of its documents are sorted."""
    sorted_rows = []
    union = type(spark.range(0)).unionByName

    def spy(self, other, *args, **kwargs):
        if "border" in other.columns:
            sorted_rows.extend(r.source for r in other.select("source").collect())
        return union(self, other, *args, **kwargs)

    rows = [(i, "a b c", "en", "small" if i < 500 else "wide") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    monkeypatch.setattr(type(docs), "unionByName", spy)
    found = mixing.mix_sources(docs, weights=(3, 1)).groupBy("source").agg({"copies": "min", "taken": "sum", "target": "max"}).collect()
    copies = {r.source: r["min(copies)"] for r in found}
    assert copies["small"] == 2
    assert all(abs(r["sum(taken)"] - r["max(target)"]) <= 3 for r in found)
    assert "small" not in sorted_rows and len(sorted_rows) < 100

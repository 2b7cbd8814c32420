import corpus_pipeline
from tests.llm.rows import sentences

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_one_row_stays_of_each_class(spark):
    one, two, three, four = (" ".join(sentences(seed, 5)) for seed in range(4))
    rows = [(1, one), (1, one), (2, one), (3, two), (None, two), (None, three), (None, three), (None, four), (7, None), (None, None)]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t or "")) for i, t in rows], SCHEMA)
    kept = corpus_pipeline.one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    key = lambda row: (row[0] or 0, row[1] or "")
    assert sorted([(r.doc_id, r.text) for r in kept.collect()], key=key) == sorted(
        [(1, one), (3, two), (None, three), (None, four), (7, None), (None, None)], key=key)


def test_kept_documents_lose_long_passages(spark, tmp_path):
    item = " ".join(f"item{i}" for i in range(40))  # made up, like the texts around it
    around = " ".join(f"word{i}" for i in range(1000))
    spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(1, f"{around} {item}"), (2, around), (3, item)]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in rows], SCHEMA)
    kept = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.without_benchmark(spark, docs, str(tmp_path)).collect()}
    assert kept == {1: (around + " ", len(around) + 1), 2: (around, len(around))}


def test_mix_keeps_documents_without_an_id(spark):
    texts = [" ".join(sentences(seed, 4)) for seed in range(40)]
    rows = [(None if i % 2 else i // 4, t) for i, t in enumerate(texts)]  # ids are missing or shared by two texts
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in rows], SCHEMA).selectExpr("*", "'own' as size", "'own' as key")
    kept = corpus_pipeline.mixed(spark, docs, "")
    assert kept.columns == [*(c for c in docs.columns if c != "size"), "size", "copies", "taken"]
    found = {r.text: r for r in kept.collect()}
    assert len(found) == 40 and all(r.size == len(t.split()) and r.taken == r.copies * r.size for t, r in found.items())
    assert corpus_pipeline.mixed(spark, docs.limit(0), "").count() == 0


def test_stages_keep_columns_whose_names_operators_use(spark, tmp_path):
    labels = [(i, int(i % 2 == 0), 0) for i in range(60)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    good, bad = "The quick brown fox jumps over the lazy dog. ", "BUY NOW!!! $$$ CHEAP CHEAP CHEAP "  # made up
    rows = [(i, (bad if i % 2 else good) * 3 + "x" * (i % 7), "en", "a", 5) for i in range(60)] + [(None, good, None, None, None), (None, None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for name in sorted(corpus_pipeline.ADDED | {"key", "before", "__row"}):
        docs = docs.withColumn(name, corpus_pipeline.F.lit("own"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        found = kept.collect()
        assert found and all(r.hit_words == r.key == r.before == r.lang_pred == "own" for r in found)
        assert any(r.doc_id is None for r in found)
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
    assert {r.doc_id for r in corpus_pipeline.good_quality(spark, docs, str(tmp_path)).collect()} >= {None, 0, 2, 4}

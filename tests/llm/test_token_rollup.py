from pyspark.sql import functions as F

from rivulet.llm import token_rollup
from rivulet.session import new_output_dir
from tests.llm.rows import odd_documents

VERSION = "byte_bpe_50k"


def totals(spark, path):
    return {(r.source, r.lang): (r.texts, r.tokens) for r in token_rollup.totals(spark, path).collect()}


def test_changes_add_up_and_batches_count_once(spark):
    path = new_output_dir(spark, "totals")
    tokenizer = token_rollup.load_tokenizer(VERSION)
    docs = odd_documents(spark)
    assert totals(spark, path) == {}
    assert token_rollup.commit(docs.withColumn("sign", F.lit(1)), path, "load", VERSION)
    expected = {}
    for r in docs.collect():
        texts, tokens = expected.get((r.source, r.lang), (0, 0))
        expected[r.source, r.lang] = texts + 1, tokens + len(tokenizer.encode_ordinary(r.text or ""))
    assert totals(spark, path) == expected

    changes = docs.where("doc_id in (5, 9)").withColumn("sign", F.lit(-1)).unionByName(
        docs.where("doc_id = 5").withColumn("text", F.lit("revised")).withColumn("sign", F.lit(None).cast("int")))
    for first in (True, False):
        assert token_rollup.commit(changes, path, "revise", VERSION) is first
        assert not token_rollup.commit(docs.withColumn("sign", F.lit(1)), path, "load", VERSION)
    texts, tokens = expected["a", "en"]
    old, new = (len(tokenizer.encode_ordinary(t)) for t in ("One two three four five six.", "revised"))
    expected["a", "en"] = texts, tokens - old + new
    del expected["b", "fr"]
    assert totals(spark, path) == expected


def test_sums_of_a_failed_attempt_are_not_read(spark):
    path = new_output_dir(spark, "totals")
    docs = odd_documents(spark).withColumn("sign", F.lit(1))
    token_rollup.commit(docs, path, "load", VERSION)
    before = totals(spark, path)
    left_behind = spark.read.parquet(f"{path}/sums").withColumn("attempt", F.lit("failed"))
    left_behind.write.mode("append").parquet(f"{path}/sums")
    assert totals(spark, path) == before
    assert token_rollup.commit(docs.limit(0), path, "empty", VERSION)
    assert totals(spark, path) == before

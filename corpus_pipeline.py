"""Prepare a text corpus for training: five stages over the documents table.

Each stage works on all documents that the one before kept. ``run`` applies
them in order and stores every stage's result in the shared folder, so a lost
executor costs no more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import contamination, language, mixing, near_copies, quality
from rivulet.session import new_output_dir
from rivulet.sources.tables import read_table

LEAST_LANGUAGE_SCORE = 0.5
LEAST_QUALITY_SCORE = 0.5
#: Whole texts pass between Spark and Python, and into files, in portions that leave an executor room for its models.
BATCH_ROWS_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_ROWS = 1000
ROW_GROUP_BYTES = 32 << 20
#: Columns that the operators add; a document's own columns of these names are put aside.
ADDED = {"lang_pred", "lang_score", "quality_score", "n_words", "hit_words", "hit_items"}


def _own(name: str) -> str:
    return f"__own_{name}" if name in ADDED else name


def _aside(docs: DataFrame) -> DataFrame:
    return docs.withColumnsRenamed({name: _own(name) for name in docs.columns})


def _restored(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, under their own names again."""
    return found.select([F.col(_own(name)).alias(name) for name in docs.columns])


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled ones are in.

    Null and empty texts, and others without a letter, go; so does everything if no document has a label.
    """
    found = language.identify_language(_aside(docs), language.train(docs))
    certain = (F.col("lang_pred") != language.UNDETERMINED) & (F.col("lang_score") >= LEAST_LANGUAGE_SCORE)
    return _restored(found.where(certain), docs)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that resemble those labelled as good. Without any label, all stay."""
    model = quality.train(docs, read_table(spark, sf_dir, "labels"))
    return _restored(quality.score_quality(_aside(docs), model).where(F.col("quality_score") >= LEAST_QUALITY_SCORE), docs)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest id from each class of copies and near copies.

    Rows that repeat an id and text count once. Documents without an id get one
    from their text, above all others, so they stay unless a document with an
    id is like them.
    """
    made = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62)
    keyed = docs.withColumn("__key", F.coalesce("doc_id", made))
    classes = near_copies.near_copies(keyed, doc_id="__key")
    firsts = classes.where("doc_id = class_id").select(F.col("doc_id").alias("__key"))
    return keyed.join(firsts, "__key", "left_semi").dropDuplicates(["__key", "text"]).select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents of which benchmark passages are a twentieth or more, and cut long passages out of the others."""
    found = contamination.find_items(_aside(docs), read_table(spark, sf_dir, "benchmark"))
    clean = found.where(~contamination.is_contaminated()).withColumn("__before", F.char_length("text"))
    now = F.char_length("text")
    return _restored(contamination.remove_spans(clean).withColumn(
        "n_chars", F.when(now != F.col("__before"), now.cast("long")).otherwise(F.col("n_chars"))), docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the training mix, with their size in words and the number of copies and words that it takes.

    Documents are drawn by id and text together, so those without an id and
    different texts of one id are drawn apart. Columns of ``docs`` named
    ``size``, ``copies`` or ``taken`` are replaced.
    """
    docs = docs.drop("size", "copies", "taken")
    key = F.xxhash64("doc_id", "text")
    taken = mixing.mix_sources(docs.select(key.alias("doc_id"), "text", "source")).where("copies > 0")
    taken = taken.select(F.col("doc_id").alias("__key"), "size", "copies", "taken").dropDuplicates(["__key"])
    return docs.withColumn("__key", key).join(taken, "__key").select(*docs.columns, "size", "copies", "taken")


STAGES = [
    ("language identification", known_language),
    ("quality classifier", good_quality),
    ("near copies", one_of_each),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the training mix."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_output_dir(spark, "corpus")
    before = spark.conf.get(BATCH_ROWS_KEY)
    spark.conf.set(BATCH_ROWS_KEY, str(BATCH_ROWS))
    try:
        for number, (_, stage) in enumerate(STAGES):
            stage(spark, docs, sf_dir).write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(f"{folder}/{number}")
            docs = spark.read.parquet(f"{folder}/{number}")
    finally:
        spark.conf.set(BATCH_ROWS_KEY, before)
    return docs

"""Ready-made jobs that apply the corpus operators to the stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import (
    contamination, fingerprints, html_text, language, mixing, near_copies, quality, ranked_search, repeated_passages, scoring,
    spelling, warc,
)
from rivulet.session import new_output_dir
from rivulet.sources.tables import read_table


def mix_to_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document."""
    mixed = mixing.mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document consists of passages of the benchmark's items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = contamination.find_items(docs, read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ",").cast("binary"), 256).alias("items_sha256"),
        contamination.is_contaminated().alias("contaminated"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of each document and of a copy whose second half comes from the next document.

    The likeness to that edited copy and to the next document itself show how
    well fingerprints tell a reused text from an unrelated one.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    flags = fingerprints.outside_band(docs, "text")
    docs = docs.withColumn("fingerprint", fingerprints.fingerprint(F.col("text"), flags))
    docs = fingerprints.with_next(docs, "doc_id", ["text", "fingerprint"])
    replaced = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - replaced),
                      F.substring("next_text", F.lit(1), replaced))
    docs = docs.withColumn("n_chars", F.char_length("text").cast("long")).withColumn("edited", edited)
    docs = docs.withColumn("edited_fingerprint", fingerprints.fingerprint(F.col("edited"), flags))
    return docs.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprints.as_text(F.col("fingerprint")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        fingerprints.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives, read them back and report each capture."""
    path = new_output_dir(spark, "archive")
    warc.write_archive(read_table(spark, data_dir, "pages"), path)
    records = warc.read_records(spark, path)
    # The payload itself stays behind: its length and digest are taken from what was read.
    records = (records.withColumn("payload_bytes", F.octet_length("payload").cast("long"))
               .withColumn("payload_digest", F.when(F.col("type") == "response", warc.base32_sha1(F.col("payload")))
                           .otherwise(F.col("payload_digest"))).drop("payload", "http_header"))
    captures = warc.assemble(records).select(
        "capture_id", F.col("metadata")[0]["fields"]["page-id"].try_cast("long").alias("page_id"), "response.*")
    whole = captures.where("type = 'response'").select(
        F.col("capture_id").alias("refers_to"), F.col("page_id").alias("whole_id"), F.col("payload_bytes").alias("whole_bytes"))
    # Responses refer to nothing; a key of their own spreads them over all tasks.
    keyed = captures.withColumn("refers_to", F.coalesce("refers_to", F.concat(F.lit("none of "), "capture_id")))
    return keyed.join(whole, "refers_to", "left").select(
        "page_id", F.coalesce("whole_bytes", "payload_bytes").alias("payload_bytes"), "payload_digest",
        F.col("type").alias("record_type"), F.col("whole_id").alias("refers_to"), "target_uri")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = html_text.extract_text(read_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def _held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document is kept from learning; one without an id always is."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(True))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of four fifths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language.train(docs.where(~_held_out("doc_id", 5, 0)))
    return language.identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", _held_out("doc_id", 5, 0).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from the labels of three quarters of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~_held_out("doc_id", 4, 2))
    scored = quality.score_quality(docs, quality.train(docs, labels))
    return scored.select("doc_id", _held_out("doc_id", 4, 2).alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.7).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near copies and number of similar documents of every document."""
    return near_copies.near_copies(read_table(spark, data_dir, "documents"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document, learned from nine tenths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = scoring.score_texts(docs, ~_held_out("doc_id", 10, 0))
    return scored.select("doc_id", _held_out("doc_id", 10, 0).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document repeat passages of documents with smaller ids, and a digest of the others."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return repeated_passages.remove_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def item_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return ranked_search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def _with_slips(word: Column, doc_id: Column) -> Column:
    """One word in 31 of a document without one of its letters, both picked by a hash."""
    drawn = F.crc32(F.concat_ws(":", F.coalesce(doc_id.cast("string"), F.lit("")), word).cast("binary"))
    place = (drawn % F.char_length(word)).cast("int")
    return F.when(drawn % 31 != 0, word).otherwise(F.concat(F.substring(word, F.lit(1), place), F.substring(word, place + 2, F.char_length(word))))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usual forms of the rarer words of all documents, after dropping a letter from some of their occurrences."""
    docs = read_table(spark, data_dir, "documents")
    runs = docs.select("doc_id", F.explode(spelling.letter_runs(F.col("text"))).alias("run"))
    words = runs.select(_with_slips(F.col("run"), F.col("doc_id")).alias("word")).where(F.char_length("word") >= spelling.SHORTEST)
    return spelling.spelling_forms(spelling.word_counts(words)).select("word", "form", "root", "n", "n_near", "form_n")

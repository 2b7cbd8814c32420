"""I-Match fingerprints over several randomised lexicon subsets.

A document is represented by its distinct terms whose inverse document
frequency lies in a band: very common terms say nothing about a document. The
lexicon is divided at random into ``LEXICONS`` subsets, and the fingerprint
holds one hash of the document's sorted terms for each, so a changed term
changes one hash and leaves the others. So that a subset meets about one term
of any document, long documents use a thinned lexicon; each fingerprint has
two neighbouring levels of thinning, and texts are compared at one they share.

Document frequencies are kept in ``COUNTERS`` hashed counters over all
documents, so what reaches the plan has a fixed size however large the
vocabulary grows. All steps are DataFrame functions that run inside the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COUNTERS = 1 << 20
LEXICONS = 32
#: Terms in more than one of 100 documents, or in fewer than one of 500 million, are left out.
IDF_BAND = (math.log(100), math.log(5e8))


def _terms(text: Column) -> Column:
    """Hashes of the distinct lower-case terms of a text."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\s\p{Punct}]+"), lambda w: w != "")
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))


def _counter(term: Column) -> Column:
    return term.bitwiseAND(F.lit(COUNTERS - 1))


def outside_band(docs: DataFrame, text: str, band: tuple[float, float] = IDF_BAND) -> bytearray:
    """One byte per counter: 1 where the inverse document frequency over ``docs`` is outside the band."""
    total = docs.count()
    low, high = band
    counters = (docs.select(F.explode(_terms(F.col(text))).alias("term")).groupBy(_counter(F.col("term")).alias("at"))
                .count().withColumn("idf", F.log(F.lit(float(max(total, 1))) / F.col("count")))
                .where((F.col("idf") < low) | (F.col("idf") > high)).select("at"))
    flags = bytearray(COUNTERS)
    for row in counters.toLocalIterator():  # at most COUNTERS numbers
        flags[row.at] = 1
    return flags


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once per row, also where inner functions repeat it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def fingerprint(text: Column, flags: bytearray) -> Column:
    """Array of the level, then the hashes of all subsets at that level and the next.

    A hash is null where the text has no term of the subset. Texts without any
    term in the band use all their terms; null and empty texts have none. Equal
    texts have equal fingerprints.
    """
    outside = F.lit(flags)

    def in_band(term: Column) -> Column:
        return F.substring(outside, (_counter(term) + 1).cast("int"), F.lit(1)) == F.lit(b"\0")

    def hashes(terms: Column, level: Column) -> Column:
        """One hash per lexicon subset, over one of 2**level terms."""
        mask = F.pow(F.lit(2), level).cast("long") - 1
        thinned = F.filter(terms, lambda t: F.shiftright(t, 20).bitwiseAND(mask) == 0)
        return _bind(thinned, lambda kept: F.transform(F.sequence(F.lit(0), F.lit(LEXICONS - 1)), lambda i: _bind(
            F.filter(kept, lambda t: F.shiftright(t, 48).bitwiseAND(F.lit(LEXICONS - 1)) == i),
            lambda subset: F.when(F.size(subset) > 0, F.xxhash64(F.array_sort(subset))))))

    def whole(terms: Column) -> Column:
        level = F.floor(F.log2(F.greatest(F.size(terms) / (0.75 * LEXICONS), F.lit(1.0)))).cast("long")
        return _bind(level, lambda at: F.concat(F.array(at), hashes(terms, at), hashes(terms, at + 1)))

    return _bind(_terms(text), lambda terms: _bind(F.filter(terms, in_band), lambda kept: _bind(
        F.when(F.size(kept) > 0, kept).otherwise(terms), whole)))


def as_text(hashes: Column) -> Column:
    """The fingerprint as a string: the level and one hexadecimal hash per subset, ``-`` for none."""
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.hex(h))), ".", "-")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes among the subsets that either text has terms of, at a level both have.

    Between 0 and 1: 1 for equal fingerprints, 0 for texts without a common level.
    """
    level_a, level_b = F.element_at(a, 1), F.element_at(b, 1)
    pairs = F.arrays_zip(F.slice(a, F.when(level_a >= level_b, 2).otherwise(2 + LEXICONS), LEXICONS).alias("a"),
                         F.slice(b, F.when(level_b >= level_a, 2).otherwise(2 + LEXICONS), LEXICONS).alias("b"))
    used = F.size(F.filter(pairs, lambda p: p["a"].isNotNull() | p["b"].isNotNull()))
    same = F.size(F.filter(pairs, lambda p: p["a"] == p["b"]))
    return (F.when(a == b, 1.0).when((F.abs(level_a - level_b) > 1) | (used == 0), 0.0)
            .otherwise(same / used).cast("double"))


def with_next(docs: DataFrame, doc_id: str, columns: list[str], prefix: str = "next_") -> DataFrame:
    """Add the columns of the next document by descending id; the last is followed by the first.

    Ids are cut into ranges that are ordered on their own. The first document
    of each range is added to the range before it, where it follows the last.
    Null ids count as the smallest.
    """
    spark = docs.sparkSession
    ranges = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    cuts = docs.approxQuantile(doc_id, [i / ranges for i in range(1, ranges)], 0.1 / ranges) if ranges > 1 else []
    cuts = F.lit(sorted({int(x) for x in cuts})) if cuts else F.array().cast("array<long>")
    docs = docs.withColumn("_id", F.coalesce(F.col(doc_id).cast("long"), F.lit(-1 << 63)))
    docs = docs.withColumn("_range", -F.size(F.filter(cuts, lambda cut: cut < F.col("_id"))))
    heads = docs.groupBy("_range").agg(F.max("_id").alias("head")).orderBy("_range").collect()
    if not heads:
        return docs.select("*", *(F.col(c).alias(prefix + c) for c in columns)).drop("_range", "_id")
    before = {row.head: heads[i - 1]["_range"] for i, row in enumerate(heads)}
    follows = F.element_at(F.create_map(*(F.lit(x) for pair in before.items() for x in pair)), F.col("_id"))
    copies = docs.where(F.col("_id").isin(list(before))).withColumn("_range", follows)
    order = Window.partitionBy("_range").orderBy("_copy", F.col("_id").desc())
    return (docs.withColumn("_copy", F.lit(0)).unionByName(copies.withColumn("_copy", F.lit(1)))
            .select("*", *(F.lead(c).over(order).alias(prefix + c) for c in columns))
            .where("_copy = 0").drop("_copy", "_range", "_id"))

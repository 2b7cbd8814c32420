"""Mix sources of documents to target weights with Pareto order sampling.

A source's target may exceed its size, so documents can be taken more than
once. Each document first gets the whole copies that its expected number of
copies holds for certain. The fraction left is its inclusion probability ``p``
in a fixed-size sample without replacement: documents are ranked by the odds of
a random number over the odds of ``p``, and those of lowest rank are taken
until the source's remaining budget of words is used up.

Documents that alone are a noticeable part of their source's target are drawn
first; the others' probability then makes up for what that draw took too much
or too little, so targets are met within about half a per cent if a source has
enough small documents.

Everything is DataFrame code. Ranks are cut into bins, so the budget line of
the largest source is found from sums per bin, and only the rows of one bin
are ever sorted together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
#: Documents above this part of their source's target are drawn first.
LARGE = 0.005
BINS = 4096


def word_count(text: Column) -> Column:
    """Number of white-space separated words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, *, source: str = "source", size: str = "size",
                   weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Target size per source, from one row per source with its total size.

    Sources in code-point order, null last, take ``weights`` in turn and divide
    ``share`` times the total size by them. No target exceeds ``most`` times
    the source's size; what is cut off goes to the other sources by weight.
    A source is full at a level of ``most * size / weight``; in order of that
    level, the common level of the others follows from running sums.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col(source).asc_nulls_last())
    by_level = Window.orderBy("full_at", F.col(source).asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    turn = (F.row_number().over(by_name) - 1) % len(weights)

    def earlier(column: str) -> Column:
        return F.coalesce(F.sum(column).over(by_level), F.lit(0.0))

    return (
        sizes.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn + 1).cast("int")))
        .withColumn("full", F.col(size) * F.lit(float(most)))
        .withColumn("full_at", F.col("full") / F.col("weight"))
        .withColumn("level", (F.sum(size).over(everything) * F.lit(float(share)) - earlier("full"))
                    / (F.sum("weight").over(everything) - earlier("weight")))
        # The level of the first source that isn't full is that of all later ones.
        .withColumn("level", F.min(F.when(F.col("full_at") > F.col("level"), F.struct("full_at", "level")))
                    .over(everything)["level"])
        .withColumn("target", F.least(F.col("full"), F.coalesce(F.col("level") * F.col("weight"), F.col("full"))))
        .select(source, F.col(size).alias("source_size"), "target"))


def _uniform(doc_id: Column, seed: int) -> Column:
    """A number between 0 and 1 that depends on the document and the seed alone."""
    return (F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)


def _rank(uniform: Column, chance: Column) -> Column:
    """Pareto rank r = odds(uniform) / odds(chance), as r / (1 + r) to stay between 0 and 1."""
    above = uniform * (1 - chance)
    return F.when(chance > 0, above / (above + (1 - uniform) * chance)).otherwise(1.0)


def _is_certain() -> Column:
    """True if all or none of the source's documents are drawn; they share one rank, so one bin has them all."""
    return (F.col("chance") <= 0) | (F.col("chance") >= 1)


def _at_border() -> Column:
    """True for documents that have to be sorted to see which of them are drawn."""
    return (F.col("bin") == F.col("border.bin")) & ~_is_certain()


def mix_sources(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                seed: int = 7) -> DataFrame:
    """Number of copies of each document in the mix.

    Returns doc_id, source, size (words), source_size, target (the source's),
    copies and taken (copies times size), one row per row of ``docs``; other
    columns are ignored. Null sources form one source; null and empty texts
    have size 0 and add nothing. Repeated ids are drawn together. The draw
    depends on ids and ``seed`` alone, so reruns agree.
    """
    sized = cut_lineage(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                                    word_count(F.col(text)).alias("size")))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("size")), weights=weights, share=share,
                             most=most)
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sized = (_with_source(sized, targets)
             .withColumn("whole", F.floor(expected)).withColumn("chance", expected - F.floor(expected))
             .withColumn("uniform", _uniform(F.col("doc_id"), seed))
             .withColumn("is_large", F.col("size") > LARGE * F.col("source_size")))

    # At most 1 / LARGE documents of a source are large, so sorting them per source stays small.
    in_turn = (Window.partitionBy("source").orderBy("rank", "doc_id", "size")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    until_here = F.sum("size").over(in_turn) - F.col("size") / 2
    large = (sized.where("is_large").withColumn("rank", _rank(F.col("uniform"), F.col("chance")))
             .withColumn("budget", F.sum(F.col("size") * F.col("chance")).over(Window.partitionBy("source")))
             .withColumn("drawn", until_here <= F.col("budget")))
    large = cut_lineage(large.drop("budget", "rank"))

    # The other documents share what is left of the target.
    left = (sized.where("not is_large").groupBy("source").agg(
                F.sum("size").alias("small"), F.first(F.col("target") - F.col("whole") * F.col("source_size")).alias("part"))
            .alias("a").join(large.groupBy("source").agg(F.sum(F.when(F.col("drawn"), F.col("size"))).alias("drawn"))
                             .alias("b"), F.col("a.source").eqNullSafe(F.col("b.source")), "left")
            .select("a.source", F.greatest(F.lit(0.0), F.col("part") - F.coalesce("drawn", F.lit(0))).alias("budget"), "small")
            .select("source", "budget", F.when(F.col("small") > 0, F.least(F.lit(1.0), F.col("budget") / F.col("small")))
                    .otherwise(0.0).alias("chance")))
    small = (_with_source(sized.where("not is_large").drop("chance"), left)
             .withColumn("rank", _rank(F.col("uniform"), F.col("chance")))
             .withColumn("bin", F.floor(F.col("rank") * BINS)))
    before = F.sum("size").over(Window.partitionBy("source").orderBy("bin")) - F.col("size")
    border = (small.groupBy("source", "bin").agg(F.sum("size").alias("size"), F.first("budget").alias("budget"))
              .withColumn("before", before).where("before <= budget")
              .groupBy("source").agg(F.max(F.struct("bin", "before")).alias("border")))
    small = _with_source(small, border)
    small = (small.where(~_at_border()).withColumn("drawn", F.when(_is_certain(), F.col("chance") >= 1)
                                                   .otherwise(F.col("bin") < F.col("border.bin")))
             .unionByName(small.where(_at_border())
                          .withColumn("drawn", F.col("border.before") + until_here <= F.col("budget"))))
    columns = ["doc_id", "source", "size", "source_size", "target", "whole", "drawn", "chance"]
    return (small.select(columns).unionByName(large.select(columns))
            .withColumn("copies", F.col("whole") + (F.col("drawn") & (F.col("chance") > 0)).cast("long"))
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def _with_source(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """Add the columns of a table with one row per source; null matches null."""
    return docs.join(sources.withColumnRenamed("source", "same_source"),
                     F.col("source").eqNullSafe(F.col("same_source")), "left").drop("same_source")

"""Group spelling variants: rare words that are one letter away from a far more frequent one.

Two words are near if one inserted, deleted or replaced letter makes one of
them the other. Finding all near pairs is a join on parts of words:

* The shorter word is cut into two disjoint chunks. One edit damages at most
  one of them, so the other occurs unchanged in the longer word, at the same
  place or, behind an insertion, one letter further on.
* Half a word is a weak key where millions of words begin alike. The damaged
  half is therefore cut in two again, by the same reasoning: one of its
  quarters is unchanged as well. A key holds both unchanged parts, so only
  words that differ within one quarter meet.
* Pairs that meet are verified with the exact edit distance.

No pair is lost, and no key is shared by more words than there are different
quarters between the same neighbours.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.session import cut_lineage

LETTERS = "a-zÀ-ÿ"
SHORTEST = 7


def _lower(text: Column) -> Column:
    """Lower-case A to Z only."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def letter_runs(text: Column, shortest: int = SHORTEST) -> Column:
    """All maximal runs of at least ``shortest`` Latin letters, with A-Z in lower case."""
    return F.regexp_extract_all(_lower(text), F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0))


def word_counts(words: DataFrame, least: int = 2) -> DataFrame:
    """Words of column ``word`` that occur at least ``least`` times, with that number as ``n``."""
    return words.where("word is not null").groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)


def _keys(longer_by: int) -> Column:
    """Keys of ``word``, one for each quarter that may hold the edit, as seen from a word that is
    shorter by ``longer_by`` letters (0 or 1).

    A key names the shorter word's length and the damaged quarter, and holds
    everything before that quarter and everything behind it: one whole half
    and the other quarter of the damaged half.
    """
    size = F.char_length("word") - longer_by
    half = F.floor(size / 2)
    cuts = [F.lit(0), F.floor(half / 2), half, half + F.floor((size - half) / 2), size]
    keys = []
    for quarter in range(4):
        before = F.substring("word", F.lit(1), cuts[quarter].cast("int"))
        # Behind the edit, the longer word's letters stand one place further on.
        behind = F.substring("word", (cuts[quarter + 1] + longer_by + 1).cast("int"), size.cast("int"))
        keys.append(F.concat_ws(" ", size.cast("string"), F.lit(str(quarter)), before, behind))
    return F.array(*keys)


def near_pairs(words: DataFrame) -> DataFrame:
    """All pairs of near words: ``word``, ``n``, ``near``, ``near_n``, each pair once in both directions.

    ``words`` has distinct values of ``word`` and a number ``n`` for each.
    """
    chunks = words.select(F.explode(_keys(0)).alias("key"), "word", "n")
    # A word of equal length is met once: by the one that sorts before it.
    grams = words.select(F.explode(F.concat(_keys(0), _keys(1))).alias("key"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    ordered = (F.char_length("near") > F.char_length("word")) | (F.col("word") < F.col("near"))
    met = chunks.join(grams, "key").where(ordered & (F.levenshtein("word", "near", 1) == 1))
    both = F.array(F.struct("word", "n", "near", "near_n"),
                   F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    # A letter inserted between two quarters can be found from either side.
    return met.select(F.explode(both).alias("pair")).select("pair.*").dropDuplicates(["word", "near"])


def _roots(forms: DataFrame, factor: int) -> DataFrame:
    """Each word that has a form, with the last word of its chain of forms as ``root``.

    Counts grow by ``factor`` with every step, so the largest count bounds the
    length of chains; each round doubles the steps taken.
    """
    most = forms.agg(F.max("form_n")).first()[0] or 1
    steps = 1 + math.floor(math.log(most, factor))
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps)) if steps > 1 else 0):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = cut_lineage(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return roots


def spelling_forms(words: DataFrame, factor: int = 10) -> DataFrame:
    """For each distinct word its usual form, with the columns ``word, n, n_near, form, form_n, root``.

    ``form`` is the most frequent near word (of equally frequent ones the first
    by code point) if it occurs at least ``factor`` times as often as the word,
    else null. ``root`` is the last word reached by following forms; a word
    without a form is its own root. ``n_near`` counts near words.

    ``words`` has columns ``word`` and ``n``, as ``word_counts`` returns them;
    further columns are ignored. Words need at least four letters for their
    quarters not to be empty; shorter ones are still compared exactly.
    """
    if factor < 2:
        raise ValueError("factor must be at least 2")
    words = cut_lineage(words.select("word", "n"))
    best = near_pairs(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"),
        F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form"), F.col("near_n").alias("form_n"))).alias("best"))
    found = words.join(best, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "best.form", "best.form_n")
    usual = F.col("form_n") >= factor * F.col("n")
    found = cut_lineage(found.select("word", "n", "n_near", F.when(usual, F.col("form")).alias("form"),
                                     F.when(usual, F.col("form_n")).alias("form_n")))
    return found.join(_roots(found.where("form is not null"), factor), "word", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))

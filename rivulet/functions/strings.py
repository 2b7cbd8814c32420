"""String functions with the exact semantics the jobs need, as native column expressions.

* ``split_dropping_trailing`` splits like Java's ``String.split``: empty
  pieces between separators are kept, trailing empty pieces are removed, an
  empty input gives one empty piece.
* ``tokenize`` has three modes: ``space`` (every single space), ``ws``
  (every single white-space character) and ``word`` (lower-cased, split at
  runs of characters other than ASCII letters, digits and underscore, empty
  tokens dropped).
* ``string_hash`` is the classic 32-bit polynomial hash over UTF-16 code
  units (``h = 31 * h + c``), also registrable as a SQL function.
* ``utf16_length`` counts UTF-16 code units, where ``length`` counts code points.

All of them compile to Catalyst expressions, so they stay inside whole-stage
code generation instead of crossing into Python.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Separators per tokenize mode: one space; one of the six ASCII white-space
# characters (space, tab, line feed, vertical tab, form feed, carriage return).
SPACE_PATTERN = "[ ]"
WHITESPACE_PATTERN = "[ \\t\\n\\x0B\\f\\r]"
NON_WORD_RUN = "[^A-Za-z0-9_]+"

TOKENIZE_MODES = ("space", "ws", "word")


def split_dropping_trailing(col: Column, pattern: str) -> Column:
    """Split at every match of ``pattern``, dropping trailing empty pieces (Java semantics)."""
    parts = F.split(col, pattern, -1)
    from_end = F.array_position(F.transform(F.reverse(parts), lambda x: x != F.lit("")), True)
    keep = F.when(from_end == 0, F.lit(0)).otherwise(F.size(parts) - from_end + 1)
    return F.when(col.isNull(), F.lit(None)) \
        .when(col == F.lit(""), F.array(F.lit(""))) \
        .otherwise(F.slice(parts, F.lit(1), keep.cast("int")))


def word_tokens(col: Column) -> Column:
    """Lower-case, split at runs of non-word ASCII characters, drop empty tokens."""
    return F.filter(F.split(F.lower(col), NON_WORD_RUN, -1), lambda x: x != F.lit(""))


def tokenize(col: Column, mode: str) -> Column:
    """Tokens of ``col`` as an array, in order, for one of ``TOKENIZE_MODES``."""
    if mode == "space":
        return split_dropping_trailing(col, SPACE_PATTERN)
    if mode == "ws":
        return split_dropping_trailing(col, WHITESPACE_PATTERN)
    if mode == "word":
        return word_tokens(col)
    raise ValueError(f"unknown tokenize mode {mode!r}")


def utf16_length(col: Column) -> Column:
    """Number of UTF-16 code units of a string."""
    return (F.octet_length(F.encode(col, "UTF-16BE")) / 2).cast("int")


def _hash_sql(arg: str) -> str:
    # Fold over code points; a code point above U+FFFF is two UTF-16 units
    # (a high and a low surrogate), folded one after the other.
    step = "pmod(acc * 31 + c, 4294967296L)"
    high = "(55296 + ((c - 65536) >> 10))"
    low = "(56320 + ((c - 65536) & 1023))"
    pair = f"pmod(pmod(acc * 31 + {high}, 4294967296L) * 31 + {low}, 4294967296L)"
    return (
        f"CASE WHEN {arg} IS NULL THEN NULL WHEN {arg} = '' THEN 0 ELSE CAST(aggregate("
        f"transform(split({arg}, ''), ch -> CAST(ascii(ch) AS BIGINT)), 0L, "
        f"(acc, c) -> IF(c < 65536, {step}, {pair}), "
        f"acc -> IF(acc >= 2147483648L, acc - 4294967296L, acc)) AS INT) END"
    )


def string_hash(col_name: str) -> Column:
    """32-bit polynomial hash of a string column over its UTF-16 code units; NULL stays NULL."""
    return F.expr(_hash_sql(f"`{col_name}`"))


def register_string_hash(spark: SparkSession, name: str = "string_hash") -> str:
    """Register ``string_hash`` as a temporary SQL function evaluated inside the JVM."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS INT RETURN {_hash_sql('s')}")
    return name

"""Strict JSON checks and typed extraction with native variant functions.

``try_parse_json`` already rejects unquoted keys, repeated keys, single
quotes, ``NaN`` and leading zeros, but it ignores text after the first
value. ``strict_json`` closes that gap: followed by a string that the message
cannot contain, its own digest, and wrapped in ``[...]``, the message must be
the first of exactly two elements. Text after its value would close the array
early or add elements.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLANKS = "[ \\t\\n\\r]"


def strict_json(col: Column) -> Column:
    """The message parsed as a variant when it is exactly one JSON object or array, else NULL."""
    parsed = F.try_parse_json(col)
    digest = F.sha2(col.cast("binary"), 256)
    wrapped = F.try_parse_json(F.concat(F.lit("["), col, F.lit(',"'), digest, F.lit('"]')))
    opens = F.regexp_extract(col, f"^{_BLANKS}*(.)", 1).isin("{", "[")
    alone = (F.size(F.try_variant_get(wrapped, "$", "array<variant>")) == 2) & (
        F.try_variant_get(wrapped, "$[1]", "string") == digest)
    return F.when(parsed.isNotNull() & opens & F.coalesce(alone, F.lit(False)), parsed)


def json_type(variant: Column, path: str = "$") -> Column:
    """Type name of the JSON value at ``path`` (``OBJECT...``, ``BIGINT``, ``STRING``, ``VOID``...)."""
    return F.schema_of_variant(F.try_variant_get(variant, path, "variant"))

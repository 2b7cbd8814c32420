"""Small document tables for the tests. All texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string"


def sentences(seed: int, count: int, words: int = 30, alphabet: str = "abcdefgh") -> list[str]:
    """Random texts of invented words."""
    draw = random.Random(seed)
    return [" ".join("".join(draw.choices(alphabet, k=draw.randint(2, 6))) for _ in range(draw.randint(1, words)))
            for _ in range(count)]


def odd_documents(spark, more: list[tuple] = ()):
    """Null, empty, wordless, repeated and very long texts, null keys, and columns with names that operators add."""
    long_text = " ".join(sentences(9, 400))
    rows = [(1, None, "en", "a"), (2, "", None, None), (3, " \t\n", "en", "a"), (4, "!!! ... ---", "de", "b"),
            (5, "One two three four five six.", "en", "a"), (6, "One two three four five six.", "en", None),
            (7, "One two three four five six.", None, "a"), (8, long_text, "en", "b"), (9, "é", "fr", "b"), *more]
    docs = spark.createDataFrame(rows, SCHEMA)
    for name in ("size", "copies", "label", "count", "id", "key", "path", "n_words", "hit_words", "lang_pred", "quality_score"):
        docs = docs.selectExpr("*", f"'other' as {name}")
    return docs

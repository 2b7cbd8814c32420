import random

from rivulet.llm import spelling


def near(a, b):
    """One inserted, deleted or replaced letter apart."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    long, short = sorted((a, b), key=len, reverse=True)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def by_hand(counts, factor=10):
    """Forms and roots, found by comparing all pairs of words."""
    forms, out = {}, []
    for word, n in counts.items():
        others = sorted((-m, w) for w, m in counts.items() if near(word, w))
        best = others[0] if others and -others[0][0] >= factor * n else None
        forms[word] = best and best[1]
        out.append((word, n, len(others), best and best[1], best and -best[0]))
    roots = {}
    for word in counts:
        at = word
        while forms[at]:
            at = forms[at]
        roots[word] = at
    return sorted((*row, roots[row[0]]) for row in out)


def found(spark, counts):
    words = spark.createDataFrame(list(counts.items()), "word string, n long").selectExpr("*", "'other' as form", "1 as key")
    return sorted(tuple(r) for r in spelling.spelling_forms(words).collect())


def test_equals_comparing_all_pairs(spark):
    draw = random.Random(3)
    counts = {"".join(draw.choices("abé", k=draw.randint(1, 9))): int(10 ** draw.uniform(0.4, 6)) for _ in range(900)}
    assert found(spark, counts) == by_hand(counts)


def test_ties_chains_and_empty_tables(spark):
    chain = {"aaaaaaaa": 10**6, "aaaaaaab": 10**5, "aaaaaabb": 10**4, "aaaaabbb": 10**3, "aaaabbbb": 100, "aaabbbbb": 10, "zzzzzzz": 5,
             "ccccccc": 3, "cccccccd": 40, "ccccccce": 40}
    rows = found(spark, chain)
    assert rows == by_hand(chain)
    assert {r[0]: r[5] for r in rows}["aaabbbbb"] == "aaaaaaaa" and {r[0]: r[3] for r in rows}["ccccccc"] == "cccccccd"
    assert found(spark, {"lonely": 2}) == [("lonely", 2, 0, None, None, "lonely")]
    assert spelling.spelling_forms(spark.createDataFrame([], "word string, n long")).count() == 0


def test_words_and_their_counts(spark):
    rows = [("Straße  STRASSEN strassen x12abcdefg9",), (None,), ("",), ("élève1elèveÉlève",)]
    runs = spark.createDataFrame(rows, "text string").select(spelling.letter_runs(spelling.F.col("text")).alias("runs")).collect()
    assert [r.runs for r in runs] == [["strassen", "strassen", "abcdefg"], None, [], ["elèveÉlève"]]
    words = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "word string")
    assert [tuple(r) for r in spelling.word_counts(words).collect()] == [("a", 2)]

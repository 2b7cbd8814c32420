"""Language identification and the quality classifier, by brute force and held-out accuracy."""

import random
from collections import Counter

import numpy as np
import pytest

from rivulet.llm import language, quality
from tests.llm.rows import SCHEMA, odd_documents, sentences

PIECES = ["a", "b", "ab", "ba", "aba", "▁", "▁a", "▁ab"]


def all_segmentations(word, chances):
    """Sum over all ways to cut a word into pieces; unknown letters stand alone."""
    if not word:
        return 1.0
    total = 0.0
    for end in range(1, len(word) + 1):
        piece = word[:end]
        chance = chances[PIECES.index(piece)] if piece in PIECES else chances[len(PIECES)] if end == 1 else 0
        total += chance * all_segmentations(word[end:], chances) if chance else 0
    return total


def test_forward_sums_over_all_segmentations():
    scorer = language.PieceScorer(PIECES)
    draw = np.random.default_rng(2)
    chances = np.vstack([draw.random((len(PIECES) + 1, 2)), np.zeros((1, 2))])
    words = sorted(["a", "ab", "abab", "bbaba", "xab", "é"], key=len, reverse=True)
    whole, _ = scorer.forward(scorer.lattice(words), chances)
    for word, row in zip(words, whole, strict=True):
        assert row == pytest.approx([all_segmentations("▁" + word, chances[:, k]) for k in range(2)])


def test_learning_makes_the_counted_words_likelier():
    scorer = language.PieceScorer(PIECES)
    counts = Counter({"abab": 5, "aab": 2, "ba": 1})

    def likelihood(rounds):
        chances = scorer.learn(counts, rounds)[:, None]
        words = sorted(counts, key=len, reverse=True)
        return sum(counts[w] * np.log(p[0]) for w, p in zip(words, scorer.forward(scorer.lattice(words), chances)[0], strict=True))

    assert likelihood(0) < likelihood(1) < likelihood(4)


def test_long_runs_of_unknown_letters_leave_the_score_a_number():
    pieces = [language.START, *"abcdefgh", "ab", "gh"]
    scorer = language.PieceScorer(pieces)
    run = "\u10d0" * 500  # made up: letters that no text to learn from has
    chances = [scorer.learn(Counter({"abab": 50, "cab": 20, run[:language.LONGEST]: 1})), scorer.learn(Counter({"ghgh": 50, "fgh": 20}))]
    assert np.isfinite(chances).all()
    model = language.LanguageModel(["one", "two"], np.array(chances).T, pieces)
    found, score = model.identify([f"ghgh fgh {run[:language.LONGEST]} ghgh fgh gh", run, "ghgh fgh"])
    assert (found[0], found[2]) == ("two", "two")
    assert np.isfinite(score).all() and score[0] > 0.9


def test_held_out_texts_get_their_language(spark):
    rows = [(100 + i, t, "xx", "a") for i, t in enumerate(sentences(1, 60, alphabet="etaoin"))]
    rows += [(200 + i, t, "yy", "a") for i, t in enumerate(sentences(2, 60, alphabet="zkwvjr"))]
    docs = odd_documents(spark, rows)
    model = language.train(docs.where("doc_id % 3 != 0 and lang in ('xx', 'yy')"))
    found = {r.doc_id: r for r in language.identify_language(docs, model).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang, _ in rows if i % 3 == 0)
    assert all(found[i].lang_pred == "und" and found[i].lang_score == 0 for i in (1, 2, 3, 4))
    assert all(0 <= r.lang_score <= 1 for r in found.values())
    untrained = language.train(docs.limit(0))
    assert {r.lang_pred for r in language.identify_language(docs, untrained).collect()} == {"und"}


def test_held_out_texts_get_their_quality(spark):
    draw = random.Random(4)
    good = sentences(3, 120)
    bad = [draw.choice(["{}!!! ", "{}### "]) for _ in range(60)]
    bad = [" ".join(mark.format(w) for w in text.split()) for mark, text in zip(bad, sentences(5, 60), strict=True)]
    rows = [(100 + i, t, "en", "a") for i, t in enumerate(good + bad)]
    labels = spark.createDataFrame([(100 + i, int(i < len(good))) for i in range(len(rows))] + [(1, None), (9999, 1)],
                                   "doc_id long, quality int")
    docs = odd_documents(spark, rows)
    model = quality.train(docs, labels.where("doc_id % 3 != 0"))
    found = {r.doc_id: r.quality_score for r in quality.score_quality(docs, model).collect()}
    held_out = [i for i in range(len(rows)) if (100 + i) % 3 == 0]
    assert np.mean([(found[100 + i] >= 0.5) == (i < len(good)) for i in held_out]) > 0.95
    assert len(found) == docs.count() and all(0 <= s <= 1 for s in found.values())
    assert found[1] == found[2]
    same = quality.train(docs, labels.where("quality = 1"))
    assert len({r.quality_score for r in quality.score_quality(docs, same).collect()}) == 1
    assert quality.score_quality(spark.createDataFrame([], SCHEMA), model).count() == 0


def test_descent_separates_what_can_be_separated():
    rows = [np.array([0]), np.array([1]), np.array([0, 2]), np.array([1, 2])]
    labels = np.array([1.0, -1.0, 1.0, -1.0])
    weights = quality.descend(rows, [np.ones(len(r)) for r in rows], labels, np.full(4, 10.0), 3, rounds=200)
    assert all(y * weights[r].sum() > 0.95 for r, y in zip(rows, labels, strict=True))

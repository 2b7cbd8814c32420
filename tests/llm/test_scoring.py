import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rivulet.llm import scoring
from rivulet.llm.elias_fano import BLOCK, EliasFano
from rivulet.llm.words import WHITE_SPACE, hash_words
from tests.llm.rows import odd_documents, sentences


@pytest.mark.parametrize(("size", "top"), [(0, 10), (1, 5), (1000, 2000), (BLOCK + 100, 1 << 62), (2 * BLOCK, 100_000)])
def test_elias_fano_round_trip_and_search(size, top):
    draw = np.random.default_rng(1)
    values = np.sort(draw.integers(0, top, size).astype(np.uint64))
    coded = EliasFano(values)
    assert (coded[np.arange(size)] == values).all()
    wanted = np.sort(np.concatenate([values[::3], draw.integers(0, top, 200).astype(np.uint64)]))
    place, equal = coded.successors(wanted)
    assert (place == np.searchsorted(values, wanted)).all()
    assert (equal == np.isin(wanted, values)).all()


def scores(docs, learn):
    return {r.doc_id: r for r in scoring.score_texts(docs, learn).collect()}


def test_frequencies_equal_a_count_by_hand(spark, monkeypatch):
    monkeypatch.setattr(scoring, "SHARD_WORDS", 1500)
    docs = odd_documents(spark, [(20 + i, t, "en", "a") for i, t in enumerate(sentences(4, 60))])
    found = scores(docs, F.col("doc_id") % 3 != 0)
    tokens = {r.doc_id: [*re.findall(rb"[^\x20\x09-\x0D]+", (r.text or "").encode().lower()), None] for r in docs.collect()}
    counts = Counter(t for i, words in tokens.items() if i % 3 for t in words)
    total = sum(counts.values())
    for i, words in tokens.items():
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in words)
        assert found[i].base_score == pytest.approx(base)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(words), sum(counts[t] > 0 for t in words), total)


def test_scores_equal_a_model_by_hand_for_any_number_of_shards(spark, monkeypatch):
    docs = odd_documents(spark, [(20 + i, t, "en", "a") for i, t in enumerate(sentences(5, 50, alphabet="abc"))])
    tokens = {r.doc_id: [*re.findall(rb"[^\x20\x09-\x0D]+", (r.text or "").encode().lower()), None] for r in docs.collect()}
    distinct = sorted({t for words in tokens.values() for t in words[:-1]})
    hashes = hash_words(pa.array([b" ".join(distinct).decode()]), WHITE_SPACE).hashes
    group = dict(zip(distinct, scoring.context_class(hashes).tolist(), strict=True))  # words of one class are one context
    pairs = {i: list(zip(["start", *map(group.get, words[:-1])], words, strict=True)) for i, words in tokens.items()}
    counts = Counter(t for i, words in tokens.items() if i % 3 for t in words)
    follows = Counter(p for i, found in pairs.items() if i % 3 for p in found)
    contexts = Counter(p[0] for p in follows.elements())
    total, times = sum(counts.values()), Counter(counts.values())
    unseen = (times[1] + 1) / (total + 2)
    kinds = max(times[1] ** 2 / (2 * max(times[2], 1)), 1)

    def chance(context, word, weight):
        plain = (1 - unseen) * counts[word] / total if counts[word] else unseen / kinds
        if not contexts[context]:
            return plain
        return (1 - weight) * plain + weight * follows[context, word] / contexts[context]

    for shard_words in (1_000_000, 400, 5):
        monkeypatch.setattr(scoring, "SHARD_WORDS", shard_words)
        found = scores(docs, F.col("doc_id") % 3 != 0)
        assert len(found) == len(tokens)
        for i, words in pairs.items():
            logs = [sum(math.log10(chance(*pair, weight)) for pair in words) for weight in scoring.WEIGHTS]
            expected = max(logs) + math.log10(sum(10 ** (x - max(logs)) for x in logs) / len(logs))
            assert found[i].score == pytest.approx(expected, abs=scoring.STEP * len(words))


def test_known_passages_score_above_their_words_in_another_order(spark):
    texts = sentences(6, 80, words=60)
    copy = max(texts, key=len)
    shuffled = " ".join(sorted(copy.split()))
    rows = [(i, t, "en", "a") for i, t in enumerate(texts)] + [(1000, copy, "en", "a"), (1001, shuffled, "en", "a")]
    found = scores(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), F.col("doc_id") < 1000)
    assert found[1000].base_score == pytest.approx(found[1001].base_score)
    assert found[1000].score > found[1001].score + 5


def test_nothing_to_learn_from(spark):
    docs = odd_documents(spark)
    found = scores(docs, F.lit(False))
    assert len(found) == 9 and all(r.n_known == 0 and r.train_tokens == 0 and math.isfinite(r.score) for r in found.values())
    assert not scores(docs.limit(0), F.lit(True))

import re

import pyarrow as pa
import pytest

from rivulet.llm import words
from tests.llm.rows import sentences

TEXTS = ["a b  Hello\tWORLD x", None, "", "x", "é Ü|z a", "hello" * 3000 + " world x", "world\n", *sentences(1, 30)]


@pytest.mark.parametrize("step", [7, 1 << 20])
@pytest.mark.parametrize(("separators", "pattern"), [
    (words.WHITE_SPACE, rb"[^\x20\x09-\x0D]+"),
    (words.NOT_ALPHANUMERIC, rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
])
def test_each_word_has_its_own_hash_wherever_steps_end(monkeypatch, step, separators, pattern):
    monkeypatch.setattr(words, "STEP_BYTES", step)
    found = words.hash_words(pa.array(TEXTS), separators)
    expected = [re.findall(pattern, (text or "").encode().lower()) for text in TEXTS]
    assert (found.offsets[1:] - found.offsets[:-1]).tolist() == [len(x) for x in expected]
    flat = [w for text in expected for w in text]
    by_word = dict(zip(flat, found.hashes.tolist(), strict=True))
    assert [by_word[w] for w in flat] == found.hashes.tolist()
    assert len(set(by_word.values())) == len(by_word)


def test_slices_of_a_column_are_read_from_their_own_start():
    whole = words.hash_words(pa.array(TEXTS), words.WHITE_SPACE)
    part = words.hash_words(pa.array(TEXTS).slice(3, 4), words.WHITE_SPACE)
    assert part.hashes.tolist() == whole.hashes[whole.offsets[3]:whole.offsets[7]].tolist()


def test_parts_hold_all_rows_and_cut_no_text():
    batch = pa.RecordBatch.from_arrays([pa.array(TEXTS)], names=["text"])
    parts = list(words.in_parts(iter([batch, batch.slice(0, 0)]), "text", most_bytes=20))
    assert [x for p in parts for x in p.column(0).to_pylist()] == TEXTS
    assert len(parts) > 5


def test_short_texts_are_one_shingle():
    hashes, offsets, *_ = words.hash_words(pa.array(["a b", "a b", "", "a b c d e f"]), words.WHITE_SPACE)
    grams, ends = words.shingles(hashes, offsets)
    assert ends.tolist() == [0, 1, 2, 2, 4]
    assert grams[0] == grams[1]

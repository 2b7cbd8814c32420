"""Language identification with unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
A word can be cut into pieces in many ways; its probability in a language is
the sum over all of them, which the forward algorithm adds up letter by letter.
A text's score is the product over its words. The piece probabilities are
learned by expectation maximisation from labelled texts.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rivulet.llm.words import in_parts, mix

UNDETERMINED = "und"
LETTERS = re.compile(r"[^\W\d_]+")
START = "▁"
#: Longer runs of letters are scored in parts of this length.
LONGEST = 48
#: Evidence of longer texts is scaled to this many words, so that scores stay comparable.
EVIDENCE_WORDS = 20
UNKNOWN = 1e-7
#: Factor on probabilities for each letter, with which the sums of the longest words are neither too small nor too large for a float.
PER_LETTER = 1e5
#: Distinct words whose scores a task keeps.
REMEMBERED = 200_000
#: Words whose segmentations are summed at once: few enough for their arrays to stay in the processor's cache.
BLOCK_WORDS = 4096
#: Text that a task splits at once.
PART_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15


def read_pieces(path: str | None = None) -> list[str]:
    """Lower-case letter pieces of a SentencePiece vocabulary; by default that in TOKENIZER_DIR."""
    import sentencepiece

    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if p == START or p.removeprefix(START).isalpha())


class PieceScorer:
    """Finds the pieces of many words at once and sums over their segmentations."""

    def __init__(self, pieces: list[str]) -> None:
        self.size = len(pieces)
        self.longest = max(map(len, pieces))
        self.factors = PER_LETTER ** np.array([*map(len, pieces), 1, 0], float)[:, None]
        hashes = np.array([self._hash(self._codes(p))[0][len(p)] for p in pieces], np.uint64)
        hashes = mix(hashes)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.hashes >> np.uint64(44)] = True

    @staticmethod
    def _codes(text: str) -> np.ndarray:
        return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)

    @staticmethod
    def _hash(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Running sums of the codes times powers of the base, and the powers of its inverse."""
        factors = np.full((2, len(codes) + 1), [[_BASE], [pow(_BASE, -1, 1 << 64)]], np.uint64)
        factors[:, 0] = 1
        up, down = np.cumprod(factors, axis=1)
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum((codes + np.uint64(1)) * up[:-1])]), down

    def lattice(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words in order of falling length: their first letters, lengths, and per piece length and letter the piece."""
        codes = self._codes("".join(START + w for w in words))
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        first = np.cumsum(lengths) - lengths
        left = np.repeat(first + lengths, lengths) - np.arange(len(codes))
        sums, down = self._hash(codes)
        pieces = np.full((self.longest + 1, len(codes)), self.size + 1, np.int32)  # no such piece
        pieces[1] = self.size  # an unknown letter
        for length in range(1, self.longest + 1):
            at = np.flatnonzero(left >= length)
            value = mix((sums[at + length] - sums[at]) * down[at])
            maybe = self.seen[value >> np.uint64(44)]
            at, value = at[maybe], value[maybe]
            found = np.minimum(np.searchsorted(self.hashes, value), self.size - 1)
            same = self.hashes[found] == value
            pieces[length, at[same]] = self.order[found[same]]
        return first, lengths, pieces

    def forward(self, lattice, chances: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Probability of each word, and of its first letters, for each column of ``chances``."""
        first, lengths, pieces = lattice
        sums = [np.ones((len(first), chances.shape[1]))]
        for end in range(1, int(lengths.max(initial=0)) + 1):
            active = np.searchsorted(-lengths, -end, side="right")
            total = np.zeros((active, chances.shape[1]))
            for length in range(1, min(end, self.longest) + 1):
                total += sums[end - length][:active] * chances[pieces[length, first[:active] + end - length]]
            sums.append(total)
        whole = np.ones((len(first), chances.shape[1]))
        for end, total in enumerate(sums):
            rows = np.flatnonzero(lengths == end)
            whole[rows] = total[rows]
        return whole, sums

    def learn(self, counts: Counter[str], rounds: int = 4) -> np.ndarray:
        """Piece probabilities under which the counted words are most likely, found by EM."""
        words = sorted(counts, key=lambda w: (-len(w), w))
        chances = np.full((self.size + 2, 1), 1 / max(self.size, 1))
        chances[self.size:, 0] = UNKNOWN, 0
        if not words:
            return chances[:, 0]
        blocks = [words[i:i + BLOCK_WORDS] for i in range(0, len(words), BLOCK_WORDS)]
        blocks = [(self.lattice(block), np.array([counts[w] for w in block], float)) for block in blocks]
        for _ in range(rounds):
            expected = sum(self._expected(lattice, weight, chances * self.factors) for lattice, weight in blocks)[:self.size] + 0.01
            chances[:self.size, 0] = expected / expected.sum()
        return chances[:, 0]

    def _expected(self, lattice, weight: np.ndarray, chances: np.ndarray) -> np.ndarray:
        """How often each piece is expected in words of these weights, by the forward-backward algorithm.

        Factors per letter on the chances cancel out.
        """
        first, lengths, pieces = lattice
        whole, before = self.forward(lattice, chances)
        after = [np.zeros((len(b), 1)) for b in before]
        expected = np.zeros(self.size + 2)
        for end in range(len(before) - 1, 0, -1):
            active = len(before[end])
            after[end][lengths[:active] == end] = 1
            for length in range(1, min(end, self.longest) + 1):
                piece = pieces[length, first[:active] + end - length]
                found = np.flatnonzero(piece <= self.size)
                piece = piece[found]
                flow = after[end][found] * chances[piece]
                after[end - length][found] += flow
                share = (before[end - length][found] * flow / whole[found])[:, 0] * weight[found]
                np.add.at(expected, piece, share)
        return expected


def split_words(text: str) -> list[str]:
    """Lower-case runs of letters, the longest ones in parts."""
    words = LETTERS.findall(text.lower())
    if max(map(len, words), default=0) > LONGEST:
        words = [w[i:i + LONGEST] for w in words for i in range(0, len(w), LONGEST)]
    return words


class LanguageModel:
    """Piece probabilities of several languages."""

    def __init__(self, languages: list[str], chances: np.ndarray, pieces: list[str]) -> None:
        self.languages, self.chances, self.scorer = languages, chances, PieceScorer(pieces)
        self.rows: dict[str, int] = {}  # words scored before, to their row in logs; -1 for digits like "²"
        self.logs = np.zeros((0, len(languages)))

    def _score(self, words: set[str]) -> None:
        """Make sure that all words have their log probability in each language."""
        new = sorted(words - self.rows.keys(), key=len, reverse=True)
        if len(self.rows) + len(new) > REMEMBERED:
            self.rows.clear()
            self.logs = self.logs[:0]
            new = sorted(words, key=len, reverse=True)
        start = len(self.logs)
        self.rows.update((w, start + i if w.isalpha() or any(map(str.isalpha, w)) else -1) for i, w in enumerate(new))
        if new:
            chances = self.chances * self.scorer.factors
            blocks = (self.scorer.lattice(new[i:i + BLOCK_WORDS]) for i in range(0, len(new), BLOCK_WORDS))
            self.logs = np.concatenate([self.logs, *(np.log(self.scorer.forward(block, chances)[0])
                                                     - block[1][:, None] * np.log(PER_LETTER) for block in blocks)])

    def identify(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its share of the probability."""
        split = [split_words(text or "") for text in texts]
        best, score = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        if not self.languages:
            return best.tolist(), score
        self._score(set().union(*split))
        for i, text in enumerate(split):
            rows = np.fromiter(map(self.rows.__getitem__, text), np.int64, len(text))
            rows = rows[rows >= 0]
            if len(rows):
                total = self.logs[rows].sum(axis=0) * min(1.0, EVIDENCE_WORDS / len(rows))
                share = np.exp(total - total.max())
                best[i], score[i] = self.languages[int(total.argmax())], 1 / share.sum()
        return best.tolist(), score


def train(labelled: DataFrame, *, text: str = "text", lang: str = "lang", texts_per_language: int = 2000,
          vocabulary: str | None = None) -> LanguageModel:
    """Learn piece probabilities from about ``texts_per_language`` texts of each label.

    The texts are picked by a hash of their content, so equal tables give equal
    models. Rows without label or text teach nothing; without any labelled row
    the model calls every text undetermined.
    """
    labelled = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    pieces = read_pieces(vocabulary)
    scorer = labelled.sparkSession.sparkContext.broadcast(PieceScorer(pieces))

    def learn(group: pd.DataFrame) -> pd.DataFrame:
        counts = Counter(w for t in group["text"] for w in split_words(t))
        return pd.DataFrame({"lang": group["lang"].iloc[:1], "chances": [scorer.value.learn(counts).tolist()]})

    sizes = labelled.groupBy("lang").count()
    part = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) * F.col("count") < F.lit(float(texts_per_language << 30))
    rows = (labelled.join(F.broadcast(sizes), "lang").where(part).select("lang", "text")  # one row per language
            .groupBy("lang").applyInPandas(learn, "lang string, chances array<double>").collect())
    rows.sort(key=lambda r: r.lang)
    return LanguageModel([r.lang for r in rows], np.array([r.chances for r in rows]).reshape(len(rows), len(pieces) + 2).T, pieces)


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score``, in place of such columns.

    ``und`` with score 0 stands for null texts and texts without a letter.
    """
    docs = docs.drop("lang_pred", "lang_score")
    names = docs.columns
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, text, PART_BYTES):
            best, score = shared.value.identify(batch.column(text).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(best, pa.string()), pa.array(score)],
                                             names=[*names, "lang_pred", "lang_score"])

    return docs.mapInArrow(identify, StructType([*docs.schema, *StructType.fromDDL("lang_pred string, lang_score double")]))

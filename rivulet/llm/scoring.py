"""Language-model scores from a sharded n-gram trie.

The model predicts each word from the one before. Words are spread over shards
by hash, and a shard hears only of the texts that have some of its words, so what is
sent grows with the words and not with the number of shards. A shard holds a trie: its words, and below each word the contexts that
it followed, with quantised probabilities. Both levels and the pointers between
them are Elias-Fano sequences; a context is found by a search for its successor
within the word's own range. Tries are built and queried where the words meet,
so no machine ever holds the whole model, and it grows with the corpus.

Contexts are the preceding word, hashed into ``CONTEXTS`` classes, whose totals
every task knows. Words that are a large part of all words are spread further
by context, and every task knows their counts; there can only be a few.

A text's probability is a mixture over fixed weights of context against plain
word frequency: texts made of known passages are scored by context, others as
well as by frequencies. Unseen words share the probability that words seen once
suggest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.elias_fano import EliasFano, mapped
from rivulet.llm.near_copies import key_runs
from rivulet.llm.words import WHITE_SPACE, hash_words, in_parts, mix
from rivulet.session import cut_lineage

CONTEXTS = 1 << 20
START = CONTEXTS  # the context of a text's first word
END = np.uint64(0x0123456789ABCDEF)  # stands for the end of a text
#: Words above this part of all words are spread over all shards.
FREQUENT = 0.001
#: Words of one shard, which a task holds in memory.
SHARD_WORDS = 2_500_000
#: Weights of the context in the mixture.
WEIGHTS = (0.0, 0.1, 0.5)
SMOOTHING = 0.1
#: Probabilities are stored as whole thousandths of their negative decimal logarithm.
STEP = 0.001


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of each text with an end after each, and their offsets."""
    hashes, offsets, *_ = hash_words(texts, WHITE_SPACE)
    tokens = np.insert(hashes, offsets[1:], END)
    return tokens, offsets + np.arange(len(offsets))


def context_class(words: np.ndarray) -> np.ndarray:
    return (mix(words) % np.uint64(CONTEXTS)).astype(np.int64)


@dataclass
class Corpus:
    """What every task knows of the training texts; its size has fixed bounds."""

    words: int
    distinct: int
    once: int
    twice: int
    contexts: np.ndarray  # occurrences of each context class
    frequent: np.ndarray  # hashes of the frequent words, ascending
    frequent_counts: np.ndarray
    shards: int

    def base(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + SMOOTHING) / (self.words + SMOOTHING * (self.distinct + 1)))

    def plain(self, counts: np.ndarray) -> np.ndarray:
        """Probability of words by frequency alone; unseen words share the part of words seen once."""
        unseen = (self.once + 1) / (self.words + 2)
        kinds = max(self.once ** 2 / (2 * max(self.twice, 1)), 1)
        return np.where(counts > 0, (1 - unseen) * counts / max(self.words, 1), unseen / kinds)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches, "text"):
        words, counts = np.unique(_tokens(batch.column("text"))[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(context_class(words)), pa.array(counts)],
                                         names=["word", "context", "count"])


def survey(training: DataFrame, text: str, all_words: int | None = None) -> Corpus:
    """Count the words of all training texts."""
    training = training.select(F.col(text).alias("text"))
    counts = cut_lineage(training.mapInArrow(_count_words, "word long, context long, count long")
                         .groupBy("word", "context").agg(F.sum("count").alias("count")))
    total = counts.agg(F.sum("count").alias("n"), F.count("*").alias("v"), F.count_if(F.col("count") == 1).alias("once"),
                       F.count_if(F.col("count") == 2).alias("twice"),
                       F.max(F.when(F.col("word") == int(END.view(np.int64)), F.col("count"))).alias("texts")).first()
    contexts = np.zeros(CONTEXTS + 1)
    classes = counts.where(F.col("word") != int(END.view(np.int64))).groupBy("context").agg(F.sum("count").alias("count")).toArrow()
    contexts[classes.column("context").to_numpy()] = classes.column("count").to_numpy()
    contexts[START] = total.texts or 0
    frequent = counts.where(F.col("count") > FREQUENT * (total.n or 0)).select("word", "count").toArrow()  # under 1 / FREQUENT rows
    words = frequent.column("word").to_numpy().view(np.uint64)
    order = np.argsort(words)
    return Corpus(total.n or 0, total.v, total.once, total.twice, contexts, words[order],
                  frequent.column("count").to_numpy()[order], max(1, round((all_words or total.n or 0) / SHARD_WORDS)))


def _narrow(size: int) -> type:
    """The smaller type that can number ``size`` things."""
    return np.uint16 if size <= 1 << 16 else np.uint32


def _deal(corpus) -> object:
    """Cut each part of the texts into one packed row per shard that has words of it.

    The first of these rows also carries the ids and lengths of all texts of the part.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = corpus.value
        task = TaskContext.get().partitionId()
        for number, batch in enumerate(in_parts(batches, "text")):
            tokens, offsets = _tokens(batch.column("text"))
            context = np.concatenate([[START], context_class(tokens[:-1])])
            context[offsets[:-1]] = START
            text = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
            place = mix(tokens)
            if len(known.frequent):
                at = np.minimum(np.searchsorted(known.frequent, tokens), len(known.frequent) - 1)
                often = known.frequent[at] == tokens
                place[often] = mix(place[often] + context[often].astype(np.uint64))
            shard = (place % np.uint64(known.shards)).astype(np.int64)
            order = np.lexsort((tokens, shard))
            tokens, context, text, shard = tokens[order], context[order], text[order], shard[order]
            shards, starts = np.unique(shard, return_index=True)
            ids, learned = batch.column("id").to_numpy(zero_copy_only=False), batch.column("learned").to_numpy(zero_copy_only=False)
            rows = []
            for i, low, high in zip(shards.tolist(), starts, [*starts[1:], len(tokens)], strict=True):
                words, counts = np.unique(tokens[low:high], return_counts=True)
                present, texts = np.unique(text[low:high], return_inverse=True)
                # Contexts have 21 bits: three bytes, stored byte by byte.
                planes = context[low:high].astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3].T
                rows.append({"shard": i, "part": task << 32 | number, "words": words.tobytes(), "counts": counts.astype(np.uint32).tobytes(),
                             "contexts": planes.tobytes(), "present": present.astype(np.uint32).tobytes(),
                             "texts": texts.astype(_narrow(len(present))).tobytes(), "learned": learned[present].astype(np.uint8).tobytes(),
                             "ids": b"" if rows else ids.astype(np.int64).tobytes(), "tokens": b"" if rows else np.diff(offsets).tobytes()})
            yield pa.RecordBatch.from_pylist(rows, _PACKED)

    return deal


_COLUMNS = ("words", "counts", "contexts", "present", "texts", "learned", "ids", "tokens")
_PACKED = pa.schema([("shard", pa.int32()), ("part", pa.int64()), *((c, pa.binary()) for c in _COLUMNS)])


class Trie:
    """A shard's words with the contexts that they followed, and the probability of the word in each."""

    def __init__(self, words: np.ndarray, owners: np.ndarray, contexts: np.ndarray, chances: np.ndarray) -> None:
        """``words`` rise; entries are in order of ``owners``, the places of their words, and contexts."""
        self.words = EliasFano(words)
        self.pointers = EliasFano(np.searchsorted(owners, np.arange(len(words) + 1)))
        self.contexts = EliasFano(owners * (CONTEXTS + 1) + contexts)
        self.chances = mapped(np.round(-np.log10(chances) / STEP).astype(np.uint16))

    def chance(self, words: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        """Probability of each word after its context, 0 if unseen; queries rise by word, then context."""
        place, known = self.words.successors(words)
        out = np.zeros(len(words))
        asked = np.flatnonzero(known)
        entry, seen = self.contexts.successors(place[asked] * (CONTEXTS + 1) + contexts[asked])
        inside = seen & (entry < self.pointers[place[asked] + 1])
        out[asked[inside]] = 10 ** (-STEP * self.chances[entry[inside]].astype(float))
        return out


_FOUND = ["part", "ids", "tokens", "present", "base", "rest"]


def _score(corpus) -> object:
    """Build a shard's trie from the texts to learn from, and score the words of all texts with it."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = corpus.value
        for shard in key_runs(batches, "shard"):
            read = lambda name, kind: [np.frombuffer(x, kind) for x in shard.column(name).to_pylist()]
            present = read("present", np.uint32)
            words, owner = np.unique(np.concatenate(read("words", np.uint64)), return_inverse=True)
            owner = np.repeat(owner.astype(np.int32), np.concatenate(read("counts", np.uint32)))
            planes = (x.reshape(3, -1).astype(np.int32) for x in read("contexts", np.uint8))
            context = np.concatenate([a | b << 8 | c << 16 for a, b, c in planes])
            starts = np.cumsum([0, *map(len, present)])
            text = np.concatenate([np.frombuffer(x, _narrow(len(i))).astype(np.int32) + np.int32(start)
                                   for x, i, start in zip(shard.column("texts").to_pylist(), present, starts, strict=False)])
            teaches = np.concatenate(read("learned", np.uint8))[text]
            pairs, pair = np.unique(owner.astype(np.int64) * (CONTEXTS + 1) + context, return_inverse=True)
            owners, contexts = np.divmod(pairs, CONTEXTS + 1)
            counts = np.bincount(owner, teaches, len(words))
            if len(known.frequent):
                at = np.minimum(np.searchsorted(known.frequent, words), len(known.frequent) - 1)
                counts = np.where(known.frequent[at] == words, known.frequent_counts[at], counts)
            seen = np.bincount(pair, teaches, len(pairs))
            kept = seen > 0
            used = np.unique(owners[kept])
            trie = Trie(words[used], np.searchsorted(used, owners[kept]), contexts[kept], seen[kept] / known.contexts[contexts[kept]])
            follows, plain = trie.chance(words[owners], contexts), known.plain(counts)[owners]
            # A context that was never seen leaves all weight to the word's own frequency.
            weight = (known.contexts[contexts] > 0)[None] * np.array(WEIGHTS)[:, None]
            values = [known.base(counts)[owners], counts[owners] > 0, *np.log10((1 - weight) * plain + weight * follows)]
            sums = [np.bincount(text, v[pair], starts[-1]) for v in values]
            carried = (shard.column(c).to_pylist() for c in ("part", "ids", "tokens", "present"))
            for *row, low, high in zip(*carried, starts, starts[1:], strict=False):
                rest = np.stack([s[low:high] for s in sums[1:]]).astype(np.float32)
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*row, sums[0][low:high].tobytes(), rest.tobytes())], names=_FOUND)

    return score


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up what the shards found for the texts of each part."""
    for part in key_runs(batches, "part"):
        read = lambda name, kind: [np.frombuffer(x, kind) for x in part.column(name).to_pylist()]
        ids, tokens = np.concatenate(read("ids", np.int64)), np.concatenate(read("tokens", np.int64))
        text = np.concatenate(read("present", np.uint32)).astype(np.int64)
        base = np.bincount(text, np.concatenate(read("base", float)), len(ids))
        rest = np.concatenate([x.reshape(1 + len(WEIGHTS), -1) for x in read("rest", np.float32)], axis=1)
        known, *logs = (np.bincount(text, x, len(ids)) for x in rest)
        best = np.max(logs, axis=0)
        score = best + np.log10(np.mean(10 ** (np.array(logs) - best), axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(tokens), pa.array(known.round().astype(np.int64)),
                                          pa.array(base), pa.array(score)], names=["doc_id", "n_tokens", "n_known", "base_score", "score"])


def score_texts(docs: DataFrame, learn_from: Column, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text by a model of those for which ``learn_from`` is true.

    Returns doc_id, n_tokens (words and one end), n_known (those that the model
    learned from), train_tokens, base_score (decimal log probability by smoothed
    word frequency) and score (by the model), one row per row of ``docs``, for
    integer ids. Null and empty texts consist of their end. Without texts to
    learn from all words are unseen. Other columns are ignored.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"),
                       F.coalesce(learn_from, F.lit(False)).alias("learned"))
    corpus = survey(docs.where("learned"), "text")
    shared = docs.sparkSession.sparkContext.broadcast(corpus)
    packed = ", ".join(f"{c} binary" for c in _COLUMNS)
    dealt = docs.mapInArrow(_deal(shared), f"shard int, part long, {packed}").repartition(corpus.shards, "shard").sortWithinPartitions("shard")
    scored = dealt.mapInArrow(_score(shared), "part long, ids binary, tokens binary, present binary, base binary, rest binary")
    return (scored.repartition("part").sortWithinPartitions("part")
            .mapInArrow(_gather, "doc_id long, n_tokens long, n_known long, base_score double, score double")
            .withColumn("train_tokens", F.lit(corpus.words).cast("long")))

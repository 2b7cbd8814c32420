"""Find passages of evaluation items in documents with a suffix automaton.

The items' words become one automaton that accepts every run of words of every
item. Documents stream through it word by word, and the automaton keeps the
length of the longest run ending at each word that some item also contains. A
run of ``window`` words, or a whole shorter item, marks its words as hit.

Large item sets are split into blocks, each with an automaton of bounded size;
documents pass through one after the other. Every document is read whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rivulet.llm.words import NOT_ALPHANUMERIC, hash_words, in_parts
from rivulet.session import cut_lineage

WINDOW = 13
#: UTF-8 bytes of item text in one automaton; about 100 MB of memory in each task.
BLOCK_BYTES = 1 << 20


class ItemAutomaton:
    """Suffix automaton over the word runs of several items."""

    def __init__(self, ids: list[str], texts: list[str], window: int = WINDOW) -> None:
        words = hash_words(pa.array(texts, pa.string()), NOT_ALPHANUMERIC)
        self.window = window
        self.vocabulary, codes = np.unique(words.hashes, return_inverse=True)
        items = [codes[a:b].tolist() for a, b in zip(words.offsets, words.offsets[1:], strict=False)]
        self.shortest = min((min(len(x), window) for x in items if x), default=window)
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for item in items:
            state = 0
            for word in item:
                state = self._extend(state, word)
        #: State of a window to the items that hold it, and of a whole short item to (length, ids).
        self.windows: dict[int, set[str]] = {}
        self.short: dict[int, tuple[int, set[str]]] = {}
        for name, item in zip(ids, items, strict=True):
            for at, state, length in self.matches(item):
                if length >= window:
                    self.windows.setdefault(self._window_state(state), set()).add(name)
                elif at + 1 == length == len(item):
                    self.short.setdefault(state, (length, set()))[1].add(name)

    def _extend(self, last: int, word: int) -> int:
        """Add ``word`` after the run that ends in ``last``; return the new run's state."""
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        state = self._state(self.length[last] + 1, {}, 0)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = state
            at = self.link[at]
        if at >= 0:
            target = self.next[at][word]
            self.link[state] = target if self.length[target] == self.length[at] + 1 else self._split(at, word, target)
        return state

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.length) - 1

    def _split(self, at: int, word: int, target: int) -> int:
        """Give the runs of ``target`` that are short enough to follow ``at`` a state of their own."""
        copy = self._state(self.length[at] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while at >= 0 and self.next[at].get(word) == target:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def _window_state(self, state: int) -> int:
        """The state of the last ``window`` words of a run in ``state``."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def matches(self, codes: list[int]) -> Iterator[tuple[int, int, int]]:
        """Position, state and length of the longest known run ending at each word."""
        state = length = 0
        for at, word in enumerate(codes):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield at, state, length

    def hits(self, hashes: np.ndarray) -> tuple[list[int], set[str]]:
        """Positions of all words inside windows, in order, and the items with those windows."""
        if not len(self.vocabulary) or not len(hashes):
            return [], set()
        codes = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = np.concatenate([[False], self.vocabulary[codes] == hashes, [False]])
        edges = np.flatnonzero(known[1:] != known[:-1])
        begins, ends = edges[::2], edges[1::2]
        fits = ends - begins >= self.shortest  # no window fits into a shorter run of item words
        words, items = set(), set()
        for begin, end in zip(begins[fits].tolist(), ends[fits].tolist(), strict=True):
            for at, state, length in self.matches(codes[begin:end].tolist()):
                if length >= self.window:
                    words.update(range(begin + at + 1 - self.window, begin + at + 1))
                    items |= self.windows[self._window_state(state)]
                while self.short and state:
                    size, ids = self.short.get(state, (length + 1, ()))
                    if size <= length:
                        words.update(range(begin + at + 1 - size, begin + at + 1))
                        items.update(ids)
                    state = self.link[state]
        return sorted(words), items


def _blocks(items: DataFrame, item_id: str, text: str, window: int) -> Iterator[ItemAutomaton]:
    """Automata over blocks of whole items, each block of bounded size."""
    items = items.select(F.col(item_id).cast("string").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = total // BLOCK_BYTES + 1
    for i in range(count):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(count)) == i).where("id is not null").collect()
        yield ItemAutomaton([r.id for r in rows], [r.text for r in rows], window)


def find_items(docs: DataFrame, items: DataFrame, *, text: str = "text", item_id: str = "item_id",
               item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """Add ``n_words``, ``hit_words`` and ``hit_items`` to the documents.

    ``hit_words`` lists the positions of all words inside an occurrence of a
    window, in order; ``hit_items`` the ids of the items with such windows,
    sorted. Null and empty texts have no words; null and empty items match
    nothing; items that share a text are all listed; repeated documents are
    each judged. Columns of ``docs`` with one of the added names are replaced.
    """
    docs = docs.drop("n_words", "hit_words", "hit_items")
    plain = docs.schema.names
    added = StructType.fromDDL("hit_words array<long>, hit_items array<string>, n_words long")
    schema = StructType([*docs.schema, *added])
    for number, automaton in enumerate(_blocks(items, item_id, item_text, window)):
        if number:  # one automaton in memory at a time
            docs = cut_lineage(docs)
        shared = docs.sparkSession.sparkContext.broadcast(automaton)

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            automaton = shared.value
            for batch in in_parts(batches, text):
                hashes, offsets, *_ = hash_words(batch.column(text), NOT_ALPHANUMERIC)
                found = [automaton.hits(hashes[a:b]) for a, b in zip(offsets, offsets[1:], strict=False)]
                if "hit_words" in batch.schema.names:  # found by earlier blocks
                    earlier = zip(*(batch.column(x).to_pylist() for x in ("hit_words", "hit_items")), strict=True)
                    found = [(sorted({*words, *old}), items | {*ids})
                             for (words, items), (old, ids) in zip(found, earlier, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(name) for name in plain),
                     pa.array([words for words, _ in found], pa.list_(pa.int64())),
                     pa.array([sorted(items) for _, items in found], pa.list_(pa.string())),
                     pa.array(np.diff(offsets), pa.int64())], names=schema.names)

        docs = docs.mapInArrow(scan, schema)
    return docs


def is_contaminated(share: float = 0.05):
    """True for documents of ``find_items`` with hit words that are at least ``share`` of all words."""
    hit = F.size("hit_words")
    return (hit > 0) & (hit >= share * F.col("n_words"))


def _without_spans(text: str, hits: list[int], longest: int, share: float) -> str:
    """The text without the runs of hit words that are too long, each up to the word after it."""
    _, offsets, begins, _ = hash_words(pa.array([text]), NOT_ALPHANUMERIC)
    data = text.encode()
    places = np.append(begins, len(data))
    words = np.array(hits)
    cuts = np.flatnonzero(np.diff(words) > 1) + 1
    out, done = [], 0
    for span in np.split(words, cuts):
        if len(span) > longest or len(span) >= share * offsets[-1]:
            out.append(data[done:places[span[0]]])
            done = places[span[-1] + 1]
    return b"".join([*out, data[done:]]).decode()


def remove_spans(found: DataFrame, *, text: str = "text", longest: int = WINDOW, share: float = 0.05) -> DataFrame:
    """Cut passages of items out of the documents of ``find_items``.

    A passage is a run of hit words. It goes if it has more than ``longest``
    words or is at least ``share`` of the document's words; a single window can
    be a common phrase and stays. The columns that ``find_items`` added are
    left out, as they don't describe the new texts.
    """
    schema = StructType([field for field in found.schema if field.name not in ("n_words", "hit_words", "hit_items")])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, hits = batch.column(text), batch.column("hit_words")
            some = pc.fill_null(pc.greater(pc.list_value_length(hits), 0), False)
            if pc.any(some).as_py():
                pairs = zip(texts.filter(some).to_pylist(), hits.filter(some).to_pylist(), strict=True)
                texts = pc.replace_with_mask(texts, some, pa.array([_without_spans(*x, longest, share) for x in pairs], texts.type))
            yield pa.RecordBatch.from_arrays([texts if name == text else batch.column(name) for name in schema.names],
                                             names=schema.names)

    return found.mapInArrow(cut, schema)

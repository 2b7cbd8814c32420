"""Remove passages that an earlier document has already, word for word.

A window is a run of ``WINDOW`` consecutive words. To find windows that occur
in several documents, all equal ones must meet. Sending each window on its own
would copy every word ``WINDOW`` times. Instead, each window is dealt by its
minimiser, the smallest hash among its short word runs. Neighbouring windows
mostly share theirs and travel together as one packed string of 8 bytes a
window: a hash of its words, which only has to tell apart windows that share a
minimiser.

Strings are sorted by minimiser over all partitions, so a frequent one fills as
many of them as it needs. Tasks then go through their strings in portions of
bounded size, and sort the windows of each portion. An occurrence that meets
the same window of a smaller id is a repeat. Only where a minimiser goes on in
another portion can a window have missed an earlier occurrence. Such windows,
one document's for each portion, are compared once more, dealt by the whole
window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rivulet.llm.words import AS_IT_IS, WHITE_SPACE, hash_words, in_parts, shingles, utf8
from rivulet.session import store_step

WINDOW = 13
#: Words of the runs whose smallest hash is a window's minimiser.
RUN = 2
#: Most windows in one packed string, so that a text which repeats one word isn't one string.
MOST_WINDOWS = 256
#: Bytes of text that are packed, and of packed strings that are sorted, at once.
PACK_BYTES = 2 << 20
SORT_BYTES = 8 << 20

PACKED = "minimiser long, id long, text_hash int, start int, windows binary"
FOUND = "id long, text_hash int, start int, stop int, minimiser long, window long"


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def pack_windows(texts: pa.Array, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Packed strings of all texts: minimiser, text number, first word's number in the text, and the windows.

    A string holds consecutive windows with one minimiser, 8 bytes for each: the hash of its words.
    """
    hashes, offsets, *_ = hash_words(texts, WHITE_SPACE, AS_IT_IS)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    at = np.flatnonzero(text[:-window + 1] == text[window - 1:])  # windows within one text
    if not len(at):
        none = np.zeros(0, np.int64)
        return none, none, none, pa.array([], pa.binary())
    whole = np.array([0, len(hashes)])
    windows = shingles(hashes, whole, window)[0][at]
    least = _smallest(shingles(hashes, whole, RUN)[0], window - RUN + 1)[at].view(np.int64)
    text, start = text[at], at - offsets[text[at]]
    new = np.ones(len(at), bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | (start[1:] % MOST_WINDOWS == 0)
    first = np.flatnonzero(new)
    borders = np.append(first, len(at)).astype(np.int32) * 8
    strings = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(borders), pa.py_buffer(windows)])
    return least[first], text[first], start[first], strings


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - before, lengths)


def _portions(batches: Iterator[pa.RecordBatch], most_bytes: int) -> Iterator[pa.Table]:
    """Join batches into tables of about ``most_bytes``."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= most_bytes:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _compare(portion: pa.Table, window: int) -> pa.RecordBatch:
    """Repeated stretches of a portion's strings, and the windows that may have been seen in another portion.

    The portion is sorted by minimiser. A stretch lists its first word and the
    word behind its last; an open window also its minimiser and hash.
    """
    minimiser, ids, texts, start = (portion.column(x).to_numpy() for x in ("minimiser", "id", "text_hash", "start"))
    strings = portion.column("windows").combine_chunks().cast(pa.large_binary())
    _, borders, data = strings.buffers()
    borders = np.frombuffer(borders, np.int64)[strings.offset:strings.offset + len(strings) + 1]
    windows = np.frombuffer(data, np.uint8)[borders[0]:borders[-1]].view(np.int64)
    borders = (borders - borders[0]) // 8
    row = np.repeat(np.arange(len(ids)), np.diff(borders))
    order = np.lexsort((ids[row], windows))
    new = np.ones(len(order), bool)
    new[1:] = windows[order[1:]] != windows[order[:-1]]
    earliest = ids[row[order[np.flatnonzero(new)]]]
    repeated = np.zeros(len(order), bool)
    repeated[order] = ids[row[order]] > earliest[np.cumsum(new) - 1]
    word = start[row] + np.arange(len(row)) - borders[row]

    edge = np.flatnonzero(repeated[1:] != repeated[:-1]) + 1
    edge = np.unique(np.concatenate([[0], edge, borders[:-1]])).astype(np.int64)
    edge = edge[edge < len(row)]
    behind = np.append(edge[1:], len(row)) - 1
    told = repeated[edge] if len(edge) else np.zeros(0, bool)
    first, last = edge[told], behind[told]
    may = (minimiser == minimiser[0]) | (minimiser == minimiser[-1])  # these can go on in another portion
    open_ = np.flatnonzero(~repeated & may[row])

    both = np.concatenate([first, open_])
    stop = np.concatenate([word[last], word[open_]]) + window
    closed = np.arange(len(both)) < len(first)
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[row[both]]), pa.array(texts[row[both]], pa.int32()), pa.array(word[both], pa.int32()), pa.array(stop, pa.int32()),
         pa.array(minimiser[row[both]], mask=closed), pa.array(windows[both], mask=closed)],
        names=["id", "text_hash", "start", "stop", "minimiser", "window"])


def repeated_stretches(texts: DataFrame, window: int = WINDOW) -> DataFrame:
    """Stretches of words that a smaller id has too: ``id, text_hash, start, stop``.

    ``texts`` has the columns ``id``, ``text_hash`` and ``text``; the first two
    tell rows apart. Stretches may overlap.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_parts(batches, "text", PACK_BYTES):
            minimiser, text, start, strings = pack_windows(part.column("text"), window)
            yield pa.RecordBatch.from_arrays(
                [pa.array(minimiser), part.column("id").take(pa.array(text)), part.column("text_hash").take(pa.array(text)),
                 pa.array(start, pa.int32()), strings], names=["minimiser", "id", "text_hash", "start", "windows"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for portion in _portions(batches, SORT_BYTES):
            if portion.num_rows:
                yield _compare(portion, window)

    packed = texts.mapInArrow(pack, PACKED)
    sorted_ = packed.repartitionByRange("minimiser", "id").sortWithinPartitions("minimiser", "id")
    found = store_step(sorted_.mapInArrow(compare, FOUND))
    stretches = found.where("window is null").select("id", "text_hash", "start", "stop")
    # Each window has no more rows here than there were portions with its minimiser, and one document's repetitions.
    open_ = found.where("window is not null")
    earliest = open_.groupBy("minimiser", "window").agg(F.min("id").alias("earliest"), F.max("id").alias("latest")).where("earliest < latest")
    late = open_.join(earliest, ["minimiser", "window"]).where("id > earliest")
    return stretches.unionByName(late.select("id", "text_hash", "start", "stop"))


def remove_repeats(docs: DataFrame, window: int = WINDOW, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept_text``, the text without passages of documents with smaller ids.

    A word goes if it lies in any run of ``window`` words that also begins in a
    document with a smaller id. All runs are judged on the texts as given, so
    removing one passage never makes or hides another. ``kept_text`` joins the
    other words with one space.

    Words are separated by white space and compared as they are. Null and empty
    texts have no words; shorter texts than a window are kept whole. Documents
    without an id count as later than all others. Rows that share an id don't
    make each other's passages repeats. Columns of ``docs`` with one of the
    added names are replaced.
    """
    docs = docs.drop("n_words", "n_removed", "kept_text")
    last = F.lit(np.iinfo(np.int64).max)
    key = {"__id": F.coalesce(F.col(doc_id).cast("long"), last), "__hash": F.hash(text)}
    texts = docs.where(F.col(text).isNotNull()).select(*(c.alias(n[2:]) for n, c in key.items()), F.col(text).alias("text"))
    stretches = repeated_stretches(texts.withColumnRenamed("hash", "text_hash"), window)
    stretches = stretches.groupBy(F.col("id").alias("__id"), F.col("text_hash").alias("__hash")).agg(
        F.collect_list("start").alias("__starts"), F.collect_list("stop").alias("__stops"))  # bounded by the document's words
    joined = docs.withColumns(key).join(stretches, ["__id", "__hash"], "left").drop("__id", "__hash")
    plain = docs.columns
    schema = StructType([*docs.schema, *StructType.fromDDL("n_words long, n_removed long, kept_text string")])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_parts(batches, text):
            yield pa.RecordBatch.from_arrays(
                [*(part.column(name) for name in plain), *_without(part.column(text), part.column("__starts"), part.column("__stops"))],
                names=schema.names)

    return joined.mapInArrow(cut, schema)


def _without(texts: pa.Array, starts: pa.Array, stops: pa.Array) -> list[pa.Array]:
    """Numbers of all and of removed words, and the texts of the other words."""
    _, offsets, begins, ends = hash_words(texts, WHITE_SPACE, AS_IT_IS)
    change = np.zeros(len(begins) + 1, np.int64)
    for places, step in ((starts, 1), (stops, -1)):
        row = np.repeat(np.arange(len(texts)), places.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        np.add.at(change, offsets[row] + places.flatten().to_numpy(zero_copy_only=False), step)
    gone = np.cumsum(change)[:-1] > 0
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))[~gone]
    begins, lengths = begins[~gone], (ends - begins)[~gone]
    kept = np.bincount(text, minlength=len(texts))

    # Every kept word with the space behind it; the last word of a text has none.
    places = np.concatenate([[0], np.cumsum(lengths + 1)])
    spaced = np.full(places[-1], 0x20, np.uint8)
    inside = np.ones(places[-1], bool)
    inside[places[1:] - 1] = False
    spaced[inside] = utf8(texts)[0][_ranges(begins, lengths)]
    until = np.concatenate([[0], np.cumsum(kept)])
    final = places[until[1:]][kept > 0] - 1
    spaced = np.delete(spaced, final)
    borders = places[until] - np.concatenate([[0], np.cumsum(kept > 0)])
    whole = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(borders.astype(np.int64)), pa.py_buffer(spaced)])
    sizes = np.diff(offsets)
    return [pa.array(sizes.astype(np.int64)), pa.array((sizes - kept).astype(np.int64)), whole.cast(pa.string())]

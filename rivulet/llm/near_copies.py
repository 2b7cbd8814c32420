"""Near copies by a chosen-path similarity join on word shingles.

A document is the set of its runs of five words. In each of ``RUNS`` runs every
set chooses one of its shingles by a random order of all shingles; two sets of
Jaccard similarity J choose the same one with probability J, so at 0.8 all runs
miss a pair once in fifteen thousand. Documents with the same choice share a
bucket. Large buckets are split further by the same rule, on values sampled
from a sketch of each set, until they are small or no longer shrink, which
means that their members are alike.

Small buckets are compared by brute force on the sketches. What may be similar
forms candidate groups, in which all pairs are compared exactly, in blocks.
Documents with equal shingles are joined as one, so copies add no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.words import NOT_ALPHANUMERIC, hash_words, in_parts, mix, release_memory, shingles
from rivulet.session import cut_lineage

WIDTH = 5
RUNS = 6
SKETCH = 128
#: Buckets up to this size are compared by brute force.
SMALL = 1000
LEVELS = 3
#: Documents whose pairs one task compares exactly.
BLOCK = 2000
#: How far below the threshold a sketch's estimate may lie: three standard deviations.
MARGIN = 0.11

_ODD = np.random.default_rng(5).integers(1 << 62, size=RUNS + SKETCH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text in ascending order, and their offsets."""
    grams, offsets = shingles(*hash_words(texts, NOT_ALPHANUMERIC)[:2], WIDTH)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Key of the whole set, chosen shingles and sketch of each document that has words."""
    for batch in in_parts(batches, "text"):
        grams, offsets = _sets(batch.column("text"))
        filled = np.flatnonzero(np.diff(offsets))
        starts = offsets[filled]
        if not len(filled):
            continue
        keys = np.stack([np.add.reduceat(grams * odd ^ (grams >> np.uint64(31)), starts) for odd in _ODD[:2]], 1)
        chosen = np.stack([mix(np.minimum.reduceat(grams * odd, starts) + np.uint64(i))
                           for i, odd in enumerate(_ODD[:RUNS])], 1)
        short = (grams >> np.uint64(32)).astype(np.uint32)
        sketch = np.stack([np.minimum.reduceat(short * odd.astype(np.uint32), starts).astype(np.uint8)
                           for odd in _ODD[RUNS:]], 1)
        binary = lambda rows: pa.array([row.tobytes() for row in rows], pa.binary())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(pa.array(filled)), binary(keys), pa.array(list(chosen.astype(np.int64)), pa.list_(pa.int64())),
             binary(sketch)], names=["id", "key", "paths", "sketch"])


def key_runs(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """The rows of each key, from batches in which equal keys follow each other."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(column).to_numpy(zero_copy_only=False)
        if not len(keys):
            continue
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        if held and held[0].column(column)[0].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        for start, stop in zip(cuts, cuts[1:], strict=False):
            if start:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, stop - start))
    if held:
        yield pa.Table.from_batches(held)
        held = []
    release_memory()


def _groups(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the smallest row that it is connected with."""
    label = np.arange(len(linked))
    linked = linked | np.eye(len(linked), dtype=bool)
    while True:
        least = np.where(linked, label[None, :], len(label)).min(axis=1)
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _candidates(least: float):
    """Links from each bucket's documents to one of those that they may be similar to."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in key_runs(batches, "path"):
            ids = bucket.column("id").to_numpy()
            sketch = np.frombuffer(b"".join(bucket.column("sketch").to_pylist()), np.uint8).reshape(len(ids), -1)
            order = np.argsort(ids)
            ids, sketch = ids[order], sketch[order]
            if len(ids) <= SMALL:
                alike = np.concatenate([(sketch[i:i + 64, None] == sketch[None]).mean(axis=2) for i in range(0, len(ids), 64)])
                label = _groups(alike >= least)
            else:
                # All documents close to a centre leave with it. Whatever is similar to one of them is, by the triangle
                # inequality for Jaccard distance, not far from the centre either and joins its group.
                label = left = np.arange(len(ids))
                while len(left) and label.any():
                    alike = (sketch == sketch[left[0]]).mean(axis=1)
                    near = label[alike >= 2 * least - 1]
                    label = np.where(np.isin(label, near), near.min(), label)
                    left = left[1:][alike[left[1:]] < least]
            linked = label != np.arange(len(ids))
            if linked.any():
                yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[label[linked]])], names=["a", "b"])

    return link


def connected(links: DataFrame) -> DataFrame:
    """(id, label) with the smallest id of each connected component of links (a, b).

    Alternates two steps until nothing changes: every id's larger, then its
    smaller neighbours are linked to the smallest of its neighbourhood.
    """
    pairs = cut_lineage(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                                                   F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("p"))
        pairs = cut_lineage(smaller.select("p.*").where("a != b").distinct())
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return pairs.select(F.col("a").alias("id"), F.col("b").alias("label")).unionByName(
                pairs.select(F.col("b").alias("id"), F.col("b").alias("label")).distinct())
        before = now


def _compare(threshold: float):
    """Exact comparison of all pairs of a block, or of two blocks, of a candidate group."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in key_runs(batches, "task"):
            ids, copies, side = (block.column(c).to_numpy() for c in ("id", "copies", "side"))
            sets = [np.frombuffer(x, np.uint64) for x in block.column("set").to_pylist()]
            sizes = np.array([len(x) for x in sets])
            owner = np.repeat(np.arange(len(sets)), sizes)
            _, gram, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
            shared = counts[gram] > 1
            column = (np.cumsum(counts > 1) - 1)[gram[shared]]
            owner = owner[shared]
            order = np.argsort(column, kind="stable")
            column, owner = column[order], owner[order]
            common = np.zeros((len(sets), len(sets)), np.float32)
            for start in range(0, int(column.max(initial=-1)) + 1, 1024):
                low, high = np.searchsorted(column, [start, start + 1024])
                part = np.zeros((len(sets), 1024), np.float32)
                part[owner[low:high], column[low:high] - start] = 1
                common += part @ part.T
            alike = common >= threshold * (sizes[:, None] + sizes[None] - common) - 1e-3
            np.fill_diagonal(alike, False)
            if side.any():  # two blocks: pairs within each are another task's
                alike &= side[:, None] != side[None]
            some = alike.any(axis=1)
            if some.any():
                order = np.argsort(ids)
                label = np.empty(len(ids), ids.dtype)
                label[order] = ids[order][_groups(alike[np.ix_(order, order)])]
                yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(label[some]), pa.array((alike @ copies)[some].astype(np.int64))],
                                                 names=["a", "b", "links"])

    return compare


def _attach_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches, "text"):
        grams, offsets = _sets(batch.column("text"))
        sets = pa.array([grams[a:b].tobytes() for a, b in zip(offsets, offsets[1:], strict=False)], pa.binary())
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "label", "copies")), sets],
                                         names=["id", "label", "copies", "set"])


def near_copies(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", threshold: float = 0.8) -> DataFrame:
    """Class and number of links of each document.

    Returns doc_id, class_id (the smallest id of all documents connected by
    links) and links (the number of other documents whose shingles have at
    least ``threshold`` Jaccard similarity), for integer ids. Documents without
    words, such as null and empty texts, have no links. Rows that repeat an id
    with the same text count as copies. Other columns are ignored.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    signed = cut_lineage(docs.mapInArrow(_signatures, "id long, key binary, paths array<long>, sketch binary"))
    sets = cut_lineage(signed.groupBy("key").agg(F.min("id").alias("id"), F.count("*").alias("copies"),
                                                 F.min(F.struct("paths", "sketch")).alias("s")).select("id", "key", "copies", "s.*"))

    # Split buckets until they are small, or hold most of the bucket that they came from.
    sketches = sets.select("id", "sketch")
    rows = sets.select("id", F.explode("paths").alias("path"), F.lit(0).cast("long").alias("parent"))
    ready = []
    for level in range(LEVELS + 1):
        sizes = rows.groupBy("path").agg(F.count("*").alias("size")).where("size > 1")
        rows = cut_lineage(rows.join(sizes, "path"))
        large = (F.col("size") > SMALL) & (2 * F.col("size") < F.when(F.col("parent") > 0, F.col("parent")).otherwise(1 << 62))
        if level == LEVELS or not rows.where(large).limit(1).count():
            ready.append(rows.select("id", "path"))
            break
        ready.append(rows.where(~large).select("id", "path"))
        places = F.array(*(F.lit(level * RUNS + i + 1) for i in range(RUNS)))
        rows = (rows.where(large).join(sketches, "id")
                .select("id", F.explode(F.transform(places, lambda at: F.xxhash64("path", at, F.substring("sketch", at, F.lit(1))))).alias("path"),
                        F.col("size").alias("parent")))
    buckets = ready[0]
    for more in ready[1:]:
        buckets = buckets.unionByName(more)
    maybe = (buckets.join(sketches, "id").repartition("path").sortWithinPartitions("path")
             .mapInArrow(_candidates(threshold - MARGIN), "a long, b long"))
    groups = connected(maybe)

    # Compare the pairs of each group exactly, in one task or, for large groups, one for each pair of blocks.
    blocks = groups.groupBy("label").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = cut_lineage(groups.join(sets.select("id", "copies"), "id").join(docs, "id").dropDuplicates(["id"])
                          .select("id", "label", "copies", "text").mapInArrow(_attach_sets, "id long, label long, copies long, set binary"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    tasks = (members.join(blocks, "label").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("id", "copies", "set", F.signum(F.col("own") - F.col("other")).cast("int").alias("side"),
                     F.xxhash64("label", F.least("own", "other"), F.greatest("own", "other")).alias("task")))
    linked = cut_lineage(tasks.repartition("task").sortWithinPartitions("task").mapInArrow(_compare(threshold), "a long, b long, links long"))
    classes = connected(linked.select("a", "b"))
    links = linked.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    found = (sets.select("id", "key", "copies").join(classes, "id", "left").join(links, "id", "left")
             .select("key", F.coalesce("label", "id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    classed = signed.select("id", "key").join(found, "key").select("id", "class_id", "links")
    wordless = docs.select("id").join(signed.select("id"), "id", "left_anti")
    return classed.unionByName(wordless.select("id", F.col("id").alias("class_id"), F.lit(0).cast("long").alias("links"))) \
        .withColumnRenamed("id", "doc_id")

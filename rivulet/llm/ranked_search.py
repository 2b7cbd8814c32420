"""Rank documents for many queries with a pipeline over the owners of terms.

The inverted index is divided by term: each owner holds the whole posting
lists of its terms. A bundle of queries visits the owners one after the other
and carries its accumulators along, the scores that documents have reached so
far. Each owner adds the integer contributions of its terms to them; after the
last one, the best documents of every query are selected.

Owners hold terms of similar frequency, rare ones first. Accumulators stay
sparse while a bundle passes the owners of rare terms; the frequent terms,
which reach nearly every document, come last, where only the best are kept.

Posting lists and accumulators are cut into blocks of documents, so no task
holds a whole list or all documents of a query. Scores are sums of integers and
don't depend on where blocks were cut.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from rivulet.llm.words import NOT_ALPHANUMERIC, hash_words, in_parts
from rivulet.session import new_output_dir

#: Documents of a block. With BUNDLE it bounds the accumulators of a task, which are dense while it adds to them.
BLOCK_DOCS = 4096
#: Queries that travel together.
BUNDLE = 256
#: Bytes of query text whose terms every task knows at once; more text is searched in several passes.
QUERY_BYTES = 8 << 20
#: Largest share of the documents that may hold a term of each owner but the last.
OWNER_SHARES = (1 / 64, 1 / 8)
#: Stands for a null id, which sorts last.
NO_ID = np.iinfo(np.int64).max

INDEX = "block long, term int, docs array<int>, counts array<int>, ids array<long>"
CARRIED = "block long, bundle int, ids array<long>, norms array<long>, queries array<int>, docs array<int>, scores array<long>"


def build_index(docs: DataFrame, terms: np.ndarray, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Posting lists of ``terms`` (sorted hashes), cut into blocks of documents.

    A row holds the documents of one block that have a term, by their place in
    the block, and how often they have it. The row of term -1 lists the block's
    documents: their ids, and their numbers of terms in ``counts``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, block = shared.value, TaskContext.get().partitionId() << 32
        places = pa.list_(pa.int32())
        for part in in_parts(batches, "text"):
            for start in range(0, part.num_rows, BLOCK_DOCS):
                rows = part.slice(start, BLOCK_DOCS)
                hashes, offsets, *_ = hash_words(rows.column("text"), NOT_ALPHANUMERIC)
                sizes = np.diff(offsets)
                found = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
                known = terms[found] == hashes
                # Term and document as one number, so that equal pairs are counted by one sort.
                pairs, counts = np.unique(found[known] * BLOCK_DOCS + np.repeat(np.arange(len(sizes)), sizes)[known],
                                          return_counts=True)
                term, first = np.unique(pairs // BLOCK_DOCS, return_index=True)
                borders = pa.array(np.append(first, len(pairs)), pa.int32())
                lists = [pa.ListArray.from_arrays(borders, pa.array(x, pa.int32())) for x in (pairs % BLOCK_DOCS, counts)]
                arrays = [[pa.array(np.full(len(term), block)), pa.array(term, pa.int32()), *lists,
                           pa.nulls(len(term), pa.list_(pa.int64()))],
                          [pa.array([block]), pa.array([-1], pa.int32()), pa.array([None], places), pa.array([sizes], places),
                           pa.array([rows.column("id").fill_null(NO_ID).to_numpy()], pa.list_(pa.int64()))]]
                for columns in arrays:
                    yield pa.RecordBatch.from_arrays(columns, names=["block", "term", "docs", "counts", "ids"])
                block += 1

    return docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(index, INDEX)


def _flat(table: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    """Values of a list column, one list after the other, and the lists' borders."""
    column = table.column(name).combine_chunks()
    column = column if isinstance(column, pa.Array) else pa.concat_arrays(column.chunks)
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)


def _best(scores: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``most`` highest scores above 0 of each row, equal ones by smaller id."""
    rows, columns = [], []
    for row, line in enumerate(scores):
        some = np.flatnonzero(line)
        if len(some) > most:
            some = some[line[some] >= np.partition(line[some], -most)[-most]]
            some = some[np.lexsort((ids[some], -line[some]))][:most]
        rows.append(np.full(len(some), row))
        columns.append(some)
    return np.concatenate(rows), np.concatenate(columns)


def _visit(bundles: DataFrame, postings: DataFrame, asked, most: int | None) -> DataFrame:
    """Add an owner's contributions to the accumulators of all bundles.

    ``asked`` is a broadcast pair: the queries that have each term, one term
    after the other, and the borders between terms. With ``most``, only that
    many best documents of each query stay in a block.
    """

    def add(carried: pa.Table, lists: pa.Table) -> pa.Table:
        queries_of, borders = asked.value
        bundle = carried.column("bundle")[0].as_py()
        ids, norms, queries, docs, values = (_flat(carried, x)[0] for x in ("ids", "norms", "queries", "docs", "scores"))
        scores = np.zeros((BUNDLE, len(ids)), np.int64)
        scores[queries, docs] = values
        places, ends = _flat(lists, "docs")
        counts = _flat(lists, "counts")[0].astype(np.int64)
        shares = (1_000_000_000 * counts) // (1000 * counts + 8 * norms[places])
        for i, (term, weight) in enumerate(zip(lists.column("term").to_pylist(), lists.column("weight").to_pylist(), strict=True)):
            own = queries_of[borders[term]:borders[term + 1]]
            own = own[own // BUNDLE == bundle] % BUNDLE
            part = slice(ends[i], ends[i + 1])
            scores[np.ix_(own, places[part])] += weight * shares[part]
        queries, docs = np.nonzero(scores) if most is None else _best(scores, ids, most)
        lists = [pa.array([x], pa.list_(kind)) for x, kind in (
            (ids, pa.int64()), (norms, pa.int64()), (queries.astype(np.int32), pa.int32()), (docs.astype(np.int32), pa.int32()),
            (scores[queries, docs], pa.int64()))]
        return pa.Table.from_arrays([carried.column("block").slice(0, 1), carried.column("bundle").slice(0, 1), *lists],
                                    names=["block", "bundle", "ids", "norms", "queries", "docs", "scores"])

    return bundles.groupBy("block", "bundle").cogroup(postings.groupBy("block", "bundle")).applyInArrow(add, CARRIED)


def _search_part(docs: DataFrame, queries: list, most: int, doc_id: str, text: str) -> DataFrame | None:
    """The best documents of a bounded number of queries, as ``query, doc_id, score, rank``."""
    spark = docs.sparkSession
    hashes, offsets, *_ = hash_words(pa.array([q.text for q in queries], pa.string()), NOT_ALPHANUMERIC)
    terms, codes = np.unique(hashes, return_inverse=True)
    if not len(terms):
        return None
    pairs = np.unique(codes * len(queries) + np.repeat(np.arange(len(queries)), np.diff(offsets)))  # a query asks once for a term
    queries_of, borders = pairs % len(queries), np.searchsorted(pairs // len(queries), np.arange(len(terms) + 1))

    folder = new_output_dir(spark, "posting-lists")
    build_index(docs, terms, doc_id=doc_id, text=text).write.parquet(folder)
    blocks = spark.read.parquet(folder).where("term = -1")
    lists = spark.read.parquet(folder).where("term >= 0")
    total, length = blocks.select(F.explode("counts").alias("n")).where("n > 0").agg(F.count("n"), F.sum("n")).first()
    if not total:
        return None
    weights = []
    for row in lists.groupBy("term").agg(F.sum(F.size("docs")).alias("df")).collect():  # at most one row for each term asked
        weight = math.floor(1000 * math.log((2 * total + 2) / (2 * row.df + 1)))
        owner = sum(row.df > share * total for share in OWNER_SHARES)
        bundles = np.unique(queries_of[borders[row.term]:borders[row.term + 1]] // BUNDLE).tolist()
        weights.append((row.term, weight, owner, bundles))
    if not weights:
        return None
    weights = spark.createDataFrame(weights, "term int, weight long, owner int, bundles array<int>")
    lists = lists.join(F.broadcast(weights), "term").select("block", F.explode("bundles").alias("bundle"), "owner", "term", "weight", "docs", "counts")

    none = [F.array().cast(f"array<{kind}>").alias(name) for name, kind in (("queries", "int"), ("docs", "int"), ("scores", "long"))]
    carried = blocks.select(
        "block", F.explode(F.sequence(F.lit(0), F.lit((len(queries) - 1) // BUNDLE))).alias("bundle"), "ids",
        F.expr(f"transform(counts, n -> 10L + (90L * n * {total}L) div {length}L)").alias("norms"), *none)
    asked = spark.sparkContext.broadcast((queries_of, borders))
    for owner in range(len(OWNER_SHARES) + 1):
        last = owner == len(OWNER_SHARES)
        carried = _visit(carried, lists.where(F.col("owner") == owner).drop("owner"), asked, most if last else None)

    hit = carried.select("bundle", "ids", F.explode(F.arrays_zip("queries", "docs", "scores")).alias("hit"))
    hit = hit.select((F.col("bundle") * BUNDLE + F.col("hit.queries")).alias("query"), F.col("ids")[F.col("hit.docs")].alias("doc_id"),
                     F.col("hit.scores").alias("score"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return hit.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def search(docs: DataFrame, queries: DataFrame, most: int = 10, *, doc_id: str = "doc_id", text: str = "text",
           query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``most`` highest-scoring documents of each query: ``query_id, rank, doc_id, score``.

    Terms are runs of ASCII letters, digits and all other characters beyond
    ASCII, with A-Z in lower case. A term that few documents hold counts most;
    its repetitions count less and less, and less in long documents. Only
    scores above 0 are listed, equal scores by ascending id.

    Null and empty texts have no terms and are never found; null and empty
    queries find nothing. Queries that share an id are answered one by one, and
    so are documents that share one. A null document id sorts last and is
    returned as null. Other columns are ignored.
    """
    queries = queries.select(F.col(query_id).alias("id"), F.coalesce(query_text, F.lit("")).alias("text"))
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // QUERY_BYTES + 1
    names = StructType([StructField("query", IntegerType()), StructField(query_id, queries.schema["id"].dataType)])
    found = []
    for i in range(passes):
        rows = queries.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == i).collect()  # about QUERY_BYTES of text
        part = _search_part(docs, rows, most, doc_id, text) if rows else None
        if part is not None:
            ids = docs.sparkSession.createDataFrame([(n, row.id) for n, row in enumerate(rows)], names)
            found.append(part.join(F.broadcast(ids), "query").select(
                query_id, "rank", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "score"))
    if not found:
        return docs.sparkSession.createDataFrame([], StructType([names[1], *StructType.fromDDL("rank int, doc_id long, score long")]))
    return reduce(DataFrame.unionAll, found)

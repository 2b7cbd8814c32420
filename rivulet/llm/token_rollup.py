"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A batch of changes holds texts with sign 1 (added) or -1 (removed); a revised
text is removed in its old and added in its new form. ``commit`` counts the
batch's tokens, sums them per group and stores only these sums. Totals are the
sums over all committed batches, so no stored row is ever rewritten.

A batch counts once, however often it is committed. Each attempt writes its
sums under a name of its own and is then entered in the list of commits; only
the first attempt in that list counts for a batch, and what failed or repeated
attempts left behind is never read.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rivulet.llm.words import in_parts

GROUP = ("source", "lang", "tokenizer")
#: Splits text for the rank files, before bytes are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SUMS = "source string, lang string, tokenizer string, texts long, tokens long, attempt string"
COMMITS = "batch string, attempt string, committed_at timestamp"


def load_tokenizer(version: str, folder: str | None = None):
    """The byte-pair tokenizer of a rank file; by default from the folder in TOKENIZER_DIR."""
    import tiktoken

    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{version}.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(version, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def count_tokens(texts: DataFrame, version: str, *, text: str = "text", folder: str | None = None) -> DataFrame:
    """Replace the text by ``tokens``, its number of tokens; null has none."""
    texts = texts.drop("tokens") if text != "tokens" else texts
    kept = [c for c in texts.columns if c != text]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(version, folder)
        for batch in in_parts(batches, text):
            tokens = [len(tokenizer.encode_ordinary(x or "")) for x in batch.column(text).to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(tokens, pa.int64())], names=[*kept, "tokens"])

    return texts.mapInArrow(count, StructType([*texts.select(*kept).schema, StructField("tokens", LongType())]))


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)  # nothing was committed yet


def committed(spark: SparkSession, path: str) -> DataFrame:
    """The attempt that counts for each batch: the first, or of equally early ones the smallest name."""
    first = Window.partitionBy("batch").orderBy("committed_at", "attempt")
    return (_read(spark, f"{path}/commits", COMMITS).withColumn("place", F.row_number().over(first))
            .where("place = 1").drop("place"))


def commit(changes: DataFrame, path: str, batch: str, version: str, *, text: str = "text", sign: str = "sign",
           source: str = "source", lang: str = "lang", tokens: str | None = None, folder: str | None = None) -> bool:
    """Add a batch of signed texts to the totals in ``path``; False if it was committed before.

    ``version`` names the tokenizer's rank file. Null sources and languages are
    groups of their own, rows without a sign count as added, and an empty batch
    is committed without sums. Other columns are ignored. ``tokens`` names a
    column of texts counted before, which then need not be in ``changes``.
    """
    spark = changes.sparkSession
    if committed(spark, path).where(F.col("batch") == batch).count():
        return False
    attempt = uuid.uuid4().hex
    changes = changes.select(F.col(source).alias("source"), F.col(lang).alias("lang"),
                             F.coalesce(sign, F.lit(1)).cast("long").alias("sign"),
                             F.col(tokens).alias("tokens") if tokens else F.col(text).alias("text"))
    ((changes if tokens else count_tokens(changes, version, folder=folder))
     .groupBy("source", "lang", F.lit(version).alias("tokenizer"))
     .agg(F.sum("sign").alias("texts"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
     .withColumn("attempt", F.lit(attempt)).write.mode("append").parquet(f"{path}/sums"))
    (spark.range(1).select(F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"), F.current_timestamp().alias("committed_at"))
     .coalesce(1).write.mode("append").parquet(f"{path}/commits"))
    return True


def totals(spark: SparkSession, path: str) -> DataFrame:
    """Texts and tokens of each group that still has any."""
    return (_read(spark, f"{path}/sums", SUMS).join(committed(spark, path), "attempt", "left_semi")
            .groupBy(*GROUP).agg(F.sum("texts").alias("texts"), F.sum("tokens").alias("tokens"))
            .where("texts != 0 or tokens != 0"))

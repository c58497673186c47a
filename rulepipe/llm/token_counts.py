"""Token counts through a cache keyed by content and tokenizer.

The cache is a Parquet folder of (tokenizer, content, n_tokens), where both keys are SHA-256 digests.
Only distinct contents that the cache lacks for this tokenizer are encoded; their counts are appended.
"""

from __future__ import annotations

import hashlib
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from rulepipe.llm.arrays import map_texts
from rulepipe.llm.tokens import count_tokens
from rulepipe.storage import run_folder

CACHE_SCHEMA = "tokenizer string, content string, n_tokens bigint"


def tokenizer_version(path: str) -> str:
    """The digest of a tokenizer file: any change to it makes all cached counts misses."""
    return hashlib.sha256(Path(path).read_bytes()).hexdigest()


def normalised(text: Column) -> Column:
    """The text that is encoded and digested: null counts as empty."""
    return F.coalesce(text, F.lit(""))


def read_cache(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """Counts of one tokenizer; none if the cache does not exist yet. A repeated entry counts once."""
    try:
        stored = spark.read.schema(CACHE_SCHEMA).parquet(cache)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        stored = spark.createDataFrame([], CACHE_SCHEMA)
    return stored.where(F.col("tokenizer") == version).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def count_document_tokens(documents: DataFrame, tokenizer: str, cache: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of every document; null texts count as empty.

    `tokenizer` is the path of a `tokenizers` file and `cache` a folder that all executors share. The
    misses are first listed by digest alone. If they are few, Spark sends that list to the documents,
    and no text is moved; otherwise the texts meet it by document id.
    """
    spark = documents.sparkSession
    version = tokenizer_version(tokenizer)
    keyed = documents.select(F.col(doc_id).alias("doc_id"), normalised(F.col(text)).alias("text")).withColumn("content", F.sha2("text", 256))
    listed = run_folder(spark, "token-count-misses")
    distinct = keyed.groupBy("content").agg(F.min("doc_id").alias("doc_id"))
    distinct.join(read_cache(spark, cache, version), "content", "left_anti").write.parquet(listed)

    missing = spark.read.parquet(listed).toDF("missing", "example")
    misses = keyed.join(missing, (F.col("content") == F.col("missing")) & F.col("doc_id").eqNullSafe(F.col("example")), "left_semi")
    counted = map_texts(misses, lambda texts: [count_tokens(texts, tokenizer)], [StructField("n_tokens", LongType())], keep=["content"])
    counted.dropDuplicates(["content"]).select(F.lit(version).alias("tokenizer"), "content", "n_tokens").write.mode("append").parquet(cache)

    sized = keyed.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "content")
    return sized.join(read_cache(spark, cache, version), "content", "left").select("doc_id", "n_bytes", "n_tokens")

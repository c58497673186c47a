"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, documents, folder), where `folder` holds the labels and the benchmark, and works
on all documents that the stage before it kept. `run` writes every stage as Parquet to the shared
checkpoint folder, so a lost executor costs the work of one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulepipe.llm import decontaminate, near_duplicates, packing, repeated_text, toxicity
from rulepipe.llm.queries import TOXICITY_CUT
from rulepipe.storage import run_folder


def drop_toxic(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that are not toxic, by a model learned from two thirds of the labels."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    learned_from = F.crc32(F.col("doc_id").cast("string")) % 3 != 1
    model = toxicity.train(documents, labels, "toxic", use=learned_from)
    # a column that already has the score's name is set aside meanwhile
    aside = {c: f"own {c}" for c in documents.columns if c.lower() == "toxicity"}
    held = documents.withColumnsRenamed(aside)
    clean = toxicity.score_toxicity(held, model, keep=held.columns).where(F.col("toxicity") < TOXICITY_CUT)
    return clean.select(*[F.col(aside.get(c, c)).alias(c) for c in documents.columns])


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """One document of every class of near-duplicates."""
    return near_duplicates.drop_near_duplicates(documents)


def drop_repeated_text(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages that earlier ones have."""
    cut = repeated_text.drop_repeated(documents)
    return cut.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))


def drop_contaminated(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth comes from the benchmark."""
    return decontaminate.remove_contaminated(documents, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in sequences, one row per piece of a document."""
    return packing.pack(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_text", drop_repeated_text),
    ("benchmark", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed sequences."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    written = run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, documents, folder).write.parquet(f"{written}/{name}")
        documents = spark.read.parquet(f"{written}/{name}")
    return documents

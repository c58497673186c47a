"""The text operators over a folder of Parquet tables, as ready-to-run queries.

Each takes (spark, folder), works on every whole text of `documents` and returns one row per document,
or per piece of one. Tokenizer files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulepipe.llm import alignment, decontaminate, filter_audit, language, licenses, line_dedup, near_duplicates, packing, quality_model, quality_rules, repeated_text, token_counts, toxicity
from rulepipe.storage import run_folder

#: Documents of more tokens do not fit the context of the models that are trained on them.
CONTEXT_TOKENS = 2048
QUALITY_CUT = 0.3
TOXICITY_CUT = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _remainder(parts: int) -> Column:
    """A document's share for held-out tests: the checksum of its id, modulo the number of parts."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the first with the same words and the first of its class of near-duplicates."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of the benchmark, and which items they come from."""
    found = decontaminate.benchmark_spans(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    items = F.sha2(F.concat_ws(",", F.array_sort("items")), 256)
    return decontaminate.contamination(found).select("doc_id", "n_words", "n_hit", "n_items", items.alias("items_sha256"), "contaminated", "spans")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document earlier documents already have, and a digest of what remains."""
    cut = repeated_text.cut_repeated(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a model's context; starts with an empty cache."""
    cache = run_folder(spark, "token-counts")
    counted = token_counts.count_document_tokens(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), cache)
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is of good quality, learned from four fifths of the labels."""
    documents = _table(spark, folder, "documents")
    model = quality_model.train(documents, _table(spark, folder, "labels"), "quality", use=_remainder(5) != 0)
    scored = quality_model.score_quality(documents, model)
    return scored.select("doc_id", (_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= QUALITY_CUT).cast("int").alias("predicted"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, by profiles learned from three quarters of them."""
    documents = _table(spark, folder, "documents")
    profiles = language.learn_profiles(documents.where(_remainder(4) != 2))
    found = language.identify_language(documents, profiles)
    return found.select("doc_id", (_remainder(4) == 2).alias("held_out"), F.col("language").alias("lang_pred"), "score")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in each document."""
    found = licenses.license_matches(_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").alias("first_word"),
        F.array_max("places").alias("last_word"),
        F.concat_ws(",", "phrase_labels").alias("base_labels"),
        F.concat_ws(",", F.array_sort(F.array_union("phrase_labels", "notice_labels"))).alias("labels"),
        "score",
    )


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The rule ledger of all documents, judged by the base policy and by the current one."""
    ledger = quality_rules.rule_ledger(_table(spark, folder, "documents"))
    base = quality_rules.passes(quality_rules.BASE_POLICY)
    return ledger.select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        (~base).alias("base_failed"),
        (base & quality_rules.passes(quality_rules.DEFAULT_POLICY)).alias("kept"),
        "failures",
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is toxic, learned from two thirds of the labels."""
    documents = _table(spark, folder, "documents")
    model = toxicity.train(documents, _table(spark, folder, "labels"), "toxic", use=_remainder(3) != 1)
    scored = toxicity.score_toxicity(documents, model)
    return scored.select("doc_id", (_remainder(3) == 1).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXICITY_CUT).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    packed = packing.pack(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five filters removes per language, for every order of the filters and every step."""
    return filter_audit.audit_filters(spark, f"{folder}/documents.parquet", _table(spark, folder, "labels"))


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each document, how many of them go because other documents have them too, and a digest of the rest."""
    cut = line_dedup.drop_repeated_lines(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in each document."""
    return alignment.align_tokens(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))

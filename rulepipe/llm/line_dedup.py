"""Drop lines that many documents share, such as menus, notices and footers.

Two lines are the same if they agree without white space around them and without ASCII case. All work
is done by Spark's own functions: lines are exploded to fingerprints, counted per fingerprint, and each
document gets the positions of its dropped lines, from which its text is put together again. Only
fingerprints are grouped and joined by line, so a line that a third of all documents share moves no text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulepipe.storage import run_folder

MIN_CHARS = 40
MIN_DOCUMENTS = 5
_BLANKS = " \t\n\x0b\f\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _lines(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n")


def line_key(line: Column, min_chars: int) -> Column:
    """A digest of the line as it is compared; null for lines of fewer characters.

    As text, since Spark finds distinct texts of an array by hash, but distinct binaries by comparing all.
    """
    bare = F.btrim(line, F.lit(_BLANKS))
    folded = F.translate(bare, _UPPER, _UPPER.lower())
    return F.when(F.char_length(bare) >= min_chars, F.md5(folded))


def repeated_lines(documents: DataFrame, doc_id: str, text: str, min_chars: int, min_documents: int) -> DataFrame:
    """(line, keeper): fingerprints found in at least `min_documents` documents, with the largest id that has them."""
    distinct = F.array_distinct(F.transform(_lines(text), lambda line: line_key(line, min_chars)))
    found = documents.select(F.col(doc_id).alias("id"), F.explode(distinct).alias("line")).where("line IS NOT NULL").withColumn("line", F.unhex("line"))
    counted = found.groupBy("line").agg(F.count("*").alias("documents"), F.max("id").alias("keeper"))
    return counted.where(F.col("documents") >= min_documents).select("line", "keeper")


def drop_repeated_lines(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """(doc_id, n_lines, n_dropped, kept) of every document, kept being the remaining lines.

    A line of at least `min_chars` characters that at least `min_documents` documents have stays only in
    the one with the largest id, every time it stands there. A null text is one empty line. Rows that
    repeat an id count as documents of their own, and all of them keep what that id keeps. A document
    without an id comes before all others.
    """
    spark = documents.sparkSession
    # read back from files, the shared lines are a join side of known size, and the other side can be split
    written = run_folder(spark, "repeated-lines")
    repeated_lines(documents, doc_id, text, min_chars, min_documents).write.parquet(written)
    repeated = spark.read.parquet(written)

    # the text's hash tells rows with one id apart
    row = [F.col(doc_id).alias("id"), F.xxhash64(text).alias("content")]
    keys = F.transform(_lines(text), lambda line: line_key(line, min_chars))
    placed = documents.select(*row, F.posexplode(keys).alias("position", "line")).where("line IS NOT NULL").withColumn("line", F.unhex("line"))
    dropped = placed.join(repeated, "line").where(~F.col("id").eqNullSafe(F.col("keeper")))
    positions = dropped.groupBy("id", "content").agg(F.collect_set("position").alias("dropped"))

    rows = documents.select(*row, _lines(text).alias("lines"))
    same = rows["id"].eqNullSafe(positions["id"]) & (rows["content"] == positions["content"])
    joined = rows.join(positions, same, "left").select(rows["id"], "lines", F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    return joined.select(
        F.col("id").alias("doc_id"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size("dropped").cast("long").alias("n_dropped"),
        F.array_join(F.transform(left, lambda at: F.get("lines", at)), "\n").alias("kept"),
    )

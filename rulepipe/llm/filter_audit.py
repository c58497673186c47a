"""How text filters overlap: what each removes in every order in which they could run.

The files of a folder of documents are taken in as a stream that ends when all are read. A document is
reduced to the filters that it fails; whether an earlier document has the same text is only known in the
end. So the stream keeps the least id of every text as state. When a smaller id arrives, the document
that was counted as the first one is taken back from its counter and counted anew as a copy. Each
micro-batch writes the changes of the counters under its number, so one that is run again after a
failure replaces its own changes.

All orders of the filters are then read off the counters, which are few.
"""

from __future__ import annotations

import itertools
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import StringType, StructField

from rulepipe.llm.arrays import BYTE_VALUES, VISIBLE_BYTES, Texts, byte_class, fingerprints, map_texts, mix
from rulepipe.storage import run_folder

#: What a document fails by: too few words, too few different words, too many capitals, a symbol of code
#: or tables, the text of a document with a smaller id.
FILTERS = "ABCDE"
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITALS_PERCENT = 200, 50, 3
SYMBOLS = b"#$%&*|"
#: Bytes of files that a micro-batch takes per core. A batch costs some seconds whatever its size.
BATCH_BYTES_PER_CORE = 32 << 20
#: Texts are dealt to so many groups, each with the state of its texts; at least one per core keeps all busy.
GROUPS = 1024
#: The only store that keeps maps. It writes what a batch changed, and sets no disk aside for each of its many parts.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
#: No document of a given id comes after it.
_LAST = (1 << 63) - 1
CHANGES = "part string, fails string, good boolean, toxic boolean, n long"
_CAPITALS, _CONTINUED = byte_class((0x41, 0x5A)), byte_class((0x80, 0xBF))
_SYMBOLS = byte_class(*((x, x) for x in SYMBOLS))


def failures(texts: Texts) -> list[pa.Array]:
    """The letters of the filters that each text fails by itself."""
    spans = texts.spans(VISIBLE_BYTES)
    words = fingerprints(BYTE_VALUES[texts.data], spans.starts, spans.ends)
    _, first = np.unique(words ^ mix(spans.owners.astype(np.uint64)), return_index=True)
    distinct = np.bincount(spans.owners[first], minlength=len(texts))
    characters = texts.lengths - texts.per_text(_CONTINUED[texts.data])
    failed = (
        spans.counts < MIN_WORDS,
        100 * distinct < MIN_DISTINCT_PERCENT * spans.counts,
        100 * texts.per_text(_CAPITALS[texts.data]) > MAX_CAPITALS_PERCENT * characters,
        texts.per_text(_SYMBOLS[texts.data]) > 0,
    )
    codes = sum(x.astype(np.int64) << i for i, x in enumerate(failed))
    names = ["".join(c for i, c in enumerate(FILTERS) if code >> i & 1) for code in range(16)]
    return [pa.array(names).take(pa.array(codes))]


def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for documents with the same text and labels, so that many copies are few rows to the state."""
    for batch in batches:
        same = ["group", "content", "fails", "part", "good", "toxic"]
        found = pa.Table.from_batches([batch]).group_by(same).aggregate([("id", "min"), ("id", "count")])
        yield from found.select([*same, "id_min", "id_count"]).rename_columns([*same, "first", "n"]).combine_chunks().to_batches()


class FirstOfText(StatefulProcessor):
    """Keeps the least id of every text of a group, and puts out how the counters change."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.firsts = handle.getMapState("firsts", "content string", "id long, part string, good boolean, toxic boolean")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object) -> Iterator[pd.DataFrame]:
        changes: Counter = Counter()

        def count(part: str, fails: str, good: bool, toxic: bool, copies: int) -> None:
            """`copies` more documents are copies; below 0, so many that counted as copies are first ones."""
            changes[part, fails + "E", good, toxic] += copies
            if copies < 0:
                changes[part, fails, good, toxic] -= copies

        for frame in rows:
            for (part, fails, good, toxic), n in frame.groupby(["part", "fails", "good", "toxic"])["n"].sum().items():
                count(part, fails, bool(good), bool(toxic), int(n))
            least = frame.sort_values("first").drop_duplicates("content")
            for content, fails, part, good, toxic, first in least[["content", "fails", "part", "good", "toxic", "first"]].itertuples(index=False, name=None):
                known = self.firsts.getValue((content,))
                if known is not None and known[0] <= first:
                    continue
                count(part, fails, bool(good), bool(toxic), -1)
                if known is not None:
                    _, part_before, good_before, toxic_before = known
                    changes[part_before, fails, good_before, toxic_before] -= 1
                    changes[part_before, fails + "E", good_before, toxic_before] += 1
                self.firsts.updateValue((content,), (int(first), part, bool(good), bool(toxic)))
        yield pd.DataFrame([(*k, n) for k, n in changes.items() if n], columns=["part", "fails", "good", "toxic", "n"])

    def close(self) -> None:
        pass


def failure_counts(
    spark: SparkSession, path: str, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", part: str = "lang", batch_bytes: int | None = None
) -> DataFrame:
    """(part, fails, good, toxic, n): documents of the Parquet files at `path` by the filters that they fail and by label.

    The stream and its state are new for each call. `batch_bytes` is about what one micro-batch reads.
    """
    counters, progress = run_folder(spark, "filter-audit"), run_folder(spark, "filter-audit-progress")
    spark.createDataFrame([], CHANGES).write.parquet(f"{counters}/batch=-1")  # a table without files has counters too
    batch_bytes = batch_bytes or BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    folder, name = os.path.split(path.rstrip("/"))
    # as a pattern, the path may also name a single file
    files = spark.readStream.schema(spark.read.parquet(path).schema).option("maxBytesPerTrigger", str(batch_bytes)).parquet(f"{folder}/{{{name}}}")

    content = F.md5(F.coalesce(F.col(text), F.lit("")))
    named = files.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(_LAST)).alias("id"), content.alias("content"), F.coalesce(F.col(part), F.lit("")).alias("part"), F.col(text).alias("text"))
    judged = map_texts(named, failures, [StructField("fails", StringType())], keep=["id", "content", "part"])
    marks = labels.groupBy(F.col(doc_id).cast("long").alias("id")).agg(*(F.max(F.col(c) == 1).alias(to) for c, to in (("quality", "good"), ("toxic", "toxic"))))
    marked = judged.join(marks, "id", "left").select(
        F.pmod(F.xxhash64("content"), F.lit(GROUPS)).alias("group"), "content", "fails", "part", *(F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")), "id"
    )
    combined = marked.mapInArrow(combine, "group long, content string, fails string, part string, good boolean, toxic boolean, first long, n long")
    changes = combined.groupBy("group").transformWithStateInPandas(FirstOfText(), CHANGES, "Update", "None")

    def write(changed: DataFrame, batch: int) -> None:
        changed.groupBy("part", "fails", "good", "toxic").agg(F.sum("n").alias("n")).coalesce(1).write.mode("overwrite").parquet(f"{counters}/batch={batch}")

    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    for name, value in STATE_STORE.items():
        spark.conf.set(name, value)
    try:
        query = changes.writeStream.foreachBatch(write).outputMode("update").option("checkpointLocation", progress).trigger(availableNow=True).start()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    query.awaitTermination()
    written = spark.read.schema(f"{CHANGES}, batch long").parquet(counters)
    return written.groupBy("part", "fails", "good", "toxic").agg(F.sum("n").alias("n")).where("n > 0")


def interactions(counts: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, from the result of `failure_counts`.

    kept, removed and redundant are documents that pass all filters so far, fail this one first, or fail
    it after an earlier one; unique_fails fail no other. good_lost and toxic_lost are those of the removed
    with that label. shapley is what this filter removes in all orders together: a document is removed
    by each of its filters in an equal share of them.
    """
    orders = F.array(*(F.lit("".join(order)) for order in itertools.permutations(FILTERS)))
    steps = F.sequence(F.lit(1), F.lit(len(FILTERS)))
    each = counts.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(steps))
    here = F.contains("fails", F.substring("filter_order", F.col("step"), F.lit(1)))
    before = F.call_function("translate", "fails", F.substring("filter_order", F.lit(1), F.col("step") - 1), F.lit("")) != F.col("fails")
    n_orders = len(list(itertools.permutations(FILTERS)))

    def total(condition: object, times: object = 1) -> object:
        return F.sum(F.when(condition, F.col("n") * times).otherwise(0)).cast("long")

    return each.groupBy("part", "filter_order", "step").agg(
        total(~here & ~before).alias("kept"),
        total(here & ~before).alias("removed"),
        total(here & before).alias("redundant"),
        total(here & (F.length("fails") == 1)).alias("unique_fails"),
        total(here & ~before & F.col("good")).alias("good_lost"),
        total(here & ~before & F.col("toxic")).alias("toxic_lost"),
        total(here, F.lit(n_orders) / F.length("fails")).alias("shapley"),
    )


def audit_filters(
    spark: SparkSession, path: str, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", part: str = "lang", batch_bytes: int | None = None
) -> DataFrame:
    """What each filter removes from the documents at `path`, for every part, order and step (see `interactions`).

    A null text is an empty one, a null part an empty string. Ids are whole numbers; of documents with
    the same text and id, and of those without an id, one counts as the first and the others as copies.
    A table without rows gives no rows.
    """
    return interactions(failure_counts(spark, path, labels, doc_id, text, part, batch_bytes))

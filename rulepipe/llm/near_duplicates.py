"""Group documents whose word sequences largely agree, by weighted MinHash signatures.

A document is the multiset of its runs of five words. Its signature follows the BagMinHash scheme:
every run has Poisson processes over levels of its weight (how often it occurs), each point of a
process falls into one slot of the signature, and a slot keeps its earliest point. Two documents then
agree in a slot with the probability of their weighted Jaccard similarity.

Slots are joined to bands, and documents that share a band meet in a bucket. There they are compared
by their true multiset overlap with one leader, the document that shares most bands with others: of
many edited copies that is the original or the copy closest to it. So a bucket of any size costs one
comparison per document. Where a bucket still holds several classes, those outside the largest one are
compared with everybody else there: the runs of five words are sent to the bucket once, and shared runs
are counted by looking them up. Only links between classes leave it, never pairs that were compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField

from rulepipe.llm.arrays import BYTE_VALUES, Texts, fingerprints, lists, map_texts, mix, windows
from rulepipe.llm.components import components
from rulepipe.storage import run_folder, shared_root, working_folder

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: 24 bands of 6 slots: a pair of similarity 0.8 shares a band with a probability of 0.999.
BANDS, ROWS = 24, 6
SLOTS = BANDS * ROWS
#: Runs of words that meet in one block of a bucket, 8 bytes each; a longer document makes a longer block.
MEETING = 500_000
FIELDS = [
    StructField("content", StringType()),
    StructField("n_shingles", LongType()),
    StructField("bands", ArrayType(LongType())),
]


def shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text number and fingerprint of every run of five words; a shorter text with words is one run."""
    spans, words = texts.words()
    first, owners = windows(spans, SHINGLE_WORDS)
    short = np.flatnonzero((spans.counts > 0) & (spans.counts < SHINGLE_WORDS))
    starts = np.concatenate((first, spans.first[:-1][short]))
    ends = np.concatenate((first + SHINGLE_WORDS, spans.first[1:][short]))
    return np.concatenate((owners, short)), fingerprints(words, starts, ends)


def weighted(owners: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, key) as text, key and number of times."""
    _, chosen, counts = np.unique(keys ^ mix(owners.astype(np.uint64)), return_index=True, return_counts=True)
    return owners[chosen], keys[chosen], counts


def earliest_points(owners: np.ndarray, keys: np.ndarray, weights: np.ndarray, until: np.ndarray, least: np.ndarray) -> None:
    """Lower `least` (texts x slots) to the earliest point of each slot, of all points before until[text].

    Level 0 covers weights up to 1, level j those from 2 ** (j - 1) to 2 ** j. A level is a process of
    its own whose rate is its length, so equal levels of two texts have equal points. Where a weight
    ends inside a level, only the points below it count.
    """
    for level in range(int(weights.max(initial=1) - 1).bit_length() + 1):
        floor = (1 << level) >> 1
        within = weights > floor
        owner, seed, weight = owners[within], mix(keys[within] + np.uint64(level)), weights[within]
        length, time, limit = max(floor, 1), np.zeros(len(owner)), until[owner]
        while len(owner):
            seed = mix(seed + np.uint64(0x9E3779B97F4A7C15))
            time = time - np.log(((seed >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / length
            early = time < limit
            owner, seed, weight, time, limit = (x[early] for x in (owner, seed, weight, time, limit))
            place = mix(seed ^ np.uint64(0xD6E8FEB86659FD93))
            counts = floor + (place >> np.uint64(40)).astype(np.float64) * (length * 2.0**-24) < weight
            slot = ((place & np.uint64(0xFFFFFFFF)) * np.uint64(SLOTS)) >> np.uint64(32)
            np.minimum.at(least, (owner * SLOTS + slot.astype(np.int64))[counts], time[counts])


def signatures(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Number of shingles and signature (one float per slot) of each text; infinite without a word."""
    owners, keys = shingles(texts)
    totals = np.bincount(owners, minlength=len(texts))
    owners, keys, weights = weighted(owners, keys)
    least = np.full(len(texts) * SLOTS, np.inf)
    # a slot is still empty at this time in one of some fifty texts; those look further ahead
    until = (np.log(SLOTS) + 4) * SLOTS / np.maximum(totals, 1)
    waiting = totals > 0
    while waiting.any():
        chosen = waiting[owners]
        earliest_points(owners[chosen], keys[chosen], weights[chosen], until, least)
        waiting &= np.isinf(least.reshape(-1, SLOTS)).any(axis=1)
        until = until * 2
    return totals, least.reshape(-1, SLOTS)


def sign(texts: Texts) -> list[pa.Array | np.ndarray]:
    """FIELDS of each text: a digest of its words (of its bytes if it has none), its size and its bands."""
    spans, words = texts.words()
    by_words = [fingerprints(x, spans.first[:-1], spans.first[1:]) for x in (words, mix(words ^ np.uint64(1)))]
    by_bytes = fingerprints(BYTE_VALUES[texts.data], texts.offsets[:-1], texts.offsets[1:])
    content = [f"{a:016x}{b:016x}" if n else f"-{c:016x}" for a, b, c, n in zip(*(x.tolist() for x in (*by_words, by_bytes, spans.counts)))]
    totals, least = signatures(texts)
    slots = mix(least.view(np.uint64) + np.arange(SLOTS, dtype=np.uint64)).reshape(len(texts), BANDS, ROWS)
    bands = mix(slots.sum(axis=2, dtype=np.uint64))[totals > 0]
    return [pa.array(content, pa.string()), totals, lists(np.where(totals > 0, BANDS, 0), pa.array(bands.ravel().view(np.int64)))]


def overlap(texts: Texts, others: Texts) -> np.ndarray:
    """Weighted Jaccard similarity of each text to the other one beside it."""
    sides = []
    for side in (texts, others):
        owners, keys = shingles(side)
        values, chosen, counts = np.unique(keys ^ mix(owners.astype(np.uint64)), return_index=True, return_counts=True)
        sides.append((np.bincount(owners, minlength=len(side)), values, owners[chosen], counts))
    (size, values, owners, counts), (other_size, other_values, _, other_counts) = sides
    _, here, there = np.intersect1d(values, other_values, assume_unique=True, return_indices=True)
    shared = np.bincount(owners[here], np.minimum(counts[here], other_counts[there]), len(texts))
    return shared / np.maximum(size + other_size - shared, 1)


def compare(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """(a, b, similarity) of each pair of ids, with their texts from (id, text)."""
    first = pairs.join(texts.select(F.col("id").alias("a"), "text"), "a")
    both = first.join(texts.select(F.col("id").alias("b"), F.col("text").alias("other")), "b")
    # one column of both texts, so that a block is bounded by their joint size
    joined = both.select("a", "b", F.octet_length("text").alias("cut"), F.concat("text", "other").alias("text"))

    def split(both: Texts, cut: pa.Array) -> list[np.ndarray]:
        ends = both.offsets[:-1] + cut.to_numpy()
        sides = []
        for starts, stops in ((both.offsets[:-1], ends), (ends, both.offsets[1:])):
            lengths = stops - starts
            offsets = np.concatenate(([0], np.cumsum(lengths)))
            sides.append(Texts(both.data[np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])], offsets, both.null))
        return [overlap(*sides)]

    return map_texts(joined, split, [StructField("similarity", DoubleType())], keep=["a", "b"], beside="cut")


def elements(texts: Texts) -> list[pa.Array]:
    """The multiset of each text's shingles as a set: a shingle's first, second, ... occurrence are different members."""
    owners, keys, counts = weighted(*shingles(texts))
    order = np.argsort(owners, kind="stable")
    owners, keys, counts = (x[order] for x in (owners, keys, counts))
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    members = mix(np.repeat(keys, counts) + nth.astype(np.uint64))
    return [lists(np.bincount(owners, counts, len(texts)).astype(np.int64), pa.array(members.view(np.int64)))]


def links_between_classes(strays: pa.StructArray, held: pa.StructArray, similarity: float) -> tuple[list[int], list[int]]:
    """For each stray and each other class with a document similar to it, their places: the stray's and that of the closest one."""
    classes, sets = held.field("class").to_numpy(), held.field("elements")
    sizes = np.diff(sets.offsets.to_numpy())
    owners, values = np.repeat(np.arange(len(sets)), sizes), sets.flatten().to_numpy()
    order = np.argsort(values, kind="stable")
    owners, values = owners[order], values[order]
    one, other = [], []
    for i, (own, found) in enumerate(zip(strays.field("class").to_pylist(), strays.field("elements"))):
        found = np.sort(found.values.to_numpy())
        starts, ends = (np.searchsorted(values, found, side) for side in ("left", "right"))
        counts = ends - starts
        at = np.repeat(ends - np.cumsum(counts), counts) + np.arange(counts.sum())
        shared = np.bincount(owners[at], minlength=len(sizes))
        alike = shared / np.maximum(sizes + len(found) - shared, 1)
        near = np.flatnonzero((alike >= similarity) & (classes != own))
        near = near[np.argsort(-alike[near], kind="stable")]
        closest = near[np.unique(classes[near], return_index=True)[1]]
        one += [i] * len(closest)
        other += closest.tolist()
    return one, other


def link_classes(members: DataFrame, texts: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) between documents that share a bucket, are similar and are in different classes so far.

    One of such a pair is outside the bucket's largest class. These strays meet all members of the
    bucket, a block at a time, so that the work on a large bucket is shared by many tasks.
    """
    placed = members.join(classes.withColumnRenamed("node", "id"), "id", "left").withColumn("class", F.coalesce("component", "id"))
    counted = placed.groupBy("key", "class").agg(F.count("*").alias("size"), F.sum("n_shingles").alias("total")).groupBy("key")
    largest = counted.agg(F.max(F.struct("size", "class")).alias("largest"), F.count("*").alias("classes"), F.sum("total").alias("total")).where("classes > 1")
    parts = F.ceil(F.col("total") / MEETING)
    rows = placed.join(largest.select("key", "largest", "total"), "key").select(
        "key", "id", F.xxhash64("class").alias("class"), F.pmod(F.xxhash64("id"), parts).alias("part"), parts.alias("parts"), (F.col("class") != F.col("largest.class")).alias("stray")
    ).checkpoint()
    asked = texts.join(rows.select("id").distinct(), "id", "left_semi")
    sets = map_texts(asked, elements, [StructField("elements", ArrayType(LongType()))], keep=["id"])
    member = F.struct("id", "class", "elements")
    held = rows.join(sets, "id").groupBy("key", "part").agg(F.collect_list(member).alias("held"))
    everywhere = rows.where("stray").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    strays = everywhere.join(sets, "id").groupBy("key", "part").agg(F.collect_list(member).alias("strays"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for strays, held in zip(batch.column("strays"), batch.column("held")):
                found = links_between_classes(strays.values, held.values, similarity)
                yield pa.RecordBatch.from_arrays([x.values.field("id").take(pa.array(at, pa.int64())) for x, at in zip((strays, held), found)], names=["a", "b"])

    kind = members.schema["id"].dataType.simpleString()
    return strays.join(held, ["key", "part"]).select("strays", "held").mapInArrow(run, f"a {kind}, b {kind}").distinct().checkpoint()


def link_buckets(members: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that join all similar documents within buckets; `members` has (key, id, n_shingles, n), n being the bucket's size.

    In the end, two documents of a bucket are in one class, or were compared and are not similar. The links
    are kept in checkpoints, so `texts` are not read again.
    """
    known = members.join(members.groupBy("id").agg(F.sum("n").alias("shared")), "id").select("key", "id", "n_shingles", "shared")
    leaders = known.groupBy("key").agg(F.max(F.struct("shared", F.col("id").alias("b"), F.col("n_shingles").alias("size"))).alias("leader"))
    met = known.join(leaders, "key").select("id", "n_shingles", "leader.b", "leader.size").where("id <> b")
    # two multisets can't be more alike than their sizes
    close = met.where(F.least("n_shingles", "size") >= similarity * F.greatest("n_shingles", "size"))
    pairs = close.select(F.col("id").alias("a"), "b").distinct()
    links = compare(pairs, texts).where(F.col("similarity") >= similarity).select("a", "b").checkpoint()
    classes = components(links)
    # a class is known by now, so links to its least document do for the next search of components
    known = classes.where("node <> component").select(F.col("node").alias("a"), F.col("component").alias("b"))
    return known.union(link_classes(members, texts, classes, similarity))


def near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, copy_of, class_id) of every document.

    copy_of is the least id with the same words; class_id is the least id that similar documents lead
    to, one by one. Similar means a weighted Jaccard similarity of at least `similarity` over runs of
    five words, compared without ASCII case. Texts without words (null counts as empty) are only
    like their exact copies. A document like no other is in a class of its own.
    """
    spark = documents.sparkSession
    shared_root(spark)
    named = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    signed = run_folder(spark, "near-duplicate-signatures")
    map_texts(named, sign, FIELDS, keep=["id"]).write.parquet(signed)
    signatures_ = spark.read.parquet(signed)

    # read back from files, its rows are dealt anew for the join, which lets Spark split a large group of copies
    firsts = run_folder(spark, "near-duplicate-contents")
    signatures_.groupBy("content").agg(F.min("id").alias("copy_of")).write.parquet(firsts)
    contents = spark.read.parquet(firsts)
    copies = signatures_.select("id", "content").join(contents, "content").select("id", "copy_of")
    originals = signatures_.join(contents.select(F.col("copy_of").alias("id"), "content"), ["id", "content"], "left_semi").dropDuplicates(["id"])
    banded = originals.select("id", "n_shingles", F.posexplode("bands").alias("band", "key")).select(F.xxhash64("band", "key").alias("key"), "id", "n_shingles")
    shared = banded.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = banded.join(shared, "key").checkpoint()

    with working_folder(spark, "near-duplicate-candidates") as candidates:
        named.join(members.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]).write.parquet(candidates)
        links = link_buckets(members, spark.read.parquet(candidates), similarity)
    classes = components(links).withColumnRenamed("node", "copy_of")
    return copies.join(classes, "copy_of", "left").select(F.col("id").alias("doc_id"), "copy_of", F.coalesce("component", "copy_of").alias("class_id"))


def drop_near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One document of each class, that with the least id, with its columns as they were."""
    found = near_duplicates(documents, doc_id, text, similarity)
    dropped = found.where("doc_id <> class_id").select(F.col("doc_id").alias(doc_id))
    return documents.join(dropped, doc_id, "left_anti")

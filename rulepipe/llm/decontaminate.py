"""Find passages of a benchmark inside training documents with one FM-index per shard of documents.

Every test text is cut into windows of consecutive words. Each task takes its documents shard by
shard, builds an FM-index over the shard's words (suffix order, Burrows-Wheeler transform, wavelet
matrix for ranks), searches all windows backwards at once, locates their occurrences through sampled
suffix positions and merges them into spans of words per document. Documents are never shuffled.

A word that no test text uses cannot be part of an occurrence, so runs of such words are indexed as
one separator. The result is the same as with every word indexed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from rulepipe.llm.arrays import Texts, as_texts, fingerprints, lists, map_texts, windows
from rulepipe.storage import run_folder

WINDOW_WORDS = 13
#: Bytes of test texts that are searched in one pass over the documents, and sent to every task.
PATTERN_BYTES = 16 << 20
SHARD_BYTES = 4 << 20
SAMPLE_EVERY = 16
SPAN = StructType([StructField("start", LongType()), StructField("end", LongType())])
FIELDS = [
    StructField("n_words", LongType()),
    StructField("spans", ArrayType(SPAN)),
    StructField("items", ArrayType(StringType())),
]


class FmIndex:
    """Backward search in a sequence of integers below `alphabet`; 0 must be its last symbol, and only there."""

    def __init__(self, symbols: np.ndarray, alphabet: int, sample_every: int = SAMPLE_EVERY) -> None:
        order = suffix_order(symbols)
        self.bwt = symbols[order - 1]
        self.before = np.concatenate(([0], np.cumsum(np.bincount(symbols, minlength=alphabet))))
        self.levels = []
        rest = self.bwt
        for bit in reversed(range(alphabet.bit_length())):
            ones = (rest >> bit) & 1
            counts = np.concatenate(([0], np.cumsum(ones)))
            self.levels.append((bit, counts, len(rest) - counts[-1]))
            rest = np.concatenate((rest[ones == 0], rest[ones == 1]))
        self.sampled = order % sample_every == 0
        self.samples = order[self.sampled]
        self.sample_rank = np.cumsum(self.sampled) - 1

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before the given row."""
        low, high = np.zeros_like(ends), ends
        for bit, counts, zeros in self.levels:
            ones = (symbols >> bit) & 1 == 1
            low, high = (np.where(ones, zeros + counts[x], x - counts[x]) for x in (low, high))
        return high - low

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(pattern, position) of every occurrence; row i of `patterns` ends with its lengths[i] symbols."""
        active = np.arange(len(patterns))
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), len(self.bwt), np.int64)
        for back in range(1, patterns.shape[1] + 1):
            step = active[lengths[active] >= back]
            symbols = patterns[step, -back]
            low[step] = self.before[symbols] + self.rank(symbols, low[step])
            high[step] = self.before[symbols] + self.rank(symbols, high[step])
            active = active[low[active] < high[active]]
        counts = (high - low)[active]
        rows = np.repeat(low[active] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        return np.repeat(active, counts), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of rows: walk backwards through the text up to a sampled suffix."""
        found, steps = np.zeros(len(rows), np.int64), 0
        waiting, rows = np.arange(len(rows)), rows.copy()
        while len(waiting):
            here = self.sampled[rows]
            found[waiting[here]] = self.samples[self.sample_rank[rows[here]]] + steps
            waiting, rows = waiting[~here], rows[~here]
            symbols = self.bwt[rows]
            rows = self.before[symbols] + self.rank(symbols, rows)
            steps += 1
        return found


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling."""
    rank, size, width = symbols.astype(np.int64), len(symbols), 1
    key = rank
    while True:
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank = np.empty(size, np.int64)
        rank[order] = np.cumsum(np.concatenate(([0], ordered[1:] != ordered[:-1])))
        if rank[order[-1]] == size - 1:
            return order
        following = np.zeros(size, np.int64)
        following[:-width] = rank[width:] + 1
        key, width = rank * (size + 1) + following, 2 * width


@dataclass(frozen=True)
class Phrases:
    """The distinct windows of some test texts, as symbols of a sorted vocabulary of word fingerprints."""

    vocabulary: np.ndarray
    patterns: np.ndarray
    lengths: np.ndarray
    items_first: np.ndarray
    items: np.ndarray
    names: list[str | None]

    @classmethod
    def of(cls, names: list[str | None], texts: list[str | None], size: int = WINDOW_WORDS) -> Phrases | None:
        """None if no text has a word."""
        spans, words = as_texts(pa.array(texts, pa.large_string())).words()
        if not len(words):
            return None
        short = np.flatnonzero((spans.counts > 0) & (spans.counts < size))
        first, owners = windows(spans, size)
        starts = np.concatenate((first, spans.first[:-1][short]))
        lengths = np.concatenate((np.full(len(first), size), spans.counts[short]))
        owners = np.concatenate((owners, short))
        _, chosen, same = np.unique(fingerprints(words, starts, starts + lengths), return_index=True, return_inverse=True)
        vocabulary = np.unique(words)
        symbols = np.searchsorted(vocabulary, words) + 2
        at = (starts + lengths)[chosen][:, None] + np.arange(-size, 0)[None, :]
        listed = list(dict.fromkeys(names))
        number = {name: i for i, name in enumerate(listed)}
        pairs = np.unique(np.stack((same, np.array([number[name] for name in names])[owners])), axis=1)
        return cls(vocabulary, symbols[np.maximum(at, 0)], lengths[chosen], np.searchsorted(pairs[0], np.arange(len(chosen) + 1)), pairs[1], listed)

    def find(self, texts: Texts) -> list[pa.Array | np.ndarray]:
        """Number of words, merged spans of hit words and found items of each text."""
        spans, words = texts.words()
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == words
        opens = np.zeros(len(words) + 1, bool)
        opens[spans.first] = True
        breaks = known & (opens[:-1] | ~np.concatenate(([False], known[:-1])))
        run = np.cumsum(breaks) - 1
        long_enough = np.bincount(run[known], minlength=1) >= self.lengths.min()
        used = np.flatnonzero(known & long_enough[run]) if known.any() else np.zeros(0, np.int64)
        hit = np.zeros(len(words) + 1, np.int64)
        pairs = np.zeros((2, 0), np.int64)
        if len(used):
            place = np.arange(len(used)) + np.cumsum(breaks[used])
            symbols = np.ones(place[-1] + 2, np.int64)
            symbols[place], symbols[-1] = at[used] + 2, 0
            word_at = np.zeros(len(symbols), np.int64)
            word_at[place] = used
            pattern, position = FmIndex(symbols, len(self.vocabulary) + 2).search(self.patterns, self.lengths)
            start = word_at[position]
            np.add.at(hit, start, 1)
            np.add.at(hit, start + self.lengths[pattern], -1)
            found = np.unique(np.stack((spans.owners[start], pattern)), axis=1)
            counts = np.diff(self.items_first)[found[1]]
            items = np.repeat(self.items_first[found[1]] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
            pairs = np.unique(np.stack((np.repeat(found[0], counts), self.items[items])), axis=1)
        inside = np.cumsum(hit)[:-1] > 0
        starts = np.flatnonzero(inside & (opens[:-1] | ~np.concatenate(([False], inside[:-1]))))
        ends = np.flatnonzero(inside & (opens[1:] | ~np.concatenate((inside[1:], [False])))) + 1
        owner = spans.owners[starts]
        shift = spans.first[owner]
        merged = pa.StructArray.from_arrays([pa.array(starts - shift), pa.array(ends - shift)], names=["start", "end"])
        names = pa.array([self.names[i] for i in pairs[1]], pa.string())
        return [spans.counts, lists(np.bincount(owner, minlength=len(texts)), merged), lists(np.bincount(pairs[0], minlength=len(texts)), names)]


def phrase_blocks(benchmark: DataFrame, item: str, text: str, size: int, limit: int) -> Iterator[Phrases]:
    """The windows of the test texts, in blocks of at most about `limit` bytes of text."""
    names: list[str | None] = []
    texts: list[str] = []
    filled = 0
    for row in benchmark.select(F.col(item).cast("string"), F.col(text)).where(F.col(text).isNotNull()).toLocalIterator():
        names.append(row[0])
        texts.append(row[1])
        filled += len(row[1].encode())
        if filled >= limit:
            if block := Phrases.of(names, texts, size):
                yield block
            names, texts, filled = [], [], 0
    if texts and (block := Phrases.of(names, texts, size)):
        yield block


def merge_spans(spans: str) -> str:
    """SQL for the union of overlapping or touching spans of an array column."""
    kind = "array<struct<start:bigint,end:bigint>>"
    grown = "concat(slice(a, 1, size(a) - 1), array(named_struct('start', element_at(a, -1).start, 'end', greatest(element_at(a, -1).end, s.end))))"
    return f"aggregate(array_sort({spans}), cast(array() as {kind}), (a, s) -> if(size(a) > 0 and element_at(a, -1).end >= s.start, {grown}, concat(a, array(s))))"


def benchmark_spans(
    documents: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW_WORDS,
    pattern_bytes: int = PATTERN_BYTES,
    keep: list[str] | None = None,
) -> DataFrame:
    """Where passages of a benchmark occur in each document.

    Adds n_words (words of the document), spans (maximal runs of words inside an occurrence of a
    window, as [start, end) word numbers) and items (names of the test texts with such a window).
    Words are runs of digits, letters and characters beyond ASCII, compared without ASCII case. A
    test text of fewer than `window` words is one window; one without words, or null, matches nothing.
    A null or empty document has no words. Repeated test texts or documents are treated alike.

    Test texts without an id are told apart from those with one, but not from each other: together they
    are one null among the items.

    The test texts are sent to the tasks `pattern_bytes` at a time. A larger benchmark takes several
    passes. Each of them adds to the rows that the one before it wrote, so no rows are ever matched up.
    """
    keep = [doc_id] if keep is None else keep
    blocks = phrase_blocks(benchmark, item_id, item_text, window, pattern_bytes)
    phrases, following = next(blocks, None), next(blocks, None)
    none_yet = [F.array().cast(f.dataType) for f in FIELDS[1:]]
    if phrases is None:
        counted = map_texts(documents, lambda texts: [texts.words()[0].counts], FIELDS[:1], text, keep, SHARD_BYTES)
        carried = [c for c in counted.columns if c.lower() not in ("spans", "items")]
        return counted.select(*carried, *(x.alias(f.name) for x, f in zip(none_yet, FIELDS[1:])))
    if following is None:
        return map_texts(documents, phrases.find, FIELDS, text, keep, SHARD_BYTES)

    carried = {f"c{i}": c for i, c in enumerate(keep) if c.lower() not in {f.name for f in FIELDS}}
    before = ["spans_before", "items_before"]
    rows = documents.select(*(F.col(c).alias(i) for i, c in carried.items()), F.col(text).alias("text"), *(x.alias(n) for x, n in zip(none_yet, before)))
    spans, items = F.expr(merge_spans("concat(spans_before, spans)")), F.array_union("items_before", "items")
    while True:
        found = map_texts(rows, phrases.find, FIELDS, "text", rows.columns, SHARD_BYTES)
        if following is None:
            return found.select(*(F.col(i).alias(c) for i, c in carried.items()), "n_words", spans.alias("spans"), items.alias("items"))
        written = run_folder(documents.sparkSession, "benchmark-passes")
        found.select(*carried, "text", spans.alias("spans_before"), items.alias("items_before")).write.parquet(written)
        rows = documents.sparkSession.read.parquet(written)
        phrases, following = following, next(blocks, None)


def contamination(found: DataFrame, least_share: float = 0.05) -> DataFrame:
    """Adds n_hit (words inside the spans), n_items and contaminated: hit words make up at least `least_share`."""
    hit = F.expr("aggregate(spans, 0L, (n, s) -> n + s.end - s.start)")
    judged = found.withColumns({"n_hit": hit, "n_items": F.size("items").cast("long")})
    return judged.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= F.lit(least_share).cast("decimal(9,6)") * F.col("n_words")))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, least_share: float = 0.05, **names: str) -> DataFrame:
    """The documents that are not contaminated, with their columns as they were."""
    marked = documents.select(F.struct(*documents.columns).alias("row"), F.col(names.get("text", "text")).alias("text"))
    found = benchmark_spans(marked, benchmark, doc_id="row", keep=["row"], **{k: v for k, v in names.items() if k not in ("doc_id", "text")})
    return contamination(found, least_share).where(~F.col("contaminated")).select("row.*")

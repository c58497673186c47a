"""Texts of an Arrow batch as flat numpy arrays, and fingerprints of ranges in them.

The text operators run inside `mapInArrow`: Spark partitions the documents and each task works
through them in blocks of a few megabytes, so a task's memory does not depend on the partition's
size. A single text longer than a block is a block of its own; it is never cut.

Fingerprints are 64-bit polynomial hashes. They are built from one running sum over the block, so
hashing every word, line or window costs a few numpy passes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

BLOCK_BYTES = 1 << 20
#: Text that Spark sends to Python at once; a packing shard is no larger than that.
BATCH_BYTES = 5 << 20
BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ODD = 0x9E3779B97F4A7C15
_ODD_INVERSE = pow(_ODD, -1, 1 << 64)
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, size: int) -> np.ndarray:
    """base ** 0 ... base ** (size - 1), modulo 2 ** 64."""
    known = _POWERS.get(base)
    if known is None or len(known) < size:
        known = np.full(max(size, BLOCK_BYTES + 2), base, dtype=np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if size <= 2 * BLOCK_BYTES:
            _POWERS[base] = known
    return known[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    values = values.astype(np.uint64, copy=True)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


#: One random-looking value per byte.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def fingerprints(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit fingerprint per range values[start:end]; equal ranges have equal ones."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers(_ODD, len(values)), out=sums[1:])
    found = (sums[ends] - sums[starts]) * _powers(_ODD_INVERSE, len(values) + 1)[starts]
    return mix(found + (ends - starts).astype(np.uint64))


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table that is True for the bytes within any of the inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


#: Digits, letters and every character beyond ASCII, once A-Z are lower-cased.
WORD_BYTES = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
#: Everything but space and the control characters tab to carriage return.
VISIBLE_BYTES = ~byte_class((0x20, 0x20), (0x09, 0x0D))


@dataclass(frozen=True)
class Spans:
    """Ranges [start, end) over a block; text i has the spans first[i] to first[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @cached_property
    def owners(self) -> np.ndarray:
        """The text that each span lies in."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


@dataclass(frozen=True)
class Texts:
    """UTF-8 bytes of several texts end to end; text i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray
    null: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def spans(self, inside: np.ndarray) -> Spans:
        """Maximal runs of bytes of a class; a run ends with its text."""
        mask = inside[self.data]
        opens, closes = mask.copy(), mask.copy()
        opens[1:] &= ~mask[:-1]
        closes[:-1] &= ~mask[1:]
        filled = self.lengths > 0
        opens[self.offsets[:-1][filled]] = mask[self.offsets[:-1][filled]]
        closes[self.offsets[1:][filled] - 1] = mask[self.offsets[1:][filled] - 1]
        starts = np.flatnonzero(opens)
        return Spans(starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, self.offsets))

    def words(self) -> tuple[Spans, np.ndarray]:
        """Words (WORD_BYTES) and their fingerprints, with A-Z lower-cased."""
        spans = self.spans(WORD_BYTES)
        return spans, fingerprints(BYTE_VALUES[LOWER[self.data]], spans.starts, spans.ends)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sums over the bytes of each text."""
        sums = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]


def windows(spans: Spans, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First span and text of every run of `size` consecutive spans of one text."""
    counts = np.maximum(spans.counts - size + 1, 0)
    owners = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(owners)) - np.repeat(np.cumsum(counts) - counts, counts)
    return spans.first[:-1][owners] + within, owners


def as_texts(column: pa.Array) -> Texts:
    """The texts of an Arrow string array; null texts are empty."""
    null = np.asarray(column.is_null()) if column.null_count else np.zeros(len(column), dtype=bool)
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or offsets is None:
        return Texts(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64), null)
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return Texts(data[offsets[0] : offsets[-1]], offsets - offsets[0], null)


def blocks(batches: Iterator[pa.RecordBatch], text: str, size: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Slices of the batches of at most `size` bytes of text, or of one text if that is longer."""
    for batch in batches:
        column = batch.column(text)
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        ends, start = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(column), 0), dtype=np.int64)), 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, stop - start), as_texts(column.slice(start, stop - start))
            start = stop


def bound_batches(spark: SparkSession) -> None:
    """Let Spark send text to Python in batches of a few MB, unless the session sets a size itself.

    Its default is a number of rows, whose memory grows with the length of the texts.
    """
    if spark.conf.get(BATCH_CONF, None) is None:
        spark.conf.set(BATCH_CONF, str(BATCH_BYTES))


def lists(counts: np.ndarray, values: pa.Array) -> pa.Array:
    """A list array whose i-th list holds the next counts[i] values."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))).astype(np.int32)), values)


def map_texts(
    frame: DataFrame,
    compute: Callable[..., Sequence[pa.Array | np.ndarray]],
    fields: Sequence[StructField],
    text: str = "text",
    keep: Sequence[str] | None = None,
    size: int = BLOCK_BYTES,
    beside: str | None = None,
) -> DataFrame:
    """Add columns computed from whole texts, without moving any row.

    `compute` gets the texts of a block and returns one array for each of `fields`. The columns
    `keep` (all by default) are carried along; a computed column takes the place of a carried one
    of the same name, whatever its case. `beside` names a column that `compute` gets too.
    """
    taken = {field.name.lower() for field in fields}
    carried = [c for c in (frame.columns if keep is None else keep) if c.lower() not in taken]
    schema = StructType([*(frame.schema[c] for c in carried), *fields])
    names = schema.fieldNames()
    more = [beside] if beside else []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches, text, size):
            added = [x if isinstance(x, pa.Array) else pa.array(x) for x in compute(texts, *(batch.column(c) for c in more))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in carried), *added], names=names)

    bound_batches(frame.sparkSession)
    return frame.select(*dict.fromkeys([*carried, text, *more])).mapInArrow(run, schema)


def count_keys(
    frame: DataFrame,
    keys: Callable[[Texts], tuple[np.ndarray, np.ndarray]],
    size: int,
    text: str = "text",
    group: str | None = None,
) -> DataFrame:
    """How often each key occurs in all texts, as rows (group, key, count).

    `keys` gives the text number and the key (0 to size - 1) of everything it finds in a block. Each
    task adds up one array per group value and sends its non-zero counts once, so the rows that are
    shuffled do not grow with the texts.
    """
    schema = StructType([StructField("group", StringType()), StructField("key", LongType()), StructField("count", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str | None, np.ndarray] = {}
        for batch, texts in blocks(batches, text):
            names = batch.column(group).to_pylist() if group else [None] * len(texts)
            order = {name: i for i, name in enumerate(dict.fromkeys(names))}
            owners, found = keys(texts)
            codes = np.fromiter((order[name] for name in names), np.int64, len(names))[owners]
            for name, code in order.items():
                counted = np.bincount(found[codes == code] if len(order) > 1 else found, minlength=size)
                totals[name] = totals[name] + counted if name in totals else counted
        for name, counted in totals.items():
            at = np.flatnonzero(counted)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(counted[at])], names=["group", "key", "count"])

    bound_batches(frame.sparkSession)
    counted = frame.select(*dict.fromkeys([text, *([group] if group else [])])).mapInArrow(run, schema)
    return counted.groupBy("group", "key").agg(F.sum("count").alias("count"))

"""Pack documents into training sequences, putting lexically close documents next to each other.

Documents are first dealt by a lexical key, the term that a weighted MinHash draws from those they
share with others: the more rare terms two documents have in common, the likelier they meet. Each
task then takes its documents shard by shard and builds a BM25 inverted index over the shard. A
document that leaves its last sequence partly empty is the seed of that sequence: the index returns
the closest documents not yet placed, and they fill it one after the other. What does not fit goes
on in the next sequence, so no sequence but a shard's last ones has any room left, and those are cut
to powers of two, which need no padding either.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, LongType, StructField, StructType

from rulepipe.llm.arrays import BLOCK_BYTES, BYTE_VALUES, Spans, Texts, as_texts, blocks, bound_batches, count_keys, fingerprints, mix
from rulepipe.llm.tokens import pieces as text_pieces
from rulepipe.llm.tokens import token_ids
from rulepipe.storage import run_folder

SEQUENCE_TOKENS = 1024
END_ID = 0
SHARD_BYTES = 6 << 20
#: A shard of very short texts ends here, as each of them is compared with the shard's others.
SHARD_ROWS = 8192
#: Shards that one task packs.
TASK_SHARDS = 4
#: The corpus's document frequencies are counted in so many bins (as a power of two), by the terms' hashes.
BIN_BITS = 20
#: A seed asks for its terms that weigh most in it; each must occur in another document.
QUERY_TERMS = 12
K1, B = 1.2, 0.75
FIELDS = [StructField(name, LongType()) for name in ("start", "length", "doc_tokens", "sequence_id", "offset")] + [StructField("ids", BinaryType())]


class Bm25:
    """An inverted index over the terms of a shard's documents."""

    def __init__(self, pieces: Spans, terms: np.ndarray, rarity: np.ndarray) -> None:
        n = len(pieces.counts)
        pairs, counts = np.unique(terms * n + pieces.owners, return_counts=True)
        term, document = pairs // n, pairs % n
        found_in = np.bincount(term, minlength=1)
        shared = found_in[term] > 1
        term, document, counts = term[shared], document[shared], counts[shared]
        length = pieces.counts / max(pieces.counts.mean(), 1)
        self.weight = rarity[term] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * length[document]))
        self.document, self.size = document, n
        self.term_first = np.searchsorted(term, np.arange(len(found_in) + 1))
        heaviest = np.argsort(document - self.weight / (self.weight.max(initial=0) + 1), kind="stable")
        self.query_terms = term[heaviest]
        self.query_first = np.searchsorted(document[heaviest], np.arange(n + 1))

    def scores(self, seed: int) -> np.ndarray:
        """How well each document of the shard matches the seed's heaviest terms."""
        first = self.query_first[seed]
        terms = self.query_terms[first : min(first + QUERY_TERMS, self.query_first[seed + 1])]
        postings = [slice(self.term_first[t], self.term_first[t + 1]) for t in terms.tolist()]
        if not postings:
            return np.zeros(self.size)
        return np.bincount(np.concatenate([self.document[p] for p in postings]), np.concatenate([self.weight[p] for p in postings]), self.size)


def term_hashes(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return fingerprints(BYTE_VALUES[texts.data], starts, ends)


def bins(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BIN_BITS)).astype(np.int64)


def document_terms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bin of the different terms of each text."""
    spans = text_pieces(texts)
    pairs = np.unique((spans.owners << BIN_BITS) + bins(term_hashes(texts, spans.starts, spans.ends)))
    return pairs >> BIN_BITS, pairs & ((1 << BIN_BITS) - 1)


def corpus_rarity(documents: DataFrame, text: str) -> np.ndarray:
    """The BM25 rarity of each bin's terms in all documents; 0 for terms of a single document."""
    counted = count_keys(documents, document_terms, 1 << BIN_BITS, text).select("key", "count").toArrow()
    found_in = np.zeros(1 << BIN_BITS)
    found_in[counted["key"].to_numpy()] = counted["count"].to_numpy()
    rarity = np.log1p((documents.count() - found_in + 0.5) / (found_in + 0.5))
    return np.where(found_in > 1, rarity, 0).astype(np.float32)


def lexical_keys(texts: Texts, rarity: np.ndarray) -> np.ndarray:
    """A number per text, equal for two texts with the probability of their terms' similarity weighted by rarity."""
    spans = text_pieces(texts)
    hashes = term_hashes(texts, spans.starts, spans.ends)
    drawn = -np.log(((mix(hashes) >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)
    weight = rarity[bins(hashes)]
    keys, some = np.full(len(texts), np.inf), spans.counts > 0
    if some.any():
        keys[some] = np.minimum.reduceat(np.where(weight > 0, drawn / np.maximum(weight, 1e-9), np.inf), spans.first[:-1][some])
    return keys


def shards(batches: Iterator[pa.RecordBatch], text: str, size: int) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """The rows in shards of at most SHARD_ROWS rows and `size` bytes of text, or of one longer text, however they are batched."""

    def joined(held: list[pa.RecordBatch]) -> tuple[pa.RecordBatch, Texts]:
        batch = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        return batch, as_texts(batch.column(text))

    held, filled = [], 0
    for batch in batches:
        while len(batch):
            ends = filled + np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0), dtype=np.int64))
            stop = int(np.searchsorted(ends, size, side="right")) or int(not held)
            stop = min(stop, SHARD_ROWS - sum(map(len, held)))
            if stop:
                held.append(batch.slice(0, stop))
                filled, batch = int(ends[stop - 1]), batch.slice(stop)
            if len(batch):
                yield joined(held)
                held, filled = [], 0
    if held:
        yield joined(held)


def encode_shard(texts: Texts, tokenizer: str) -> tuple[np.ndarray, np.ndarray, Spans, np.ndarray, np.ndarray]:
    """All ids of a shard, where each text's start, its pieces, their terms, and each term's hash.

    Texts are encoded a few at a time, since that takes many times the memory of the text.
    """
    parts, start = [], 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(texts.offsets, texts.offsets[start] + BLOCK_BYTES, side="right")) - 1)
        low, high = texts.offsets[start], texts.offsets[stop]
        some = Texts(texts.data[low:high], texts.offsets[start : stop + 1] - low, texts.null[start:stop])
        ids, first, pieces, terms = token_ids(some, tokenizer)
        _, chosen = np.unique(terms, return_index=True)
        parts.append((ids, np.diff(first), pieces.starts + low, pieces.ends + low, pieces.counts, term_hashes(some, pieces.starts[chosen], pieces.ends[chosen]), terms))
        start = stop
    ids, sizes, starts, ends, counts = (np.concatenate(x) for x in list(zip(*parts))[:5])
    hashes, known = np.unique(np.concatenate([x[5] for x in parts]), return_inverse=True)
    before = np.cumsum([0, *(len(x[5]) for x in parts)])
    terms = np.concatenate([known[at + x[6]] for at, x in zip(before, parts)])
    pieces = Spans(starts, ends, np.concatenate(([0], np.cumsum(counts))))
    return ids, np.concatenate(([0], np.cumsum(sizes))), pieces, terms, hashes


def deal(documents: DataFrame, text: str, rarity: np.ndarray, shard_bytes: int) -> DataFrame:
    """The documents with equal lexical keys next to each other; a key that very many share is split among tasks."""
    added = [StructField("key", DoubleType()), StructField("row", LongType()), StructField("bytes", LongType())]
    columns = documents.columns
    schema = StructType([StructField(f"c{i}", f.dataType) for i, f in enumerate(documents.schema)] + added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch, texts in blocks(batches, text):
            # scattered, so that the rows of one key are not in the order of the files
            rows = mix(np.arange(row, row + len(texts)).astype(np.uint64)).view(np.int64)
            row += len(texts)
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, (lexical_keys(texts, rarity), rows, texts.lengths))], names=schema.fieldNames())

    spark = documents.sparkSession
    written = run_folder(spark, "packing")
    documents.mapInArrow(run, schema).write.parquet(written)
    # long texts have small keys, so the order is that of a hash, which spreads them over the tasks
    keyed = spark.read.parquet(written).withColumn("key", F.xxhash64("key"))
    tasks = (keyed.agg(F.sum("bytes")).first()[0] or 0) // (TASK_SHARDS * shard_bytes) + 1
    dealt = keyed.repartitionByRange(tasks, "key", "row").sortWithinPartitions("key", "row")
    return dealt.select(*(F.col(f"c{i}").alias(c) for i, c in enumerate(columns)))


def placing_order(lengths: np.ndarray, index: Bm25, size: int) -> np.ndarray:
    """The order in which a shard's documents follow each other in its sequences."""
    order, unused, filled = [], np.ones(len(lengths), bool), 0
    following, tokens = 0, lengths.tolist()
    while True:
        while following < len(tokens) and not unused[following]:
            following += 1
        if following == len(tokens):
            return np.array(order, np.int64)
        document, scores = following, None
        while document is not None:
            order.append(document)
            unused[document] = False
            opened = filled + tokens[document] >= size or not filled
            filled = (filled + tokens[document]) % size
            if not filled:
                break
            if opened or scores is None:  # this document began the sequence that is open now
                scores = index.scores(document)
            scores[document] = 0
            scores *= unused
            best = int(scores.argmax())
            document = best if scores[best] > 0 else None


def cut(total: int, size: int) -> np.ndarray:
    """Starts of the sequences over `total` tokens, with the end last: full ones, then powers of two."""
    bounds = list(range(0, total - total % size + 1, size))
    for bit in reversed(range(size.bit_length())):
        if (total % size) >> bit & 1:
            bounds.append(bounds[-1] + (1 << bit))
    return np.array(bounds, np.int64)


def pack(
    documents: DataFrame,
    tokenizer: str,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
    size: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """All documents' tokens in sequences of at most `size` tokens; one row per piece of a document.

    Adds start (tokens of the document before the piece), length, doc_tokens (of the whole document,
    with the end id that follows each), sequence_id, offset (of the piece in its sequence) and ids
    (little-endian unsigned 32-bit). `tokenizer` is the path of a `tokenizers` file. Every token lies
    in exactly one piece; a null or empty document has its end id alone. Repeated rows are packed
    once each. Carried columns of these names give way.
    """
    taken = {field.name for field in FIELDS}
    carried = [c for c in keep if c.lower() not in taken]
    schema = StructType([*(documents.schema[c] for c in carried), *FIELDS])
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33  # as many sequences as a partition can hold
        for batch, texts in shards(batches, text, shard_bytes):
            ids, first, pieces, terms, hashes = encode_shard(texts, tokenizer)
            lengths = np.diff(first) + 1
            order = placing_order(lengths, Bm25(pieces, terms, rarity[bins(hashes)]), size)
            ends = np.cumsum(lengths[order])
            stream = np.full(ends[-1], end_id, np.uint32)
            begins = ends - lengths[order]
            source = np.repeat(first[:-1][order] - begins, lengths[order] - 1)
            target = np.delete(np.arange(len(stream)), ends - 1)
            stream[target] = ids[source + target]
            sequences = cut(len(stream), size)
            starts = np.union1d(begins, sequences[:-1])
            stops = np.append(starts[1:], len(stream))
            placed = np.searchsorted(begins, starts, side="right") - 1
            within = np.searchsorted(sequences, starts, side="right") - 1
            document = order[placed]
            packed = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(np.append(starts, len(stream)) * 4), pa.py_buffer(stream.astype("<u4"))])
            added = (starts - begins[placed], stops - starts, lengths[document], sequence + within, starts - sequences[within])
            sequence += len(sequences) - 1
            chosen = batch.select(carried).take(pa.array(document))
            yield pa.RecordBatch.from_arrays([*chosen.columns, *map(pa.array, added), packed.cast(pa.binary())], names=names)

    bound_batches(documents.sparkSession)
    used = documents.select(*dict.fromkeys([*carried, text]))
    rarity = corpus_rarity(used, text)
    return deal(used, text, rarity, shard_bytes).mapInArrow(run, schema)

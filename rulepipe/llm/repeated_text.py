"""Cut passages that an earlier document already has, by a depth-limited radix sort of suffixes.

A passage is repeated if a run of 50 bytes also starts in a document with a smaller id. To find all of
them, suffixes are put in order by most-significant-digit passes over their first 50 bytes only;
suffixes that are then still in one group start with the same 50 bytes.

Sorting every suffix of a large corpus would move many times its size. So suffixes are first dealt by
their anchor, the 24 bytes within the first 50 whose hash is least: equal runs have equal anchors, and
neighbouring suffixes mostly share theirs. A first exchange of anchor hashes finds those that occur in
more than one document. Only suffixes with such an anchor are sorted, and neighbours travel as one
piece of text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField

from rulepipe.llm.arrays import BYTE_VALUES, Texts, blocks, bound_batches, fingerprints, map_texts, mix
from rulepipe.storage import shared_root

DEPTH = 50
ANCHOR_BYTES = 24
#: Text per group of anchors, and per group of suffixes, that one task sorts at a time.
ANCHOR_GROUP_BYTES = 24 << 20
SUFFIX_GROUP_BYTES = 6 << 20
PACKED = "part long, documents binary, keys binary"
PIECES = "part long, documents binary, starts binary, lengths binary, data binary"


def anchored_runs(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring suffixes with one anchor: first suffix, number of suffixes and anchor hash."""
    valid = np.maximum(texts.lengths - DEPTH + 1, 0)
    none = np.zeros(0, np.int64)
    if not valid.any():
        return none, none, none.astype(np.uint64)
    starts = np.arange(len(texts.data) - ANCHOR_BYTES + 1)
    least = fingerprints(BYTE_VALUES[texts.data], starts, starts + ANCHOR_BYTES)
    width, wanted = 1, DEPTH - ANCHOR_BYTES + 1
    while width < wanted:  # least[i] covers `width` anchors from i on
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    inside = np.zeros(len(least) + 1, np.int8)
    some = valid > 0
    np.add.at(inside, texts.offsets[:-1][some], 1)
    np.add.at(inside, (texts.offsets[:-1] + valid)[some], -1)
    suffixes = np.flatnonzero(np.cumsum(inside[:-1]))
    anchors = least[suffixes]
    opens = np.ones(len(suffixes), bool)
    opens[1:] = (anchors[1:] != anchors[:-1]) | (suffixes[1:] != suffixes[:-1] + 1)
    opens[np.searchsorted(suffixes, texts.offsets[:-1][some])] = True
    first = np.flatnonzero(opens)
    return suffixes[first], np.diff(np.append(first, len(suffixes))), mix(anchors[first])


def part_of(anchors: np.ndarray, parts: int) -> np.ndarray:
    """The group that sorts an anchor."""
    return ((anchors >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _slices(order_by: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(order_by, kind="stable")
    bounds = np.searchsorted(order_by[order], np.arange(parts + 1))
    for part in np.flatnonzero(np.diff(bounds)).tolist():
        yield part, order[bounds[part] : bounds[part + 1]]


def _map_blocks(frame: DataFrame, text: str, schema: str, rows: Callable[[pa.RecordBatch, Texts], Iterator[tuple]]) -> DataFrame:
    names = [x.split()[0] for x in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches, text):
            if found := list(rows(batch, texts)):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found)], names=names)

    bound_batches(frame.sparkSession)
    return frame.mapInArrow(run, schema)


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _by_document(documents: np.ndarray, values: np.ndarray, name: str) -> pa.Table:
    """One row per document with its values' bytes."""
    order = np.argsort(documents, kind="stable")
    documents, values = documents[order], values[order]
    first = np.flatnonzero(np.concatenate(([True], documents[1:] != documents[:-1])))[: len(documents)]
    packed = [x.tobytes() for x in np.split(values, first[1:])] if len(first) else []
    return pa.table({"id": pa.array(documents[first], pa.int64()), name: pa.array(packed, pa.binary())})


def shared_anchors(named: DataFrame, parts: int) -> DataFrame:
    """(id, anchors) of documents with anchors that other documents have too.

    Anchors meet by their hash, and those found travel back in as many groups of documents.
    """

    def pack(batch: pa.RecordBatch, texts: Texts) -> Iterator[tuple]:
        starts, _, anchors = anchored_runs(texts)
        owners = batch.column("id").to_numpy()[np.searchsorted(texts.offsets, starts, side="right") - 1]
        for part, own in _slices(part_of(anchors, parts), parts):
            yield part, owners[own].tobytes(), anchors[own].astype(np.uint32).tobytes()

    def match(table: pa.Table) -> pa.Table:
        documents, keys = _joined(table["documents"], np.int64), _joined(table["keys"], np.uint32)
        order = np.argsort(keys, kind="stable")
        documents, keys = documents[order], keys[order]
        first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        several = np.minimum.reduceat(documents, first) != np.maximum.reduceat(documents, first)
        shared = np.repeat(several, np.diff(np.append(first, len(keys))))
        code = (np.uint64(table["part"][0].as_py()) << np.uint64(32)) | keys[shared].astype(np.uint64)
        documents = documents[shared]
        home = part_of(mix(documents.astype(np.uint64)), parts)
        rows = [(part, documents[own].tobytes(), code[own].tobytes()) for part, own in _slices(home, parts)]
        return pa.table([pa.array(x, kind) for x, kind in zip(zip(*rows) if rows else ((), (), ()), (pa.int64(), pa.binary(), pa.binary()))], names=["part", "documents", "keys"])

    def gather(table: pa.Table) -> pa.Table:
        return _by_document(_joined(table["documents"], np.int64), _joined(table["keys"], np.uint64), "anchors")

    found = _map_blocks(named, "text", PACKED, pack).groupBy("part").applyInArrow(match, PACKED)
    return found.groupBy("part").applyInArrow(gather, "id long, anchors binary")


def equal_suffixes(data: np.ndarray, suffixes: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """For each suffix, the least document whose suffix starts with the same DEPTH bytes.

    Each pass splits the groups by their next eight bytes. A group with one suffix needs no more passes.
    """
    least = documents.copy()
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    digits = np.lib.stride_tricks.sliding_window_view(padded, 8)
    open_, group = np.arange(len(suffixes)), np.zeros(len(suffixes), np.uint64)
    for depth in range(0, DEPTH, 8):
        digit = np.ascontiguousarray(digits[suffixes[open_] + depth]).view(np.uint64).ravel()
        if DEPTH - depth < 8:
            digit = digit & np.uint64((1 << 8 * (DEPTH - depth)) - 1)
        # a group and the next digit make one number, whose order then is the groups' new order
        key = mix(group + digit * np.uint64(0x9E3779B97F4A7C15)) if depth else digit
        order = np.argsort(key)
        key = key[order]
        new = np.concatenate(([True], key[1:] != key[:-1]))
        alone = new & np.concatenate((new[1:], [True]))
        open_, group = open_[order][~alone], mix(key[~alone])
        if not len(open_):
            return least
    first = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
    least[open_] = np.repeat(np.minimum.reduceat(documents[open_], first), np.diff(np.append(first, len(open_))))
    return least


def repeated_spans(documents: DataFrame) -> DataFrame:
    """(id, spans) for documents with the columns id and text: bytes in runs of 50 that start in an earlier document too.

    Spans are pairs of little-endian 64-bit numbers, start and end, in one row or more per document
    and possibly overlapping. Documents without any have no row. Ids are whole numbers. Exact copies
    are told by their digest and take no part in the sort.
    """
    shared_root(documents.sparkSession)
    named = documents.select("id", F.coalesce("text", F.lit("")).alias("text"))
    size = named.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    digests = named.select("id", F.sha2("text", 256).alias("digest"), F.octet_length("text").cast("long").alias("size"))
    originals = digests.groupBy("digest").agg(F.min("id").alias("original"))
    copies = digests.where(F.col("size") >= DEPTH).join(originals, "digest").where("id > original").select("id", "size").checkpoint()

    parts = size // ANCHOR_GROUP_BYTES + 1
    anchors = shared_anchors(named, parts).join(copies, "id", "left_anti")
    # an outer join of all columns: the caller's join with the spans then reads the same exchange
    marked = documents.join(anchors, "id", "left")
    groups = size // SUFFIX_GROUP_BYTES + 1

    def pack(batch: pa.RecordBatch, texts: Texts) -> Iterator[tuple]:
        starts, counts, found = anchored_runs(texts)
        owners = np.searchsorted(texts.offsets, starts, side="right") - 1
        listed = [np.frombuffer(x or b"", np.uint64) for x in batch.column("anchors").to_pylist()]
        wanted = np.concatenate([mix(x) ^ np.uint64(i) for i, x in enumerate(listed)])
        code = (part_of(found, parts).astype(np.uint64) << np.uint64(32)) | (found & np.uint64(0xFFFFFFFF))
        use = np.isin(mix(code) ^ owners.astype(np.uint64), wanted)
        starts, lengths, owners, found = starts[use], counts[use] + DEPTH - 1, owners[use], found[use]
        ids = batch.column("id").to_numpy()
        for part, own in _slices(part_of(mix(found), groups), groups):
            at, long = starts[own], lengths[own]
            bytes_ = texts.data[np.repeat(at - (np.cumsum(long) - long), long) + np.arange(long.sum())]
            yield part, ids[owners[own]].tobytes(), (at - texts.offsets[owners[own]]).tobytes(), long.tobytes(), bytes_.tobytes()

    def sort(table: pa.Table) -> pa.Table:
        ids, starts, lengths = (_joined(table[c], np.int64) for c in ("documents", "starts", "lengths"))
        data = _joined(table["data"], np.uint8)
        ends = np.cumsum(lengths)
        # equal pieces are sorted once, for the least document that has them
        _, chosen, same = np.unique(fingerprints(BYTE_VALUES[data], ends - lengths, ends), return_index=True, return_inverse=True)
        holder = np.full(len(chosen), np.iinfo(np.int64).max)
        np.minimum.at(holder, same, ids)
        counts = lengths[chosen] - DEPTH + 1
        firsts = np.cumsum(counts) - counts
        suffixes = np.repeat((ends - lengths)[chosen] - firsts, counts) + np.arange(counts.sum())
        least = equal_suffixes(data, suffixes, np.repeat(holder, counts))
        # every piece with its suffixes' earliest documents
        counts = lengths - DEPTH + 1
        at = np.cumsum(counts) - counts
        within = np.arange(counts.sum()) - np.repeat(at, counts)
        repeated = least[np.repeat(firsts[same], counts) + within] < np.repeat(ids, counts)
        opens = repeated & ~np.concatenate(([False], repeated[:-1]))
        opens[at] = repeated[at]
        closes = repeated & ~np.concatenate((repeated[1:], [False]))
        closes[at + counts - 1] = repeated[at + counts - 1]
        piece = np.repeat(np.arange(len(ids)), counts)[opens]
        spans = np.stack((starts[piece] + within[opens], starts[piece] + within[closes] + DEPTH), axis=1)
        return _by_document(ids[piece], spans, "spans")

    sorted_ = _map_blocks(marked, "text", PIECES, pack).groupBy("part").applyInArrow(sort, "id long, spans binary")
    whole = map_copies(copies)
    return sorted_.union(whole)


def map_copies(copies: DataFrame) -> DataFrame:
    """The one span of each exact copy: all of it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [np.array([0, n], np.int64).tobytes() for n in batch.column("size").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(spans, pa.binary())], names=["id", "spans"])

    return copies.mapInArrow(run, "id long, spans binary")


def cut_repeated(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", keep: list[str] | None = None, characters: bool = False) -> DataFrame:
    """Each document without the passages that earlier ones have.

    Adds n_bytes, n_removed, n_spans (maximal removed runs) and kept, the remaining UTF-8 bytes end to
    end. A cut may part a character, unless `characters` asks to remove such characters whole. Matches lie within one document, overlaps count, and what repeats
    is judged on the texts as given. A null text is empty. Rows that share an id share their spans.
    """
    keep = [doc_id] if keep is None else keep
    rows = documents.select(F.struct(*keep).alias("row"), F.col(text).alias("text"), F.col(doc_id).cast("long").alias("id"))
    spans = repeated_spans(rows).groupBy("id").agg(F.collect_list("spans").alias("spans"))
    joined = rows.join(spans, "id", "left")

    def cut(texts: Texts, spans: pa.Array) -> list[pa.Array | np.ndarray]:
        found = [np.frombuffer(b"".join(x or ()), np.int64).reshape(-1, 2) for x in spans.to_pylist()]
        shift = np.repeat(texts.offsets[:-1], [len(x) for x in found])
        both = np.concatenate(found) if found else np.zeros((0, 2), np.int64)
        cover = np.bincount(both[:, 0] + shift, minlength=len(texts.data) + 1) - np.bincount(both[:, 1] + shift, minlength=len(texts.data) + 1)
        gone = np.cumsum(cover)[:-1] > 0
        if characters and gone.any():
            character = np.cumsum((texts.data & 0xC0) != 0x80) - 1
            gone = (np.bincount(character[gone], minlength=character[-1] + 1) > 0)[character]
        opens = gone & ~np.concatenate(([False], gone[:-1]))[: len(gone)]
        heads = texts.offsets[:-1][texts.lengths > 0]
        opens[heads] = gone[heads]
        removed = texts.per_text(gone)
        offsets = np.concatenate(([0], np.cumsum(texts.lengths - removed))).astype(np.int32)
        kept = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(texts.data[~gone].tobytes())])
        return [texts.lengths, removed, texts.per_text(opens), kept]

    fields = [*(StructField(n, LongType()) for n in ("n_bytes", "n_removed", "n_spans")), StructField("kept", BinaryType())]
    taken = {field.name for field in fields}
    return map_texts(joined, cut, fields, keep=["row"], beside="spans").select(*(f"row.`{c}`" for c in keep if c.lower() not in taken), *taken)


def drop_repeated(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with repeated passages cut from their texts, and all other columns as they were."""
    others = [c for c in documents.columns if c != text]
    rows = documents.select(F.struct(*others).alias("row"), F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(text).isNull().alias("null"))
    cut = cut_repeated(rows, "id", "text", keep=["row", "null"], characters=True)
    kept = F.when(~F.col("null"), F.col("kept").cast("string"))
    return cut.select(*(kept.alias(c) if c == text else F.col(f"row.`{c}`") for c in documents.columns))

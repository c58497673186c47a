"""Which tokens of two tokenizers stand for the same text, and how widely each pair is used.

A text is cut wherever a token of either tokenizer ends at the same byte. The tokens between two cuts
form a group, and all pairs across a group are linked.

A stretch of a text, from any byte to any other, has a fragment: the tokens before its first cut, closed
groups, and the tokens after its last one. Fragments of neighbouring stretches compose to the fragment of
both, in any grouping. So documents longer than a chunk are dealt to many tasks by byte ranges, and their
fragments are composed a few at a time until one is left.

Neither tokenizer joins a space or line end with what stands before it, so words with the space before
them are encoded once per worker and looked up from then on. How many documents hold a pair is counted over all
documents; each block of documents then asks for its own pairs, once for all its texts.
"""

from __future__ import annotations

import hashlib
import itertools
import re
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType, StringType, StructField, StructType

from rulepipe.llm.arrays import Spans, Texts, as_texts, blocks, bound_batches
from rulepipe.llm.tokens import PieceEncoder, byte_level_encoding, pieces
from rulepipe.storage import run_folder

#: Longer texts are dealt to several tasks.
CHUNK_BYTES = 1 << 16
#: Text of short documents whose pairs are looked up together.
TOGETHER_BYTES = 1 << 20
#: Fragments that one task composes at a time.
COMPOSED = 8
#: How many blocks, and how many chunks, of a working copy are read at a time.
BLOCKS_READ, CHUNKS_READ = 2, 64
FIGURES = ("n_a", "n_b", "n_groups", "n_links")

Tokens = tuple[list[int], list[int]]


@dataclass
class Fragment:
    """The groups of a stretch of text: `head` up to the first cut, closed groups, `tail` after the last cut.

    Without a cut, all tokens are in `head`. Of closed groups it keeps the text form, the numbers of
    tokens, groups and links, and how often each pair of ids is linked. `valid` is False if a
    tokenizer did not give the text's own bytes.
    """

    head: Tokens = field(default_factory=lambda: ([], []))
    cut: bool = False
    groups: list[str] = field(default_factory=list)
    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    n_links: int = 0
    links: Counter = field(default_factory=Counter)
    tail: Tokens = field(default_factory=lambda: ([], []))
    valid: bool = True

    @property
    def text(self) -> str:
        return ";".join(self.groups)

    def close(self, group: Tokens) -> None:
        """Add a group after the closed ones, unless it is empty."""
        a, b = group
        if not a:
            return
        self.groups.append(",".join(map(str, a)) + "|" + ",".join(map(str, b)))
        self.n_a, self.n_b = self.n_a + len(a), self.n_b + len(b)
        self.n_groups, self.n_links = self.n_groups + 1, self.n_links + len(a) * len(b)
        times_b = Counter(b)
        for one, n in Counter(a).items():
            for other, m in times_b.items():
                self.links[one << 32 | other] += n * m

    def append(self, after: Fragment) -> None:
        """Add the closed groups of `after`, and take over its tail."""
        self.groups.extend(after.groups)
        for name in FIGURES:
            setattr(self, name, getattr(self, name) + getattr(after, name))
        self.links.update(after.links)
        self.tail = after.tail


def _joined(one: Tokens, other: Tokens) -> Tokens:
    return one[0] + other[0], one[1] + other[1]


def compose(fragments: Iterable[Fragment]) -> Fragment:
    """The fragment of neighbouring stretches together."""
    whole = Fragment()
    for after in fragments:
        whole.valid &= after.valid
        if not whole.cut:
            whole.head, whole.cut = _joined(whole.head, after.head), after.cut
            whole.append(after)
        elif after.cut:
            whole.close(_joined(whole.tail, after.head))
            whole.append(after)
        else:
            whole.tail = _joined(whole.tail, after.head)
    return whole


def finished(whole: Fragment) -> Fragment:
    """The fragment of a stretch that begins and ends with a cut: closed groups alone."""
    groups = Fragment(cut=True, valid=whole.valid)
    groups.close(whole.head)
    groups.append(whole)
    return groups


class PlainEncoder(PieceEncoder):
    """Ids of a plain byte-level tokenizer, for which its special strings are text like any other."""

    def __init__(self, path: str) -> None:
        encoding = byte_level_encoding(path)
        if encoding is None:
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        self.encode_text = encoding.encode_ordinary
        known = encoding.token_byte_values()
        self.sizes = np.zeros(encoding.n_vocab, np.int64)
        self.sizes[[encoding.encode_single_token(x) for x in known]] = [len(x) for x in known]
        self._forget()

    def _encode(self, found: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return _flat([self.encode_text(x) for x in found])


class PieceModelEncoder(PieceEncoder):
    """Ids of a sentencepiece model for pieces of text that start with a space or line end; none where it loses a byte."""

    def __init__(self, path: str) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(re.search("[^▁]▁|.\n", name, re.DOTALL) for name in names):
            raise ValueError(f"{path} has pieces that join a space or line end with what stands before it")
        self.bytes = [bytes([int(x[3:5], 16)]) if self.model.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(names)]
        self.sizes = np.array([len(x) for x in self.bytes])
        self.space = self.model.piece_to_id("▁")
        self._forget()

    def _encode(self, found: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # the model puts a space in front, which is either the piece's own or a token of its own
        encoded = self.model.encode([x.removeprefix(" ") for x in found], num_threads=1)
        ids = [(y or [self.space]) if x[0] == " " else y[1:] for x, y in zip(found, encoded)]
        return _flat([y if b"".join([self.bytes[i] for i in y]) == x.encode() else [] for x, y in zip(found, ids)])


def _flat(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(map(len, ids), np.int64, len(ids)), np.fromiter(itertools.chain.from_iterable(ids), np.uint32)


@lru_cache(maxsize=1)
def encoders(byte_level: str, piece_model: str) -> tuple[PlainEncoder, PieceModelEncoder]:
    """The worker's encoders of two tokenizer files."""
    return PlainEncoder(byte_level), PieceModelEncoder(piece_model)


#: Texts of ids after what stands before them: the start of a group, another id, or the other tokenizer's ids.
_NAMES = 1 << 16
_STARTS, _FOLLOWS, _FACES = 0, _NAMES, 2 * _NAMES


@lru_cache(maxsize=1)
def _names() -> list[str]:
    return [before + str(i) for before in ";,|" for i in range(_NAMES)]


def spaced_pieces(texts: Texts) -> Spans:
    """Spans that cover every text: each starts with its text, or with a space or line end after something visible."""
    starts = pieces(texts).starts
    starts = starts[np.isin(texts.data[starts], (0x20, 0x0A))]
    return Spans(starts, np.append(starts[1:], len(texts.data))[: len(starts)], np.searchsorted(starts, texts.offsets))


def _ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """starts[i], starts[i] + 1, ... for each i, counts[i] of them."""
    ends = np.cumsum(counts)
    return np.repeat(starts - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)


def encode_both(texts: Texts, files: tuple[str, str]) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Which texts both tokenizers keep whole, and for each tokenizer the ids of those texts and where in the block they end."""
    sides, valid, spans = [], np.ones(len(texts), bool), spaced_pieces(texts)
    for encoder in encoders(*files):
        _, terms, starts, counts = encoder.encode(texts, spans)
        counts = counts[terms]
        valid[spans.owners[counts == 0]] = False
        sides.append((encoder.ids[_ragged(starts[terms], counts)], np.repeat(spans.owners, counts), encoder.sizes, counts))
    tokens = []
    for ids, owners, sizes, counts in sides:
        kept = valid[owners]
        starts = np.repeat(spans.starts, counts)
        ends = np.cumsum(sizes[ids])
        before = np.concatenate(([0], ends))[np.cumsum(counts) - counts]  # of each piece
        tokens.append((ids[kept], (starts + ends - np.repeat(before, counts))[kept]))
    return valid, tokens


def cuts(tokens: Sequence[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The bytes at which tokens of both sides end."""
    return np.intersect1d(tokens[0][1], tokens[1][1], assume_unique=True)


@dataclass
class Groups:
    """The closed groups of several texts: figures per text, their text form, and (text, pair, times) of the links."""

    figures: list[np.ndarray]
    texts: list[str]
    links: tuple[np.ndarray, np.ndarray, np.ndarray]


def closed_groups(tokens: Sequence[tuple[np.ndarray, np.ndarray]], offsets: np.ndarray) -> Groups:
    """The groups of texts whose tokens' ends lie in offsets[i] to offsets[i + 1]; the last token of each ends with a cut."""
    ends, n = cuts(tokens), len(offsets) - 1
    places = [np.searchsorted(ends, x[1]) for x in tokens]
    sizes = [np.bincount(x, minlength=len(ends)) for x in places]
    firsts = [np.cumsum(x) - x for x in sizes]
    owner = np.searchsorted(offsets, ends) - 1  # of each group

    # a group's ids of the first side stand before those of the second
    codes = np.zeros(sum(map(len, places)), np.int64)
    for side, (ids, _) in enumerate(tokens):
        opens = np.arange(len(ids)) == firsts[side][places[side]]
        others = firsts[1][places[0]] if side == 0 else (firsts[0] + sizes[0])[places[1]]
        codes[np.arange(len(ids)) + others] = ids + np.where(opens, _FACES if side else _STARTS, _FOLLOWS)
    written = list(map(_names().__getitem__, codes.tolist()))
    per_text = [np.bincount(owner, x, n).astype(np.int64) for x in (*sizes, np.ones(len(ends)), sizes[0] * sizes[1])]
    stops = np.concatenate(([0], np.cumsum(per_text[0] + per_text[1]))).tolist()
    texts = ["".join(written[a:b])[1:] for a, b in zip(stops, stops[1:])]

    # an id that a group repeats is linked once with how often, so that a long group needs no list of all links
    known = [np.unique(place * _NAMES + ids, return_counts=True) for place, (ids, _) in zip(places, tokens)]
    (group, a), (other, b) = (np.divmod(x, _NAMES) for x, _ in known)
    partners = np.bincount(other, minlength=len(ends))
    at = _ragged((np.cumsum(partners) - partners)[group], partners[group])
    times = np.repeat(known[0][1], partners[group]) * known[1][1][at]
    found, inverse = np.unique(np.repeat(a, partners[group]) << 32 | b[at], return_inverse=True)
    links, inverse = np.unique(np.repeat(owner[group], partners[group]) * max(len(found), 1) + inverse, return_inverse=True)
    text, pair = np.divmod(links, max(len(found), 1))
    return Groups(per_text, texts, (text, found[pair], np.bincount(inverse, times, len(links)).astype(np.int64)))


def _documents(id_type: DataType) -> StructType:
    """Blocks of documents: their figures, their pairs with the number of documents of the block that hold
    each, and the documents' links as places in the list of pairs with how often each is linked."""
    figures = StructType([StructField("id", id_type), *(StructField(c, LongType()) for c in (*FIGURES, "n_pairs")), StructField("groups_sha256", StringType())])
    return StructType([StructField("block", StringType()), StructField("documents", ArrayType(figures)), *DataType.fromDDL("pairs array<long>, holders array<long>, linked array<int>, times array<long>").fields])


def _block(ids: pa.Array, figures: Sequence[np.ndarray], digests: list[str], links: tuple[np.ndarray, np.ndarray, np.ndarray]) -> pa.RecordBatch:
    """One row as `_documents` describes it; `links` are the document, pair and times of each link, by document."""
    owners, codes, times = links
    pairs, linked, holders = np.unique(codes, return_inverse=True, return_counts=True)
    columns = [ids, *map(pa.array, figures), pa.array(np.bincount(owners, minlength=len(ids))), pa.array(digests, pa.string())]
    documents = pa.StructArray.from_arrays(columns, names=["id", *FIGURES, "n_pairs", "groups_sha256"])
    lists = [documents, pa.array(pairs), pa.array(holders), pa.array(linked.astype(np.int32)), pa.array(times)]
    row = [pa.array([uuid.uuid4().hex]), *(pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists)]
    return pa.RecordBatch.from_arrays(row, names=["block", "documents", "pairs", "holders", "linked", "times"])


def _digest(groups: str) -> str:
    return hashlib.sha256(groups.encode()).hexdigest() if groups else ""


def _align_block(ids: pa.Array, texts: Texts, files: tuple[str, str]) -> pa.RecordBatch:
    _, tokens = encode_both(texts, files)
    groups = closed_groups(tokens, texts.offsets)
    return _block(ids, groups.figures, list(map(_digest, groups.texts)), groups.links)


def _chunk_ends(texts: Texts, size: int) -> np.ndarray:
    """Where a long text is cut into chunks: at multiples of `size`, or at the end of a piece longer than that."""
    spans = spaced_pieces(texts)
    ends = np.arange(size, len(texts.data), size)
    at = np.searchsorted(spans.starts, ends, side="right") - 1
    ends = np.unique(np.where(spans.ends[at] - spans.starts[at] > size, spans.ends[at], ends))
    return ends[ends < len(texts.data)]


def _chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Rows (document, id, chunk, text, after, until) of each long text.

    A chunk's text goes from the start of the piece that it begins in to the end of the one that it ends
    in. It has the tokens that end in its bytes (after, until].
    """
    for batch, text in blocks(batches, "text", 1):
        spans, inner = spaced_pieces(text), _chunk_ends(text, size)
        first, last = np.concatenate(([0], inner)), np.append(inner, len(text.data))
        starts = spans.starts[np.searchsorted(spans.starts, first, side="right") - 1]
        ends = spans.ends[np.searchsorted(spans.ends, last)]
        data, n = text.data.tobytes(), len(first)
        columns = [pa.array([uuid.uuid4().hex] * n), pa.repeat(batch.column("id")[0], n), pa.array(np.arange(n)), pa.array([data[a:b].decode() for a, b in zip(starts, ends)]), pa.array(first - starts), pa.array(last - starts)]
        yield pa.RecordBatch.from_arrays(columns, names=["document", "id", "chunk", "text", "after", "until"])


FRAGMENT = "head array<array<long>>, cut boolean, groups string, n_a long, n_b long, n_groups long, n_links long, pairs array<long>, times array<long>, tail array<array<long>>, valid boolean"


def _as_row(x: Fragment) -> tuple:
    return [*x.head], x.cut, x.text, x.n_a, x.n_b, x.n_groups, x.n_links, [*x.links], [*x.links.values()], [*x.tail], x.valid


def _from_row(head, cut, text, n_a, n_b, n_groups, n_links, pairs, times, tail, valid) -> Fragment:
    ends = [tuple([int(i) for i in side] for side in end) for end in (head, tail)]
    links = Counter(dict(zip(map(int, pairs), map(int, times))))
    return Fragment(ends[0], bool(cut), [text] if text else [], int(n_a), int(n_b), int(n_groups), int(n_links), links, ends[1], bool(valid))


_COLUMNS = [part.split()[0] for part in FRAGMENT.split(", ")]


def chunk_fragment(text: str, after: int, until: int, files: tuple[str, str]) -> Fragment:
    """The fragment of the tokens that end within the bytes (after, until] of a text of whole pieces."""
    valid, tokens = encode_both(as_texts(pa.array([text])), files)
    tokens = [tuple(x[(after < ends) & (ends <= until)] for x in (ids, ends)) for ids, ends in tokens]
    ends = cuts(tokens)
    first, last = (ends[0], ends[-1]) if len(ends) else (until, until)
    head, closed, tail = ([tuple(x[(low < at) & (at <= high)] for x in (ids, at)) for ids, at in tokens] for low, high in ((after, first), (first, last), (last, until)))
    groups = closed_groups(closed, np.array([first, last]))
    figures = [int(x[0]) for x in groups.figures]
    links = Counter(dict(zip(*(x.tolist() for x in groups.links[1:]))))
    opened, rest = (tuple(ids.tolist() for ids, _ in side) for side in (head, tail))
    return Fragment(opened, len(ends) > 0, [x for x in groups.texts if x], *figures, links, rest, bool(valid[0]))


def _write(rows: DataFrame, path: str, together: int, mode: str = "errorifexists") -> None:
    """Write a working copy of long rows, `together` to a row group.

    Spark decodes up to 4096 rows of a row group at once, which for long rows takes more memory the more a task has of them.
    """
    rows.write.mode(mode).option("parquet.block.row.count.limit", together).parquet(path)


def align_long(documents: DataFrame, files: tuple[str, str], size: int) -> DataFrame:
    """Blocks of one document each, as `_documents` describes them, from (id, text) of texts over `size` bytes."""
    spark, id_type = documents.sparkSession, documents.schema["id"].dataType
    bound_batches(spark)
    written = run_folder(spark, "alignment-chunks")
    schema = StructType().add("document", "string").add("id", id_type).add("chunk", "long").add("text", "string").add("after", "long").add("until", "long")
    _write(documents.mapInArrow(lambda batches: _chunks(batches, size), schema), written, CHUNKS_READ)
    chunks = spark.read.schema(schema).parquet(written)

    def align(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [(*row[:3], *_as_row(chunk_fragment(*row[3:], files))) for row in frame[["document", "id", "chunk", "text", "after", "until"]].itertuples(index=False, name=None)]
            yield pd.DataFrame(rows, columns=["document", "id", "chunk", *_COLUMNS])

    named = StructType(schema.fields[:3])
    fragments = StructType([*named.fields, *DataType.fromDDL(FRAGMENT).fields])
    found = chunks.repartition("document", "chunk").mapInPandas(align, fragments)

    def reduce(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("chunk")
        whole = compose(_from_row(*row) for row in frame[_COLUMNS].itertuples(index=False, name=None))
        first = frame.iloc[0]
        return pd.DataFrame([(first["document"], first["id"], first["chunk"] // COMPOSED, *_as_row(whole))], columns=["document", "id", "chunk", *_COLUMNS])

    most = chunks.agg(F.max("chunk")).first()[0] or 0
    while most:
        found = found.groupBy("document", (F.col("chunk") / COMPOSED).cast("long").alias("part")).applyInPandas(reduce, fragments)
        most //= COMPOSED

    def figures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, row in enumerate(zip(*(batch.column(c).to_pylist() for c in _COLUMNS))):
                whole = finished(_from_row(*row))
                whole = whole if whole.valid else Fragment()
                counts = [np.array([getattr(whole, name)], np.int64) for name in FIGURES]
                pairs = np.array(sorted(whole.links), np.int64)
                times = np.array([whole.links[x] for x in pairs.tolist()], np.int64)
                yield _block(batch.column("id").slice(at, 1), counts, [_digest(whole.text)], (np.zeros(len(pairs), np.int64), pairs, times))

    return found.mapInArrow(figures, _documents(id_type))


def pair_counts(blocks_: DataFrame) -> DataFrame:
    """(pair, documents, best): how many documents hold each pair, and whether its first token has no more frequent one."""
    each = blocks_.select(F.explode(F.arrays_zip("pairs", "holders")).alias("x")).select("x.pairs", "x.holders")
    counted = each.groupBy(F.col("pairs").alias("pair")).agg(F.sum("holders").alias("documents"))
    same = Window.partitionBy(F.shiftright("pair", 32))
    return counted.withColumn("best", F.col("documents") == F.max("documents").over(same))


def align_tokens(
    documents: DataFrame, byte_level: str, piece_model: str, doc_id: str = "doc_id", text: str = "text", chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) of every document.

    `byte_level` names the first tokenizer's .json file, whose text gets a space in front, and
    `piece_model` the second one's .model file, which adds that space itself. n_links counts linked pairs of
    tokens. A pair of ids counts once per row that holds it; count_sum adds that up over the links,
    and n_best counts links to a most frequent partner of the first tokenizer's id. The digest is of
    all groups, written as 'a1,a2|b1;a3|b2'. Null and empty texts, and those of which a tokenizer
    loses a byte, have zeros and no digest. Ids may be null or repeated; each row gives a row.
    """
    spark, files = documents.sparkSession, (byte_level, piece_model)
    bound_batches(spark)
    spaced = F.when(F.length(text) > 0, F.concat(F.lit(" "), F.col(text)))
    named = documents.select(F.col(doc_id).alias("id"), spaced.alias("text"))
    is_long = F.coalesce(F.octet_length("text") > chunk_bytes, F.lit(False))
    schema = _documents(named.schema["id"].dataType)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches, "text", TOGETHER_BYTES):
            yield _align_block(batch.column("id"), texts, files)

    written = run_folder(spark, "alignment")
    _write(named.where(~is_long).mapInArrow(align, schema), written, BLOCKS_READ)
    _write(align_long(named.where(is_long), files, chunk_bytes), written, BLOCKS_READ, "append")
    aligned = spark.read.schema(schema).parquet(written)

    counts = run_folder(spark, "alignment-pairs")
    pair_counts(aligned).write.parquet(counts)
    asked = aligned.select("block", F.explode("pairs").alias("pair")).join(spark.read.parquet(counts), "pair")
    answers = asked.groupBy("block").agg(F.collect_list(F.struct("pair", "documents", "best")).alias("answers"))
    out = StructType([StructField("doc_id", named.schema["id"].dataType), *(StructField(c, LongType()) for c in (*FIGURES, "n_best", "count_sum")), StructField("groups_sha256", StringType())])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for figures, linked, times, found in zip(*(batch.column(c) for c in ("documents", "linked", "times", "answers"))):
                figures = figures.values
                owners = np.repeat(np.arange(len(figures)), figures.field("n_pairs").to_numpy())
                sums = [np.zeros(len(figures), np.int64)] * 2
                if len(owners):
                    order = np.argsort(found.values.field("pair").to_numpy())
                    at, n = order[linked.values.to_numpy()], times.values.to_numpy()
                    held, best = (np.asarray(found.values.field(c))[at] for c in ("documents", "best"))
                    sums = [np.bincount(owners, x, len(figures)).astype(np.int64) for x in (n * best, n * held)]
                kept = [figures.field(c) for c in ("id", *FIGURES)]
                yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, sums), figures.field("groups_sha256")], names=out.fieldNames())

    return aligned.select("block", "documents", "linked", "times").join(answers, "block", "left").mapInArrow(judge, out)

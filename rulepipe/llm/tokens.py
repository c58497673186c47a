"""Token ids of whole texts, encoding every distinct piece of text once per Python worker.

The tokenizers' own splitting rules never join what stands before white space with the white space
itself. A text may therefore be cut there, and its ids are those of its pieces one after the other.
Pieces repeat a lot, so a worker keeps the ids of those it has seen, up to a fixed number.
"""

from __future__ import annotations

import json
from functools import lru_cache
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from rulepipe.llm.arrays import BYTE_VALUES, VISIBLE_BYTES, Spans, Texts, fingerprints

#: Pieces whose ids a worker keeps; beyond it, the worker starts anew with the pieces at hand.
MAX_KNOWN = 1_500_000
#: Pieces that are encoded in one call.
JOINED = 1000
#: How byte-level tokenizers split text.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACE = ~VISIBLE_BYTES


def pieces(texts: Texts) -> Spans:
    """Spans that cover every text: each starts with its text or with white space after something else."""
    data = texts.data
    space = _SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = space[1:] & ~space[:-1]
    # white space beyond ASCII may belong to the same run, so no cut follows it
    beyond = np.flatnonzero(cut[:-1] & (np.concatenate(([0], data[:-1])) >= 0x80)) if len(data) else np.zeros(0, np.int64)
    one, two, three = (data[np.maximum(beyond - k, 0)] for k in (1, 2, 3))
    wide = ((two == 0xC2) & ((one == 0x85) | (one == 0xA0))) | ((three >= 0xE1) & (three <= 0xE3) & np.isin(two, (0x80, 0x81, 0x9A)))
    cut[beyond[wide]] = False
    cut[texts.offsets] = True
    starts = np.flatnonzero(cut)
    first = np.searchsorted(starts, texts.offsets)
    return Spans(starts[:-1], starts[1:], first)


def byte_level_encoding(path: str) -> tiktoken.Encoding | None:
    """The tokenizer of a file for `tiktoken`, which gives the same ids faster, or None if it can't.

    It can where the file is plain byte-level BPE, split by the usual pattern, whose merges make
    tokens in the order of their ids.
    """
    parts = json.loads(Path(path).read_text(encoding="utf-8"))
    model, split = parts["model"], parts["pre_tokenizer"] or {}
    plain = parts["normalizer"] is None and model["type"] == "BPE" and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
    if not plain or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex"):
        return None
    vocabulary = model["vocab"]
    made = [vocabulary["".join(x if isinstance(x, list) else x.split(" "))] for x in model["merges"]]
    if made != sorted(made):
        return None
    # byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in printable]
    as_byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {x["content"]: x["id"] for x in parts["added_tokens"]}
    ranks = {bytes(as_byte[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    return tiktoken.Encoding("file", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=special)


class PieceEncoder:
    """Encodes texts with a tokenizer file, as the `tokenizers` library does by default."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.mark = self.tokenizer.token_to_id(self.special[0]) if self.special else None
        self.same = byte_level_encoding(path)
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.starts = np.zeros(0, np.int64)
        self.counts = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _encode(self, found: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each string, and all ids end to end.

        A special token in a text parts it into texts that are encoded on their own. Joining many
        strings by one therefore gives the same ids as many calls, in a fraction of the time.
        """
        if self.mark is None or any(token in text for text in found for token in self.special):
            encoded = [x.ids for x in self.tokenizer.encode_batch_fast(found, add_special_tokens=False)]
            return np.fromiter(map(len, encoded), np.int64, len(encoded)), np.array([i for x in encoded for i in x], np.uint32)
        joined = self.special[0].join([*found, ""])
        ids = np.array(self.same.encode(joined, allowed_special="all") if self.same else self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32)
        marks = np.flatnonzero(ids == self.mark)
        return np.diff(np.concatenate(([-1], marks))) - 1, np.delete(ids, marks)

    def _learn(self, keys: np.ndarray, found: list[str]) -> None:
        encoded = [self._encode(found[i : i + JOINED]) for i in range(0, len(found), JOINED)]
        counts, ids = (np.concatenate(x) for x in zip(*encoded))
        ids = np.concatenate((self.ids, ids))
        starts = len(self.ids) + np.cumsum(counts) - counts
        self.ids = ids
        at = np.searchsorted(self.keys, keys)
        self.keys, self.starts, self.counts = (np.insert(old, at, new) for old, new in ((self.keys, keys), (self.starts, starts), (self.counts, counts)))

    def encode(self, texts: Texts, spans: Spans | None = None) -> tuple[Spans, np.ndarray, np.ndarray, np.ndarray]:
        """The texts' pieces; for each its term (a number per distinct piece), and per term the start and count in `ids`."""
        spans = spans or pieces(texts)
        keys, chosen, terms = np.unique(fingerprints(BYTE_VALUES[texts.data], spans.starts, spans.ends), return_index=True, return_inverse=True)
        if len(self.keys) + len(keys) > MAX_KNOWN:
            self._forget()
        at = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), bool)
        if len(self.keys):
            new = self.keys[np.minimum(at, len(self.keys) - 1)] != keys
        if new.any():
            data = texts.data.tobytes()
            bounds = zip(spans.starts[chosen[new]].tolist(), spans.ends[chosen[new]].tolist())
            self._learn(keys[new], [data[a:b].decode("utf-8", "replace") for a, b in bounds])
            at = np.searchsorted(self.keys, keys)
        return spans, terms, self.starts[at], self.counts[at]


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """The worker's encoder for a tokenizer file."""
    return PieceEncoder(path)


def count_tokens(texts: Texts, path: str) -> np.ndarray:
    """Number of tokens of each text."""
    spans, terms, _, counts = encoder(path).encode(texts)
    sums = np.concatenate(([0], np.cumsum(counts[terms])))
    return sums[spans.first[1:]] - sums[spans.first[:-1]]


def token_ids(texts: Texts, path: str) -> tuple[np.ndarray, np.ndarray, Spans, np.ndarray]:
    """All ids end to end, where each text's ids start (with the end last), and the texts' pieces with their terms."""
    known = encoder(path)
    spans, terms, starts, counts = known.encode(texts)
    per_piece = counts[terms]
    ends = np.cumsum(per_piece)
    at = np.repeat(starts[terms] - (ends - per_piece), per_piece) + np.arange(ends[-1] if len(ends) else 0)
    return known.ids[at], np.concatenate(([0], ends))[spans.first], spans, terms

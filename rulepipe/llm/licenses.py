"""Find licence notices by an exact set-similarity join between text blocks and notice templates.

Documents are read as overlapping blocks of words, templates as sets of words. A block matches a
template when it holds at least a given share of the template's words. All words are ordered by how
often the whole corpus uses them, rarest first, which allows three exact filters: a match must share
one of the template's first words (prefix), hold enough template words at all (length), and have
enough of them left from its first shared word on (position). Only blocks that pass are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField

from rulepipe.llm.arrays import Spans, Texts, as_texts, count_keys, lists, map_texts

#: Blocks are twice as long as their stride, at which they start, so a template of up to a stride's words
#: lies in one block. Longer templates have longer strides, in steps of two.
STRIDE = 32
CONTAINMENT = 0.8
#: Phrases that count wherever their words stand one after the other.
PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
#: Usual wording of licence notices: label and notice.
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache-2", "licensed under the apache license version 2"),
    ("gpl", "licensed under the gnu general public license"),
    ("gpl", "free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license"),
    ("cc-by-nc", "licensed under the creative commons attribution noncommercial license"),
    ("proprietary", "all rights reserved no part of this publication may be reproduced"),
)
FIELDS = [
    StructField("n_words", LongType()),
    StructField("places", ArrayType(LongType())),
    StructField("phrase_labels", ArrayType(StringType())),
    StructField("notice_labels", ArrayType(StringType())),
    StructField("score", DoubleType()),
]


def _fingerprints(phrase: str) -> np.ndarray:
    return as_texts(pa.array([phrase])).words()[1]


@dataclass(frozen=True)
class Templates:
    """Templates as sorted ranks of their distinct words, rank 0 being the corpus's rarest word."""

    vocabulary: np.ndarray
    rank: np.ndarray
    labels: list[str]
    sets: list[np.ndarray]
    phrases: list[np.ndarray | None]
    strides: list[int]
    containment: float

    @classmethod
    def of(cls, phrases: Mapping[str, str], notices: Sequence[tuple[str, str]], vocabulary: np.ndarray, counts: np.ndarray, containment: float) -> Templates:
        rank = np.empty(len(vocabulary), np.int64)
        rank[np.lexsort((vocabulary, counts))] = np.arange(len(vocabulary))
        words = [_fingerprints(text) for text in [*phrases.values(), *(notice for _, notice in notices)]]
        if not all(map(len, words)):
            raise ValueError("a template has no words")
        sets = [np.unique(rank[np.searchsorted(vocabulary, x)]) for x in words]
        exact = [*words[: len(phrases)], *([None] * len(notices))]
        strides = [max(STRIDE, 1 << (len(x) - 1).bit_length()) for x in words]
        return cls(vocabulary, rank, [*phrases, *(label for label, _ in notices)], sets, exact, strides, containment)

    def matches(self, texts: Texts) -> list[pa.Array | np.ndarray]:
        """FIELDS of each text."""
        spans, words = texts.words()
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        ranks = np.where(self.vocabulary[at] == words, self.rank[at], -1)
        least = [len(x) if p is not None else math.ceil(self.containment * len(x) - 1e-9) for x, p in zip(self.sets, self.phrases)]
        prefixes = [x[: len(x) - n + 1] for x, n in zip(self.sets, least)]
        places: list[tuple[int, int, int]] = []
        labels: set[tuple[int, str]] = set()
        score = np.zeros(len(texts))
        for stride in sorted(set(self.strides)):
            own = [i for i, x in enumerate(self.strides) if x == stride]
            for text, start, end in self._candidates(spans, ranks, stride, [prefixes[i] for i in own]):
                held = np.unique(ranks[start:end])
                held = held[held >= 0]
                for i in own:
                    wanted, phrase, enough = self.sets[i], self.phrases[i], least[i]
                    if len(held) < enough:
                        continue
                    shared = np.flatnonzero(np.isin(prefixes[i], held, assume_unique=True))
                    if not len(shared):
                        continue
                    left = len(held) - int(np.searchsorted(held, prefixes[i][shared[0]]))
                    if min(left, len(wanted) - int(shared[0])) < enough:
                        continue
                    overlap = int(np.isin(wanted, held, assume_unique=True).sum())
                    if overlap < enough:
                        continue
                    if phrase is None:
                        labels.add((text, self.labels[i]))
                        score[text] = max(score[text], overlap / len(wanted))
                    elif end - start >= len(phrase):
                        runs = np.lib.stride_tricks.sliding_window_view(words[start:end], len(phrase))
                        for at_word in np.flatnonzero((runs == phrase).all(axis=1)).tolist():
                            places.append((text, start + at_word - int(spans.first[text]), i))
                            score[text] = 1.0
        return [spans.counts, *self._columns(places, labels, len(texts)), score]

    def _candidates(self, spans: Spans, ranks: np.ndarray, stride: int, prefixes: list[np.ndarray]) -> Iterator[tuple[int, int, int]]:
        """Text, first word and end of each block that holds a word of a prefix."""
        n_blocks = np.maximum(-(-spans.counts // stride), 1)
        first_block = np.cumsum(n_blocks) - n_blocks
        opening = np.zeros(len(self.vocabulary) + 1, bool)
        opening[np.concatenate(prefixes)] = True
        rare = np.flatnonzero(opening[ranks])
        owner = spans.owners[rare]
        block = first_block[owner] + (rare - spans.first[owner]) // stride
        # a word lies in the block that starts in its stride and in the one before
        for number in np.unique(np.concatenate((block, block[block > first_block[owner]] - 1))).tolist():
            text = int(np.searchsorted(first_block, number, side="right")) - 1
            start = int(spans.first[text]) + (number - int(first_block[text])) * stride
            yield text, start, min(start + 2 * stride, int(spans.first[text + 1]))

    def _columns(self, places: list[tuple[int, int, int]], labels: set[tuple[int, str]], size: int) -> list[pa.Array]:
        places = sorted(set(places))  # overlapping blocks find a place twice
        named = sorted({(text, self.labels[phrase]) for text, _, phrase in places})
        found = sorted(labels)
        counts = (np.bincount(np.array([x[0] for x in rows], np.int64), minlength=size) for rows in (places, named, found))
        values = (pa.array([x[1] for x in places], pa.int64()), pa.array([x[1] for x in named], pa.string()), pa.array([x[1] for x in found], pa.string()))
        return [lists(n, v) for n, v in zip(counts, values)]


def license_matches(
    documents: DataFrame,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
    phrases: Mapping[str, str] = PHRASES,
    notices: Sequence[tuple[str, str]] = NOTICES,
    containment: float = CONTAINMENT,
) -> DataFrame:
    """The licence phrases and notices of each document.

    Adds n_words; places, the word numbers where a phrase starts (one entry per phrase and place);
    phrase_labels and notice_labels, distinct and sorted; and score, the largest share of a template's
    words found in one block (1 for a phrase, 0 without a match). Words are runs of digits, letters
    and characters beyond ASCII, compared without ASCII case; a null text has none. The first pass
    counts the templates' words over the whole corpus, the second joins.
    """
    vocabulary = np.unique(np.concatenate([_fingerprints(x) for x in [*phrases.values(), *(notice for _, notice in notices)]]))

    def known(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        spans, words = texts.words()
        at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
        hit = vocabulary[at] == words
        return spans.owners[hit], at[hit]

    counts = np.zeros(len(vocabulary), np.int64)
    for row in count_keys(documents, known, len(vocabulary), text).collect():  # one row per template word at most
        counts[row["key"]] = row["count"]
    templates = Templates.of(phrases, notices, vocabulary, counts, containment)
    return map_texts(documents, templates.matches, FIELDS, text, list(keep))

"""Language identification by comparing rank-order profiles of character n-grams.

The most frequent n-grams of a language, in order, are its profile. A document is given the language
whose profile its own most frequent n-grams fit best: the out-of-place distance adds up how far each
n-gram's rank in the document lies from its rank in the profile.

N-grams are taken from the UTF-8 bytes of lower-cased text in which everything that is not a letter
counts as one space, and are numbered by a 16-bit hash.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from rulepipe.llm.arrays import BYTE_VALUES, LOWER, Texts, byte_class, count_keys, map_texts

PROFILE_SIZE = 400
ORDERS = (1, 2, 3, 4)
UNKNOWN = "und"
LETTER_BYTES = byte_class((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
#: Lower-cases ASCII and makes a space of every ASCII character that is no letter.
PLAIN = np.where(LETTER_BYTES, LOWER, 32).astype(np.uint8)
FIELDS = [StructField("language", StringType()), StructField("score", DoubleType())]


def ngrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text number and 16-bit number of every n-gram, text by text; those of blanks alone are left out."""
    plain = PLAIN[texts.data]
    blank = plain == 32
    room = np.repeat(texts.offsets[1:], texts.lengths) - np.arange(len(plain))
    # a run of blanks counts as its first one
    single = ~blank
    single[:1] = True
    single[1:] |= ~blank[:-1]
    values = BYTE_VALUES[plain]
    key = np.zeros(len(plain), np.uint64)
    # a row per order and a column per byte, so that columns taken in turn give the n-grams text by text
    found = np.zeros((max(ORDERS), len(plain)), np.uint16)
    use = np.zeros(found.shape, bool)
    for order in range(1, max(ORDERS) + 1):
        shifted = values[order - 1 :]
        size = len(shifted)
        key = key[:size] * np.uint64(0x100000001B3) + shifted
        if order in ORDERS:
            blanks = blank if order == 1 else blank[:size] & blank[1 : size + 1]
            use[order - 1, :size] = single[:size] & (room[:size] >= order) & ~blanks
            found[order - 1, :size] = (key * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)
    counts = texts.per_text(use.sum(axis=0, dtype=np.uint8))
    return np.repeat(np.arange(len(texts)), counts), found.T[use.T]


def top(keys: np.ndarray, size: int) -> np.ndarray:
    """The most frequent of some 16-bit keys, most frequent first; ties in order of the key."""
    ordered = np.sort(keys, kind="stable")
    starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    counts = np.diff(starts, append=len(ordered))
    if len(counts) > size:  # only keys as frequent as the last one taken need to be put in order
        frequent = counts >= np.partition(counts, -size)[-size]
        starts, counts = starts[frequent], counts[frequent]
    return ordered[starts[np.argsort(-counts, kind="stable")[:size]]]


@dataclass(frozen=True)
class Profiles:
    """For each language, the rank of every n-gram number; unranked ones hold the profile size."""

    languages: list[str]
    ranks: np.ndarray
    size: int

    def identify(self, texts: Texts) -> list[pa.Array]:
        """FIELDS of each text."""
        owners, keys = ngrams(texts)
        first = np.searchsorted(owners, np.arange(len(texts) + 1))
        has_letter = texts.per_text(LETTER_BYTES[texts.data]) > 0
        ascii_letter = texts.per_text(LETTER_BYTES[texts.data] & (texts.data < 128)) > 0
        names, scores = [], []
        for i in range(len(texts)):
            found = has_letter[i] and (ascii_letter[i] or any(map(str.isalpha, texts.data[texts.offsets[i] : texts.offsets[i + 1]].tobytes().decode("utf-8", "replace"))))
            if not found or not self.languages:
                names.append(UNKNOWN)
                scores.append(0.0)
                continue
            own = top(keys[first[i] : first[i + 1]], self.size)
            ranks = self.ranks[:, own]
            places = np.abs(ranks - np.arange(len(own)))
            distance = np.where(ranks == self.size, self.size, places).sum(axis=1)
            best = int(np.argmin(distance))
            names.append(self.languages[best])
            scores.append(1.0 - float(distance[best]) / (self.size * len(own)))
        return [pa.array(names, pa.string()), pa.array(scores, pa.float64())]


def learn_profiles(documents: DataFrame, text: str = "text", language: str = "lang", size: int = PROFILE_SIZE) -> Profiles:
    """Profiles of all languages in the documents, from every whole text with a non-null language."""
    counted = count_keys(documents.where(F.col(language).isNotNull()), ngrams, 1 << 16, text, language)
    ranked = counted.withColumn("rank", F.row_number().over(Window.partitionBy("group").orderBy(F.desc("count"), "key")))
    rows = ranked.where(F.col("rank") <= size).select("group", "key", "rank").collect()  # `size` rows per language
    languages = sorted({row["group"] for row in rows})
    ranks = np.full((len(languages), 1 << 16), size, dtype=np.int32)
    for row in rows:
        ranks[languages.index(row["group"]), row["key"]] = row["rank"] - 1
    return Profiles(languages, ranks, size)


def identify_language(documents: DataFrame, profiles: Profiles, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Adds language and score (1: the n-grams' ranks are the profile's; 0: none is in the profile).

    A text that is null or has no letter gets `und` and 0. Ties go to the first language by name.
    """
    return map_texts(documents, profiles.identify, FIELDS, text, list(keep))

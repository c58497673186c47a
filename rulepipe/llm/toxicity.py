"""Toxicity scores that see through disguised words.

Writers hide words behind digits and signs (`m0ron`), gaps (`m o r o n`) and repeated letters
(`mooron`). A noisy-channel model undoes that: each character of a suspicious string could stand for
certain letters or for nothing, and a Viterbi search picks the reading that a character language
model, counted over the whole corpus, finds most likely. The restored words are scored with the rest.

The score is a logistic regression over how often a text uses the words and word beginnings that
best tell labelled toxic documents from clean ones.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructField

from rulepipe.llm.arrays import BYTE_VALUES, LOWER, VISIBLE_BYTES, Spans, Texts, as_texts, byte_class, count_keys, fingerprints, lists, map_texts
from rulepipe.storage import run_folder

#: The regression is fitted on at most so many labelled documents of either class, those whose id hashes lowest.
MAX_TRAINING_ROWS = 6_000
#: Words and word beginnings that the regression uses.
MAX_FEATURES = 250
#: Beginnings of these many bytes count as features beside whole words.
BEGINNINGS = (4, 5, 6, 7, 8)
#: A feature counts once for each of these numbers of uses that a text reaches.
USES = (1, 2, 4)
#: A feature is strong if toxic texts have it so many times as often as clean ones. The uses of all
#: strong features together count like one more feature, so that a rare word weighs like a common one.
STRONG = 30
TOGETHER = (1, 3, 6, 12)

LETTERS = byte_class((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
PLAIN_LETTERS = byte_class((0x41, 0x5A), (0x61, 0x7A))
#: What a sign inside a word may stand for.
DISGUISES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c"}
SEPARATORS = ".-_*~'"
INSIDE = np.isin(np.arange(256), [ord(c) for c in [*DISGUISES, *SEPARATORS]])
SIGNS = np.isin(np.arange(256), [ord(c) for c in DISGUISES])
#: Punctuation before and after words.
OPENING, CLOSING = "\"'([{", ".,;:!?*#%&)]}\"'"
PUNCTUATION = np.isin(np.arange(256), [ord(c) for c in OPENING + CLOSING])
#: Log-probabilities of the channel: a sign stands for one of its letters, a sign or a repeated letter for nothing.
AS_LETTER, AS_NOTHING, AS_REPEAT = -0.7, -14.0, -1.5
ALPHABET = 28  # word boundary, a to z, any other letter


def lowered(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z and the accented capitals of Latin-1 lower-cased."""
    low = LOWER[data]
    accented = np.flatnonzero((data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97) & (data[:-1] == 0xC3)) + 1
    low[accented] += 0x20
    return low


def character_codes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text number and trigram number of every letter and word end, given the two characters before it."""
    data = LOWER[texts.data]
    code = np.where((data >= 0x61) & (data <= 0x7A), data.astype(np.int64) - 0x60, np.where(data >= 0x80, ALPHABET - 1, 0))
    starts = np.zeros(len(code), bool)
    starts[texts.offsets[:-1][texts.lengths > 0]] = True
    one = np.concatenate(([0], code[:-1]))[: len(code)]
    two = np.concatenate(([0, 0], code[:-2]))[: len(code)]
    one[starts] = 0
    two[starts] = 0
    two[one == 0] = 0
    used = (code > 0) | (one > 0)
    return np.repeat(np.arange(len(texts)), texts.lengths)[used], ((two * ALPHABET + one) * ALPHABET + code)[used]


def character_model(documents: DataFrame, text: str = "text") -> np.ndarray:
    """Log-probability of each character after any two others, from every whole text."""
    counts = np.full(ALPHABET**3, 0.1)
    for row in count_keys(documents, character_codes, ALPHABET**3, text).collect():  # at most one row per trigram
        counts[row["key"]] += row["count"]
    counts = counts.reshape(ALPHABET, ALPHABET, ALPHABET)
    return np.log(counts / counts.sum(axis=2, keepdims=True)).astype(np.float32)


def _letters(word: tuple | None) -> str:
    letters = []
    while word:
        word, letter = word
        letters.append(letter)
    return "".join(reversed(letters))


def restore(disguised: str, model: np.ndarray, several: bool = False) -> str:
    """The most likely letters behind a string, by a Viterbi search over the two letters written last.

    With `several`, a gap may also stand for the end of a word. A word being written is its last letter
    and the word before it, so that a string of any length costs the same per character.
    """
    states: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
    for character in disguised.lower():
        options = DISGUISES.get(character, "" if character in SEPARATORS or not character.isalpha() else character)
        plain = character.isalpha()
        following: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for (two, one), (score, word) in states.items():
            ways = [(score + (0.0 if plain else AS_LETTER), letter) for letter in options]
            if plain and word and word[1] == character:
                ways.append((score + AS_REPEAT, ""))
            elif not plain:
                ways.append((score + (AS_NOTHING if options else 0.0), ""))
            if several and one and character.isspace():
                ways.append((score, " "))
            for total, letter in ways:
                state = (two, one)
                if letter:
                    code = 0 if letter == " " else ord(letter) - 0x60 if "a" <= letter <= "z" else ALPHABET - 1
                    total, state = total + float(model[two, one, code]), (one if code else 0, code)
                if state not in following or total > following[state][0]:
                    following[state] = (total, (word, letter) if letter else word)
        states = following
    return max((score + float(model[two, one, 0]), _letters(word)) for (two, one), (score, word) in states.items())[1]


def suspicious(texts: Texts) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Different strings that may hide a word; for each place of one, its number and its text's.

    These are all strings with a letter and a sign, a digit or a repeated letter, and runs of three or
    more single characters, a letter among them, with the punctuation around them.
    """
    data, tokens = texts.data, texts.spans(VISIBLE_BYTES)
    if not len(tokens):
        return [], np.zeros(0, np.int64), np.zeros(0, np.int64)

    def among(inside: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(inside)))
        return sums[ends] - sums[starts]

    letter, low = PLAIN_LETTERS[data], LOWER[data]
    odd = INSIDE[data] | (data >= 0x30) & (data <= 0x39)
    odd[1:] |= letter[1:] & (low[1:] == low[:-1])
    letters = among(letter, tokens.starts, tokens.ends)
    hit = (letters > 0) & (among(odd, tokens.starts, tokens.ends) > 0)

    lengths = tokens.ends - tokens.starts
    bare = lengths - among(PUNCTUATION[data], tokens.starts, tokens.ends)
    single = (lengths == 1) & (letter | SIGNS[data])[tokens.starts] | (bare == 1) & (among(letter | SIGNS[data] & ~PUNCTUATION[data], tokens.starts, tokens.ends) == 1)
    same_run = single[1:] & single[:-1] & (tokens.owners[1:] == tokens.owners[:-1])
    opens = np.flatnonzero(single & ~np.concatenate(([False], same_run)))
    closes = np.flatnonzero(single & ~np.concatenate((same_run, [False])))
    long_run = (closes - opens >= 2) & (among(letter, tokens.starts[opens], tokens.ends[closes]) > 0)
    starts = np.concatenate((tokens.starts[hit], tokens.starts[opens[long_run]]))
    ends = np.concatenate((tokens.ends[hit], tokens.ends[closes[long_run]]))
    owners = np.searchsorted(texts.offsets, starts, side="right") - 1
    _, chosen, same = np.unique(fingerprints(BYTE_VALUES[data], starts, ends), return_index=True, return_inverse=True)
    found = [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(starts[chosen].tolist(), ends[chosen].tolist())]
    return found, same, owners


@dataclass(frozen=True)
class Words:
    """Turns texts into numbered words and word beginnings, disguised ones included."""

    model: np.ndarray
    known: dict[str, str] = field(default_factory=dict, compare=False)

    def _restored(self, disguised: str) -> str:
        """The words behind a string that it does not show openly."""
        disguised = disguised.lstrip(OPENING).rstrip(CLOSING).lower()
        if disguised not in self.known:
            if len(self.known) >= 100_000:
                self.known.clear()
            readings = [restore(disguised, self.model)]
            if len(disguised.split()) > 1:  # one spaced word, or several
                readings.append(restore(disguised, self.model, several=True))
            shown = set(re.findall(r"[^\W\d_]+", disguised))
            self.known[disguised] = " ".join(dict.fromkeys(x for reading in readings for x in reading.split() if x not in shown))
        return self.known[disguised]

    def features(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Text number and fingerprint of each word and beginning."""
        owners, keys = self._of(lowered(texts.data), texts.spans(LETTERS))
        hidden, same, places = suspicious(texts)
        if hidden:
            restored = as_texts(pa.array([self._restored(x) for x in hidden], pa.large_string()))
            string, more = self._of(restored.data, restored.spans(LETTERS))
            counts = np.bincount(string, minlength=len(hidden))
            here = counts[same]
            at = np.repeat((np.cumsum(counts) - counts)[same] - (np.cumsum(here) - here), here) + np.arange(here.sum())
            owners, keys = np.concatenate((owners, np.repeat(places, here))), np.concatenate((keys, more[np.argsort(string, kind="stable")][at]))
        return owners, keys

    @staticmethod
    def _of(data: np.ndarray, words: Spans) -> tuple[np.ndarray, np.ndarray]:
        values, lengths = BYTE_VALUES[data], words.ends - words.starts
        owners, starts, ends = [words.owners], [words.starts], [words.ends]
        for size in BEGINNINGS:
            longer = lengths > size
            owners.append(words.owners[longer])
            starts.append(words.starts[longer])
            ends.append(words.starts[longer] + size)
        # a whole word and a beginning of the same letters are different features
        whole = np.zeros(sum(map(len, owners)), np.uint64)
        whole[: len(words)] = 1
        return np.concatenate(owners), fingerprints(values, np.concatenate(starts), np.concatenate(ends)) ^ whole


@dataclass(frozen=True)
class ToxicityModel:
    words: Words
    keys: np.ndarray
    strong: np.ndarray
    weights: np.ndarray
    base: float

    def score(self, texts: Texts) -> np.ndarray:
        return 1 / (1 + np.exp(-self.base - use_table(self.words, self.keys, self.strong, texts) @ self.weights))


def table_width(keys: np.ndarray) -> int:
    """Columns of the table of uses."""
    return len(USES) * len(keys) + len(TOGETHER) if len(keys) else 0


def use_table(words: Words, keys: np.ndarray, strong: np.ndarray, texts: Texts) -> np.ndarray:
    """For each text and feature, which numbers of uses are reached."""
    if not len(keys):
        return np.zeros((len(texts), 0))
    owners, found = words.features(texts)
    maybe = np.zeros(1 << 16, bool)
    maybe[keys >> np.uint64(48)] = True
    likely = np.flatnonzero(maybe[found >> np.uint64(48)])
    at = np.minimum(np.searchsorted(keys, found[likely]), len(keys) - 1)
    hit = keys[at] == found[likely]
    uses = np.bincount(owners[likely][hit] * len(keys) + at[hit], minlength=len(texts) * len(keys)).reshape(len(texts), len(keys))
    together = uses[:, strong].sum(axis=1, keepdims=True)
    return np.concatenate([*(uses >= n for n in USES), *(together >= n for n in TOGETHER)], axis=1).astype(np.float64)


def present(words: Words, texts: Texts) -> list[pa.Array]:
    """The different features of each text."""
    owners, keys = words.features(texts)
    order = np.lexsort((keys, owners))
    owners, keys = owners[order], keys[order]
    first = np.concatenate(([True], (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1])))[: len(keys)]
    return [lists(np.bincount(owners[first], minlength=len(texts)), pa.array(keys[first].view(np.int64)))]


def telling_features(sample: DataFrame, words: Words, n_clean: int, n_toxic: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted fingerprints of the features whose presence says most about the class, and which are strong."""
    found = map_texts(sample, lambda texts: present(words, texts), [StructField("features", ArrayType(LongType()))], keep=["y"])
    counted = found.select("y", F.explode("features").alias("key")).groupBy("key").agg(F.sum("y").alias("toxic"), F.sum(1 - F.col("y")).alias("clean"))
    p, q, both = F.col("toxic") / n_toxic, F.col("clean") / n_clean, (F.col("toxic") + F.col("clean")) / (n_toxic + n_clean)

    def fit(x: Column, share: Column) -> Column:
        share = F.greatest(F.least(share, F.lit(1 - 1e-9)), F.lit(1e-9))
        return x * F.log(share) + (1 - x) * F.log(1 - share)

    gain = n_toxic * (fit(p, p) - fit(p, both)) + n_clean * (fit(q, q) - fit(q, both))
    often = counted.where((F.col("toxic") >= max(3, n_toxic // 500)) & (p > q)).withColumn("gain", gain).where("gain > 5")
    best = often.orderBy(F.desc("gain"), "key").limit(MAX_FEATURES).collect()
    keys = np.array([row["key"] for row in best], np.int64).view(np.uint64)
    strong = np.array([row["toxic"] / n_toxic > STRONG * (row["clean"] + 0.5) / n_clean for row in best], bool)
    order = np.argsort(keys)
    return keys[order], strong[order]


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1.0, rounds: int = 12) -> tuple[np.ndarray, float]:
    """Weighted logistic regression by Newton's method; the intercept is not shrunk.

    `x` holds truth values, of which a thousand rows at a time are turned into numbers.
    """
    penalty = np.full(x.shape[1] + 1, ridge)
    penalty[-1] = 1e-3
    w = np.zeros(x.shape[1] + 1)
    for _ in range(rounds):
        slope, curve = -penalty * w, np.diag(penalty)
        for at in range(0, len(x), 1000):
            rows = np.concatenate((x[at : at + 1000], np.ones((len(x[at : at + 1000]), 1))), axis=1)
            p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
            slope += rows.T @ (weight[at : at + 1000] * (y[at : at + 1000] - p))
            curve += (rows * (weight[at : at + 1000] * p * (1 - p) + 1e-6)[:, None]).T @ rows
        w += np.linalg.solve(curve, slope)
    return w[:-1], float(w[-1])


def train(documents: DataFrame, labels: DataFrame, label: str, use: Column, doc_id: str = "doc_id", text: str = "text", max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Count the character model over all documents and fit the regression on a bounded sample.

    The sample holds at most `max_rows` documents of either class that `use` (over the labels) allows;
    the classes keep their true weights. Repeated texts count once. Without toxic or without clean
    examples, every document gets the same score. The driver gets a few bits per document of the
    sample, never its text.
    """
    spark = documents.sparkSession
    words = Words(character_model(documents, text))
    allowed = labels.where(use & F.col(label).isNotNull()).select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("y"))
    totals = {row["y"]: row["count"] for row in allowed.groupBy("y").count().collect()}
    share = totals.get(1, 0) / max(sum(totals.values()), 1)
    chosen = [allowed.where(F.col("y") == y).orderBy(F.xxhash64("id"), "id").limit(max_rows) for y in (0, 1)]
    texts = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where(F.col("text").isNotNull())
    written = run_folder(spark, "toxicity-sample")
    texts.join(F.broadcast(chosen[0].union(chosen[1])), "id").groupBy("text").agg(F.min("y").alias("y")).write.parquet(written)
    sample = spark.read.parquet(written)
    sizes = {row["y"]: row["count"] for row in sample.groupBy("y").count().collect()}
    if len(sizes) < 2:
        share = min(max(share, 0.01), 0.99)
        return ToxicityModel(words, np.zeros(0, np.uint64), np.zeros(0, bool), np.zeros(0), float(np.log(share / (1 - share))))
    keys, strong = telling_features(sample, words, sizes[0], sizes[1])

    def uses(texts: Texts) -> list[pa.Array]:
        return [pa.array([row.tobytes() for row in np.packbits(use_table(words, keys, strong, texts) > 0, axis=1)], pa.binary())]

    table = map_texts(sample, uses, [StructField("uses", BinaryType())], keep=["y"]).toArrow().sort_by([("y", "ascending"), ("uses", "ascending")])
    bits = np.frombuffer(b"".join(table["uses"].to_pylist()), np.uint8).reshape(len(table), -(-table_width(keys) // 8))
    x = np.unpackbits(bits, axis=1, count=table_width(keys)).astype(bool)
    y = table["y"].to_numpy()
    true = np.array([1 - share, share]) * len(y) / np.array([sizes[0], sizes[1]])
    weights, base = fit_logistic(x, y, true[y])
    return ToxicityModel(words, keys, strong, weights, base)


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text", keep: Sequence[str] | None = ("doc_id",)) -> DataFrame:
    """Adds toxicity, the probability that a document is toxic; null and empty texts have no words."""
    return map_texts(documents, lambda texts: [model.score(texts)], [StructField("toxicity", DoubleType())], text, keep)

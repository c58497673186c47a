"""Quality rules as a ledger: measure each document once, keep one failure bit per rule, judge later.

The ledger holds the measurements and a bitmask of failed rules for every document. A policy is a
set of rule names with a version; applying one, or asking what each of its rules removes, only
combines bits and never reads a text again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from rulepipe.llm.arrays import BYTE_VALUES, VISIBLE_BYTES, Texts, byte_class, fingerprints, map_texts, windows

REPEAT_WINDOW = 8
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))
LINE_BYTES = ~byte_class((0x0A, 0x0A))
UPPER = byte_class((0x41, 0x5A))
LETTERS = byte_class((0x41, 0x5A), (0x61, 0x7A))
DIGITS = byte_class((0x30, 0x39))
#: Bytes that begin a UTF-8 character.
CHARACTER_STARTS = ~byte_class((0x80, 0xBF))
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stuttered", "n_letters", "n_upper", "n_digits")


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two masks: keys that occur more than once, and those of them that are not the first."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), bool)
    any_ = np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    any_[order[1:][same]] = True
    any_[order[:-1][same]] = True
    return any_, again


def measure(texts: Texts) -> list[np.ndarray]:
    """The MEASURES of each text."""
    words, lines = texts.spans(VISIBLE_BYTES), texts.spans(LINE_BYTES)
    values = BYTE_VALUES[texts.data]
    seed = BYTE_VALUES[:1]

    worded = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    line_keys = fingerprints(values, lines.starts, lines.ends)[worded] ^ (lines.owners[worded].astype(np.uint64) * seed)
    dup_lines = np.bincount(lines.owners[worded][repeated(line_keys)[1]], minlength=len(texts))

    first, owners = windows(words, REPEAT_WINDOW)
    word_keys = fingerprints(values, words.starts, words.ends)
    stuttered = np.flatnonzero((word_keys[1:] == word_keys[:-1]) & (words.owners[1:] == words.owners[:-1])) + 1
    keys = fingerprints(word_keys, first, first + REPEAT_WINDOW)
    twice = first[repeated(keys ^ (owners.astype(np.uint64) * seed))[0]]
    size = len(words) + 1
    cover = np.bincount(twice, minlength=size) - np.bincount(twice + REPEAT_WINDOW, minlength=size)
    repeat_words = np.bincount(words.owners[np.cumsum(cover)[:-1] > 0], minlength=len(texts))

    def count(table: np.ndarray) -> np.ndarray:
        return texts.per_text(table[texts.data])

    return [
        words.counts,
        count(CHARACTER_STARTS & VISIBLE_BYTES),
        count(SYMBOLS),
        np.bincount(lines.owners[worded], minlength=len(texts)),
        dup_lines,
        repeat_words,
        np.bincount(words.owners[stuttered], minlength=len(texts)),
        count(LETTERS),
        count(UPPER),
        count(DIGITS),
    ]


@dataclass(frozen=True)
class Rule:
    """A named condition, in SQL over the measurements, under which a document fails."""

    name: str
    fails: str


#: In the order of their bits; new rules go to the end, so that stored ledgers stay readable.
RULES = (
    Rule("too_few_words", "n_words < 20"),
    Rule("repeated_text", "100 * n_repeat_words > 30 * n_words"),
    Rule("many_symbols", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "2 * n_dup_lines > n_lines"),
    Rule("shouting", "2 * n_upper > n_letters"),
    Rule("word_length", "word_chars < 2 * n_words or word_chars > 15 * n_words"),
    Rule("mostly_digits", "2 * n_digits > word_chars"),
    Rule("stuttering", "10 * n_stuttered > 3 * n_words"),
)


@dataclass(frozen=True)
class Policy:
    """The rules that a document must pass."""

    version: str
    rules: Sequence[str]

    def mask(self, rules: Sequence[Rule] = RULES) -> int:
        bits = {rule.name: 1 << i for i, rule in enumerate(rules)}
        return sum(bits[name] for name in set(self.rules))


BASE_POLICY = Policy("base", ("too_few_words", "repeated_text"))
DEFAULT_POLICY = Policy("2", tuple(rule.name for rule in RULES))


def rule_ledger(documents: DataFrame, text: str = "text", keep: Sequence[str] = ("doc_id",), rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row per document: the carried columns, the MEASURES and `failures`, one bit per rule.

    Words are runs of anything but ASCII white space. A repeated word lies in a window of 8 words
    that occurs twice or more in its text; a repeated line has a word and equals an earlier line; a
    stuttered word equals the one before it. A null or empty text measures 0 everywhere. Carried
    columns of the same names give way.
    """
    measured = map_texts(documents, measure, [StructField(name, LongType()) for name in MEASURES], text, list(keep))
    bits = [F.when(F.expr(rule.fails), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, rule in enumerate(rules)]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return measured.withColumn("failures", total)


def passes(policy: Policy, rules: Sequence[Rule] = RULES) -> Column:
    """Whether a ledger row meets a policy."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask(rules))) == 0


def ablation(ledger: DataFrame, policy: Policy, rules: Sequence[Rule] = RULES) -> DataFrame:
    """For each rule of a policy, how many documents fail it, and how many fail nothing else.

    The second figure is what dropping the rule would bring back. The ledger is first counted by its
    bits, of which there are few combinations, so its size does not matter to what follows.
    """
    mask: Mapping[str, int] = {rule.name: 1 << i for i, rule in enumerate(rules) if rule.name in policy.rules}
    failed = F.col("failures").bitwiseAND(F.lit(policy.mask(rules)))
    counted = ledger.groupBy(failed.alias("failed")).agg(F.count("*").alias("documents"))
    each = F.explode(F.array(*(F.struct(F.lit(k).alias("rule"), F.lit(v).cast("long").alias("bit")) for k, v in mask.items())))
    hit = F.col("failed").bitwiseAND(F.col("each.bit")) != 0
    return (
        counted.select("failed", "documents", each.alias("each"))
        .groupBy(F.col("each.rule").alias("rule"))
        .agg(
            F.sum(F.when(hit, F.col("documents")).otherwise(0)).alias("failed"),
            F.sum(F.when(F.col("failed") == F.col("each.bit"), F.col("documents")).otherwise(0)).alias("failed_alone"),
        )
        .select(F.lit(policy.version).alias("policy"), "rule", "failed", "failed_alone")
    )

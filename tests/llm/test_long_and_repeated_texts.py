"""Passages, notices and words that need several passes, long blocks or long strings."""

from collections import Counter

import numpy as np

from rulepipe.llm import decontaminate, licenses, toxicity


def test_every_number_of_passes_keeps_repeated_rows_and_rows_without_an_id(spark):
    first, second = (" ".join(f"{x}{i}" for i in range(30)) for x in "ab")
    rows = [(1, first), (1, first), (1, second), (None, f"{first} {second}"), (None, f"{first} {second}"), (2, "other"), (3, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([("x", first), (None, second), ("y", f"c {second}")], "item_id string, text string")
    results = []
    for limit in (1 << 20, 1):
        found = decontaminate.benchmark_spans(documents, benchmark, pattern_bytes=limit)
        assert found.columns == ["doc_id", "n_words", "spans", "items"]
        results.append(Counter((r.doc_id, r.n_words, tuple(map(tuple, r.spans)), frozenset(r["items"])) for r in found.collect()))
    whole = ((0, 30),)
    assert results[0] == results[1] == {
        (1, 30, whole, frozenset("x")): 2,
        (1, 30, whole, frozenset(["y", None])): 1,
        (None, 60, ((0, 60),), frozenset(["x", "y", None])): 2,
        (2, 1, (), frozenset()): 1,
        (3, 0, (), frozenset()): 1,
    }


def test_a_notice_of_several_hundred_words_is_found_with_some_changed(spark):
    draw = np.random.default_rng(3)
    notice = [f"term{i}" for i in draw.integers(0, 300, 700)]
    other = [f"word{i}" for i in draw.integers(0, 900, 5000)]
    templates = [("long", " ".join(notice)), ("short", "all rights reserved by nobody")]

    def held(words):  # the largest share of the notice's words in any run of 1024 words, at every place
        wanted = set(notice)
        return max(len(wanted & set(words[i : i + 1024])) for i in range(max(1, len(words) - 1023))) / len(wanted)

    changed = ["changed" if i % 12 == 0 else x for i, x in enumerate(notice)]
    texts = [other[:1500] + changed + other[1500:], other, notice[:300] + other, other[:70] + ["Nobody", "reserved", "all", "rights"]]
    documents = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r for r in licenses.license_matches(documents, notices=templates).collect()}
    assert [found[i].notice_labels for i in range(4)] == [["long"], [], [], ["short"]]
    assert [held(x) >= licenses.CONTAINMENT for x in texts] == [True, False, False, False]
    assert found[0].score == held(texts[0])


def test_a_string_of_a_million_characters_is_restored(spark):
    model = toxicity.character_model(spark.createDataFrame([("did more " * 20,)], "text string"))
    long = "more" * 250_000
    assert toxicity.restore(long, model) == long

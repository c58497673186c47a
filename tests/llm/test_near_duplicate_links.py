"""Classes of near-duplicates against a comparison of all pairs, on edited copies made up for the test."""

from collections import Counter

import numpy as np
import pytest

from rulepipe.llm import near_duplicates


def runs(text):
    words = text.split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)) if words)


def all_pairs_classes(texts):
    """The class of each text by comparing every pair, and the similarities."""
    sets, least = [runs(t) for t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            shared = sum((sets[a] & sets[b]).values())
            if shared and shared >= 0.8 * (sum(sets[a].values()) + sum(sets[b].values()) - shared) and least[a] != least[b]:
                one, other = sorted((least[a], least[b]))
                least = [one if x == other else x for x in least]
    return least


@pytest.mark.parametrize("meeting", [near_duplicates.MEETING, 2000])
def test_chains_of_edited_copies_are_one_class_as_by_all_pairs(spark, monkeypatch, meeting):
    monkeypatch.setattr(near_duplicates, "MEETING", meeting)
    draw = np.random.default_rng(11)
    texts = [" ".join(f"w{x}" for x in draw.integers(0, 5000, 200))]
    for _ in range(260):  # each copy changes some words of an earlier one, so most are unlike the first
        words = texts[draw.integers(len(texts))].split()
        for at in draw.integers(0, len(words), draw.integers(1, 9)):
            words[at] = f"n{draw.integers(10**6)}"
        texts.append(" ".join(words))
    texts += [" ".join(f"u{x}" for x in draw.integers(0, 10**6, 80)) for _ in range(30)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    classes = {r.doc_id: r.class_id for r in found.collect()}
    expected = all_pairs_classes(texts)
    assert len(set(expected)) > 31
    same = [(a, b) for a in range(len(texts)) for b in range(a) if expected[a] == expected[b]]
    assert all(expected[i] == expected[c] for i, c in classes.items())  # nothing unlike is joined
    assert sum(classes[a] == classes[b] for a, b in same) >= 0.98 * len(same)

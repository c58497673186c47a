import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rulepipe.operators import rules as R
from rulepipe.operators.reshape import pivot_max
from rulepipe.specs import RuleSpec


def test_one_stage_reads_input_two_stages_chain(spark):
    pair = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    one = R.rule_stage(pair, [RuleSpec("a", "a + 1"), RuleSpec("d", "a * 10")])
    assert one.columns == ["b", "c", "a", "d"] and one.first() == (2, 3, 2, 10)
    two = R.rule_sequence(pair, [RuleSpec("a", "a + 1", priority=1), RuleSpec("d", "a * 10", priority=2)], 1, 2)
    assert two.columns == ["b", "c", "a", "d"] and two.first() == (2, 3, 2, 20)


def test_rename_and_drop_rules(spark):
    df = spark.createDataFrame([(1, "x", "y", "z")], "k int, Book string, loaded_at string, c string")
    out = R.rule_stage(df, [RuleSpec("book_code", " BOOK ", kind="Rename"), RuleSpec(None, "C, LOADED_AT ", kind="drop")])
    assert out.columns == ["k", "book_code"] and out.first() == (1, "x")


def test_gaps_are_skipped_and_kinds_ignore_case(spark):
    df = spark.createDataFrame([(1,)], "a int")
    rules = [RuleSpec("b", "a + 1", kind="Expression", priority=1), RuleSpec("c", "b * 2", kind="CASE", priority=5)]
    assert R.rule_sequence(df, rules, 1, 9).first() == (1, 2, 4)


def test_additive_chain_rejects_non_additive_rules(spark):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(ValueError):
        R.rule_chain_additive(df, [RuleSpec("a", "a + 1")], 1, 1)
    with pytest.raises(ValueError):
        R.rule_chain_additive(df, [RuleSpec("b", "a", kind="Rename")], 1, 1)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(-5, 5)), min_size=1, max_size=6))
def test_additive_chain_equals_sequence(spark, draws):
    df = spark.createDataFrame([(1, 2), (None, 4)], "a int, b int")
    rules, source = [], "a"
    for prio in sorted({p for p, _ in draws}):
        outs = []
        for j, (p, k) in enumerate(d for d in draws if d[0] == prio):
            name = f"o{prio}_{j}"
            rules.append(RuleSpec(name, f"coalesce({source}, 0) + {k}", priority=prio))
            outs.append(name)
        source = outs[0]
    a = R.rule_sequence(df, rules, 1, 3)
    b = R.rule_chain_additive(df, rules, 1, 3)
    assert a.columns == b.columns
    assert sorted(a.collect(), key=str) == sorted(b.collect(), key=str)


def test_pivot_max(spark):
    cells = spark.createDataFrame([(1, "a", 1), (1, "a", 5), (1, "b", 2), (2, "a", 3)], "g int, c string, v int")
    out = pivot_max(cells, ["g"], "c", "v", ["a", "b"]).orderBy("g").collect()
    assert [tuple(r) for r in out] == [(1, 5, 2), (2, 3, None)]
    strings = spark.createDataFrame([(1, "a", "x"), (1, "a", "y")], "g int, c string, v string")
    assert pivot_max(strings, ["g"], "c", "v").first() == (1, "y")

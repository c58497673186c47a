import pytest

from rulepipe.operators.joins import join_stages, join_step
from rulepipe.specs import JoinSpec


@pytest.fixture
def facts(spark):
    return spark.createDataFrame([(1, 10), (2, 20), (None, 30)], "k int, amount int")


@pytest.fixture
def lookup(spark):
    return spark.createDataFrame([(1, "x", "n1"), (1, "x", "n2"), (1, "y", "n3"), (None, "z", "n4")], "k int, label string, note string")


def keyed(**kw):
    return JoinSpec(left_keys=("k",), right_keys=("k",), how=kw.pop("how", "left"), **kw)


def test_same_name_keys_do_not_match_null(facts, lookup):
    out = join_step(facts, lookup, keyed())
    assert out.columns == ["k", "amount", "label", "note"]
    rows = out.collect()
    assert len(rows) == 5
    assert [r.label for r in rows if r.amount == 30] == [None]


def test_prefixed_keys_match_null(facts, lookup):
    out = join_step(facts, lookup, keyed(prefix="r"))
    assert out.columns == ["k", "amount", "r_k", "r_label", "r_note"]
    rows = out.collect()
    assert len(rows) == 5
    assert [r.r_label for r in rows if r.amount == 30] == ["z"]


def test_projection_and_distinct(facts, lookup):
    out = join_step(facts, lookup, keyed(right_cols=("label",), distinct=True))
    assert out.columns == ["k", "amount", "label"]
    rows = out.collect()
    assert len(rows) == 4
    assert sorted(r.label for r in rows if r.k == 1) == ["x", "y"]


def test_residual_predicate_is_part_of_on(facts, lookup):
    out = join_step(facts, lookup, keyed(condition="amount > 10"))
    rows = out.collect()
    assert len(rows) == 3 and all(r.label is None for r in rows)


def test_anti_plain_then_null_safe(facts, lookup):
    plain = join_step(facts, lookup, keyed(how="left_anti"))
    assert sorted(r.amount for r in plain.collect()) == [20, 30]
    safe = join_step(facts, lookup, keyed(how="anti", null_safe=True))
    assert sorted(r.amount for r in safe.collect()) == [20]


def test_semi_plus_anti_is_the_left_input(facts, lookup):
    semi = join_step(facts, lookup, keyed(how="semi"))
    anti = join_step(facts, lookup, keyed(how="left_anti"))
    assert sorted(semi.union(anti).collect(), key=str) == sorted(facts.collect(), key=str)
    assert semi.count() == 1


def test_full_and_right_joins_merge_same_name_keys(spark, facts):
    right = spark.createDataFrame([(2, "b"), (3, "c")], "k int, tag string")
    full = join_step(facts, right, keyed(how="full", condition="tag IS NOT NULL"))
    assert full.columns == ["k", "amount", "tag"]
    assert sorted((r.k, r.amount, r.tag) for r in full.collect() if r.k is not None) == [(1, 10, None), (2, 20, "b"), (3, None, "c")]
    right_out = join_step(facts, right, keyed(how="right", condition="tag IS NOT NULL"))
    assert sorted(r.k for r in right_out.collect()) == [2, 3]


def test_aliased_self_join(spark):
    b = spark.createDataFrame([(1, None, "top"), (2, 1, "kid"), (3, 3, "self")], "id int, parent int, name string")
    out = join_step(b, b, JoinSpec(how="inner", left_alias="c", right_alias="p", condition="c.parent = p.id"))
    got = sorted((r[0], r[5]) for r in out.collect())
    assert got == [(2, "top"), (3, "self")]


def test_sql_join_binds_names_and_keeps_literal_braces(spark, facts, lookup):
    spec = JoinSpec(exec_type="QUERY", left_alias="f", right_alias="l",
                    query="SELECT f.k, count(l.note) AS n, rlike('aaa', 'a{3}') AS re FROM f LEFT JOIN l ON f.k = l.k "
                          "WHERE f.amount >= {min_amount} GROUP BY f.k")
    out = join_step(facts, lookup, spec, {"min_amount": 10})
    assert sorted((r.k, r.n, r.re) for r in out.collect() if r.k is not None) == [(1, 3, True), (2, 0, True)]


def test_stages_skip_gaps_and_supplied_replaces_every_right_side(spark, facts, lookup):
    steps = [JoinSpec(right_ds="lookup", left_keys=("k",), right_keys=("k",), right_cols=("label",), distinct=True,
                      how="left", priority=1),
             JoinSpec(right_ds="lookup", left_keys=("k",), right_keys=("k",), right_cols=("note",), prefix="n",
                      how="left", priority=4)]
    out = join_stages(facts, steps, 1, 4, read_right=lambda name: lookup)
    assert out.columns == ["k", "amount", "label", "n_note", "n_k"]
    supplied = spark.createDataFrame([(1, 100)], "k int, total int")
    step = JoinSpec(right_ds="lookup", left_keys=("k",), right_keys=("k",), how="left", priority=1)
    one = join_stages(facts, [step], 1, 1, supplied=supplied)
    assert sorted((r.k, r.total) for r in one.collect() if r.k is not None) == [(1, 100), (2, None)]
    with pytest.raises(ValueError):
        join_stages(facts, steps, 1, 4)


def test_key_lists_must_have_equal_length(facts, lookup):
    with pytest.raises(ValueError):
        join_step(facts, lookup, JoinSpec(left_keys=("k", "amount"), right_keys=("k",)))

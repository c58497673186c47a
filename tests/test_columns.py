import decimal

import pytest
from pyspark.sql import functions as F

from rulepipe.operators import columns as C


def test_expressions_read_the_input_row(spark):
    pair = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    out = C.expr_columns(pair, [("a", "a + 1"), ("d", "a * 10")])
    assert out.columns == ["b", "c", "a", "d"]
    assert out.first() == (2, 3, 2, 10)


def test_rename_swap(spark):
    pair = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    out = C.rename_columns(pair, [("a", "b"), ("b", "a")])
    assert out.columns == ["c", "b", "a"]
    assert out.first() == (3, 1, 2)


def test_rename_onto_kept_column_raises(spark):
    pair = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    with pytest.raises(ValueError):
        C.rename_columns(pair, [("a", "c")])


def test_duplicate_outputs_raise(spark):
    pair = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    with pytest.raises(ValueError):
        C.enrich_columns(pair, constants=[("x", 1)], exprs=[("X", "a")])


def test_drop_ignores_case_and_unknown_and_can_feed_expressions(spark):
    pair = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    out = C.enrich_columns(pair, exprs=[("d", "a + b")], drops=["A", "nope"])
    assert out.columns == ["b", "c", "d"]
    assert out.first() == (2, 3, 3)


def test_constant_is_not_a_null_fill(spark):
    df = spark.createDataFrame([(1, 0.3), (2, None)], "k int, h double")
    out = C.constant_columns(df, [("h", 0.1)])
    assert [r.h for r in out.orderBy("k").collect()] == [0.1, 0.1]


def test_blank_to_null_only_exact_empty_strings(spark):
    loose = spark.createDataFrame([("9007199254740993", "x", "", " ", 5)], "big string, qty string, blank string, pad string, n int")
    r = C.blank_to_null(loose).first()
    assert r.blank is None and r.pad == " " and r.n == 5


def test_conform_schema_casts_fills_and_reports(spark):
    loose = spark.createDataFrame([("9007199254740993", "x", "", " ")], "big string, qty string, blank string, pad string")
    res = C.conform_schema(loose, "big bigint, qty int, day date")
    assert res.df.first() == (9007199254740993, None, None)
    assert res.missing == ("day",) and res.dropped == ("blank", "pad")
    again = C.conform_schema(res.df, "big bigint, qty int, day date")
    assert again.df.collect() == res.df.collect() and again.missing == () and again.dropped == ()


def test_conform_schema_rounds_half_up(spark):
    df = spark.createDataFrame([(0.1234565,), (5e-7,), (1e12,)], "pd double")
    out = C.conform_schema(df, "pd decimal(9,6)").df.collect()
    assert out[1].pd == decimal.Decimal("0.000001")
    assert out[2].pd is None


def test_prefix_and_decimals(spark):
    df = spark.createDataFrame([(1, decimal.Decimal("1.2500"))], "a int, m decimal(19,4)")
    assert C.prefix_columns(df, "b").columns == ["b_a", "b_m"]
    out = C.decimals_to_double(df)
    assert out.schema["m"].dataType.simpleString() == "double" and out.first().m == 1.25


def test_drop_by_prefix_is_case_sensitive(spark):
    df = spark.createDataFrame([(1, 2, 3)], "annual_x int, Updated int, updated_at int")
    assert C.drop_by_prefix(df, ["annual", "Updated"]).columns == ["updated_at"]


def test_select_columns(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert C.select_columns(df, []).columns == ["a", "b"]
    assert C.select_columns(df, ["b", "a"]).columns == ["b", "a"]
    with pytest.raises(ValueError):
        C.select_columns(df, ["zz"])


def test_with_columns_replaced_column_moves_to_end(spark):
    df = spark.createDataFrame([(1, "A", 3)], "k int, t string, v int")
    out = C.with_columns(df, [("t", F.lower("t")), ("w", F.col("v") * 2)])
    assert out.columns == ["k", "v", "t", "w"] and out.first() == (1, 3, "a", 6)

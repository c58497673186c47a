import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rulepipe.params import ANSI, MYSQL, render, sql_literal, url_dialect


def test_bare_hole_becomes_literal():
    assert render("version_key = {v}", {"v": "2025"}) == "version_key = '2025'"
    assert render("id = {n}", {"n": 7}) == "id = 7"
    assert render("d = {d}", {"d": dt.date(2025, 1, 31)}) == "d = DATE '2025-01-31'"
    assert render("x = {n}", {"n": None}) == "x = NULL"


def test_quoted_hole_is_escaped():
    # A made-up value with a quote that tries to end the literal.
    evil = "x' OR '1'='1"
    assert render("m = '{m}'", {"m": evil}) == "m = 'x\\' OR \\'1\\'=\\'1'"
    assert render("m = '{m}'", {"m": evil}, ANSI) == "m = 'x'' OR ''1''=''1'"
    assert render("m = {m}", {"m": evil}, ANSI) == "m = 'x'' OR ''1''=''1'"


def test_hole_inside_name_or_string_accepts_only_word_characters():
    assert render("SELECT * FROM t_{s}", {"s": "2025"}) == "SELECT * FROM t_2025"
    assert render("c LIKE 'pre_{s}%'", {"s": "ab"}) == "c LIKE 'pre_ab%'"
    with pytest.raises(ValueError):
        render("SELECT * FROM t_{s}", {"s": "x; DROP"})


def test_braces_and_regex_quantifiers_pass_through():
    assert render("rlike(c, '^[0-9]{3}$') AND a = {{b}}", {}) == "rlike(c, '^[0-9]{3}$') AND a = {b}"


def test_unknown_parameter_raises():
    with pytest.raises(KeyError):
        render("a = {missing}", {})


def test_literals():
    assert sql_literal(True) == "TRUE"
    assert sql_literal(1.5) == "1.5"
    assert sql_literal("a\\b") == "'a\\\\b'"


@settings(max_examples=40, deadline=None)
@given(st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\x00"), max_size=30))
def test_any_text_value_round_trips_as_one_literal(spark, value):
    quoted = render("SELECT '{v}' AS a, {v} AS b", {"v": value})
    row = spark.sql(quoted).first()
    assert row.a == value and row.b == value


@settings(max_examples=40, deadline=None)
@given(st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\x00"), max_size=30))
def test_any_text_value_round_trips_in_standard_sql(value):
    import duckdb

    row = duckdb.connect().execute(render("SELECT '{v}' AS a, {v} AS b", {"v": value}, ANSI)).fetchone()
    assert row == (value, value)


def test_mysql_text_cannot_leave_its_string():
    assert url_dialect("jdbc:mariadb://h/db") == url_dialect("jdbc:mysql://h/db") == MYSQL
    assert url_dialect("jdbc:derby:memory:x") == "ansi"
    value = "\\' OR 1=1 -- "  # made up for the test
    assert render("a = '{v}'", {"v": value}, MYSQL) == "a = '\\\\'' OR 1=1 -- '"
    assert render("a = {v}", {"v": value}, MYSQL) == "a = '\\\\'' OR 1=1 -- '"

"""Tests for row-level expressions and column naming rules."""

from math import inf, nan

import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskframe.functions import numeric
from riskframe.functions.names import clean_key, clean_name, deduplicate_column_names
from riskframe.functions.sql import double, quote_identifier, text
from riskframe.sources.tables import small_table
from tests.hostile_data import EDGE_CASE_TEXTS


def evaluate(spark, schema, rows, *expressions):
    return [
        tuple(row)
        for row in small_table(spark, rows, schema).selectExpr(*expressions).collect()
    ]


def test_undefined_arithmetic_returns_null(spark):
    cases = {
        (6.0, 4.0): (1.5, 2.0, 2.0),
        (3.0, 0.0): (inf, 3.0, 3.0),
        (-3.0, -0.0): (-inf, -3.0, 0.0),
        (0.0, 0.0): (None, 0.0, 0.0),
        (nan, 1.0): (None, None, 0.0),
        (1.0, None): (None, None, 0.0),
        (inf, inf): (None, None, 0.0),
    }
    operations = (numeric.ratio, numeric.difference, numeric.excess)
    results = evaluate(
        spark, "a double, b double", cases, *(op("a", "b") for op in operations)
    )
    assert results == list(cases.values())


def test_narrow_integers_do_not_overflow(spark):
    rows = [(100, -100)]
    assert evaluate(
        spark, "a tinyint, b tinyint", rows, numeric.difference("a", "b")
    ) == [(200.0,)]


def test_sentinels_and_non_finite_values_become_null(spark):
    rows = [(365243.0,), (365242.0,), (nan,), (-inf,)]
    results = evaluate(
        spark,
        "a double",
        rows,
        numeric.null_if_sentinel("a", 365243),
        numeric.finite_or_null("a"),
    )
    assert results == [
        (None, 365243.0),
        (365242.0, 365242.0),
        (None, None),
        (-inf, None),
    ]


def test_non_numeric_strings_become_null(spark):
    rows = [("1.5",), ("-2e3",), ("pending",), ("NaN",), ("",), (None,)]
    results = evaluate(spark, "a string", rows, numeric.parse_number("a"))
    assert results == [(1.5,), (-2000.0,), (None,), (None,), (None,), (None,)]


def test_sql_literals_and_identifiers_round_trip(spark):
    values = [*EDGE_CASE_TEXTS, "line\nbreak", "\\u0041", "50%_", "--", "/*"]
    literals_df = spark.range(1).selectExpr(
        *map(text, values), double(0.1), double(-inf), double(None)
    )
    assert list(literals_df.first()) == [*values, 0.1, -inf, None]
    assert spark.range(1).selectExpr(
        f"id AS {quote_identifier('a.`b` c')}"
    ).columns == ["a.`b` c"]


def test_clean_key_matches_clean_name(spark):
    names = [*EDGE_CASE_TEXTS, "Hotels, cafés", "物流", "é", "x²", "a_b-c"]
    cleaned = evaluate(
        spark, "name string", [(name,) for name in names], clean_key("name")
    )
    assert [key for (key,) in cleaned] == [clean_name(name) for name in names]
    assert clean_name("Hotels, cafés🎁") == "Hotels__cafés_"


@given(st.lists(st.text("aAbB_2", min_size=1, max_size=4)))
def test_deduplicated_column_names_are_unique_ignoring_case(names):
    deduplicated = deduplicate_column_names(names)
    assert len({name.lower() for name in deduplicated}) == len(names)
    assert all(
        new.startswith(old) for new, old in zip(deduplicated, names, strict=True)
    )

"""Tests for cell-level parsing rules and the cleaning operators that use them."""

import math

import pytest
from pyspark.sql.functions import col

from propensa.functions import cells
from propensa.functions.sql import string_array_literal
from propensa.functions.text import parse_csv_fields, has_malformed_quoting, zero_fill
from propensa.operators.cleaning import align_columns, clean_extract, normalize_types
from propensa.runtime import create_local_df
from propensa.schema import FEATURES, LENDER_FLAGS, MISSING_SENTINEL


@pytest.fixture
def apply(spark):
    """Return a function that evaluates an expression over a ``cell`` column holding the given values."""

    def evaluate(expression, values, data_type="string"):
        df = create_local_df(spark, [(value,) for value in values], f"cell {data_type}")
        return [row[0] for row in df.select(expression).collect()]

    return evaluate


def test_as_number_parses_supported_formats(apply):
    cases = {
        "1e3": 1000,
        " 12 ": 12,
        ".5": 0.5,
        "5.": 5,
        "+3": 3,
        "inf": math.inf,
        "-Infinity": -math.inf,
    }
    assert apply(cells.as_number("cell"), cases) == list(cases.values())


def test_as_number_is_stricter_than_plain_cast(apply):
    invalid = [
        "1.0f",
        "1d",
        "0x10",
        "0x1p3",
        "1_000",
        "1,000",
        "nan",
        "True",
        "٣",
        "1\n",
        "\t1",
        "",
        None,
    ]
    assert apply(cells.as_number("cell"), invalid) == [None] * len(invalid)


def test_missing_tokens_require_exact_case_sensitive_match(apply):
    assert set(apply(cells.as_text("cell"), cells.MISSING_TOKENS)) == {None}
    assert apply(cells.as_text("cell"), [" null ", "none", "-", "007"]) == [
        " null ",
        "none",
        "-",
        "007",
    ]
    assert apply(cells.is_missing("cell"), [None, "NA", "x"]) == [True, True, False]


def test_as_feature_overflows_to_infinity_and_never_returns_null(apply):
    assert apply(cells.as_feature("cell"), ["1e40", "0.25", "junk", None]) == [
        math.inf,
        0.25,
        MISSING_SENTINEL,
        MISSING_SENTINEL,
    ]


def test_as_label_accepts_only_numeric_zero_or_one(apply):
    assert (
        apply(cells.as_label("cell"), ["1", " 1.0", "-0", "0e5", "2", "True", None])
        == [1, 1, 0, 0] + [None] * 3
    )


def test_as_score_accepts_only_values_from_zero_to_one(apply):
    predictions = [0.0, 1.0, 1.01, -0.01, math.nan, math.inf, None]
    assert apply(cells.as_score("cell"), predictions, "double") == [0, 1] + [None] * 5


def test_zero_fill_preserves_leading_sign_and_never_truncates(apply):
    codes = ["123", "-5", "+", "abc", "12345678901"]
    assert apply(zero_fill(col("cell"), 10), [*codes, None]) == [
        *(code.zfill(10) for code in codes),
        None,
    ]


def test_csv_fields_are_unquoted_but_not_trimmed(apply):
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b", c ,"say ""x""",""': ["a,b", " c ", 'say "x"', ""],
    }
    assert apply(parse_csv_fields(col("cell")), cases) == list(cases.values())


def test_detects_malformed_quoting_even_in_very_long_lines(apply):
    long_line = ",".join(['"a""b"'] * 50_000)
    # These lines are intentionally malformed.
    malformed = ['a"b', '"open', '"a"b', ' "a"', long_line + '"']
    assert (
        apply(has_malformed_quoting(col("cell")), [*malformed, long_line, "a,b"])
        == [True] * 5 + [False] * 2
    )


def test_string_array_literal_escapes_quotes_and_backslashes(apply):
    assert apply(string_array_literal(["it's", "a\\b"]), ["x"]) == [["it's", "a\\b"]]


def test_clean_extract_treats_absent_columns_as_missing_and_typed_columns_as_strings(
    spark,
):
    df = create_local_df(
        spark, [(1, 10, 2.5, 1)], "row_id bigint, period_no int, tea double, target int"
    )
    cleaned_row = clean_extract(df).first()
    assert (cleaned_row.tea, cleaned_row.label, cleaned_row.key_value) == (2.5, 1, None)
    assert {cleaned_row[name] for name in FEATURES if name != "tea"} == {
        MISSING_SENTINEL
    }
    assert [cleaned_row[name] for name in LENDER_FLAGS] == [0, 1]


def test_normalize_types_casts_columns_and_rounds_half_to_even(spark):
    values = [
        (True, 1, x, "0.00015") for x in (0.00005, 0.00015, 1.00025, math.inf, None)
    ]
    normalized_df = normalize_types(
        create_local_df(spark, values, "flag boolean, n int, x double, note string")
    )
    assert [dtype for _, dtype in normalized_df.dtypes] == [
        "int",
        "bigint",
        "double",
        "string",
    ]
    assert normalized_df.collect() == [
        (1, 1, x, "0.00015") for x in (0, 0.0001, 1.0002, math.inf, None)
    ]


def test_align_columns_fills_missing_with_zero_drops_extras_and_reorders(spark):
    aligned_df = align_columns(
        create_local_df(spark, [(1, 2, 3)], "id int, b int, extra int"),
        ["a", "b"],
        keep=["id"],
    )
    assert aligned_df.first().asDict() == {"id": 1, "a": 0, "b": 2}

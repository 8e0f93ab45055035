"""Parse raw cells as missing values, numbers, labels or scores. Raw columns are passed by name."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

from propensa.functions.sql import quote_identifier, sql_string_list
from propensa.schema import LENDER_FLAGS, OTHER_LENDER, OWN_LENDER, MISSING_SENTINEL

# Missing-value tokens written by export tools. Matched against the whole cell, without trimming.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Matches an ASCII decimal or infinity. A plain cast would also accept "1.0f", "1d" and hex floats.
NUMBER_PATTERN = r"\A *+[+-]?+(?:(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+|(?i:inf(?:inity)?+)) *+\z"


def is_missing(col_name: str) -> Column:
    """Check whether the value is null or a missing-value token."""
    return expr(
        f"coalesce({quote_identifier(col_name)} IN ({sql_string_list(MISSING_TOKENS)}), true)"
    )


def as_text(col_name: str) -> Column:
    """Return the text unchanged, or null if it is missing."""
    return expr(
        f"if({quote_identifier(col_name)} IN ({sql_string_list(MISSING_TOKENS)}), NULL, {quote_identifier(col_name)})"
    )


def as_number(col_name: str, default: float | None = None) -> Column:
    """Parse the value as a double, falling back to ``default`` if it is not numeric."""
    return expr(_parse_number_sql(col_name, default))


def as_feature(col_name: str) -> Column:
    """Parse the value as a 32-bit float, falling back to ``MISSING_SENTINEL`` if it is not numeric."""
    return expr(f"float({_parse_number_sql(col_name, MISSING_SENTINEL)})")


def as_label(col_name: str) -> Column:
    """Parse a binary label: 1 for a buyer, 0 for a non-buyer and null for any other value."""
    fallback_sql = f"CASE {_parse_number_sql(col_name)} WHEN 0 THEN 0 WHEN 1 THEN 1 END"
    return expr(
        f"CASE {quote_identifier(col_name)} WHEN '0' THEN 0 WHEN '1' THEN 1 ELSE {fallback_sql} END"
    )


def as_score(col_name: str) -> Column:
    """Return a numeric prediction if it is in [0, 1], otherwise null. Negative zero is normalised to zero."""
    return expr(
        f"if({quote_identifier(col_name)} >= 0 AND {quote_identifier(col_name)} <= 1, abs({quote_identifier(col_name)}), NULL)"
    )


def is_finite(col_name: str) -> Column:
    """Check whether a double is neither infinite nor NaN."""
    return expr(f"abs({quote_identifier(col_name)}) < double('infinity')")


def lender_category(col_name: str) -> Column:
    """Map the lender to one of two fixed categories, regardless of which values occur in the data."""
    return when(col(col_name) == OWN_LENDER, OWN_LENDER).otherwise(OTHER_LENDER)


def one_hot(category: Column, flag_names: Mapping[str, str]) -> list[Column]:
    """One-hot encode a fixed set of categories as named 0/1 columns; any other value encodes as all zeros."""
    return [
        category.eqNullSafe(value).cast("int").alias(name)
        for value, name in flag_names.items()
    ]


def lender_flags(col_name: str) -> list[Column]:
    """One-hot encode the lender category as two columns."""
    return one_hot(
        lender_category(col_name), dict(zip((OWN_LENDER, OTHER_LENDER), LENDER_FLAGS))
    )


def _parse_number_sql(col_name: str, default: float | None = None) -> str:
    default_sql = "NULL" if default is None else f"{default!r}D"
    return f"if({quote_identifier(col_name)} RLIKE r'{NUMBER_PATTERN}', double({quote_identifier(col_name)}), {default_sql})"

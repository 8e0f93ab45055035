"""Helpers for rendering identifiers and literals as Spark SQL.

Every ``Column`` operation is a call into the JVM, so an expression over dozens of columns or values is
several times faster to build as a single SQL string.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quote_identifier(name: str) -> str:
    """Quote a column name as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_list(values: Iterable[str]) -> str:
    """Render strings as escaped, comma-separated SQL literals."""
    return ", ".join(
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'" for value in values
    )


def array_of(col_names: Iterable[str]) -> Column:
    """Combine the named columns into an array column."""
    return expr(f"array({', '.join(map(quote_identifier, col_names))})")


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a literal array of strings."""
    return expr(f"array({sql_string_list(values)})")

"""String helpers for formatting client codes and parsing CSV lines."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    split,
    substr,
    transform,
    url_decode,
    when,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# A CSV field is either quoted, with inner quotes doubled, or has no quotes or commas. Possessive
# quantifiers keep matching linear and avoid stack overflows on long lines.
_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_FIELD = rf'(?:{_QUOTED_FIELD}|[^",]*+)'


def zero_fill(code: Column, width: int) -> Column:
    """Left-pad a code with zeros after any leading sign. Longer codes are never truncated."""
    sign = regexp_extract(code, r"\A[+-]?", 0)
    zeros = repeat(lit("0"), width - length(code))
    return concat(sign, zeros, substr(code, length(sign) + 1))


def percent_decode(text: Column) -> Column:
    """Decode a percent-encoded path without converting plus signs to spaces."""
    return url_decode(replace(text, lit("+"), lit("%2B")))


def has_malformed_quoting(line: Column) -> Column:
    """Check whether a CSV line has a quote that neither encloses a field nor is doubled inside a quoted one."""
    return line.contains('"') & ~line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")


def parse_csv_fields(line: Column) -> Column:
    """Split a CSV line into unquoted, untrimmed fields."""
    terminated = concat(line, lit(","))
    fields = regexp_extract_all(terminated, lit(rf"({_QUOTED_FIELD}|[^,]*+),"), 1)
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(
        split(line, ",")
    )


def parse_csv_header(line: Column) -> Column:
    """Parse the column names from a CSV header line, stripping any byte order mark."""
    return parse_csv_fields(regexp_replace(line, rf"\A{BYTE_ORDER_MARK}", ""))


def _unquote(field: Column) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)

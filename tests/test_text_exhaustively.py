"""Exhaustive text parsing tests on short synthetic strings built from edge-case tokens."""

import csv
from itertools import product

from pyspark.sql.functions import col, when

from propensa.functions.cells import as_number
from propensa.functions.text import parse_csv_fields, has_malformed_quoting
from propensa.runtime import create_local_df


def generate_all_strings(tokens, max_tokens):
    return [
        "".join(parts)
        for length in range(1, max_tokens + 1)
        for parts in product(tokens, repeat=length)
    ]


def parse_number_reference(cell):
    try:
        return None if "\t" in cell else float(cell)
    except ValueError:
        return None


def parse_fields_reference(line):
    """Return the CSV fields if the line round-trips with each field quoted or unquoted, otherwise None."""
    (fields,) = csv.reader([line])
    quoting_variants = (
        {'"' + field.replace('"', '""') + '"', field.replace('"', "?")}
        for field in fields
    )
    return fields if line in map(",".join, product(*quoting_variants)) else None


def test_number_parsing_matches_python(spark):
    cells = generate_all_strings(
        ["0", "7", ".", "-", "+", "e", " ", "\t", "f", "x", "inf", "inity"], 4
    )
    parsed_df = create_local_df(spark, zip(cells), "cell string").select(
        "cell", as_number("cell")
    )
    assert dict(parsed_df.collect()) == {
        cell: parse_number_reference(cell) for cell in cells
    }


def test_csv_parsing_matches_python(spark):
    lines = generate_all_strings('a,"\\ ', 6)
    line_col = col("line")
    fields_col = when(~has_malformed_quoting(line_col), parse_csv_fields(line_col))
    parsed_df = create_local_df(spark, zip(lines), "line string").select(
        line_col, fields_col
    )
    assert dict(parsed_df.collect()) == {
        line: parse_fields_reference(line) for line in lines
    }

"""Tests for the TLV calculation and the delivery and monitoring output files. All document IDs are synthetic."""

import csv
import json
import math
from datetime import date
from pathlib import Path

import pytest

from propensa.operators.priority import (
    with_tlv_factors,
    with_execution_groups,
    with_tlv,
)
from propensa.runtime import create_local_df
from propensa.sources.tables import read_table

RUN_DATE = date(2026, 3, 2)
SCORED_SCHEMA = (
    "row_id bigint, period_no int, partition string, key_value string, codunicocli string,"
    " grp_campecs06m string, prob_value_contact string, monto string, score double"
)
HEADER = "codmes|tipdoc|coddoc|puntuacion|modelo|fec_replica|grupo_ejec|score|orden|variable1|variable2|variable3"


def read_replica_lines(workspace, destination, period):
    """Return a replica's records in part-file order, asserting that each file starts with the header."""
    lines = []
    for part_file in sorted(
        Path(
            workspace.destinations[destination], f"scr_ec_omnicanal_{period}.txt"
        ).glob("part-*")
    ):
        header, *records = part_file.read_text().splitlines()
        assert header == HEADER
        lines += records
    return lines


def test_tlv_with_defaults_and_undefined_values(spark):
    factors = [
        ("G1", "0.2", "1000", 0.9),
        ("G2", None, "2000", 0.5),
        ("G9", "0.3", None, 0.1),
        (None, "0.4", "0", 0.5),
        ("G4", "0.5", "-1", 0.3),
        ("G4", "0.5", "-1", 0.0),
        ("G4", "0.5", "-2", 0.3),
        ("G4", "0.5", "10", None),
    ]
    scored_df = create_local_df(
        spark,
        [(i, 1, None, None, None, *row) for i, row in enumerate(factors)],
        SCORED_SCHEMA,
    )
    actual = (
        with_execution_groups(with_tlv(with_tlv_factors(scored_df)))
        .orderBy("row_id")
        .collect()
    )
    expected_tlv = [
        0.08207600677826482,
        1.0641963268417227e-07,
        0,
        0,
        -math.inf,
        None,
        None,
        None,
    ]
    assert [row.puntuacion_tlv for row in actual] == pytest.approx(expected_tlv)
    assert [row.grupo_ejec_tlv for row in actual] == [1, 4, 7, 6, 10, None, None, None]

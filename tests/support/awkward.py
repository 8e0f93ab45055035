"""Generators for small test tables with a high proportion of edge cases.

All document numbers, client codes and corrupted lines are synthetic.
"""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from propensa.models.trees import Node
from propensa.queries.extracts_sql import BATCH_FEATURES
from propensa.schema import (
    EXTRACT_COLUMNS,
    FEATURES,
    LENDER,
    LENDER_FLAGS,
    POST_COLUMNS,
)

START = datetime(2025, 11, 1)
LATEST_MODEL = "2025-03-01_00-00-00"
LAST_MODIFIED_MODEL = "copy of old"

# Period 1 has one row, 2 has no scores, 9 has only positive labels and 33 has no labels.
PERIOD_SIZES = {1: 1, 2: 7, 9: 15, 10: 140, 12: 91, 33: 30}

EDGE_CASE_CELLS = [
    None,
    "",
    "NA",
    "nan",
    " null ",
    "1,000",
    "1.0f",
    "1d",
    "0x10",
    "True",
    "٣",
    "1\t",
    "-",
    ".",
    "1e",
    " 12 ",
    "+3",
    ".5",
    "5.",
    "1e3",
    "-0",
    "inf",
    "-Infinity",
    "+INF",
    "1e40",
    "-1e400",
    "0.00015",
    "-9999999",
]
EDGE_CASE_SCORES = [None, math.nan, math.inf, -0.1, 1.0001, 0.0, -0.0, 1.0, 0.5]
DOCUMENT_NUMBERS = [
    None,
    "",
    "NULL",
    " ",
    "007",
    "7",
    " 7",
    "7 ",
    "a|b",
    'say "x"',
    '"',
    "a\\",
    "#1",
    "ñandú",
    "x" * 500,
]
CLIENT_CODES = [
    None,
    "n/a",
    "5",
    "-5",
    "+",
    "123.0",
    "abc",
    "1234567890",
    "-12345678901",
]

_TEXT, _TIME = pa.string(), pa.timestamp("us")
_EXTRACT_SCHEMA = {
    "row_id": pa.int64(),
    "period_no": pa.int32(),
    **dict.fromkeys(EXTRACT_COLUMNS, _TEXT),
}
_LINES_SCHEMA = {"file_path": _TEXT, "line_no": pa.int64(), "line_text": _TEXT}
_NODE_TYPE = pa.struct(
    zip(
        Node._fields,
        [_TEXT, pa.float64(), pa.int32(), pa.int32(), pa.int32(), pa.float64()],
    )
)
SCHEMAS = {
    "period_rows": _EXTRACT_SCHEMA,
    "train_rows": _EXTRACT_SCHEMA,
    "period_scores": {
        "row_id": pa.int64(),
        "scored_at": _TIME,
        "predictions": pa.float64(),
    },
    "train_scores": {"row_id": pa.int64(), "split": _TEXT, "predictions": pa.float64()},
    "score_updates": {
        "row_id": pa.int64(),
        "scored_at": _TIME,
        "received_at": _TIME,
        "predictions": pa.float64(),
    },
    "batch_vars": {
        "row_id": pa.int64(),
        **dict.fromkeys(["batch_name", "key_value", "partition", "p_codmes"], _TEXT),
        "target": pa.int32(),
        **dict.fromkeys(BATCH_FEATURES, pa.float64()),
        **dict.fromkeys(LENDER_FLAGS, pa.bool_()),
        "edad": pa.int32(),
        "canal": _TEXT,
    },
    "landing_lines": _LINES_SCHEMA,
    "handover_lines": _LINES_SCHEMA,
    "model_folders": {
        "folder_name": _TEXT,
        "modified_at": _TIME,
        "metadata_json": _TEXT,
    },
    "model_trees": {
        "folder_name": _TEXT,
        "tree_no": pa.int32(),
        "nodes": pa.list_(_NODE_TYPE),
    },
}


def tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the rows of every table, keyed by table name."""
    rng = random.Random(seed)
    period_rows = _generate_extract_rows(rng, PERIOD_SIZES)
    train_rows = _generate_extract_rows(rng, {1: 70, 2: 80})
    return {
        "period_rows": period_rows,
        "train_rows": train_rows,
        "period_scores": _generate_period_scores(rng, period_rows),
        "train_scores": _generate_train_scores(rng, train_rows),
        "score_updates": _generate_score_updates(rng, period_rows),
        "batch_vars": _generate_batch_rows(rng),
        "landing_lines": _generate_landing_lines(rng),
        "handover_lines": _generate_handover_lines(rng),
        **_generate_model_tables(rng),
    }


def write_tables(data_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write each table to ``data_dir`` as Parquet and return the directory path."""
    for name, rows in rows_by_table.items():
        write_rows(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file using the schema of ``table_name``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table_name])), path)


def _generate_extract_cells(rng: random.Random) -> dict:
    is_positive = rng.random() < 0.3
    cells = {name: f"{rng.gauss(2 + is_positive, 1.5):.1f}" for name in FEATURES}
    cells |= {
        name: rng.choice(EDGE_CASE_CELLS) for name in FEATURES if rng.random() < 0.15
    }
    # Include a binary flag, a constant column, an all-null column and two identical columns to force a tie.
    cells |= {
        "flg_saltotppe12m": rng.choice("0001"),
        "seg_un": "4",
        "tea": None,
        "nprod_1m": cells["mnt_ptm"],
    }
    return cells | {
        "partition": rng.choice(["202510", "202510.0", "None", None]),
        "key_value": rng.choice(
            ["000000000", rng.choice(DOCUMENT_NUMBERS), str(rng.randrange(60))]
        ),
        "codunicocli": rng.choice(CLIENT_CODES),
        "grp_campecs06m": rng.choice(["G1", "G2", "G3", "G4", "G5", "g1", "G1 ", None]),
        "prob_value_contact": rng.choice(
            ["0.2", "0.2", "0.5", "0.9", "0", "-0.1", "high", None]
        ),
        "monto": rng.choice(
            ["1000", "1000", "2500.5", "70", "0", "-0.5", "-1", "-250", "1,000", None]
        ),
        "target": rng.choice(
            [str(int(is_positive))] * 6
            + [f" {is_positive:.1f}", f"{is_positive:e}", "2", "yes", None]
        ),
        LENDER: rng.choice(
            [
                "INTERBANK",
                "INTERBANK",
                "interbank",
                "INTERBANK ",
                "SV",
                "A, B",
                "NA",
                None,
            ]
        ),
    }


def _generate_extract_rows(
    rng: random.Random, period_sizes: dict[int, int]
) -> list[dict]:
    periods = [period for period, size in period_sizes.items() for _ in range(size)]
    ids = [*rng.sample(range(-500, 500), len(periods) - 2), 2**62, -(2**62)]
    rows = [
        {"row_id": row_id, "period_no": period, **_generate_extract_cells(rng)}
        for row_id, period in zip(ids, periods)
    ]
    for row in rows:
        row["target"] = {9: "1", 33: None}.get(row["period_no"], row["target"])
    rows[-1] |= {"monto": "inf", "key_value": "two\nlines"}
    rows[-2] |= {"key_value": "two\r\nlines\r"}
    return rng.sample(rows, len(rows))


def _generate_score(rng: random.Random) -> float | None:
    return (
        rng.choice(EDGE_CASE_SCORES)
        if rng.random() < 0.2
        else rng.randrange(5, 95) / 100
    )


def _generate_period_scores(rng: random.Random, rows: list[dict]) -> list[dict]:
    ids = [
        row["row_id"] for row in rows if row["period_no"] != 2 and rng.random() < 0.95
    ] + [7000, 7001]
    return [
        {
            "row_id": row_id,
            "scored_at": START + timedelta(hours=rng.randrange(90)),
            "predictions": _generate_score(rng),
        }
        for row_id in ids
    ]


def _generate_train_scores(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Generate training scores, with a constant baseline for group G2 and no scores for G3."""
    return [
        {
            "row_id": row["row_id"],
            "split": rng.choice(["train", "train", "train", "test", "holdout"]),
            "predictions": (
                0.4
                if row["grp_campecs06m"] == "G2"
                else rng.choice([math.nan, *range(10, 80)]) / 100
            ),
        }
        for row in rows
        if row["grp_campecs06m"] != "G3"
    ]


def _generate_score_updates(rng: random.Random, rows: list[dict]) -> list[dict]:
    ids = [row["row_id"] for row in rows[:40]] + [8000]
    messages = []
    for _ in range(120):
        scored_at = START + timedelta(days=rng.randrange(-1, 5))
        update = {
            "row_id": rng.choice(ids),
            "scored_at": scored_at,
            "predictions": _generate_score(rng),
        }
        delays = [
            timedelta(hours=-1),
            timedelta(hours=24),
            timedelta(hours=24, microseconds=1),
            timedelta(days=40),
        ]
        messages += [
            update | {"received_at": scored_at + rng.choice(delays)}
            for _ in range(rng.randint(1, 3))
        ]
    return rng.sample(messages, len(messages))


def _generate_batch_rows(rng: random.Random) -> list[dict]:
    values = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        -9999999.0,
        0.00005,
        0.00015,
        1.00025,
        1.99999,
        2.0,
        3.5,
    ]
    return [
        {
            "row_id": row_id,
            "batch_name": rng.choice(
                ["vars_10.csv", "vars 10.csv", "in/a=b:c%.csv", "10"]
            ),
            "key_value": rng.choice(DOCUMENT_NUMBERS),
            "partition": "202510",
            "target": rng.choice([0, 1, None]),
            **{name: rng.choice(values) for name in BATCH_FEATURES},
            **{name: rng.choice([True, False, None]) for name in LENDER_FLAGS},
            "edad": rng.choice([40, None]),
        }
        for row_id in range(60)
    ]


def _format_csv_line(cells, quote_all: bool = False) -> str:
    fields = (cell or "" for cell in cells)
    return ",".join(
        '"' + f.replace('"', '""') + '"' if quote_all or {",", '"'} & set(f) else f
        for f in fields
    )


def _files_to_line_rows(lines_by_path: dict[str, list[str]]) -> list[dict]:
    return [
        {"file_path": path, "line_no": line_no, "line_text": line}
        for path, lines in lines_by_path.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def _generate_landing_lines(rng: random.Random) -> list[dict]:
    def make_csv_lines(columns, n_records: int, quote_all: bool = False) -> list[str]:
        rows = (_generate_extract_cells(rng) for _ in range(n_records))
        records = [
            _format_csv_line((row.get(name, "extra") for name in columns), quote_all)
            for row in rows
        ]
        corrupted = [
            "",
            " ",
            ",,",
            'a"b,1',
            '"open,1',
            '"a"b,1',
            ' "a",1',
            '"",""""',
            "," * len(columns),
        ]
        return [
            _format_csv_line(columns, quote_all),
            *records[:3],
            *corrupted,
            *records,
        ]

    shuffled_columns = rng.sample(EXTRACT_COLUMNS, len(EXTRACT_COLUMNS))
    bom_file_lines = make_csv_lines(EXTRACT_COLUMNS, 20, quote_all=True)
    return _files_to_line_rows(
        {
            "training/a.csv": make_csv_lines(EXTRACT_COLUMNS, 60),
            "training/año 2+50%.csv": ["﻿" + bom_file_lines[0], *bom_file_lines[1:]],
            "training/b.csv": make_csv_lines(
                [*shuffled_columns[:30], "note", "TARGET"], 20
            ),
            "training/b.csv.bak": make_csv_lines(shuffled_columns, 2),
            "training/old/c.csv": make_csv_lines(shuffled_columns, 2),
            "training/d.CSV": make_csv_lines(shuffled_columns, 2),
            "raw/p10_a.csv": make_csv_lines(shuffled_columns, 40),
            "raw/p10_.csv": ["monto,key_value,monto", "1,k,2"],
            "raw/p10_empty.csv": [_format_csv_line(POST_COLUMNS)],
            "raw/p100_a.csv": make_csv_lines(POST_COLUMNS, 3),
            "raw/p010_a.csv": make_csv_lines(POST_COLUMNS, 3),
            "raw/p12_rejected.csv": ["key_value", "1,2", '"'],
            "raw/p1234567890_a.csv": make_csv_lines(POST_COLUMNS, 2),
            "raw/p1x_a.csv": make_csv_lines(POST_COLUMNS, 2),
            "raw/P10_a.csv": make_csv_lines(POST_COLUMNS, 2),
            "other/p10_a.csv": make_csv_lines(POST_COLUMNS, 2),
        }
    )


def _generate_handover_lines(rng: random.Random) -> list[dict]:
    def make_post_lines(n_records: int, columns=POST_COLUMNS) -> list[str]:
        rows = (_generate_extract_cells(rng) for _ in range(n_records))
        return [
            _format_csv_line(columns),
            "",
            *(_format_csv_line(row[name] for name in columns) for row in rows),
        ]

    def make_score_lines(
        n_records: int, header: str = "predictions", row_template: str = "{}"
    ) -> list[str]:
        records = [row_template.format(_generate_score(rng)) for _ in range(n_records)]
        return [header, *records[:5], "", "", *records[5:]]

    return _files_to_line_rows(
        {
            "post_10_m.csv": make_post_lines(50),
            "inference_m_10.csv": make_score_lines(
                50, "﻿row,predictions,predictions", "0.3,{},0.7"
            ),
            "post_010_m.csv": make_post_lines(12, ["monto", "key_value"]),
            "inference_m_010.csv": make_score_lines(12, "score,version", '"{}",1'),
            "post_1_a b.csv": make_post_lines(1),
            "inference_a b_1.csv": ["predictions", "0.5"],
            "post_2_m.csv": make_post_lines(0),
            "inference_m_2.csv": make_score_lines(0),
            "post_3_m.csv": make_post_lines(4),
            "inference_m_3.csv": make_score_lines(5),
            "post_4_m.csv": make_post_lines(2),
            "inference_m.csv": make_score_lines(2),
            "inference_m_x_4.csv": make_score_lines(2),
        }
    )


def _generate_tree(rng: random.Random, max_depth: int) -> list[dict]:
    """Generate an unbalanced decision tree in which some nodes route missing values to a third branch."""
    nodes = []

    def build_subtree(remaining_depth: int) -> int:
        index = len(nodes)
        nodes.append(Node(leaf_value=rng.uniform(-0.6, 0.6)))
        if remaining_depth and rng.random() < 0.9:
            feature = rng.choice([*FEATURES[:8], "tea", *LENDER_FLAGS, "retired"])
            yes_pos = build_subtree(remaining_depth - 1)
            no_pos = build_subtree(remaining_depth - 1)
            missing_pos = (
                build_subtree(0)
                if rng.random() < 0.2
                else rng.choice([yes_pos, no_pos])
            )
            nodes[index] = Node(
                feature,
                rng.choice([-1e6, 0.0, 0.5, 2.0, 2.1, 3.3]),
                yes_pos,
                no_pos,
                missing_pos,
            )
        return index

    build_subtree(max_depth)
    return [node._asdict() for node in nodes]


def _generate_model_tables(rng: random.Random) -> dict[str, list[dict]]:
    valid_metadata = {
        "performance": {
            "auc_train": 0.9,
            "auc_test": 1,
            "decay_percent": -1e-3,
            "best_auc_hpo": None,
        },
        "hyperparameters": {"max_depth": 4, "learning_rate": 0.05},
        "feature_columns": [
            *FEATURES[:50],
            "tea",
            "retired",
            *LENDER_FLAGS,
            "target",
            FEATURES[0],
        ],
    }
    mistyped_metadata = {
        "performance": {"auc_train": "0.9"},
        "hyperparameters": {"max_depth": 4.5},
        "feature_columns": "all",
    }
    folders = [
        ("2025-01-01_00-00-00", 0, json.dumps(valid_metadata)[:60], [3, 3]),
        ("2025-02-01_00-00-00", 0, "[1, 2]", []),
        (LATEST_MODEL, 1, json.dumps(valid_metadata), [3, 0, 4, 8, 2, 3]),
        ("2025-04-31_00-00-00", 2, json.dumps(mistyped_metadata), [2]),
        ("2025-5-1_0-0-0", 3, None, [2]),
        (LAST_MODIFIED_MODEL, 3, json.dumps(valid_metadata), [4, 4, 4]),
    ]
    return {
        "model_folders": [
            {
                "folder_name": name,
                "modified_at": START + timedelta(days=day),
                "metadata_json": metadata,
            }
            for name, day, metadata, _ in folders
        ],
        "model_trees": [
            {
                "folder_name": name,
                "tree_no": 2 * tree_index,
                "nodes": _generate_tree(rng, depth),
            }
            for name, _, _, depths in folders
            for tree_index, depth in reversed(list(enumerate(depths)))
        ],
    }

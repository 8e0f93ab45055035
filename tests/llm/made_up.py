"""Synthetic test documents: generated prose, deliberately corrupted text and edge-case rows."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from propensa.runtime import create_local_df

DOCS_SCHEMA = "doc_id long, text string"

# Output and temporary column names used by the operators, plus case variants and dotted names.
COLLIDING_COLUMN_NAMES = """
    doc first salt _salt _key __key _KEY_ _rank _draw _cell _before _plan _spans _leaks _lines _chosen count others
    Score predicted shard slot weight block position selected fingerprint contaminated item_id hash words removed
    kept_bytes start end offset bytes n_words kept content prompt usable payload page copy _stream dotted.name
""".split()

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu ñe ös".split()
_STOP_WORDS = "the of and a to in".split()


def generate_text(seed: int, n_words: int = 80) -> str:
    """Generate multiline text made of sentences of random pseudo-words."""
    rng, sentences = random.Random(seed), []

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_STOP_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    while n_words > 0:
        length = min(n_words, rng.randint(6, 14))
        sentences.append(
            " ".join(generate_word() for _ in range(length)).capitalize()
            + rng.choice([". ", ".\n"])
        )
        n_words -= length
    return "".join(sentences).strip()


def junk(seed: int, n_words: int = 80) -> str:
    """Generate low-quality text by corrupting prose in one of three ways."""
    corrupt = [
        lambda word: f"{word}$$$",
        lambda word: f"{word.upper()}!!",
        lambda word: f"{word} |",
    ][seed % 3]
    return "\n".join(
        " ".join(map(corrupt, line.split()))
        for line in generate_text(seed, n_words).split("\n")
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge-case rows: duplicates, null or extreme IDs, and null, blank, tiny, repetitive or very long texts."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "One"),
        (5, "ÉTÉ Été no break 😀 #<tag> a\x00b\r\n\r\nsame\nsame\nsame "),
        (6, generate_text(6)),
        (6, generate_text(6)),
        (7, generate_text(7)),
        (7, generate_text(8)),
        (None, generate_text(9)),
        (None, generate_text(7)),
        (None, None),
        (-(2**63), "la " * 700),
        (2**63 - 1, generate_text(10, 30_000)),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from ``rows``, adding any missing ``COLLIDING_COLUMN_NAMES`` with the value ``"extra"``."""
    df = create_local_df(spark, rows, schema)
    return df.select(
        "*",
        *(
            lit("extra").alias(name)
            for name in COLLIDING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def assert_only_adds_columns(
    result_df: DataFrame, input_df: DataFrame, added_columns: str
) -> None:
    """Assert that the result adds only ``added_columns`` and preserves the other input columns."""
    added_names = added_columns.split()
    passthrough_names = [
        name for name in input_df.columns if name.lower() not in added_names
    ]
    assert sorted(result_df.columns) == sorted([*passthrough_names, *added_names])
    row = result_df.first()
    assert all(
        row[name] == "extra"
        for name in passthrough_names
        if name in COLLIDING_COLUMN_NAMES
    )

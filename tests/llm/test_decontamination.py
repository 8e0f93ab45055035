"""Tests for detecting benchmark contamination in documents. All questions are synthetic."""

from collections import Counter

import pytest

from propensa.llm import frames
from propensa.llm.decontamination import (
    MatchRule,
    drop_contaminated,
    find_contamination,
    flag_contaminated,
)
from tests.llm import made_up

ITEMS_SCHEMA = "item_id long, text string"

TRIP_QUESTION_TEMPLATE = (
    "{0} drives {2} {4} to visit {1}, and {1} walks {3} {4} to meet {0} there. "
    "If {0} pays ${5} for all {2} {4}, how much does {1} owe {0}?"
)
QUESTION = TRIP_QUESTION_TEMPLATE.format("Tom", "Ana", 60, 3, "miles", 12)
ARITHMETIC_QUESTION = "Compute 17 + 23 + 41 + 59 + 67 + 83 + 97 + 101 + 113"
SHORT_QUESTION = "which river flows through the capital"
PASSAGE = made_up.generate_text(50, 40)
BENCHMARK = [
    (1, QUESTION),
    (2, ARITHMETIC_QUESTION),
    (3, SHORT_QUESTION),
    (4, PASSAGE),
    (5, "what is it"),
    (6, None),
    (7, ""),
]

# Case name -> (text, expected item ID, whether the text changes the item's parameters).
CASES = {
    "verbatim": (QUESTION, 1, False),
    "other parameters": (
        TRIP_QUESTION_TEMPLATE.format("Priya", "José", "1,250.5", "seven", "km", 99),
        1,
        True,
    ),
    "a unit in the singular": (
        QUESTION.replace("3 miles", "1 mile").replace("Tom", "Kim"),
        1,
        True,
    ),
    "lower case": (QUESTION.lower(), 1, False),
    "upper case": (QUESTION.upper(), 1, False),
    "title case": (PASSAGE.title(), 4, False),
    "other spacing": (PASSAGE.replace(".", "").replace(" ", " \n"), 4, False),
    "fourteen words of it": (" ".join(PASSAGE.split()[10:24]), 4, False),
    "a word put in": (
        " ".join([*PASSAGE.split()[:10], "surely", *PASSAGE.split()[10:20]]),
        4,
        False,
    ),
    "same sums": (ARITHMETIC_QUESTION, 2, False),
    "short item": (SHORT_QUESTION, 3, False),
    "nine words of it": (" ".join(PASSAGE.split()[10:19]), None, None),
    "other sums": (
        ARITHMETIC_QUESTION.replace("1", "2").replace("9", "8").replace("3", "4"),
        None,
        None,
    ),
    "plain phrase": ("what is it", None, None),
    "two names become one": (
        TRIP_QUESTION_TEMPLATE.format("Kim", "Kim", 8, 9, "km", 7),
        None,
        None,
    ),
    "one number becomes two": (
        TRIP_QUESTION_TEMPLATE.format("Kim", "Lee", 8, 9, "km", 7).replace(
            "all 8", "all 6"
        ),
        None,
        None,
    ),
}


@pytest.fixture(scope="module")
def planted(spark):
    texts = enumerate(f"quote {text} unquote" for text, *_ in CASES.values())
    return made_up.documents(
        spark,
        [
            (n, f"{made_up.generate_text(n)} {text} {made_up.generate_text(n + 99)}")
            for n, text in texts
        ],
    )


@pytest.fixture(scope="module")
def verdicts(spark, planted):
    flagged_df = flag_contaminated(
        planted, made_up.documents(spark, BENCHMARK, ITEMS_SCHEMA)
    )
    return dict(zip(CASES, flagged_df.orderBy("doc_id").collect(), strict=True))


@pytest.mark.parametrize("case", CASES)
def test_flags_expected_contamination(verdicts, case):
    row, (_, item_id, reparameterised) = verdicts[case], CASES[case]
    assert (row.contaminated, row.item_id, row.reparameterised) == (
        item_id is not None,
        item_id,
        reparameterised,
    )


def test_results_are_unchanged_when_benchmark_exceeds_broadcast_limit(
    spark, planted, verdicts, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    clean_df = drop_contaminated(
        planted, made_up.documents(spark, BENCHMARK, ITEMS_SCHEMA)
    )
    assert clean_df.columns == planted.columns
    assert {row.doc_id for row in clean_df.collect()} == {
        row.doc_id for row in verdicts.values() if not row.contaminated
    }


def test_results_are_unchanged_when_bloom_filter_is_saturated(spark, planted, verdicts):
    matches_df = find_contamination(
        planted,
        made_up.documents(spark, BENCHMARK, ITEMS_SCHEMA),
        MatchRule(filter_cells=1),
    )
    expected = [
        (row.doc_id, row.item_id, row.matched_words)
        for row in verdicts.values()
        if row.contaminated
    ]
    assert (
        sorted(matches_df.select("doc.doc_id", "item_id", "matched_words").collect())
        == expected
    )


def test_handles_edge_case_documents_and_items(spark):
    contaminated_rows = [
        (None, QUESTION),
        (7, QUESTION),
        (7, QUESTION),
        (8, f"{made_up.generate_text(1, 60_000)} {QUESTION} {ARITHMETIC_QUESTION}"),
    ]
    docs_df = made_up.documents(
        spark, made_up.make_edge_case_rows() + contaminated_rows
    )
    benchmark_df = made_up.documents(
        spark,
        [*BENCHMARK, (1, QUESTION), (9, QUESTION), (None, ARITHMETIC_QUESTION)],
        ITEMS_SCHEMA,
    )
    flagged_df = flag_contaminated(docs_df, benchmark_df)
    made_up.assert_only_adds_columns(
        flagged_df,
        docs_df,
        "contaminated n_items item_id matched_words reparameterised",
    )
    actual = Counter(
        map(
            tuple,
            flagged_df.filter("contaminated")
            .select("doc_id", "n_items", "item_id")
            .collect(),
        )
    )
    assert actual == {(None, 2, 1): 1, (7, 2, 1): 2, (8, 4, 1): 1}
    assert Counter(
        row[:2] for row in drop_contaminated(docs_df, benchmark_df).collect()
    ) == Counter(made_up.make_edge_case_rows())


def test_heavily_parameterised_questions_require_full_match(spark):
    wages_template = "{0} earns ${2} per hour, {1} ${3} per hour. {0} works {4} hours, {1} {5} hours. Who earns more?"
    median_template = "find the median of " + ", ".join(["{}"] * 20)
    items = [
        (1, wages_template.format("Tom", "Ana", 12, 15, 8, 6)),
        (2, median_template.format(*range(19), 0)),
    ]
    texts = [
        wages_template.format("Kim", "Lee", 20, 9, 7, 5),
        median_template.format(*range(50, 69), 50),
        # Non-matches: distinct names made equal, a repeated number made distinct, and numbers without the question.
        wages_template.format("Kim", "Kim", 20, 9, 7, 5),
        median_template.format(*range(50, 70)),
        median_template.format(*range(50, 69), 50).replace(
            "find the median", "a table"
        ),
    ]
    matches_df = find_contamination(
        made_up.documents(spark, list(enumerate(texts))),
        made_up.documents(spark, items, ITEMS_SCHEMA),
    )
    actual = matches_df.select(
        "doc.doc_id", "item_id", "matched_words", "reparameterised"
    ).collect()
    assert sorted(actual) == [(0, 1, 21, True), (1, 2, 24, True)]


def test_matches_words_capitalised_only_in_document(spark):
    texts = [
        "Who was the first president of the United States to visit China?",
        "Who won the World Cup in 1998?",
    ]
    items = [(0, texts[0].lower()), (1, "who won the world cup in 2006")]
    matches_df = find_contamination(
        made_up.documents(spark, list(enumerate(texts))),
        made_up.documents(spark, items, ITEMS_SCHEMA),
    )
    actual = matches_df.select(
        "doc.doc_id", "item_id", "matched_words", "reparameterised"
    ).collect()
    assert sorted(actual) == [(0, 0, 12, False), (1, 1, 7, True)]


def test_handles_empty_inputs(spark, planted):
    assert (
        find_contamination(
            planted, made_up.documents(spark, [], ITEMS_SCHEMA)
        ).collect()
        == []
    )
    assert (
        flag_contaminated(
            planted.limit(0), made_up.documents(spark, BENCHMARK, ITEMS_SCHEMA)
        ).collect()
        == []
    )

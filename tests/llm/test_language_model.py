"""Tests for Stupid Backoff scoring against a recursive reference implementation."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import udf

from propensa.llm.language_model import (
    NgramCounts,
    _sort_and_group_hashes,
    count_ngrams,
    score_leave_one_out,
    score_documents,
)
from tests.llm import brute, made_up
from tests.support.compare import assert_same_rows


def small_vocabulary_rows(seed, n_rows=40):
    """Generate rows from a vocabulary small enough to exercise every backoff level."""
    rng = random.Random(seed)
    return [
        (100 + n, " ".join(rng.choices("aAbcdefghijk", k=rng.randrange(12))))
        for n in range(n_rows)
    ]


def expected_score_rows(rows, counts, order, leave_out=False):
    for doc_id, text in rows:
        score = brute.backoff_log_score(
            text,
            counts,
            order,
            brute.ngram_counts([text], order) if leave_out else None,
        )
        n_words = len(brute.tokenize(text))
        yield doc_id, n_words, score, math.exp(-score / n_words) if n_words else None


@pytest.mark.parametrize(("order", "n_passes"), [(1, 1), (3, 3), (5, 2)])
def test_leave_one_out_scores_match_reference(spark, order, n_passes):
    rows = made_up.make_edge_case_rows() + small_vocabulary_rows(1)
    scores_df = score_leave_one_out(
        made_up.documents(spark, rows), order, block_bytes=30_000, n_passes=n_passes
    )
    counts = brute.ngram_counts([text for _, text in rows], order)
    assert_same_rows(
        scores_df.collect(),
        list(expected_score_rows(rows, counts, order, leave_out=True)),
    )


def test_input_is_scanned_twice_regardless_of_pass_count(spark):
    rows = small_vocabulary_rows(1)
    read_count = spark.sparkContext.accumulator(0)
    count_reads_udf = udf(lambda text: read_count.add(1) or text)
    docs_df = made_up.documents(spark, rows).withColumn("text", count_reads_udf("text"))
    assert score_leave_one_out(docs_df, n_passes=3).count() == len(rows)
    assert read_count.value == 2 * len(rows)


@pytest.mark.parametrize("dtype", [np.int64, np.uint64])
def test_hashes_differing_only_in_low_bits_are_grouped_separately(dtype):
    keys = np.array([3, -1, 2, 3, -2, 1 << 40, 2, -1]).view(dtype)
    sort_indices, unique_keys, group_starts = _sort_and_group_hashes(keys)
    assert sort_indices.tolist() == np.argsort(keys, kind="stable").tolist()
    assert unique_keys.tolist() == sorted(set(keys.tolist()))
    assert group_starts.tolist() == np.searchsorted(np.sort(keys), unique_keys).tolist()


def test_scores_new_documents_with_persisted_counts(spark, tmp_path):
    train_rows = small_vocabulary_rows(1)
    rows = made_up.make_edge_case_rows() + small_vocabulary_rows(2)
    counts = count_ngrams(made_up.documents(spark, train_rows), block_bytes=150)
    counts.table.write.parquet(str(tmp_path / "counts"))
    loaded_counts = NgramCounts(
        spark.read.parquet(str(tmp_path / "counts")), counts.order, counts.n_buckets
    )
    expected = expected_score_rows(
        rows, brute.ngram_counts([text for _, text in train_rows], 3), 3
    )
    assert_same_rows(
        score_documents(made_up.documents(spark, rows), loaded_counts).collect(),
        list(expected),
    )


def test_score_matches_hand_computed_value(spark):
    counts = count_ngrams(
        made_up.documents(spark, [(1, "a b c"), (2, "a b d"), (3, "c d")])
    )
    (row,) = score_documents(
        made_up.documents(spark, [(9, "a b c d x")]), counts
    ).collect()
    assert math.exp(row.log_score) == pytest.approx(
        2 / 8 * 2 / 2 * 1 / 2 * (0.4 * 1 / 2) * (0.4**3 / 8)
    )


def test_handles_empty_and_single_document_inputs(spark):
    empty_df = made_up.documents(spark, [])
    single_doc_df = made_up.documents(spark, [(1, "a a")])
    assert score_leave_one_out(empty_df).collect() == []
    for scores_df in (
        score_leave_one_out(single_doc_df),
        score_documents(single_doc_df, count_ngrams(empty_df)),
    ):
        assert scores_df.first().log_score == pytest.approx(3 * math.log(0.4))

"""Check the corpus queries on the sample tables against SQL, brute-force references or held-out labels."""

import base64
import hashlib
import re
import zlib

import pytest

from propensa.llm import queries, queries_sql
from tests.llm import brute
from tests.support.brute import grouped, table
from tests.support.compare import assert_matches_sql, assert_same_rows


@pytest.fixture(scope="module")
def texts(small_dir):
    return {row["doc_id"]: row["text"] for row in table(small_dir, "documents")}


@pytest.fixture(scope="module")
def held_out_labels(medium_dir):
    labels = table(medium_dir, "labels")
    return {
        row["doc_id"]: row["quality"]
        for row in labels
        if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    }


def test_source_mixture(spark, small_dir, texts):
    rows = queries.source_mixture(spark, small_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    n_slots = len({row.slot for row in rows if row.selected})
    for source_rows in grouped(rows, lambda row: row.source).values():
        assert (
            abs(
                len({row.slot for row in source_rows if row.selected})
                - source_rows[0].weight * n_slots
            )
            < 1
        )


def test_language_model_scores(spark, small_dir, texts):
    counts = brute.ngram_counts(texts.values(), 3)
    expected = [
        (n, brute.backoff_log_score(text, counts, 3, brute.ngram_counts([text], 3)))
        for n, text in texts.items()
    ]
    assert_same_rows(
        queries.language_model_scores(spark, small_dir)
        .select("doc_id", "log_score")
        .collect(),
        expected,
    )


def test_document_shards(spark, small_dir, texts):
    expected = [
        (
            n,
            len(text.encode()) + 1,
            zlib.crc32(text.encode()),
            "key",
            brute.jump_hash(n, 16),
            brute.jump_hash(n, 17),
        )
        for n, text in texts.items()
    ]
    assert_same_rows(
        queries.document_shards(spark, small_dir).drop("slot").collect(), expected
    )


def test_quality_rule_verdicts(spark, medium_dir, held_out_labels):
    verdicts_df = queries.quality_rule_verdicts(spark, medium_dir)
    assert_matches_sql(
        verdicts_df.drop("kept", "content_share"),
        queries_sql.BASE_QUALITY_COUNTS_SQL,
        medium_dir,
    )
    eval_rows = [
        row
        for row in verdicts_df.collect()
        if row.doc_id in held_out_labels and not row.base_failed
    ]
    assert sum(
        row.kept == held_out_labels[row.doc_id] for row in eval_rows
    ) >= 0.98 * len(eval_rows)


def test_near_duplicate_components(spark, small_dir, texts):
    fingerprints = {n: brute.simhash(text) for n, text in texts.items()}
    roots = brute.hamming_components(fingerprints.values())
    members = grouped(fingerprints, lambda n: roots[fingerprints[n]])
    expected = [
        (n, f"{fingerprint:016x}", min(members[roots[fingerprint]]))
        for n, fingerprint in fingerprints.items()
    ]
    assert_same_rows(
        queries.near_duplicate_components(spark, small_dir)
        .drop("component_size")
        .collect(),
        expected,
    )


def test_benchmark_contamination(spark, medium_dir):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[offset:] for offset in range(13))))

    benchmark_ngrams = set().union(
        *(extract_ngrams(item["text"]) for item in table(medium_dir, "benchmark"))
    )
    expected = {
        row["doc_id"]: bool(extract_ngrams(row["text"]) & benchmark_ngrams)
        for row in table(medium_dir, "documents")
    }
    actual_df = queries.benchmark_contamination(spark, medium_dir).select(
        "doc_id", "contaminated"
    )
    assert any(expected.values()) and dict(actual_df.collect()) == expected


def test_quality_scores(spark, medium_dir, held_out_labels):
    rows = {
        row.doc_id: row for row in queries.quality_scores(spark, medium_dir).collect()
    }
    assert all(rows[n].held_out for n in held_out_labels)
    assert sum(
        rows[n].predicted == quality for n, quality in held_out_labels.items()
    ) >= 0.98 * len(held_out_labels)


def test_repeated_passage_removal(spark, small_dir, texts):
    expected = [
        (
            n,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (n, text), (spans, kept_bytes) in zip(
            texts.items(), brute.remove_repeated_spans(list(texts.values()), 400)
        )
    ]
    assert_same_rows(
        queries.repeated_passage_removal(spark, small_dir).collect(), expected
    )


def test_page_archive_roundtrip(spark, small_dir):
    expected = []
    for html, pages in grouped(
        table(small_dir, "pages"), lambda page: page["html"].encode()
    ).items():
        first_id, *dup_ids = sorted(page["page_id"] for page in pages)
        payload = len(html), base64.b32encode(hashlib.sha1(html).digest()).decode()
        expected += [
            (first_id, *payload, "response", None),
            *((dup_id, *payload, "revisit", first_id) for dup_id in dup_ids),
        ]
    assert_same_rows(
        queries.page_archive_roundtrip(spark, small_dir).collect(), expected
    )


@pytest.mark.parametrize(
    "query",
    [queries.source_mixture, queries.document_shards, queries.benchmark_contamination],
)
def test_plan_has_no_python_udfs_cross_joins_or_single_partition_shuffles(
    spark, small_dir, capsys, query
):
    query(spark, small_dir).explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop|SinglePartition",
        capsys.readouterr().out,
    )

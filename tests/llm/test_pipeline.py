"""End-to-end corpus pipeline tests on synthetic data with low-quality, duplicate and contaminated documents."""

import shutil
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from propensa.runtime import create_local_df
from tests.llm import brute, made_up
from tests.support.brute import grouped

DOCS = f"{made_up.DOCS_SCHEMA}, source string"
BENCHMARK_PASSAGE = made_up.generate_text(900, 30)

CLEAN_DOCS = [
    (n, made_up.generate_text(n, 300), "hot" if n % 2 else f"source {n % 6}")
    for n in range(100, 220)
]
LOW_QUALITY_DOCS = [(n, made_up.junk(n, 300), "hot") for n in range(300, 330)]
DUPLICATE_DOCS = [
    (400, CLEAN_DOCS[0][1], "hot"),
    (401, CLEAN_DOCS[1][1].replace(" ", "  "), None),
    CLEAN_DOCS[2],
]
CONTAMINATED_DOC = (
    500,
    f"{made_up.generate_text(500, 300)} {BENCHMARK_PASSAGE}",
    "hot",
)


def run(spark, data_dir, rows):
    """Run the pipeline and return its rows in mixture order, plus a multiset of each stage's output rows."""
    labels = [
        (row[0], int(row in CLEAN_DOCS))
        for row in CLEAN_DOCS[::2] + LOW_QUALITY_DOCS[::2]
    ]
    tables = {
        "documents": made_up.documents(spark, rows, DOCS),
        "labels": create_local_df(spark, labels, "doc_id long, quality int"),
        "benchmark": create_local_df(
            spark, [(1, BENCHMARK_PASSAGE)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    result_df = corpus_pipeline.run(spark, str(data_dir), str(data_dir / "work"))
    stage_dfs = [
        spark.read.parquet(str(data_dir / "work" / name))
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(
        stage_df.columns == tables["documents"].columns for stage_df in stage_dfs[:-1]
    )
    mixture_texts = pq.read_table(
        sorted(data_dir.glob("work/source_mixing/*.parquet"))
    )["text"].to_pylist()
    ordered_rows = sorted(
        result_df.collect(), key=lambda row: mixture_texts.index(row.text)
    )
    return ordered_rows, [
        Counter(row[:3] for row in stage_df.collect()) for stage_df in stage_dfs
    ]


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("corpus")


@pytest.fixture(scope="module")
def outcome(spark, corpus_dir):
    edge_case_rows = [(*row, None) for row in made_up.make_edge_case_rows()]
    return run(
        spark,
        corpus_dir,
        [
            *CLEAN_DOCS,
            *LOW_QUALITY_DOCS,
            *DUPLICATE_DOCS,
            CONTAMINATED_DOC,
            *edge_case_rows,
        ],
    )


def test_each_filter_drops_targeted_documents_and_keeps_clean_ones(outcome):
    _, (filtered, deduplicated, decontaminated, _, _) = outcome
    assert filtered.keys() >= {
        *CLEAN_DOCS,
        *DUPLICATE_DOCS,
        CONTAMINATED_DOC,
    } and not filtered.keys() & set(LOW_QUALITY_DOCS)
    assert deduplicated.keys() >= {
        *CLEAN_DOCS,
        CONTAMINATED_DOC,
    } and not deduplicated.keys() & set(DUPLICATE_DOCS[:2])
    assert set(deduplicated.values()) == {1} and deduplicated <= filtered
    assert decontaminated == deduplicated - Counter([CONTAMINATED_DOC])


def test_mixing_downsamples_only_hot_source_and_sharding_assigns_all_remaining_rows(
    outcome,
):
    result, (_, _, decontaminated, mixed, sharded) = outcome
    assert mixed < decontaminated and {
        source for _, _, source in decontaminated - mixed
    } == {"hot"}
    assert sharded == mixed
    assert all(row.shard == brute.jump_hash(row.doc_id or 0, 16) for row in result)
    for shard_rows in grouped(result, lambda row: row.shard).values():
        assert [row.slot for row in shard_rows] == list(range(len(shard_rows)))


def test_resume_reruns_only_incomplete_stage(spark, outcome, corpus_dir, tmp_path):
    work_dir = tmp_path / "work"
    shutil.copytree(
        corpus_dir / "work", work_dir, ignore=shutil.ignore_patterns("sharding")
    )
    # Simulate an interrupted write with a truncated Parquet file.
    (work_dir / "sharding").mkdir()
    (work_dir / "sharding" / "part-00000.parquet").write_bytes(b"PAR1")
    paths_before = set(work_dir.iterdir())
    assert Counter(
        corpus_pipeline.run(spark, str(corpus_dir), str(work_dir)).collect()
    ) == Counter(outcome[0])
    assert set(work_dir.iterdir()) - paths_before == {work_dir / "sharding-2"}


def test_handles_empty_corpus(spark, tmp_path):
    assert run(spark, tmp_path, []) == ([], [Counter()] * 5)

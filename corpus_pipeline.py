"""Five-stage pipeline that turns raw documents into sharded training data.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir``
contains the ``labels`` and ``benchmark`` tables. All stages but the last preserve the input columns.

Usage: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR [--work-dir WORK_DIR]``.
"""

import argparse
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession

from propensa.llm.decontamination import drop_contaminated
from propensa.llm.frames import stored, file_order
from propensa.llm.mixing import balanced_weights, mix_sources
from propensa.llm.queries import MIXTURE_BUDGET, N_SHARDS, quality_classifier
from propensa.llm.sharding import assign_shards, write_shards
from propensa.llm.simhash import drop_near_duplicates
from propensa.runtime import new_scratch_path
from propensa.session import build_session
from propensa.sources.files import HadoopFileSystem
from propensa.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality_classifier(docs, sf_dir).keep_good(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources with weights as balanced as their sizes allow, dropping excess documents."""
    return mix_sources(docs, balanced_weights(docs, MIXTURE_BUDGET))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a ``shard`` and a ``slot`` within it. Slots preserve the stored mixture's order."""
    return assign_shards(docs, N_SHARDS, order=file_order(docs))


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is written to ``<work_dir>/<stage>`` as Parquet and read back, so losing an executor
    recomputes part of one stage at most. ``work_dir`` defaults to a new directory under ``spark.checkpoint.dir``.

    Passing the ``work_dir`` of an interrupted run resumes after its completed stages, so only reuse a
    directory while the input tables are unchanged.
    """
    work_dir = work_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir, is_complete = _resolve_stage_dir(
            HadoopFileSystem(spark), f"{work_dir}/{name}"
        )
        docs = (
            spark.read.parquet(stage_dir)
            if is_complete
            else stored(stage(spark, docs, sf_dir), stage_dir)
        )
    return docs


def _resolve_stage_dir(fs: HadoopFileSystem, path: str) -> tuple[str, bool]:
    """Return a stage's output directory and whether the stage is complete, skipping incomplete attempts."""
    candidates = chain([path], (f"{path}-{attempt}" for attempt in count(2)))
    stage_dir = next(
        folder
        for folder in candidates
        if fs.exists(f"{folder}/_SUCCESS") or not fs.exists(folder)
    )
    return stage_dir, fs.exists(stage_dir)


def main() -> None:
    """Run the pipeline on a data folder, and write a folder per shard."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="holds documents.parquet, labels.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the shards")
    parser.add_argument(
        "--work-dir",
        help="keeps each stage's result; after a stop, the same folder continues",
    )
    args = parser.parse_args()
    write_shards(run(build_session(), args.data_dir, args.work_dir), args.output_dir)


if __name__ == "__main__":
    main()

"""Corpus operators with their production settings, exposed as functions of ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents``, ``labels``, ``benchmark`` and ``pages``.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from propensa.llm.decontamination import flag_contaminated
from propensa.llm.frames import shuffled_order, utf8_bytes
from propensa.llm.language_model import score_leave_one_out
from propensa.llm.mixing import balanced_weights, schedule_sources
from propensa.llm.quality_ranking import QualityClassifier, fit_classifier
from propensa.llm.quality_rules import apply_quality_rules, fit_line_model
from propensa.llm.repeated_passages import remove_repeats
from propensa.llm.sharding import assign_shards, shard_id
from propensa.llm.simhash import near_duplicate_groups
from propensa.llm.warc.pages import page_records, read_pages, sha1_base32
from propensa.llm.warc.source import write_warc
from propensa.sources.files import HadoopFileSystem
from propensa.sources.tables import read_table

N_SHARDS = 16

# Target fraction of the corpus in a mixture. The remainder is dropped from the largest sources.
MIXTURE_BUDGET = 0.8


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule all documents into a mixture with sources weighted as equally as their sizes allow."""
    docs = read_table(spark, data_dir, "documents")
    schedule = schedule_sources(docs, balanced_weights(docs, MIXTURE_BUDGET))
    return schedule.select(
        "doc_id",
        "source",
        "weight",
        "block",
        "release",
        "deadline",
        "slot",
        "position",
        "selected",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram language model."""
    return score_leave_one_out(read_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards by id, and include each document's assignment after adding one shard."""
    text_bytes = utf8_bytes("text")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded = assign_shards(
        docs, N_SHARDS, order=shuffled_order(docs, ["doc_id", "text_crc32"], "slots")
    )
    return sharded.withColumn("grown_shard", shard_id(docs, N_SHARDS + 1))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality rule metrics and the ``kept`` flag for each document."""
    docs = read_table(spark, data_dir, "documents")
    annotated = apply_quality_rules(
        docs, fit_line_model(docs, _training_labels(spark, data_dir))
    )
    return annotated.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "content_share",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SimHash fingerprint and near-duplicate group of each document."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the best-matching item."""
    flagged = flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return flagged.select(
        "doc_id",
        "contaminated",
        "n_items",
        "item_id",
        "matched_words",
        "reparameterised",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality classifier fitted on the training labels."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality_classifier(docs, data_dir).classify(docs)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated passages and return each document's size metrics and the digest of its remaining bytes."""
    removed_bytes = aggregate(
        "removed", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        length(utf8_bytes("text")).cast("long").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def page_archive_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then read them back and return per-page metadata."""
    payload_cols = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha1_base32(col("payload")),
    }
    with HadoopFileSystem(spark).scratch("archives") as temp_dir:
        write_warc(
            page_records(read_table(spark, data_dir, "pages"), datetime.now(UTC)),
            temp_dir,
        )
        return read_pages(spark, temp_dir, payload_cols).select(
            "page_id", *payload_cols, "record_type", "refers_to"
        )


def quality_classifier(docs: DataFrame, data_dir: str) -> QualityClassifier:
    """Fit a quality classifier for ``docs`` on the training labels in ``data_dir``."""
    return fit_classifier(docs, _training_labels(docs.sparkSession, data_dir))


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set, whose labels are never trained on; false for a null id."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def _training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())

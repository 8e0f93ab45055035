"""Score documents with a stupid-backoff n-gram model (Brants et al., 2007) using hash-bucketed joins.

Documents are exploded into n-grams, the n-grams are counted into a table partitioned by hash, that
table is joined back to the exploded n-grams, and the log scores are summed per document. No part of
the model is broadcast or collected.

A corpus has several n-grams per word, so shuffling one row per n-gram would move far more data than
the text itself. Instead, documents are hash-partitioned into *blocks*, and each row holds one block's
distinct n-grams for one hash *bucket*. This also pre-aggregates: even the most frequent n-gram has at
most one entry per block. Each block is itself a single row, with its texts tokenized into word IDs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    lit,
    octet_length,
    pmod,
    try_divide,
    xxhash64,
)

from propensa.llm.arrays import bytes_and_offsets, run_starts, split_words
from propensa.llm.frames import (
    checkpoint_and_cleanup,
    get_shuffle_partitions,
    stored,
    valid_text,
)
from propensa.runtime import union_all
from propensa.sources.files import HadoopFileSystem

ORDER = 3
BACKOFF = 0.4

# Target text size per block. A task needs about 30 times this in memory; larger blocks give fewer, larger rows.
BLOCK_BYTES = 8 << 20

# N-grams take about three times the space of the corpus text; each pass shuffles only a fraction of them.
N_PASSES = 3

_ROW_OVERHEAD_BYTES = 16

# `words` holds the words of all texts in order, as indices into the hashed `vocabulary`; `n_words` is per text.
_BLOCK_SCHEMA = (
    "block int, doc_ids array<long>, n_words binary, words binary, vocabulary binary"
)

# Odd multiplier used to mix the next word into an n-gram's hash.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class NgramCounts:
    """N-gram counts, stored in a ``table`` with columns ``ngram`` (a 64-bit hash), ``bucket`` and ``count``.

    Includes all lengths up to ``order``, plus the empty n-gram, whose count is the total number of words.
    """

    table: DataFrame
    order: int
    n_buckets: int


def count_ngrams(
    corpus: DataFrame, order: int = ORDER, block_bytes: int = BLOCK_BYTES
) -> NgramCounts:
    """Count all n-grams in a corpus. Text is lowercased and split on ASCII whitespace."""
    blocks, n_blocks = _tokenize_into_blocks(corpus, block_bytes)
    ngrams = _explode_ngrams(blocks, order, n_blocks, range(n_blocks))
    return NgramCounts(_aggregate_counts(ngrams, min_count=1), order, n_blocks)


def score_documents(
    docs: DataFrame,
    counts: NgramCounts,
    backoff: float = BACKOFF,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``log_score`` and ``perplexity`` per row, scored against reference counts.

    A word's score is the relative frequency of the longest known n-gram ending at that word, multiplied
    by ``backoff`` for each context word dropped. An unseen word backs off once more, to a count of
    one. ``log_score`` is the sum of the natural logs of the word scores.

    Null or empty text has zero words, a log score of 0 and null perplexity. Duplicate rows get the
    same score, a null ``doc_id`` is preserved, and empty input returns no rows.
    """
    blocks, n_blocks = _tokenize_into_blocks(docs, block_bytes)
    ngrams = _explode_ngrams(
        blocks, counts.order, counts.n_buckets, range(counts.n_buckets)
    )
    joined_counts = _join_counts(
        ngrams, _group_round_robin(counts.table, "bucket", counts.n_buckets)
    )
    return _score_blocks(
        blocks, joined_counts, n_blocks, counts.order, backoff, leave_out=False
    )


def score_leave_one_out(
    docs: DataFrame,
    order: int = ORDER,
    backoff: float = BACKOFF,
    block_bytes: int = BLOCK_BYTES,
    n_passes: int = N_PASSES,
) -> DataFrame:
    """Score each row as in ``score_documents``, using the counts from all other rows.

    If a document's own n-grams were counted, they would always match and it would never back off. Buckets
    are counted and joined in ``n_passes`` passes, which reduces peak shuffle storage without affecting scores.
    The texts are tokenized once and reused across passes.
    """
    blocks, n_blocks = _tokenize_into_blocks(docs, block_bytes)
    buckets_per_pass = math.ceil(n_blocks / n_passes)
    pass_counts = []
    with HadoopFileSystem(docs.sparkSession).scratch("ngrams") as scratch_dir:
        # Write one row per file: Parquet buffers many rows at a time, and each block is several megabytes.
        blocks = stored(blocks, f"{scratch_dir}/blocks", maxRecordsPerFile=1)
        for i in range(n_passes):
            ngrams = _explode_ngrams(
                blocks,
                order,
                n_passes * buckets_per_pass,
                range(i * buckets_per_pass, (i + 1) * buckets_per_pass),
            )
            # An n-gram that occurs once is in no other document, so pruning it does not affect scores.
            counts = _group_round_robin(
                _aggregate_counts(ngrams, min_count=2), "bucket", buckets_per_pass
            )
            pass_counts.append(
                stored(_join_counts(ngrams, counts), f"{scratch_dir}/{i}")
            )
        return checkpoint_and_cleanup(
            _score_blocks(
                blocks, union_all(pass_counts), n_blocks, order, backoff, leave_out=True
            )
        )


def _tokenize_into_blocks(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    def tokenize_block(texts: pa.Table) -> pa.Table:
        words = split_words(pc.utf8_lower(texts["text"].combine_chunks()))
        hashes = map(
            xxhash.xxh64_intdigest,
            words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False),
        )
        return pa.table(
            {
                "block": texts["block"][:1],
                "doc_ids": pa.ListArray.from_arrays(
                    [0, len(texts)], texts["doc_id"].combine_chunks()
                ),
                "n_words": [np.bincount(words.rows, minlength=len(texts)).tobytes()],
                "words": [words.ids.tobytes()],
                "vocabulary": [np.fromiter(hashes, np.uint64).tobytes()],
            }
        )

    row_bytes = (
        coalesce(octet_length("text"), lit(0)).cast("long") + _ROW_OVERHEAD_BYTES
    )
    total_bytes = docs.agg(F.sum(row_bytes)).first()[0] or 0
    n_blocks = max(
        math.ceil(total_bytes / block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    block = pmod(xxhash64("doc_id", "text"), lit(n_blocks)).cast("int")
    rows = docs.select(
        block.alias("block"), col("doc_id").cast("long"), valid_text().alias("text")
    )
    return (
        _group_round_robin(rows, "block", n_blocks).applyInArrow(
            tokenize_block, _BLOCK_SCHEMA
        ),
        n_blocks,
    )


def _group_round_robin(rows: DataFrame, group_col: str, n_groups: int) -> GroupedData:
    """Group by a column of ``n_groups`` consecutive IDs, assigning the groups to partitions round-robin."""
    return rows.repartitionById(
        min(n_groups, get_shuffle_partitions(rows)), group_col
    ).groupBy(group_col)


def _explode_ngrams(
    blocks: DataFrame, order: int, n_buckets: int, bucket_range: range
) -> GroupedData:
    """Return each block's distinct n-grams and partial counts within ``bucket_range``, grouped by bucket."""
    if order < 1:
        raise ValueError(f"The order must be at least 1; got {order}")
    # Buckets cover contiguous key ranges, so the bucket range maps to the key range [low, high).
    low, high = (
        ((bucket << 32) + n_buckets - 1) // n_buckets << 32
        for bucket in (bucket_range.start, bucket_range.stop)
    )

    def explode_block(block: pa.RecordBatch) -> pa.RecordBatch:
        keys, counts = _Ngrams(block, order).distinct(low, high)
        buckets = ((keys >> 32) * n_buckets >> 32).astype(np.int32)
        offsets = np.r_[run_starts(buckets), len(buckets)]
        return pa.record_batch(
            {
                "bucket": buckets[offsets[:-1]],
                "block": pa.repeat(block["block"][0], len(offsets) - 1),
                "ngrams": _pack_binary(keys, offsets),
                "counts": _pack_binary(counts, offsets),
            }
        )

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            explode_block(batch.slice(i, 1))
            for batch in batches
            for i in range(len(batch))
        )

    exploded = blocks.mapInArrow(
        explode_batches, "bucket int, block int, ngrams binary, counts binary"
    )
    return _group_round_robin(exploded, "bucket", len(bucket_range))


def _aggregate_counts(ngrams: GroupedData, min_count: int) -> DataFrame:
    def sum_counts(partials: pa.Table) -> pa.Table:
        sort_indices, keys, starts = _sort_and_group_hashes(
            _unpack_binary(partials["ngrams"])[0]
        )
        counts = np.add.reduceat(
            _unpack_binary(partials["counts"])[0][sort_indices], starts
        )
        frequent_indices = np.flatnonzero(counts >= min_count)
        bucket = pa.repeat(partials["bucket"][0], len(frequent_indices))
        return pa.table(
            {
                "bucket": bucket,
                "ngram": keys[frequent_indices],
                "count": counts[frequent_indices],
            }
        )

    return ngrams.applyInArrow(sum_counts, "bucket int, ngram long, count long")


def _join_counts(ngrams: GroupedData, counts: GroupedData) -> DataFrame:
    """Left-join the exploded n-grams to the count table. Return the counts in n-gram order, without the hashes."""

    def lookup_counts(ngram_table: pa.Table, count_table: pa.Table) -> pa.Table:
        keys, offsets = _unpack_binary(ngram_table["ngrams"])
        corpus_keys = count_table["ngram"].to_numpy()
        corpus_counts = count_table["count"].to_numpy()
        matched_counts = np.zeros_like(keys)
        if len(corpus_keys):
            sort_indices = np.argsort(corpus_keys)
            indices = sort_indices.take(
                np.searchsorted(corpus_keys[sort_indices], keys), mode="clip"
            )
            matched_counts = np.where(
                corpus_keys[indices] == keys, corpus_counts[indices], 0
            )
        return ngram_table.select(["block", "bucket"]).append_column(
            "counts", _pack_binary(matched_counts, offsets)
        )

    return ngrams.cogroup(counts).applyInArrow(
        lookup_counts, "block int, bucket int, counts binary"
    )


def _score_blocks(
    blocks: DataFrame,
    counts: DataFrame,
    n_blocks: int,
    order: int,
    backoff: float,
    leave_out: bool,
) -> DataFrame:
    def score_block(block: pa.Table, block_counts: pa.Table) -> pa.Table:
        ngrams = _Ngrams(block, order)
        scores = ngrams.log_scores(
            _unpack_binary(block_counts.sort_by("bucket")["counts"])[0],
            backoff,
            leave_out,
        )
        return pa.table(
            {
                "doc_id": pc.list_flatten(block["doc_ids"]),
                "n_words": ngrams.n_words,
                "log_score": np.bincount(
                    ngrams.rows, scores, len(ngrams.n_words)
                ).astype(np.float64),
            }
        )

    cogrouped = _group_round_robin(blocks, "block", n_blocks).cogroup(
        _group_round_robin(counts, "block", n_blocks)
    )
    scored = cogrouped.applyInArrow(
        score_block, "doc_id long, n_words long, log_score double"
    )
    return scored.withColumn(
        "perplexity", exp(try_divide(-col("log_score"), "n_words"))
    )


class _Ngrams:
    """The n-grams in one block, indexed by the position of their last word."""

    def __init__(self, block: pa.Table | pa.RecordBatch, order: int):
        def read_array(column: str, dtype: type) -> np.ndarray:
            return np.frombuffer(block[column][0].as_py(), dtype)

        self.n_words = read_array("n_words", np.int64)
        self.rows = np.repeat(
            np.arange(len(self.n_words), dtype=np.int32), self.n_words
        )
        self._order = order
        self._hashes = read_array("vocabulary", np.uint64)[
            read_array("words", np.int32)
        ]
        self._longest = np.full(len(self.rows), order, np.min_scalar_type(order))
        doc_starts = np.cumsum(self.n_words) - self.n_words
        for length in range(1, order):
            self._longest[doc_starts[self.n_words >= length] + length - 1] = length

    def distinct(self, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct keys in ``[low, high)`` and their counts, across all n-gram lengths."""
        keys_in_range = [
            keys.compress(mask & (keys >= low) & (keys < high))
            for mask, keys in self._by_length()
        ]
        return np.unique(np.concatenate(keys_in_range), return_counts=True)

    def log_scores(
        self, counts: np.ndarray, backoff: float, leave_out: bool
    ) -> np.ndarray:
        """Compute each word's log score, given the corpus counts of all ``distinct`` keys."""
        by_length = [
            _sort_and_group_hashes(keys, mask) for mask, keys in self._by_length()
        ]
        all_keys = np.sort(
            np.concatenate([unique_keys for _, unique_keys, _ in by_length]),
            kind="stable",
        )
        all_keys = all_keys[run_starts(all_keys)]
        if len(all_keys) != len(counts):
            raise ValueError(
                "The documents changed between counting and scoring; store them first"
            )
        ratios = np.ones(len(self.rows))
        match_lengths = np.zeros_like(self._longest)
        context_counts = ratios
        for length, (positions, unique_keys, starts) in enumerate(by_length):
            ngram_counts = np.repeat(
                counts[np.searchsorted(all_keys, unique_keys)],
                np.diff(starts, append=len(positions)),
            )
            nonzero_indices = np.flatnonzero(ngram_counts)
            if leave_out:
                ngram_counts -= _within_row_counts(starts, self.rows[positions])
            counts_by_pos = np.zeros(len(self.rows))
            counts_by_pos[positions[nonzero_indices]] = ngram_counts[nonzero_indices]
            if length == 0:
                ratios = 1 / np.maximum(counts_by_pos, 1)
                context_counts = counts_by_pos
            else:
                np.divide(
                    counts_by_pos,
                    np.maximum(context_counts, counts_by_pos),
                    out=ratios,
                    where=counts_by_pos > 0,
                )
                match_lengths[counts_by_pos > 0] = length
                context_counts = np.roll(counts_by_pos, 1)
        return np.log(ratios) + (self._longest - match_lengths) * math.log(backoff)

    def _by_length(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length from 0, yield a mask of valid end positions and a key for every position."""
        keys = np.ones(len(self.rows), np.uint64)
        for length in range(self._order + 1):
            if length:
                keys = (np.roll(keys, 1) + self._hashes) * _HASH_MULTIPLIER
                keys ^= keys >> np.uint64(32)
            yield self._longest >= length, keys


def _sort_and_group_hashes(
    keys: np.ndarray, mask: np.ndarray | slice = slice(None)
) -> tuple[np.ndarray, ...]:
    """Return the stable sort indices of 64-bit hashes, the distinct hashes, and each group's start offset.

    Sorting the high bits with the index packed into the low bits is several times faster than ``argsort``,
    which is only needed as a fallback for the rare hashes that differ only in their low bits.
    """
    index_bits = len(keys).bit_length()
    packed = (
        keys >> index_bits << index_bits | np.arange(len(keys), dtype=keys.dtype)
    )[mask]
    packed.sort()
    packed &= (1 << index_bits) - 1
    sort_indices = packed.view(np.int64)
    sorted_keys = keys[sort_indices]
    if np.any(sorted_keys[1:] < sorted_keys[:-1]):
        exact_order = np.argsort(sorted_keys, kind="stable")
        sort_indices = sort_indices[exact_order]
        sorted_keys = sorted_keys[exact_order]
    starts = run_starts(sorted_keys)
    return sort_indices, sorted_keys[starts], starts


def _within_row_counts(starts: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
    """Count each n-gram within its own row. Input must be grouped by n-gram at ``starts``, then sorted by row."""
    is_run_start = np.diff(row_ids, prepend=-1) != 0
    is_run_start[starts] = True
    run_lengths = np.diff(np.flatnonzero(is_run_start), append=len(row_ids))
    return np.repeat(run_lengths, run_lengths)


def _pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the 64-bit values between consecutive offsets into binary values, which Spark treats as opaque bytes."""
    buffers = [None, pa.py_buffer((8 * offsets).astype(np.int32)), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _unpack_binary(packed: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of ``_pack_binary`` into its values and offsets."""
    data, byte_offsets = bytes_and_offsets(packed.combine_chunks())
    return data.view(np.int64), byte_offsets // 8

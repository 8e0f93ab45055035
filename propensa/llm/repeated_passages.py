"""Exact substring deduplication: remove all repeated passages from a corpus using a sparse suffix array.

A *window* is a substring of the minimum length. Its *anchor* is the position of its minimizer (the shorter
substring with the lowest hash), so identical windows have the same anchor. Consecutive windows that share
an anchor form a *segment*. Only suffixes that start at anchors are sorted, and only within groups with the
same anchor hash. Spark counts the hashes and partitions the segments by hash; ``suffix_sort`` sorts and
matches them within each task.

To handle skew, an anchor hash with too many segments is never sent to a single task. Its segments are
deduplicated, then re-anchored on longer substrings to split the group.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    inline,
    lit,
    make_valid_utf8,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from propensa.llm.arrays import (
    chunk_slices,
    bytes_and_offsets,
    map_group_batches,
    run_starts,
)
from propensa.llm.frames import (
    checkpoint_and_cleanup,
    document_key,
    unused_column_name,
    stored,
    utf8_bytes,
    with_salted_aggregates,
)
from propensa.llm.suffix_sort import RollingHash, repeat_extents
from propensa.runtime import union_all
from propensa.sources.files import HadoopFileSystem

MIN_LENGTH = 400

# Maximum number of suffixes sorted in one group.
MAX_GROUP_SIZE = 1_000

# Longer texts are split into overlapping pieces with this many windows each.
WINDOWS_PER_PIECE = 1 << 16

_ANCHOR_CHUNK_BYTES = 1 << 16

# Low bits of a hash that store its position during the sliding-window minimum search.
_POSITION_MASK = np.uint64((1 << 28) - 1)


def remove_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, max_group: int = MAX_GROUP_SIZE
) -> DataFrame:
    """Remove every substring of at least ``min_length`` UTF-8 bytes that occurs more than once in the corpus.

    Adds ``removed`` (maximal spans with a 0-based ``start`` and exclusive ``end``), ``kept_bytes`` and
    ``kept_text``, in which partially removed characters become U+FFFD. All occurrences are removed,
    including overlapping ones within a text. Matches never cross document boundaries.

    Null text is treated as empty, and texts shorter than ``min_length`` are unchanged. Duplicate rows count
    as repeats of each other. Empty input produces empty output.
    """
    key_col = unused_column_name(docs, "key")
    spans_col = unused_column_name(docs, "spans")
    grouped_spans = repeated_spans(docs, min_length, max_group).groupBy(
        col("doc").alias(key_col)
    )
    spans_by_doc = grouped_spans.agg(
        sort_array(collect_list(struct("start", "end"))).alias(spans_col)
    )
    return (
        docs.withColumn(key_col, document_key())
        .join(spans_by_doc, key_col, "left")
        .withColumn("removed", coalesce(spans_col, array()))
        .withColumn("kept_bytes", _remove_spans(utf8_bytes("text"), col("removed")))
        .withColumn("kept_text", make_valid_utf8(col("kept_bytes").cast("string")))
        .drop(key_col, spans_col)
    )


def repeated_spans(
    docs: DataFrame, min_length: int = MIN_LENGTH, max_group: int = MAX_GROUP_SIZE
) -> DataFrame:
    """Return the spans that ``remove_repeats`` removes, as ``doc`` (the document key), ``start`` and ``end``."""
    if min_length < 1 or max_group < 1:
        raise ValueError("The minimum length and the group size must be positive")
    anchor_lengths = sorted(
        {max(min_length // 3, 1), min_length - min_length // 25, min_length}
    )
    pieces = _split_into_pieces(docs, min_length)
    spans = []
    with HadoopFileSystem(docs.sparkSession).scratch("repeats") as temp_dir:
        for length in anchor_lengths:
            anchors = stored(
                _find_anchors(pieces, min_length, length),
                f"{temp_dir}/anchors-{length}",
            )
            segments = stored(
                _shared_segments(pieces, anchors), f"{temp_dir}/segments-{length}"
            )
            spans.append(
                _to_spans(
                    anchors.filter("hash IS NULL"),
                    col("offset") + col("start"),
                    col("length"),
                )
            )
            spans.append(
                _find_matched_spans(
                    segments.filter(col("sharing") <= max_group), min_length
                )
            )

            skewed = segments.filter(col("sharing") > max_group).select(
                "doc", "offset", "bytes"
            )
            if skewed.isEmpty():
                break
            with_counts = with_salted_aggregates(
                skewed, "bytes", ["doc", "offset"], copies=(F.sum, lit(1))
            )
            spans.append(
                _to_spans(
                    with_counts.filter("copies > 1"), col("offset"), F.length("bytes")
                )
            )
            deduplicated = skewed.groupBy("bytes").agg(
                F.min(struct("doc", "offset")).alias("first")
            )
            pieces = stored(
                deduplicated.select("first.*", "bytes"), f"{temp_dir}/pieces-{length}"
            )
        return checkpoint_and_cleanup(_merge_spans(union_all(spans)))


def _split_into_pieces(docs: DataFrame, min_length: int) -> DataFrame:
    """Split texts into overlapping pieces (``doc``, ``offset``, ``bytes``) so each window is in exactly one."""
    texts = docs.select(document_key().alias("doc"), utf8_bytes("text").alias("text"))
    last_start = F.length("text") - min_length
    starts = when(last_start >= 0, sequence(lit(0), last_start, lit(WINDOWS_PER_PIECE)))
    ends = transform(starts, lambda start: start + WINDOWS_PER_PIECE + min_length - 1)
    pieces = texts.select(
        "doc",
        posexplode(_substrings(col("text"), starts, ends)).alias("number", "bytes"),
    )
    return pieces.select(
        "doc", (col("number") * WINDOWS_PER_PIECE).alias("offset"), "bytes"
    )


def _find_anchors(pieces: DataFrame, min_length: int, anchor_length: int) -> DataFrame:
    """Return each piece's segments with their ``start``, ``length``, ``anchor`` position and anchor ``hash``.

    A row with a null hash represents a periodic run instead, such as a single word repeated many times.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["bytes"], _ANCHOR_CHUNK_BYTES):
                yield _compute_segments(batch[chunk], min_length, anchor_length)

    schema = f"{_doc_column_ddl(pieces)}, offset int, start int, length int, anchor int, hash long"
    return pieces.mapInArrow(process_batches, schema)


def _shared_segments(pieces: DataFrame, anchors: DataFrame) -> DataFrame:
    """Extract the segments whose anchor hash is not unique, with the segment count per hash in ``sharing``."""
    hashed = anchors.filter("hash IS NOT NULL")
    shared = with_salted_aggregates(
        hashed, "hash", ["doc", "offset"], sharing=(F.sum, lit(1))
    ).filter("sharing > 1")
    segment = struct("start", "length", "anchor", "hash", "sharing")
    segments_by_piece = shared.groupBy("doc", "offset").agg(
        sort_array(collect_set(segment)).alias("cuts")
    )
    return (
        pieces.join(segments_by_piece, ["doc", "offset"])
        .select("doc", "offset", "bytes", inline("cuts"))
        .select(
            "doc",
            (col("offset") + col("start")).alias("offset"),
            substring("bytes", col("start") + 1, col("length")).alias("bytes"),
            "anchor",
            "hash",
            "sharing",
        )
    )


def _find_matched_spans(segments: DataFrame, min_length: int) -> DataFrame:
    """Sort the suffixes within each anchor hash group and return the matched span of each segment."""
    schema = f"{_doc_column_ddl(segments)}, start long, end long"
    return map_group_batches(
        segments.drop("sharing"),
        "hash",
        partial(_compute_match_spans, min_length=min_length),
        schema,
    )


def _to_spans(df: DataFrame, start: Column, length: Column) -> DataFrame:
    return df.select(
        "doc",
        start.cast("long").alias("start"),
        (start + length).cast("long").alias("end"),
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = spans.withColumn(
        "opens", when(col("start") > prev_max_end, 1).otherwise(0)
    )
    runs = flagged.withColumn("run", F.sum("opens").over(window)).groupBy("doc", "run")
    return runs.agg(F.min("start").alias("start"), F.max("end").alias("end")).drop(
        "run"
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    """Return the bytes outside the sorted spans. They are joined as strings, which Spark does not validate as UTF-8."""
    starts = array_prepend(spans.end.cast("array<int>"), 0)
    ends = array_append(spans.start.cast("array<int>"), F.length(content))
    return array_join(
        _substrings(content, starts, ends).cast("array<string>"), ""
    ).cast("binary")


def _substrings(content: Column, starts: Column, ends: Column) -> Column:
    def extract_slices(data: Column) -> Column:
        return zip_with(
            starts, ends, lambda start, end: substring(data, start + 1, end - start)
        )

    # Passing the bytes through a one-element array copies them once instead of once per substring.
    return flatten(transform(array(content), extract_slices))


def _doc_column_ddl(df: DataFrame) -> str:
    return f"doc {df.schema['doc'].dataType.simpleString()}"


def _compute_match_spans(segments: pa.Table, min_length: int) -> pa.Table:
    data, offsets = bytes_and_offsets(segments["bytes"].combine_chunks())
    anchors = segments["anchor"].to_numpy().astype(np.int64)
    before, after = repeat_extents(
        data, offsets, anchors, segments["hash"].to_numpy(), min_length
    )
    positions = segments["offset"].to_numpy() + anchors
    return pa.table(
        {"doc": segments["doc"], "start": positions - before, "end": positions + after}
    ).filter(after > 0)


def _compute_segments(
    pieces: pa.RecordBatch, min_length: int, anchor_length: int
) -> pa.RecordBatch:
    data, offsets = bytes_and_offsets(pieces["bytes"])
    hasher = RollingHash(data)
    candidate_hashes = hasher.sliding(anchor_length)
    anchors = _minimizer_positions(candidate_hashes, min_length - anchor_length + 1)

    window_limits = offsets[1:] - min_length + 1
    boundaries = np.unique(np.r_[run_starts(anchors), offsets[:-1], window_limits])
    starts = boundaries[:-1]
    lengths = np.diff(boundaries) + min_length - 1
    in_bounds = starts < window_limits[np.searchsorted(offsets, starts, "right") - 1]
    starts, lengths, is_periodic = _collapse_periodic_runs(
        data, hasher, starts[in_bounds], lengths[in_bounds], min_length
    )

    piece_indices = np.searchsorted(offsets, starts, "right") - 1
    return pa.record_batch(
        {
            "doc": pieces["doc"].take(piece_indices),
            "offset": pieces["offset"].take(piece_indices),
            "start": pa.array(starts - offsets[piece_indices], pa.int32()),
            "length": pa.array(lengths, pa.int32()),
            "anchor": pa.array(anchors[starts] - starts, pa.int32()),
            "hash": pa.array(
                candidate_hashes[anchors[starts]].view(np.int64), mask=is_periodic
            ),
        }
    )


def _minimizer_positions(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the leftmost minimum in each window of ``width`` hashes, comparing high bits only."""
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return (minima & _POSITION_MASK).view(np.int64)


def _collapse_periodic_runs(
    data: np.ndarray,
    hasher: RollingHash,
    starts: np.ndarray,
    lengths: np.ndarray,
    min_length: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collapse each run of identical adjacent segments into its first segment and a flagged span covering the run.

    Periodic text produces one segment per period, which would otherwise inflate its size hundreds of times.
    """
    periods = lengths - min_length + 1
    hashes = hasher.at(starts, lengths)
    matches_prev = (
        (np.diff(starts) == periods[1:])
        & (lengths[1:] == lengths[:-1])
        & (hashes[1:] == hashes[:-1])
    )
    keep_mask = np.ones(len(starts), bool)
    is_periodic = np.zeros(len(starts), bool)
    for first, last in np.flatnonzero(
        np.diff(np.r_[False, matches_prev, False])
    ).reshape(-1, 2):
        run_bytes = data[starts[first] : starts[last] + lengths[last]]
        if np.array_equal(run_bytes[periods[first] :], run_bytes[: -periods[first]]):
            keep_mask[first + 1 : last] = False
            starts[last], lengths[last], is_periodic[last] = (
                starts[first],
                len(run_bytes),
                True,
            )
    return starts[keep_mask], lengths[keep_mask], is_periodic[keep_mask]

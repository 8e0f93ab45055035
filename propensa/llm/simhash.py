"""Near-duplicate detection with SimHash (Charikar, 2002) and pivot-based candidate filtering.

Two fingerprints share an edge if their Hamming distance is at most ``max_distance``. By the triangle
inequality, their distances to any third fingerprint differ by no more than that. Each fingerprint
therefore gets a vector of distances to fixed *pivots*. Pairs whose vectors differ by more in any
coordinate are pruned, and the remaining candidates are verified by exact Hamming distance.

To distribute the search, the 64 bits are split into blocks. Matching fingerprints differ in at most
``max_distance`` blocks, so they share a bucket for some combination of blocks. No edge is missed.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    lower,
    lpad,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from propensa.llm.arrays import map_group_batches
from propensa.llm.components import connected_components
from propensa.llm.frames import (
    broadcast_if_small,
    checkpoint_and_cleanup,
    document_key,
    salt,
    unused_column_name,
    utf8_bytes,
    with_salted_aggregates,
)

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
N_PIVOTS = 32

# Larger buckets are split into parts of about this many fingerprints. The unit of search is a *tile* of one or two parts.
PART_ROWS = 1_000

# Maximum expected number of unrelated fingerprints per bucket before the block count is increased.
_EXPECTED_RANDOM_NEIGHBOURS = 32

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id`` and ``component_size`` for each row.

    The component id is the smallest ``doc_id`` in the connected component, and is null only if all ids
    are null. Null texts and texts without words have fingerprint zero and are matched like any other.
    Long texts are not truncated, duplicate rows are preserved, and empty input returns no rows.
    """
    return _assign_components(docs, shingle_words, max_distance).select(
        "doc.doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("first.doc.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate each ``near_duplicate_groups`` component to a single row with the smallest ``doc_id``."""
    key_col = unused_column_name(docs, "key")
    canonical_keys = (
        _assign_components(docs, shingle_words, max_distance)
        .filter("doc = first.doc")
        .select(col("doc").alias(key_col))
    )
    return (
        docs.withColumn(key_col, document_key())
        .dropDuplicates([key_col])
        .join(canonical_keys, key_col, "left_semi")
        .drop(key_col)
    )


def fingerprint(column: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a long. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than a shingle counts as one shingle.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(utf8_bytes(column))


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """Map each distinct ``fingerprint`` to its ``root``, the smallest in its component. Roots are omitted.

    Skewed buckets are first searched one part at a time. They usually hold a single near-duplicate cluster,
    which this pass connects. Only fingerprints outside the largest component are then compared across parts.
    """
    masks = lit(block_masks(fingerprints.count(), max_distance)).cast("array<bigint>")
    masked = fingerprints.select("fingerprint", explode(masks).alias("mask"))
    bucket = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
    buckets = masked.select("fingerprint", bucket.alias("bucket"))
    part_counts = buckets.groupBy("bucket").agg(
        ceil(F.count("*") / part_rows).alias("parts")
    )
    skewed_buckets = broadcast_if_small(part_counts.filter("parts > 1"))

    tile_id = xxhash64("bucket", _part_id(coalesce("parts", lit(1))))
    roots = _component_roots(
        _links(
            buckets.join(skewed_buckets, "bucket", "left").withColumn("tile", tile_id),
            max_distance,
        )
    )
    if skewed_buckets.isEmpty():
        return roots
    members = buckets.join(skewed_buckets, "bucket", "left_semi").join(
        roots, "fingerprint", "left"
    )
    tiles = _remaining_tiles(
        checkpoint_and_cleanup(
            members.withColumn("root", coalesce("root", "fingerprint"))
        ),
        part_rows,
    )
    return _component_roots(roots.union(_links(tiles, max_distance)))


def block_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed bitmasks such that any two fingerprints within ``max_distance`` are equal under at least one.

    Larger inputs use more blocks, and therefore wider masks, to keep the buckets small.
    """
    if not 0 <= max_distance <= 8:
        raise ValueError(f"The distance must be from 0 to 8 bits; got {max_distance}")
    required_bits = math.log2(max(n_fingerprints / _EXPECTED_RANDOM_NEIGHBOURS, 1))
    n_blocks = next(
        n
        for n in count(max_distance + 2)
        if 64 * (n - max_distance) / n >= required_bits
    )
    blocks = [
        sum(1 << bit for bit in range(start_bit, 64, n_blocks))
        for start_bit in range(n_blocks)
    ]
    masks = map(sum, combinations(blocks, n_blocks - max_distance))
    return [mask - (mask >> 63 << 64) for mask in masks]


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``doc`` key and ``fingerprint``, with its component's size and canonical document (``first``)."""
    fingerprints = docs.select(
        document_key().alias("doc"),
        fingerprint("text", shingle_words).alias("fingerprint"),
    )
    fingerprints = checkpoint_and_cleanup(
        fingerprints.withColumn("salt", salt(docs, "doc"))
    )
    distinct_fingerprints = checkpoint_and_cleanup(
        fingerprints.select("fingerprint").distinct()
    )
    roots = cluster_fingerprints(distinct_fingerprints, max_distance)

    sort_key = struct(col("doc.doc_id").isNull().alias("unnumbered"), "doc")
    salted_groups = fingerprints.groupBy("fingerprint", "salt").agg(
        F.min(sort_key).alias("senior"), F.count("*").alias("n")
    )
    salted_groups = salted_groups.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    aggregates = {"first": (F.min, col("senior")), "component_size": (F.sum, col("n"))}
    salted_groups = with_salted_aggregates(
        checkpoint_and_cleanup(salted_groups),
        "root",
        ["fingerprint", "salt"],
        **aggregates,
    )
    return fingerprints.join(salted_groups, ["fingerprint", "salt"])


def _remaining_tiles(members: DataFrame, part_rows: int) -> DataFrame:
    """Build tiles that pair each part outside a bucket's largest component with every part of that bucket."""
    largest_size = F.max("count")
    layouts = (
        members.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            max_by("root", "count").alias("main_root"),
            ceil((F.sum("count") - largest_size) / part_rows).alias("outer_parts"),
            ceil(largest_size / part_rows).alias("inner_parts"),
        )
    )
    is_outside_main = col("root") != col("main_root")
    outer_parts = col("outer_parts")
    inner_parts = col("inner_parts")
    part_id = when(is_outside_main, _part_id(outer_parts)).otherwise(
        outer_parts + _part_id(inner_parts)
    )
    paired_part_ids = sequence(
        lit(0),
        when(is_outside_main, outer_parts + inner_parts).otherwise(outer_parts) - 1,
    )
    return (
        members.join(broadcast_if_small(layouts.filter(outer_parts > 0)), "bucket")
        .withColumn("other", explode(paired_part_ids))
        .withColumn(
            "tile",
            xxhash64("bucket", least(part_id, "other"), greatest(part_id, "other")),
        )
    )


def _part_id(n_parts: Column) -> Column:
    return pmod(xxhash64("bucket", "fingerprint"), n_parts)


def _links(tiles: DataFrame, max_distance: int) -> DataFrame:
    """Return a spanning forest of the edges in each ``tile``, to avoid emitting all pairs of a dense cluster."""
    find_edges = partial(_spanning_links, max_distance=max_distance)
    return map_group_batches(
        tiles.select("tile", "fingerprint"), "tile", find_edges, "high long, low long"
    )


def _component_roots(edges: DataFrame) -> DataFrame:
    return connected_components(edges).withColumnRenamed("node", "fingerprint")


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    byte_counts = [
        np.bincount(column, minlength=256)
        for column in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    bit_counts = np.array(byte_counts, np.float64) @ _BITS_OF_BYTE
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little"),
        "little",
        signed=True,
    )


def _spanning_links(rows: pa.Table, max_distance: int) -> pa.Table:
    """Return an edge from each fingerprint to the smallest one connected to it within its tile."""
    fingerprints = rows["fingerprint"].to_numpy()
    distinct, nodes = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(distinct))
    for left, right in _verified_pairs(
        rows["tile"].to_numpy(), fingerprints.view(np.uint64), max_distance
    ):
        roots = _union_sets(roots, nodes[left], nodes[right])
    is_non_root = distinct != distinct[roots]
    return pa.table(
        {"high": distinct[is_non_root], "low": distinct[roots][is_non_root]}
    )


def _verified_pairs(
    tiles: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the row indices of matching pairs in each tile, in batches no larger than the input.

    Rows are sorted by distance to the first pivot, which bounds how far ahead each row has to scan.
    """
    pivots = np.random.default_rng(HASH_SEED).integers(
        1 << 64, size=N_PIVOTS, dtype=np.uint64
    )
    pivot_distances = np.bitwise_count(fingerprints[:, None] ^ pivots).astype(np.int8)
    order = np.lexsort((pivot_distances[:, 0], tiles))
    active = np.arange(len(order))
    for gap in count(1):
        active = active[active + gap < len(order)]
        left, right = order[active], order[active + gap]
        in_range = (tiles[left] == tiles[right]) & (
            pivot_distances[right, 0] - pivot_distances[left, 0] <= max_distance
        )
        if not in_range.any():
            return
        active = active[in_range]
        left = left[in_range]
        right = right[in_range]
        is_candidate = (
            np.abs(pivot_distances[left] - pivot_distances[right]).max(axis=1)
            <= max_distance
        )
        left = left[is_candidate]
        right = right[is_candidate]
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        yield left[is_match], right[is_match]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each node pair (union-find), compressing paths so each node points to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots

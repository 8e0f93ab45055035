"""Helpers for processing Arrow batches in tasks and viewing their text columns as NumPy arrays."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Bytes of text a task processes at a time; its arrays need roughly a dozen times as much memory.
CHUNK_BYTES = 1 << 20


def map_group_batches(
    df: DataFrame, key: str, transform: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``transform`` to Arrow tables of many complete groups, sorted by their integer ``key``.

    Intended for millions of tiny groups. The caller must bound the size of each group.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_batches: list[pa.RecordBatch] = []
        for batch in batches:
            table = pa.Table.from_batches([*pending_batches, batch])
            keys = table[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start:
                yield from transform(table.slice(0, last_group_start)).to_batches()
            pending_batches = table.slice(last_group_start).to_batches()
        if pending_batches:
            yield from transform(pa.Table.from_batches(pending_batches)).to_batches()

    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )


class TokenizedTexts(NamedTuple):
    """The tokens of a batch of texts, in order, with each token's source row index and vocabulary ID."""

    rows: np.ndarray
    ids: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize non-null texts on runs of ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_nonempty = pc.not_equal(tokens, "")
    encoded = tokens.filter(is_nonempty).dictionary_encode()
    row_indices = pc.list_parent_indices(token_lists).filter(is_nonempty).to_numpy()
    return TokenizedTexts(row_indices, encoded.indices.to_numpy(), encoded.dictionary)


def bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and their offsets, from 0 to the total length."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def chunk_slices(values: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices that group non-null strings into chunks of about ``chunk_bytes``, never splitting a string."""
    sizes = pc.binary_length(values).to_numpy()
    starts = run_starts((np.cumsum(sizes) - sizes) // chunk_bytes).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]][: len(values)])

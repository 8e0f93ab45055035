"""Quality rules: fixed thresholds on length and repetition, followed by a minimum content share.

A linear-chain conditional random field (CRF) labels each line as content or boilerplate, based on its
surface features and the labels of adjacent lines. Words are split on ASCII whitespace and lines on
line feeds. Blank lines are skipped.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_replace,
    size,
    split,
    xxhash64,
)

from propensa.llm.arrays import chunk_slices, split_words
from propensa.llm.crf import LinearChainCRF, fit_crf
from propensa.llm.fitting import resolve_quality_labels, deterministic_sample
from propensa.llm.frames import unused_column_name, valid_text
from propensa.llm.text_features import FEATURES, surface_features

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20
MIN_CONTENT_SHARE = 0.5

# Maximum number of labelled documents, and of total lines from them, used for training.
MAX_DOCUMENTS = 4_000
MAX_LINES = 100_000

LINE_FEATURES = (*FEATURES, "repeats_earlier_line", "bias")


def apply_quality_rules(
    docs: DataFrame, model: LinearChainCRF, min_content_share: float = MIN_CONTENT_SHARE
) -> DataFrame:
    """Add the ``with_base_counts`` and ``label_lines`` columns and a ``kept`` flag, without a shuffle.

    A document is kept if it passes the base rules and its content share is at least ``min_content_share``.
    Null and empty texts fail. Each text is evaluated independently and in full. The row count is preserved.
    """
    annotated = label_lines(with_base_counts(docs), model)
    return annotated.withColumn(
        "kept", ~col("base_failed") & (col("content_share") >= min_content_share)
    )


def with_base_counts(docs: DataFrame) -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` and ``base_failed``.

    A duplicate line equals an earlier one. Repeated words belong to a 5-gram that occurs more than once in
    the text. A text fails with fewer than ten words or over 20% repeated words. Null is treated as empty.
    """
    text = valid_text()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": regexp_count(text, lit(WORD_PATTERN)),
        "word_chars": length(regexp_replace(text, WHITESPACE_PATTERN, "")),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _map_text_chunks(_count_repeat_words, "long"),
    }
    n_words = col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return docs.withColumns(
        {name: n.cast("long") for name, n in counts.items()}
    ).withColumn("base_failed", failed)


def label_lines(docs: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Add ``line_is_content`` (one flag per non-blank line), ``content`` (the content lines) and ``content_share``.

    The share is measured in characters, and is 0 for a text with no content lines.
    """

    def decode(texts: pa.Array) -> pa.Array:
        lines = _Lines(texts)
        is_content = model.decode(lines.features(), lines.rows)
        lengths = pc.utf8_length(lines.texts).to_numpy()
        content_chars, total_chars = (
            np.bincount(lines.rows, w, len(texts))
            for w in (lengths * is_content, lengths)
        )
        content = lines.by_text(lines.texts.filter(is_content), lines.rows[is_content])
        fields = {
            "line_is_content": lines.by_text(pa.array(is_content), lines.rows),
            "content": pc.binary_join(content, pa.scalar("\n", texts.type)),
            "content_share": pa.array(content_chars / np.maximum(total_chars, 1)),
        }
        return pa.StructArray.from_arrays(fields.values(), names=list(fields))

    temp_col = unused_column_name(docs, "lines")
    decoded = _map_text_chunks(
        decode,
        "struct<line_is_content: array<boolean>, content: string, content_share: double>",
    )
    columns = {
        name: col(temp_col)[name]
        for name in ("line_is_content", "content", "content_share")
    }
    return docs.withColumn(temp_col, decoded).withColumns(columns).drop(temp_col)


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    max_lines: int = MAX_LINES,
) -> LinearChainCRF:
    """Fit the line classifier on at most ``max_lines`` lines from at most ``max_documents`` labelled documents.

    ``labels`` (``doc_id``, ``quality``) are document-level. A line is labelled as content if its document
    is positive and it does not duplicate an earlier line. Documents are concatenated so that the model also
    learns the transition rates between content and boilerplate. Without labels, every line is content.
    """
    sampled_labels = broadcast(
        deterministic_sample(resolve_quality_labels(labels), max_documents)
    )
    sample = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    line_features = posexplode(
        _map_text_chunks(_line_features, "array<array<double>>")
    ).alias("line_no", "features")
    lines = sample.select(
        xxhash64("doc_id", "text").alias("draw"), "quality", line_features
    )
    table = lines.orderBy("draw", "line_no").limit(max_lines).toArrow()
    features = (
        pc.list_flatten(table["features"]).to_numpy().reshape(-1, len(LINE_FEATURES))
    )
    is_first_occurrence = features[:, LINE_FEATURES.index("repeats_earlier_line")] == 0
    return fit_crf(features, (table["quality"].to_numpy() == 1) & is_first_occurrence)


def _map_text_chunks(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, one chunk at a time."""

    @arrow_udf(return_type)
    def process_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in chunk_slices(texts)])

    return process_chunks(valid_text())


class _Lines:
    """The non-blank lines of a batch of texts, with the source row index of each line."""

    def __init__(self, texts: pa.Array):
        lines = pc.split_pattern(texts, "\n")
        has_word = pc.match_substring_regex(lines.flatten(), WORD_PATTERN)
        self.texts = lines.flatten().filter(has_word)
        self.rows = pc.list_parent_indices(lines).filter(has_word).to_numpy()
        self._n_texts = len(texts)

    def features(self) -> np.ndarray:
        """Return a matrix with one row of ``LINE_FEATURES`` per line."""
        line_ids = self.texts.dictionary_encode().indices.to_numpy()
        is_duplicate = np.ones(len(line_ids))
        is_duplicate[
            np.unique(self.rows * len(line_ids) + line_ids, return_index=True)[1]
        ] = 0
        return np.column_stack(
            [surface_features(self.texts), is_duplicate, np.ones(len(line_ids))]
        )

    def by_text(self, values: pa.Array, row_indices: np.ndarray) -> pa.Array:
        """Group ``values`` into one list per source text."""
        return pa.ListArray.from_arrays(
            np.searchsorted(row_indices, np.arange(self._n_texts + 1)), values
        )


def _line_features(texts: pa.Array) -> pa.Array:
    lines = _Lines(texts)
    offsets = np.arange(len(lines.rows) + 1) * len(LINE_FEATURES)
    return lines.by_text(
        pa.ListArray.from_arrays(offsets, lines.features().ravel()), lines.rows
    )


def _count_repeat_words(texts: pa.Array) -> pa.Array:
    """Count the words in repeated 5-grams, extending n-grams word by word and pruning those unique in their text."""
    words = split_words(texts)
    end_rows = words.rows[REPEAT_WINDOW - 1 :]
    starts = np.flatnonzero(words.rows[: len(end_rows)] == end_rows)
    ngram_ids = words.rows[starts]
    for offset in range(REPEAT_WINDOW):
        extended_keys = ngram_ids * len(words.vocabulary) + words.ids[starts + offset]
        _, ngram_ids, counts = np.unique(
            extended_keys, return_inverse=True, return_counts=True
        )
        starts = starts[counts[ngram_ids] > 1]
        ngram_ids = ngram_ids[counts[ngram_ids] > 1]
    is_repeated = np.zeros(len(words.rows), bool)
    is_repeated[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return pa.array(np.bincount(words.rows[is_repeated], minlength=len(texts)))

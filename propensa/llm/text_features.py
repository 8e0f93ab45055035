"""Language-independent surface features of text, used as inputs to both quality models."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from propensa.llm.arrays import bytes_and_offsets, split_words

# ASCII character classes whose relative frequencies are used as features.
CHARACTER_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "punctuation": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+<=>@\\^_{|}~",
}

FEATURES = (
    "log_words",
    "log_word_length",
    "ends_in_stop",
    "repeated_words",
    "short_words",
    "stuttered_words",
    *CHARACTER_CLASSES,
)

_SHORT_WORD_BYTES = 3


def surface_features(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``FEATURES`` for each full, non-null text. Texts without words get all zeros.

    Ratios that are small in ordinary prose are square-root transformed to spread out their values.
    """
    n_texts, words = len(texts), split_words(texts)
    word_lengths = pc.binary_length(words.vocabulary).to_numpy()[words.ids]
    vocab_size = max(len(words.vocabulary), 1)
    word_keys = words.rows * vocab_size + words.ids
    sorted_keys = np.sort(word_keys)

    def count_per_text(
        rows: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(rows, weights, n_texts)

    n_words = count_per_text(words.rows)
    n_bytes = count_per_text(words.rows, word_lengths)
    per_word = 1 / np.maximum(n_words, 1)
    per_byte = 1 / np.maximum(n_bytes, 1)
    return np.column_stack(
        [
            np.log1p(n_words),
            np.log1p(n_bytes * per_word),
            pc.ends_with(pc.ascii_rtrim_whitespace(texts), ".").to_numpy(
                zero_copy_only=False
            ),
            count_per_text(words.rows[1:][sorted_keys[1:] == sorted_keys[:-1]])
            * per_word,
            count_per_text(words.rows[word_lengths <= _SHORT_WORD_BYTES]) * per_word,
            np.sqrt(
                count_per_text(words.rows[1:][word_keys[1:] == word_keys[:-1]])
                * per_word
            ),
            np.sqrt(_character_counts(texts) * per_byte[:, None]),
        ]
    )


def _character_counts(texts: pa.Array) -> np.ndarray:
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(CHARACTER_CLASSES.values(), 1):
        byte_to_class[list(characters)] = class_id
    data, offsets = bytes_and_offsets(texts)
    class_ids = byte_to_class[data]
    positions_by_class = (
        np.flatnonzero(class_ids == class_id)
        for class_id in range(1, len(CHARACTER_CLASSES) + 1)
    )
    return np.column_stack(
        [
            np.diff(np.searchsorted(positions, offsets))
            for positions in positions_by_class
        ]
    )

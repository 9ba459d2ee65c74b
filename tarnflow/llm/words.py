"""Whitespace tokenization. Words are delimited by spaces and the controls U+0009 to U+000D."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    coalesce,
    lit,
    make_valid_utf8,
    regexp_count,
    sha2,
    substring,
    unhex,
)

WORD = r"[^\x20\x09-\x0D]+"

# Bytes of text a task processes at a time. Bounds memory use regardless of the batch size.
_SLICE_BYTES = 2 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def text_key(text: Column | str) -> Column:
    """Hash `text` to a 16-byte join key. Null and empty strings have the same key."""
    return unhex(substring(sha2(coalesce(text, lit("")), 256), 1, 32))


def word_count(text: Column | str) -> Column:
    return regexp_count(coalesce(text, lit("")), lit(WORD)).cast("long")


def prefer_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to the slice size, unless the user has configured a batch size.

    Each batch is buffered several times off-heap. The setting is read at query execution time,
    so it is left set on the session.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(_SLICE_BYTES))


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Split `texts` into slices of a few megabytes, never splitting an individual text."""
    sizes = pc.binary_length(texts).to_numpy()
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // _SLICE_BYTES
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def feature_rows(
    texts: pa.Array, featurize: Callable[[slice], list[np.ndarray]]
) -> pa.Array:
    """Build one list of doubles per text from the columns `featurize` returns for each slice."""
    if not len(texts):
        return pa.array([], pa.list_(pa.float64()))
    return as_lists(
        np.vstack([np.column_stack(featurize(chunk)) for chunk in iter_slices(texts)])
    )


def as_lists(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def as_numpy(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


class TokenizedTexts:
    """The words of a batch of non-null texts, flattened into one array.

    Words are dictionary-encoded against a shared vocabulary, so string operations run once per
    distinct word and everything else is array arithmetic.

    Attributes:
        vocabulary: the distinct words.
        codes: the vocabulary index of each word.
        owners: the index of the text each word belongs to.
        counts: the word count of each text.
        starts: the offset of each text's first word.
    """

    def __init__(self, texts: pa.Array):
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        encoded = tokens.dictionary_encode()
        is_word = as_numpy(pc.binary_length(tokens)) > 0
        self.vocabulary = encoded.dictionary
        self.codes = as_numpy(encoded.indices)[is_word].astype(np.intp)
        self.owners = as_numpy(pc.list_parent_indices(token_lists))[is_word]
        self.counts = np.bincount(self.owners, minlength=len(texts))
        self.starts = np.cumsum(self.counts) - self.counts

    def total(self, vocab_values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum `vocab_values`, given per vocabulary entry, over the words of each text."""
        values = (
            vocab_values
            if isinstance(vocab_values, np.ndarray)
            else as_numpy(vocab_values)
        )
        totals = np.zeros(len(self.counts))
        nonempty = self.counts > 0
        totals[nonempty] = np.add.reduceat(
            values.astype(float)[self.codes], self.starts[nonempty]
        )
        return totals

    def matches(self, pattern: str) -> np.ndarray:
        """Count matches of the RE2 `pattern` within the words of each text."""
        return self.total(pc.count_substring_regex(self.vocabulary, pattern))

    def tally(self, text_indices: np.ndarray) -> np.ndarray:
        """Count the occurrences of each text's index in `text_indices`."""
        return np.bincount(text_indices, minlength=len(self.counts))

    def greatest(self, text_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the per-text maximum of `values`, grouped by `text_indices` and floored at 0."""
        maxima = np.zeros(len(self.counts))
        np.maximum.at(maxima, text_indices, values.astype(float))
        return maxima

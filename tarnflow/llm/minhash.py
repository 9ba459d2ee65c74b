"""Shingle sets and their banded circulant MinHash signatures (Li and Li, 2022).

Classic MinHash needs one permutation per coordinate. Circulant MinHash needs only two: the first
breaks any structure among the shingles, and the second is shifted by one position per coordinate.
All hash values for a shingle are therefore contiguous in memory.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tarnflow.llm.words import TokenizedTexts, as_lists, iter_slices, sanitize_text

_UNIVERSE_SIZE = 1 << 21
_ROWS_PER_BAND = 5
# Probability that two texts exactly at the threshold share no band. It drops quickly above it.
_FALSE_NEGATIVE_RATE = 1e-6
_SHINGLE_BATCH_SIZE = 512
_SEED = 0


def _random_odd_integers(*shape: int) -> np.ndarray:
    return np.random.default_rng(_SEED).integers(
        2**64, size=shape, dtype=np.uint64
    ) | np.uint64(1)


def iter_shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's shingles of `shingle_size` words.

    Only ASCII letters are lowercased. A text shorter than `shingle_size` produces one shingle,
    and a text with no words produces none.
    """
    for row_slice in iter_slices(texts):
        tokenized = TokenizedTexts(pc.ascii_lower(texts[row_slice]))
        vocab_bytes = tokenized.vocabulary.cast(pa.binary()).to_pylist()
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )
        # Zero-pad between texts so that a short text still fills one shingle.
        padded_length = len(tokenized.codes) + shingle_size * len(tokenized.counts)
        padded_hashes = np.zeros(padded_length + shingle_size, np.uint64)
        padded_hashes[
            np.arange(len(tokenized.codes)) + shingle_size * tokenized.owners
        ] = vocab_hashes[tokenized.codes]
        shingle_hashes = sum(
            multiplier * padded_hashes[i : i + padded_length]
            for i, multiplier in enumerate(_random_odd_integers(shingle_size))
        )
        starts = tokenized.starts + shingle_size * np.arange(len(tokenized.counts))
        counts = np.maximum(tokenized.counts - shingle_size + 1, tokenized.counts > 0)
        for start, count in zip(starts.tolist(), counts.tolist()):
            sorted_hashes = np.sort(
                shingle_hashes[start : start + count].view(np.int64)
            )
            yield np.concatenate(
                [
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                ]
            )


class CirculantMinHash:
    """Computes signatures whose coordinate k is a set's minimum `second[first[shingle] + k]`."""

    def __init__(self, num_hashes: int, seed: int = _SEED):
        rng = np.random.default_rng(seed)
        self.first, self.second = (
            rng.permutation(_UNIVERSE_SIZE).astype(np.int32) for _ in "12"
        )
        wrapped = np.concatenate([self.second, self.second[: num_hashes - 1]])
        self._shifts = np.lib.stride_tricks.sliding_window_view(wrapped, num_hashes)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        indices = self.first[shingles & (_UNIVERSE_SIZE - 1)]
        min_hashes = np.full(self._shifts.shape[1], _UNIVERSE_SIZE, np.int32)
        for start in range(0, len(indices), _SHINGLE_BATCH_SIZE):
            batch_hashes = self._shifts[indices[start : start + _SHINGLE_BATCH_SIZE]]
            np.minimum(min_hashes, batch_hashes.min(axis=0), out=min_hashes)
        return min_hashes


def compute_num_bands(similarity: float) -> int:
    band_mismatch_prob = max(1 - similarity**_ROWS_PER_BAND, _FALSE_NEGATIVE_RATE)
    return math.ceil(math.log(_FALSE_NEGATIVE_RATE) / math.log(band_mismatch_prob))


def banded_sketch(text: Column | str, shingle_size: int, num_bands: int) -> Column:
    """Return a struct of `n_shingles`, a 128-bit `digest` of the shingle set and LSH `buckets`."""

    @arrow_udf("n_shingles long, digest binary, buckets array<long>")
    def minhash_bands(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = None
        multipliers = _random_odd_integers(num_bands, _ROWS_PER_BAND).view(np.int64)
        for texts in batches:
            hasher = hasher or CirculantMinHash(multipliers.size)
            sizes = []
            digests = []
            buckets = np.empty((len(texts), num_bands), np.int64)
            for row, shingles in enumerate(iter_shingle_sets(texts, shingle_size)):
                sizes.append(len(shingles))
                digests.append(xxhash.xxh3_128_digest(shingles))
                bands = hasher.signature(shingles).reshape(multipliers.shape) + 1
                buckets[row] = (bands * multipliers).sum(axis=1)
            fields = (
                pa.array(sizes, pa.int64()),
                pa.array(digests, pa.binary()),
                as_lists(buckets),
            )
            yield pa.StructArray.from_arrays(
                fields, ["n_shingles", "digest", "buckets"]
            )

    return minhash_bands(sanitize_text(text))


def shingle_set(text: Column | str, shingle_size: int) -> Column:
    """Return the full shingle set from `iter_shingle_sets` as an array column."""

    @arrow_udf("array<long>")
    def full_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_slices(texts):
                yield pa.array(
                    list(iter_shingle_sets(texts[row_slice], shingle_size)),
                    pa.list_(pa.int64()),
                )

    return full_shingles(sanitize_text(text))

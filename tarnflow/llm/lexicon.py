"""Learn a lexicon of toxic words and word stems from labelled texts."""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, log, when

from tarnflow.llm.words import TokenizedTexts, as_numpy, iter_slices

NUM_FOLDS = 4
# A term's weight is its log-likelihood ratio between toxic and clean texts.
MIN_WEIGHT = 2.5

_STEM_LENGTHS = (4, 5)
# Cap term counts so that a single text cannot make a term toxic by repeating it.
_MAX_TERM_COUNT_PER_TEXT = 3
# Additive smoothing: the pseudocount per term, split in proportion to the class priors.
_SMOOTHING = 2.0

_EDGE_PUNCTUATION = string.punctuation.replace("$", "").replace("@", "") + "¡¿«»“”„‘’…"
# Digits and symbols substituted for letters to evade filters.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
_TRIPLE_LETTER_PATTERN = "|".join(letter * 3 for letter in string.ascii_lowercase)
_NON_LETTER_PATTERN = re.compile(r"[\W\d_]+")
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1{2,}")


def normalize_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return lowercased, deobfuscated words and a mask of the obfuscated ones (e.g. `1d1ot`)."""
    trimmed = pc.utf8_trim(pc.utf8_lower(words), _EDGE_PUNCTUATION)
    is_elongated = pc.match_substring_regex(trimmed, _TRIPLE_LETTER_PATTERN)
    is_irregular = pc.or_(pc.invert(pc.utf8_is_alpha(trimmed)), is_elongated)
    is_obfuscated = pc.and_(is_irregular, pc.utf8_is_lower(trimmed))
    deobfuscated = [
        _REPEATED_CHAR_PATTERN.sub(
            r"\1", _NON_LETTER_PATTERN.sub("", word.translate(_LEETSPEAK_TABLE))
        )
        for word in trimmed.filter(is_obfuscated).to_pylist()
    ]
    normalized_words = pc.replace_with_mask(
        trimmed, is_obfuscated, pa.array(deobfuscated, trimmed.type)
    )
    return normalized_words.cast(pa.string()), as_numpy(is_obfuscated)


def _extract_terms(normalized_words: pa.Array) -> list[pa.Array]:
    """Return the words and their prefix stems, which cover suffixes not seen in training."""
    stems = (
        pc.utf8_slice_codeunits(normalized_words, 0, length) for length in _STEM_LENGTHS
    )
    tagged_stems = (
        pc.binary_join_element_wise(stem, f"*{length}", "")
        for stem, length in zip(stems, _STEM_LENGTHS)
    )
    return [normalized_words, *tagged_stems]


@dataclass(frozen=True)
class Lexicon:
    """Toxic terms. Column f of `weights` holds out fold f; the last column uses all folds."""

    terms: list[str]
    weights: np.ndarray

    def weigh(self, normalized_words: pa.Array) -> np.ndarray:
        """Return each word's maximum term weight per column, or 0 if no term matches."""
        known_terms = pa.array(self.terms, pa.string())
        padded_weights = np.vstack([self.weights, np.zeros(NUM_FOLDS + 1)])
        term_indices = (
            pc.index_in(terms, known_terms).fill_null(len(known_terms))
            for terms in _extract_terms(normalized_words)
        )
        return np.max(
            [padded_weights[as_numpy(indices)] for indices in term_indices], axis=0
        )


def learn_lexicon(
    examples_df: DataFrame, toxic_prior: float, max_terms: int
) -> Lexicon:
    """Learn the top `max_terms` terms by weight from rows with `text`, `label` and `fold`."""
    counts_df = examples_df.select("text", "label", "fold").mapInArrow(
        _count_terms,
        f"term string, {', '.join(f'{name} long' for name in _count_column_names())}",
    )
    totals_df = counts_df.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in _count_column_names())
    )

    def compute_weight(held_out_fold: int) -> Column:
        clean_count, toxic_count = (
            sum(
                col(f"uses_{label}_{fold}")
                for fold in range(NUM_FOLDS)
                if fold != held_out_fold
            )
            for label in (0, 1)
        )
        log_ratio = log(
            (toxic_count / toxic_prior + _SMOOTHING)
            / (clean_count / (1 - toxic_prior) + _SMOOTHING)
        )
        return when(
            (toxic_count > _MAX_TERM_COUNT_PER_TEXT) & (log_ratio >= MIN_WEIGHT),
            log_ratio,
        ).otherwise(0.0)

    top_terms = (
        totals_df.select(
            "term", array(*map(compute_weight, range(NUM_FOLDS + 1))).alias("weights")
        )
        .filter(array_max("weights") > 0)
        .orderBy(array_max("weights").desc(), "term")
        .take(max_terms)
    )
    weights = np.array([row.weights for row in top_terms]).reshape(-1, NUM_FOLDS + 1)
    return Lexicon([row.term for row in top_terms], weights)


def _count_column_names() -> list[str]:
    return [f"uses_{label}_{fold}" for label in (0, 1) for fold in range(NUM_FOLDS)]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield term counts by label and fold, pre-aggregated over each slice of texts."""
    count_cols = _count_column_names()
    for batch in batches:
        column_indices = as_numpy(batch["label"]) * NUM_FOLDS + as_numpy(batch["fold"])
        for row_slice in iter_slices(batch["text"]):
            tokenized = TokenizedTexts(batch["text"][row_slice])
            for terms in _extract_terms(normalize_words(tokenized.vocabulary)[0]):
                encoded = terms.dictionary_encode()
                num_terms = len(encoded.dictionary)
                text_term_keys = (
                    tokenized.owners * num_terms
                    + as_numpy(encoded.indices)[tokenized.codes]
                )
                unique_keys, counts = np.unique(text_term_keys, return_counts=True)
                flat_indices = (
                    column_indices[row_slice][unique_keys // num_terms] * num_terms
                    + unique_keys % num_terms
                )
                totals = np.bincount(
                    flat_indices,
                    np.minimum(counts, _MAX_TERM_COUNT_PER_TEXT),
                    len(count_cols) * num_terms,
                )
                totals_by_column = totals.astype(np.int64).reshape(
                    len(count_cols), num_terms
                )
                yield pa.RecordBatch.from_arrays(
                    [encoded.dictionary, *totals_by_column], ["term", *count_cols]
                )

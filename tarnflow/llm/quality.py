"""Text quality scoring with positive-unlabelled (PU) learning.

Only high-quality (positive) texts are labelled. The corpus is an unlabelled mix of both classes,
whose class prior is found by best bin estimation (Garg et al., 2021). An additive model over style
features then minimises the non-negative PU risk (Kiryo et al., 2017).

Training uses every unlabelled text. In each epoch, tasks run gradient descent on their own rows
and the weights are averaged (McDonald et al., 2010), so an epoch is one scan of a narrow table.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, floor, posexplode, xxhash64

from tarnflow.llm.words import (
    TokenizedTexts,
    as_numpy,
    feature_rows,
    prefer_small_batches,
    sanitize_text,
)
from tarnflow.storage import materialize

_N_FEATURES = 13
# Knots of the piecewise linear function applied to each feature.
_KNOTS = np.array(
    [0, 0.03, 0.06, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.8, 1], np.float32
)
_N_WEIGHTS = _N_FEATURES * (len(_KNOTS) - 1) + 1

_EPOCHS = 2
_STEPS_PER_BATCH = 100
_MINIBATCH_ROWS = 2048
_LEARNING_RATE = 0.5
_MOMENTUM = 0.9
_MIN_WEIGHT_DECAY = 2e-4
_SCORE_BINS = 200

Gradient = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def compute_style_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute language-agnostic style features in [0, 1] for each text."""
    words = TokenizedTexts(texts)
    vocabulary = words.vocabulary
    word_ids = words.codes
    text_ids = words.owners
    lengths = as_numpy(pc.utf8_length(vocabulary))
    n_words = words.counts + 1
    n_chars = words.total(lengths) + 1

    radix = len(vocabulary) + 1
    unique_keys, term_counts = np.unique(
        text_ids * radix + word_ids, return_counts=True
    )
    same_text = text_ids[1:] == text_ids[:-1]
    bigrams = np.sort(
        ((text_ids[1:] * radix + word_ids[:-1]) * radix + word_ids[1:])[same_text]
    )
    repeated_bigrams = bigrams[1:][bigrams[1:] == bigrams[:-1]]
    return {
        "brevity": 1 / np.sqrt(n_words),
        "word_length": np.minimum(n_chars / n_words / 20, 1),
        "short_words": words.total(
            as_numpy(pc.utf8_is_alpha(vocabulary)) & (lengths <= 3)
        )
        / n_words,
        "letterless_words": words.total(pc.match_substring_regex(vocabulary, r"^\PL+$"))
        / n_words,
        "capitals": words.matches(r"\p{Lu}") / n_chars,
        "digits": words.matches(r"\pN") / n_chars,
        "signs": words.matches(r"[^\pL\pM\pN.,'’-]") / n_chars,
        "clause_ends": words.total(pc.match_substring_regex(vocabulary, r"[.,;:?!]$"))
        / n_words,
        "line_breaks": np.minimum(
            as_numpy(pc.count_substring_regex(texts, r"\n+")) / n_words, 1
        ),
        "repeated_words": (words.counts - words.tally(unique_keys // radix)) / n_words,
        "top_word": np.maximum(words.greatest(unique_keys // radix, term_counts) - 1, 0)
        / n_words,
        "stutter": words.tally(
            text_ids[1:][same_text & (word_ids[1:] == word_ids[:-1])]
        )
        / n_words,
        "repeated_pairs": words.tally(repeated_bigrams // radix**2) / n_words,
    }


def style_vector(text: Column | str) -> Column:
    """Return the style features of the full text as an array column. Null is treated as empty."""

    @arrow_udf("array<double>")
    def style_features(texts: pa.Array) -> pa.Array:
        return feature_rows(
            texts, lambda chunk: [*compute_style_features(texts[chunk]).values()]
        )

    return style_features(sanitize_text(text))


def _as_matrix(styles: pa.Array) -> np.ndarray:
    return as_numpy(styles.flatten()).reshape(-1, _N_FEATURES).astype(np.float32)


def _piecewise_linear_basis(features: np.ndarray) -> np.ndarray:
    ramps = np.clip((features[:, :, None] - _KNOTS[:-1]) / np.diff(_KNOTS), 0, 1)
    return ramps.reshape(len(features), _N_WEIGHTS - 1)


def _design_matrix(features: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [_piecewise_linear_basis(features) - centre, np.ones(len(features), np.float32)]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality model. `prior` is the estimated positive fraction of the unlabelled data."""

    prior: float
    centre: np.ndarray
    weights: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(
            (_design_matrix(features, self.centre) * self.weights).sum(axis=1)
        )

    def score_style(self, styles: Column | str) -> Column:
        """Score style vectors from 0 to 1, where higher is better. Texts without words score 0."""

        @arrow_udf("double")
        def quality_score(values: pa.Array) -> pa.Array:
            features = _as_matrix(values)
            has_words = features[:, 0] < 1
            return pa.array(self.predict(features) * has_words, pa.float64())

        return quality_score(styles)

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the quality score of the full `text` as `output_col`, without a shuffle.

        Null and empty texts score 0, and identical texts get the same score. All rows and columns
        are preserved, except that an existing `output_col` is overwritten.
        """
        return docs.withColumn(output_col, self.score_style(style_vector("text")))

    def keep_good(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter `docs` to rows scoring at least `threshold`, leaving their columns unchanged."""
        return docs.filter(self.score_style(style_vector("text")) >= threshold)


def materialize_styles(docs: DataFrame) -> DataFrame:
    """Materialize each document's `doc_id` and `style` vector for reuse across epochs.

    Rows are stored in shuffled order so the class prior holds in every partition and batch, even
    if low-quality texts are clustered in the corpus.
    """
    prefer_small_batches(docs.sparkSession)
    shuffle_key = xxhash64("doc_id", "style")
    styles = docs.select("doc_id", style_vector("text").alias("style"))
    return materialize(
        styles.repartition(shuffle_key).sortWithinPartitions(shuffle_key), "styles"
    )


def fit_quality(
    positive_docs: DataFrame, unlabelled: DataFrame, max_positives: int = 40_000
) -> QualityModel:
    """Fit a model on the `text` of positive documents and a corpus's `materialize_styles` output.

    At most `max_positives` positives are sampled by hash, and their features are sent to each task.
    With fewer than two positives or an empty corpus, training is skipped and every text with
    words scores 0.5.
    """
    sample = positive_docs.select(style_vector("text").alias("style")).orderBy(
        xxhash64("style")
    )
    positives = _as_matrix(
        sample.limit(max_positives).toArrow()["style"].combine_chunks()
    )
    if len(positives) < 2 or unlabelled.isEmpty():
        return QualityModel(0.5, np.zeros(_N_WEIGHTS - 1), np.zeros(_N_WEIGHTS))

    centre = _piecewise_linear_basis(positives).mean(axis=0)
    train, holdout = positives[::2], positives[1::2]
    weights = _run_gradient_descent(
        unlabelled, train, centre, np.zeros(_N_WEIGHTS), _logistic_gradient
    )
    prior = _estimate_prior(QualityModel(0.5, centre, weights), holdout, unlabelled)
    weights = _run_gradient_descent(
        unlabelled, positives, centre, weights, partial(risk_gradient, prior=prior)
    )
    return QualityModel(prior, centre, weights)


def _logistic_gradient(
    weights: np.ndarray, good: np.ndarray, mixed: np.ndarray
) -> np.ndarray:
    """Return the logistic loss gradient for positive (`good`) versus unlabelled (`mixed`) texts."""
    pos_grad = (_sigmoid(good @ weights) - 1) @ good / len(good)
    return (pos_grad + _sigmoid(mixed @ weights) @ mixed / len(mixed)) / 2


def risk_gradient(
    weights: np.ndarray, good: np.ndarray, mixed: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient used to minimise the non-negative PU risk under the sigmoid loss.

    The negative-class risk is the unlabelled risk minus the contribution of the positives. A
    value below zero indicates overfitting, so its gradient is reversed to increase it again.
    """
    pos_scores = _sigmoid(good @ weights)
    unlabelled_scores = _sigmoid(mixed @ weights)
    pos_grad = prior * (pos_scores * (1 - pos_scores)) @ good / len(good)
    neg_grad = (unlabelled_scores * (1 - unlabelled_scores)) @ mixed / len(
        mixed
    ) - pos_grad
    if unlabelled_scores.mean() < prior * pos_scores.mean():
        return -neg_grad
    return neg_grad - pos_grad


def _run_gradient_descent(
    unlabelled: DataFrame,
    positives: np.ndarray,
    centre: np.ndarray,
    weights: np.ndarray,
    gradient_fn: Gradient,
) -> np.ndarray:
    """Run distributed SGD, with stronger weight decay for fewer positives to limit overfitting."""
    decay = _MIN_WEIGHT_DECAY + 0.5 / len(positives)

    def train_partition(
        batches: Iterator[pa.RecordBatch], initial_weights: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        def make_minibatches(features: np.ndarray) -> list[np.ndarray]:
            stride = -(-len(features) // _MINIBATCH_ROWS)
            return [
                _design_matrix(features[offset::stride], centre)
                for offset in range(stride)
            ]

        pos_batches = make_minibatches(positives)
        local_weights = initial_weights.astype(np.float32)
        velocity = 0
        n_rows = 0
        for batch in filter(len, batches):
            unlabelled_batches = make_minibatches(_as_matrix(batch["style"]))
            for step in range(max(_STEPS_PER_BATCH, len(unlabelled_batches))):
                grad = gradient_fn(
                    local_weights,
                    pos_batches[step % len(pos_batches)],
                    unlabelled_batches[step % len(unlabelled_batches)],
                )
                velocity = _MOMENTUM * velocity - _LEARNING_RATE * (
                    grad + decay * local_weights
                )
                local_weights = local_weights + velocity
            n_rows += len(batch)
        yield pa.record_batch({"n_rows": [n_rows], "weights": [local_weights.tolist()]})

    for _ in range(_EPOCHS):
        train_epoch = partial(train_partition, initial_weights=weights)
        avg_weights = (
            unlabelled.select("style")
            .mapInArrow(train_epoch, "n_rows long, weights array<double>")
            .select("n_rows", posexplode("weights"))
            .groupBy("pos")
            .agg(F.sum(col("col") * col("n_rows")) / F.sum("n_rows"))
        )
        weights = np.array(
            [weight for _, weight in sorted(avg_weights.collect())]
        ).round(9)
    return weights


def _estimate_prior(
    model: QualityModel, positives: np.ndarray, unlabelled: DataFrame
) -> float:
    """Estimate the prior as the unlabelled-to-positive tail ratio above all negatives' scores.

    Uses the threshold with the lowest upper confidence bound. Overestimating the prior admits
    low-quality texts while a slight underestimate is harmless, so the sampling error is subtracted.
    """
    unlabelled_hist = np.zeros(_SCORE_BINS + 1)
    pos_hist = np.zeros(_SCORE_BINS + 1)
    bins = unlabelled.select(
        floor(model.score_style("style") * _SCORE_BINS).alias("bin")
    )
    for bin_idx, count in bins.groupBy("bin").count().collect():
        unlabelled_hist[bin_idx] = count
    np.add.at(pos_hist, (model.predict(positives) * _SCORE_BINS).astype(int), 1)

    unlabelled_tail, pos_tail = (
        np.cumsum(n[::-1]) / n.sum() for n in (unlabelled_hist, pos_hist)
    )
    unlabelled_tail = unlabelled_tail[pos_tail > 0]
    pos_tail = pos_tail[pos_tail > 0]
    sampling_error = np.sqrt(1 / unlabelled_hist.sum() + 1 / pos_hist.sum())
    best_bin = np.argmin((unlabelled_tail + sampling_error) / pos_tail)
    return float(
        np.clip(
            (unlabelled_tail[best_bin] - sampling_error / 2) / pos_tail[best_bin],
            0.01,
            0.99,
        )
    )

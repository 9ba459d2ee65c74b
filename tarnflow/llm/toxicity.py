"""Toxicity scoring with gradient-boosted trees on dense features and isotonic calibration.

The feature lexicon is learned from the same labels as the trees. To avoid target leakage, each
training example is featurized with an out-of-fold lexicon, so it is treated like unseen text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, count, lit, pmod, xxhash64

from tarnflow.llm.frames import private_name
from tarnflow.llm.lexicon import (
    NUM_FOLDS,
    MIN_WEIGHT,
    Lexicon,
    learn_lexicon,
    normalize_words,
)
from tarnflow.llm.words import (
    TokenizedTexts,
    as_numpy,
    feature_rows,
    prefer_small_batches,
    sanitize_text,
)
from tarnflow.storage import materialize

# Minimum term weight for each nested lexicon tier. Each tier produces a density feature.
_WEIGHT_TIERS = (MIN_WEIGHT, 3.0, 4.0, 6.0)
# Density is measured over the densest window, so a long text does not dilute a toxic passage.
_PASSAGE_WORDS = 200
# Second-person pronouns in English, German, French and Spanish.
_SECOND_PERSON = (
    "you your yours yourself youre u ur du dich dir dein deine euch "
    "tu toi ton tes vous votre tú usted ustedes vosotros"
).split()
_PROXIMITY_WORDS = 5
_CALIBRATION_SHARE = 0.25
# Calibration maps whole score ranges to one value. Blend in this much raw score to break ties.
_TIE_BREAK = 0.01
_EXAMPLES_PER_TASK = 10_000


def dense_features(
    texts: pa.Array, folds: np.ndarray, lexicon: Lexicon
) -> dict[str, np.ndarray]:
    """Compute named features for each text, using the lexicon column selected by `folds`."""
    words = TokenizedTexts(texts)
    normalized, is_obfuscated = normalize_words(words.vocabulary)
    vocab_weights = lexicon.weigh(normalized)
    matched = np.flatnonzero(vocab_weights.any(axis=1)[words.codes])
    weights = vocab_weights[words.codes[matched], folds[words.owners[matched]]]
    n_words = np.maximum(words.counts, 1)
    lengths = as_numpy(pc.utf8_length(words.vocabulary))
    n_chars = np.maximum(words.total(lengths), 1)

    def add_gaps(positions: np.ndarray) -> np.ndarray:
        """Offset word positions so that no window spans two texts."""
        return positions + words.owners[positions] * _PASSAGE_WORDS

    features = {
        "heaviest_term": words.greatest(words.owners[matched], weights).round(1)
    }
    for tier in _WEIGHT_TIERS:
        hits = matched[weights >= tier]
        window_ends = np.searchsorted(add_gaps(hits), add_gaps(hits) + _PASSAGE_WORDS)
        max_hits = words.greatest(
            words.owners[hits], window_ends - np.arange(len(hits))
        )
        features[f"hits_{tier:g}"] = max_hits
        features[f"density_{tier:g}"] = (
            max_hits / np.minimum(n_words, _PASSAGE_WORDS)
        ).round(3)

    hits = matched[weights > 0]
    is_second_person = as_numpy(pc.is_in(normalized, pa.array(_SECOND_PERSON)))
    pronoun_pos = add_gaps(np.flatnonzero(is_second_person[words.codes]))
    start, end = np.searchsorted(
        pronoun_pos, add_gaps(hits) + [[-_PROXIMITY_WORDS], [_PROXIMITY_WORDS + 1]]
    )
    nearby_hits = words.tally(words.owners[hits[end > start]])
    is_all_caps = as_numpy(pc.utf8_is_upper(words.vocabulary)) & (lengths > 2)
    return features | {
        "second_person_rate": words.total(is_second_person) / n_words,
        "hits_near_second_person": nearby_hits,
        "share_near_second_person": nearby_hits
        / np.maximum(words.tally(words.owners[hits]), 1),
        "capital_rate": words.matches(r"\p{Lu}") / n_chars,
        "shouted_word_rate": words.total(is_all_caps) / n_words,
        "exclamation_rate": words.matches(r"[!?]") / n_words,
        "punctuation_rate": words.matches(r"[\pP\pS]") / n_chars,
        "obfuscation_rate": words.total(is_obfuscated) / n_words,
        "obfuscated_hits": words.tally(
            words.owners[hits[is_obfuscated[words.codes[hits]]]]
        ),
    }


def _feature_vector(lexicon: Lexicon, fold: Column) -> Column:
    @arrow_udf("array<double>")
    def toxicity_features(texts: pa.Array, folds: pa.Array) -> pa.Array:
        fold_ids = as_numpy(folds)
        return feature_rows(
            texts,
            lambda chunk: [
                *dense_features(texts[chunk], fold_ids[chunk], lexicon).values()
            ],
        )

    return array_to_vector(toxicity_features(sanitize_text("text"), fold))


def _with_tree_output(
    df: DataFrame, gbt: GBTClassificationModel, features_col: str, output_col: str
) -> DataFrame:
    params = {
        gbt.featuresCol: features_col,
        gbt.probabilityCol: output_col,
        gbt.rawPredictionCol: "",
        gbt.predictionCol: "",
    }
    return gbt.transform(df, params).withColumn(
        output_col, vector_to_array(col(output_col))[1]
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted scorer. Predicts the constant `toxic_share` unless trained on both classes."""

    toxic_share: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the probability that the full `text` is toxic as `output_col`, without a shuffle.

        Null text is scored as empty, and identical texts get the same score. All rows and
        columns are kept, except that an existing `output_col` is replaced.
        """
        if self.trees is None:
            return docs.withColumn(output_col, lit(self.toxic_share))
        prefer_small_batches(docs.sparkSession)
        features_col, raw_col, calibrated_col = map(
            private_name, ("features", "raw", "calibrated")
        )
        featurized = docs.withColumn(
            features_col, _feature_vector(self.lexicon, lit(NUM_FOLDS))
        )
        scored = self.calibration.transform(
            _with_tree_output(featurized, self.trees, features_col, raw_col),
            {
                self.calibration.featuresCol: raw_col,
                self.calibration.predictionCol: calibrated_col,
            },
        )
        score = (1 - _TIE_BREAK) * col(calibrated_col) + _TIE_BREAK * col(raw_col)
        return scored.withColumn(output_col, score).drop(
            features_col, raw_col, calibrated_col
        )

    def keep_clean(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter `docs` to rows that score below `threshold`, leaving the columns unchanged."""
        score_col = private_name("score")
        return (
            self.score(docs, score_col)
            .filter(col(score_col) < threshold)
            .drop(score_col)
        )


def fit_toxicity(
    examples: DataFrame, n_trees: int = 12, max_depth: int = 3, max_terms: int = 50_000
) -> ToxicityModel:
    """Fit a scorer to `examples`, which have a `text` and a `label` of 0 or 1.

    Null labels are dropped, and texts are deduplicated and labelled toxic if any copy is. With no
    examples every text scores 0; with a single class every text scores that label. A quarter of
    the examples is held out for calibration, unless a class is too rare to appear in both splits.
    The lexicon has at most `max_terms` entries.
    """
    prefer_small_batches(examples.sparkSession)
    deduped = materialize(
        examples.filter(col("label").isNotNull())
        .groupBy(sanitize_text("text").alias("text"))
        .agg(F.max("label").cast("int").alias("label"))
        .withColumn("draw", xxhash64("text"))
        .withColumn("fold", pmod("draw", lit(NUM_FOLDS))),
        "examples",
    )
    n_examples, toxic_share = deduped.agg(count("*"), avg("label")).first()
    if toxic_share in (None, 0, 1):
        return ToxicityModel(toxic_share or 0.0)

    lexicon = learn_lexicon(deduped, toxic_share, max_terms)
    is_holdout = pmod(xxhash64("draw"), lit(1000)) < 1000 * _CALIBRATION_SHARE
    featurized = materialize(
        deduped.select(
            "draw", "label", _feature_vector(lexicon, col("fold")).alias("features")
        )
        .repartition(1 + n_examples // _EXAMPLES_PER_TASK, "draw")
        .sortWithinPartitions("draw"),
        "features",
    ).coalesce(1 + n_examples // _EXAMPLES_PER_TASK)
    train_df = calibration_df = featurized
    if featurized.select("label", is_holdout).distinct().count() == 4:
        train_df = featurized.filter(~is_holdout)
        calibration_df = featurized.filter(is_holdout)

    gbt = GBTClassifier(
        maxIter=n_trees,
        maxDepth=max_depth,
        stepSize=0.3,
        maxBins=128,
        minInstancesPerNode=3,
        seed=0,
    ).fit(train_df)
    raw_scores = _with_tree_output(calibration_df, gbt, "features", "raw")
    calibration = IsotonicRegression(featuresCol="raw").fit(raw_scores)
    return ToxicityModel(toxic_share, lexicon, gbt, calibration)

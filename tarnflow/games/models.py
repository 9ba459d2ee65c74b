"""Popularity and price models that score one release year after training on the others.

Both are linear models over game tags and target-encoded studios. Labels for the prediction year
are set to null before training to prevent target leakage.
"""

import math

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    when,
    zeroifnull,
)

from tarnflow.functions.numbers import finite, is_finite
from tarnflow.functions.text import has_text
from tarnflow.games.current import current_games
from tarnflow.games.studios import ROLES
from tarnflow.games.tags import game_tags
from tarnflow.games.tiers import PRICE_TIERS
from tarnflow.storage import materialize

PREDICTION_YEAR = "2025"
POPULARITY_THRESHOLD = 100

# Target encoding smoothing: the weight of the global mean, as a pseudo-count of games.
_PRIOR_GAMES = 5
# Number of hash buckets for tags. Feature hashing drops no tags, regardless of cardinality.
_NUM_TAG_FEATURES = 2**12
_RIDGE_PENALTY = 1.0
_FALLBACK_PRICE = 10.0

_GAME_COLUMNS = ("release_year", "genres", "categories", "price", *ROLES)


def predict_popularity(raw_df: DataFrame, year: str = PREDICTION_YEAR) -> DataFrame:
    """Predict the probability that each game released in `year` reaches 100 recommendations.

    The actual outcome is returned alongside the score.
    """
    games = (
        current_games(raw_df, *_GAME_COLUMNS, "recommendations")
        .dropna(subset="recommendations")
        .withColumn("is_popular", col("recommendations") >= POPULARITY_THRESHOLD)
        .withColumn("log_price", log1p(greatest(finite("price"), lit(0.0))))
        .withColumn("terms", array_append(game_tags(), PRICE_TIERS.of("price")))
    )
    examples, stats = _build_examples(games, col("is_popular").cast("double"), year)
    if stats.least == stats.most:
        smoothed_rate = (stats.n * (stats.mean or 0) + 1) / (stats.n + 2)
        scored = examples.withColumn("score", lit(smoothed_rate))
    else:
        estimator = LogisticRegression(
            regParam=10 * _RIDGE_PENALTY / stats.n, maxIter=30, tol=1e-4
        )
        scored = _fit_and_predict(estimator, examples, stats.mean, "log_price")
        scored = scored.withColumn("score", vector_to_array(col("probability"))[1])
    return scored.filter(col("label").isNull()).select("appid", "is_popular", "score")


def predict_prices(raw_df: DataFrame, year: str = PREDICTION_YEAR) -> DataFrame:
    """Return the actual and predicted price of each paid game released in `year`."""
    games = (
        current_games(raw_df, *_GAME_COLUMNS)
        .filter(is_finite("price") & (col("price") > 0))
        .withColumn("terms", game_tags())
    )
    examples, stats = _build_examples(games, log("price"), year)
    if stats.least == stats.most:
        predicted = lit(math.exp(stats.mean) if stats.n else _FALLBACK_PRICE)
    else:
        estimator = LinearRegression(
            regParam=_RIDGE_PENALTY / stats.n, solver="l-bfgs", maxIter=30, tol=1e-4
        )
        examples = _fit_and_predict(estimator, examples, stats.mean)
        predicted = exp(
            least(greatest("prediction", lit(stats.least)), lit(stats.most))
        )
    new_games = examples.filter(col("label").isNull())
    return new_games.select("appid", "price", predicted.alias("predicted_price"))


def _build_examples(
    games: DataFrame, target: Column, year: str
) -> tuple[DataFrame, Row]:
    """Return the games with a `label` (null for `year`) and summary statistics of the labels."""
    label = when(col("release_year") != year, target)
    labeled_games = games.withColumn("label", label).drop("genres", "categories")
    examples = materialize(labeled_games, "examples")
    stats = examples.agg(
        count("label").alias("n"),
        avg("label").alias("mean"),
        F.min("label").alias("least"),
        F.max("label").alias("most"),
    )
    return examples, stats.first()


def _with_studio_target_encoding(
    examples: DataFrame, mean_label: float
) -> tuple[DataFrame, list[str]]:
    """Add each studio's labeled game count and smoothed mean residual as features, per role.

    The encoding is leave-one-out: a game's own label is excluded to prevent target leakage.
    """
    residual = col("label") - mean_label
    studio_stats = (
        examples.dropna(subset="label")
        .unpivot("label", ROLES, "role", "studio")
        .filter(has_text("studio"))
        .groupBy("role", "studio")
        .agg(count("*").alias("n"), F.sum(residual).alias("surplus"))
    )
    studio_stats = materialize(studio_stats, "track-records")
    n_others = zeroifnull(col("n") - col("label").isNotNull().cast("int"))
    lift = zeroifnull(col("surplus") - zeroifnull(residual)) / (n_others + _PRIOR_GAMES)

    feature_cols = ["self_published"]
    is_self_published = has_text("developer") & col("developer").eqNullSafe(
        col("publisher")
    )
    examples = examples.withColumn("self_published", is_self_published.cast("double"))
    for role in ROLES:
        role_stats = studio_stats.filter(col("role") == role).select(
            "studio", "n", "surplus"
        )
        role_features = {f"{role}_games": log1p(n_others), f"{role}_lift": lift}
        examples = examples.join(
            role_stats.withColumnRenamed("studio", role), role, "left"
        )
        examples = examples.withColumns(role_features).drop("n", "surplus")
        feature_cols += role_features
    return examples, feature_cols


def _fit_and_predict(
    estimator: Estimator, examples: DataFrame, mean_label: float, *numeric_cols: str
) -> DataFrame:
    """Fit `estimator` on the labeled examples and return predictions for all examples."""
    is_labeled = col("label").isNotNull()
    vectorizer = HashingTF(
        inputCol="terms",
        outputCol="term_flags",
        numFeatures=_NUM_TAG_FEATURES,
        binary=True,
    )
    encoded, studio_cols = _with_studio_target_encoding(examples, mean_label)
    assembler = VectorAssembler(
        inputCols=["term_flags", *studio_cols, *numeric_cols], outputCol="features"
    )
    # Clear the assembler's per-feature metadata, which would bloat downstream plans and tasks.
    assembled = assembler.transform(vectorizer.transform(encoded)).withMetadata(
        "features", {}
    )
    vectors = materialize(assembled.drop("term_flags"), "features")
    return estimator.fit(vectors.filter(is_labeled)).transform(vectors)

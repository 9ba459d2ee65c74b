"""Models of measured demand: day-ahead forecasting and daily load shape clustering."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    count,
    desc,
    floor,
    greatest,
    least,
    lit,
    mode,
    rint,
    row_number,
    sqrt,
    transform,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from tarnflow.energy.readings import (
    MEASURED,
    is_kind,
    latest_readings,
    local_day,
    local_hour,
    local_weekday,
)
from tarnflow.functions.times import HOUR, floor_time
from tarnflow.operators.percentiles import with_median
from tarnflow.session import run_concurrently
from tarnflow.storage import materialize

HOURS_PER_DAY = 24

_FRIDAY = 5
_KMEANS_STARTS = 4


def forecast_last_hours(raw_df: DataFrame, horizon: int = HOURS_PER_DAY) -> DataFrame:
    """Forecast the last `horizon` hours of each measured series, holding out at most 20% of it.

    The model is additive: the series level, a local-hour effect, a day-type effect (weekday,
    Saturday or Sunday), and half of the last training day's bias. Each component is a shrinkage
    estimate of the mean residual from the previous components. Fitting on hourly medians removes
    spikes and limits each series to 8,760 rows a year regardless of sampling frequency.
    """
    readings = latest_readings(
        raw_df.filter(is_kind(MEASURED)), local_hour(), local_weekday()
    )
    readings = readings.withColumn("hour_start", floor_time("reading_at", HOUR))
    readings = with_median(readings, ["hour_start", "tipo"], "valor")
    hourly_df = readings.groupBy("hour_start", "tipo", "median").agg(
        mode("local_hour", deterministic=True).alias("local_hour"),
        greatest(mode("weekday", deterministic=True), lit(_FRIDAY)).alias("day_type"),
    )
    series_window = Window.partitionBy("tipo")
    holdout_size = least(lit(horizon), floor(count("*").over(series_window) / 5))
    age = row_number().over(series_window.orderBy(desc("hour_start"))) - holdout_size
    is_training = col("age") > 0
    fitted_df = hourly_df.withColumns({"age": age, "predicted": lit(0.0)})

    def add_effect(
        df: DataFrame, keys: list[str], prior_weight: float, fit_mask: Column
    ) -> DataFrame:
        window = Window.partitionBy("tipo", *keys)
        residual = when(fit_mask, col("median") - col("predicted"))
        effect = try_divide(
            F.sum(residual).over(window), count(residual).over(window) + prior_weight
        )
        return df.withColumn("predicted", col("predicted") + zeroifnull(effect))

    fitted_df = add_effect(fitted_df, [], 0, is_training)
    fitted_df = add_effect(fitted_df, ["local_hour"], 0.1, is_training)
    fitted_df = add_effect(fitted_df, ["day_type"], 5, is_training)
    fitted_df = add_effect(
        fitted_df, [], HOURS_PER_DAY, col("age").between(1, HOURS_PER_DAY)
    )
    holdout_df = fitted_df.filter(~is_training)
    return holdout_df.select(
        "tipo", "hour_start", col("median").alias("actual"), "predicted"
    )


def compute_daily_load_shapes(raw_df: DataFrame) -> DataFrame:
    """Compute the 24 hourly medians of each complete measured day, divided by their mean."""
    readings = latest_readings(
        raw_df.filter(is_kind(MEASURED)), local_day(), local_hour()
    )
    group_cols = ["tipo", "fecha", "local_hour"]
    hourly_medians = [
        F.max(when(col("local_hour") == hour, col("median")))
        for hour in range(HOURS_PER_DAY)
    ]
    return (
        with_median(readings, group_cols, "valor")
        .select(*group_cols, "median")
        .distinct()
        .groupBy("tipo", "fecha")
        .agg(
            array(*hourly_medians).alias("hours"),
            count("*").alias("n"),
            avg("median").alias("mean"),
        )
        .filter((col("n") == HOURS_PER_DAY) & (col("mean") > 0))
        .select(
            "tipo",
            "fecha",
            transform("hours", lambda mw: mw / col("mean")).alias("shape"),
        )
    )


def cluster_load_shapes(raw_df: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Cluster daily load shapes with k-means and compute each shape's distance to its centroid.

    k-means can converge to a poor local optimum, so the best of several initializations is used.
    """
    shapes = materialize(compute_daily_load_shapes(raw_df), "day-shapes")
    # Round so that floating-point error does not separate shapes that differ only in scale.
    features = transform("shape", lambda value: rint(value * 1e9) / 1e9)
    if shapes.select(features).distinct().limit(2).count() < 2:
        single_cluster_cols = {"shape_cluster": lit(0), "distance": lit(0.0)}
        return shapes.withColumns(single_cluster_cols).drop("shape")

    features_df = shapes.withColumn("features", array_to_vector(features))
    # Only the row solver handles having fewer distinct shapes than clusters.
    make_kmeans = partial(KMeans, k=n_clusters, solver="row", maxIter=100, tol=1e-6)
    estimators = [
        make_kmeans(seed=seed, predictionCol="shape_cluster")
        for seed in range(_KMEANS_STARTS)
    ]
    models = run_concurrently(
        raw_df.sparkSession,
        *(partial(kmeans.fit, features_df) for kmeans in estimators)
    )
    clustered_df = min(models, key=lambda model: model.summary.trainingCost).transform(
        features_df
    )

    mean_shape = array(*(avg(col("shape")[hour]) for hour in range(HOURS_PER_DAY)))
    centroids = clustered_df.groupBy("shape_cluster").agg(mean_shape.alias("centre"))
    squared_diffs = zip_with("shape", "centre", lambda value, mean: (value - mean) ** 2)
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return clustered_df.join(broadcast(centroids), "shape_cluster").select(
        "tipo", "fecha", "shape_cluster", distance.alias("distance")
    )

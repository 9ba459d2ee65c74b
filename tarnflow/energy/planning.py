"""Compare scheduled and forecast demand with measured demand."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    least,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tarnflow.energy.readings import (
    ARRIVAL_ORDER,
    FORECAST,
    MEASURED,
    SCHEDULED,
    is_kind,
    latest_readings,
    local_day,
    pivot_series,
    usable_readings,
    zone,
)
from tarnflow.functions.times import HOUR
from tarnflow.operators.timeseries import as_of_join

# Relative tolerance below which residual variance is treated as floating-point error.
_EPSILON = 1e-13


def compute_forecast_errors(raw_df: DataFrame) -> DataFrame:
    """Compute forecast and schedule errors (MAE, RMSE, MAPE) per zone and day."""
    kinds = {kind: kind for kind in (MEASURED, FORECAST, SCHEDULED)}
    pairs_df = (
        pivot_series(usable_readings(raw_df), kinds, ARRIVAL_ORDER, local_day())
        .select(
            "zone",
            f"{MEASURED}.fecha",
            *(col(kind)["valor"].alias(kind) for kind in kinds),
        )
        .unpivot(
            ["zone", "fecha", MEASURED], [FORECAST, SCHEDULED], "plan_kind", "plan"
        )
        .dropna(subset=[MEASURED, "plan"])
    )
    error = col("plan") - col(MEASURED)
    return pairs_df.groupBy("zone", "plan_kind", "fecha").agg(
        count("*").alias("n_pairs"),
        avg(MEASURED).alias("mean_real"),
        avg("plan").alias("mean_plan"),
        avg(F.abs(error)).alias("mae"),
        _root_mean_square(error).alias("rmse"),
        avg(F.abs(try_divide(error, MEASURED))).alias("mape"),
    )


def join_schedule_asof(raw_df: DataFrame, max_age: int = HOUR) -> DataFrame:
    """As-of join each measured reading to the latest schedule point at most `max_age` older."""
    measured_df, scheduled_df = (
        latest_readings(raw_df.filter(is_kind(kind))).select(
            zone(), "reading_at", "valor"
        )
        for kind in (MEASURED, SCHEDULED)
    )
    return as_of_join(
        measured_df, scheduled_df, ["zone"], "reading_at", max_age
    ).select(
        *measured_df.columns,
        col("matched.reading_at").alias("scheduled_at"),
        col("matched.valor").alias("scheduled"),
        (col("valor") - col("matched.valor")).alias("deviation"),
    )


def fit_forecast_calibration(
    raw_df: DataFrame, max_ratio: float = 2.0, min_pairs: int = 3
) -> DataFrame:
    """Regress measured demand on the forecast per zone, with RMSE before and after calibration.

    Pairs in which one value exceeds `max_ratio` times the other are excluded as spikes.
    The least-squares line is fitted to the forecast error, which is small, to avoid catastrophic
    cancellation when computing the residual variance.
    """
    kinds = {"real": MEASURED, "forecast": FORECAST}
    actual = col("real.valor")
    forecast = col("forecast.valor")
    is_plausible = (
        (actual > 0)
        & (actual <= max_ratio * forecast)
        & (forecast <= max_ratio * actual)
    )
    error = actual - forecast
    moments_df = (
        pivot_series(usable_readings(raw_df), kinds, ARRIVAL_ORDER)
        .filter(is_plausible)
        .groupBy("zone")
        .agg(
            count("*").alias("n_pairs"),
            (F.min(forecast) < F.max(forecast)).alias("forecast_varies"),
            avg(forecast).alias("mean_forecast"),
            avg(error).alias("mean_miss"),
            var_pop(forecast).alias("forecast_variance"),
            var_pop(error).alias("miss_variance"),
            covar_pop(forecast, error).alias("covariance"),
            _root_mean_square(error).alias("rmse_before"),
        )
    )
    can_fit = (col("n_pairs") >= min_pairs) & col("forecast_varies")
    error_slope = when(can_fit, try_divide("covariance", "forecast_variance"))
    residual_var = col("miss_variance") - error_slope * col("covariance")
    clamped_var = when(
        residual_var > _EPSILON * col("miss_variance"), residual_var
    ).otherwise(0)
    return moments_df.select(
        "zone",
        "n_pairs",
        (1 + error_slope).alias("slope"),
        (col("mean_miss") - error_slope * col("mean_forecast")).alias("intercept"),
        "rmse_before",
        when(can_fit, least(sqrt(clamped_var), "rmse_before")).alias("rmse_after"),
    )


def _root_mean_square(error: Column) -> Column:
    return sqrt(avg(error * error))

"""Daily and monthly demand rollups per series."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, substring, try_divide

from tarnflow.feed import Rollup

# Length of the timestamp prefix that identifies a period at each grain.
_PERIOD_LENGTHS = {"day": 10, "month": 7}


def period_key(timestamp_col: Column | str, grain: str = "day") -> Column:
    """Extract the day or month prefix of a timestamp string.

    Parsing the timestamp would shift readings near midnight to another day.
    """
    return substring(timestamp_col, 1, _PERIOD_LENGTHS[grain])


def daily_subtotals(readings: DataFrame) -> DataFrame:
    """Compute counts and sums per `fecha` and `tipo` that are additive across days and loads."""
    demand, share = (col(name).try_cast("double") for name in ("valor", "porcentaje"))
    return readings.groupBy(period_key("timestamp_origen").alias("fecha"), "tipo").agg(
        count("*").alias("n_rows"),
        F.sum(demand).alias("valor_total"),
        F.sum(share).alias("porcentaje_total"),
        count(share).alias("porcentaje_count"),
    )


def sum_subtotals() -> list[Column]:
    """Return the aggregate expressions that merge subtotal rows."""
    names = ("n_rows", "valor_total", "porcentaje_total", "porcentaje_count")
    return [F.sum(name).alias(name) for name in names]


def mean_percentage() -> Column:
    """Compute the mean percentage from the subtotal sum and count, avoiding a mean of means."""
    return try_divide("porcentaje_total", "porcentaje_count").alias(
        "porcentaje_promedio"
    )


def demand_by_period(subtotals: DataFrame, grain: str) -> DataFrame:
    """Compute total demand and mean percentage per period and series."""
    return (
        subtotals.groupBy(period_key("fecha", grain).alias("fecha"), "tipo")
        .agg(*sum_subtotals())
        .select("fecha", "tipo", "n_rows", "valor_total", mean_percentage())
    )


def _rollup_sort_order() -> list[Column]:
    return [asc("fecha"), asc("tipo")]


DAILY = Rollup(
    "energy_daily", "fecha", partial(demand_by_period, grain="day"), _rollup_sort_order
)
MONTHLY = Rollup(
    "energy_monthly",
    "fecha",
    partial(demand_by_period, grain="month"),
    _rollup_sort_order,
)

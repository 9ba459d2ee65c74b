"""Time series lookback and lookahead that avoid sending a whole series to one task.

Each series is split into time buckets, and rows are replicated to the adjacent buckets that need
them. Buckets in a skewed day are split further into one-second slices, which are combined using
one summary row each. Timestamps must be unique within a series, which limits a slice to a million
rows regardless of density. Durations are in microseconds.

Detecting skewed days takes an extra pass, so inputs are materialized before aggregation.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    broadcast,
    col,
    count,
    desc_nulls_first,
    explode,
    lag,
    least,
    lit,
    max_by,
    pmod,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from tarnflow.functions.times import DAY, SECOND, floor_micros, micros_between
from tarnflow.storage import materialize

# A row's role in its bucket: original, replica from an adjacent bucket, or carried forward.
_OWN, _LENT, _CARRIED = range(3)

# Row count above which one day of a series is considered skewed. This is several rows per second,
# so the summary rows add little overhead.
_CROWDED_ROWS = 500_000

# Approximate number of rows a task can sort without spilling.
_TASK_ROWS = 1_000_000


def with_previous(
    df: DataFrame, keys: Sequence[str], time: str, width: int
) -> DataFrame:
    """Add the struct `previous`: the preceding row in the series, regardless of age, or null."""
    window = Window.partitionBy("_bucket", *keys).orderBy(time)
    bucketed = _assign_buckets(df, time, width).unionByName(
        _carry_forward_rows(df, keys, time, width)
    )
    return _drop_replicated_rows(
        bucketed.withColumn("previous", lag(_point_struct(df, keys, time)).over(window))
    )


def with_duration(
    df: DataFrame, keys: Sequence[str], time: str, max_duration: int, width: int
) -> DataFrame:
    """Add `duration`: the time until the next row in the series, capped at `max_duration`."""
    df = materialize(df, "series")
    micros = unix_micros(time)
    aggs = {"duration": _CumulativeAggregate(F.min, micros, backward=True)}
    aggregated = _with_cumulative_aggregates(
        _assign_buckets(df, time, width, -max_duration), keys, [micros], aggs
    )
    duration = least(col("duration") - micros, lit(max_duration))
    return _drop_replicated_rows(aggregated).withColumn("duration", duration)


def with_trailing(
    df: DataFrame, keys: Sequence[str], time: str, value: str, span: int
) -> DataFrame:
    """Add `trailing_count` and `trailing_sum` of `value` over (time - span, time], and `previous`.

    Spark recomputes a sliding frame for every row, which is quadratic for a dense series. With
    buckets of width `span`, the frame is a prefix of the row's bucket plus a suffix of the previous
    bucket, and both are running sums by position in the bucket. `value` must not be null.
    """
    df = materialize(df, "series")
    role = col("_role")
    position = when(role == _CARRIED, -1).otherwise(pmod(unix_micros(time), lit(span)))
    original, replica = (when(role == kind, col(value)) for kind in (_OWN, _LENT))
    aggs = {
        "_own_count": _CumulativeAggregate(F.sum, original.isNotNull().cast("bigint")),
        "_own_sum": _CumulativeAggregate(F.sum, original),
        "_lent_count": _CumulativeAggregate(
            F.sum, replica.isNotNull().cast("bigint"), backward=True
        ),
        "_lent_sum": _CumulativeAggregate(F.sum, replica, backward=True),
    }
    previous = _CumulativeAggregate(
        F.max, when(role != _LENT, _point_struct(df, keys, time)), whole_day=True
    )
    carried_forward = _carry_forward_rows(df, keys, time, span, every=DAY)
    bucketed = _assign_buckets(df, time, span, span).unionByName(carried_forward)
    order = [col("_bucket") + position, role == _OWN]
    aggregated = _with_cumulative_aggregates(
        bucketed, keys, order, aggs | {"previous": previous}, role == _LENT, span
    )
    totals = {
        "trailing_count": 1 + zeroifnull("_own_count") + zeroifnull("_lent_count"),
        "trailing_sum": col(value) + zeroifnull("_own_sum") + zeroifnull("_lent_sum"),
    }
    return _drop_replicated_rows(aggregated).withColumns(totals).drop(*aggs)


def as_of_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], time: str, tolerance: int
) -> DataFrame:
    """Add the struct `matched` to `left`: the latest `right` row at most `tolerance` earlier.

    Both sides are unioned into one ordered sequence, which avoids generating pairs of rows.
    """
    left, right = (materialize(side, "series") for side in (left, right))
    candidates = right.select(
        *keys, time, _point_struct(right, keys, time).alias("_offer")
    )
    merged = _assign_buckets(left, time, tolerance).unionByName(
        _assign_buckets(candidates, time, tolerance, tolerance),
        allowMissingColumns=True,
    )
    is_left = col("_offer").isNull()
    aggs = {"matched": _CumulativeAggregate(F.max, col("_offer"))}
    within_tolerance = micros_between(col("matched")[time], time) <= tolerance
    return (
        _with_cumulative_aggregates(merged, keys, [unix_micros(time), is_left], aggs)
        .filter(is_left)
        .select(*left.columns, when(within_tolerance, col("matched")).alias("matched"))
    )


@dataclass(frozen=True)
class _CumulativeAggregate:
    """A sum, minimum or maximum of `value` over preceding rows, or following rows if `backward`.

    The frame is limited to the row's bucket. A forward minimum or maximum may span the `whole_day`.
    """

    combine: Callable[[Column | str], Column]
    value: Column
    backward: bool = False
    whole_day: bool = False

    def frame(self, partition: Sequence[str], order: Sequence[str]) -> WindowSpec:
        if self.whole_day:
            partition = [name for name in partition if name != "_bucket"]
            order = ["_bucket", *order]
        direction = desc_nulls_first if self.backward else asc_nulls_first
        window = Window.partitionBy(*partition).orderBy(*map(direction, order))
        return window.rowsBetween(Window.unboundedPreceding, -1)


def _with_cumulative_aggregates(
    bucketed: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    aggs: Mapping[str, _CumulativeAggregate],
    backward_only: Column | None = None,
    replica_offset: int = 0,
) -> DataFrame:
    """Compute the named `aggs` per bucket. The first `order` column must be in microseconds.

    Each slice of a skewed day gets one extra row summarizing all slices before or after it. Its
    sort key is null, so it sorts first in both directions. Rows matching `backward_only` are
    dropped before the forward sort. See `_repartition_by_group` for `replica_offset`.
    """

    def window_exprs(
        group: list[str], order_by: Sequence[str], backward: bool
    ) -> dict[str, Column]:
        selected = {name: agg for name, agg in aggs.items() if agg.backward == backward}
        # Sorting by bucket first is faster, but per-bucket and per-day aggregates share one sort.
        by_day = any(agg.whole_day for agg in selected.values())
        partition = [*group, "_bucket"] if by_day else ["_bucket", *group]
        return {
            name: agg.combine(name).over(agg.frame(partition, order_by))
            for name, agg in selected.items()
        }

    df, n_partitions = _split_skewed_days(bucketed, keys, order[0])
    group = ["_stretch", *keys]
    slice_summaries = (
        df.filter("_crowded")
        .groupBy("_bucket", *group, "_slice")
        .agg(*(agg.combine(agg.value).alias(name) for name, agg in aggs.items()))
        .withColumns(window_exprs(group, ["_slice"], backward=True))
        .withColumns(window_exprs(group, ["_slice"], backward=False))
        .select("_bucket", *group, "_slice", struct(*aggs).alias("_others"))
    )
    group = [*group, "_slice"]

    # Sort keys and aggregate inputs duplicate data in the row, so add them after the shuffle.
    summary = col("_others")
    sort_cols = [f"_rank{index}" for index in range(len(order))]
    agg_inputs = {
        name: when(summary.isNull(), agg.value).otherwise(summary[name])
        for name, agg in aggs.items()
    }
    df = df.drop("_crowded").unionByName(slice_summaries, allowMissingColumns=True)
    df = _repartition_by_group(df, n_partitions, group, replica_offset)
    df = df.withColumns(dict(zip(sort_cols, order)) | agg_inputs).drop("_others")

    df = df.withColumns(window_exprs(group, sort_cols, backward=True))
    if backward_only is not None:
        df = df.filter(~backward_only.eqNullSafe(True))
    df = df.withColumns(window_exprs(group, sort_cols, backward=False))
    return df.filter(col(sort_cols[0]).isNotNull()).drop(
        "_stretch", "_slice", *sort_cols
    )


def _repartition_by_group(
    df: DataFrame, n_partitions: int, group: Sequence[str], replica_offset: int
) -> DataFrame:
    """Repartition the rows by the `group` columns.

    If every original row is replicated to the bucket `replica_offset` later, most replicas belong
    to the same day's partition as their original. Those are created after the shuffle instead.
    """
    if not replica_offset:
        return df.repartition(n_partitions, *group)
    bucket = col("_bucket")
    role = col("_role")
    shift = col("_shift")

    def is_colocated(other_bucket: Column) -> Column:
        return col("_slice").isNull() & (
            floor_micros(other_bucket, DAY) == col("_stretch")
        )

    is_local_replica = (role == _LENT) & is_colocated(bucket - replica_offset)
    has_local_replica = (role == _OWN) & is_colocated(bucket + replica_offset)
    shifts = when(has_local_replica, lit([0, replica_offset])).otherwise(lit([0]))
    return (
        df.filter(~is_local_replica)
        .repartition(n_partitions, *group)
        .withColumn("_shift", explode(shifts))
        .withColumns(
            {"_bucket": bucket + shift, "_role": when(shift > 0, _LENT).otherwise(role)}
        )
        .drop("_shift")
    )


def _split_skewed_days(
    bucketed: DataFrame, keys: Sequence[str], micros: Column
) -> tuple[DataFrame, int]:
    """Add the `_stretch` (day) and `_slice` (second) columns used to partition each series.

    Series are partitioned by day, and skewed days (flagged `_crowded`) are split further by second.

    Returns:
        The DataFrame and the number of partitions it needs.
    """
    df = bucketed.withColumn("_stretch", floor_micros(col("_bucket"), DAY))
    day_key = struct("_stretch", *keys)
    days = df.filter(col("_role") != _CARRIED).groupBy("_stretch", *keys)
    days = materialize(days.agg(count("*").alias("_size")), "days")
    n_rows = days.agg(F.sum("_size")).first()[0] or 0
    n_partitions = max(
        bucketed.sparkSession.sparkContext.defaultParallelism, n_rows // _TASK_ROWS
    )

    # Small enough to broadcast: there is at most one skewed day per `_CROWDED_ROWS` rows.
    skewed_days = days.filter(col("_size") > _CROWDED_ROWS).select(
        day_key.alias("_day"), lit(True).alias("_crowded")
    )
    slice_start = when(col("_crowded"), floor_micros(micros, SECOND))
    df = df.join(broadcast(skewed_days), day_key == col("_day"), "left")
    return df.withColumn("_slice", slice_start).drop("_day"), n_partitions


def _point_struct(df: DataFrame, keys: Sequence[str], time: str) -> Column:
    """Return the non-key columns as a struct that sorts by time."""
    return struct(time, *df.drop(*keys, time).columns)


def _assign_buckets(df: DataFrame, time: str, width: int, offset: int = 0) -> DataFrame:
    """Assign each row to its bucket and replicate it to that of `time + offset`, if different."""
    if abs(offset) > width:
        raise ValueError("a bucket must be at least as wide as the reach of its rows")
    micros = unix_micros(time)
    source = floor_micros(micros, width)
    target = floor_micros(micros + offset, width)
    buckets = when(target == source, array(source)).otherwise(array(source, target))
    bucketed = df.withColumn("_bucket", explode(buckets) if offset else source)
    return bucketed.withColumn(
        "_role", when(col("_bucket") == source, _OWN).otherwise(_LENT)
    )


def _carry_forward_rows(
    df: DataFrame, keys: Sequence[str], time: str, width: int, every: int | None = None
) -> DataFrame:
    """Return the last row before each bucket, skipping any empty buckets in between.

    If `every` is set, buckets that start in the same interval of that length are treated as one.
    """
    last_values = [
        max_by(name, time).alias(name) for name in df.drop(*keys, time).columns
    ]
    previous_row = lag("last").over(Window.partitionBy(*keys).orderBy("_bucket"))
    return (
        _assign_buckets(df, time, width)
        .groupBy(floor_micros(col("_bucket"), every or width).alias("_bucket"), *keys)
        .agg(struct(F.max(time).alias(time), *last_values).alias("last"))
        .withColumn("before", previous_row)
        .filter(col("before").isNotNull())
        .select(*keys, "before.*", "_bucket", lit(_CARRIED).alias("_role"))
    )


def _drop_replicated_rows(bucketed: DataFrame) -> DataFrame:
    return bucketed.filter(col("_role") == _OWN).drop("_bucket", "_role")

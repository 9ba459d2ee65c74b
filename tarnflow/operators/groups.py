"""Add group-level aggregates to every row, tolerating heavily skewed groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from tarnflow.session import parallelism


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    sums: Mapping[str, Column] | None = None,
    minima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add the named `sums` and `minima` over each group of non-null `keys`.

    Each group is salted into buckets by `id_col`. Partial aggregates are computed per bucket,
    combined per group, and joined back on the salted key.
    """
    n_buckets = parallelism(df.sparkSession)
    agg_specs = [(name, F.sum, expr) for name, expr in (sums or {}).items()]
    agg_specs += [(name, F.min, expr) for name, expr in (minima or {}).items()]
    salted = df.withColumn("_shard", pmod(xxhash64(id_col), lit(n_buckets)))
    group_window = Window.partitionBy(*keys)
    group_totals = (
        salted.groupBy(*keys, "_shard")
        .agg(*(agg_fn(expr).alias(name) for name, agg_fn, expr in agg_specs))
        .withColumns(
            {name: agg_fn(name).over(group_window) for name, agg_fn, _ in agg_specs}
        )
    )
    return salted.join(group_totals, [*keys, "_shard"]).drop("_shard")

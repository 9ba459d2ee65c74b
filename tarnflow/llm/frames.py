"""DataFrame utilities shared by the corpus operators."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tarnflow.session import parallelism

# Session config: the maximum size, in bytes, of a lookup table that is broadcast.
BROADCAST_THRESHOLD_KEY = "spark.tarnflow.lookup.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 16 << 20
_OUTPUT_BATCH_ROWS = 1024


def private_name(hint: str) -> str:
    """Return a unique temporary column name that won't collide with the caller's columns."""
    return f"_{hint}_{uuid.uuid4().hex[:12]}"


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: Column | str,
    how: str = "inner",
    entry_bytes: Column | int = 64,
) -> DataFrame:
    """Join `df` to a materialized `lookup_df` with one row per `key`, handling key skew.

    The lookup table's `uses` column estimates how many rows match each entry and is dropped from
    the result. The table is broadcast if the sum of `entry_bytes` is within the broadcast
    threshold; otherwise this falls back to `salted_join`.
    """
    total_bytes, total_matches = lookup_df.agg(
        F.sum(lit(entry_bytes)), F.sum("uses")
    ).first()
    if (total_bytes or 0) <= int(
        df.sparkSession.conf.get(BROADCAST_THRESHOLD_KEY, str(_DEFAULT_BROADCAST_BYTES))
    ):
        return df.join(broadcast(lookup_df.drop("uses")), key, how)
    return salted_join(df, lookup_df, key, spread_by, total_matches or 0, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: Column | str,
    total_matches: int,
    how: str = "inner",
) -> DataFrame:
    """Perform the same join as `lookup_join` with a shuffle, salting skewed keys.

    A key with more than one task's share of `total_matches` is salted with the hash of
    `spread_by`. There cannot be more hot keys than tasks, so the list of hot keys is broadcast.
    """
    salt_col = private_name("lane")
    num_salts_col = private_name("lanes")
    rows_per_task = max(total_matches / parallelism(df.sparkSession), 1)
    lookup_df = lookup_df.withColumn(
        num_salts_col, greatest(ceil(col("uses") / rows_per_task), lit(1))
    )
    hot_keys_df = broadcast(
        lookup_df.where(col(num_salts_col) > 1).select(key, num_salts_col)
    )
    salted_df = df.join(hot_keys_df, key, "left").withColumn(
        salt_col, pmod(xxhash64(spread_by), coalesce(num_salts_col, lit(1)))
    )
    replicated_df = lookup_df.withColumn(
        salt_col, explode(sequence(lit(0), col(num_salts_col) - 1))
    )
    return (
        salted_df.drop(num_salts_col)
        .join(replicated_df.drop(num_salts_col, "uses"), [key, salt_col], how)
        .drop(salt_col)
    )


def fold_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    fold_fn: Callable[[Iterator[dict]], Iterator[dict]],
    schema: StructType,
) -> DataFrame:
    """Group by `keys` and stream each sorted group through `fold_fn` without buffering it."""
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (record for batch in batches for record in batch.to_pylist())
        groups = groupby(records, lambda record: [record[key] for key in keys])
        results = (result for _, group in groups for result in fold_fn(group))
        for chunk in batched(results, _OUTPUT_BATCH_ROWS):
            yield pa.RecordBatch.from_pylist(list(chunk), arrow_schema)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(process_partition, schema)
    )

"""Approximate nearest neighbours by Jaccard similarity, with cost linear in the number of sets.

Two sets that share a subset S have a similarity of at least |S| / (|A| + |B| - |S|). Among the
sets containing S, the smallest therefore have the highest lower bound. Each set is indexed by some
of its subsets and compared with the smallest sets indexed by the same subsets. A very common
subset costs no more per set than a rare one.

The indexed subsets are the singletons, the leave-one-out subsets, and the prefixes of several
random permutations of the members (MinHash at every prefix length). This guarantees that neighbour
lists are as long as possible and that identical sets are always found. Any other neighbour may be
missed in favour of one that is nearly as similar.

All joins are sort-merge joins. Otherwise Spark would estimate each side's size from its compressed
file, before it is exploded into subsets, and broadcast tables that take hundreds of times that much
driver memory.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_intersect,
    col,
    collect_list,
    concat,
    dense_rank,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tarnflow.functions.binding import let
from tarnflow.operators.evaluation import spread
from tarnflow.storage import materialize


def nearest_sets(
    items: DataFrame, k: int, n_perms: int = 6, per_subset: int = 0
) -> DataFrame:
    """Find up to `k` neighbours per item. `items` needs an `id` and sorted, distinct `members`.

    Each set is compared with `max(per_subset, k + 1)` candidates per subset. Increasing
    `per_subset` or the number of permutations, `n_perms`, improves recall at proportional cost.
    The result is exact when `per_subset` is at least the number of sets.

    Returns:
        `id`, the rank `place`, `other_id` and their exact `similarity`, which is greater than 0.
    """
    items = materialize(
        items.select("id", "members").filter(size("members") > 0), "items"
    )
    # Deduplicate identical sets. Keep k + 1 ids so that k remain after excluding the item itself.
    sets = _smallest_n_per_group(items, "members", col("id"), k + 1).toDF(
        "members", "ids"
    )
    sets = materialize(sets.withColumn("set_no", monotonically_increasing_id()), "sets")

    neighbours = (
        _most_similar_sets(sets, k + 1, n_perms, max(per_subset, k + 1))
        .join(
            sets.select(col("set_no").alias("other_no"), "ids").hint("merge"),
            "other_no",
        )
        .withColumn("other_id", explode("ids"))
    )
    neighbour = struct(-col("similarity"), "other_id", "similarity")
    nearest = _smallest_n_per_group(neighbours, "set_no", neighbour, k + 1).join(
        sets.hint("merge"), "set_no"
    )
    top_k = F.slice(F.filter("first", lambda x: x["other_id"] != col("id")), 1, k)
    return (
        items.join(nearest.hint("merge"), "members")
        .select("id", posexplode(top_k).alias("index", "one"))
        .select(
            "id", (col("index") + 1).alias("place"), "one.other_id", "one.similarity"
        )
    )


def _most_similar_sets(
    sets: DataFrame, n: int, n_perms: int, per_subset: int
) -> DataFrame:
    """Return the top `n` matches found for each `set_no`, including itself, as `other_no`."""
    subset_index = (
        spread(sets)
        .withColumn("codes", transform("members", lambda member: xxhash64(member)))
        .withColumn("subset", explode(_subset_keys(col("codes"), n_perms)))
    )
    candidate = struct(size("codes"), F.hash("subset", "codes"), "set_no", "codes")
    candidates = _smallest_n_per_group(
        subset_index, "subset", candidate, per_subset
    ).filter(size("first") > 1)

    n_shared = size(array_intersect("codes", "offer.codes"))
    scored_pairs = (
        subset_index.filter(size("ids") < n)
        .join(materialize(candidates, "offers").hint("merge"), "subset")
        .withColumn("offer", explode("first"))
        .select(
            "set_no",
            col("offer.set_no").alias("other_no"),
            (n_shared / (size("codes") + size("offer.codes") - n_shared)).alias(
                "similarity"
            ),
        )
    )
    rank_window = Window.partitionBy("set_no").orderBy(desc("similarity"), "other_no")
    return (
        scored_pairs.union(sets.select("set_no", "set_no", lit(1.0)))
        .withColumn("rank", dense_rank().over(rank_window))
        .filter(col("rank") <= n)
        .distinct()
    )


def _subset_keys(hashes: Column, n_perms: int) -> Column:
    """Return an order-independent key for each indexed subset: the XOR of its member `hashes`."""
    empty_key = lit(0).cast("bigint")

    def prefix_keys(seed: int) -> Column:
        def with_rank(code: Column) -> Column:
            return struct(xxhash64(code, lit(seed)).alias("rank"), code.alias("code"))

        return aggregate(
            sort_array(transform(hashes, with_rank))["code"],
            array(empty_key),
            lambda acc, code: concat(array(acc[0].bitwiseXOR(code)), acc),
        )

    leave_one_out_keys = let(
        aggregate(hashes, empty_key, lambda acc, code: acc.bitwiseXOR(code)),
        lambda full_key: transform(hashes, lambda code: full_key.bitwiseXOR(code)),
    )
    keys = concat(hashes, leave_one_out_keys, *map(prefix_keys, range(n_perms)))
    return array_except(keys, array(empty_key))


def _smallest_n_per_group(df: DataFrame, key: str, value: Column, n: int) -> DataFrame:
    """Collect the `n` smallest values per `key` into the sorted array `first`.

    Spark limits each task's output to `n` rows per key before the shuffle.
    """
    return (
        df.select(key, value.alias("value"))
        .withColumn("rank", row_number().over(Window.partitionBy(key).orderBy("value")))
        .filter(col("rank") <= n)
        .groupBy(key)
        .agg(sort_array(collect_list("value")).alias("first"))
    )

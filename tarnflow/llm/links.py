"""Verify LSH candidates by exact Jaccard similarity on their full shingle sets.

Buckets are never expanded into pairs or truncated. Overlapping buckets are grouped into a
neighbourhood, so each set is shuffled about once instead of once per band. A neighbourhood that
fits in one block is verified by a single task, which returns only a spanning forest.

Oversized neighbourhoods are handled in three exact steps:

1. Prefix filtering: re-bucket the sets by their rarest shingles, at least one of which similar
   sets must share (Chaudhuri et al., 2006). This separates sets that only share boilerplate.
2. Compare each set with its neighbourhood's centre. This connects a cluster of near-duplicates
   with one comparison per set.
3. Compare the remaining unmatched sets with all others, one pair of blocks at a time.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tarnflow.llm.frames import lookup_join
from tarnflow.llm.words import as_numpy
from tarnflow.storage import materialize

# Each set occupies one slot in a block, plus one extra slot per this many shingles.
_SHINGLES_PER_SLOT = 4000


def build_neighbourhoods(memberships_df: DataFrame) -> DataFrame:
    """Return (`centre`, `node`) rows such that nodes sharing a `bucket` also share a centre.

    A node's degree is the number of other members summed over its buckets. Each bucket is
    assigned to the highest-degree node that shares any bucket with one of its members.
    """
    member_count = count("*").alias("uses")
    node_window = Window.partitionBy("node")

    def assign_bucket_centres(candidates_df: DataFrame) -> DataFrame:
        best_centres_df = candidates_df.groupBy("bucket").agg(
            F.max("centre").alias("centre"), member_count
        )
        return lookup_join(
            collisions_df.drop("centre"),
            materialize(best_centres_df, "buckets"),
            "bucket",
            "node",
        )

    bucket_sizes_df = materialize(
        memberships_df.groupBy("bucket").agg(member_count).filter("uses > 1"), "buckets"
    )
    degree = F.sum("mates").over(node_window).alias("mates")
    collisions_df = materialize(
        lookup_join(
            memberships_df,
            bucket_sizes_df.withColumn("mates", col("uses") - 1),
            "bucket",
            "node",
        ).select("bucket", "node", struct(degree, "node").alias("centre")),
        "memberships",
    )
    propagated_df = assign_bucket_centres(collisions_df).withColumn(
        "centre", F.max("centre").over(node_window)
    )
    members_df = assign_bucket_centres(propagated_df).select(
        col("centre.node").alias("centre"), "node"
    )
    return materialize(members_df.distinct(), "neighbourhoods")


def find_verified_edges(
    members_df: DataFrame, sets_df: DataFrame, threshold_pct: int, slots_per_block: int
) -> DataFrame:
    """Return similarity edges (`a`, `b`) that connect all similar sets in each neighbourhood.

    Args:
        members_df: the output of `build_neighbourhoods`.
        sets_df: a materialized table with the `shingles` of each `node` and their count `n`.
        threshold_pct: the minimum Jaccard similarity of an edge, as a percentage.
        slots_per_block: the approximate number of sets per block; a task holds two blocks.
    """
    sized_df = members_df.join(sets_df.select("node", "n"), "node")
    stats_df = sized_df.groupBy("centre").agg(
        count("*").alias("uses"),
        F.min("n").alias("least_n"),
        F.sum(_slot_count()).alias("places"),
    )
    oversized_df = materialize(
        stats_df.filter(col("places") > slots_per_block), "crowded"
    )
    sized_df = lookup_join(sized_df, oversized_df, "centre", "node", "left")
    single_block_df = sized_df.filter("places IS NULL").select(
        "centre", "node", "n", lit(False).alias("inner")
    )
    if oversized_df.isEmpty():
        return _find_edges_in_tiles(
            single_block_df, sets_df, threshold_pct, slots_per_block
        )

    oversized_members_df = (
        sized_df.filter("places IS NOT NULL")
        .groupBy("node")
        .agg(F.min("least_n").alias("least_n"))
    )
    member_sets_df = materialize(
        _join_shingle_sets(oversized_members_df, sets_df), "sets"
    )
    regrouped_df = build_neighbourhoods(
        _prefix_filter_shingles(member_sets_df, threshold_pct)
    )
    compared_df = _compare_with_centres(regrouped_df, member_sets_df, threshold_pct)
    tile_edges_df = _find_edges_in_tiles(
        single_block_df.unionByName(compared_df),
        sets_df,
        threshold_pct,
        slots_per_block,
    )
    return tile_edges_df.union(compared_df.filter("inner").select("centre", "node"))


def _join_shingle_sets(
    nodes_df: DataFrame, sets_df: DataFrame, entry_bytes: Column | int = 64
) -> DataFrame:
    """Join one row per node to the wide `sets_df`, avoiding a shuffle if `nodes_df` is small."""
    lookup_df = materialize(nodes_df.withColumn("uses", lit(1)), "nodes")
    return lookup_join(sets_df, lookup_df, "node", "node", entry_bytes=entry_bytes)


def _slot_count() -> Column:
    return 1 + floor(col("n") / _SHINGLES_PER_SLOT)


def _prefix_filter_shingles(sets_df: DataFrame, threshold_pct: int) -> DataFrame:
    """Drop each `node`'s most frequent shingles and return its other shared ones as `bucket`.

    If a set needs an overlap of m shingles with any candidate of size at least `least_n`, it can
    drop m - 1 of them. The rarest shingle that a similar pair shares then remains in both sets.
    """
    n = col("n")
    min_overlap = greatest(
        ceil(threshold_pct * n / 100),
        ceil(threshold_pct * (n + col("least_n")) / (100 + threshold_pct)),
    )
    shingles_df = sets_df.select(
        "node", min_overlap.alias("needed"), explode("shingles").alias("bucket")
    )
    counts_df = (
        shingles_df.groupBy("bucket").agg(count("*").alias("uses")).filter("uses > 1")
    )
    frequencies_df = materialize(counts_df, "shingles").withColumn(
        "frequency", col("uses")
    )
    rank = row_number().over(
        Window.partitionBy("node").orderBy(desc("frequency"), "bucket")
    )
    ranked_df = lookup_join(shingles_df, frequencies_df, "bucket", "node").withColumn(
        "rank", rank
    )
    return materialize(
        ranked_df.filter("rank >= needed").select("bucket", "node"), "prefixes"
    )


def _compare_with_centres(
    members_df: DataFrame, sets_df: DataFrame, threshold_pct: int
) -> DataFrame:
    """Add each member's set size `n` and an `inner` flag, true if it is similar to its centre."""
    centres_df = materialize(
        members_df.groupBy("centre")
        .agg(count("*").alias("uses"))
        .join(
            sets_df.select("node", "n", "shingles").toDF(
                "centre", "centre_n", "theirs"
            ),
            "centre",
        ),
        "centres",
    )
    entry_bytes = 64 + 8 * col("centre_n")
    paired_df = lookup_join(
        members_df.join(sets_df, "node"),
        centres_df,
        "centre",
        "node",
        "inner",
        entry_bytes,
    )
    overlap = size(array_intersect("shingles", "theirs")).cast("long")
    is_inner = (100 + threshold_pct) * overlap >= threshold_pct * (
        col("n") + col("centre_n")
    )
    return materialize(
        paired_df.select("centre", "node", "n", is_inner.alias("inner")), "compared"
    )


def _find_edges_in_tiles(
    members_df: DataFrame, sets_df: DataFrame, threshold_pct: int, slots_per_block: int
) -> DataFrame:
    """Find edges in each block pair (tile) of a neighbourhood, unless both blocks are `inner`."""
    is_inner = col("inner")
    n_outer = col("n_outer")
    n_inner = col("n_inner")

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(condition.cast("int") * _slot_count()) / slots_per_block)

    block_counts_df = members_df.groupBy("centre").agg(
        count_blocks(~is_inner).alias("n_outer"),
        count_blocks(is_inner).alias("n_inner"),
        count("*").alias("uses"),
    )
    block_counts_df = materialize(block_counts_df.filter(n_outer > 0), "layouts")
    node_hash = xxhash64("node")
    block_id = when(is_inner, n_outer + pmod(node_hash, n_inner)).otherwise(
        pmod(node_hash, n_outer)
    )
    n_partners = when(is_inner, n_outer).otherwise(n_outer + n_inner)
    assignment = struct(
        "centre", block_id.alias("block"), n_partners.alias("n_partners")
    )
    grouped_by_node = lookup_join(
        members_df, block_counts_df, "centre", "node"
    ).groupBy("node")
    return (
        _join_shingle_sets(
            grouped_by_node.agg(collect_list(assignment).alias("seats")),
            sets_df,
            64 + 48 * size("seats"),
        )
        .select("node", "shingles", inline("seats"))
        .withColumn("partner", explode(sequence(lit(0), col("n_partners") - 1)))
        .select(
            "centre",
            least("block", "partner").alias("low"),
            greatest("block", "partner").alias("high"),
            "node",
            "shingles",
        )
        .groupBy("centre", "low", "high")
        .applyInArrow(
            lambda tile: find_spanning_edges(tile, threshold_pct), "a long, b long"
        )
    )


def find_spanning_edges(tile: pa.Table, threshold_pct: int) -> pa.Table:
    """Return a spanning forest of the similarity graph of `tile`, with fewer edges than rows."""
    nodes = as_numpy(tile["node"])
    shingle_sets = tile["shingles"].combine_chunks()
    sizes = as_numpy(pc.list_value_length(shingle_sets)).astype(np.int64)
    offsets = np.cumsum(sizes) - sizes
    encoded = shingle_sets.flatten().dictionary_encode()
    codes = as_numpy(encoded.indices).astype(np.intp)
    in_current_set = np.zeros(len(encoded.dictionary), bool)
    components = np.arange(len(nodes))
    edges = []
    for row in range(len(nodes) - 1):
        if (components[row:] == components[row]).all():
            break
        current_codes = codes[offsets[row] : offsets[row + 1]]
        remaining_codes = codes[offsets[row + 1] :]
        in_current_set[current_codes] = True
        overlap = np.add.reduceat(
            in_current_set[remaining_codes],
            offsets[row + 1 :] - offsets[row + 1],
            dtype=np.int64,
        )
        in_current_set[current_codes] = False
        is_similar = (100 + threshold_pct) * overlap >= threshold_pct * (
            sizes[row] + sizes[row + 1 :]
        )
        for other_row in (
            row
            + 1
            + np.flatnonzero(is_similar & (components[row + 1 :] != components[row]))
        ):
            if components[other_row] != components[row]:
                components[components == components[other_row]] = components[row]
                edges.append((row, other_row))
    return pa.table(list(nodes[np.array(edges, np.intp).reshape(-1, 2).T]), ["a", "b"])

"""Near-duplicate detection and removal using circulant MinHash and exact Jaccard similarity.

Documents with identical shingle sets are collapsed into one node before comparison, so any number
of exact duplicates costs one row. The texts are scanned twice: once to compute all signatures,
and again to build full shingle sets for candidates that share an LSH band.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    first,
    isnull,
    monotonically_increasing_id,
    size,
    struct,
)

from tarnflow.llm.frames import lookup_join, private_name
from tarnflow.llm.links import find_verified_edges, build_neighbourhoods
from tarnflow.llm.minhash import banded_sketch, compute_num_bands, shingle_set
from tarnflow.llm.words import prefer_small_batches, text_key
from tarnflow.operators.components import with_component
from tarnflow.operators.groups import with_group_totals
from tarnflow.storage import materialize, materialize_result


def find_near_duplicate_groups(
    docs: DataFrame, percent: int = 80, width: int = 5, block_places: int = 256
) -> DataFrame:
    """Assign each row of `docs` to a near-duplicate group, returning one row per input row.

    Two documents share an edge if their sets of `width`-word shingles have a Jaccard similarity of
    at least `percent`, and groups are the connected components. Every edge is verified on the full
    sets of 64-bit shingle hashes; about one in a million pairs exactly at the threshold is missed.

    Null texts and texts without words have no edges. Null ids sort last, and duplicate rows get
    the same result. Columns other than `doc_id` and `text` are ignored.
    `block_places` limits the number of sets per task and does not affect the result.

    Returns:
        `doc_id`, `text_key`, `n_shingles`, `component_id` (the group's smallest id) and `kept`
        (true for the document with that id; if several texts share the id, only one is kept).
    """
    prefer_small_batches(docs.sparkSession)
    sketch = banded_sketch("text", width, compute_num_bands(percent / 100)).alias(
        "sketch"
    )
    sketched_df = docs.select("doc_id", text_key("text").alias("text_key"), sketch)
    sketches_df = materialize(
        sketched_df.select("doc_id", "text_key", "sketch.*"), "sketches"
    )

    representatives_df = materialize_result(
        lambda: _find_group_representatives(
            docs, sketches_df, percent, width, block_places
        ),
        "leaders",
    )
    representative = coalesce("leader", _document_sort_key())
    has_words = col("n_shingles") > 0
    grouped_df = lookup_join(
        sketches_df.filter(has_words),
        representatives_df,
        "digest",
        "doc_id",
        entry_bytes=128,
    )
    return grouped_df.unionByName(
        sketches_df.filter(~has_words), allowMissingColumns=True
    ).select(
        "doc_id",
        "text_key",
        "n_shingles",
        representative["doc_id"].alias("component_id"),
        (representative == _document_sort_key()).alias("kept"),
    )


def _document_sort_key() -> Column:
    """Build a key that identifies a document; the smallest in a group is its representative."""
    return struct(isnull("doc_id").alias("anonymous"), "doc_id", "text_key")


def _find_group_representatives(
    docs: DataFrame, sketches_df: DataFrame, percent: int, width: int, block_places: int
) -> DataFrame:
    """Return the group representative (`leader`) and row count (`uses`) per shingle set digest."""
    # Node ids depend on the partitioning, which is safe once they are materialized.
    nodes_df = materialize(
        sketches_df.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min(_document_sort_key()).alias("first"),
            first("buckets").alias("buckets"),
            count("*").alias("uses"),
        )
        .withColumn("node", monotonically_increasing_id()),
        "nodes",
    )
    members_df = build_neighbourhoods(
        nodes_df.select("node", explode("buckets").alias("bucket"))
    )
    shingles_df = _materialize_shingle_sets(
        docs, nodes_df.join(members_df, "node", "semi"), width
    )
    edges_df = find_verified_edges(members_df, shingles_df, percent, block_places)

    components_df = materialize(
        with_component(nodes_df.drop("buckets"), "node", edges_df), "components"
    )
    groups_df = with_group_totals(
        components_df, ["component"], "node", minima={"leader": col("first")}
    )
    return groups_df.select("digest", "leader", "uses")


def _materialize_shingle_sets(
    docs: DataFrame, nodes_df: DataFrame, width: int
) -> DataFrame:
    candidates_df = materialize(
        nodes_df.select("first.text_key", "node", "uses"), "suspects"
    )
    texts_df = docs.select(text_key("text").alias("text_key"), "doc_id", "text")
    distinct_df = (
        lookup_join(texts_df, candidates_df, "text_key", "doc_id")
        .select("node", "text")
        .distinct()
    )
    shingles_df = distinct_df.select(
        "node", shingle_set("text", width).alias("shingles")
    )
    return materialize(
        shingles_df.withColumn("n", size("shingles").cast("long")), "sets"
    )


def drop_near_duplicates(
    docs: DataFrame, percent: int = 80, width: int = 5
) -> DataFrame:
    """Keep one row per group from `find_near_duplicate_groups`, with all columns unchanged.

    The row with the smallest id is kept. Rows that share its id and text are deduplicated.
    """
    key_col = private_name("document")
    is_duplicate_col = private_name("repeated")

    def build_join_key(text_hash: Column) -> Column:
        return concat(text_hash, concat_ws("", "doc_id").cast("binary"))

    representatives_df = find_near_duplicate_groups(docs, percent, width).filter("kept")
    keys_df = representatives_df.groupBy(
        build_join_key(col("text_key")).alias(key_col)
    ).agg(count("*").alias("uses"))
    keys_df = materialize(
        keys_df.withColumn(is_duplicate_col, col("uses") > 1), "keepers"
    )
    df = lookup_join(
        docs.withColumn(key_col, build_join_key(text_key("text"))),
        keys_df,
        key_col,
        "doc_id",
    )
    # Deduplicate only rows with duplicate keys to avoid shuffling the rest.
    if not keys_df.filter(is_duplicate_col).isEmpty():
        df = df.filter(~col(is_duplicate_col)).union(
            df.filter(is_duplicate_col).dropDuplicates([key_col])
        )
    return df.drop(key_col, is_duplicate_col)

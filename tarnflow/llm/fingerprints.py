"""Document fingerprints as bottom-k sketches of shingle hashes (Broder, 1997).

A sketch is the sorted array of a text's k smallest distinct hashes. Sketches can be merged into
the sketch of their union, and they estimate Jaccard similarity, containment and distinct shingle
counts. Estimates are exact for fewer than k shingles; otherwise the error is at most about
1/sqrt(k). The implementation uses only built-in Spark functions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    explode_outer,
    get,
    greatest,
    lit,
    lower,
    lpad,
    rank,
    regexp_extract_all,
    size,
    sort_array,
    transform,
    try_divide,
    xxhash64,
)

from tarnflow.functions.binding import let
from tarnflow.llm.frames import private_name
from tarnflow.llm.words import WORD, sanitize_text

SKETCH_SIZE = 128


def _bottom_k(hashes: Column, k: int) -> Column:
    return F.slice(sort_array(array_distinct(hashes)), 1, k)


def build_sketch(text: Column | str, k: int = SKETCH_SIZE, width: int = 5) -> Column:
    """Build a bottom-k sketch from all `width`-word shingles of the full lowercased text.

    A text with fewer words yields one shingle. Null texts and texts without words yield none.
    """

    def hash_shingles(word_hashes: Column) -> Column:
        start_hashes = F.slice(
            word_hashes, 1, greatest(size(word_hashes) - width + 1, lit(1))
        )
        return transform(
            start_hashes,
            lambda h, i: xxhash64(
                h, *(get(word_hashes, i + n) for n in range(1, width))
            ),
        )

    words = regexp_extract_all(lower(sanitize_text(text)), lit(WORD), 0)
    return _bottom_k(
        let(transform(words, lambda word: xxhash64(word)), hash_shingles), k
    )


def merge_sketches(
    left: Column | str, right: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """Merge two sketches into the sketch of their union.

    Chunks of the same text must overlap by `width` - 1 words to cover every shingle.
    """
    return _bottom_k(concat(left, right), k)


def estimate_jaccard(
    left: Column | str, right: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """Estimate Jaccard similarity from two sketches, returning 1 if both are empty."""
    intersection = array_intersect(left, right)
    similarity = let(
        merge_sketches(left, right, k),
        lambda union: try_divide(
            size(array_intersect(union, intersection)), size(union)
        ),
    )
    return coalesce(similarity, lit(1.0))


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of shingles in `query` that also appear in `reference`.

    Only hashes up to the k-th hash of `reference` can be compared. The result is null if `query`
    has no such hashes, which happens when it is empty or much smaller than `reference`.
    """
    max_hash = coalesce(get(reference, k - 1), lit(2**63 - 1))
    n_comparable = let(
        max_hash, lambda bound: size(F.filter(query, lambda h: h <= bound))
    )
    return try_divide(size(array_intersect(query, reference)), n_comparable)


def estimate_distinct_shingles(hashes: Column | str, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles from the k-th smallest hash."""
    hash_space_fraction = (get(hashes, k - 1) + 2.0**63) / 2.0**64
    return coalesce(try_divide(lit(k - 1), hash_space_fraction), size(hashes))


def to_fingerprint(hashes: Column | str) -> Column:
    """Serialize a sketch as a string with 16 hexadecimal digits per hash."""
    return lower(array_join(transform(hashes, lambda h: lpad(F.hex(h), 16, "0")), ""))


def from_fingerprint(fingerprint: Column | str) -> Column:
    hex_hashes = regexp_extract_all(fingerprint, lit(".{16}"), 0)
    return transform(hex_hashes, lambda value: conv(value, 16, -10).cast("long"))


def with_fingerprints(
    docs: DataFrame, k: int = SKETCH_SIZE, width: int = 5
) -> DataFrame:
    """Add `sketch`, `fingerprint` and `distinct_shingles` columns for `text`, without a shuffle.

    Identical texts have identical fingerprints, and null or empty texts have an empty one. All
    rows are preserved, as are existing columns unless their names collide with an output column.
    """
    return docs.withColumn("sketch", build_sketch("text", k, width)).withColumns(
        {
            "fingerprint": to_fingerprint("sketch"),
            "distinct_shingles": estimate_distinct_shingles("sketch", k),
        }
    )


def merge_sketches_by_key(
    df: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge `sketch` values grouped by `keys`, such as a book's chapters or a whole source.

    Each task limits every group to its k smallest hashes before the window shuffle, so groups can
    be arbitrarily large. Null sketches are treated as empty.
    """
    hash_col = private_name("hash")
    rank_col = private_name("rank")
    return (
        df.select(*keys, explode_outer("sketch").alias(hash_col))
        .distinct()
        .withColumn(
            rank_col,
            rank().over(Window.partitionBy(*keys).orderBy(asc_nulls_last(hash_col))),
        )
        .filter(col(rank_col) <= k)
        .groupBy(*keys)
        .agg(sort_array(collect_list(hash_col)).alias("sketch"))
    )

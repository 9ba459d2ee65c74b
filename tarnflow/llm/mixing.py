"""Mix sources to target weights by pivotal sampling (dependent rounding) of whole documents.

If a source's target is 1.4 times its size, every document gets one copy, and a second with
probability 0.4. Independent sampling would miss the target. Instead, documents are paired and
probability mass, measured in words, is randomly transferred until one of them reaches 0 or 1
(Deville and Tillé, 1998). This preserves the total word count and each document's expected share.

Pairing runs as a tree reduction. Each node takes a bounded number of unresolved documents and
passes one to its parent, so a source of any size is distributed across tasks and only its last
document introduces rounding error.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    least,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from tarnflow.llm.frames import fold_groups, lookup_join, private_name, salted_join
from tarnflow.llm.words import text_key, word_count
from tarnflow.operators.ordered import with_range_blocks, running_totals
from tarnflow.storage import materialize


def assign_cyclic_weights(
    docs_df: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each `source` a `weight` round-robin, in code point order with nulls last."""
    order_by = [col("source").asc_nulls_last()]
    sources_df = with_range_blocks(
        docs_df.select("source").distinct(), order_by
    ).withColumn("one", lit(1))
    cycle_index = ((col("one_so_far") - 1) % len(weight_cycle)).cast("int")
    weight = lit([float(weight) for weight in weight_cycle])[cycle_index].alias(
        "weight"
    )
    return running_totals(sources_df, [], order_by, ["one"]).select("source", weight)


def with_targets(sources_df: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add a `target` column that allocates `share` times the total `source_size` by `weight`.

    Each target is capped at `max_copies` times its source's size. The excess is iteratively
    redistributed to the other sources by weight until none exceeds its cap.
    """
    weight = col("weight")
    cap = max_copies * col("source_size")
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        total_size, capped_size, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_scale = (
            (share * total_size - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_scale <= scale:
            return sources_df.withColumn("target", least(weight * scale, cap))
        scale = next_scale


def settle_in_pairs(entries: Iterator[dict]) -> Iterator[dict]:
    """Transfer `held` pairwise until it is 0 or the full `mass` for every entry but the last.

    One entry of each pair receives the largest possible transfer. It is chosen using the incoming
    entry's uniform `draw`, with probabilities that preserve both expected values.
    """
    pending = next(entries)
    for entry in entries:
        max_to_pending = min(pending["mass"] - pending["held"], entry["held"])
        max_to_entry = min(entry["mass"] - entry["held"], pending["held"])
        pending_receives = (
            entry["draw"] * (max_to_pending + max_to_entry) < max_to_entry
        )
        receiver, donor = (pending, entry) if pending_receives else (entry, pending)
        pair_total = receiver["held"] + donor["held"]
        receiver["held"] = min(pair_total, receiver["mass"])
        donor["held"] = pair_total - receiver["held"]
        resolved, pending = (
            (receiver, donor) if pair_total >= receiver["mass"] else (donor, receiver)
        )
        yield resolved | {"open": False}
    yield pending


def _round_fractions(
    entries: DataFrame, max_entries: int, seed: int, fan_in: int
) -> DataFrame:
    """Round each source's `entries` with a tree reduction deep enough for `max_entries`.

    Node assignments and random draws are hash-based, so the result is deterministic across
    partitionings and task retries. Large documents are paired first, which tends to leave a
    small one unresolved.
    """
    num_leaves = ceil(col("n_entries") / fan_in)
    pending_df = entries.withColumns(
        {"node": pmod(xxhash64("entry", lit(seed)), num_leaves), "open": lit(True)}
    )
    resolved_dfs = []
    while max_entries > 1:
        draw = (
            pmod(xxhash64("entry", lit(seed), lit(len(resolved_dfs))), lit(2**53))
            / 2**53
        )
        draws_df = pending_df.withColumn("draw", draw)
        order_by = [col("mass").desc(), "entry"]
        rounded_df = fold_groups(
            draws_df, ["source_key", "node"], order_by, settle_in_pairs, draws_df.schema
        )
        level_df = materialize(rounded_df.drop("draw"), "rounding")
        resolved_dfs.append(level_df.filter(~col("open")))
        pending_df = level_df.filter("open").withColumn(
            "node", floor(col("node") / fan_in)
        )
        max_entries = -(-max_entries // fan_in)
    return reduce(DataFrame.unionByName, resolved_dfs, pending_df)


def _source_key() -> Column:
    """Return a non-null join key for `source`, so that a null source joins like any other."""
    return coalesce(concat(lit("+"), "source"), lit("")).alias("source_key")


def _with_sampling_decision(
    docs_df: DataFrame,
    name: str,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 256,
) -> DataFrame:
    entry_key = text_key(
        to_json(struct("doc_id", "source", xxhash64("text").alias("text")))
    )
    entries_df = materialize(
        docs_df.groupBy(
            entry_key.alias("entry"), _source_key(), word_count("text").alias("size")
        ).agg(count("*").alias("n_rows")),
        "sizes",
    ).withColumn("mass", (col("size") * col("n_rows")).cast("double"))

    valid_weight = when(col("weight").between(0, 1e300), col("weight").cast("double"))
    source_weights_df = weights.groupBy(_source_key()).agg(
        F.max(valid_weight).alias("weight")
    )
    sources_df = materialize(
        entries_df.groupBy("source_key")
        .agg(F.sum("mass").cast("long").alias("source_size"), count("*").alias("uses"))
        .join(source_weights_df, "source_key", "left")
        .fillna(0.0, "weight"),
        "sources",
    )
    targets_df = with_targets(sources_df, share, max_copies).withColumn(
        "n_entries", col("uses")
    )
    sampling_rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(
        0.0
    )
    entry_bytes = 96 + octet_length("source_key")
    fractions_df = lookup_join(
        entries_df, targets_df, "source_key", "entry", "inner", entry_bytes
    ).withColumns(
        {
            "certain": floor(sampling_rate),
            "held": (sampling_rate - floor(sampling_rate)) * col("mass"),
        }
    )
    rounded_df = _round_fractions(
        fractions_df, sources_df.agg(F.max("uses")).first()[0] or 0, seed, fan_in
    )

    copies = col("certain") + (2 * col("held") > col("mass")).cast("long")
    decision = struct(
        "size", "source_size", "target", copies.cast("int").alias("copies")
    )
    join_key = private_name("entry")
    decisions_df = rounded_df.select(
        col("entry").alias(join_key), col("n_rows").alias("uses"), decision.alias(name)
    )
    # There is one decision per document, so this table is never broadcast.
    n_rows = entries_df.agg(F.sum("n_rows")).first()[0] or 0
    return salted_join(
        docs_df.withColumn(join_key, entry_key),
        decisions_df,
        join_key,
        "doc_id",
        n_rows,
    ).drop(join_key)


def plan_mix(docs_df: DataFrame, weights: DataFrame, **options: float) -> DataFrame:
    """Add `copies` and the word counts `size`, `source_size`, `target` (per source) and `taken`.

    Args:
        docs_df: rows with `doc_id`, `source` and `text`.
        weights: a `weight` for each `source`. Missing, negative or non-finite weights count as 0.
        options: `share`, the size of the mix relative to `docs_df` (default 1); `max_copies` per
            document (default 3); `seed` (default 0); and `fan_in`, the mean number of documents
            per tree node (default 256).

    Each source's sampled word count is within half a document of its target, and the result is
    deterministic. A null source is treated like any other. A text that is null or has no words
    has size 0 and is never sampled. Rows with the same id, source and text are rounded as one
    document. Other columns are preserved, unless an output column has the same name.
    """
    decision_col = private_name("decision")
    decision = col(decision_col)
    output_cols = {
        field: decision[field] for field in ("size", "source_size", "target", "copies")
    }
    output_cols["taken"] = decision["size"] * decision["copies"]
    return (
        _with_sampling_decision(docs_df, decision_col, weights, **options)
        .withColumns(output_cols)
        .drop(decision_col)
    )


def mix(docs_df: DataFrame, weights: DataFrame, **options: float) -> DataFrame:
    """Replicate each row unchanged by its `copies` from `plan_mix`, with sources interleaved."""
    decision_col = private_name("decision")
    copies = explode(array_repeat(lit(0), col(decision_col)["copies"]))
    return (
        _with_sampling_decision(docs_df, decision_col, weights, **options)
        .withColumn(decision_col, copies)
        .drop(decision_col)
    )

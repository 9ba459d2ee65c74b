"""Collaboration groups and entity resolution for developers and publishers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    length,
    lit,
    nullif,
    overlay,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    struct,
    substr,
    translate,
    trim,
    upper,
    when,
    xxhash64,
)

from tarnflow.functions.text import (
    normalize_case_and_whitespace,
    has_text,
    null_if_empty,
    strip_accents,
)
from tarnflow.games.current import current_games
from tarnflow.operators.components import with_component
from tarnflow.operators.evaluation import spread
from tarnflow.operators.groups import with_group_totals
from tarnflow.storage import materialize, materialize_result

ROLES = ["developer", "publisher"]

# Legal suffixes, which appear inconsistently across a studio's listings.
_LEGAL_FORMS = (
    "inc incorporated ltd limited llc corp corporation plc gmbh sa sl srl".split()
)


def group_linked_studios(raw_df: DataFrame) -> DataFrame:
    """Group studios into connected components, using shared games as edges."""
    pairs_df = (
        current_games(raw_df, *ROLES)
        .groupBy(*(null_if_empty(role).alias(role) for role in ROLES))
        .agg(count("*").alias("n"))
    )
    pairs_df = materialize(pairs_df, "studio-pairs")
    # A game's studios share a component, so count it only for the first to avoid double counting.
    studios_df = (
        pairs_df.select(
            "n", posexplode(array_compact(array(*ROLES))).alias("index", "studio")
        )
        .groupBy("studio")
        .agg(F.sum(when(col("index") == 0, col("n")).otherwise(0)).alias("n"))
    )
    edges_df = pairs_df.select(*ROLES)
    groups_df = with_group_totals(
        materialize_result(
            lambda: with_component(studios_df, "studio", edges_df), "studios"
        ),
        ["component"],
        "studio",
        sums={"group_studios": lit(1), "group_games": col("n")},
        minima={"group_name": col("studio")},
    )
    return groups_df.select("studio", "group_name", "group_studios", "group_games")


def normalize_studio_name(name: Column | str) -> Column:
    """Normalize a studio name's case and strip accents, punctuation and legal suffixes.

    A name that would become empty, such as '!!!', keeps its punctuation.
    """
    normalized = normalize_case_and_whitespace(name)
    stripped = translate(strip_accents(normalized), ".'", "")
    expanded = replace(stripped, lit("&"), lit(" and "))
    words = trim(regexp_replace(expanded, r"[^\p{L}\p{M}\p{N}]+", " "))
    base_name = regexp_replace(words, rf"(?: (?:{'|'.join(_LEGAL_FORMS)})\b)++\z", "")
    return coalesce(nullif(base_name, lit("")), normalized)


def resolve_studio_names(raw_df: DataFrame, max_typo_ratio: float = 0.25) -> DataFrame:
    """Map each studio spelling to a canonical `studio_name`, used as a join key in rollups.

    Spellings match if `normalize_studio_name` gives them the same key, or if their keys differ by
    one typo and both appear for the same game and role. String similarity alone is not enough: in
    a large catalogue, many distinct studios differ by one letter. The mistyped letter may make up
    at most `max_typo_ratio` of a key's length; a value of 1 allows names of any length.

    Returns:
        `spelling`, `studio_name` (the spelling with the most games), `matched_by` ('same',
        'normal_form' or 'typo'), the spelling's `n_games` and the studio's `n_spellings`.
    """
    return _resolve_canonical_names(_extract_game_credits(raw_df), max_typo_ratio)


def resolve_credit_names(
    entered_df: DataFrame, raw_df: DataFrame, max_typo_ratio: float = 0.25
) -> DataFrame:
    """Resolve studio names across manually entered credits of any role and those in `raw_df`.

    Uses the same matching as `resolve_studio_names`. Most credits are entered only once, so the
    game's own listing is often the only reference for detecting a typo.
    """
    credits_df = entered_df.select(
        null_if_empty("appid").alias("appid"),
        "role",
        col("studio_name").alias("spelling"),
    )
    return _resolve_canonical_names(
        credits_df.unionByName(_extract_game_credits(raw_df)), max_typo_ratio
    )


def _extract_game_credits(raw_df: DataFrame) -> DataFrame:
    games = raw_df.select(null_if_empty("appid").alias("appid"), *ROLES)
    return games.unpivot("appid", ROLES, "role", "spelling")


def _resolve_canonical_names(credits_df: DataFrame, max_typo_ratio: float) -> DataFrame:
    credits_df = credits_df.filter(has_text("spelling")).distinct()
    credits_df = materialize(
        credits_df.withColumn("key", normalize_studio_name("spelling")), "credits"
    )
    spellings_df = credits_df.groupBy("spelling", "key").agg(
        count_distinct("appid").alias("n_games")
    )

    spelling = col("spelling")
    is_uppercase = spelling == upper(spelling)
    sort_key = struct(-col("n_games"), is_uppercase, length(spelling), spelling, "key")
    matched_by = (
        when(spelling == col("best.spelling"), "same")
        .when(col("key") == col("best.key"), "normal_form")
        .otherwise("typo")
    )
    components_df = materialize_result(
        lambda: with_component(
            spellings_df, "key", _find_typo_edges(credits_df, max_typo_ratio)
        ),
        "spellings",
    )
    return with_group_totals(
        components_df,
        ["component"],
        "spelling",
        sums={"n_spellings": lit(1)},
        minima={"best": sort_key},
    ).select(
        spelling,
        col("best.spelling").alias("studio_name"),
        matched_by.alias("matched_by"),
        "n_games",
        "n_spellings",
    )


def _find_typo_edges(credits_df: DataFrame, max_typo_ratio: float) -> DataFrame:
    """Link keys of the same game and role that match after deleting at most one letter from each.

    This symmetric delete matching covers a substitution, deletion, insertion or transposition.
    Each key links to the smallest key with the same deletion variant, avoiding pairwise comparison.
    """
    key, credit_cols = col("key"), ["appid", "role"]
    keys_df = credits_df.filter(has_text("appid") & (length(key) * max_typo_ratio >= 1))
    keys_df = keys_df.select(*credit_cols, key).distinct()
    conflicts_df = with_group_totals(
        keys_df, credit_cols, "key", sums={"n": lit(1)}
    ).filter(col("n") > 1)
    pos = col("at")
    is_digit = substr(key, pos, lit(1)).between("0", "9")
    variants_df = (
        spread(materialize(conflicts_df, "disputed-credits"))
        .withColumn("at", explode(sequence(lit(1), length(key) + 1)))
        .filter(~is_digit)
        .select(
            *credit_cols, key, xxhash64(overlay(key, lit(""), pos, 1)).alias("remnant")
        )
    )
    edges_df = with_group_totals(
        variants_df, ["remnant", *credit_cols], "key", minima={"least": key}
    )
    return edges_df.select("key", "least")

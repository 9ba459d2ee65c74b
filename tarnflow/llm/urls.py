"""Allow or block URLs by rule, falling back to a language-model likelihood ratio.

Two character n-gram models are trained, one on accepted URLs and one on rejected URLs. A URL's
ratio is the mean per-character difference between their log-likelihoods. Everything runs on
Spark built-in functions.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    lit,
    log,
    lower,
    map_from_entries,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    struct,
    substring,
    tanh,
    to_json,
    translate,
    var_pop,
    when,
    xxhash64,
)

from tarnflow.llm.frames import lookup_join, private_name
from tarnflow.llm.words import text_key, sanitize_text
from tarnflow.storage import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_CLASSES = ("accepted", "rejected")
_START, _END = "\x02", "\x03"
# Uniform prior: the probability of any character under an untrained model.
_UNIFORM = 1 / 256
_CALIBRATION_FOLDS = 5


@dataclass(frozen=True)
class Rule:
    """A `verdict` for URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to `/`, `?` or `#`; empty if none."""
    host = regexp_extract(sanitize_text(url), _HOST_AND_PATH, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path up to `?` or `#`; empty if the URL is null or has no `://`."""
    return regexp_extract(sanitize_text(url), _HOST_AND_PATH, 2)


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the `host` and `path` of `url`, and the longest matching `rule` with its `verdict`.

    `rule` and `verdict` are null if no rule matches. Block rules win ties in length.
    """
    matched = lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule.verdict == BLOCK)
    ):
        in_domain = concat(lit("."), "host").endswith(f".{rule.host}")
        result = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        matched = when(in_domain & col("path").startswith(rule.path), result).otherwise(
            matched
        )
    parsed = pages.withColumns({"host": url_host("url"), "path": url_path("url")})
    return parsed.withColumns({"rule": matched["rule"], "verdict": matched["verdict"]})


def _normalize_url(url: Column | str) -> Column:
    """Lowercase a URL and replace every digit with 0, since digit values carry no signal."""
    return translate(lower(sanitize_text(url)), "123456789", "0" * 9)


def _char_ngrams(order: int) -> Column:
    """Explode `spelling`, padded with start and end markers, into n-grams of length `order + 1`."""
    padded = concat(lit(_START * order), "spelling", lit(_END))
    return explode(regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order + 1}}})).")))


def _explode_context_lengths(ngrams: DataFrame, order: int) -> DataFrame:
    """Explode each `gram` into its last `character` and the `context` of each `length`."""
    length = col("length")
    return ngrams.withColumn(
        "length", explode(sequence(lit(0), lit(order)))
    ).withColumns(
        {
            "context": substring("gram", order + 1 - length, length),
            "character": substring("gram", order + 1, 1),
        }
    )


@dataclass(frozen=True)
class UrlModel:
    """Two variable-order Markov models in one `contexts` table, with calibration parameters.

    A model only uses contexts seen at least `min_uses` times, and interpolates each with the
    next shorter context using Witten-Bell smoothing.
    """

    contexts: DataFrame
    order: int
    min_uses: int
    slope: float = 1.0
    intercept: float = 0.0

    def with_ratio(self, pages: DataFrame, output_col: str = "ratio") -> DataFrame:
        """Add the per-character log-likelihood ratio of `url` (accepted minus rejected)."""
        join_key = private_name("url")
        url_counts = pages.groupBy(_normalize_url("url").alias("spelling")).agg(
            F.count("*").alias("uses")
        )
        ngrams = materialize(
            url_counts.withColumn(join_key, text_key("spelling")), "urls"
        ).select(join_key, "uses", _char_ngrams(self.order).alias("gram"))
        ratios = (
            lookup_join(ngrams, self._gram_ratios(ngrams), "gram", spread_by=join_key)
            .groupBy(join_key, "uses")
            .agg(avg("ratio").alias(output_col))
        )
        keyed = pages.drop(output_col).withColumn(
            join_key, text_key(_normalize_url("url"))
        )
        salt = to_json(struct("*"))
        return lookup_join(keyed, materialize(ratios, "urls"), join_key, salt).drop(
            join_key
        )

    def score(self, pages: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the calibrated probability that `url` would be accepted."""
        log_odds = self.slope * col(output_col) + self.intercept
        return self.with_ratio(pages, output_col).withColumn(
            output_col, 0.5 + 0.5 * tanh(log_odds / 2)
        )

    def _gram_ratios(self, ngrams: DataFrame) -> DataFrame:
        """Compute the smoothed log-likelihood ratio once per distinct n-gram."""
        ngram_counts = ngrams.groupBy("gram").agg(F.count("*").alias("uses"))
        context_stats = lookup_join(
            _explode_context_lengths(ngram_counts, self.order),
            self.contexts,
            "context",
            spread_by="gram",
            how="left",
            entry_bytes=100 + 50 * size("followers"),
        )

        def estimate_prob(label: str) -> Column:
            count = coalesce(col("followers")[col("character")][label], lit(0))
            total = col(f"{label}_total")
            types = col(f"{label}_kinds")
            smoothed = lit(_UNIFORM)
            for length in range(self.order + 1):
                usable = (col("length") == length) & (total >= self.min_uses)
                prob, backoff = (
                    F.max(when(usable, n / (total + types))) for n in (count, types)
                )
                smoothed = coalesce(prob, lit(0)) + coalesce(backoff, lit(1)) * smoothed
            return smoothed

        ratio = log(estimate_prob("accepted") / estimate_prob("rejected")).alias(
            "ratio"
        )
        return materialize(context_stats.groupBy("gram", "uses").agg(ratio), "grams")


def count_contexts(examples: DataFrame, order: int = 4, min_uses: int = 2) -> UrlModel:
    """Build uncalibrated models from all `examples`, which have a `url` and an `accepted` label."""
    accepted = col("accepted")
    ngram_counts = (
        examples.select("accepted", _normalize_url("url").alias("spelling"))
        .select("accepted", _char_ngrams(order).alias("gram"))
        .groupBy("gram")
        .agg(
            count_if(accepted).alias("accepted"), count_if(~accepted).alias("rejected")
        )
    )
    contexts = (
        _explode_context_lengths(ngram_counts, order)
        .groupBy("context", "character")
        .agg(*(F.sum(label).alias(label) for label in _CLASSES))
        .groupBy("context")
        .agg(
            map_from_entries(
                collect_list(struct("character", struct(*_CLASSES)))
            ).alias("followers"),
            *(F.sum(label).alias(f"{label}_total") for label in _CLASSES),
            *(count_if(col(label) > 0).alias(f"{label}_kinds") for label in _CLASSES),
            F.sum(accepted + col("rejected")).alias("uses"),
        )
    )
    return UrlModel(materialize(contexts, "contexts"), order, min_uses)


def fit_url_model(examples: DataFrame, order: int = 4, min_uses: int = 2) -> UrlModel:
    """Train on 80% of the distinct `examples` and calibrate the ratio on the held-out 20%.

    Holdout ratios are modelled as normal with a pooled variance, which makes the log odds linear
    in the ratio. If the holdout is missing a class, the ratio itself is used as the log odds.
    Examples with a null `url` or `accepted` are dropped.
    """
    deduped = materialize(
        examples.select("url", "accepted").dropna().distinct(), "examples"
    )
    is_holdout = pmod(xxhash64("url"), lit(_CALIBRATION_FOLDS)) == 0
    model = count_contexts(deduped.filter(~is_holdout), order, min_uses)
    moments = (
        model.with_ratio(deduped.filter(is_holdout))
        .groupBy("accepted")
        .agg(F.count("*"), avg("ratio"), var_pop("ratio"))
        .collect()
    )
    if len(moments) < 2:
        return model
    (_, n_neg, neg_mean, neg_var), (_, n_pos, pos_mean, pos_var) = sorted(moments)
    pooled_var = (n_neg * neg_var + n_pos * pos_var) / (n_neg + n_pos)
    slope = max(pos_mean - neg_mean, 0) / max(pooled_var, 1e-3)
    intercept = math.log(n_pos / n_neg) - slope * (pos_mean + neg_mean) / 2
    return replace(model, slope=slope, intercept=intercept)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, `rule`, the model's `score` and a `verdict` for each row's `url`.

    A matching rule sets the verdict; otherwise the URL is allowed if it scores at least
    `threshold`. If `model` is omitted, one is fitted to the URLs that match a rule; if none
    match, every URL scores 0.5. Null URLs are treated as empty, long URLs are not truncated, and
    duplicate rows get the same verdict. Existing columns are kept unless an output column of the
    same name replaces them.
    """
    if model is None:
        labelled = apply_rules(pages.select("url"), rules)
        model = fit_url_model(labelled.withColumn("accepted", col("verdict") == ALLOW))
    model_verdict = when(col("score") >= threshold, ALLOW).otherwise(BLOCK)
    with_rules = apply_rules(model.score(pages), rules)
    return with_rules.withColumn("verdict", coalesce("verdict", model_verdict))

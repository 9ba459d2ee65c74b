"""Test URL rules and check the language models against plain Python, using synthetic URLs."""

import math
import re
from collections import Counter, defaultdict

from tarnflow.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    apply_rules,
    count_contexts,
    classify_urls,
)
from tests.llm.texts import (
    assert_conflicting_columns_preserved,
    make_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, frame, get_executed_plan, collect_tuples

RULES = [
    Rule(ALLOW, "good.test"),
    Rule(BLOCK, "bad.test"),
    Rule(BLOCK, "a.good.test", "/x/"),
]


def make_url(category: str, domain: str, page_id: int) -> str:
    subdomain = make_prose((category, page_id), 1).strip(".")
    path = "free-jackpot/win-now" if category == "spam" else "library/article"
    return f"https://{subdomain}.{domain}/{path}/{page_id}"


def mean_log_likelihood(training_urls: list[str], text: str, order: int) -> float:
    def get_transitions(url: str) -> list[tuple[str, str]]:
        padded = "\x02" * order + re.sub("[0-9]", "0", url.lower()) + "\x03"
        return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]

    counts_by_context = defaultdict(Counter)
    for context, char in (
        transition for url in training_urls for transition in get_transitions(url)
    ):
        for start in range(order + 1):
            counts_by_context[context[start:]][char] += 1
    log_probs = []
    for context, char in get_transitions(text):
        prob = 1 / 256
        for counts in (
            counts_by_context[context[start:]] for start in range(order, -1, -1)
        ):
            if counts.total() >= 2:
                prob = (counts[char] + len(counts) * prob) / (
                    counts.total() + len(counts)
                )
        log_probs.append(math.log(prob))
    return sum(log_probs) / len(log_probs)


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "HTTP://B.A.Good.Test/x/Y?q=/#f",
            "b.a.good.test",
            "/x/Y",
            "a.good.test/x/",
            BLOCK,
        ),
        ("http://a.good.test/X/", "a.good.test", "/X/", "good.test/", ALLOW),
        ("http://notgood.test/", "notgood.test", "/", None, None),
        ("http://good.test?to=http://bad.test/", "good.test", "", None, None),
        ("x://É.bad.test/\n", "É.bad.test", "/\n", "bad.test/", BLOCK),
        ("bad.test/", "", "", None, None),
        (None, "", "", None, None),
    ]
    assert_same_rows(
        apply_rules(frame(spark, [c[:1] for c in cases], "url string"), RULES), cases
    )


def test_log_likelihood_ratio_matches_smoothed_markov_models(spark):
    allowed_urls, blocked_urls = (
        [make_url(category, "test", n) for n in range(30)]
        for category in ("fine", "spam")
    )
    examples = [(url, url in allowed_urls) for url in allowed_urls + blocked_urls]
    model = count_contexts(
        frame(spark, examples, "url string, accepted boolean"), order=3
    )
    test_urls = [
        allowed_urls[0],
        blocked_urls[0],
        blocked_urls[0],
        "HTTP://🎲.test/win\n77",
        "",
        None,
    ]
    expected = [
        (
            url,
            mean_log_likelihood(allowed_urls, url or "", 3)
            - mean_log_likelihood(blocked_urls, url or "", 3),
        )
        for url in test_urls
    ]
    assert_same_rows(
        model.with_ratio(frame(spark, [(url,) for url in test_urls], "url string")),
        expected,
    )


def test_unmatched_urls_are_classified_by_similarity_to_matched_urls(shuffling):
    rows = [(make_url("fine", "good.test", n), ALLOW) for n in range(150)]
    rows += [(make_url("spam", "bad.test", n), BLOCK) for n in range(150)]
    rows += [(make_url("spam", "good.test", 0), ALLOW)] + [
        (make_url("spam", "new.test", 1), BLOCK)
    ] * 100
    rows += [(make_url("fine", "new.test", n), ALLOW) for n in range(20)]
    rows += [
        (None, None),
        ("", None),
        ("http://new.test/" + "free-jackpot/" * 5000, BLOCK),
    ]
    pages_df = with_conflicting_columns(
        frame(shuffling, rows, "url string, expected string"), "verdict", "score"
    )
    classified_df = classify_urls(pages_df, RULES)
    results = collect_tuples(classified_df.select("expected", "verdict", "score"))
    assert len(results) == len(rows)
    for expected, verdict, score in results:
        assert expected in (None, verdict) and 0 <= score <= 1
    assert_conflicting_columns_preserved(classified_df)
    assert "Python" not in get_executed_plan(classified_df)


def test_allows_all_urls_without_training_data(spark):
    pages_df = frame(spark, [("http://new.test/",)], "url string")
    assert collect_tuples(classify_urls(pages_df, []).select("score", "verdict")) == [
        (0.5, ALLOW)
    ]
    assert classify_urls(pages_df.limit(0), RULES).isEmpty()

"""Synthetic documents for the corpus tests, including toxic and low-quality examples."""

import random
import re
import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import frame, collect_tuples

DOC_SCHEMA = "doc_id bigint, text string, source string"
INSULTS = ["blockhead", "nitwit", "dunce", "oaf"]

_SYLLABLES = "ka lo mi ne su ta vo re pa zi".split()
_VOCABULARY = _SYLLABLES * 30 + [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in "nrstl"
]
# Names that collide with the operators' intermediate columns, plus two that need quoting.
_CONFLICTING_COLUMNS = (
    "uses node centre bucket block draw key gram features probability prediction label fold "
    "weight mass entry one record style rank a.b `"
).split()


def make_prose(seed: object, n_words: int = 80) -> str:
    rng = random.Random(str(seed))
    words = rng.choices(_VOCABULARY, k=n_words)
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def replace_random_words(
    text: str, seed: object, n_edits: int, replacements: list[str] | None = None
) -> str:
    rng = random.Random(str(seed))
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = rng.choice(replacements or [f"edit{rng.getrandbits(40)}"])
    return " ".join(words)


def make_low_quality_text(seed: int) -> str:
    words = make_prose(("junk", seed)).split()
    variants = (
        [word.upper() + "!!" for word in words],
        words[:1] * 60,
        [f"{w}$$ |" for w in words],
    )
    return " ".join(variants[seed % 3])


def get_shingles(text: str | None, width: int = 5) -> frozenset:
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


EDGE_CASE_DOCS = [
    (-1, None, "a"),
    (-2, "", None),
    (-3, " \t\n\x0b\x0c\r", "b"),
    (-4, "one", "b"),
    (-5, "Ünï 🎲\x00 ΟΔΟΣ no\xa0break\x1cİ", ""),
    (-6, make_prose("long", 60_000), "a"),
    (-7, "x" * 20_000, None),
    (None, make_prose("anonymous"), "a"),
    (-8, make_prose("repeated"), "b"),
    (-8, make_prose("repeated"), "b"),
    (-8, make_prose("same id"), "b"),
]


def make_documents_df(spark, rows: list) -> DataFrame:
    return frame(spark, rows, DOC_SCHEMA).coalesce(2)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(lit("mine").alias(name) for name in (*_CONFLICTING_COLUMNS, *extra_columns)),
    )


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    quoted_columns = [
        "`" + name.replace("`", "``") + "`" for name in _CONFLICTING_COLUMNS
    ]
    assert set(collect_tuples(df.select(*quoted_columns).limit(1))[0]) == {"mine"}

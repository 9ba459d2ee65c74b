"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes a SparkSession, the previous stage's output, and the corpus table directory,
which contains the labels. All stages except the last return input rows unmodified.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tarnflow.llm import queries
from tarnflow.llm.bpe import tokenize
from tarnflow.llm.corpus import read_corpus
from tarnflow.llm.dedup import drop_near_duplicates
from tarnflow.llm.mixing import assign_cyclic_weights, mix
from tarnflow.llm.quality import materialize_styles
from tarnflow.session import build_session
from tarnflow.storage import materialize_result


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. If no documents are labelled, keep them all.

    Null and empty texts are scored normally. Duplicate rows are kept or dropped together.
    """
    return queries.toxicity_model(docs, sf_dir).keep_clean(
        docs, queries.TOXICITY_THRESHOLD
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are dissimilar to the trusted set or contain no words.

    If the trusted set is empty, keep all documents that contain words. Duplicate rows are kept
    or dropped together.
    """
    model = queries.quality_model(docs, materialize_styles(docs), sf_dir)
    return model.keep_good(docs, queries.QUALITY_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% five-word shingle similarity).

    Duplicate rows are reduced to one. Texts without words are not clustered and are retained.
    """
    return drop_near_duplicates(docs, percent=80, width=5)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match the target source weights.

    Copies keep their id. Null counts as a separate source, and texts without words are excluded.
    """
    return mix(docs, assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with `token_ids` and `n_tokens`; null text yields no tokens."""
    return tokenize(docs, queries.default_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_dedup", deduplicate),
    ("mixing", mix_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in shared storage.

    A stage's intermediate tables are deleted as soon as its result is written.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_result(partial(stage, spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into the tokens of a mix."
    )
    parser.add_argument(
        "--tables", required=True, help="the folder with documents and labels"
    )
    parser.add_argument("--output", required=True, help="a new folder for the tokens")
    args = parser.parse_args(argv)
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()

"""Queries that run the corpus operators with production settings on a directory of tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, sha2, xxhash64

from tarnflow.llm.bpe import Vocabulary, read_vocabulary, tokenize
from tarnflow.llm.corpus import in_fold, get_labelled_texts, read_corpus
from tarnflow.llm.dedup import find_near_duplicate_groups
from tarnflow.llm.mixing import assign_cyclic_weights, plan_mix
from tarnflow.llm.pages.extraction import extract_text
from tarnflow.llm.quality import QualityModel, fit_quality, materialize_styles
from tarnflow.llm.search import quantize, top_k
from tarnflow.llm.sharding import (
    SlotMapStore,
    assign_shards,
    rebalance,
    text_size,
    with_positions,
)
from tarnflow.llm.toxicity import ToxicityModel, fit_toxicity
from tarnflow.llm.urls import ALLOW, BLOCK, Rule, classify_urls
from tarnflow.storage import materialize, scratch_folder

TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3
# (number of folds, holdout fold). Holdout labels are excluded from training for use in evaluation.
_TOXICITY_HOLDOUT_FOLD = (3, 1)
_QUALITY_HOLDOUT_FOLD = (5, 0)
_VOCABULARY_FILE = "word_bpe_49k.json"

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)
SOURCE_WEIGHTS = (1, 2, 3)


def toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labelled `docs` outside the holdout fold."""
    labels = read_corpus(docs.sparkSession, data_dir, "labels")
    return fit_toxicity(
        get_labelled_texts(
            docs, labels.filter(~in_fold(*_TOXICITY_HOLDOUT_FOLD)), "toxic"
        )
    )


def quality_model(docs: DataFrame, styles: DataFrame, data_dir: str) -> QualityModel:
    """Fit a quality model on positives outside the holdout fold. Negative labels are not used."""
    labels = read_corpus(docs.sparkSession, data_dir, "labels")
    positive_labels = labels.filter(
        ~in_fold(*_QUALITY_HOLDOUT_FOLD) & (col("quality") == 1)
    )
    return fit_quality(get_labelled_texts(docs, positive_labels, "quality"), styles)


def default_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the word-level vocabulary from `folder`, defaulting to the TOKENIZER_DIR env var."""
    return read_vocabulary(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], _VOCABULARY_FILE)
    )


def _predictions(
    scored: DataFrame, holdout_fold: tuple[int, int], threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", in_fold(*holdout_fold).alias("held_out"), "score", predicted
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs = read_corpus(spark, data_dir, "documents")
    scored = toxicity_model(docs, data_dir).score(docs)
    return _predictions(scored, _TOXICITY_HOLDOUT_FOLD, TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_corpus(spark, data_dir, "documents")
    styles = materialize_styles(docs)
    score = quality_model(docs, styles, data_dir).score_style("style")
    return _predictions(
        styles.withColumn("score", score), _QUALITY_HOLDOUT_FOLD, QUALITY_THRESHOLD
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return tokenize(docs, default_vocabulary(), round_trip=True).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's article text, removing boilerplate like menus, ads and comments."""
    texts = extract_text(read_corpus(spark, data_dir, "pages"))
    return texts.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by `URL_RULES`, falling back to similarity to matched URLs."""
    urls = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(urls, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to sample from each document for a corpus-sized weighted mix."""
    docs = read_corpus(spark, data_dir, "documents")
    mix_plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return mix_plan.select("doc_id", "size", "source_size", "target", "taken", "copies")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th embedding by quantised inner product."""
    vectors = quantize(read_corpus(spark, data_dir, "embeddings"), scale=64)
    return top_k(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% similarity and flag each group's canonical document."""
    groups = find_near_duplicate_groups(
        read_corpus(spark, data_dir, "documents"), percent=85
    )
    is_canonical = col("doc_id").eqNullSafe(col("component_id")).alias("kept")
    return groups.select("doc_id", "n_shingles", "component_id", is_canonical)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by bytes. `slot` is the position within the shard."""
    text = coalesce("text", lit(""))
    records = materialize(
        read_corpus(spark, data_dir, "documents").select(
            "doc_id",
            text_size().alias("size"),
            crc32(text).alias("text_crc32"),
            xxhash64(text).alias("text_hash"),
        ),
        "records",
    )
    store = SlotMapStore(spark, scratch_folder(spark, "slot-map"))
    slot_map = rebalance(records, store, n_shards=16, size="size", group="text_hash")
    sharded = with_positions(assign_shards(records, slot_map, "text_hash"), "text_hash")
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )

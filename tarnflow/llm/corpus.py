"""Read corpus tables and sample labelled texts for classifier training."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, lit, pmod, xxhash64

from tarnflow.llm.words import sanitize_text
from tarnflow.sources.tables import table_path


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `pages` or `embeddings`."""
    return spark.read.parquet(table_path(data_dir, table_name))


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`.

    Null ids belong to no fold.
    """
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def get_labelled_texts(
    docs: DataFrame, labels_df: DataFrame, label_col: str, max_labels: int = 40_000
) -> DataFrame:
    """Return `text` and `label` for documents whose `label_col` in `labels_df` is 0 or 1.

    At most `max_labels` ids are sampled, deterministically by hash, and broadcast to avoid
    shuffling the text. Null ids and labels are skipped, and an id with both labels is
    labelled 1.
    """
    valid_labels_df = (
        labels_df.filter(col("doc_id").isNotNull() & col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
    )
    sample_key = pmod(xxhash64("doc_id"), lit(2**53)) / 2**53
    candidates_df = valid_labels_df.filter(
        sample_key * valid_labels_df.count() < 2 * max_labels
    )
    sampled_df = candidates_df.orderBy(sample_key, "doc_id").limit(max_labels)
    texts_df = docs.select("doc_id", "text").join(broadcast(sampled_df), "doc_id")
    return texts_df.select(sanitize_text("text").alias("text"), "label")

"""Validate corpus queries on the sample tables against SQL, plain Python or held-out labels."""

import html
import re
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tarnflow.expected_sql import load_expected_sql
from tarnflow.llm import queries
from tarnflow.sources.tables import table_path
from tests.support import assert_same_rows, read_table_rows, collect_tuples


@pytest.mark.parametrize("query", [queries.nearest_vectors, queries.duplicate_groups])
def test_result_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(table_path(sample_dir, name)).create_view(name)
        expected = connection.sql(load_expected_sql(query.__name__)).to_arrow_table()
    result_df = query(spark, sample_dir)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold"),
    [
        (queries.toxicity_scores, "toxic", 3, 1),
        (queries.quality_scores, "quality", 5, 0),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path, query, label, folds, fold
):
    """Flip every held-out label in the input so that label leakage would reduce accuracy."""
    rows = read_table_rows(sample_dir, "labels")
    held_out = [
        row for row in rows if zlib.crc32(str(row["doc_id"]).encode()) % folds == fold
    ]
    true_labels = {row["doc_id"]: row[label] for row in held_out}
    for row in held_out:
        row[label] = 1 - row[label]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(
        Path(table_path(sample_dir, "documents"))
    )

    scored_rows = [
        row
        for row in query(spark, str(tmp_path)).collect()
        if row.doc_id in true_labels
    ]
    assert len(scored_rows) == len(true_labels) and all(
        row.held_out for row in scored_rows
    )
    for value in (0, 1):
        predictions = [
            row.predicted for row in scored_rows if true_labels[row.doc_id] == value
        ]
        assert predictions.count(value) >= 0.85 * len(predictions)


def test_page_texts_match_article_element_blocks(spark, sample_dir):
    expected = []
    for page in read_table_rows(sample_dir, "pages"):
        article = re.search(r"(?s)<article>(.*)</article>", page["html"])[1]
        blocks = (
            html.unescape(re.sub("<.*?>", " ", block)) for block in article.split("<p>")
        )
        text = "\n\n".join(filter(None, (" ".join(block.split()) for block in blocks)))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.page_texts(spark, sample_dir), expected)


def test_document_shards_are_complete_and_balanced_by_bytes(spark, sample_dir):
    assignments = queries.document_shards(spark, sample_dir).collect()
    shard_bytes = Counter()
    texts = [
        (row["doc_id"], row["text"].encode())
        for row in read_table_rows(sample_dir, "documents")
    ]
    expected = [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts]
    assert_same_rows([row[:3] for row in collect_tuples(assignments)], expected)
    for row in assignments:
        shard_bytes[row.shard] += row.size
    assert len(shard_bytes) == 16 and max(shard_bytes.values()) < 1.02 * min(
        shard_bytes.values()
    )

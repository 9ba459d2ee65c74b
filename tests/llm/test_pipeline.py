"""End-to-end pipeline tests on a small corpus with synthetic toxic and low-quality text."""

from functools import partial

import pytest

import corpus_pipeline
from tarnflow.storage import materialize_result
from tests.llm.texts import (
    DOC_SCHEMA,
    INSULTS,
    EDGE_CASE_DOCS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    replace_random_words,
    make_low_quality_text,
    make_prose,
    with_conflicting_columns,
)
from tests.support import make_arrow_table, collect_tuples, write_part_file

LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"
CLEAN = range(400)
TOXIC = range(400, 500)
JUNK = range(500, 600)
COPIES = range(600, 640)


def make_document_text(doc_id: int) -> str:
    if doc_id in JUNK:
        return make_low_quality_text(doc_id)
    if doc_id in COPIES:
        return replace_random_words(
            make_document_text(doc_id % 10), doc_id, doc_id % 3 // 2
        )
    return replace_random_words(
        make_prose(doc_id, 80 + doc_id % 70), doc_id, 3 * (doc_id in TOXIC), INSULTS
    )


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    rows = [
        (n, make_document_text(n), "abc"[n % 3]) for n in range(COPIES.stop)
    ] + EDGE_CASE_DOCS
    labels = [
        (n, int(n not in JUNK), int(n in TOXIC)) for n in range(JUNK.stop) if n % 4
    ]
    labels += [(None, 1, 1), (-1, None, None), labels[0]]
    data_dir = write_part_file(
        make_arrow_table(labels, LABEL_SCHEMA),
        tmp_path_factory.mktemp("corpus"),
        "labels",
    )
    outputs = {
        "input": with_conflicting_columns(
            make_documents_df(spark, rows), "score", "kept", "size"
        )
    }
    for name, stage in corpus_pipeline.STAGES:
        *_, docs_df = outputs.values()
        outputs[name] = materialize_result(
            partial(stage, spark, docs_df, data_dir), name
        )
    return outputs


def ids(docs_df) -> list[int]:
    return sorted(
        doc_id
        for (doc_id,) in collect_tuples(docs_df.select("doc_id").filter("doc_id >= 0"))
    )


def test_each_filter_drops_only_targeted_documents(outputs):
    assert ids(outputs["toxicity"]) == [*CLEAN, *JUNK, *COPIES]
    assert ids(outputs["quality"]) == [*CLEAN, *COPIES]
    assert ids(outputs["near_dedup"]) == [*CLEAN]


def test_mixing_resamples_documents_and_all_are_tokenized(outputs):
    mixed_ids = ids(outputs["mixing"])
    assert set(mixed_ids) < set(CLEAN) and len(set(mixed_ids)) < len(mixed_ids)
    assert (
        ids(outputs["bpe"].filter("n_tokens > 0 AND length(token_ids) = 4 * n_tokens"))
        == mixed_ids
    )


def test_stages_preserve_input_columns(outputs):
    *upstream_dfs, final_df = outputs.values()
    assert all(df.dtypes == outputs["input"].dtypes for df in upstream_dfs)
    assert_conflicting_columns_preserved(final_df)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_part_file(make_arrow_table([], DOC_SCHEMA), tmp_path, "documents")
    write_part_file(make_arrow_table([], LABEL_SCHEMA), tmp_path, "labels")
    corpus_pipeline.main(
        ["--tables", str(tmp_path), "--output", str(tmp_path / "tokens")]
    )
    tokens_df = spark.read.parquet(str(tmp_path / "tokens"))
    assert tokens_df.isEmpty() and tokens_df.columns == [
        "doc_id",
        "source",
        "token_ids",
        "n_tokens",
    ]

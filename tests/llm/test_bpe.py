"""Test BPE encoding and decoding against the `tokenizers` library."""

import json
import os
import random
import struct
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tarnflow.llm import bpe
from tests.llm.texts import (
    EDGE_CASE_DOCS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, frame, get_executed_plan


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


def tokenize_with_reference(
    reference: Tokenizer, text: str | None
) -> tuple[bytes, int, str]:
    ids = reference.encode(text or "", add_special_tokens=False).ids
    return struct.pack(f"<{len(ids)}I", *ids), len(ids), reference.decode(ids, False)


def test_encode_and_decode_match_reference_on_random_texts(path):
    rng = random.Random(0)
    fragments = [
        *"ab'sS  \t\n\x1c\x85\xa0\u2028\u3000é\u0301Σİß😀1٣²!.中",
        "'ll",
        "</w>",
    ]
    fragments += ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(2000)]
    texts += ["".join(rng.choices("etaoin", k=n)) for n in (*range(100), 5000)]
    texts += ["a" * n for n in (2, 3, 63, 64, 65, 1001)]
    vocabulary = bpe.read_vocabulary(path)
    reference = Tokenizer.from_file(path)
    packed_ids = bpe.Encoder(vocabulary).encode(texts).to_pylist()
    for text, ids, decoded in zip(
        texts, packed_ids, bpe.decode(packed_ids, vocabulary).to_pylist()
    ):
        assert (ids, len(ids) // 4, decoded) == tokenize_with_reference(
            reference, text
        ), repr(text)


def test_tokenize_fully_encodes_edge_cases_without_shuffle(spark, path):
    vocabulary = bpe.read_vocabulary(path)
    reference = Tokenizer.from_file(path)
    docs_df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_DOCS), "n_tokens"
    )
    tokens_df = bpe.tokenize(docs_df, vocabulary, round_trip=True)
    actual_df = tokens_df.select("doc_id", "token_ids", "n_tokens", "decoded")
    assert_same_rows(
        actual_df,
        [
            (doc_id, *tokenize_with_reference(reference, text))
            for doc_id, text, _ in EDGE_CASE_DOCS
        ],
    )
    assert_conflicting_columns_preserved(tokens_df)
    assert "Exchange" not in get_executed_plan(tokens_df)
    assert bpe.tokenize(make_documents_df(spark, []), vocabulary).isEmpty()


def test_detokenize_handles_unknown_ids_trailing_bytes_and_nulls(spark):
    vocabulary = bpe.read_vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    text = f"  {make_prose(1)}\n🎲"
    (ids,) = bpe.Encoder(vocabulary).encode([text]).to_pylist()
    rows = [(1, ids), (2, b"\xff" * 4 + ids + b"\x01"), (3, None)]
    encoded_df = frame(spark, rows, "n int, ids binary")
    decoded_df = encoded_df.select("n", bpe.detokenize("ids", vocabulary))
    assert_same_rows(decoded_df, [(1, text), (2, text), (3, "")])


def test_read_vocabulary_rejects_unsupported_tokenizer(path, tmp_path):
    spec = json.loads(Path(path).read_text())
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"normalizer": {"type": "Strip"}})
    )
    with pytest.raises(ValueError, match="no plain"):
        bpe.read_vocabulary(str(tmp_path / "other.json"))

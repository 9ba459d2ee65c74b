"""Byte-pair encoding (BPE) and decoding using the vocabulary from a `tokenizer.json` file.

Token ids are stored as little-endian unsigned 32-bit integers in one binary value per text,
which is the layout that training jobs memory-map.
"""

import json
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit

from tarnflow.llm.frames import private_name
from tarnflow.llm.merges import MergeTable
from tarnflow.llm.words import (
    as_numpy,
    prefer_small_batches,
    iter_slices,
    sanitize_text,
)

# Byte-level pre-tokenization pattern, used when the tokenizer file does not specify one.
_DEFAULT_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_UNICODE_FORMS = ("NFC", "NFD", "NFKC", "NFKD")
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer data for encoding and decoding, small enough to serialize with each task.

    Attributes:
        normalizers: names of the normalization steps applied before pre-tokenization.
        word_pattern: regex that matches words; merges never cross word boundaries.
        byte_ids: the word-internal and end-of-word token ids for each byte.
        merges: rows of left, right and merged id, ordered by rank.
        special: ids of special tokens, which always encode as a single token.
        spellings: decoded bytes indexed by token id, or None for unknown ids.
        separator: bytes inserted between tokens when decoding.
    """

    normalizers: tuple[str, ...]
    word_pattern: str
    byte_ids: np.ndarray
    merges: np.ndarray
    special: dict[str, int]
    spellings: pa.Array
    separator: bytes


def _byte_characters() -> list[str]:
    """Map bytes to vocabulary characters: printable Latin-1 as is, the rest from U+0100 onward."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    substitutes = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(substitutes)) for byte in range(256)
    ]


def _get_tokenizer_steps(section: dict | None, steps_key: str) -> list[dict]:
    return section.get(steps_key, [section]) if section else []


def _word_pattern(spec: dict) -> str:
    match _get_tokenizer_steps(spec["pre_tokenizer"], "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _DEFAULT_WORD_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(
        f"this way of cutting words is not supported: {spec['pre_tokenizer']}"
    )


def read_vocabulary(path: str) -> Vocabulary:
    """Load a byte-level BPE vocabulary from `tokenizer.json`. Only the driver reads the file.

    Raises:
        ValueError: if the file uses options that cannot be reproduced exactly.
    """
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    normalizers = _get_tokenizer_steps(spec["normalizer"], "normalizers")
    unsupported = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    for token in spec["added_tokens"]:
        unsupported += [
            token[name] for name in ("single_word", "lstrip", "rstrip", "normalized")
        ]
    known_steps = (*_UNICODE_FORMS, "Lowercase")
    unsupported += [
        step != _WHITESPACE_NORMALIZER and step["type"] not in known_steps
        for step in normalizers
    ]
    unsupported += [
        model["type"] != "BPE",
        spec["decoder"] and spec["decoder"]["type"] != "ByteLevel",
    ]
    if any(unsupported):
        raise ValueError(f"{path} is no plain byte-level BPE")

    ids = model["vocab"]
    characters = _byte_characters()
    word_suffix = model.get("end_of_word_suffix") or ""
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    # Without a decoder, tokens are emitted verbatim and joined by spaces.
    char_to_byte = {ord(char): byte for byte, char in enumerate(characters)}
    id_to_bytes = {
        token_id: (
            token.translate(char_to_byte).encode("latin-1")
            if spec["decoder"]
            else token.encode()
        )
        for token, token_id in ids.items()
    } | {token_id: token.encode() for token, token_id in special.items()}
    return Vocabulary(
        normalizers=tuple(step["type"] for step in normalizers),
        word_pattern=_word_pattern(spec),
        byte_ids=np.array(
            [(ids[char], ids[char + word_suffix]) for char in characters], np.int64
        ),
        merges=np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int32
        ).reshape(-1, 3),
        special=special,
        spellings=pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.binary()
        ),
        separator=b"" if spec["decoder"] else b" ",
    )


class Encoder:
    """Batch BPE encoder that applies merges once per distinct word in each batch."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._merges = MergeTable(vocabulary.merges)
        self._word = regex.compile(vocabulary.word_pattern)
        self._drops_spaces = self._word.findall(" a \n") == ["a"]
        special_patterns = map(
            regex.escape, sorted(vocabulary.special, key=len, reverse=True)
        )
        self._special = regex.compile(f"({'|'.join(special_patterns) or '(?!)'})")

    def encode(self, texts: list[str]) -> pa.Array:
        """Encode each text as packed token ids."""
        words: list[str] = []
        word_offsets = [0]
        for text in texts:
            for i, segment in enumerate(self._special.split(text)):
                if i % 2:
                    words.append(segment)
                else:
                    words += self._word.findall(
                        self._normalize(segment), concurrent=False
                    )
            word_offsets.append(len(words))
        dict_encoded = pa.array(words, pa.string()).dictionary_encode()
        tokens = self._encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
        offsets = 4 * as_numpy(tokens.offsets)[word_offsets]
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(as_numpy(tokens.values).astype("<u4")),
        ]
        return pa.Array.from_buffers(pa.binary(), len(texts), buffers)

    def _normalize(self, text: str) -> str:
        for step in self._vocabulary.normalizers:
            if step == "Lowercase":
                # Lowercasing is per character, so sigma never takes its word-final form.
                text = text.replace("Σ", "σ").lower()
            elif step in _UNICODE_FORMS:
                text = unicodedata.normalize(step, text)
            elif not self._drops_spaces:
                text = regex.sub(r"\s+", " ", text)
        return text

    def _encode_words(self, words: pa.Array) -> pa.Array:
        offsets = np.cumsum(np.r_[0, as_numpy(pc.binary_length(words))], dtype=np.int32)
        data = np.frombuffer(words.buffers()[2], np.uint8, offsets[-1])
        inner_ids, word_end_ids = self._vocabulary.byte_ids.T
        token_ids = inner_ids[data]
        token_ids[offsets[1:] - 1] = word_end_ids[data[offsets[1:] - 1]]
        is_token_start = self._merges.apply(token_ids, offsets)
        for token, token_id in self._vocabulary.special.items():
            if (word_index := words.index(token).as_py()) >= 0:
                token_ids[offsets[word_index]] = token_id
                is_token_start[offsets[word_index] + 1 : offsets[word_index + 1]] = (
                    False
                )
        token_offsets = np.cumsum(np.r_[0, is_token_start], dtype=np.int32)[offsets]
        return pa.ListArray.from_arrays(
            token_offsets, token_ids[is_token_start].astype(np.uint32)
        )


def decode(packed: list[bytes], vocabulary: Vocabulary) -> pa.Array:
    """Decode packed token ids to text, keeping special tokens and skipping unknown ids."""
    id_to_bytes = vocabulary.spellings
    ids = np.minimum(np.frombuffer(b"".join(packed), "<u4"), len(id_to_bytes) - 1)
    is_known = as_numpy(id_to_bytes.is_valid())[ids]
    offsets = np.cumsum([0, *map(len, packed)]) // 4
    offsets -= np.searchsorted(np.flatnonzero(~is_known), offsets)
    tokens = pa.ListArray.from_arrays(
        offsets.astype(np.int32), id_to_bytes.take(ids[is_known])
    )
    joined = pc.binary_join(tokens, vocabulary.separator).to_pylist()
    return pa.array([text.decode(errors="replace") for text in joined], pa.string())


def tokenize(
    docs: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`, adding `decoded` text if `round_trip` is set.

    No tokens are added, and there is no truncation or padding. Null or empty text has no tokens.
    Each input row yields one output row, without a shuffle. Other columns are preserved unless
    their names collide with an output column.
    """
    prefer_small_batches(docs.sparkSession)
    output_types = {"token_ids": "binary", "n_tokens": "long"}
    if round_trip:
        output_types["decoded"] = "string"
    text_col = private_name("text")
    input_df = docs.withColumn(text_col, sanitize_text("text")).drop(
        "text", *output_types
    )
    null_cols = [
        lit(None).cast(dtype).alias(name) for name, dtype in output_types.items()
    ]
    template_df = input_df.drop(text_col).select("*", *null_cols)

    def rename_by_position(df: DataFrame) -> DataFrame:
        """Rename columns by position, since Arrow batches cannot use duplicate or dotted names."""
        return df.toDF(*(f"_{i}" for i in range(len(df.columns))))

    schema = rename_by_position(template_df).schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            *other_cols, texts = batch.columns
            for row_slice in iter_slices(texts):
                packed = encoder.encode(texts[row_slice].to_pylist())
                n_tokens = pc.divide(pc.binary_length(packed).cast(pa.int64()), 4)
                decoded = [decode(packed.to_pylist(), vocabulary)] if round_trip else []
                passthrough = [column[row_slice] for column in other_cols]
                yield pa.RecordBatch.from_arrays(
                    [*passthrough, packed, n_tokens, *decoded], schema.names
                )

    return (
        rename_by_position(input_df)
        .mapInArrow(encode, schema)
        .toDF(*template_df.columns)
    )


def detokenize(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode packed token ids. Null yields an empty string, and a truncated last id is ignored."""

    @arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch):
                packed = batch[row_slice].to_pylist()
                yield decode([ids[: len(ids) // 4 * 4] for ids in packed], vocabulary)

    return decode_ids(coalesce(token_ids, lit(b"")))

"""Byte-level BPE encoding and decoding with the ``tokenizers`` library, over Arrow batches.

Neither operation triggers a shuffle. The vocabulary is broadcast to each task, and the broadcast
size depends only on the rank file, not on the corpus.
"""

import base64
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.types import StructType
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from pipewatch.llm.frames import (
    BatchFunction,
    map_batches,
    split_batches,
    sanitized_text,
)
from pipewatch.llm.words import (
    WHITESPACE,
    sizes_to_offsets,
    from_byte_buffer,
    build_list_array,
    is_any_of,
    to_byte_buffer,
)

# Pre-tokenization pattern. BPE merges are applied to each match independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each task clears its cache of encoded chunks once it exceeds this size.
_CACHE_BYTES = 32 * 2**20
_CHUNKS_PER_CALL = 2_000

_DECODED_COLUMNS = "decoded_bytes", "decoded_text"


def bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise a code point from U+0100 up."""
    fallback_chars = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(fallback_chars)
        for c in map(chr, range(256))
    ]


@dataclass(frozen=True)
class Vocabulary:
    """Token-to-id mapping. Tokens use the ``bytes_to_unicode`` alphabet; lower ids merge first."""

    ids: dict[str, int]

    @classmethod
    def from_rank_file(cls, path: str | Path) -> "Vocabulary":
        """Load a file with one base64 token and rank per line. Requires all single-byte tokens."""
        byte_to_char = bytes_to_unicode()
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        ids = {
            "".join(byte_to_char[b] for b in base64.b64decode(token_b64)): int(rank)
            for token_b64, rank in entries
        }
        if not ids.keys() >= set(byte_to_char):
            raise ValueError(f"{path} lacks tokens for some single bytes")
        return cls(ids)

    def tokenizer(self) -> Tokenizer:
        """Build a BPE tokenizer without special tokens.

        Any two tokens whose concatenation is in the vocabulary can be merged.
        """
        merges = [
            (token[:split_idx], token[split_idx:])
            for token in sorted(self.ids, key=self.ids.get)
            for split_idx in range(1, len(token))
            if token[:split_idx] in self.ids and token[split_idx:] in self.ids
        ]
        tokenizer = Tokenizer(models.BPE(self.ids, merges, ignore_merges=True))
        regex_split = pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated")
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence([regex_split, byte_level])
        return tokenizer

    def token_bytes(self) -> pa.Array:
        """Return the raw bytes of each token, indexed by id, with nulls for unused ids."""
        char_to_byte = {char: byte for byte, char in enumerate(bytes_to_unicode())}
        bytes_by_rank = {
            rank: bytes(map(char_to_byte.get, token))
            for token, rank in self.ids.items()
        }
        return pa.array(
            [bytes_by_rank.get(rank) for rank in range(max(bytes_by_rank) + 1)],
            pa.binary(),
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, *, offsets: bool = True
) -> DataFrame:
    """Tokenize each row, replacing the ``text`` column with ``token_ids``.

    If ``offsets`` is true, ``token_starts`` and ``token_ends`` hold each token's span in code
    points (end exclusive). When a character is split across tokens, each of their spans includes it.

    Null or empty text produces no tokens, and special tokens are treated as ordinary text. Rows are
    encoded independently and are not deduplicated. Other columns are preserved unless their names
    collide with an output column.
    """
    return map_batches(*_prepare_encoding(docs, vocabulary, offsets))


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids``, adding the ``decoded_bytes`` and ``decoded_text`` columns.

    Bytes are concatenated before UTF-8 decoding, which restores characters split across tokens. If
    the ids start or end mid-character, the text contains U+FFFD but the bytes remain exact. A null
    list is treated as empty, and a null or unknown id decodes to U+FFFD.
    """
    rows = encoded_df.drop(*_DECODED_COLUMNS)
    return _decode_batches(rows, iter, rows.schema, vocabulary)


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, *, offsets: bool = True
) -> DataFrame:
    """Apply ``encode`` and then ``decode``, using one Python worker per task instead of two."""
    return _decode_batches(
        *_prepare_encoding(docs.drop(*_DECODED_COLUMNS), vocabulary, offsets),
        vocabulary,
    )


def _prepare_encoding(
    docs: DataFrame, vocabulary: Vocabulary, offsets: bool
) -> tuple[DataFrame, BatchFunction, StructType]:
    """Return the DataFrame to encode, the batch encoding function, and its output schema."""
    token_columns = (
        ["token_ids", "token_starts", "token_ends"] if offsets else ["token_ids"]
    )
    rows = docs.drop(*token_columns).withColumn("text", sanitized_text())
    token_sizes = pc.binary_length(vocabulary.token_bytes()).fill_null(0).to_numpy()
    model_bc = docs.sparkSession.sparkContext.broadcast(
        (vocabulary.tokenizer().to_str(), token_sizes)
    )

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_batches(batches, "text"):
            encoder = encoder or _Encoder(*model_bc.value)
            encoded_batch = batch
            for name, values in zip(
                token_columns, encoder.encode(batch["text"], offsets)
            ):
                encoded_batch = encoded_batch.append_column(name, values)
            yield encoded_batch.drop_columns("text")

    fields_ddl = ", ".join(f"{name} array<int>" for name in token_columns)
    return rows, encode_batches, _extend_schema(rows.drop("text").schema, fields_ddl)


def _decode_batches(
    rows: DataFrame,
    preprocess: BatchFunction,
    schema: StructType,
    vocabulary: Vocabulary,
) -> DataFrame:
    """Apply ``preprocess`` to the batches of ``rows`` and decode the result.

    ``schema`` is the output schema of ``preprocess``.
    """
    token_bytes_bc = rows.sparkSession.sparkContext.broadcast(vocabulary.token_bytes())

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(preprocess(batches), "token_ids"):
            yield batch.append_column(
                "decoded_bytes",
                _tokens_to_bytes(batch["token_ids"], token_bytes_bc.value),
            )

    decoded_df = map_batches(
        rows, decode_batches, _extend_schema(schema, "decoded_bytes binary")
    )
    decoded_text = make_valid_utf8(col("decoded_bytes").cast("string"))
    return decoded_df.withColumn("decoded_text", decoded_text)


def _extend_schema(schema: StructType, fields_ddl: str) -> StructType:
    return StructType([*schema, *StructType.fromDDL(fields_ddl)])


def _tokens_to_bytes(token_id_lists: pa.Array, token_bytes: pa.Array) -> pa.Array:
    ids = token_id_lists.flatten().fill_null(-1).to_numpy()
    masked_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(token_bytes)))
    replacement_bytes = "\N{REPLACEMENT CHARACTER}".encode()
    data, token_offsets = to_byte_buffer(
        token_bytes.take(masked_ids).fill_null(replacement_bytes)
    )
    row_offsets = sizes_to_offsets(
        pc.list_value_length(token_id_lists).fill_null(0).to_numpy()
    )
    return from_byte_buffer(data, token_offsets[row_offsets], pa.binary())


def _find_chunk_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return chunk byte offsets at text boundaries and where whitespace follows non-whitespace.

    No ``SPLIT_PATTERN`` match crosses these boundaries. Non-ASCII whitespace has a UTF-8 lead byte
    of C2, E1, E2 or E3, so a text is never split after a character with one of those lead bytes.
    """
    whitespace_indices = np.flatnonzero(is_any_of(data[3:], WHITESPACE)) + 3
    prev1, prev2, prev3 = (data[whitespace_indices - lag] for lag in (1, 2, 3))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[whitespace_indices] = np.where(
        prev1 < 0x80, prev1 > 0x20, (prev2 > 0xC2) | (prev3 > 0xE3)
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class _Encoder:
    """Per-task batch encoder that caches tokens by chunk to avoid retokenizing repeated words."""

    def __init__(self, tokenizer_json: str, token_sizes: np.ndarray):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.token_sizes = token_sizes
        self._forget()

    def encode(self, texts: pa.Array, offsets: bool) -> list[pa.ListArray]:
        data, text_offsets = to_byte_buffer(texts)
        chunks = from_byte_buffer(
            data, _find_chunk_offsets(data, text_offsets)
        ).dictionary_encode()
        ids = self._tokens(chunks.dictionary).take(chunks.indices).flatten().to_numpy()
        token_offsets = sizes_to_offsets(self.token_sizes[ids])
        columns = [ids]
        row_offsets = np.searchsorted(token_offsets, text_offsets)
        if offsets:
            char_offsets = sizes_to_offsets((data & 0xC0) != 0x80).astype(np.int32)
            row_char_starts = np.repeat(
                char_offsets[text_offsets[:-1]], np.diff(row_offsets)
            )
            columns.append(char_offsets[1:][token_offsets[:-1]] - 1 - row_char_starts)
            columns.append(char_offsets[token_offsets[1:]] - row_char_starts)
        return [build_list_array(column, row_offsets) for column in columns]

    def _forget(self) -> None:
        self.known_chunks = pa.array([], pa.string())
        self.known_tokens = pa.array([], pa.list_(pa.int32()))

    def _tokens(self, chunks: pa.Array) -> pa.ListArray:
        if self.known_chunks.nbytes + self.known_tokens.nbytes > _CACHE_BYTES:
            self._forget()
        match_indices = (
            pc.index_in(self.known_chunks, value_set=chunks).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(chunks), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        cache_misses = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.known_chunks) + np.arange(
            len(cache_misses)
        )
        batches = (
            cache_misses.slice(start, _CHUNKS_PER_CALL)
            for start in range(0, len(cache_misses), _CHUNKS_PER_CALL)
        )
        self.known_tokens = pa.concat_arrays(
            [self.known_tokens, *map(self._tokenize, batches)]
        )
        self.known_chunks = pa.concat_arrays([self.known_chunks, cache_misses])
        return self.known_tokens.take(cache_indices)

    def _tokenize(self, chunks: pa.Array) -> pa.ListArray:
        (encoding,) = self.tokenizer.encode_batch_fast(
            [chunks.to_pylist()], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.int32)
        _, chunk_offsets = to_byte_buffer(chunks)
        return build_list_array(
            ids, np.searchsorted(sizes_to_offsets(self.token_sizes[ids]), chunk_offsets)
        )

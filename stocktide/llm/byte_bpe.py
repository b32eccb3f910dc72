"""Byte-level BPE tokenization from a rank file, backed by SentencePiece.

SentencePiece merges the adjacent pair with the highest score, while rank-based BPE merges the pair
with the lowest rank. A SentencePiece model therefore encodes a pre-token identically if its pieces
are the tokens, with each byte mapped to a printable character, and its scores are the negated ranks.
"""

import base64
import struct
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from stocktide.llm.support.encoding import TOKEN_ID, ChunkEncoder
from stocktide.llm.support.workers import (
    to_buffer,
    apply_arrow_udf,
    from_buffer,
    iter_slices,
)

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Map byte b to the character U+0100 + b. SentencePiece treats none of these specially.
_BYTE_TO_CHAR = {byte: 0x100 + byte for byte in range(256)}
_BYTE_TO_CHAR_INVERSE = {char: byte for byte, char in _BYTE_TO_CHAR.items()}

# Field numbers and enum values from SentencePiece's protobuf schema.
_MODEL_PIECES = 1
_MODEL_TRAINER = 2
_MODEL_NORMALIZER = 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_TYPE = 1, 2, 3
_TRAINER_MODEL_TYPE = 3
_NORMALIZER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5
_TYPE_UNKNOWN, _TYPE_BPE = 2, 2


class ByteBpe:
    """Column functions for BPE encoding and decoding. Reads and broadcasts the rank file on init.

    The file has one line per token: its base64-encoded bytes, a space and its rank (the token ID).
    Each match of `split_pattern` is encoded independently, and there are no special tokens. The
    pattern uses Oniguruma syntax, as in a tokenizer's JSON file, where `{1,3}+` is not possessive.
    Token IDs use the binary format described in `support.encoding`.

    Both encoding and decoding treat null as empty, and long texts are never truncated. Ties between
    merges go to the leftmost. Rows are processed independently, so duplicate rows, extra columns
    and empty tables need no special handling.
    """

    def __init__(
        self, spark: SparkSession, ranks_path: str, split_pattern: str = SPLIT_PATTERN
    ) -> None:
        self._rank_file = spark.sparkContext.broadcast(Path(ranks_path).read_bytes())
        self._split_pattern = split_pattern

    def encode(self, text: Column) -> Column:
        """Encode text as packed token IDs."""

        def encode_batch(texts: pa.Array) -> pa.Array:
            return self._codec().encode(texts)

        return apply_arrow_udf(encode_batch, "binary", text)

    def decode(self, ids: Column) -> Column:
        """Decode packed token IDs to bytes. An out-of-vocabulary ID raises an error."""

        def decode_batch(packed_ids: pa.Array) -> pa.Array:
            return self._codec().decode(packed_ids)

        return apply_arrow_udf(decode_batch, "binary", ids)

    def round_trip(self, text: Column) -> Column:
        """Encode and decode in a single UDF, returning a struct of `ids` and `decoded` bytes."""

        def round_trip_batch(texts: pa.Array) -> pa.Array:
            ids = self._codec().encode(texts)
            return pa.StructArray.from_arrays(
                [ids, self._codec().decode(ids)], ["ids", "decoded"]
            )

        return apply_arrow_udf(
            round_trip_batch, "struct<ids: binary, decoded: binary>", text
        )

    def _codec(self) -> "_Codec":
        return _load_codec(self._rank_file.value, self._split_pattern)


def parse_ranks(rank_file: bytes) -> list[bytes]:
    """Return the tokens in rank order. Ranks must be contiguous from 0 and cover all 256 bytes."""
    lines = [line.split() for line in rank_file.splitlines() if line.strip()]
    tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
    if sorted(tokens) != list(range(len(lines))):
        raise ValueError("Ranks must count from 0 without gaps or repeats.")
    if len({token for token in tokens.values() if len(token) == 1}) < 256:
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes."
        )
    return [tokens[rank] for rank in range(len(lines))]


def build_sentencepiece_model(tokens: list[bytes]) -> bytes:
    """Build a serialized BPE model with ranks as token IDs and normalization disabled."""
    pieces = [
        _encode_protobuf_field(_PIECE_TEXT, _bytes_to_unicode(token).encode())
        + _encode_protobuf_field(_PIECE_SCORE, float(-rank))
        for rank, token in enumerate(tokens)
    ]
    # SentencePiece requires an <unk> piece even though the vocabulary covers every byte.
    pieces.append(
        _encode_protobuf_field(_PIECE_TEXT, b"<unk>")
        + _encode_protobuf_field(_PIECE_TYPE, _TYPE_UNKNOWN)
    )
    disabled_flags = (_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_WHITESPACES, _ESCAPE_WHITESPACES)
    normalizer = _encode_protobuf_field(_NORMALIZER_NAME, b"identity") + b"".join(
        _encode_protobuf_field(flag, 0) for flag in disabled_flags
    )
    return (
        b"".join(_encode_protobuf_field(_MODEL_PIECES, piece) for piece in pieces)
        + _encode_protobuf_field(
            _MODEL_TRAINER, _encode_protobuf_field(_TRAINER_MODEL_TYPE, _TYPE_BPE)
        )
        + _encode_protobuf_field(_MODEL_NORMALIZER, normalizer)
    )


class _Codec:
    def __init__(self, rank_file: bytes, split_pattern: str) -> None:
        tokens = parse_ranks(rank_file)
        self._model = SentencePieceProcessor(
            model_proto=build_sentencepiece_model(tokens)
        )
        pieces = self._model.id_to_piece(list(range(len(tokens))))
        self._whole = {piece: [rank] for rank, piece in enumerate(pieces)}
        self._bytes = pa.array(
            [
                piece.translate(_BYTE_TO_CHAR_INVERSE).encode("latin-1")
                for piece in pieces
            ]
        )
        # Unlike Python's regex engines, this one matches the same letters and digits as tiktoken.
        self._pre_tokens = Split(
            Regex(split_pattern), "removed", invert=True
        ).pre_tokenize_str
        self._encoder = ChunkEncoder(self._encode_chunks)

    def encode(self, texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [self._encoder(texts[rows]) for rows in iter_slices(texts)]
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [self._decode_slice(packed_ids[rows]) for rows in iter_slices(packed_ids)]
        )

    def _decode_slice(self, packed_ids: pa.Array) -> pa.Array:
        ids, offsets = to_buffer(packed_ids)
        decoded, token_offsets = to_buffer(self._bytes.take(ids.view(TOKEN_ID)))
        return from_buffer(decoded, token_offsets[offsets // TOKEN_ID.itemsize])

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        pre_tokens, chunk_ends = [], [0]
        for chunk in chunks:
            pre_tokens += [
                _bytes_to_unicode(match.encode())
                for match, _ in self._pre_tokens(chunk)
            ]
            chunk_ends.append(len(pre_tokens))
        encoded = self._model.encode(pre_tokens, num_threads=1) if pre_tokens else []
        # A pre-token in the vocabulary maps to its own ID, even if no merge sequence produces it.
        ids = [
            self._whole.get(pre_token, bpe_ids)
            for pre_token, bpe_ids in zip(pre_tokens, encoded)
        ]
        offsets = np.cumsum([0, *map(len, ids)])[chunk_ends]
        packed_ids = from_buffer(
            np.fromiter(chain.from_iterable(ids), TOKEN_ID), offsets
        )
        return packed_ids.to_numpy(False).tolist()


_load_codec = lru_cache(maxsize=1)(_Codec)


def _bytes_to_unicode(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def _encode_protobuf_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode a single field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )

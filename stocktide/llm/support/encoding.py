"""Text tokenization with caching, so that each distinct word is encoded only once.

Token ids are stored in Spark as binary columns of little-endian unsigned 32-bit integers, which is
much cheaper than numeric arrays; `unpack_token_ids` converts them to arrays.
"""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from tokenizers import Tokenizer

from stocktide.llm.support.workers import (
    to_buffer,
    apply_arrow_udf,
    from_buffer,
    get_cached_model,
)

TOKEN_ID = np.dtype("<u4")
MAX_REMEMBERED_CHUNKS = 650_000

_WORDS_PER_CALL = 200
_PROBE_TEXT = "It's 3.14, isn't it?\nYes,  of the\n\n ÜBER-café.\r\nDone... \t<a b='c'> 日本語 e.g., end. "


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name)


def pack_ids(ids: list[int]) -> bytes:
    """Serialize token ids as little-endian uint32 bytes."""
    return np.array(ids, TOKEN_ID).tobytes()


def unpack_token_ids(ids: Column) -> Column:
    """Unpack binary token ids into an array of longs. Null input gives an empty array."""

    def unpack(packed: pa.Array) -> pa.Array:
        data, byte_offsets = to_buffer(packed)
        token_offsets = (byte_offsets // TOKEN_ID.itemsize).astype(np.int32)
        return pa.ListArray.from_arrays(
            token_offsets, data.view(TOKEN_ID).astype(np.int64)
        )

    return apply_arrow_udf(unpack, "array<long>", ids)


class ChunkEncoder:
    """Encodes the distinct chunks in a batch of texts and caches the results.

    Texts are split only at byte-level pre-tokenizer boundaries. If chunking changes the token ids
    of a probe text, the encoder falls back to encoding whole texts.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]]) -> None:
        self._encode = encode
        self._known: dict[bytes, bytes] = {}
        self._may_cut = self._by_chunks(pa.array([_PROBE_TEXT])).to_pylist() == encode(
            [_PROBE_TEXT]
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Encode texts as binary token ids, treating null as empty and invalid UTF-8 as U+FFFD."""
        if self._may_cut:
            return self._by_chunks(texts)
        full_texts = from_buffer(*to_buffer(texts)).to_pylist()
        return pa.array(self._encode_bytes(full_texts), pa.binary())

    def _by_chunks(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = to_buffer(texts)
        boundaries = _chunk_offsets(data, text_offsets)
        chunks = from_buffer(data, boundaries).dictionary_encode()
        encoded = pa.array(
            self._recall(chunks.dictionary.to_numpy(False).tolist()), pa.binary()
        )
        ids, id_offsets = to_buffer(encoded.take(chunks.indices))
        return from_buffer(ids, id_offsets[np.searchsorted(boundaries, text_offsets)])

    def _recall(self, chunks: list[bytes]) -> list[bytes]:
        cache = self._known
        if len(cache) > MAX_REMEMBERED_CHUNKS:
            cache.clear()
        misses = [chunk for chunk in chunks if chunk not in cache]
        cache.update(zip(misses, self._encode_bytes(misses), strict=True))
        return [cache[chunk] for chunk in chunks]

    def _encode_bytes(self, texts: list[bytes]) -> list[bytes]:
        return self._encode([text.decode(errors="replace") for text in texts])


def _chunk_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find split offsets between a visible character and space/LF, or a letter and period/comma."""
    # All non-ASCII whitespace starts with byte C2 (two-byte sequence) or E1 to E3 (three-byte).
    is_visible = data > ord(" ")
    is_visible[1:] &= data[:-1] != 0xC2
    is_visible[2:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    lowercased = data | 0x20
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    is_space_or_lf = (data == ord(" ")) | (data == ord("\n"))
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[1:-1] = (is_visible[:-1] & is_space_or_lf[1:]) | (
        is_letter[:-1] & is_punctuation[1:]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class Vocabulary:
    """Wrapper around a `tokenizers.Tokenizer` that neither adds nor recognises special tokens."""

    def __init__(self, tokenizer_json: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocab_size = max(tokenizer.get_vocab().values()) + 1
        self.spellings = [
            tokenizer.decode([token_id]) for token_id in range(vocab_size)
        ]
        self._word_end = getattr(tokenizer.model, "end_of_word_suffix", None)
        if self._word_end:
            self.spellings = [
                text.replace(self._word_end, " ") for text in self.spellings
            ]
        has_affix = str.endswith if self._word_end else str.startswith
        self._marks_word = np.array([has_affix(text, " ") for text in self.spellings])
        self.encode = ChunkEncoder(self._encode_chunks)

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        words = [chunk for chunk in chunks if chunk[:1] == " " and chunk[1:].isalpha()]
        encoded = {}
        for start in range(0, len(words), _WORDS_PER_CALL):
            encoded.update(
                self._encode_together(words[start : start + _WORDS_PER_CALL])
            )
        return [encoded.get(chunk) or pack_ids(self._ids(chunk)) for chunk in chunks]

    def _encode_together(self, words: list[str]) -> dict[str, bytes]:
        """Encode words in one call (2x faster). Return {} unless tokens mark each word boundary."""
        ids = np.array(self._ids("".join(words)), TOKEN_ID)
        boundaries = np.flatnonzero(self._marks_word[ids])
        if len(boundaries) != len(words):
            return {}
        offsets = (
            np.append(0, boundaries + 1)
            if self._word_end
            else np.append(boundaries, len(ids))
        )
        return dict(zip(words, from_buffer(ids, offsets).to_numpy(False)))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def load_vocabulary(tokenizer_json: str) -> Vocabulary:
    """Load a tokenizer from its JSON definition, cached across tasks in each Python worker."""
    return get_cached_model(Vocabulary, tokenizer_json)

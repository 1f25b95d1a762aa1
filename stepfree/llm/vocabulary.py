"""Batch text encoder and decoder built from a byte-level BPE tokenizer file."""

import json
import os
import re
import string
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from stepfree.llm.batches import (
    WorkerCached,
    binary_array,
    get_string_buffers,
    sizes_to_offsets,
)
from stepfree.llm.bpe import MergeTransducer, StreamingDetokenizer

# Encoder cache limits: the number of chunks and the maximum size of a cached chunk in bytes.
CACHE_CHUNKS = 250_000
CACHE_CHUNK_BYTES = 48

_FEED_BYTES = 2**16
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
# UTF-8 lead bytes of all Unicode whitespace, plus the ASCII control characters.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes text to the same ids as the ``tokenizers`` library, without adding special tokens.

    The library only normalizes and pre-tokenizes; a ``MergeTransducer`` applies the BPE merges.
    Texts are first split into roughly word-sized chunks. No token spans a chunk boundary, provided
    the tokenizer splits on whitespace and punctuation. Each distinct chunk is encoded once.
    """

    def __init__(self, file_content: bytes):
        config = json.loads(file_content)
        model = config["model"]
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self.transducer = MergeTransducer(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        )
        self._to_bytes = str.maketrans(_build_byte_alphabet())
        alphabet = sorted(_build_byte_alphabet(), key=_build_byte_alphabet().get)
        self._inner = np.array([vocab[char] for char in alphabet])
        self._final = np.array([vocab[char + word_suffix] for char in alphabet])

        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        added_pattern = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._around_added = re.compile(f"({added_pattern or '(?!)'})")
        self.last_id = max([*vocab.values(), *self._added.values()])

        tokenizer = Tokenizer.from_buffer(file_content)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        (probe,) = self._words(" Ab")
        self._lowers = probe.islower()
        self._keeps_blank = probe.startswith(b" ")

        self._starts_word = ~_byte_mask(
            [*_WHITESPACE_LEAD_BYTES, *(t.encode()[0] for t in self._added)]
        )
        self._is_mark = _byte_mask(
            map(ord, set(string.punctuation).difference(*self._added))
        )
        self._is_letter = _byte_mask(string.ascii_letters.encode())
        self._cache: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        offsets, data = get_string_buffers(texts)
        boundaries = self._cuts(offsets, data)
        chunks = binary_array(boundaries, data).dictionary_encode()
        packed = self._recall(_to_python_list(chunks.dictionary))
        id_offsets, ids = get_string_buffers(packed.take(chunks.indices))
        id_offsets = id_offsets[np.searchsorted(boundaries, offsets)] // 4
        return pa.ListArray.from_arrays(id_offsets.astype(np.int32), ids.view(np.int32))

    def _cuts(self, offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Return the byte offsets of the chunk boundaries.

        Boundaries fall at the start and end of each text, before the space or newline preceding a
        word, and between a letter and punctuation.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        space_indices = np.flatnonzero(
            (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
        )
        is_boundary[space_indices] = self._starts_word[data[space_indices + 1]]
        is_boundary[offsets - 1] = False  # Trailing whitespace never starts a word
        punct_indices = np.flatnonzero(self._is_mark[data])
        is_boundary[punct_indices] = self._is_letter[data[punct_indices - 1]]
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _recall(self, chunks: list[bytes]) -> pa.Array:
        """Return each chunk's token ids as packed int32 values, encoding only cache misses."""
        if len(self._cache) >= CACHE_CHUNKS:
            # Evict the newest entries, since frequent chunks tend to be cached first.
            while len(self._cache) > CACHE_CHUNKS * 3 // 4:
                self._cache.popitem()
        cached = pa.array(list(map(self._cache.get, chunks)), pa.large_binary())
        misses = pa.array(chunks, pa.large_binary()).filter(cached.is_null())
        encoded = self._encode_chunks(misses.cast(pa.large_string()))
        is_cacheable = pc.less_equal(pc.binary_length(misses), CACHE_CHUNK_BYTES)
        self._cache.update(
            zip(
                _to_python_list(misses.filter(is_cacheable)),
                _to_python_list(encoded.filter(is_cacheable)),
            )
        )
        return pc.replace_with_mask(cached, cached.is_null(), encoded)

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Encode chunks, bypassing ``tokenizers`` for the common case of a single plain word."""
        is_plain = pc.match_substring_regex(chunks, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        plain = chunks.filter(is_plain)
        plain = pc.utf8_lower(plain) if self._lowers else plain
        plain = plain if self._keeps_blank else pc.ascii_ltrim(plain, " ")
        pretokenized = [
            self._words(chunk) for chunk in _to_python_list(chunks.filter(~is_plain))
        ]
        other_words = list(chain.from_iterable(pretokenized))
        added_ids = {
            len(plain) + i: word
            for i, word in enumerate(other_words)
            if isinstance(word, int)
        }
        other_words = pa.array(
            [b"?" if isinstance(word, int) else word for word in other_words],
            pa.large_binary(),
        )

        offsets, data = get_string_buffers(
            pa.concat_arrays([plain.cast(pa.large_binary()), other_words])
        )
        symbols = self._inner[data]
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._final[data[last_indices]]
        symbols[last_indices[list(added_ids)]] = list(added_ids.values())
        ids, offsets = self.transducer.tokens_of_words(symbols, offsets)
        chunk_offsets = sizes_to_offsets(
            np.array([1] * len(plain) + [len(words) for words in pretokenized], int)
        )
        packed = binary_array(4 * offsets[chunk_offsets], ids.astype(np.int32))
        return packed.take(np.argsort(np.argsort(~is_plain, kind="stable")))

    def _words(self, chunk: str) -> list[bytes | int]:
        """Pre-tokenize a chunk, returning bytes for each word and an id for each special token."""
        words = []
        for part in self._around_added.split(chunk):
            if part in self._added:
                words.append(self._added[part])
                continue
            normalized = (
                part
                if self._normalizer is None
                else self._normalizer.normalize_str(part)
            )
            pretokenized = self._splitter.pre_tokenize_str(normalized)
            words += [
                word.translate(self._to_bytes).encode("latin-1")
                for word, _ in pretokenized
            ]
        return words


class Decoder:
    """Decodes token ids to text. Special tokens are kept; null and unknown ids are skipped.

    If the file defines no decoder, the raw token strings are joined with spaces, as in the
    ``tokenizers`` library. ``readable`` forces byte-level decoding, with a space after each word.
    """

    def __init__(self, file_content: bytes, readable: bool = False):
        config = json.loads(file_content)
        model = config["model"]
        vocab = model["vocab"] | {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        as_bytes = readable or config["decoder"] is not None
        self._separator = b"" if as_bytes else b" "
        word_suffix = model.get("end_of_word_suffix") or ""
        char_to_byte = _build_byte_alphabet()
        token_bytes = [b""] * (max(vocab.values()) + 2)
        for token, token_id in vocab.items():
            stem = token.removesuffix(word_suffix)
            if as_bytes and all(char in char_to_byte for char in stem):
                token_bytes[token_id] = bytes(map(char_to_byte.get, stem)) + b" " * (
                    stem != token
                )
            else:
                token_bytes[token_id] = self._separator + token.encode()
        self._spellings = pa.array(token_bytes, pa.large_binary())

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids. A null list decodes to an empty string."""
        unknown_id = len(self._spellings) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        offsets, data = get_string_buffers(self._spellings.take(ids))
        bounds = offsets[
            sizes_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ]
        texts = [
            "".join(self._stream(data[start:stop]))
            for start, stop in zip(bounds, bounds[1:])
        ]
        return pa.array(texts, pa.string())

    def _stream(self, data: np.ndarray) -> Iterator[str]:
        detokenizer = StreamingDetokenizer(self._separator)
        for start in range(0, len(data), _FEED_BYTES):
            yield detokenizer.feed(data[start : start + _FEED_BYTES].tobytes())
        yield detokenizer.finish()


def shared_encoder(spark: SparkSession, path: str) -> WorkerCached[Encoder]:
    """Read the tokenizer file on the driver so each worker can build its own encoder from it."""
    return WorkerCached(spark, partial(Encoder, Path(path).read_bytes()))


def shared_decoder(
    spark: SparkSession, path: str, readable: bool
) -> WorkerCached[Decoder]:
    return WorkerCached(spark, partial(Decoder, Path(path).read_bytes(), readable))


def _build_byte_alphabet() -> dict[str, int]:
    """Map BPE alphabet characters to bytes. Non-printable bytes use code points from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): b for i, b in enumerate(non_printable)
    }


def _byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


def _to_python_list(strings: pa.Array) -> list:
    """Convert to a Python list, several times faster than ``to_pylist``."""
    return strings.to_numpy(zero_copy_only=False).tolist()

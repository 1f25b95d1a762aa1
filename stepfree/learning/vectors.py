"""Arrow and NumPy helpers that vectorize text on executors, one batch at a time.

A word is a lowercase run of two or more letters, digits or underscores. A term is a unigram or a
space-separated bigram. Within a batch, words get 1-based IDs and each term is encoded as two IDs
packed into one integer, so bigrams need not be built as strings. This is several times faster
than Spark's regular expressions and array functions.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text processed at once, which bounds memory usage per task.
_BYTES_PER_SLICE = 4 * 2**20

# Entries multiplied per block, sized so that the gathered rows fit in the CPU cache.
_ENTRIES_PER_BLOCK = 4096

_SEPARATORS_TO_SPACES = np.array(
    [
        code if code > 127 or chr(code).isalnum() or chr(code) == "_" else 32
        for code in range(256)
    ],
    np.uint8,
)
_LOW_32_BITS_MASK = 2**32 - 1


class SparseEntries(NamedTuple):
    """The non-zero entries of a sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def slice_batches(
    batches: Iterable[pa.Array | pa.RecordBatch], max_bytes: int = _BYTES_PER_SLICE
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Split string arrays, or record batches with a ``text`` column, into smaller slices.

    Each slice holds at most ``max_bytes`` of text, or a single oversized row.
    """
    for batch in batches:
        texts = batch["text"] if isinstance(batch, pa.RecordBatch) else batch
        offsets = np.append(
            0, np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
        )
        start = 0
        while start < len(batch):
            end = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1,
            )
            yield batch.slice(start, end - start)
            start = end


def as_lists(
    num_rows: int, rows: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Group entries into ``num_rows`` lists of structs. ``rows`` must be in ascending order."""
    entries = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(num_rows + 1)), entries
    )


def count_terms(texts: pa.Array) -> tuple[pa.Array, SparseEntries]:
    """Return the distinct terms in ``texts`` and a sparse document-term count matrix."""
    rows, words = _words(texts)
    encoded_words = pc.dictionary_encode(words)
    rows, codes = _term_codes(rows, encoded_words.indices)
    encoded_terms = pc.dictionary_encode(codes)
    codes = encoded_terms.dictionary.to_numpy()
    id_to_word = pa.concat_arrays([pa.nulls(1, words.type), encoded_words.dictionary])
    term_words = id_to_word.take(codes >> 32), id_to_word.take(
        codes & _LOW_32_BITS_MASK
    )
    terms = pc.binary_join_element_wise(*term_words, " ", null_handling="skip")
    return terms, _count_entries(rows, encoded_terms.indices.to_numpy())


class TermIndex(NamedTuple):
    """A vocabulary index for converting texts to TF-IDF vectors."""

    terms: pa.Array
    idf: np.ndarray
    words: pa.Array
    codes: pa.Array

    @classmethod
    def of(cls, vocabulary: pa.Table) -> "TermIndex":
        """Build an index from ``(term, idf)`` rows. Row positions become the feature indices."""
        terms = vocabulary["term"].combine_chunks()
        term_words = pc.split_pattern(terms, " ", max_splits=1)
        encoded_words = pc.dictionary_encode(term_words.flatten())
        word_ids = np.append(encoded_words.indices.to_numpy().astype(np.int64) + 1, 0)
        offsets = term_words.offsets.to_numpy()
        second_word_ids = np.where(np.diff(offsets) == 2, word_ids[offsets[:-1] + 1], 0)
        codes = pa.array(word_ids[offsets[:-1]] << 32 | second_word_ids)
        return cls(terms, vocabulary["idf"].to_numpy(), encoded_words.dictionary, codes)

    def counts(self, texts: pa.Array) -> SparseEntries:
        """Count the occurrences of each vocabulary term in each text."""
        rows, words = _words(texts)
        rows, codes = _term_codes(
            rows, pc.index_in(words, self.words).fill_null(len(self.words))
        )
        columns = pc.index_in(codes, self.codes).fill_null(-1).to_numpy()
        return _count_entries(rows[columns >= 0], columns[columns >= 0])

    def vectors(self, texts: pa.Array) -> SparseEntries:
        """Return an L2-normalized TF-IDF row per text; empty if it has no in-vocabulary terms."""
        rows, columns, counts = self.counts(texts)
        values = counts * self.idf[columns]
        return SparseEntries(
            rows, columns, values / np.sqrt(np.bincount(rows, values * values))[rows]
        )


class SparseMatrix:
    """A sparse matrix with rows bucketed by length for sparse-dense multiplication."""

    def __init__(self, entries: SparseEntries, num_rows: int):
        order = np.argsort(entries.rows, kind="stable")
        columns = np.append(entries.columns[order], 0).astype(np.int32)
        values = np.append(entries.values[order], 0).astype(entries.values.dtype)
        lengths = np.bincount(entries.rows, minlength=num_rows)
        starts = np.cumsum(lengths) - lengths
        # Rounding each length up to three significant bits limits padding to 25% per row.
        granularity = 1 << np.maximum(np.frexp(lengths)[1] - 3, 0)
        widths = -(-lengths // granularity) * granularity
        self.height = num_rows
        self.groups = []
        for width in np.unique(widths[widths > 0]):
            rows = np.flatnonzero(widths == width)
            offsets = np.arange(width)
            indices = np.where(
                offsets < lengths[rows, None], starts[rows, None] + offsets, -1
            )
            self.groups.append((rows, columns[indices], values[indices]))

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Return the matrix product with ``dense``. Each row is independent of the other rows."""
        product = np.zeros((self.height, dense.shape[1]))
        for rows, columns, values in self.groups:
            block_size = max(1, _ENTRIES_PER_BLOCK // columns.shape[1])
            for start in range(0, len(rows), block_size):
                block = slice(start, start + block_size)
                gathered = dense.take(columns[block], axis=0).astype(
                    np.float64, copy=False
                )
                product[rows[block]] = np.einsum("re,rek->rk", values[block], gathered)
        return product

    def add_times(self, dense: np.ndarray, out: np.ndarray) -> None:
        """Add the matrix product with ``dense`` to ``out`` in place.

        Faster than ``times``, but precision is limited by the input dtypes.
        """
        for rows, columns, values in self.groups:
            block_size = max(1, _ENTRIES_PER_BLOCK // 4 // columns.shape[1])
            for start in range(0, len(rows), block_size):
                block = slice(start, start + block_size)
                out[rows[block]] += (
                    values[block, None] @ dense.take(columns[block], axis=0)
                )[:, 0]


def _words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Tokenize ``texts`` into parallel arrays of row indices and words, preserving order."""
    lowered = _lowercase(texts.fill_null(""))
    # Replace ASCII separators using a byte lookup table to reduce work for the slower regex.
    _, offsets, data = lowered.buffers()
    translated = pa.py_buffer(_SEPARATORS_TO_SPACES[np.frombuffer(data, np.uint8)])
    normalized = pa.Array.from_buffers(
        lowered.type, len(lowered), [None, offsets, translated]
    )
    normalized = pc.replace_substring_regex(normalized, r"[^\pL\pN_ ]", " ")
    tokens = pc.ascii_split_whitespace(normalized)
    is_word = pc.greater(pc.utf8_length(tokens.flatten()), 1)
    return pc.list_parent_indices(tokens).filter(
        is_word
    ).to_numpy(), tokens.flatten().filter(is_word)


def _lowercase(texts: pa.Array) -> pa.Array:
    """Lowercase texts, falling back to Python for those containing U+0130 or U+03A3.

    Arrow's one-to-one case mapping is correct for all other characters.
    """
    is_special = pc.match_substring_regex(texts, "[İΣ]")
    if not is_special.true_count:
        return pc.utf8_lower(texts)
    fallback = pa.array(
        [text.lower() for text in texts.filter(is_special).to_pylist()], texts.type
    )
    return pc.replace_with_mask(pc.utf8_lower(texts), is_special, fallback)


def _term_codes(
    rows: np.ndarray, word_indices: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    word_ids = word_indices.to_numpy().astype(np.int64) + 1
    same_text = rows[:-1] == rows[1:]
    bigrams = (word_ids[:-1] << 32 | word_ids[1:])[same_text]
    return np.concatenate([rows, rows[1:][same_text]]), np.concatenate(
        [word_ids << 32, bigrams]
    )


def _count_entries(rows: np.ndarray, columns: np.ndarray) -> SparseEntries:
    packed_indices, counts = np.unique(rows << 32 | columns, return_counts=True)
    return SparseEntries(
        packed_indices >> 32, packed_indices & _LOW_32_BITS_MASK, counts
    )

"""A fastText-style text classifier on averaged subword embeddings (Joulin et al., 2017).

Words, word bigrams and character n-grams are hashed to rows of an embedding table. A text is
represented by the mean of its rows and classified by a linear softmax layer. Both are trained
jointly by stochastic gradient descent on a bounded sample. Model size is independent of the corpus.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepfree.llm.batches import (
    Words,
    train_on_executor,
    sizes_to_offsets,
    concat_ranges,
    mix_hashes,
    slice_by_size,
    segment_sums,
)
from stepfree.llm.documents import sample_by_hash, sanitize_text
from stepfree.storage import materialize

# Two embedding rows are reserved: one for padding (no feature), and one shared by all bigrams that
# repeat a word, so that repetition is recognised even for words never repeated in training.
_NOTHING, _SAME_WORD_TWICE, _RESERVED = 0, 1, 2
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SubwordOptions:
    """Model and training hyperparameters.

    Training uses at most ``max_examples`` whole texts, totalling at most ``max_example_bytes``.
    """

    buckets: int = 2**18
    dimensions: int = 8
    gram_sizes: tuple[int, ...] = (2, 3, 4)
    word_pairs: bool = True
    steps: int = 30_000
    embedding_rate: float = 30.0
    output_rate: float = 0.05
    max_examples: int = 8_000
    max_example_bytes: int = 32 * 2**20
    seed: int = 1


class _Features:
    """Hashed features for a batch of texts, stored as row indices into the embedding table."""

    def __init__(self, texts: pa.Array, options: SubwordOptions):
        self._buckets = options.buckets
        self.words = Words.of(texts)
        hashes = self.words.hashes()
        self.word_rows = self._rows(hashes)
        self.gram_rows, self.gram_offsets = self._grams(options.gram_sizes)
        self.pair_rows = self._pairs(hashes) if options.word_pairs else None

    def means(self, table: np.ndarray) -> np.ndarray:
        """Return the mean of each text's rows in ``table``, or zeros for a text with no words."""

        def sum_per_text(column: np.ndarray) -> np.ndarray:
            ngram_sums = sum(column.take(rows) for rows in self.gram_rows)
            word_sums = column.take(self.word_rows) + segment_sums(
                ngram_sums, self.gram_offsets
            )
            token_sums = word_sums.take(self.words.sequence)
            if self.pair_rows is not None:
                token_sums += column.take(self.pair_rows)
            return segment_sums(token_sums, self.words.offsets)

        counts = sum_per_text((np.arange(len(table)) != _NOTHING).astype(table.dtype))
        return np.stack(
            [sum_per_text(column) / np.maximum(counts, 1) for column in table.T.copy()],
            axis=1,
        )

    def bags(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct embedding row indices and their weights in the mean."""
        for start, stop in zip(self.words.offsets, self.words.offsets[1:]):
            word_ids = self.words.sequence[start:stop]
            word_starts = self.gram_offsets[word_ids]
            char_indices = concat_ranges(
                word_starts, self.gram_offsets[word_ids + 1] - word_starts
            )
            features = [
                self.word_rows[word_ids],
                *(rows[char_indices] for rows in self.gram_rows),
            ]
            if self.pair_rows is not None:
                features.append(self.pair_rows[start:stop])
            features = np.concatenate(features)
            rows, counts = np.unique(features[features != _NOTHING], return_counts=True)
            yield rows, (counts / max(counts.sum(), 1)).astype(np.float32)

    def _rows(self, hashes: np.ndarray) -> np.ndarray:
        bucket_ids = (hashes >> 32) * np.uint64(self._buckets - _RESERVED) >> 32
        return bucket_ids.astype(np.int32) + _RESERVED

    def _grams(self, sizes: tuple[int, ...]) -> tuple[list[np.ndarray], np.ndarray]:
        """Hash the n-grams starting at each character of the space-padded words.

        Return one array of row indices per n-gram size, and the character offsets of the words.
        """
        words = self.words.distinct
        padded = "".join(f" {word} " for word in words.to_numpy(zero_copy_only=False))
        code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
        lengths = pc.utf8_length(words).to_numpy() + 2
        offsets = sizes_to_offsets(lengths)
        remaining_chars = np.repeat(offsets[1:], lengths) - np.arange(len(code_points))
        hashes = np.ones(len(code_points), np.uint64)
        rows = []
        for size in range(1, max(sizes) + 1):
            hashes = (hashes + np.roll(code_points, 1 - size)) * _MULTIPLIER
            hashes ^= hashes >> 29
            if size in sizes:
                rows.append(
                    np.where(remaining_chars >= size, self._rows(hashes), _NOTHING)
                )
        return rows, offsets

    def _pairs(self, hashes: np.ndarray) -> np.ndarray:
        """Return the row index of the bigram starting at each word. Bigrams never cross texts."""
        first = hashes[self.words.sequence]
        second = np.roll(first, -1)
        rows = np.where(
            first == second, _SAME_WORD_TWICE, self._rows(mix_hashes(first) + second)
        )
        ends = self.words.offsets[1:]
        rows[ends[ends > 0] - 1] = _NOTHING
        return rows


@dataclass(frozen=True)
class SubwordModel:
    options: SubwordOptions
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    trained_rows: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        targets: np.ndarray,
        num_classes: int,
        options: SubwordOptions,
    ) -> "SubwordModel":
        """Minimise cross-entropy with per-example SGD, decaying the learning rate linearly to zero.

        With no examples, the model predicts equal probabilities for all classes.
        """
        rng = np.random.default_rng(options.seed)
        embeddings = np.zeros((options.buckets, options.dimensions), np.float32)
        output = rng.normal(
            0, options.dimensions**-0.5, (options.dimensions, num_classes)
        )
        output = output.astype(np.float32)
        bias = np.zeros(num_classes, np.float32)
        trained_rows = np.zeros(options.buckets, bool)
        bags = [
            bag
            for batch in _split_into_batches(texts)
            for bag in _Features(batch, options).bags()
        ]
        order = np.resize(rng.permutation(len(bags)), options.steps if bags else 0)
        # Viewing each row as a single element makes writing rows back several times faster.
        row_view = embeddings.view(f"V{embeddings.strides[0]}").ravel()
        for step, example_index in enumerate(order):
            rows, weights = bags[example_index]
            decay = 1 - step / len(order)
            vectors = embeddings.take(rows, axis=0)
            mean = weights @ vectors
            error = softmax(mean @ output + bias)
            error[targets[example_index]] -= 1
            vectors -= (
                weights[:, None]
                @ (decay * options.embedding_rate * (output @ error))[None]
            )
            row_view.put(rows, vectors.view(row_view.dtype))
            output -= (
                decay
                * options.output_rate
                * np.outer(mean, error)
                / max(1, mean @ mean)
            )
            bias -= decay * options.output_rate * error
            trained_rows[rows] = True
        return cls(options, embeddings, output, bias, trained_rows)

    def arrays(self) -> tuple[np.ndarray, ...]:
        """Return the learned arrays in field order."""
        return self.embeddings, self.output, self.bias, self.trained_rows

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's class logits and the fraction of its features seen in training.

        The output layer is linear, so it is applied to the embedding table before averaging.
        """
        table = np.column_stack([self.embeddings @ self.output, self.trained_rows])
        means = [
            _Features(batch, self.options).means(table)
            for batch in _split_into_batches(texts)
        ]
        means = np.concatenate([np.empty((0, table.shape[1])), *means])
        return means[:, :-1] + self.bias, means[:, -1]


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def sample_examples(labelled_docs: DataFrame, options: SubwordOptions) -> DataFrame:
    """Sample distinct (``text``, ``label``) rows, independently of row order and partitioning.

    Rows are selected in hash order, subject to the row and byte limits. Texts are never truncated.
    """
    examples = labelled_docs.select(sanitize_text().alias("text"), "label").filter(
        F.isnotnull("label")
    )
    examples = examples.withColumn(
        "draw", F.xxhash64("text", "label", F.lit(options.seed))
    )
    sizes = examples.select("draw", F.octet_length("text").alias("size")).distinct()
    selected_hashes = []
    remaining_bytes = options.max_example_bytes
    candidates = sample_by_hash(
        materialize(sizes, "sizes"), F.col("draw"), options.max_examples
    )
    for row_hash, size in candidates.collect():
        if size <= remaining_bytes:
            selected_hashes.append(row_hash)
            remaining_bytes -= size
    sample_keys = examples.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(selected_hashes, pa.int64())})
    )
    return examples.join(F.broadcast(sample_keys), "draw", "left_semi").distinct()


def train_on_sample[T](
    labelled_docs: DataFrame,
    options: SubwordOptions,
    train_fn: Callable[[pa.Array, list], T],
) -> T:
    """Train on an executor using the texts and labels from ``sample_examples``, in hash order."""

    def sort_and_train(sample: pa.Table) -> T:
        sample = sample.sort_by("draw")
        return train_fn(sample["text"].combine_chunks(), sample["label"].to_pylist())

    return train_on_executor(sample_examples(labelled_docs, options), sort_and_train)


def _split_into_batches(texts: pa.Array) -> Iterator[pa.Array]:
    return (texts[chunk] for chunk in slice_by_size(pc.binary_length(texts).to_numpy()))

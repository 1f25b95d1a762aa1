"""Helpers for processing text with NumPy and Arrow on executors, in batches of a few megabytes."""

import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stepfree.llm.documents import sanitize_text

SLICE_BYTES = 2 * 2**20


class WorkerCached[T]:
    """A bounded-size object, lazily initialized once per Python worker and cached across tasks."""

    def __init__(self, spark: SparkSession, make: Callable[[], T]):
        self._box = spark.sparkContext.broadcast({"make": _serialize(make)})

    @property
    def value(self) -> T:
        cache = self._box.value
        if "value" not in cache:
            cache["value"] = _deserialize(cache["make"])()
        return cache["value"]


def train_on_executor[T](sample: DataFrame, train: Callable[[pa.Table], T]) -> T:
    """Run ``train``, which must return plain data, on a sample of bounded size.

    Training runs on an executor, so the driver needs no memory for the sample or its features.
    """
    empty_table = to_arrow_schema(sample.schema).empty_table()

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if buffered := list(batches):
            yield pa.record_batch(
                {"learned": [_serialize(train(pa.Table.from_batches(buffered)))]}
            )

    results = (
        sample.repartition(1).mapInArrow(train_partition, "learned binary").collect()
    )
    return _deserialize(results[0].learned) if results else train(empty_table)


def apply_text_udf(
    batch_fn: Callable[[pa.Array], Sequence], schema: str, text: Column | str = "text"
) -> Column:
    """Apply ``batch_fn`` as an Arrow UDF that returns one struct per text.

    ``batch_fn`` receives an array of complete, non-null texts and returns one array per field.
    """
    return_type = StructType.fromDDL(schema)

    @F.arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_size(pc.binary_length(texts).to_numpy()):
                yield pa.StructArray.from_arrays(
                    batch_fn(texts[row_slice]), return_type.names
                )

    return process_batches(sanitize_text(text))


def slice_by_size(sizes: np.ndarray, max_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices with total size at most ``max_size``; oversized rows get their own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets and the data buffer of an Arrow string array."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from ``offsets`` and ``data``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values`` delimited by ``offsets``. Empty segments sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty])
    return sums


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit integers."""
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> 27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> 31)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts, so each distinct word is processed only once.

    Text ``i`` consists of ``distinct[sequence[offsets[i]:offsets[i + 1]]]``.
    """

    distinct: pa.Array
    sequence: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize ``texts`` on ASCII whitespace."""
        word_lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
        encoded = word_lists.flatten().dictionary_encode()
        sequence = encoded.indices.to_numpy()
        offsets = sizes_to_offsets(pc.list_value_length(word_lists).to_numpy())
        # Splitting a blank text yields one empty token, which must be removed.
        empty_indices = np.flatnonzero(
            sequence == pc.index(encoded.dictionary, "").as_py()
        )
        offsets -= np.searchsorted(empty_indices, offsets)
        return cls(encoded.dictionary, np.delete(sequence, empty_indices), offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        word_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )


def _serialize(value: object) -> bytes:
    return zlib.compress(cloudpickle.dumps(value), 1)


def _deserialize(payload: bytes):
    return cloudpickle.loads(zlib.decompress(payload))

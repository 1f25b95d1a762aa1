"""Pack documents into training sequences that each follow the target source mixture.

Each source's documents are queued in a seeded random order. Deficit round-robin allocates a token
range of each queue to each sequence, and documents are split at the range boundaries.
Planning uses only token counts, and no step collects an entire source into one task.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stepfree.llm.batches import (
    binary_array,
    get_string_buffers,
    sizes_to_offsets,
    slice_by_size,
    apply_text_udf,
)
from stepfree.llm.documents import document_key, with_struct_fields
from stepfree.llm.mixture import Mixture
from stepfree.llm.vocabulary import shared_encoder
from stepfree.storage import materialize

RUN_WINDOWS = 1024
_QUEUE_SECTION_BITS = 12
_CELL_TOKENS = 1024
_PIECES_SCHEMA = """doc_id long, source string, doc_tokens long, start long, length long, sequence_id long,
    offset long, ids binary"""


@dataclass(frozen=True)
class PackingOptions:
    """Sequence packing settings.

    ``weights`` gives the target token proportions by source; unlisted sources have weight 1.
    Without weights, each source gets its share of the corpus, the only mixture that can be
    sustained through the last sequence. Up to ``max_queues`` sources get a dedicated queue, listed
    sources first and then the largest. The rest share one extra queue with their combined weight.
    """

    end_id: int
    window: int = 2048
    weights: Mapping[str, float] | None = None
    max_queues: int = 64
    seed: int = 1


def pack(docs: DataFrame, tokenizer_path: str, options: PackingOptions) -> DataFrame:
    """Split documents into pieces and assign each a ``sequence_id`` and an ``offset`` within it.

    ``doc_tokens`` counts a document's tokens plus the trailing ``end_id``. A piece holds ``length``
    tokens beginning at ``start``, encoded in ``ids`` as little-endian uint32. All sequences except
    the last are full, and the result is independent of the input partitioning.

    Null text is treated as empty, a null ``source`` is a separate source, and a null ``doc_id`` is
    passed through. Duplicate rows are packed once per occurrence. Other columns are ignored.
    """
    tokenized = materialize(_tokenize(docs, tokenizer_path, options), "tokens")
    sources, mixture = _build_queues(tokenized, options)
    positions = _queue_positions(tokenized, sources)
    plan = materialize(
        _plan_pieces(positions, _allocate_queue_ranges(docs.sparkSession, mixture)),
        "pieces",
    )

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_size(4 * batch["doc_tokens"].to_numpy()):
                yield _split_into_pieces(batch[chunk])

    planned_docs = tokenized.join(plan, "row").select(
        "doc_id", "source", "doc_tokens", "pieces", "ids"
    )
    return planned_docs.mapInArrow(split_batches, _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, ``ids`` and its pieces' start ``offsets``.

    ``ids`` is padded to ``window`` tokens unless the sequence length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(
            F.collect_list(F.struct("offset", F.hex("ids").alias("ids")))
        ).alias("pieces"),
    )
    padded_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(window)
        .cast("int")
    )
    ids = F.rpad(
        F.unhex(F.array_join("pieces.ids", "")),
        4 * padded_length,
        F.lit(pad_id.to_bytes(4, "little")),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        ids.alias("ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _tokenize(
    docs: DataFrame, tokenizer_path: str, options: PackingOptions
) -> DataFrame:
    """Tokenize each row into ``ids``, using two bytes per token if the vocabulary fits."""
    encoder = shared_encoder(docs.sparkSession, tokenizer_path)

    def encode(texts: pa.Array) -> list:
        id_type = np.dtype(
            "<u2" if max(encoder.value.last_id, options.end_id) < 2**16 else "<u4"
        )
        token_lists = encoder.value.encode(texts)
        offsets = token_lists.offsets.to_numpy()
        ids = np.insert(
            token_lists.values.to_numpy().astype(id_type), offsets[1:], options.end_id
        )
        sizes = np.diff(offsets).astype(np.int64) + 1
        return [
            sizes,
            binary_array(sizes_to_offsets(sizes) * id_type.itemsize, ids).cast(
                pa.binary()
            ),
        ]

    rows = docs.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        F.xxhash64(document_key(), "source", F.lit(options.seed)).alias("turn"),
        "text",
    )
    encoded = with_struct_fields(
        rows, apply_text_udf(encode, "doc_tokens long, ids binary")
    ).drop("text")
    return encoded.withColumn("row", F.monotonically_increasing_id())


def _build_queues(
    tokenized: DataFrame, options: PackingOptions
) -> tuple[list[str | None], Mixture]:
    """Return the sources with dedicated queues and the mixture over dedicated and shared queues."""
    source_weights = options.weights or {}
    source_sizes = tokenized.groupBy("source").agg(F.sum("doc_tokens").alias("tokens"))
    has_weight = F.col("source").isin(list(source_weights)).eqNullSafe(True)
    top_sources = source_sizes.orderBy(
        has_weight.desc(), F.desc("tokens"), "source"
    ).take(options.max_queues)
    token_counts = [row.tokens for row in top_sources]
    weights = [source_weights.get(row.source, 1) for row in top_sources]
    if len(top_sources) == options.max_queues:
        n_sources, total_tokens = source_sizes.agg(
            F.count("*"), F.sum("tokens")
        ).first()
        if n_sources > len(top_sources):
            token_counts.append(total_tokens - sum(token_counts))
            weights.append(n_sources - len(top_sources))
    mixture = Mixture(
        token_counts,
        token_counts if options.weights is None else weights,
        options.window,
    )
    return [row.source for row in top_sources], mixture


def _queue_positions(tokenized: DataFrame, sources: list[str | None]) -> DataFrame:
    """Compute each document's token range in its queue using prefix sums over queue sections."""
    queue_cases = (
        F.when(F.col("source").eqNullSafe(source), i)
        for i, source in enumerate(sources)
    )
    docs = tokenized.select(
        "row",
        "turn",
        "doc_tokens",
        F.coalesce(*queue_cases, F.lit(len(sources))).cast("long").alias("queue"),
        F.shiftright("turn", 64 - _QUEUE_SECTION_BITS).alias("section"),
    )
    sections = docs.groupBy("queue", "section").agg(F.sum("doc_tokens").alias("tokens"))
    queue_cumsum = F.sum("tokens").over(Window.partitionBy("queue").orderBy("section"))
    sections = sections.withColumn("before", queue_cumsum - F.col("tokens"))
    section_cumsum = F.sum("doc_tokens").over(
        Window.partitionBy("queue", "section").orderBy("turn", "row")
    )
    doc_ends = docs.join(sections, ["queue", "section"]).withColumn(
        "doc_end", F.col("before") + section_cumsum
    )
    return doc_ends.selectExpr(
        "row", "queue", "doc_end - doc_tokens AS doc_begin", "doc_end"
    )


def _allocate_queue_ranges(spark: SparkSession, mixture: Mixture) -> DataFrame:
    """Allocate a token range of each queue to each sequence, rotating which queue goes first."""
    run_windows = RUN_WINDOWS

    def allocate_run(first_window: int) -> pa.RecordBatch:
        allocations = mixture.grants(
            first_window, min(first_window + run_windows, mixture.windows)
        )
        ends = mixture.served_before(first_window) + np.cumsum(allocations, axis=0)
        windows, slots = np.indices(allocations.shape)
        queues = (first_window + windows + slots) % allocations.shape[1]
        sizes = allocations[windows, queues]
        ends = ends[windows, queues]
        columns = {
            "queue": queues,
            "begin": ends - sizes,
            "end": ends,
            "sequence_id": first_window + windows,
            "offset": np.cumsum(sizes, axis=1) - sizes,
        }
        return pa.record_batch(
            {name: values[sizes > 0] for name, values in columns.items()}
        )

    def allocate_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            allocate_run(first_window)
            for batch in batches
            for first_window in batch["id"].to_pylist()
        )

    n_partitions = min(
        mixture.windows // run_windows + 1,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    schema = "queue long, begin long, end long, sequence_id long, offset long"
    return spark.range(0, mixture.windows, run_windows, n_partitions).mapInArrow(
        allocate_runs, schema
    )


def _plan_pieces(docs: DataFrame, allocations: DataFrame) -> DataFrame:
    """Find each document's overlaps with the allocated ranges using a binned range join.

    To avoid duplicates, an overlap is kept only in the bin (``cell``) where it starts.
    """

    def explode_bins(begin: str, end: str) -> Column:
        return F.expr(
            f"explode(sequence({begin} DIV {_CELL_TOKENS}, ({end} - 1) DIV {_CELL_TOKENS}))"
        )

    # Spark underestimates the allocations at one row per run and would otherwise broadcast them.
    binned_allocations = allocations.withColumn(
        "cell", explode_bins("begin", "end")
    ).hint("merge")
    joined = docs.withColumn("cell", explode_bins("doc_begin", "doc_end")).join(
        binned_allocations, ["queue", "cell"]
    )
    begin = F.greatest("begin", "doc_begin")
    end = F.least("end", "doc_end")
    piece = F.struct(
        (begin - F.col("doc_begin")).alias("start"),
        (end - begin).alias("length"),
        "sequence_id",
        (F.col("offset") + begin - F.col("begin")).alias("offset"),
    )
    overlaps = joined.filter((begin < end) & (begin >= F.col("cell") * _CELL_TOKENS))
    by_document = (
        overlaps.select("row", piece.alias("piece")).repartition("row").groupBy("row")
    )
    return by_document.agg(F.sort_array(F.collect_list("piece")).alias("pieces"))


def _split_into_pieces(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Emit one row per piece. Pieces cover the ids in order, so splitting only sets new offsets."""
    pieces = pa.RecordBatch.from_struct_array(docs["pieces"].flatten())
    _, id_buffer = get_string_buffers(docs["ids"])
    bytes_per_id = len(id_buffer) // pc.sum(docs["doc_tokens"]).as_py()
    ids = id_buffer.view(f"<u{bytes_per_id}").astype("<u4")
    piece_token_ids = binary_array(
        4 * sizes_to_offsets(pieces["length"].to_numpy()), ids
    ).cast(pa.binary())
    doc_indices = np.repeat(
        np.arange(len(docs)), pc.list_value_length(docs["pieces"]).to_numpy()
    )
    doc_metadata = docs.select(["doc_id", "source", "doc_tokens"]).take(doc_indices)
    names = [*doc_metadata.column_names, *pieces.column_names, "ids"]
    return pa.record_batch(
        [*doc_metadata.columns, *pieces.columns, piece_token_ids], names
    )

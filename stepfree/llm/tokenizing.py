"""Encode text to token ids and decode it back, within each partition and without a shuffle.

The tokenizer file is read on the driver and broadcast to the executors.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepfree.llm.batches import slice_by_size, apply_text_udf
from stepfree.llm.documents import with_struct_fields
from stepfree.llm.vocabulary import shared_decoder, shared_encoder


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``ids``: the token ids of the full ``text``, or an empty array for null or empty text.

    Special tokens that appear literally in the text are encoded as their ids. Every row is encoded,
    including duplicates. An existing ``ids`` column is replaced.
    """
    encoder = shared_encoder(docs.sparkSession, tokenizer_path)
    encoded = apply_text_udf(
        lambda texts: [encoder.value.encode(texts)], "ids array<int>"
    )
    return with_struct_fields(docs, encoded)


def decode(df: DataFrame, tokenizer_path: str, readable: bool = False) -> DataFrame:
    """Add or replace ``decoded`` by applying ``Decoder`` to ``ids``. Null gives an empty string."""
    decoder = shared_decoder(df.sparkSession, tokenizer_path, readable)

    @F.arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for chunk in slice_by_size(
                4 * pc.list_value_length(id_lists).fill_null(0).to_numpy()
            ):
                yield decoder.value.decode(id_lists[chunk])

    return df.withColumn("decoded", decode_ids("ids"))


def round_trip(
    docs: DataFrame, tokenizer_path: str, readable: bool = False
) -> DataFrame:
    """Encode and then decode each text in a single pass, to inspect the tokenizer's output."""
    encoder = shared_encoder(docs.sparkSession, tokenizer_path)
    decoder = shared_decoder(docs.sparkSession, tokenizer_path, readable)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = encoder.value.encode(texts)
        return [ids, decoder.value.decode(ids)]

    return with_struct_fields(
        docs, apply_text_udf(encode_and_decode, "ids array<int>, decoded string")
    )

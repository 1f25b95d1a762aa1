"""Shared helpers for corpus operators on document tables with ``doc_id`` and ``text`` columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace invalid UTF-8 sequences and convert null to an empty string."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def document_key() -> Column:
    """Build a sortable key that identifies a document even if its id is null or duplicated.

    Keys sort by id (nulls last), then by text hash. Rows with the same id and text are treated as
    the same document.
    """
    key = F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text"))
    # Match the type read back from storage, so joins on the key avoid a cast and an extra shuffle.
    return key.cast("struct<anonymous: boolean, doc_id: long, text_hash: long>")


def is_held_out() -> Column:
    """Flag the 25% of documents held out from all model training. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def sample_by_hash(df: DataFrame, hash_col: Column, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows with the lowest values of the 64-bit ``hash_col``.

    Rows are prefiltered by a hash threshold so that each partition does not have to send its own
    ``max_rows`` candidates.
    """
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    candidates = (
        df.filter(hash_col < int((fraction - 0.5) * 2**64)) if fraction < 1 else df
    )
    return candidates.distinct().orderBy(hash_col).limit(max_rows)


def columns_except(df: DataFrame, names: Sequence[str]) -> list[Column]:
    """Return the columns of ``df`` that are not in ``names``, ignoring case."""
    excluded = {name.lower() for name in names}
    remaining = [name for name in df.columns if name.lower() not in excluded]
    return [df["`" + name.replace("`", "``") + "`"] for name in remaining]


def key_documents(docs: DataFrame, without: Sequence[str] = ()) -> DataFrame:
    """Return each document's ``key``, with its columns nested in ``row`` to avoid name clashes."""
    row = F.struct(*columns_except(docs, without))
    return docs.select(document_key().alias("key"), row.alias("row"))


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that a table that grows with the corpus is never broadcast.

    Spark would otherwise decide from the compressed size, which can be 1/20 of the in-memory size.
    """
    return df.hint("merge")


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add or replace a column for each field of ``struct_col``, evaluating the struct only once."""
    field_names = df.select(struct_col).schema[0].dataType.names
    return df.select(*columns_except(df, field_names), F.inline(F.array(struct_col)))

"""Build a unigram and bigram vocabulary and compute TF-IDF weights as DataFrames."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stepfree import storage
from stepfree.learning.vectors import TermIndex, as_lists, count_terms, slice_batches
from stepfree.operators.frequencies import top_n_by_rank
from stepfree.operators.joins import lookup_join, salted_join, deduplicate_wide_rows

# Minimum document frequency and maximum vocabulary size (the most frequent terms are kept).
MIN_ROWS = 2
MAX_TERMS = 50_000


def build_vocabulary(
    df: DataFrame, min_rows: int = MIN_ROWS, max_terms: int = MAX_TERMS
) -> DataFrame:
    """Return ``(term, occurrences, row_count, idf)`` for the most frequent terms in ``text``.

    Counts are pre-aggregated per batch before the shuffle. A null term holds the total row count,
    which avoids a second pass.
    """
    is_total = F.col("term").isNull()
    doc_freq = F.col("row_count")
    top_terms = (
        df.select("text")
        .mapInArrow(
            _count_batch_terms, "term string, occurrences bigint, row_count bigint"
        )
        .groupBy("term")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum(doc_freq).alias("row_count"),
        )
        .filter(is_total | (doc_freq >= min_rows))
        .orderBy(is_total.desc(), F.desc("occurrences"), "term")
        .limit(max_terms + 1)
    )
    num_docs = F.max(doc_freq).over(Window.partitionBy())
    return top_terms.withColumn(
        "idf", 1 + F.log((1 + num_docs) / (1 + doc_freq))
    ).filter(~is_total)


def weights(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per in-vocabulary term, with its L2-normalized ``weight``.

    A small vocabulary is broadcast to avoid a shuffle. A large one is joined.
    """
    passthrough_columns = [name for name in texts.columns if name != "text"]
    local_vocab = storage.collect_if_small(vocabulary.select("term", "idf"))
    if local_vocab is None:
        return _weights_by_join(texts, vocabulary, passthrough_columns)
    broadcast_index = texts.sparkSession.sparkContext.broadcast(
        tuple(TermIndex.of(local_vocab))
    )

    @F.arrow_udf("array<struct<term: string, weight: double>>")
    def term_weights(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = TermIndex(*broadcast_index.value)
        for batch in slice_batches(batches):
            rows, columns, values = index.vectors(batch)
            yield as_lists(
                len(batch), rows, term=index.terms.take(columns), weight=values
            )

    return texts.select(*passthrough_columns, F.inline(term_weights("text")))


def compute_finding_weights(df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Return ``(id, term, weight)`` for the deduplicated training rows.

    Duplicates still count toward the vocabulary. ``source_df`` is the table ``df`` is derived from;
    only its ``id`` column is read, to detect duplicates.
    """
    return weights(
        deduplicate_wide_rows(df.select("id", "text"), "id", source_df),
        build_vocabulary(df),
    )


def get_top_keywords(df: DataFrame, label: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` terms per label, by mean TF-IDF weight over that label's rows."""
    means = (
        weights(df.select(label, "text"), build_vocabulary(df))
        .groupBy(label, "term")
        .agg(F.sum("weight").alias("summed"))
        .transform(lookup_join, df.groupBy(label).count(), label)
        .withColumn("mean_weight", F.col("summed") / F.col("count"))
    )
    # Floating-point sums vary slightly between runs; round them so that ties are preserved.
    top_terms = top_n_by_rank(
        means, n, F.round("mean_weight", 9).desc(), "term", within=[label]
    )
    return top_terms.select(label, "rank", "term", "mean_weight")


def _count_batch_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        terms, (_, columns, counts) = count_terms(batch["text"])
        yield pa.record_batch(
            {
                "term": pa.concat_arrays([terms, pa.nulls(1, terms.type)]),
                "occurrences": np.append(np.bincount(columns, counts), 0).astype(
                    np.int64
                ),
                "row_count": np.append(np.bincount(columns), len(batch)),
            }
        )


def _weights_by_join(
    texts: DataFrame, vocabulary: DataFrame, passthrough_columns: list[str]
) -> DataFrame:
    @F.arrow_udf("array<struct<term: string, count: bigint>>")
    def term_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(batches):
            terms, (rows, columns, counts) = count_terms(batch)
            yield as_lists(len(batch), rows, term=terms.take(columns), count=counts)

    # Materialize the rows so the generated IDs are stable across reads and task retries.
    text_id = F.monotonically_increasing_id().alias("text_number")
    counts_df = texts.select(
        *passthrough_columns, text_id, term_counts("text").alias("terms")
    )
    exploded_df = storage.materialize(counts_df, "terms").select(
        *passthrough_columns, "text_number", F.inline("terms")
    )
    matched_df = salted_join(exploded_df, vocabulary.select("term", "idf"), "term")
    tf_idf = F.col("count") * F.col("idf")
    l2_norm = F.sqrt(F.sum(tf_idf * tf_idf).over(Window.partitionBy("text_number")))
    return matched_df.select(
        *passthrough_columns, "term", (tf_idf / l2_norm).alias("weight")
    )

"""Jobs that run each corpus operator on a full table in a data directory, with auditable output.

The input tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality) and ``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfree.llm import (
    language,
    line_dedup,
    near_duplicates,
    packing,
    pii,
    pii_patterns,
    quality,
    secret_scan,
    similar_vectors,
    tokenizing,
)
from stepfree.llm.documents import is_held_out
from stepfree.llm.vocabulary import get_tokenizer_path
from stepfree.sources.tables import table_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PACKING = packing.PackingOptions(end_id=1, window=2048)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the ``held_out`` labels."""
    docs = read_corpus_table(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    scored = quality.score_quality(docs, quality.fit_quality_model(docs, labels))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the ``held_out`` documents."""
    docs = read_corpus_table(spark, data_dir)
    model = language.fit_language_model(docs.filter(~is_held_out()))
    return language.identify_language(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that duplicate earlier ones, and report which lines were removed."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    deduped = line_dedup.delete_repeated_lines(docs)
    run_lengths = F.transform(
        "deleted_runs", lambda run: run["last_line"] - run["first_line"] + 1
    )
    num_deleted = F.aggregate(
        run_lengths, F.lit(0).cast("long"), lambda acc, length: acc + length
    )
    return deduped.withColumn("n_deleted_lines", num_deleted)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents and flag the one to keep in each group."""
    return near_duplicates.near_duplicate_groups(read_corpus_table(spark, data_dir))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-neighbour count, its group, and whether to keep it."""
    return similar_vectors.similar_vector_groups(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document, sorted by kind and then by position."""
    docs = read_corpus_table(spark, data_dir)
    kinds = pii_patterns.PATTERN_KINDS

    def with_kind_rank(span: Column) -> Column:
        rank = F.array_position(
            F.array_append(F.lit(list(kinds)), span["kind"]), span["kind"]
        )
        return F.struct(rank, span.alias("span"))

    sorted_spans = F.sort_array(F.transform("pii", with_kind_rank))["span"]
    pattern_spans = F.filter("pii", lambda span: span["by_pattern"])
    return _build_span_report(
        pii.find_pii(docs, pii.fit_pii_tagger(docs)), sorted_spans, pattern_spans, kinds
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the locations of secrets in each document without including their values."""
    scanned = secret_scan.find_secrets(read_corpus_table(spark, data_dir))
    pattern_spans = F.filter(
        "secrets", lambda span: span["kind"].isin(*secret_scan.PATTERN_KINDS)
    )
    return _build_span_report(
        scanned, F.col("secrets"), pattern_spans, secret_scan.PATTERN_KINDS
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    path = get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return tokenizing.round_trip(docs, path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    path = get_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    pieces = packing.pack(read_corpus_table(spark, data_dir), path, PACKING)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def _build_span_report(
    docs: DataFrame, all_spans: Column, pattern_spans: Column, kinds: tuple[str, ...]
) -> DataFrame:
    """Return counts and a digest of the pattern-matched spans, plus all spans as kind:start:end."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return docs.select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(all_spans).alias("spans"),
    )

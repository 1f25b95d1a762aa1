"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory. All stages except
the last preserve the input columns and update ``n_chars`` when the text changes. An empty input
produces an empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfree.llm import jobs, line_dedup, near_duplicates, packing, pii, quality
from stepfree.llm.documents import is_held_out
from stepfree.llm.vocabulary import get_tokenizer_path
from stepfree.storage import materialize_steps


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or blank documents and those rejected by a classifier trained on ``labels``."""
    labels = jobs.read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out())
    return quality.filter_by_quality(
        _filter_non_blank_text(docs), quality.fit_quality_model(docs, labels)
    )


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line spans, keeping the first occurrence, and drop documents left blank."""
    deduplicated = line_dedup.delete_repeated_lines(docs, report=False)
    return _recompute_n_chars(_filter_non_blank_text(deduplicated))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped, and null text stays null."""
    return _recompute_n_chars(pii.redact_pii(docs, pii.fit_pii_tagger(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack sequences that each match the corpus source mix; return segments with token ids."""
    segments = packing.pack(docs, get_tokenizer_path(jobs.BYTE_TOKENIZER), jobs.PACKING)
    return segments.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", delete_repeated_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("pii_redaction", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = jobs.read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_steps(partial(stage, spark, docs, sf_dir), name)
    return docs


def _filter_non_blank_text(docs: DataFrame) -> DataFrame:
    return docs.filter(F.col("text").rlike(r"\S"))


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast("long"))

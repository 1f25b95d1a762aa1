"""Decode saved HTML pages and join them to the findings that reference them."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepfree import storage
from stepfree.functions.arrays import extract_matches, prevent_inlining
from stepfree.functions.numbers import total
from stepfree.functions.text import (
    decode_file_content,
    non_blank,
    normalize_newlines,
    valid_utf8_text,
)
from stepfree.operators.cleaning import filter_known_domains
from stepfree.operators.joins import salted_join
from stepfree.sources.files import read_files_at

log = logging.getLogger(__name__)

PATH_COLUMN = "html_file_path"


def decoded(html_files: DataFrame) -> DataFrame:
    """Decode each file as UTF-8 and count the invalid bytes that were dropped."""
    size = F.octet_length("content").cast("bigint")
    return (
        html_files.withColumn("valid", valid_utf8_text(F.col("content")))
        .select(
            PATH_COLUMN,
            normalize_newlines("valid").alias("html"),
            size.alias("size_bytes"),
            (size - F.octet_length("valid")).alias("dropped_bytes"),
        )
        .withColumn("char_count", F.length("html").cast("bigint"))
    )


def with_page_text(
    df: DataFrame, html_files: DataFrame, path_column: str = PATH_COLUMN
) -> DataFrame:
    """Add ``page``, the text of the file referenced by ``path_column``, and ``has_page``.

    ``page`` is null if the file is missing or its decoded text is empty.
    """
    pages = (
        html_files.select(
            F.col(PATH_COLUMN).alias("path"),
            decode_file_content(F.col("content")).alias("page"),
        )
        .filter(F.col("page") != "")
        .withColumn("has_page", F.lit(True))
    )
    keyed_df = df.withColumn("path", non_blank(path_column))
    joined = salted_join(keyed_df, pages, "path", "left", salt_by=["id"])
    return joined.drop("path").fillna({"has_page": False})


def read_referenced_files(
    findings: DataFrame, base_dir: str, path_column: str = PATH_COLUMN
) -> DataFrame:
    """Read the files referenced by the findings, resolving relative paths against ``base_dir``."""
    paths = findings.select(non_blank(path_column).alias("path"))
    return read_files_at(paths, base_dir).withColumnRenamed("path", PATH_COLUMN)


def finding_locations(findings: DataFrame, html_files: DataFrame) -> DataFrame:
    """Locate each distinct finding's start tags in its saved page.

    Returns the number of tags, the number found and the line number of the first match.
    """
    tags = F.array_distinct(
        start_tags(normalize_newlines(F.coalesce("affected_html_elements", F.lit(""))))
    )
    finding_tags = findings.select(
        "id", non_blank(PATH_COLUMN).alias(PATH_COLUMN), tags.alias("tags")
    ).distinct()
    pages = html_files.select(
        PATH_COLUMN, decode_file_content(F.col("content")).alias("page")
    )
    joined = salted_join(
        storage.materialize(finding_tags, "sought-tags"),
        pages,
        PATH_COLUMN,
        "left",
        salt_by=["id"],
    )
    match_positions = F.filter(
        F.transform("tags", lambda tag: F.instr("page", tag)),
        lambda position: position > 0,
    )
    preceding_text = F.left("page", F.array_min("places") - 1)
    return joined.withColumn("places", prevent_inlining(match_positions)).select(
        "id",
        F.col("page").isNotNull().alias("has_file"),
        F.size("tags").alias("tags"),
        F.size("places").alias("tags_found"),
        (F.regexp_count(preceding_text, F.lit("\n")) + 1).alias("first_line"),
    )


def start_tags(text: Column) -> Column:
    """Extract the complete HTML start tags from ``text``.

    An unterminated tag consumes the remaining text, so the regex scans that text only once.
    """
    return F.filter(
        extract_matches(text, "<[A-Za-z][^>]*+>?"), lambda tag: tag.endswith(">")
    )


def log_match_count(df: DataFrame, flag_column: str) -> None:
    """Log how many rows matched a page. Warn if none did, as the directory is probably wrong."""
    match_count, row_count = df.agg(F.count_if(flag_column), F.count("*")).first()
    level = logging.WARNING if row_count and not match_count else logging.INFO
    log.log(level, "%d of %d findings found their saved page", match_count, row_count)


def saved_page_coverage(violations: DataFrame, html_files: DataFrame) -> DataFrame:
    """Count the rows and distinct paths with and without a saved page for each domain."""
    grouped = filter_known_domains(violations).groupBy(
        "domain_category", non_blank(PATH_COLUMN).alias(PATH_COLUMN)
    )
    joined = grouped.count().join(
        html_files.select(PATH_COLUMN, F.lit(True).alias("saved")), PATH_COLUMN, "left"
    )
    is_found = F.col("saved").isNotNull()
    is_missing = F.col(PATH_COLUMN).isNotNull() & ~is_found
    return joined.groupBy("domain_category").agg(
        total(F.when(F.col(PATH_COLUMN).isNull(), F.col("count"))).alias(
            "rows_without_path"
        ),
        total(F.when(is_found, F.col("count"))).alias("rows_with_file"),
        total(F.when(is_missing, F.col("count"))).alias("rows_missing_file"),
        F.count_if(is_found).alias("files_found"),
        F.count_if(is_missing).alias("files_missing"),
    )

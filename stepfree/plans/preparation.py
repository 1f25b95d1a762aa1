"""Jobs that ingest, profile and clean findings."""

from pyspark.sql import DataFrame, SparkSession

from stepfree import storage
from stepfree.operators import cleaning, profiling, saved_pages
from stepfree.sources import csv_files, sinks
from stepfree.sources.balance import ensure_parallelism
from stepfree.sources.tables import read_table, table_path


def ingest_export_folder(
    spark: SparkSession,
    exports: str,
    output_dir: str | None = None,
    encoding: str = csv_files.EXPORT_ENCODING,
) -> DataFrame:
    """Load a scanner export file or a directory of exports with ``ingest_exports``."""
    return ingest_exports(
        csv_files.read_csv_files(spark, exports), output_dir, encoding
    )


def ingest_exports(
    files: DataFrame,
    output_dir: str | None = None,
    encoding: str = csv_files.EXPORT_ENCODING,
) -> DataFrame:
    """Parse ``(file_name, content, length)`` exports into a data directory's violations table."""
    output_path = storage.output_folder(files.sparkSession, output_dir, "ingest")
    records = csv_files.parse_uneven_exports(files, encoding)
    return sinks.write_table(records, table_path(output_path, "violations"))


def csv_export_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each export's encoding and count complete, short and long records before ingestion."""
    return csv_files.file_health(
        ensure_parallelism(read_table(spark, data_dir, "csv_exports"))
    )


def profile_raw_violations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count nulls per column and write a preview, value counts and a raw backup."""
    violations = read_table(spark, data_dir, "violations")
    output_path = storage.output_folder(spark, output_dir, "profile")
    sinks.write_summary(
        preview_violations(spark, data_dir), f"{output_path}/preview", "part", "id"
    )
    counts = raw_value_counts(spark, data_dir)
    sinks.write_summary(counts, f"{output_path}/value_counts", "column_name", "rank")
    sinks.write_csv(violations, f"{output_path}/backup")
    return profiling.column_profile(violations)


def preview_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five and last five findings by id."""
    return profiling.first_and_last(read_table(spark, data_dir, "violations"), "id")


def raw_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values of ``scrape_status`` and ``domain_category``."""
    violations = read_table(spark, data_dir, "violations")
    return profiling.categorical_value_counts(
        violations, ["scrape_status", "domain_category"]
    )


def uncategorized_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the findings with a missing category."""
    return cleaning.filter_missing_category(read_table(spark, data_dir, "violations"))


def clean_violations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned table as CSV, along with its value counts and the uncategorized rows."""
    clean_df = load_clean_violations(spark, data_dir)
    output_path = storage.output_folder(spark, output_dir, "clean")
    sinks.write_csv(
        uncategorized_violations(spark, data_dir), f"{output_path}/missing_category"
    )
    counts = profiling.categorical_value_counts(
        clean_df, ["domain_category", "high_severity"]
    )
    sinks.write_summary(
        counts, f"{output_path}/clean_value_counts", "column_name", "rank"
    )
    sinks.write_csv(clean_df, f"{output_path}/clean_violations")
    return clean_df


def load_clean_violations(
    spark: SparkSession, data_dir: str, clean_table: str | None = None
) -> DataFrame:
    """Read the cleaned findings from ``clean_table`` if given, otherwise clean the raw findings."""
    if clean_table:
        return sinks.read_csv(spark, clean_table, cleaning.CLEAN_SCHEMA)
    return cleaning.clean(read_table(spark, data_dir, "violations"))


def decode_html_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each saved page and count the bytes that could not be decoded."""
    return saved_pages.decoded(read_table(spark, data_dir, "html_files"))


def html_file_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the findings with and without a saved page for each domain."""
    violations = read_table(spark, data_dir, "violations")
    return saved_pages.saved_page_coverage(
        violations, read_table(spark, data_dir, "html_files")
    )


def locate_findings(
    findings: DataFrame, pages_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write whether each finding's markup appears in its saved page, and on which line.

    Pages are read from the path in each row. Relative paths are resolved against ``pages_dir``.
    """
    locations = saved_pages.finding_locations(
        findings, saved_pages.read_referenced_files(findings, pages_dir)
    )
    output_path = storage.output_folder(findings.sparkSession, output_dir, "locations")
    locations = sinks.write_table(locations, f"{output_path}/finding_locations")
    saved_pages.log_match_count(locations, "has_file")
    return locations


JOBS = (
    csv_export_health,
    profile_raw_violations,
    preview_violations,
    raw_value_counts,
    uncategorized_violations,
    clean_violations,
    decode_html_files,
    html_file_coverage,
)

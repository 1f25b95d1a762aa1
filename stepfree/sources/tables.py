"""Schemas and readers for the audit tables, each stored as ``NAME.parquet`` in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from stepfree.sources.balance import rebalance_scan

SCHEMAS = {
    "violations": """
        id bigint, web_url_id bigint, web_url string, domain_category string, scrape_status string,
        html_file_name string, html_file_path string, violation_name string,
        violation_description string, violation_description_url string,
        affected_html_elements string, violation_category string, violation_impact string,
        violation_score string, violation_count bigint, wcag_reference string,
        supplementary_information string, scraped_at timestamp""",
    "page_fetches": """
        fetch_id bigint, web_url_id bigint, source_type string, source_value string,
        domain_category string, fetched_at timestamp, html string""",
    "html_files": "html_file_path string, modified_at timestamp, content binary",
    "csv_exports": "file_name string, modified_at timestamp, content binary",
    "user_groups": "affected_users string, violations string, wcag_references string",
    "group_categories": "disability_group string, survey_category string",
    "survey_stats": """
        disability_type string, estimate_pct string, moe_pct string, estimate_count string,
        moe_count string, base_population string, sample_size string""",
    "rule_assumptions": "violation_name string, assumption string, excluded_groups array<string>",
    "severity_lists": "file_name string, content string",
    "model_classes": "violation_name string, intercept double",
    "model_terms": """
        term string, idf double, weights array<struct<violation_name: string, weight: double>>""",
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_rebalanced_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fetched pages, rebalanced so that parsing needs no further shuffle."""
    return rebalance_scan(
        read_table(spark, data_dir, "page_fetches"), "fetch_id", copies_count=False
    )


def read_rebalanced_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the findings, rebalanced so that parsing their text needs no further shuffle."""
    return rebalance_scan(
        read_table(spark, data_dir, "violations"), "id", copies_count=True
    )


def stream_table(
    spark: SparkSession, folder: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files as they arrive in ``folder``, using the schema of ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.option("recursiveFileLookup", True).parquet(folder)

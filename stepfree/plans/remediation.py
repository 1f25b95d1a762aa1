"""Jobs that summarize recorded findings by page and site and prioritize remediation."""

from pyspark.sql import DataFrame, SparkSession

from stepfree.operators import page_history, patterns, severity, sketches
from stepfree.sources.tables import read_table


def high_severity_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the types marked high severity in the findings or the manually maintained lists."""
    severity_lists = read_table(spark, data_dir, "severity_lists")
    return severity.types_with_origin(
        read_table(spark, data_dir, "violations"), severity_lists
    )


def page_barrier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per page with its scans, barriers, highest impact and most frequent type."""
    return page_history.barrier_profile(read_table(spark, data_dir, "violations"))


def page_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked recommendations for each page's top violation types."""
    return page_history.recommendations(read_table(spark, data_dir, "violations"))


def site_remediation_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's ten most widespread high-severity types."""
    return page_history.site_priorities(read_table(spark, data_dir, "violations"))


def rescan_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rescanned pages on which each violation type is new, fixed or unresolved."""
    return page_history.changes_since_last_scan(
        read_table(spark, data_dir, "violations")
    )


def violation_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of violation types that co-occur on pages, with their lift."""
    return patterns.cooccurrence(
        patterns.page_types(read_table(spark, data_dir, "violations"))
    )


def frequent_violation_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sets of violation types that occur on at least 1% of pages."""
    return patterns.frequent_itemsets(
        patterns.page_types(read_table(spark, data_dir, "violations"))
    )


def approx_violation_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct pages and sites affected by each violation type."""
    return sketches.violation_reach(read_table(spark, data_dir, "violations"))


def approx_frequent_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently affected HTML elements, where one fix resolves many findings."""
    return sketches.frequent_elements(read_table(spark, data_dir, "violations"))


JOBS = (
    high_severity_set,
    page_barrier_profile,
    page_recommendations,
    site_remediation_priorities,
    rescan_changes,
    violation_cooccurrence,
    frequent_violation_sets,
    approx_violation_reach,
    approx_frequent_elements,
)

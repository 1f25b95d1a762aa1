"""Jobs that build summary tables, chart series and domain comparisons."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfree import storage
from stepfree.columns import DOMAIN
from stepfree.operators import charts, domains
from stepfree.operators.frequencies import shares, top_shares, value_counts
from stepfree.plans.preparation import load_clean_violations
from stepfree.sources import sinks

# Frequency table name -> (column to count, function that summarizes the counts).
SUMMARIES = {
    "top_violations": ("violation_name", top_shares),
    "category_breakdown": ("violation_category", shares),
    "impact_breakdown": ("violation_impact", shares),
}
MATRIX_NAME = "violations_by_domain"

# Chart name -> (source summary table, function that builds the series).
CHARTS = {
    "top_violations": ("top_violations", charts.count_bars),
    "categories": ("category_breakdown", charts.share_slices),
    "impact": ("impact_breakdown", charts.impact_bars),
}


def publish_violation_summaries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clean_table: str | None = None,
) -> DataFrame:
    """Publish top types, category shares, impact shares and the domain-by-type matrix as CSV.

    All four share one scan of the findings, which are read from ``clean_table`` if it is set.
    """
    output_path = storage.output_folder(spark, output_dir, "summaries")
    columns = [column for column, _ in SUMMARIES.values()]
    clean_df = load_clean_violations(spark, data_dir, clean_table)
    counts_df = storage.compute_once(clean_df.groupBy(DOMAIN, *columns).count())
    for name, (column, summarize) in SUMMARIES.items():
        summary_df = summarize(value_counts(counts_df, column, weight="count"), column)
        sinks.write_summary(summary_df, f"{output_path}/{name}", "rank")
    sinks.write_matrix(*domains.type_matrix(counts_df), f"{output_path}/{MATRIX_NAME}")
    return _union_tables(
        "summary", {name: read_summary(spark, output_path, name) for name in SUMMARIES}
    )


def read_summary(spark: SparkSession, published_dir: str, name: str) -> DataFrame:
    """Read one of the published ``SUMMARIES``, renaming its first column to ``value``."""
    schema = f"{SUMMARIES[name][0]} string, rank int, count bigint, percentage double"
    summary_df = sinks.read_csv(spark, f"{published_dir}/{name}", schema)
    return summary_df.withColumnRenamed(SUMMARIES[name][0], "value")


def chart_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the summaries, then their chart series."""
    output_path = storage.output_folder(spark, output_dir, "charts")
    publish_violation_summaries(spark, data_dir, output_path)
    return chart_published_summaries(spark, output_path, f"{output_path}/charts")


def chart_published_summaries(
    spark: SparkSession, published_dir: str, output_dir: str
) -> DataFrame:
    """Write one table per chart and the heat map cells, using only the published CSV tables."""
    series_by_chart = {
        chart_name: sinks.write_table(
            build_series(read_summary(spark, published_dir, summary_name), "value"),
            f"{output_dir}/{chart_name}",
        )
        for chart_name, (summary_name, build_series) in CHARTS.items()
    }
    matrix = sinks.read_matrix(
        spark, f"{published_dir}/{MATRIX_NAME}", domains.MAX_MATRIX_TYPES
    )
    sinks.write_table(domains.unpivot_matrix(*matrix), f"{output_dir}/heat_map")
    return _union_tables("chart", series_by_chart)


def domain_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart series for totals, high severity, harm and impact per domain."""
    return charts.domain_bar_charts(load_clean_violations(spark, data_dir))


def domain_violation_crosstab(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a CSV crosstab of domains by the most frequent types, and return it unpivoted."""
    counts_df = (
        load_clean_violations(spark, data_dir).groupBy(DOMAIN, "violation_name").count()
    )
    matrix = domains.type_matrix(storage.compute_once(counts_df))
    sinks.write_matrix(
        *matrix, f"{storage.output_folder(spark, output_dir, 'matrix')}/{MATRIX_NAME}"
    )
    return domains.unpivot_matrix(*matrix)


def domain_violation_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare domains by total violations, violations per row and high-severity row count."""
    return domains.violation_totals(load_clean_violations(spark, data_dir))


def domain_harm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank domains by violations weighted by score and impact."""
    return domains.harm_summary(load_clean_violations(spark, data_dir))


def domain_impact_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum violations by domain and impact, including impact spellings that the matrix omits."""
    return domains.impact_totals(load_clean_violations(spark, data_dir))


def domain_impact_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of each domain's violations across impact levels."""
    return domains.impact_matrix(load_clean_violations(spark, data_dir))


def domain_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten violation categories for each domain."""
    return domains.top_categories(load_clean_violations(spark, data_dir))


def critical_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank domains by their number of critical findings."""
    return domains.critical_counts(load_clean_violations(spark, data_dir))


def wcag_criterion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures and affected pages by domain and WCAG criterion."""
    return domains.criterion_counts(load_clean_violations(spark, data_dir))


def _union_tables(source_column: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Union tables with the same schema, recording each row's table name in ``source_column``."""
    labeled_dfs = [
        df.select(F.lit(name).alias(source_column), "*") for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, labeled_dfs)


JOBS = (
    publish_violation_summaries,
    chart_series,
    domain_chart_series,
    domain_violation_crosstab,
    domain_violation_totals,
    domain_harm_summary,
    domain_impact_totals,
    domain_impact_matrix,
    domain_top_categories,
    critical_by_domain,
    wcag_criterion_counts,
)

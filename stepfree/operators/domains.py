"""Aggregations that compare domain categories, using cleaned findings with a non-null domain."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from stepfree.columns import DOMAIN
from stepfree.functions import findings
from stepfree.functions.numbers import percentage, total
from stepfree.functions.text import split_comma_list
from stepfree.operators.frequencies import (
    top_n_by_count,
    with_rank,
    top_n_by_rank,
    value_counts,
)

# Number of most frequent violation types shown in the heatmap.
MAX_MATRIX_TYPES = 15


def violation_totals(clean_df: DataFrame) -> DataFrame:
    """Rank domains by total violations, with the mean per row and the high-severity row count."""
    totals = _group_by_domain(clean_df).agg(
        total("violation_count").alias("total_violations"),
        F.avg("violation_count").alias("mean_violations"),
        F.count_if("high_severity").alias("high_severity_rows"),
    )
    return _rank_domains(totals, "total_violations")


def harm_summary(
    clean_df: DataFrame, weights: Mapping[str, float] = findings.HARM_WEIGHTS
) -> DataFrame:
    """Rank domains by total harm, with total violations and the mean score."""
    totals = _group_by_domain(clean_df).agg(
        total("violation_count").alias("total_violations"),
        F.avg("violation_score").alias("avg_violation_score"),
        total(findings.harm_score(weights)).alias("total_harm"),
    )
    return _rank_domains(totals, "total_harm")


def critical_counts(clean_df: DataFrame) -> DataFrame:
    """Rank domains by number of critical findings, omitting domains with none."""
    critical = clean_df.filter(F.col("violation_impact") == "critical")
    counts = _group_by_domain(critical).agg(F.count("*").alias("critical_count"))
    return _rank_domains(counts, "critical_count")


def impact_totals(clean_df: DataFrame) -> DataFrame:
    """Sum violations per domain and impact, without normalizing impact values."""
    grouped = _group_by_domain(
        clean_df.filter(F.col("violation_impact").isNotNull()), "violation_impact"
    )
    return grouped.agg(total("violation_count").alias("total_violations"))


def impact_matrix(clean_df: DataFrame) -> DataFrame:
    """Pivot each domain's violations by impact level. The total includes nonstandard impacts."""
    impact = F.col("violation_impact")
    violation_count = F.col("violation_count")
    level_totals = [
        total(F.when(impact == name, violation_count)).alias(name)
        for name in findings.IMPACT_LEVELS
    ]
    matrix = _group_by_domain(clean_df.filter(impact.isNotNull())).agg(
        *level_totals, total(violation_count).alias("total")
    )
    return matrix.withColumns(
        {
            f"pct_{name}": percentage(F.col(name), F.col("total"))
            for name in ("serious", "minor")
        }
    )


def top_categories(clean_df: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` categories per domain by total violations."""
    category = "violation_category"
    totals = _group_by_domain(clean_df, category).agg(
        total("violation_count").alias("total_count")
    )
    top = top_n_by_rank(totals, n, F.desc("total_count"), category, within=[DOMAIN])
    return top.select(DOMAIN, category, "rank", "total_count")


def criterion_counts(clean_df: DataFrame) -> DataFrame:
    """Count rows, distinct pages and violations per domain and failed WCAG criterion."""
    criteria = F.array_distinct(F.array_remove(split_comma_list("wcag_reference"), ""))
    return _group_by_domain(
        clean_df.withColumn("criterion", F.explode(criteria)), "criterion"
    ).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("web_url_id").alias("pages"),
        total("violation_count").alias("total_violations"),
    )


def daily_totals(clean_df: DataFrame) -> DataFrame:
    """Count rows, violations and high-severity rows per domain and UTC day.

    The result does not depend on the session time zone.
    """
    day = F.date_from_unix_date(
        F.floor(F.unix_seconds("scraped_at") / 86_400).cast("int")
    )
    with_day = clean_df.filter(F.col(DOMAIN).isNotNull()).withColumn("scan_day", day)
    return with_day.groupBy("scan_day", DOMAIN).agg(
        F.count("*").alias("row_count"),
        total("violation_count").alias("total_violations"),
        F.count_if("high_severity").alias("high_severity_rows"),
    )


def type_matrix(
    counts: DataFrame, n: int = MAX_MATRIX_TYPES
) -> tuple[list[str], DataFrame]:
    """Build a count matrix of domains by the ``n`` most frequent violation types.

    Expects a ``count`` per domain and ``violation_name``. Returns the sorted names of the types
    that occur in at least one domain, and one row per domain with a ``counts`` array in that order.
    Type names are kept as values because they may not be valid column names.
    """
    has_domain = F.col(DOMAIN).isNotNull()
    name_col = F.col("violation_name")
    top = top_n_by_count(
        value_counts(counts, "violation_name", weight="count"), "violation_name", n
    )
    cells = counts.filter(has_domain).join(
        F.broadcast(top), "violation_name", "left_semi"
    )
    names = sorted(row[0] for row in cells.select(name_col).distinct().collect())
    row = F.array(*[total(F.when(name_col == name, F.col("count"))) for name in names])
    grouped = _group_by_domain(counts.filter(name_col.isin(names)))
    return names, grouped.agg(row.cast("array<bigint>").alias("counts"))


def unpivot_matrix(names: list[str], matrix: DataFrame) -> DataFrame:
    """Unpivot a ``type_matrix`` result to one row per cell, including zeros."""
    cells = F.map_from_arrays(F.lit(names).cast("array<string>"), "counts")
    return matrix.select(DOMAIN, F.explode(cells).alias("violation_name", "count"))


def _group_by_domain(df: DataFrame, *keys: str) -> GroupedData:
    return df.filter(F.col(DOMAIN).isNotNull()).groupBy(DOMAIN, *keys)


def _rank_domains(totals: DataFrame, metric: str) -> DataFrame:
    return with_rank(totals, F.desc(metric), DOMAIN).select(
        DOMAIN, "rank", *totals.columns[1:]
    )

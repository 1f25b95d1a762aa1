"""Ordered, annotated series for a charting tool: ``(position, label, count, annotation)``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepfree.columns import DOMAIN
from stepfree.functions.findings import HARM_WEIGHTS, harm_score, impact_rank
from stepfree.functions.numbers import format_percentage, total
from stepfree.operators.frequencies import with_rank


def count_bars(counts: DataFrame, column: str) -> DataFrame:
    """Build a bar series in descending count order, annotated with counts."""
    bars = _with_annotation(counts, column, F.col("count").cast("string"))
    return _with_position(bars, F.desc("count"), "label")


def share_slices(counts: DataFrame, column: str) -> DataFrame:
    """Build a pie series in descending count order, annotated with percentages."""
    return _with_position(
        _with_annotation(counts, column, _percentage_label()), F.desc("count"), "label"
    )


def impact_bars(counts: DataFrame, column: str) -> DataFrame:
    """Build a bar series of impact levels, ordered from minor to critical.

    The percentage denominator includes nonstandard impact values.
    """
    level = impact_rank(F.col("label"))
    return _with_position(
        _with_annotation(counts, column, _percentage_label()).filter(level > 0), level
    )


def domain_bar_charts(clean_df: DataFrame) -> DataFrame:
    """Build the domain comparison charts as ``(chart, series, position, label, value)`` rows.

    Totals, high-severity rows and harm are sorted by descending value. The stacked chart has one
    series per impact level with a harm weight, and sorts domains alphabetically.
    """
    impact = F.col("violation_impact")
    violation_count = F.col("violation_count")
    has_impact = F.count(impact) > 0
    metrics = {
        "total_violations": total(violation_count),
        "high_severity_rows": F.count_if("high_severity"),
        "total_harm": total(harm_score(HARM_WEIGHTS)),
    }
    for level in HARM_WEIGHTS:
        metrics[level] = F.when(
            has_impact, total(F.when(impact == level, violation_count))
        )
    is_stacked = F.col("series").isin(*HARM_WEIGHTS)
    unpivoted = (
        clean_df.groupBy(F.col(DOMAIN).alias("label"))
        .agg(*[value.cast("double").alias(name) for name, value in metrics.items()])
        .unpivot("label", list(metrics), "series", "value")
        .dropna()
        .withColumn(
            "chart", F.when(is_stacked, "impact_stack").otherwise(F.col("series"))
        )
    )
    sort_key = F.when(~is_stacked, F.col("value"))
    bars = with_rank(unpivoted, sort_key.desc(), "label", within=["chart", "series"])
    return bars.select(
        "chart", "series", F.col("rank").alias("position"), "label", "value"
    )


def _percentage_label() -> Column:
    return format_percentage(F.col("count"), F.sum("count").over(Window.partitionBy()))


def _with_annotation(counts: DataFrame, column: str, annotation: Column) -> DataFrame:
    return counts.select(
        F.col(column).alias("label"), "count", annotation.alias("annotation")
    )


def _with_position(series: DataFrame, *order_by: Column | str) -> DataFrame:
    return with_rank(series, *order_by).select(
        F.col("rank").alias("position"), *series.columns
    )

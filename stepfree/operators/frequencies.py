"""Frequency tables, rankings and percentages.

Window functions here run only over aggregates, never over individual findings. Ties are always
broken by value in code point order, so results are deterministic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepfree.functions.numbers import percentage

# Number of most frequent violation types included in the published figures.
TOP_TYPES = 20


def value_counts(df: DataFrame, column: str, weight: str | None = None) -> DataFrame:
    """Count rows per non-null value, or sum the ``weight`` column for pre-aggregated input."""
    count = F.count("*") if weight is None else F.sum(weight)
    return (
        df.filter(F.col(column).isNotNull()).groupBy(column).agg(count.alias("count"))
    )


def with_rank(
    df: DataFrame, *order_by: Column | str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``rank`` column in the given sort order."""
    window = Window.partitionBy(*within).orderBy(*order_by)
    return df.withColumn("rank", F.row_number().over(window))


def top_n_by_rank(
    df: DataFrame, n: int, *order_by: Column | str, within: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows per group. Spark limits each partition before the shuffle."""
    return with_rank(df, *order_by, within=within).filter(F.col("rank") <= n)


def top_n_by_count(counts: DataFrame, column: str, n: int = TOP_TYPES) -> DataFrame:
    """Return the top ``n`` rows of a frequency table by ``count``."""
    return counts.orderBy(F.desc("count"), column).limit(n)


def percentage_of_total(decimals: int | None = None) -> Column:
    """Return ``count`` as a percentage of the table total. Use only on aggregated data."""
    return percentage(
        F.col("count"), F.sum("count").over(Window.partitionBy()), decimals
    )


def shares(counts: DataFrame, column: str) -> DataFrame:
    """Add ``rank`` and ``percentage`` to a low-cardinality frequency table."""
    ranked = with_rank(counts, F.desc("count"), column)
    return ranked.select(
        column, "rank", "count", percentage_of_total(2).alias("percentage")
    )


def top_shares(counts: DataFrame, column: str, n: int = TOP_TYPES) -> DataFrame:
    """Like ``shares``, for the top ``n`` rows of a large table. Percentages use the full total."""
    share = percentage(F.col("count"), counts.agg(F.sum("count")).scalar(), 2)
    top = with_rank(top_n_by_count(counts, column, n), F.desc("count"), column)
    return top.select(column, "rank", "count", share.alias("percentage"))

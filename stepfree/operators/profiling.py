"""Data profiling: null counts, value counts and row previews."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepfree.operators.frequencies import with_rank


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, and null and non-null counts in a single pass."""
    counts = df.agg(
        F.count("*").alias("row_count"),
        F.array(*map(F.count, df.columns)).alias("filled"),
    )
    names, types = map(list, zip(*df.dtypes))
    return counts.select("row_count", F.posexplode("filled")).select(
        F.get(F.lit(names), "pos").alias("column_name"),
        (F.col("pos") + 1).alias("position"),
        F.get(F.lit(types), "pos").alias("data_type"),
        "row_count",
        F.col("col").alias("non_null_count"),
        (F.col("row_count") - F.col("col")).alias("null_count"),
    )


def categorical_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count and rank the non-null values of several categorical columns in a single pass."""
    string_df = df.select(*[F.col(name).cast("string") for name in columns])
    unpivoted = string_df.unpivot([], list(columns), "column_name", "value").dropna()
    counts = unpivoted.groupBy("column_name", "value").count()
    ranked = with_rank(counts, F.desc("count"), "value", within=["column_name"])
    return ranked.select("column_name", "value", "rank", "count")


def first_and_last(df: DataFrame, sort_key: str, n: int = 5) -> DataFrame:
    """Return the first and last ``n`` rows by ``sort_key``, labelled in the ``part`` column."""
    first = (
        df.orderBy(F.asc(sort_key)).limit(n).select(F.lit("first").alias("part"), "*")
    )
    last = (
        df.orderBy(F.desc(sort_key)).limit(n).select(F.lit("last").alias("part"), "*")
    )
    return first.unionByName(last)

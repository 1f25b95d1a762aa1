"""Identify and rank high-severity violation types."""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from stepfree.columns import NAME
from stepfree.functions.findings import is_high_severity, violation_type
from stepfree.functions.json_text import indented_json
from stepfree.functions.text import trimmed
from stepfree.operators.frequencies import with_rank, value_counts


def recorded_types(violations: DataFrame) -> DataFrame:
    """Return the distinct violation types of the high-severity findings."""
    names = violations.filter(is_high_severity()).select(violation_type().alias(NAME))
    return names.filter(F.col(NAME) != "").distinct()


def listed_types(severity_lists: DataFrame) -> DataFrame:
    """Extract type names from the JSON arrays in ``content``, ignoring any other content."""
    parse_udf = F.udf(_parse_json_string_array, "array<string>", useArrow=True)
    items = severity_lists.select(F.explode_outer(parse_udf("content")).alias("item"))
    return items.select(trimmed("item").alias(NAME)).filter(F.col(NAME) != "")


def types_with_origin(violations: DataFrame, severity_lists: DataFrame) -> DataFrame:
    """Return each high-severity type, flagged by source: the findings, the lists or both."""
    recorded = recorded_types(violations).withColumn("recorded", F.lit(True))
    listed = listed_types(severity_lists).withColumn("recorded", F.lit(False))
    return (
        recorded.unionByName(listed)
        .groupBy(NAME)
        .agg(
            F.max("recorded").alias("from_rows"),
            (~F.min("recorded")).alias("from_lists"),
        )
    )


def rank_high_severity_types(df: DataFrame) -> DataFrame:
    """Rank violation types by their number of ``high_severity`` rows."""
    counts = value_counts(df.filter("high_severity"), NAME)
    return with_rank(counts, F.desc("count"), NAME).select(NAME, "rank", "count")


def ranking_to_json(ranking: DataFrame) -> DataFrame:
    """Serialize the names from ``rank_high_severity_types`` as a JSON array in rank order.

    Returns a single ``content`` value in the format that ``listed_types`` reads.
    """
    sorted_names = F.sort_array(F.collect_list(F.struct("rank", NAME)))[NAME]
    return ranking.agg(
        indented_json(sorted_names, ArrayType(StringType())).alias("content")
    )


def _parse_json_string_array(content: str | None) -> list[str]:
    """Return the strings in a JSON array, or an empty list for any other content.

    Uses Python because Spark's JSON parsers either ignore trailing text or reject duplicate keys.
    """

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    try:
        value = json.loads(
            content or "", parse_constant=reject_constant, parse_int=float
        )
    except (ValueError, RecursionError):
        return []
    items = value if isinstance(value, list) else []
    return [
        item.encode(errors="replace").decode()
        for item in items
        if isinstance(item, str)
    ]

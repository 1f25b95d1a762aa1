"""Approximate aggregations for very large crawls, using fixed-size sketches to limit shuffles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepfree.functions import findings
from stepfree.functions.arrays import prevent_inlining
from stepfree.functions.markup import MAX_CHARS
from stepfree.functions.text import collapsed

# 2^14 HyperLogLog registers give a standard error of 0.8%.
REGISTER_BITS = 14

# Pre-aggregate per-partition sketches into this many groups to avoid merging them all in one task.
MERGE_GROUPS = 512

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def violation_reach(violations: DataFrame) -> DataFrame:
    """Return each type's exact row count and approximate distinct page and host counts."""

    def approx_distinct(values: Column) -> Column:
        # A single sketch's estimate depends on input order; a self-union removes that dependence.
        sketch = F.hll_sketch_agg(values, REGISTER_BITS)
        return F.hll_sketch_estimate(F.hll_union(sketch, sketch))

    normalized = violations.withColumn("violation_name", findings.violation_type())
    return (
        normalized.filter(F.col("violation_name") != "")
        .groupBy("violation_name")
        .agg(
            F.count("*").alias("row_count"),
            approx_distinct(F.col("web_url_id")).alias("approx_pages"),
            approx_distinct(F.nullif(findings.extract_host(), F.lit(""))).alias(
                "approx_hosts"
            ),
        )
    )


def size_quantiles(fetches: DataFrame, max_chars: int = MAX_CHARS) -> DataFrame:
    """Estimate page size quantiles in characters per source type, within 0.01% rank error."""
    sizes = (
        fetches.filter(F.col("html").isNotNull())
        .select(
            "fetch_id", "source_type", F.length("html").cast("bigint").alias("size")
        )
        .distinct()
    )
    estimates = F.percentile_approx("size", list(QUANTILES.values()), accuracy=10_000)
    return sizes.groupBy("source_type").agg(
        F.count("*").alias("fetches"),
        F.max("size").alias("max_size"),
        F.count_if(F.col("size") > max_chars).alias("over_limit"),
        *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
    )


def frequent_elements(violations: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Find the heavy hitters among the affected HTML elements with a top-k sketch.

    Returns every element on at least ``1 / inverse_support`` of the rows, and none below half that
    threshold. With ten counters per possible result, the sketch error is under a quarter of the
    threshold, so filtering estimates at 75% of the threshold satisfies both guarantees. The sketch
    stores 64-bit hashes; a second pass looks up and counts the markup of the remaining candidates
    (at most ``2 * inverse_support``).
    """
    num_counters = F.lit(10 * inverse_support)
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", F.col("digest"), num_counters
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), num_counters
    )
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(2 * inverse_support)
    )
    elements = (
        violations.select(
            prevent_inlining(collapsed("affected_html_elements")).alias("element")
        )
        .filter(F.col("element") != "")
        .withColumn("digest", F.xxhash64("element"))
    )
    heavy_hitters = (
        elements.groupBy(F.spark_partition_id() % MERGE_GROUPS)
        .agg(F.count("*").alias("rows"), partial_sketch.alias("sketch"))
        .groupBy(F.lit("all"))
        .agg(F.sum("rows").alias("rows"), merged_sketch.alias("sketch"))
        .select("rows", F.inline(top_k))
        .filter(F.col("count") >= 0.75 * F.col("rows") / inverse_support)
        .select(F.col("item").alias("digest"))
    )
    frequent = elements.join(F.broadcast(heavy_hitters), "digest", "left_semi")
    return frequent.groupBy("element").agg(F.count("*").alias("approx_rows"))

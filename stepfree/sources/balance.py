"""Rebalance scans before expensive per-row work, without shuffling a large table.

Spark splits input by compressed size. This leaves cores idle on small tables and causes skew on
heavily duplicated rows, which compress so well that they all end up in a single task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A key is hot if it occurs at least this many times in one partition. Only the MAX_HOT_KEYS most
# frequent keys are rebalanced; the rest stay in their original partitions.
HOT_KEY_THRESHOLD = 1000
MAX_HOT_KEYS = 1000
SKETCH_COUNTERS = 1000

BYTES_PER_TASK = 64 * 2**20
SPLITS_PER_TASK = 32
TASKS_PER_CORE = 3


def estimate_task_count(spark: SparkSession, size_bytes: int) -> int:
    """Return the number of tasks needed for ``size_bytes``, with a minimum of one per core."""
    return max(spark.sparkContext.defaultParallelism, -(-size_bytes // BYTES_PER_TASK))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Ensure at least one partition per core. Large tables already have enough and are unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df


def rebalance_scan(df: DataFrame, key_column: str, *, copies_count: bool) -> DataFrame:
    """Apply ``ensure_parallelism`` or, if there are enough partitions, mitigate hot-key skew.

    Hot keys are detected with a frequency sketch of ``key_column``. Their rows are repartitioned
    round-robin if ``copies_count`` is true, and deduplicated otherwise.
    """
    if (repartitioned_df := ensure_parallelism(df)) is not df:
        return repartitioned_df
    hot_keys = _find_hot_keys(df, key_column)
    if not hot_keys:
        return df
    is_hot_key = F.col(key_column).isin(hot_keys)
    hot_df = df.filter(is_hot_key)
    remaining_df = df.filter(~is_hot_key | F.col(key_column).isNull())
    num_partitions = df.rdd.getNumPartitions()
    return remaining_df.union(
        hot_df.repartition(num_partitions) if copies_count else hot_df.distinct()
    )


def coalesce_file_scan(files_df: DataFrame) -> DataFrame:
    """Coalesce a whole-file scan, since Spark packs at most 32 files per task, however small.

    The largest files come first, so a few tasks per core are kept to balance the load.
    """
    min_partitions = (
        TASKS_PER_CORE * files_df.sparkSession.sparkContext.defaultParallelism
    )
    return files_df.coalesce(
        max(min_partitions, files_df.rdd.getNumPartitions() // SPLITS_PER_TASK)
    )


def _find_hot_keys(df: DataFrame, key_column: str) -> list:
    """Find hot keys with per-partition sketches, which avoids shuffling by key.

    Approximation errors affect only load balance, not correctness.
    """
    top_keys = F.call_function(
        "approx_top_k", F.col(key_column), F.lit(100), F.lit(SKETCH_COUNTERS)
    )
    sketches_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"), top_keys.alias("top")
    )
    count_lower_bound = F.col("count") - 2 * F.col("rows") / SKETCH_COUNTERS
    hot_keys_df = (
        sketches_df.select("rows", F.inline("top"))
        .dropna()
        .filter(count_lower_bound >= HOT_KEY_THRESHOLD)
    )
    counts_df = hot_keys_df.groupBy("item").agg(F.sum("count").alias("count"))
    return [row.item for row in counts_df.orderBy(F.desc("count")).take(MAX_HOT_KEYS)]

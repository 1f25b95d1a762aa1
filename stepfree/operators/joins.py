"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepfree import storage


def lookup_join(
    facts: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to ``lookup``, using a broadcast join if it is small, else a salted join."""
    materialized, is_small = storage.collect_or_materialize(lookup)
    if not is_small:
        return salted_join(facts, materialized, key, how)
    return facts.join(F.broadcast(materialized), key, how)


def deduplicate_wide_rows(df: DataFrame, key: str, keys_df: DataFrame) -> DataFrame:
    """Deduplicate wide rows. ``keys_df`` must contain every row's key and be cheap to scan.

    If few keys are duplicated, only their rows are shuffled. The check is skipped for single-file
    tables, where it costs more than it saves.
    """
    duplicate_keys = (
        keys_df.groupBy(key)
        .count()
        .filter("count > 1")
        .select(F.col(key).alias("repeated"))
    )
    collected_keys = (
        storage.collect_if_small(duplicate_keys)
        if len(keys_df.inputFiles()) > 1
        else None
    )
    if collected_keys is None:
        return df.distinct()
    broadcast_keys = F.broadcast(
        df.sparkSession.createDataFrame(collected_keys, duplicate_keys.schema)
    )
    condition = F.col(key).eqNullSafe(F.col("repeated"))
    unique_df, duplicates_df = (
        df.join(broadcast_keys, condition, how) for how in ("left_anti", "left_semi")
    )
    return unique_df.union(duplicates_df.distinct())


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Run a shuffle join (inner, left, semi or anti), salting the hot keys of ``facts``.

    Each hot key is split into salt buckets of about a quarter of the average partition size, and
    only its ``lookup`` rows are replicated to each bucket. There are therefore fewer hot keys than
    four times the partition count, which bounds the size of the only broadcast. Null keys are
    salted like any other. The salt is hashed from the ``salt_by`` columns (all by default).
    """
    spark = facts.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    key_counts = facts.groupBy(F.col(key).alias("hot_key")).count()
    buckets_per_key = F.ceil(
        F.col("count") / key_counts.agg(F.sum("count")).scalar() * 4 * num_partitions
    ).cast("int")
    hot_keys = storage.compute_once(
        key_counts.select("hot_key", buckets_per_key.alias("slices")).filter(
            "slices > 1"
        )
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(
            F.broadcast(hot_keys), F.col(key).eqNullSafe(F.col("hot_key")), "left"
        )
        return joined.select(*df.columns, salt.alias("salt"))

    num_buckets = F.coalesce("slices", F.lit(1))
    # The partition id spreads identical rows and, unlike a random salt, is stable across retries.
    fact_salt = F.pmod(
        F.hash(F.spark_partition_id(), *(salt_by or facts.columns)), num_buckets
    )
    lookup_salts = F.explode(F.sequence(F.lit(0), num_buckets - 1))
    # Force a sort-merge join: Spark's size estimate ignores replication and could pick a broadcast.
    salted_lookup = add_salt(lookup, lookup_salts).hint("merge")
    return (
        add_salt(facts, fact_salt).join(salted_lookup, [key, "salt"], how).drop("salt")
    )

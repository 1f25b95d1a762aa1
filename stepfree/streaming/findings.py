"""Streaming queries over raw findings: the clean table, daily totals and most frequent types.

Scan results can arrive weeks late and must all be counted, so these queries use no watermark.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stepfree.columns import NAME
from stepfree.functions.numbers import percentage
from stepfree.operators import domains
from stepfree.operators.cleaning import CLEAN_SCHEMA, clean
from stepfree.operators.frequencies import TOP_TYPES, top_n_by_count, top_n_by_rank
from stepfree.streaming.keyed_table import KeyedTable
from stepfree.streaming.queries import start, start_with_rocksdb_state


def clean_table(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(CLEAN_SCHEMA).parquet(f"{target}/clean_violations")


def start_cleaning(
    violations: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate findings by ``id``, clean them and append them to ``clean_table``.

    Duplicates are dropped however late they arrive. The state store holds only the ids seen so far.
    """
    deduplicated_df = violations.mapInArrow(
        _drop_local_duplicates, violations.schema
    ).dropDuplicates(["id"])
    writer = clean(deduplicated_df).writeStream.format("parquet")
    writer = writer.option("path", f"{target}/clean_violations")
    return start_with_rocksdb_state(violations.sparkSession, writer, target, interval)


def daily_totals_table(spark: SparkSession, target: str) -> KeyedTable:
    schema = """scan_day date, domain_category string, row_count bigint, total_violations bigint,
        high_severity_rows bigint"""
    return KeyedTable(
        spark, f"{target}/daily_totals", schema, ("scan_day", "domain_category")
    )


def start_daily_totals(
    violations: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the days and domains updated by each micro-batch into ``daily_totals_table``."""
    table = daily_totals_table(violations.sparkSession, target)
    writer = domains.daily_totals(clean(violations)).writeStream.outputMode("update")
    writer = writer.foreachBatch(lambda updates_df, _: table.apply(updates_df))
    return start(writer, target, interval)


def top_types_table(spark: SparkSession, target: str) -> KeyedTable:
    schema = "violation_name string, rank int, count bigint, percentage double"
    return KeyedTable(spark, f"{target}/top_violations", schema, ("violation_name",))


def start_top_types(
    violations: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Overwrite ``top_types_table`` after each non-empty micro-batch.

    The state store counts every type, so a type that enters the top N late has its full count.
    Counts only increase, so only the previous top N and the batch's types need to be read.
    """
    table = top_types_table(violations.sparkSession, target)

    def publish_top_types(updates_df: DataFrame, _: int) -> None:
        top_updates = top_n_by_count(updates_df, NAME, TOP_TYPES + 1).toArrow()
        candidates_df = updates_df.sparkSession.createDataFrame(
            top_updates, updates_df.schema
        )
        counts_df = (
            candidates_df.union(table.read().select(NAME, "count"))
            .groupBy(NAME)
            .agg(F.max("count").alias("count"))
        )
        percent_of_total = percentage(
            F.col("count"), F.max("count").over(Window.partitionBy()), 2
        )
        types_df = counts_df.withColumn("percentage", percent_of_total).filter(
            F.col(NAME).isNotNull()
        )
        if top_updates.num_rows:
            table.replace(top_n_by_rank(types_df, TOP_TYPES, F.desc("count"), NAME))

    # Count each row a second time under a null key to track the grand total.
    names_df = violations.filter(F.col(NAME).isNotNull()).select(
        F.explode(F.array(NAME, F.lit(None))).alias(NAME)
    )
    writer = names_df.groupBy(NAME).count().writeStream.outputMode("update")
    return start(writer.foreachBatch(publish_top_types), target, interval)


def _drop_local_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch by ``id``, as Spark's streaming dedup has no map-side step."""
    for batch in batches:
        yield batch.take(pc.index_in(pc.unique(batch["id"]), batch["id"]))

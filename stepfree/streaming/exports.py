"""Streaming ingestion of scanner CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stepfree.columns import NAME
from stepfree.functions.numbers import total
from stepfree.sources.balance import coalesce_file_scan
from stepfree.sources.csv_files import parse_uneven_exports
from stepfree.sources.sinks import write_table
from stepfree.sources.tables import SCHEMAS
from stepfree.streaming.keyed_table import KeyedTable
from stepfree.streaming.queries import start


def records_table(spark: SparkSession, target: str) -> DataFrame:
    schema = f"file_name string, {SCHEMAS['violations']}, batch bigint"
    return spark.read.schema(schema).parquet(f"{target}/records")


def totals_table(spark: SparkSession, target: str) -> KeyedTable:
    schema = f"{NAME} string, records bigint, files bigint, total_violations bigint"
    return KeyedTable(spark, f"{target}/type_totals", schema, (NAME,))


def start_ingest(
    files_df: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that runs ``ingest_batch`` on each micro-batch from ``stream_files``."""
    writer = files_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: ingest_batch(batch_df, batch_id, target)
    )
    return start(writer, target, interval)


def ingest_batch(files_df: DataFrame, batch_id: int, target: str) -> None:
    """Append the parsed records to ``records_table`` and upsert the totals in ``totals_table``.

    Idempotent: the totals version matches ``batch_id``, so a committed batch replayed after a
    restart is skipped. Each file belongs to only one batch, so distinct file counts are additive.
    """
    totals = totals_table(files_df.sparkSession, target)
    if batch_id < totals.next_version():
        return
    parsed_df = parse_uneven_exports(
        coalesce_file_scan(files_df).withColumnRenamed("path", "file_name")
    )
    records_df = write_table(parsed_df, f"{target}/records/batch={batch_id}")
    batch_totals_df = (
        records_df.filter(F.col(NAME).isNotNull())
        .groupBy(NAME)
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("file_name").alias("files"),
            total("violation_count").alias("total_violations"),
        )
    )
    combined_df = batch_totals_df.unionByName(
        totals.read(matching=batch_totals_df.select(NAME))
    )
    totals.apply(
        combined_df.groupBy(NAME).agg(
            *[F.sum(column).alias(column) for column in batch_totals_df.columns[1:]]
        )
    )

"""Maintain each page's open violations: the types found in its latest successful scan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stepfree.columns import NAME, PAGE, TIME
from stepfree.operators.page_history import successful_findings
from stepfree.streaming.keyed_table import PAGE_BUCKETS, KeyedTable
from stepfree.streaming.queries import start


def read_open_violations(spark: SparkSession, target: str) -> DataFrame:
    return _scan_table(spark, target).read().filter(F.col(NAME) != "")


def merge_batch(violations: DataFrame, target: str) -> None:
    """Merge scan results into the table. Batches may arrive out of order or be replayed."""
    table = _scan_table(violations.sparkSession, target)
    incoming = successful_findings(violations)
    changes = compute_changes(
        table.read(matching=incoming.select(PAGE).distinct()), incoming
    )
    table.apply(changes.withColumn("deleted", F.col("action") == "delete"))


def start_merging(
    violations: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that runs ``merge_batch`` on each micro-batch."""
    writer = violations.writeStream.foreachBatch(
        lambda batch, _: merge_batch(batch, target)
    )
    return start(writer, target, interval)


def compute_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the changes from ``incoming``, with ``action`` set to 'insert', 'update' or 'delete'."""
    combined = stored.withColumn("stored_id", F.col("id")).unionByName(
        incoming.select(stored.columns), allowMissingColumns=True
    )
    latest_row = F.max(F.struct(TIME, "id", "violation_impact", "violation_count"))
    latest_per_type = combined.groupBy(PAGE, NAME).agg(
        latest_row.alias("row"), F.max("stored_id").alias("stored_id")
    )
    latest_scans = combined.groupBy(PAGE).agg(F.max(TIME).alias("current_scan"))
    is_stored = F.col("stored_id").isNotNull()
    is_open = F.col("row")[TIME] == F.col("current_scan")
    action = (
        F.when(is_open & ~is_stored, "insert")
        .when(is_open & (F.col("row.id") != F.col("stored_id")), "update")
        .when(~is_open & is_stored, "delete")
    )
    changes = latest_per_type.join(latest_scans, PAGE).select(
        PAGE, NAME, "row.*", action.alias("action")
    )
    return changes.filter(F.col("action").isNotNull())


def _scan_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the backing table. Clean scans keep an empty-name row to detect late, older scans."""
    schema = f"""{PAGE} bigint, {NAME} string, id bigint, {TIME} timestamp,
        violation_impact string, violation_count bigint"""
    return KeyedTable(
        spark, f"{target}/open_violations", schema, (PAGE, NAME), PAGE_BUCKETS
    )

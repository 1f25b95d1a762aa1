"""Maintain each page's current risk level from a stream of fetches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stepfree.columns import PAGE
from stepfree.operators.fetches import latest_per_page
from stepfree.operators.inspection import Inspector
from stepfree.streaming.keyed_table import PAGE_BUCKETS, KeyedTable
from stepfree.streaming.queries import start


def risk_table(spark: SparkSession, target: str) -> KeyedTable:
    schema = f"""{PAGE} bigint, fetch_id bigint, fetched_at timestamp, labels array<string>,
        high_severity_count int, risk_level string"""
    return KeyedTable(spark, f"{target}/page_risk", schema, (PAGE,), PAGE_BUCKETS)


def start_page_risk(
    fetches: DataFrame, inspector: Inspector, target: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that upserts each micro-batch of fetches into ``risk_table``."""
    table = risk_table(fetches.sparkSession, target)
    writer = fetches.writeStream.foreachBatch(
        lambda batch, _: upsert_risk(table, inspector, batch)
    )
    return start(writer, target, interval)


def upsert_risk(table: KeyedTable, inspector: Inspector, fetches: DataFrame) -> None:
    """Score fetches before shuffling, then upsert each page's latest if newer than the stored one."""
    fetch_order = F.struct("fetched_at", "fetch_id")
    stored = table.read(matching=fetches.select(PAGE).distinct()).select(
        PAGE, fetch_order.alias("stored")
    )
    is_newer = F.col("stored").isNull() | (fetch_order > F.col("stored"))
    latest = latest_per_page(inspector.assess(fetches))
    table.apply(latest.join(stored, PAGE, "left").filter(is_newer))

"""Load pages for inspection from URLs, files or inline text.

Each loader returns ``(fetch_id, source_type, source_value, html)``, like the page_fetches table.
"""

import http.client
import logging
import urllib.parse
import urllib.request
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfree import storage
from stepfree.functions.text import decode_file_content, valid_utf8_text
from stepfree.sources.balance import estimate_task_count

log = logging.getLogger(__name__)

TIMEOUT_SECONDS = 20
REQUESTS_PER_TASK = 16
TYPICAL_PAGE_BYTES = 64 * 2**10


def pages_from_files(files_df: DataFrame) -> DataFrame:
    """Convert ``(path, content)`` rows to pages, using the path as ``fetch_id``."""
    return _select_page_columns(
        files_df,
        F.col("path"),
        "file",
        F.col("path"),
        decode_file_content(F.col("content")),
    )


def pages_from_texts(spark: SparkSession, texts: Sequence[str]) -> DataFrame:
    """Convert HTML strings to pages, with ``fetch_id`` numbered from 1."""
    texts_df = spark.createDataFrame(
        list(enumerate(texts, start=1)), "number bigint, text string"
    )
    return _select_page_columns(
        texts_df, F.col("number"), "text", F.lit("inline"), F.col("text")
    )


def pages_from_urls(
    urls_df: DataFrame, schemes: Sequence[str] = ("http", "https")
) -> DataFrame:
    """Download each distinct ``url`` on the executors, using the URL as ``fetch_id``.

    ``html`` is null if the download fails or the scheme is not allowed. Responses are materialized
    eagerly so that downstream steps and their retries do not repeat the requests.
    """

    def download(url: str) -> bytes | None:
        try:
            if urllib.parse.urlsplit(url).scheme not in schemes:
                return None
            with urllib.request.urlopen(url, timeout=TIMEOUT_SECONDS) as response:
                return response.read()
        except (OSError, ValueError, http.client.HTTPException):
            return None

    def download_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk_size = 8 * REQUESTS_PER_TASK
        with ThreadPoolExecutor(REQUESTS_PER_TASK) as pool:
            for batch in batches:
                for offset in range(0, batch.num_rows, chunk_size):
                    chunk = batch.slice(offset, chunk_size)
                    bodies = list(pool.map(download, chunk["url"].to_pylist()))
                    yield chunk.append_column("body", pa.array(bodies, pa.binary()))

    num_partitions = estimate_task_count(
        urls_df.sparkSession, urls_df.count() * TYPICAL_PAGE_BYTES
    )
    distinct_urls_df = (
        urls_df.select("url").dropna().distinct().repartition(num_partitions, "url")
    )
    responses_df = distinct_urls_df.mapInArrow(
        download_partition, "url string, body binary"
    )
    fetched_df = storage.materialize(responses_df, "responses")
    if num_failed := fetched_df.filter(F.col("body").isNull()).count():
        log.warning("%d addresses could not be downloaded", num_failed)
    return _select_page_columns(
        fetched_df, F.col("url"), "url", F.col("url"), valid_utf8_text(F.col("body"))
    )


def _select_page_columns(
    df: DataFrame,
    fetch_id: Column,
    source_type: str,
    source_value: Column,
    html: Column,
) -> DataFrame:
    return df.select(
        fetch_id.alias("fetch_id"),
        F.lit(source_type).alias("source_type"),
        source_value.alias("source_value"),
        html.alias("html"),
    )

"""List, read and write whole files on the executors as ``(path, content, length)`` rows.

Spark's built-in file source holds the full listing on the driver, and skips empty files and names
that start with '.' or '_', which are common in saved sites. This module uses PyArrow's file
systems instead: local paths, HDFS, S3, GCS and Azure.
"""

import posixpath
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfree import storage
from stepfree.functions.arrays import prevent_inlining
from stepfree.functions.text import decode_file_content
from stepfree.sources.balance import estimate_task_count

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# Opening a file takes about as long as reading this many bytes.
OPEN_COST_BYTES = 64 * 2**10

_BATCH_BYTES = 16 * 2**20
_SCHEME_AND_AUTHORITY = r"\A[^/]*(//[^/]*)?"
_CHECKSUM_FILE = re.compile(r"\..*\.crc")
_LISTING_SCHEMA = pa.schema({"path": pa.string(), "length": pa.int64()})


def read_files(spark: SparkSession, location: str) -> DataFrame:
    """Read a single file, or a folder recursively with paths relative to that folder.

    Only Hadoop's local checksum sidecar files ('.NAME.crc') are skipped.
    """
    if not storage.exists(spark, location):
        raise FileNotFoundError(location)
    uri = _to_arrow_uri(spark, location)
    if storage.is_folder(spark, location):
        listing_df, read_cost_bytes = _list_files(spark, uri)
    else:
        (uri, file_name), read_cost_bytes = posixpath.split(uri), storage.size(
            spark, location
        )
        listing_df = spark.createDataFrame(
            pa.table([[file_name], [read_cost_bytes]], schema=_LISTING_SCHEMA)
        )
    content = _read_contents(uri, F.col("path")).alias("content")
    return listing_df.repartition(
        estimate_task_count(spark, read_cost_bytes), "path"
    ).select("path", content, "length")


def read_files_at(paths_df: DataFrame, folder: str) -> DataFrame:
    """Read each distinct file in the ``path`` column, skipping unreadable files.

    Relative paths resolve against ``folder``, absolute paths against the root of its file system.
    """
    spark = paths_df.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct_paths_df = (
        paths_df.select("path").dropna().distinct().repartition(num_partitions, "path")
    )
    files_df = distinct_paths_df.withColumn(
        "content",
        prevent_inlining(
            _read_contents(_to_arrow_uri(spark, folder), F.col("path"), True)
        ),
    )
    return files_df.dropna().withColumn(
        "length", F.octet_length("content").cast("bigint")
    )


def read_text_files(spark: SparkSession, location: str) -> DataFrame:
    """Read files with ``read_files`` and decode ``content`` as text."""
    return read_files(spark, location).withColumn(
        "content", decode_file_content(F.col("content"))
    )


def stream_files(
    spark: SparkSession, folder: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream files as they arrive under ``folder``, emitting each file once.

    In a landing folder, a name that starts with '.' or '_' marks a file still being written.
    """
    reader = spark.readStream.format("binaryFile").schema(FILE_SCHEMA)
    files_df = reader.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    ).load(folder)
    root = re.sub(_SCHEME_AND_AUTHORITY, "", storage.qualify_path(spark, folder))
    relative_path = F.substr(
        F.regexp_replace("path", _SCHEME_AND_AUTHORITY, ""), F.lit(len(root) + 2)
    )
    return files_df.select(relative_path.alias("path"), "content", "length")


def write_files(df: DataFrame, folder: str, *sort_columns: Column | str) -> None:
    """Write each row's ``content`` to its ``path`` under ``folder``, overwriting existing files.

    With ``sort_columns``, all rows that share a path are streamed into one file in that order.
    A retried task rewrites each file from the beginning.
    """
    storage.make_folder(df.sparkSession, folder)
    uri = _to_arrow_uri(df.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = pyarrow.fs.FileSystem.from_uri(uri)
        rows = (
            row
            for batch in batches
            for row in zip(batch["path"].to_pylist(), batch["content"])
        )
        for path, file_rows in groupby(rows, key=lambda row: row[0]):
            target_path = posixpath.normpath(f"{root}/{path}")
            if not target_path.startswith(f"{root}/"):
                raise ValueError(f"{path!r} is not a path inside {uri}")
            file_system.create_dir(posixpath.dirname(target_path))
            with file_system.open_output_stream(
                target_path, compression=None
            ) as stream:
                stream.writelines(content.as_buffer() for _, content in file_rows)
        return iter(())

    if sort_columns:
        df = df.repartition("path").sortWithinPartitions("path", *sort_columns)
    df.select("path", F.col("content").cast("binary")).mapInArrow(
        write_partition, "path string"
    ).collect()


def _list_files(spark: SparkSession, uri: str) -> tuple[DataFrame, int]:
    """List files breadth-first and return the listing with its estimated read cost in bytes."""

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = pyarrow.fs.FileSystem.from_uri(uri)
        for folder in (path for batch in batches for path in batch["path"].to_pylist()):
            entries = [
                {"path": posixpath.join(folder, entry.base_name), "length": entry.size}
                for entry in file_system.get_file_info(
                    pyarrow.fs.FileSelector(f"{root}/{folder}")
                )
                if entry.type == pyarrow.fs.FileType.Directory
                or (entry.is_file and not _CHECKSUM_FILE.fullmatch(entry.base_name))
            ]
            yield pa.RecordBatch.from_pylist(entries, _LISTING_SCHEMA)

    is_folder = F.col("length").isNull()
    folders_df = spark.range(1, numPartitions=1).select(F.lit("").alias("path"))
    files_df = None
    read_cost_bytes = 0
    while True:
        level_df = storage.materialize(
            folders_df.mapInArrow(list_entries, "path string, length long"), "listing"
        )
        files_df = (
            level_df.filter(~is_folder)
            if files_df is None
            else files_df.union(level_df.filter(~is_folder))
        )
        num_subfolders, level_cost_bytes = level_df.agg(
            F.count_if(is_folder), F.sum(F.col("length") + OPEN_COST_BYTES)
        ).first()
        read_cost_bytes += level_cost_bytes or 0
        if not num_subfolders:
            return files_df, read_cost_bytes
        folders_df = level_df.filter(is_folder).repartition(
            min(num_subfolders, estimate_task_count(spark, num_subfolders * 2**20))
        )


def _read_contents(uri: str, path: Column, null_if_unreadable: bool = False) -> Column:
    @F.arrow_udf("binary")
    def read_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        file_system, root = pyarrow.fs.FileSystem.from_uri(uri)

        def read_file(file_path: str) -> bytes | None:
            try:
                with file_system.open_input_file(
                    posixpath.join(root, file_path)
                ) as file:
                    return file.read()
            except (OSError, ValueError):
                if null_if_unreadable:
                    return None
                raise

        for file_paths in batches:
            buffer, buffered_bytes = [], 0
            for content in map(read_file, file_paths.to_pylist()):
                if buffered_bytes > _BATCH_BYTES:
                    yield pa.array(buffer, pa.binary())
                    buffer, buffered_bytes = [], 0
                buffer.append(content)
                buffered_bytes += len(content or b"")
            yield pa.array(buffer, pa.binary())

    return read_batches(path)


def _to_arrow_uri(spark: SparkSession, location: str) -> str:
    """Convert ``location`` to a URI or local path that PyArrow accepts."""
    return re.sub(r"\As3a:", "s3:", storage.qualify_path(spark, location)).removeprefix(
        "file:"
    )

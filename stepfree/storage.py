"""Storage helpers for intermediate results that jobs reuse.

Everything goes under the shared folder set by ``spark.checkpoint.dir``, so intermediate results
survive executor loss.
"""

import logging
import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stepfree.session import setting

log = logging.getLogger(__name__)

# A result within both limits can be collected to the driver and broadcast.
SMALL_ROWS = 100_000
MAX_COLLECT_BYTES = 16 * 2**20

# Parquet pages already have checksums. On a mounted folder Hadoop would add a checksum sidecar to
# each file, and without its native library it spawns a process for every file it creates.
_SCRATCH_OPTIONS = {
    "compression": "zstd",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Scratch folders created during the current ``materialize_steps`` call.
_step_folders: ContextVar[list[str]] = ContextVar("step_folders")


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    spark_context = spark.sparkContext
    folder = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark_context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="stepfree-"))
    return spark_context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a scratch folder under the shared folder, to be deleted on application exit."""
    folder = f"{shared_folder(spark)}/stepfree/scratch/{purpose}-{uuid.uuid4().hex}"
    file_system, path = _get_filesystem_and_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    _step_folders.get([]).append(folder)
    return folder


def output_folder(spark: SparkSession, output_dir: str | None, job: str) -> str:
    """Return ``output_dir``, defaulting to a folder for ``job`` under the shared folder."""
    folder = output_dir or f"{shared_folder(spark)}/stepfree/output/{job}"
    log.info("%s writes to %s", job, folder)
    return folder


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new scratch table, retained until application exit, and read it back.

    Upstream shuffle files are not needed after the write, so Spark cleans them up immediately.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark, purpose)
    with setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        df.write.options(**_SCRATCH_OPTIONS).parquet(folder, mode="append")
    reader = spark.read.option("parquet.page.verify-checksum.enabled", True)
    return reader.schema(df.schema).parquet(folder)


def materialize_steps(steps: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """Materialize the result of ``steps``, then delete its intermediate scratch tables."""
    scratch_folders: list[str] = []
    token = _step_folders.set(scratch_folders)
    try:
        df = steps()
    finally:
        _step_folders.reset(token)
    result_df = materialize(df, purpose)
    for folder in scratch_folders:
        remove(df.sparkSession, folder)
    return result_df


def collect_if_small(df: DataFrame) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return ``None`` if it exceeds the row or byte limit."""
    head = df.limit(SMALL_ROWS + 1).toArrow()
    return (
        head
        if head.num_rows <= SMALL_ROWS and head.nbytes <= MAX_COLLECT_BYTES
        else None
    )


def collect_or_materialize(df: DataFrame) -> tuple[DataFrame, bool]:
    """Collect ``df`` if it is small, otherwise materialize it. Return ``(result, is_small)``.

    ``df`` is cached during the size check so that a large result is not computed twice.
    """
    spark = df.sparkSession
    with setting(
        spark, "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true"
    ):
        df.persist()
    try:
        arrow_table = collect_if_small(df)
        if arrow_table is None:
            return materialize(df, "summary"), False
        return spark.createDataFrame(arrow_table, df.schema), True
    finally:
        df.unpersist()


def compute_once(summary: DataFrame) -> DataFrame:
    """Compute an aggregate once for reuse, coalescing it to one partition if it is small."""
    result_df, is_small = collect_or_materialize(summary)
    return result_df.coalesce(1) if is_small else result_df


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as an absolute path with its scheme, as Spark's readers report it."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.isDirectory(path)


def size(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def remove(spark: SparkSession, folder: str) -> None:
    """Delete a folder recursively. Use only on folders that the caller wrote in this run."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    file_system.delete(path, True)


def make_folder(spark: SparkSession, folder: str) -> None:
    file_system, path = _get_filesystem_and_path(spark, folder)
    file_system.mkdirs(path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names directly inside ``folder``, or an empty list if it does not exist."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    return [status.getPath().getName() for status in file_system.listStatus(path)]


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path

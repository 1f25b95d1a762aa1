"""SparkSession builders tuned for these jobs. The jobs also run with any other session."""

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Spark sends Python Arrow batches of up to 64 MB, a limit that large tables of HTML pages reach.
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
PAGE_BATCH_SIZE = "4m"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rows containing full HTML pages are large, so use a smaller batch size than the default.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Recording a call site for each column expression costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_JVM_OPTION_VARIABLES = (
    "JAVA_TOOL_OPTIONS JDK_JAVA_OPTIONS _JAVA_OPTIONS SPARK_SUBMIT_OPTS".split()
)


def build_session(
    app_name: str = "stepfree",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` supplies it."""
    builder = SparkSession.builder.appName(app_name).config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def local_session(
    cores: str = "*", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session, overriding defaults unsuited to a single machine."""
    defaults = {
        "spark.sql.shuffle.partitions": (
            cores if cores.isdigit() else str(os.cpu_count())
        ),
        "spark.driver.memory": "4g",
    }
    # Parallel GC suits batch workloads, but the JVM fails to start if two collectors are selected.
    jvm_options = " ".join(
        value for name, value in os.environ.items() if name in _JVM_OPTION_VARIABLES
    )
    if "GC" not in jvm_options:
        defaults["spark.driver.extraJavaOptions"] = "-XX:+UseParallelGC"
    return build_session(master=f"local[{cores}]", settings=defaults | (settings or {}))


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of a ``with`` block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)

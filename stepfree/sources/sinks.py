"""Sinks for publishing results. Each writer overwrites only the table at its target path."""

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stepfree import storage

# Use RFC 4180 quoting, and preserve whitespace and sub-second timestamp precision.
CSV_FORMAT = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# With an unused null marker, only an unquoted empty field is null and "" stays an empty string.
_UNUSED_NULL_MARKER = "\x00null\x00"


def overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer. Raise if ``path`` holds anything but a Spark-written table."""
    spark = df.sparkSession
    if not storage.exists(spark, f"{path}/_SUCCESS"):
        child_names = storage.list_child_names(spark, path)
        if not all(name.startswith(("part-", "_temporary")) for name in child_names):
            raise FileExistsError(
                f"{path} holds something other than a table written by Spark"
            )
    return df.write.mode("overwrite").option("path", path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and read it back, so that downstream steps do not recompute it."""
    overwrite_writer(df, path).format("parquet").save()
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Write a CSV table of any size, one file per partition."""
    overwrite_writer(df, path).format("csv").options(header=header, **CSV_FORMAT).save()


def write_summary(
    summary_df: DataFrame, path: str, *sort_columns: Column | str
) -> None:
    """Write an aggregate as a single sorted CSV file for easy viewing."""
    write_csv(_to_single_sorted_partition(summary_df, *sort_columns), path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, header: bool = True
) -> DataFrame:
    """Read the output of ``write_csv`` or ``write_summary`` losslessly."""
    reader = spark.read.options(nullValue=_UNUSED_NULL_MARKER, **CSV_FORMAT)
    return reader.csv(path, schema, header=header, multiLine=True)


def write_matrix(column_names: list[str], matrix_df: DataFrame, path: str) -> None:
    """Write ``(key, counts)`` rows as one CSV file, expanding ``counts`` into ``column_names``.

    The header is written as a data row, since Spark rejects column names that differ only in case.
    """
    key_column = matrix_df.columns[0]
    header = matrix_df.sparkSession.range(1, numPartitions=1).select(
        F.lit(0), F.lit([key_column, *column_names])
    )
    cells = F.array_prepend(F.col("counts").cast("array<string>"), F.col(key_column))
    lines_df = header.union(matrix_df.select(F.lit(1), cells)).toDF("part", "cells")
    columns = [F.col("cells")[index] for index in range(len(column_names) + 1)]
    write_csv(
        _to_single_sorted_partition(lines_df, "part", "cells").select(columns),
        path,
        header=False,
    )


def read_matrix(
    spark: SparkSession, path: str, max_value_columns: int
) -> tuple[list[str], DataFrame]:
    """Read the output of ``write_matrix`` and return the column names and the matrix."""
    cell_columns = [f"cell_{index}" for index in range(max_value_columns)]

    def build_schema(cell_type: str) -> str:
        return ", ".join(
            ["key string", *[f"{column} {cell_type}" for column in cell_columns]]
        )

    header = read_csv(spark, path, build_schema("string"), header=False).first()
    key_column, *column_names = [name for name in header if name is not None]
    counts = (
        F.array(*cell_columns[: len(column_names)])
        .cast("array<bigint>")
        .alias("counts")
    )
    return column_names, read_csv(spark, path, build_schema("bigint")).select(
        F.col("key").alias(key_column), counts
    )


def _to_single_sorted_partition(
    df: DataFrame, *sort_columns: Column | str
) -> DataFrame:
    return df.repartition(1).sortWithinPartitions(*sort_columns)

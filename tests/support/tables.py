"""Helpers for building small test tables and comparing results row by row."""

import itertools
import math
from collections import Counter
from collections.abc import Iterable
from datetime import UTC, datetime
from fractions import Fraction
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stepfree.sources.tables import SCHEMAS, table_path

_ids = itertools.count(1_000_000)


def day(day_of_month: int, hour: int = 12) -> datetime:
    return datetime(2025, 3, day_of_month, hour, tzinfo=UTC)


def make_finding(name: str | None = "region", page: int = 1, **overrides) -> dict:
    """Build a violations row for a successful scan. Other columns are null unless provided."""
    defaults = {"id": next(_ids), "scrape_status": "scraped", "scraped_at": day(1)}
    return defaults | {"violation_name": name, "web_url_id": page} | overrides


def make_fetch(html: str | None, **overrides) -> dict:
    source = {"source_type": "text", "source_value": "inline"}
    return (
        {"fetch_id": next(_ids), "fetched_at": day(1), "html": html}
        | source
        | overrides
    )


def make_arrow_table(name: str, records: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def make_table(spark, name: str, records: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, records), SCHEMAS[name])


def make_pages(spark, texts: list[str | None]) -> DataFrame:
    """Build a ``page_fetches`` DataFrame, using each index in ``texts`` as the ``fetch_id``."""
    return make_table(
        spark,
        "page_fetches",
        [make_fetch(html, fetch_id=n) for n, html in enumerate(texts)],
    )


def write_data_dir(output_dir: Path, **tables: list[dict]) -> str:
    """Write the given tables to a data directory. All other tables are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            table_path(str(output_dir), name),
        )
    return str(output_dir)


def load(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def evaluate(spark, expression, values: list, data_type: str = "string") -> list:
    """Apply ``expression`` to each of ``values`` and return the results in input order."""
    df = spark.createDataFrame(list(enumerate(values)), f"place int, value {data_type}")
    return [
        result for _, result in sorted(rows(df.select("place", expression(df.value))))
    ]


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    columns = (result.toArrow() if isinstance(result, DataFrame) else result).columns
    return list(zip(*[column.to_pylist() for column in columns]))


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return pa.table(connection.sql(statement))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates, comparing floats to 9 digits."""
    actual = sorted(
        rows(actual) if isinstance(actual, DataFrame) else actual, key=_row_sort_key
    )
    expected = sorted(expected, key=_row_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_approx_equal, row, expected_row)
        ), (row, expected_row)
    assert len(actual) == len(expected), (len(actual), len(expected))


def assert_stratified(
    assignments: list[tuple[str, str]], test_fraction: Fraction = Fraction(1, 5)
) -> None:
    label_counts = Counter(label for label, _ in assignments)
    test_counts = Counter(label for label, split in assignments if split == "test")
    assert test_counts.total() == math.ceil(len(assignments) * test_fraction)
    for label, count in label_counts.items():
        assert (
            abs(
                test_counts[label]
                - Fraction(count * test_counts.total(), len(assignments))
            )
            < 1
        )


def _approx_equal(found, wanted) -> bool:
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [value for value in row if not isinstance(value, float)]
    string_keys = [
        str(value.timestamp() if isinstance(value, datetime) else value)
        for value in non_floats
    ]
    return string_keys, [value for value in row if isinstance(value, float)]

import csv
import json
from pathlib import Path
from stepfree.plans import features, preparation, summaries
from stepfree.sources import sinks
from stepfree.sources.tables import SCHEMAS
from tests.support.tables import assert_same_rows, load, rows, make_table


def read_csv_rows(directory: Path) -> list[list[str]]:
    (csv_path,) = directory.glob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def test_profile_counts_nulls_and_writes_lossless_backup(spark, any_dir, tmp_path):
    raw_rows = load(any_dir, "violations")
    profile_df = preparation.profile_raw_violations(spark, any_dir, str(tmp_path))
    expected = []
    for position, column_ddl in enumerate(SCHEMAS["violations"].split(","), start=1):
        name, data_type = column_ddl.split()
        null_count = sum(row[name] is None for row in raw_rows)
        expected.append(
            (
                name,
                position,
                data_type,
                len(raw_rows),
                len(raw_rows) - null_count,
                null_count,
            )
        )
    assert_same_rows(profile_df, expected)
    backup_df = sinks.read_csv(spark, f"{tmp_path}/backup", SCHEMAS["violations"])
    assert_same_rows(backup_df, [tuple(row.values()) for row in raw_rows])
    ids = sorted(row["id"] for row in raw_rows)
    assert [int(row[1]) for row in read_csv_rows(tmp_path / "preview")[1:]] == ids[
        :5
    ] + ids[-5:]


def test_summaries_resume_from_clean_table_and_overwrite_previous_output(
    spark, awkward_dir, small_data_dir, tmp_path
):
    output_dir = str(tmp_path)
    clean_path = f"{tmp_path}/clean_violations"
    summaries.publish_violation_summaries(spark, small_data_dir, output_dir)
    clean_df = preparation.clean_violations(spark, awkward_dir, output_dir)
    assert_same_rows(
        preparation.load_clean_violations(spark, "unused", clean_path), rows(clean_df)
    )
    resumed_df = summaries.publish_violation_summaries(
        spark, "unused", output_dir, clean_path
    )
    assert_same_rows(
        resumed_df, rows(summaries.publish_violation_summaries(spark, awkward_dir))
    )
    header, *top_rows = read_csv_rows(tmp_path / "top_violations")
    assert header == ["violation_name", "rank", "count", "percentage"]
    assert [int(row[1]) for row in top_rows] == list(range(1, 21))


def test_crosstab_is_sorted_and_matches_heat_map(spark, any_dir, tmp_path):
    cells = rows(
        summaries.domain_violation_crosstab(spark, any_dir, f"{tmp_path}/alone")
    )
    (_, *names), *data_rows = read_csv_rows(tmp_path / "alone" / summaries.MATRIX_NAME)
    assert names == sorted(names) and data_rows == sorted(data_rows)
    csv_cells = [
        (row[0], name, int(n)) for row in data_rows for name, n in zip(names, row[1:])
    ]
    assert_same_rows(csv_cells, cells)
    summaries.chart_series(spark, any_dir, str(tmp_path))
    assert_same_rows(spark.read.parquet(f"{tmp_path}/charts/heat_map"), cells)

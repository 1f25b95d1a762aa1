import csv
import random
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from stepfree.functions.text import valid_utf8_text
from stepfree.plans import preparation
from stepfree.sources import files, pages, sinks
from stepfree.sources.tables import read_table
from tests.support.plain_exports import expected_records, records
from tests.support.plain_markup import decode_file
from tests.support.tables import assert_same_rows, evaluate, load, rows


def test_export_health(spark, any_dir):
    expected = []
    for export in load(any_dir, "csv_exports"):
        content = export["content"]
        width, *row_widths = map(len, records(content) or [[]])
        is_valid_utf8 = content.decode(errors="ignore").encode() == content
        counts = (
            row_widths.count(width),
            sum(n < width for n in row_widths),
            sum(n > width for n in row_widths),
        )
        expected.append(
            (export["file_name"], len(content), is_valid_utf8, width, *counts)
        )
    assert_same_rows(preparation.csv_export_health(spark, any_dir), expected)


def test_ingest_export_folder_writes_data_dir_and_overwrites_on_rerun(
    spark, data_dir, tmp_path
):
    (tmp_path / "in").mkdir()
    for export in load(data_dir, "csv_exports"):
        (tmp_path / "in" / export["file_name"]).write_bytes(export["content"])
    for _ in range(2):
        ingested_df = preparation.ingest_export_folder(
            spark, f"{tmp_path}/in", f"{tmp_path}/out"
        )
    assert_same_rows(ingested_df, expected_records(data_dir))
    assert_same_rows(
        read_table(spark, f"{tmp_path}/out", "violations"),
        [r[1:] for r in expected_records(data_dir)],
    )


def test_html_file_decoding_matches_reference(spark, any_dir):
    expected = []
    for file in load(any_dir, "html_files"):
        content = file["content"]
        text = decode_file(file["content"])
        dropped_bytes = len(content) - len(content.decode(errors="ignore").encode())
        expected.append(
            (file["html_file_path"], text, len(content), dropped_bytes, len(text))
        )
    assert_same_rows(preparation.decode_html_files(spark, any_dir), expected)


def test_utf8_decoding_of_random_bytes_matches_stdlib(spark):
    # Deliberately malformed synthetic byte strings built from UTF-8 boundary values.
    boundary_bytes = bytes.fromhex("00417f808f909fa0bdbfc0c1c2dfe0e1edeeeff0f3f4f5ff")
    rng = random.Random(5)
    samples = [
        bytes(rng.choices(boundary_bytes, k=rng.randrange(12))) for _ in range(5000)
    ]
    decoded = evaluate(spark, valid_utf8_text, samples, "binary")
    assert decoded == [sample.decode(errors="ignore") for sample in samples]


def test_directory_tree_round_trips_with_empty_files_and_special_characters(
    spark, tmp_path
):
    content_by_path = {
        "a.html": b"<p>",
        "deep/er/b +%20é.gz": b"\xff",
        "deep/empty +%41é": b"",
        "k=v/c": b"c",
    }
    output_dir = f"{tmp_path}/saved pages"
    files.write_files(
        spark.createDataFrame(content_by_path.items(), "path string, content binary"),
        output_dir,
    )
    expected = [
        (path, content, len(content)) for path, content in content_by_path.items()
    ]
    assert_same_rows(files.read_files(spark, output_dir), expected)
    assert_same_rows(files.read_files(spark, f"{output_dir}/a.html"), expected[:1])


def test_write_files_rejects_path_traversal(spark, tmp_path):
    traversal_df = spark.createDataFrame(
        [("../outside", b"x")], "path string, content binary"
    )
    with pytest.raises(PythonException, match="not a path inside"):
        files.write_files(traversal_df, f"{tmp_path}/inside")
    assert not (tmp_path / "outside").exists()


def test_csv_round_trips_with_spark_and_stdlib_readers(spark, tmp_path):
    texts = [
        " a ",
        'q"q',
        '"',
        "\\",
        '\\"',
        "a\r\nb",
        "\r",
        "a\rb",
        "\n",
        ",",
        "#",
        "\u00a0é",
        "",
        None,
    ]
    input_rows = [
        (text, text, datetime(2025, 1, 2, 3, 4, 5, 678901, UTC)) for text in texts
    ]
    schema = "first string, second string, at timestamp"
    sinks.write_csv(
        spark.createDataFrame(input_rows, schema).coalesce(1), f"{tmp_path}/table"
    )
    assert_same_rows(sinks.read_csv(spark, f"{tmp_path}/table", schema), input_rows)
    with next(Path(tmp_path, "table").glob("*.csv")).open(
        newline="", encoding="utf-8"
    ) as file:
        assert [record["second"] for record in csv.DictReader(file)] == [
            text or "" for text in texts
        ]


def test_write_table_refuses_to_overwrite_non_table_paths(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    for path in tmp_path, tmp_path / "notes.txt":
        with pytest.raises(FileExistsError):
            sinks.write_table(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_pages_from_urls_deduplicates_and_returns_null_html_on_failure(spark):
    urls = [
        "data:text/html,<p>caf%C3%A9%FF",
        "file:///etc/hostname",
        "data:broken",
        "http://[",
    ]
    urls_df = spark.createDataFrame(urls + urls, "string").toDF("url")
    fetched_df = pages.pages_from_urls(urls_df, schemes=["data"])
    expected = [
        (url, "url", url, html)
        for url, html in zip(urls, ["<p>café", None, None, None])
    ]
    assert_same_rows(fetched_df, expected)

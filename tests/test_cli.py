import csv
import json

import pytest

from stepfree import cli
from stepfree.learning.model import LinearModel
from stepfree.streaming import exports

MARKUP = {
    "image-alt": "<img src='photo.png'>",
    "button-name": "<button class='icon'></button>",
}


@pytest.fixture
def export_folder(spark, tmp_path) -> str:
    (tmp_path / "exports").mkdir()
    with open(
        tmp_path / "exports" / "scan.csv", "w", newline="", encoding="latin-1"
    ) as file:
        header = [
            "Violation name",
            "affected_html_elements",
            "scrape_status",
            "violation_score",
        ]
        records = [
            [name, text, "scraped", len(name) - 6] for name, text in MARKUP.items()
        ]
        csv.writer(file).writerows([header, *records * 10])
    return f"{tmp_path}/exports"


def test_train_from_export_then_inspect_inline_text(export_folder, tmp_path, capsys):
    output_args = ["--output", f"{tmp_path}/out"]
    options = ["--test-share", "0.3", "--severity-list-in", f"{tmp_path}/severe"]
    cli.main(["train", export_folder, *options, *output_args])
    assert "1.00           6  accuracy" in capsys.readouterr().out

    options = [
        "--top-k",
        "1",
        "--format",
        "json",
        "--severity-list",
        f"{tmp_path}/severe",
    ]
    output_args += ["--export", f"{tmp_path}/files"]
    cli.main(["inspect", "--text", "<p><button></button>", *options, *output_args])
    report = json.loads(capsys.readouterr().out)
    (prediction,) = report["top_predictions"]
    assert (prediction["violation_name"], prediction["high_severity"]) == (
        "button-name",
        True,
    )
    assert prediction["snippets"] == ["<button></button>"]
    assert json.loads((tmp_path / "files" / "1.json").read_text()) == report

    (tmp_path / "_index.html").write_text("<img src='logo.png'>")
    inspect_args = ["inspect", "--file", f"{tmp_path}/_index.html", *output_args]
    cli.main([*inspect_args, "--format", "html"])
    assert "&lt;img src=" in (tmp_path / "out" / "violation_report.html").read_text()
    assert len(list(tmp_path.glob("files/index.html_*.html"))) == 1
    for top_k in "2", "1":
        cli.main(
            [
                *inspect_args,
                "--format",
                "json",
                "--top-k",
                top_k,
                "--report-out",
                f"{tmp_path}/one.json",
            ]
        )
    report_json = (tmp_path / "one.json").read_text()
    assert report_json.startswith('{\n  "source": {\n    "type": "file",\n')
    assert len(json.loads(report_json)["top_predictions"]) == 1
    assert json.loads((tmp_path / "severe" / "high_violations.json").read_text()) == [
        "button-name"
    ]


def test_train_with_custom_columns_and_saved_pages(spark, tmp_path, caplog):
    (tmp_path / "pages").mkdir()
    (tmp_path / "pages" / "a.html").write_text("saved")
    header = "violation_name,scrape_status,Auditor note,copy\n"
    records = f"list,1,bullets,a.html\nlist,1,bullets,{tmp_path}/pages/a.html\nlabel,1,caption,gone\n"
    (tmp_path / "scan.csv").write_text(header + records * 3)
    options = ["--text-columns", "auditor_note", "--html-column", "copy"]
    path_args = ["--saved-pages", f"{tmp_path}/pages", "--output", f"{tmp_path}/out"]
    cli.main(["train", f"{tmp_path}/scan.csv", *options, *path_args])
    terms = LinearModel.load(spark, f"{tmp_path}/out/model").terms.collect()
    assert {row.term for row in terms} == {
        "bullets",
        "saved",
        "bullets saved",
        "caption",
    }
    assert "6 of 9 findings found their saved page" in caplog.text


def test_ingest_then_run_job(spark, export_folder, tmp_path):
    cli.main(["ingest", export_folder, "--output", f"{tmp_path}/data"])
    cli.main(
        ["run", "raw_value_counts", f"{tmp_path}/data", "--output", f"{tmp_path}/out"]
    )
    counts_df = spark.read.parquet(f"{tmp_path}/out/raw_value_counts")
    assert counts_df.collect() == [("scrape_status", "scraped", 1, 20)]


def test_follow_ingests_landing_directory(spark, export_folder, tmp_path):
    cli.main(["follow", "exports", export_folder, "--output", f"{tmp_path}/out"])
    assert exports.records_table(spark, f"{tmp_path}/out/exports").count() == 20


def test_run_rejects_unsupported_job_option(spark, data_dir):
    with pytest.raises(SystemExit, match="does not take group_sheet"):
        cli.main(["run", "page_tokens", data_dir, "--group-sheet", "groups.csv"])

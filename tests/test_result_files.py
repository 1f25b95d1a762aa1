"""Tests for the user-facing study and per-site report files."""

import csv
import json
import re
from pathlib import Path

from stepfree import storage
from stepfree.plans import features, sites, study
from tests.support.plain_markup import latest_fetches
from tests.support.tables import make_fetch, load, rows, write_data_dir

LOOKUP_TABLES = ("user_groups", "group_categories", "survey_stats", "rule_assumptions")


def read_csv_rows(path: Path) -> list[list[str]]:
    with path.open(newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def test_site_reports_sanitize_host_paths_and_overwrite_default_output_on_rerun(
    spark, small_data_dir, tmp_path
):
    model_tables = {
        name: load(small_data_dir, name) for name in ("model_terms", "model_classes")
    }
    for urls in ["http://A.example:80/1", "http://a.example/2"], [
        "x://../",
        "x://a b",
        "x://a.example",
    ]:
        fetches = [
            make_fetch("<p>", web_url_id=n, source_value=url)
            for n, url in enumerate(urls)
        ]
        input_dir = write_data_dir(
            tmp_path / str(len(urls)), page_fetches=fetches, **model_tables
        )
        dirs_by_host = dict(
            rows(sites.publish_site_reports(spark, input_dir).select("host", "folder"))
        )
    assert dirs_by_host["a.example"] == "a.example" and re.fullmatch(
        r"\w+", dirs_by_host[".."]
    )
    output_dir = Path(storage.output_folder(spark, None, "site-reports"))
    for host_dir in dirs_by_host.values():
        assert (
            len(
                json.loads(
                    (output_dir / host_dir / "violation_report.json").read_text()
                )
            )
            == 1
        )

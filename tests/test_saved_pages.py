import logging
from stepfree.plans import preparation
from tests.support.plain_locations import finding_locations
from tests.support.tables import assert_same_rows, make_finding, load, rows, make_table


def write_tree(root_dir, content_by_path: dict[str, bytes]) -> str:
    for path, content in content_by_path.items():
        (root_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (root_dir / path).write_bytes(content)
    return str(root_dir)


def test_locate_findings_resolves_relative_and_absolute_paths(spark, tmp_path, caplog):
    # The first page deliberately contains an invalid UTF-8 byte.
    write_tree(
        tmp_path,
        {"in/_a.html": b"<p>\r\n\xff<b\r>\r<i>", "in/empty": b"", "far/b.html": b"<i>"},
    )
    cases = [
        (" _a.html\u00a0", "<i></i><b\r\n><i><I><open", (True, 3, 2, 2)),
        (f"{tmp_path}/far/b.html", "<i>", (True, 1, 1, 1)),
        ("empty", "<i>", (True, 1, 0, None)),
        ("_A.html", "<i>", (False, 1, 0, None)),
        (f"{tmp_path}/far", None, (False, 0, 0, None)),
        ("nul\x00", None, (False, 0, 0, None)),
        (None, "<i>", (False, 1, 0, None)),
    ]
    findings = [
        make_finding(id=n, html_file_path=path, affected_html_elements=markup)
        for n, (path, markup, _) in enumerate(cases)
    ]
    with caplog.at_level(logging.INFO, "stepfree"):
        locations_df = preparation.locate_findings(
            make_table(spark, "violations", findings * 2), f"{tmp_path}/in"
        )
    assert_same_rows(locations_df, [(n, *case[2]) for n, case in enumerate(cases)])
    assert "3 of 7 findings found their saved page" in caplog.text


def test_locate_findings_matches_reference_on_crawl_data(spark, data_dir, tmp_path):
    content_by_path = {
        row["html_file_path"]: row["content"] for row in load(data_dir, "html_files")
    }
    findings = load(data_dir, "violations")
    locations_df = preparation.locate_findings(
        make_table(spark, "violations", findings), write_tree(tmp_path, content_by_path)
    )
    assert_same_rows(locations_df, finding_locations(findings, content_by_path))

import random
import time
from collections import Counter, defaultdict

import pytest

from stepfree.functions.evidence import RULES
from stepfree.operators import page_evidence
from stepfree.plans import markup
from tests.support import plain_markup as plain
from tests.support.plain_model import label
from tests.support.tables import assert_same_rows, load, make_pages, rows

JOBS = {
    markup.aria_evidence: ["aria-*"],
    markup.contrast_style_evidence: ["color-contrast", "color-contrast-enhanced"],
    markup.document_setup_evidence: [
        "meta-viewport",
        "html-has-lang",
        "lang-mismatch",
        "frame-title",
    ],
    markup.duplicate_id_evidence: ["duplicate-id"],
    markup.heading_evidence: ["page-has-heading-one", "heading-order"],
    markup.image_alt_evidence: ["image-alt"],
    markup.keyboard_evidence: ["tabindex", "skip-link", "nested-interactive"],
    markup.landmark_evidence: ["region", "landmark-unique", "landmark-one-main"],
    markup.list_evidence: ["list", "listitem"],
    markup.unnamed_control_evidence: ["button-name", "link-name"],
}


def expected_snippets(pages: dict[int, str], rules) -> list[tuple]:
    matches = {
        (key, rule): plain.candidates(pages[key], rule)
        for key in pages
        for rule in rules
    }
    return [
        (*key, position, plain.format_snippet(candidate), len(candidates))
        for key, candidates in matches.items()
        for position, candidate in enumerate(candidates[:2], start=1)
    ]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_evidence_matches_reference(spark, any_dir, job):
    pages = plain.distinct_pages(load(any_dir, "page_fetches"))
    assert_same_rows(job(spark, any_dir), expected_snippets(pages, JOBS[job]))


def test_all_rules_match_reference_on_malformed_markup(spark):
    # Synthetic fragments that produce overlapping, unclosed and cross-tag matches.
    fragments = [
        *"< > <> <a <A> </a> <button </button> <img <li> </li> <ul </ul> <h1> </h2> </h1>".split(),
        *"<meta <main <html <iframe name= 'viewport' href= '# alt= role= 'main' lang=".split(),
        *"id= id='k' ID=\"K\" id='a>b' id='(' id='id=' ' \"".split(),
        *"aria-x= aria-label style= color".split(),
        *["tabindex=", "'-\u0663'", " ", "\n", "\u00a0", "é", "k"],
    ]
    rng = random.Random(3)
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(1500)]
    actual = page_evidence.rule_snippets(make_pages(spark, texts), RULES)
    assert_same_rows(actual, expected_snippets(dict(enumerate(texts)), RULES))


def test_snippets_are_truncated_only_above_max_length(spark):
    texts = [f"<li>{'\U0001f33f' * length}</li>" for length in (231, 232)]
    actual = sorted(
        rows(page_evidence.rule_snippets(make_pages(spark, texts), ["listitem"]))
    )
    assert [row[3] for row in actual] == [texts[0], texts[1][:237] + "..."]


def test_long_pages_with_unclosed_elements_avoid_quadratic_runtime(spark):
    # Synthetic inputs that make naive regex searches take quadratic time.
    texts = [
        "<a href=x>link<li>item<h2>" * 40_000,
        "<img " * 200_000,
        "".join(f"<p id='{i % 20_000}'>" for i in range(40_000)),
        '<p style="' + "color:red;" * 50_000,
        "aria-" * 200_000,
    ]
    start_time = time.monotonic()
    actual = rows(
        page_evidence.audit(make_pages(spark, texts)).select(
            "fetch_id", "violation_name", "candidates"
        )
    )
    assert actual == [(2, "duplicate-id", 40_000)]
    # A quadratic search would take minutes on any one of these inputs.
    assert time.monotonic() - start_time < 45


def test_duplicate_ids(spark, any_dir):
    expected = [
        (fetch_id, value, count, position)
        for fetch_id, html in plain.distinct_pages(
            load(any_dir, "page_fetches")
        ).items()
        for position, (value, count) in enumerate(plain.duplicate_ids(html), start=1)
    ]
    assert_same_rows(markup.duplicate_element_ids(spark, any_dir), expected)


def test_audit_writes_candidates_for_all_rules(spark, any_dir, tmp_path):
    expected = {
        (
            row["fetch_id"],
            row["web_url_id"],
            rule,
            len(matches),
            plain.format_snippet(matches[0]),
        )
        for row in load(any_dir, "page_fetches")
        for rules in JOBS.values()
        for rule in rules
        if (matches := plain.candidates(row["html"] or "", rule))
    }
    assert_same_rows(markup.audit_pages(spark, any_dir, str(tmp_path)), expected)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/findings"), expected)


def test_recorded_violation_evidence_uses_latest_fetch(spark, any_dir):
    latest = plain.latest_fetches(load(any_dir, "page_fetches"))
    expected = []
    for page_id, name in {
        (row["web_url_id"], label(row)) for row in load(any_dir, "violations")
    }:
        if name and page_id in latest:
            html, fetch_id = latest[page_id]["html"], latest[page_id]["fetch_id"]
            is_fallback = not plain.candidates_for_type(html, name)
            snippets = enumerate(plain.snippets(html, name), start=1)
            expected += [
                (page_id, name, position, text, is_fallback, fetch_id)
                for position, text in snippets
            ]
    assert_same_rows(markup.recorded_violation_evidence(spark, any_dir), expected)


def test_detector_agreement(spark, any_dir):
    labels_by_page = defaultdict(set)
    for row in load(any_dir, "violations"):
        if row["scrape_status"] == "scraped":
            labels_by_page[row["web_url_id"]].add(label(row))
    expected = []
    for rule in ("image-alt", "button-name", "link-name"):
        outcomes = Counter(
            (bool(plain.candidates(row["html"], rule)), rule in labels_by_page[page_id])
            for page_id, row in plain.latest_fetches(
                load(any_dir, "page_fetches")
            ).items()
            if page_id in labels_by_page
        )
        expected.append(
            (rule, outcomes[1, 1], outcomes[1, 0], outcomes[0, 1], outcomes[0, 0])
        )
    assert_same_rows(markup.detector_agreement(spark, any_dir), expected)

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from stepfree.operators import patterns, severity, sketches
from stepfree.plans import markup, remediation
from tests.support.plain_history import topics
from tests.support.plain_model import label, succeeded
from tests.support.tables import assert_same_rows, load, rows, make_table


def test_recommendations(spark, any_dir):
    counts_by_page = defaultdict(Counter)
    for row in filter(label, load(any_dir, "violations")):
        counts_by_page[row["web_url_id"]][label(row)] += 1
    expected = []
    for page_id, label_counts in counts_by_page.items():
        top_label_by_topic = {}
        for _, name in sorted((-count, name) for name, count in label_counts.items())[
            :10
        ]:
            for topic in topics(name):
                top_label_by_topic.setdefault(topic, name)
        expected += [
            (page_id, topic, rank, top_label_by_topic[topic])
            for rank, topic in enumerate(top_label_by_topic, start=1)
        ]
    actual = rows(remediation.page_recommendations(spark, any_dir))
    assert_same_rows([row[:4] for row in actual], expected)
    assert len({(row[1], row[4]) for row in actual}) == len({row[1] for row in actual})


def test_frequent_itemsets_match_exhaustive_search(spark, any_dir):
    pages_by_label = defaultdict(set)
    for row in filter(label, filter(succeeded, load(any_dir, "violations"))):
        pages_by_label[label(row)].add(row["web_url_id"])
    all_pages = set().union(*pages_by_label.values())

    def extend_itemset(prefix: list[str], prefix_pages: set[int]):
        for name in sorted(pages_by_label):
            common_pages = prefix_pages & pages_by_label[name]
            if [name] > prefix[-1:] and len(common_pages) >= max(
                3, len(all_pages) / 100
            ):
                yield [*prefix, name], len(prefix) + 1, len(common_pages), len(
                    common_pages
                ) / len(all_pages)
                yield from extend_itemset([*prefix, name], common_pages)

    assert_same_rows(
        remediation.frequent_violation_sets(spark, any_dir),
        extend_itemset([], all_pages),
    )


def test_cooccurrence_avoids_pair_explosion_on_pages_with_many_types(spark):
    # Pages -1 and -2 each have all 60,000 types, so a naive self-join would produce
    # 3.6 billion pairs per page.
    violations_df = spark.range(60_000).selectExpr(
        "explode(array(-1, -2, id div 2)) AS web_url_id",
        "format_string('t%05d', id) AS violation_name",
    )
    expected = [
        (f"t{n:05d}", f"t{n + 1:05d}", 3, 3, 3, 30_002 / 3) for n in range(0, 60_000, 2)
    ]
    assert_same_rows(patterns.cooccurrence(violations_df), expected)


def test_reach_estimates_are_within_tolerance(spark, any_dir):
    rows_by_label = defaultdict(list)
    for row in filter(label, load(any_dir, "violations")):
        rows_by_label[label(row)].append(row)
    actual = rows(remediation.approx_violation_reach(spark, any_dir))
    assert sorted(row[0] for row in actual) == sorted(rows_by_label)
    for name, count, *estimates in actual:
        urls = [
            (row["web_url"] or "").partition("://")[2] for row in rows_by_label[name]
        ]
        hosts = {re.split("[/:?#]", url)[0].lower() for url in urls} - {""}
        assert count == len(rows_by_label[name])
        for estimate, distinct_values in zip(
            estimates, [{row["web_url_id"] for row in rows_by_label[name]}, hosts]
        ):
            assert abs(estimate - len(distinct_values)) <= max(
                2, 0.05 * len(distinct_values)
            )


def test_reach_estimates_ignore_duplicates_and_row_order(spark):
    def estimate_reach(ids_df) -> list[tuple]:
        columns = (
            "id AS web_url_id",
            "'x://' || id AS web_url",
            "'list' AS violation_name",
        )
        return rows(
            sketches.violation_reach(ids_df.selectExpr(*columns)).drop("row_count")
        )

    baseline = estimate_reach(spark.range(40_000, numPartitions=1))
    assert baseline == estimate_reach(
        spark.range(120_000, 0, -1).selectExpr("id % 40000 AS id")
    )
    assert baseline[0][1:] == pytest.approx((40_000, 40_000), rel=0.05)


def test_page_size_quantiles_are_within_tolerance(spark, any_dir):
    sizes_by_source = defaultdict(dict)
    for row in load(any_dir, "page_fetches"):
        if row["html"] is not None:
            sizes_by_source[row["source_type"]][row["fetch_id"]] = len(row["html"])
    estimates = rows(markup.approx_page_size_quantiles(spark, any_dir))
    assert sorted(row[0] for row in estimates) == sorted(sizes_by_source)
    for source_type, *stats in estimates:
        sorted_sizes = sorted(sizes_by_source[source_type].values())
        assert stats[:3] == [
            len(sorted_sizes),
            sorted_sizes[-1],
            sum(size > 500_000 for size in sorted_sizes),
        ]
        for quantile, size in zip((0.5, 0.9, 0.99), stats[3:]):
            assert size in sorted_sizes
            assert (
                bisect_left(sorted_sizes, size) / len(sorted_sizes) <= quantile + 0.005
            )
            assert (
                bisect_right(sorted_sizes, size) / len(sorted_sizes) >= quantile - 0.005
            )


def assert_heavy_hitters(estimates: dict[str, int], exact_counts: Counter) -> None:
    tolerance = exact_counts.total() / 2000
    assert {
        element for element, count in exact_counts.items() if count >= 2 * tolerance
    } <= set(estimates)
    for element, estimate in estimates.items():
        assert (
            exact_counts[element] >= tolerance
            and abs(estimate - exact_counts[element]) <= tolerance
        )


def test_frequent_elements(spark, any_dir):
    texts = [row["affected_html_elements"] or "" for row in load(any_dir, "violations")]
    exact_counts = Counter(" ".join(text.split()) for text in texts if text.strip())
    assert_heavy_hitters(
        dict(rows(remediation.approx_frequent_elements(spark, any_dir))), exact_counts
    )


def test_frequent_elements_when_sketch_capacity_is_exceeded(spark):
    skewed_expr = "CASE WHEN id % 2 = 0 THEN -floor(sqrt(pmod(hash(id), 1000000)) / 2) ELSE id END"
    elements_df = spark.range(600_000).selectExpr(
        f"string({skewed_expr}) AS affected_html_elements"
    )
    exact_counts = Counter(row[0] for row in rows(elements_df))
    assert_heavy_hitters(
        dict(rows(sketches.frequent_elements(elements_df))), exact_counts
    )


def test_listed_types_extracts_only_top_level_strings_from_valid_json_arrays(spark):
    contents = [
        '["a"], "x": 1',
        '["b", {"k":1,"k":2}, ["c"], 4]',
        '["d"]]',
        '["e", NaN]',
        "['f']",
        ' [" g"] ',
    ]
    lists_df = make_table(
        spark, "severity_lists", [{"content": content} for content in contents]
    )
    assert_same_rows(severity.listed_types(lists_df), [("b",), ("g",)])


def test_many_long_elements_are_sketched_as_digests(spark, capsys):
    element_expr = (
        "repeat(CASE WHEN id % 500 = 0 THEN 'shared' ELSE CAST(id AS string) END, 400)"
    )
    frequent_df = sketches.frequent_elements(
        spark.range(60_000).selectExpr(f"{element_expr} AS affected_html_elements")
    )
    frequent_df.explain()
    assert "approx_top_k_accumulate(digest" in capsys.readouterr().out
    assert_same_rows(frequent_df, [("shared" * 400, 120)])

import sys
from datetime import UTC, datetime

from pyspark.sql import functions as F

from stepfree.functions import findings, numbers, text
from stepfree.functions.arrays import grouped_by_key
from stepfree.operators import cleaning, domains
from tests.support.tables import (
    assert_same_rows,
    evaluate,
    make_finding,
    rows,
    make_table,
)


def test_whitespace_matches_unicode_definition():
    separators = set("\x1c\x1d\x1e\x1f")
    spaces = {chr(code) for code in range(sys.maxunicode) if chr(code).isspace()}
    assert set(text.WHITE_SPACE) == spaces - separators


def test_trims_and_collapses_whitespace(spark):
    padded = [f"{space}a{space}b {space}c{space}" for space in text.WHITE_SPACE] + [
        "",
        "\u200b",
    ]
    assert evaluate(spark, text.trimmed, padded) == [value.strip() for value in padded]
    assert evaluate(spark, text.collapsed, padded) == [
        " ".join(value.split()) for value in padded
    ]


def test_keyword_match_ignores_case_and_surrounding_whitespace(spark):
    inputs = ["\u2003YES\n", "1", "11", "yes 1", "ye\u017f", "y es", ""]
    actual = evaluate(spark, lambda value: text.is_one_of(value, ["yes", "1"]), inputs)
    assert actual == [value.strip().lower() in ("yes", "1") for value in inputs]


def test_html_is_escaped_exactly_once(spark):
    assert evaluate(spark, text.html_escaped, ["<a b='&lt;\">"]) == [
        "&lt;a b=&#x27;&amp;lt;&quot;&gt;"
    ]


def test_to_decimal_parses_only_finite_decimals(spark):
    valid = {"\u00a04 ": 4.0, "-.5": -0.5, "3.": 3.0, "+1E2": 100.0}
    invalid = [
        "4d",
        "4f",
        "0x1p2",
        "3,5",
        "NaN",
        "Infinity",
        "1e999",
        ".",
        "",
        "4\n5",
        "\u0664",
        None,
    ]
    assert evaluate(spark, numbers.to_decimal, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_to_integer_parses_only_64_bit_integers(spark):
    cases = {
        " -7\t": -7,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "1.0": None,
        "1_0": None,
    }
    assert evaluate(spark, numbers.to_integer, list(cases)) == list(cases.values())


def test_to_instant_parses_only_full_utc_timestamps(spark):
    cases = {
        "2025-01-31T23:59:59Z": datetime(2025, 1, 31, 23, 59, 59, tzinfo=UTC),
        "2025-01-31": None,
        "2025-01-31T23:59:59+01:00": None,
        "2025-13-01T00:00:00Z": None,
    }
    assert evaluate(spark, numbers.to_instant, list(cases)) == list(cases.values())


def test_percentages_round_half_to_even(spark):
    counts = list(range(1, 20_000, 2))
    percentages = evaluate(
        spark,
        lambda count: numbers.percentage(count, F.lit(20_000), 2),
        counts,
        "bigint",
    )
    assert percentages == [round(count / 2) / 100 for count in counts]
    formatted = evaluate(
        spark,
        lambda count: numbers.format_percentage(count, F.lit(16)),
        [1, 3, 16],
        "bigint",
    )
    assert formatted == ["6.2%", "18.8%", "100.0%"]


def test_groups_array_elements_by_key(spark):
    arrays = [[("b", 1), ("a", 3), ("b", 0)], []]
    actual = evaluate(
        spark, grouped_by_key, arrays, "array<struct<key: string, n: int>>"
    )
    assert [
        [[entry["n"] for entry in group] for group in groups] for groups in actual
    ] == [[[3], [0, 1]], []]


def test_cleaning_is_idempotent(spark):
    raw_rows = [
        make_finding(violation_score=score, domain_category="Ecommerce")
        for score in ("1e21", "4x", ".1")
    ]
    clean_df = cleaning.clean(make_table(spark, "violations", raw_rows))
    assert_same_rows(cleaning.clean(clean_df), rows(clean_df))


def test_critical_findings_add_harm_only_with_explicit_weight(spark):
    raw_row = make_finding(
        domain_category="A",
        violation_impact="critical",
        violation_score="5",
        violation_count=2,
    )
    clean_df = cleaning.clean(make_table(spark, "violations", [raw_row]))
    assert domains.harm_summary(clean_df).first().total_harm == 0
    assert (
        domains.harm_summary(clean_df, findings.HARM_WEIGHTS | {"critical": 4})
        .first()
        .total_harm
        == 40
    )

"""All passwords, keys and tokens in this module are fake test data."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stepfree.llm import jobs, secret_scan
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    get_executed_plan,
    uses_python_udf,
)

RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)"""
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
RANDOM_TOKEN = "q7Zp2LmX9vKc4RtY1bWn8HsD3gFj6UeA"


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, predicate) in RULES.items()
        for match in filter(predicate, re.finditer(pattern, text or ""))
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_texts(spark, texts, **options):
    result_df = secret_scan.find_secrets(
        make_documents(spark, enumerate(texts)), **options
    )
    return [
        [tuple(span) for span in row.secrets]
        for row in result_df.orderBy("doc_id").collect()
    ]


def test_patterns_match_reference_regexes(spark):
    parts = [
        "token",
        "API_KEY",
        "PassWd",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "😀",
        "\n",
        "abc",
        "AKIA",
    ]
    parts += ["0123456789ab", "ABCDEFGH", "token=", "secret: '"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(400)]
    texts.append("é password=hunter22 " * 20_000)
    actual = [
        [span for span in spans if span[0] in RULES]
        for spans in scan_texts(spark, texts)
    ]
    assert actual == [reference_spans(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == set(RULES)


@pytest.mark.parametrize("chars", secret_scan.CHARACTER_CLASSES)
def test_incremental_entropy_matches_brute_force(spark, chars):
    def entropy(window):
        return -sum(
            n / len(window) * math.log2(n / len(window))
            for n in Counter(window).values()
        )

    rng = random.Random(2)
    sizes = [
        (rng.randint(1, len(chars.alphabet)), rng.randint(chars.window, 90))
        for _ in range(60)
    ]
    texts = [
        "".join(rng.choices(chars.alphabet[:n_chars], k=length))
        for n_chars, length in sizes
    ]
    peak = secret_scan.peak_entropy(F.col("text"), chars)
    for text, bits in (
        make_documents(spark, enumerate(texts)).select("text", peak).collect()
    ):
        starts = range(len(text) - chars.window + 1)
        assert bits == pytest.approx(
            max(entropy(text[start : start + chars.window]) for start in starts),
            abs=1e-9,
        )


def test_entropy_detects_unlabeled_secrets_even_when_padded(spark):
    texts = [
        f"😀 {RANDOM_TOKEN}.",
        "0" * 200 + RANDOM_TOKEN + "0" * 200,
        "key 9F3A7C1E5B0D8264AF71C3",
    ]
    assert scan_texts(spark, texts) == [
        [("entropy_base64", 2, 34)],
        [("hex", 0, 200), ("entropy_base64", 0, 432), ("hex", 232, 432)],
        [("entropy_hex", 4, 26)],
    ]


def test_allow_list_suppresses_false_positives_but_not_pattern_matches(spark):
    texts = [
        "the/quick-brown_fox/jumps/over/lazy/dogs",
        f"sha512-{RANDOM_TOKEN}",
        f"EXAMPLE{RANDOM_TOKEN}",
    ]
    texts.append("jumpQuicklyOverFrozenBadgesWith")
    assert all(scan_texts(spark, texts, allow_list=[]))
    assert scan_texts(spark, [*texts, "token=example"]) == [
        [],
        [],
        [],
        [],
        [("assign", 0, 13)],
    ]


def test_handles_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (1, "ab-" * 100_000), (2, "Abc" * 100_000)]
    result_df = secret_scan.find_secrets(
        make_documents(spark, rows).withColumn("secrets", F.lit(1))
    )
    assert [row.secrets for row in result_df.collect()] == [[]] * len(rows)
    assert scan_texts(spark, []) == []


def test_secret_report_matches_reference_without_udf_or_shuffle(spark, data_dir):
    report_df = jobs.secret_report(spark, data_dir)
    assert not uses_python_udf(report_df) and "Exchange" not in get_executed_plan(
        report_df
    )
    rows = report_df.join(jobs.read_corpus_table(spark, data_dir), "doc_id").collect()
    for row in rows:
        spans = reference_spans(row.text)
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in RULES] == [
            sum(span[0] == kind for span in spans) for kind in RULES
        ]
        assert set(formatted_spans) <= set(row.spans.split(",")) and bool(
            row.spans
        ) == bool(spans)
    assert any(row.spans for row in rows)

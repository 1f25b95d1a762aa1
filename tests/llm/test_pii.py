"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from stepfree.llm import jobs, pii, pii_features
from stepfree.llm.pii_examples import generate_synthetic_examples
from stepfree.llm.pii_patterns import pattern_spans
from stepfree.llm.span_crf import SemiMarkovCrf
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    get_executed_plan,
    random_text,
)


def extract_digits(text):
    return [int(c) for c in text if c.isdigit()]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda m: max(map(int, m.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda m: 16 <= len(extract_digits(m)) <= 19 and passes_luhn(extract_digits(m)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda m: 8 <= len(extract_digits(m)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return pii.fit_pii_tagger(make_documents(spark, []))


def test_pattern_spans_match_reference_regexes():
    fragments = [
        "a",
        "b.c",
        "@",
        "@",
        ".",
        "_",
        "+",
        "-",
        " ",
        "(",
        "1",
        "0025",
        "256",
        "1.2.",
        "😀",
        "٣",
    ]
    fragments += ["4111 1111", "11111111", "+49"]
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(20_000)
    ]
    actual = [pattern_spans(text) for text in texts]
    assert actual == [reference_spans(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == set(RULES)
    assert (
        pattern_spans("a" * 10**6 + "@ " + "7" * 10**6 + ".1.1.1 " + " @a.b" * 10**5)
        == []
    )


def test_crf_marginals_and_decoding_match_brute_force():
    segments = pii_features.Passage("a 12 . b 7").segments(0, 5)
    rng = np.random.default_rng(2)
    crf = SemiMarkovCrf.untrained(labels=3)
    crf.weights, crf.transitions = rng.normal(0, 0.3, crf.weights.shape), rng.normal(
        size=(3, 3)
    )
    scores = crf.scores(segments)

    def enumerate_paths(start, prev_label):
        if start == 5:
            yield 0.0, []
        for row, label in np.argwhere(
            (segments.starts == start)[:, None] & (scores > -1e6)
        ):
            for score, tail in enumerate_paths(segments.ends[row], label):
                yield (
                    score + scores[row, label] + crf.transitions[prev_label, label],
                    [(row, label), *tail],
                )

    all_paths = list(enumerate_paths(0, 0))
    expected = np.zeros_like(scores)
    for score, path in all_paths:
        expected[*zip(*path)] += np.exp(score)
    assert crf.marginals(segments)[0] == pytest.approx(
        expected / sum(np.exp(s) for s, _ in all_paths)
    )
    best_spans = [
        (segments.starts[row], segments.ends[row], label)
        for row, label in max(all_paths)[1]
        if label
    ]
    assert crf.decode(5, [segments]) == best_spans


def test_detects_held_out_entities_with_correct_boundaries_and_types(
    tagger, monkeypatch
):
    monkeypatch.setattr(pii_features, "_BLOCK_TOKENS", 7)
    examples = generate_synthetic_examples(
        [random_text(n, 12) for n in range(50)], 400, seed=99
    )
    expected = {(n, *span) for n, (_, spans) in enumerate(examples) for span in spans}
    actual = {
        (n, *span)
        for n, (text, _) in enumerate(examples)
        for span in tagger.entities(text)
    }
    assert len(actual & expected) > 0.96 * max(len(actual), len(expected))


def test_redacts_pii_missed_by_patterns_and_preserves_ordinary_numbers(spark, tagger):
    expected_texts = {
        "Write to ann.lee@example.org or call (202) 555-0143.": "Write to [EMAIL] or call [PHONE].",
        "😀 +1 (202) 555-0143 4111111111111111 paid": "😀 [PHONE] [CARD] paid",
        "Ask Dr. Ann Lee, born 1984-03-12, of 221 Baker Street.": (
            "Ask Dr. [NAME], born [BIRTH_DATE], of [ADDRESS]."
        ),
    }
    non_pii_texts = [
        "Version 2.0 came out on 2021-03-12 at 10:30 for $12.50.",
        "Order 4111111111111112 of 1999",
    ]
    rows = [*enumerate([*expected_texts, *non_pii_texts]), *EDGE_CASE_ROWS]
    redacted = pii.redact_pii(
        make_documents(spark, rows).withColumn("was", F.col("text")), tagger
    ).collect()
    assert len(redacted) == len(rows)
    assert [row.text for row in redacted] == [
        expected_texts.get(row.was, row.was) for row in redacted
    ]


def test_handles_edge_case_rows(spark, tagger):
    rows = [*EDGE_CASE_ROWS, (1, "é 123-45-6789 and 10.0.0.1 " * 3000)]
    actual = pii.find_pii(
        make_documents(spark, rows).withColumn("pii", F.lit(1)), tagger
    ).collect()
    assert len(actual) == len(rows) and not any(
        row.pii for row in actual if row.doc_id != 1
    )
    spans = next(row.pii for row in actual if row.doc_id == 1)
    assert spans[:3000] == [("ip", 27 * n + 18, 27 * n + 26, True) for n in range(3000)]
    assert spans[3000:] == [
        ("ssn", 27 * n + 2, 27 * n + 13, False) for n in range(3000)
    ]
    assert pii.find_pii(make_documents(spark, []), tagger).count() == 0


def test_corpus_report_matches_reference_spans(spark, data_dir):
    report = jobs.personal_data_report(spark, data_dir)
    assert (
        "Exchange" not in get_executed_plan(report)
        and get_executed_plan(report).count("ArrowEvalPython") == 1
    )
    rows = report.join(jobs.read_corpus_table(spark, data_dir), "doc_id").collect()
    for row in rows:
        spans = reference_spans(row.text)
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in RULES] == [
            sum(s[0] == k for s in spans) for k in RULES
        ]
        assert formatted_spans == [
            span for span in row.spans.split(",") if span in formatted_spans
        ]
    assert sum(
        bool(row.spans) and not reference_spans(row.text) for row in rows
    ) <= 0.003 * len(rows)

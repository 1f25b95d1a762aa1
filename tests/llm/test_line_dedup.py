import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stepfree.llm import jobs, line_dedup, suffix_array
from tests.llm.support import EDGE_CASE_ROWS, make_documents, uses_python_udf

FOOTER = "All rights reserved by the made-up publisher."


def brute_force_dedup(texts: list[str], min_chars: int) -> list[str]:
    """Remove repeated runs of lines, using a trie to find each suffix's longest earlier match."""
    trie, results = {}, []
    for text in texts:
        lines = text.split("\n")
        non_blank = [
            (line_no, line.strip())
            for line_no, line in enumerate(lines)
            if line.strip()
        ]
        duplicates = set()
        for start in range(len(non_blank)):
            node, match_length = trie, 0
            for _, content in non_blank[start:]:
                match_length += content in node
                node = node.setdefault(content, {})
            if (
                sum(
                    len(content)
                    for _, content in non_blank[start : start + match_length]
                )
                >= min_chars
            ):
                duplicates.update(range(start, start + match_length))
        deleted_lines = {non_blank[n][0] for n in duplicates}
        deleted_lines.update(
            m
            for n in duplicates
            if n + 1 in duplicates
            for m in range(non_blank[n][0], non_blank[n + 1][0])
        )
        results.append(
            "\n".join(
                line
                for line_no, line in enumerate(lines)
                if line_no not in deleted_lines
            )
        )
    return results


def test_suffix_array_sorts_suffixes_and_computes_lcp(spark, many_partitions):
    rng = random.Random(1)
    sequences = [rng.choices(range(3), k=rng.randint(1, 20)) for _ in range(30)]
    sequences += [[1] * 21, [1] * 18 + [2], sequences[0]]
    rows = [
        (n, pos, symbol)
        for n, symbols in enumerate(sequences)
        for pos, symbol in enumerate(symbols)
    ]
    index = suffix_array.SuffixArray.of(
        spark.createDataFrame(rows, "sequence int, position int, symbol long")
    )
    sorted_suffixes = sorted({tuple(sequences[n][pos:]) for n, pos, _ in rows})
    ranks = {(row.sequence, row.position): row.slot for row in index.suffixes.collect()}
    assert ranks == {
        (n, pos): sorted_suffixes.index(tuple(sequences[n][pos:])) for n, pos, _ in rows
    }
    expected_lcp = [
        len(os.path.commonprefix(pair))
        for pair in zip([(), *sorted_suffixes], sorted_suffixes)
    ]
    assert dict(index.common.select("slot", "lcp").collect()) == dict(
        enumerate(expected_lcp)
    )


@pytest.mark.parametrize("min_chars, report", [(1, False), (3, False), (9, True)])
def test_dedup_matches_brute_force(spark, min_chars, report, many_partitions):
    rng = random.Random(min_chars)
    lines = ["a", "b", " b\r", "cc", "dddd", "", "é😀", "a long enough line"]
    texts = [
        "\n".join(rng.choices([*lines, f"once {n}"], k=rng.randint(0, 14)))
        for n in range(150)
    ]
    deduplicated = line_dedup.delete_repeated_lines(
        make_documents(spark, enumerate(texts)), min_chars, report
    )
    assert [
        row.text for row in deduplicated.orderBy("doc_id").collect()
    ] == brute_force_dedup(texts, min_chars)


def test_handles_edge_case_rows(spark):
    expected_texts = {
        (1, f"Yes.\n{FOOTER}\nNo.\none"): f"Yes.\n{FOOTER}\nNo.\none",
        (2, f"No.\ntwo\n{FOOTER}\n\nNo.\nYes."): "No.\ntwo\nYes.",
        (3, FOOTER): "",
        (None, f"three\n{FOOTER}"): "three",
    }
    rows = [*expected_texts, *expected_texts, *EDGE_CASE_ROWS]
    docs = make_documents(spark, rows).withColumns(
        dict.fromkeys(["key", "row", "runs", "deleted_runs"], F.lit(7))
    )
    actual = line_dedup.delete_repeated_lines(docs).collect()
    assert Counter((r.doc_id, r.text) for r in actual) == Counter(
        (r[0], expected_texts.get(r, r[1])) for r in rows
    )
    assert {(r.key, r.row, r.runs) for r in actual} == {(7, 7, 7)}
    assert {r.doc_id: r.deleted_runs for r in actual if r.doc_id in (1, 2)} == {
        1: [],
        2: [(2, 4)],
    }
    longest_repeats = {r.doc_id: r.longest_repeat for r in actual if r.longest_repeat}
    assert longest_repeats == {1: 2, 2: 2, 3: 1, None: 1}
    assert line_dedup.delete_repeated_lines(make_documents(spark, [])).count() == 0


def test_removes_very_long_duplicate_run(spark):
    text = "\n".join(f"line number {n} of a long made-up log" for n in range(30_000))
    deduplicated = line_dedup.delete_repeated_lines(
        make_documents(spark, [(1, text), (2, f"new\n{text}")])
    )
    actual = deduplicated.orderBy("doc_id").select("text", "longest_repeat").collect()
    assert actual == [(text, 30_000), ("new", 30_000)]


def test_corpus_dedup_matches_brute_force(spark, data_dir):
    texts = [
        row.text
        for row in jobs.read_corpus_table(spark, data_dir).orderBy("doc_id").collect()
    ]
    result = jobs.deduplicated_lines(spark, data_dir)
    assert not uses_python_udf(result)
    rows = result.orderBy("doc_id").collect()
    assert [row.text for row in rows] == brute_force_dedup(
        texts, line_dedup.MIN_RUN_CHARS
    )
    remaining_line_counts = [
        len(row.text.split("\n")) if row.text else 0 for row in rows
    ]
    assert [row.n_deleted_lines + n for row, n in zip(rows, remaining_line_counts)] == [
        len(t.split("\n")) for t in texts
    ]

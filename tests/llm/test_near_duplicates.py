import itertools
import random
import re
import string
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from stepfree.llm import jobs, near_duplicates
from stepfree.llm.components import connected_components, find_local_roots
from tests.llm.support import (
    EDGE_CASE_ROWS,
    components,
    make_documents,
    get_executed_plan,
    random_text,
    shingles,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_clusters(rows) -> set[tuple]:
    shingle_sets = {
        doc_id: shingles(
            re.findall(
                r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
            )
        )
        for doc_id, text, *_ in rows
    }
    edges = [
        (a, b)
        for (a, left), (b, right) in itertools.combinations(shingle_sets.items(), 2)
        if (overlap := len(left & right))
        and 100 * overlap >= 75 * (len(left) + len(right) - overlap)
    ]
    return {
        (n, len(shingle_sets[n]), root, n == root)
        for n, root in components(shingle_sets, edges).items()
    }


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"w{rng.random()}"
    return " ".join(words)


def test_connected_components_on_chain_and_star_graphs(spark):
    nodes = random.Random(1).sample(range(900), 900)
    edges = [
        *zip(nodes[:600], nodes[1:600]),
        *((nodes[600], n) for n in nodes[601:850]),
        (5, 5),
    ]
    expected = components(range(900), edges)
    assert find_local_roots(900, *np.array(edges).T).tolist() == list(expected.values())
    initial_edges, remaining_edges = (
        spark.createDataFrame(subset, "a long, b long")
        for subset in (edges[::2], edges[1::2])
    )
    roots = connected_components(remaining_edges, connected_components(initial_edges))
    assert dict(roots.collect()) == {
        node: root for node, root in expected.items() if node != root
    }


def test_clusters_near_threshold_match_brute_force_across_many_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 4000)
    rng = random.Random(2)
    texts = [
        apply_random_edits(random_text(n // 6, 150), rng.randint(0, 6), rng)
        for n in range(180)
    ]
    texts += [
        apply_random_edits(random_text(99, 200), rng.choice([1, 1, 5, 7]), rng)
        for _ in range(150)
    ]
    texts += [
        f"{random_text(98, 60)} {random_text(n, rng.randint(5, 20))}"
        for n in range(200, 280)
    ]
    texts += itertools.accumulate(
        [random_text(97, 100), *[2] * 30],
        lambda text, n: apply_random_edits(text, n, rng),
    )
    rows = list(enumerate(rng.sample(texts, len(texts))))
    actual = near_duplicates.near_duplicate_groups(
        make_documents(spark, rows)
    ).collect()
    assert len(actual) == len(rows) and set(map(tuple, actual)) == brute_force_clusters(
        rows
    )


def test_duplicates_matching_only_the_original_take_linear_work(spark, monkeypatch):
    original_confirm = near_duplicates._confirm
    tile_row_counts = []

    def confirm_spy(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_confirm(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    rng = random.Random(3)
    original = random_text(1, 200)
    texts = [*(apply_random_edits(original, 5, rng) for _ in range(1000)), original]
    groups = near_duplicates.near_duplicate_groups(
        make_documents(spark, enumerate(texts))
    )
    assert (
        groups.filter("component_id = 0").count() == 1001
        and sum(tile_row_counts) < 3 * 1001
    )


def test_handles_edge_case_rows(spark):
    threshold_rows = [
        (1, "a b c d e f g h"),
        (2, "A\tb c\nd  e f g"),
        (3, "b c d e f g h i j"),
    ]
    short_rows = [
        (4, "Two words"),
        (5, " two WORDS "),
        (6, "É"),
        (7, "é"),
        (8, "two\xa0words"),
        (None, "É"),
    ]
    rows = [
        *threshold_rows,
        *short_rows,
        (9, EDGE_CASE_ROWS[5][1] + " more"),
        *EDGE_CASE_ROWS,
    ]
    docs = make_documents(spark, rows).withColumns(
        dict.fromkeys(["key", "row", "kept", "digest"], F.lit(7))
    )
    actual = near_duplicates.near_duplicate_groups(docs).collect()
    expected_duplicates = {(2, 1), (5, 4), (None, 6), (9006, 9)}
    assert Counter(r.doc_id for r in actual) == Counter(row[0] for row in rows)
    assert {
        (r.doc_id, r.component_id) for r in actual if not r.kept
    } == expected_duplicates
    shingle_counts = {r.doc_id: r.n_shingles for r in actual}
    assert [shingle_counts[n] for n in (1, 2, 4, 9001, 9002, 9003)] == [
        4,
        3,
        1,
        0,
        0,
        0,
    ]
    deduplicated = near_duplicates.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected_ids = [
        1,
        3,
        4,
        6,
        7,
        8,
        9,
        9001,
        9002,
        9003,
        9004,
        9005,
        9007,
        9008,
        9008,
        None,
    ]
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        expected_ids
    )


def test_drop_near_duplicates_shuffles_documents_once(spark, small_data_dir):
    deduplicated = near_duplicates.drop_near_duplicates(
        jobs.read_corpus_table(spark, small_data_dir)
    )
    # The second Exchange is for the keys of the retained rows.
    assert get_executed_plan(deduplicated).count("Exchange") == 2


def test_handles_empty_input(spark):
    assert near_duplicates.near_duplicate_groups(make_documents(spark, [])).count() == 0


def test_corpus_clusters_match_brute_force(spark, data_dir):
    expected = brute_force_clusters(jobs.read_corpus_table(spark, data_dir).collect())
    assert (
        set(map(tuple, jobs.near_duplicate_documents(spark, data_dir).collect()))
        == expected
    )

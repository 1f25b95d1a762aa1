import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stepfree.llm import jobs, packing
from stepfree.llm.mixture import Mixture
from stepfree.llm.vocabulary import get_tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, make_documents, random_text


@pytest.fixture(scope="module")
def path() -> str:
    return get_tokenizer_path(jobs.BYTE_TOKENIZER)


def expected_ids(path, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(path)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for text in texts
    ]


def assert_sequences_are_full(pieces, window_size):
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == token_counts[piece.sequence_id] and piece.length > 0
        token_counts[piece.sequence_id] += piece.length
    lengths = [token_counts[n] for n in range(len(token_counts))]
    assert set(lengths[:-1]) <= {window_size} and 0 < lengths[-1] <= window_size


def test_deficits_carry_over_between_windows():
    allocations = Mixture([20, 10], [2, 1], window=10).grants(0, 3)
    assert allocations.tolist() == [[7, 3], [6, 4], [7, 3]]


def test_independently_computed_runs_keep_every_queue_near_its_target_share():
    rng = random.Random(1)
    for _ in range(150):
        token_counts = [
            int(10 ** rng.uniform(0, 3.7)) for _ in range(rng.randint(1, 12))
        ]
        weights = rng.choice(
            [token_counts, [10 ** rng.uniform(-3, 1) for _ in token_counts]]
        )
        mixture, run_length = Mixture(token_counts, weights, window=64), rng.randint(
            1, 9
        )
        run_starts = range(0, mixture.windows, run_length)
        allocations = np.concatenate(
            [
                mixture.grants(n, min(n + run_length, mixture.windows))
                for n in run_starts
            ]
        )
        assert (
            allocations.min() >= 0 and allocations.sum(axis=0).tolist() == token_counts
        )
        assert (allocations.sum(axis=1)[:-1] == 64).all()
        cumulative = allocations.cumsum(axis=0)
        assert (
            np.abs(cumulative - mixture.entitlement(cumulative.sum(axis=1))).max()
            <= len(token_counts) / 2
        )


def test_late_run_in_huge_corpus_is_computed_without_earlier_runs():
    mixture = Mixture([3 * 10**13, 10**13, 7], [3, 1, 1e-12], window=2048)
    assert mixture.grants(10**10, 10**10 + 3).tolist() == [[1536, 512, 0]] * 3


def test_weights_apply_until_source_is_exhausted_for_any_partitioning(
    spark, path, monkeypatch
):
    monkeypatch.setattr(packing, "RUN_WINDOWS", 5)
    rows = [
        (n, random_text(n, 40), "en", "books" if n % 3 == 0 else "web")
        for n in range(90)
    ]
    options = packing.PackingOptions(end_id=1, window=100, weights={"books": 3})
    pieces, repartitioned_pieces = (
        packing.pack(make_documents(spark, rows, n), path, options).collect()
        for n in (1, 5)
    )
    assert sorted(pieces) == sorted(repartitioned_pieces)
    assert_sequences_are_full(pieces, 100)
    book_tokens = Counter()
    for piece in pieces:
        book_tokens[piece.sequence_id] += piece.length * (piece.source == "books")
    full_windows, remainder = divmod(book_tokens.total(), 75)
    assert [book_tokens[n] for n in range(full_windows + 2)] == [75] * full_windows + [
        remainder,
        0,
    ]


def test_handles_edge_case_rows_and_more_sources_than_queues(spark, path):
    rows = [
        *EDGE_CASE_ROWS,
        *((n, random_text(n, 9), "en", f"site{n}") for n in range(9)),
    ]
    docs = make_documents(spark, rows).withColumns(
        dict.fromkeys(["ids", "row", "offset"], F.lit("x"))
    )
    packed = packing.pack(docs, path, packing.PackingOptions(end_id=1, max_queues=4))
    pieces = packed.collect()
    assert_sequences_are_full(pieces, 2048)
    actual = Counter(
        (p.doc_id, p.source, p.doc_tokens, pos, token)
        for p in pieces
        for pos, token in enumerate(np.frombuffer(p.ids, "<u4").tolist(), p.start)
    )
    encoded = zip(rows, expected_ids(path, [row[1] for row in rows]))
    assert actual == Counter(
        (r[0], r[3], len(ids), *token) for r, ids in encoded for token in enumerate(ids)
    )
    sequences = (
        packing.assemble_sequences(packed, pad_id=9).orderBy("sequence_id").collect()
    )
    token_bytes = b"".join(
        p.ids for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset))
    )
    padding = (9).to_bytes(4, "little") * (2048 - sequences[-1].n_tokens)
    assert b"".join(sequence.ids for sequence in sequences) == token_bytes + padding


def test_power_of_two_length_is_not_padded_and_empty_input_yields_no_pieces(
    spark, path
):
    pieces = packing.pack(make_documents(spark, [(1, "a b c")]), path, jobs.PACKING)
    assert [len(row.ids) for row in packing.assemble_sequences(pieces).collect()] == [
        4 * 4
    ]
    assert packing.pack(make_documents(spark, []), path, jobs.PACKING).count() == 0


def test_every_corpus_sequence_matches_source_mixture(spark, path, small_data_dir):
    docs = jobs.read_corpus_table(spark, small_data_dir).collect()
    token_ids = dict(
        zip(
            (doc.doc_id for doc in docs), expected_ids(path, [doc.text for doc in docs])
        )
    )
    pieces = jobs.packed_pieces(spark, small_data_dir).collect()
    assert_sequences_are_full(pieces, 2048)
    packed_counts = Counter()
    counts_by_source = defaultdict(Counter)
    for p in sorted(pieces):
        assert (p.start, p.doc_tokens) == (
            packed_counts[p.doc_id],
            len(token_ids[p.doc_id]),
        )
        assert p.ids_crc32 == zlib.crc32(
            np.array(token_ids[p.doc_id][p.start : p.start + p.length], "<u4")
        )
        packed_counts[p.doc_id] += p.length
        counts_by_source[p.source][p.sequence_id] += p.length
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in token_ids.items()
    }
    for counts in counts_by_source.values():
        target = 2048 * counts.total() / packed_counts.total()
        assert all(
            abs(counts[n] - target) < 2 for n in range(packed_counts.total() // 2048)
        )

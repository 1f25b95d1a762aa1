import numpy as np
import pytest
from pyspark.sql import functions as F

from stepfree.llm import fingerprints, jobs
from stepfree.llm.packed_bits import SignatureShape
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    jaccard,
    get_executed_plan,
    random_text,
    uses_python_udf,
    shingles,
)


@pytest.mark.parametrize(
    "shape", [fingerprints.SHAPE, SignatureShape(minima=256, bits=1)]
)
@pytest.mark.parametrize("length", [12, 60, 1500])
def test_similarity_is_unbiased_jaccard_estimate(spark, shape, length):
    """With 12 words nearly all bins need densification; with 1500 words none do."""
    pairs = []
    for seed in range(80):
        words = random_text(seed, length).split()
        num_shared = length * (60 + seed // 2) // 100
        pairs.append(
            (
                words,
                words[:num_shared]
                + random_text(-seed - 1000, length - num_shared).split(),
            )
        )
    df = spark.createDataFrame(
        [(" ".join(a), " ".join(b)) for a, b in pairs], "a string, b string"
    )
    for column in "ab":
        df = fingerprints.with_fingerprint(df, column, column, shape)
    estimates = [
        row[0] for row in df.select(shape.similarity(F.col("a"), F.col("b"))).collect()
    ]
    errors = np.array(estimates) - [jaccard(shingles(a), shingles(b)) for a, b in pairs]
    assert abs(errors.mean()) < 0.02 and errors.std() < 1.6 * shape.standard_error(0.5)


def test_densification_fills_empty_bins_consistently_across_texts(spark):
    def make_bins(filled_indices):
        return [
            (index << 40) + 7 if index in filled_indices else None
            for index in range(64)
        ]

    df = spark.createDataFrame(
        [(make_bins({3}),), (make_bins({3, 9}),), (make_bins({3, 9, 50}),)],
        "b array<long>",
    )
    from_one_bin, from_two_bins, from_three_bins = (
        row[0] for row in df.select(fingerprints._densify(F.col("b"), 64)).collect()
    )
    assert {value >> 40 for value in from_one_bin} == {3} and {
        value >> 40 for value in from_two_bins
    } == {3, 9}
    assert all(
        after in (before, (50 << 40) + 7)
        for before, after in zip(from_two_bins, from_three_bins)
    )


def test_handles_edge_case_rows(spark):
    long_text = EDGE_CASE_ROWS[5][1]
    rows = [
        *EDGE_CASE_ROWS,
        (1, long_text[: len(long_text) // 2]),
        (2, "a  b\tc"),
        (3, "a b c"),
        (4, "c b a"),
    ]
    docs = make_documents(spark, rows).withColumn("Fingerprint", F.lit("old"))
    fingerprinted = fingerprints.with_fingerprint(docs).select(
        "doc_id", fingerprints.as_hex("fingerprint")
    )
    actual = fingerprinted.collect()
    by_id = dict(actual)
    assert len(actual) == len(rows) and {
        len(fingerprint) for _, fingerprint in actual
    } == {256}
    assert by_id[9001] == by_id[9002] == by_id[9003] != by_id[9004]
    assert by_id[2] == by_id[3] != by_id[4] and by_id[1] != by_id[9006]
    assert len({fingerprint for doc_id, fingerprint in actual if doc_id == 9007}) == 1
    assert fingerprints.with_fingerprint(make_documents(spark, [])).count() == 0


def test_fingerprinting_uses_no_python_udf_or_shuffle(spark, small_data_dir):
    fingerprinted = fingerprints.with_fingerprint(
        jobs.read_corpus_table(spark, small_data_dir)
    )
    assert not uses_python_udf(fingerprinted) and "Exchange" not in get_executed_plan(
        fingerprinted
    )


def test_signature_shape_must_be_word_aligned():
    with pytest.raises(ValueError):
        SignatureShape(minima=100, bits=1)

import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stepfree.llm import jobs, language, quality, subwords
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    get_executed_plan,
    random_text,
)

FAST_OPTIONS = subwords.SubwordOptions(steps=3000)
SYLLABLES = {
    "xa": "ka ki ku ra ri mo",
    "xb": "sch ung ei ß ber ck",
    "xc": "ción ez ll ía do",
}


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_batch_scoring_matches_per_text_embedding_average():
    texts = pa.array(["a a b", "", "Zwölf 😀  x", " ", random_text(1, 500), "b"])
    model = subwords.SubwordModel.fit(
        texts, np.array([0, 1, 2, 0, 1, 2]), 3, FAST_OPTIONS
    )
    per_text_bags = [
        next(subwords._Features(texts[n : n + 1], FAST_OPTIONS).bags())
        for n in range(len(texts))
    ]
    expected = [
        weights @ model.embeddings[indices] @ model.output + model.bias
        for indices, weights in per_text_bags
    ]
    assert model.read(texts)[0] == pytest.approx(np.array(expected), abs=1e-3)
    # " b " yields four features: two character bigrams, one trigram and the word itself.
    assert per_text_bags[-1][1] == pytest.approx([0.25] * 4)


def test_sample_is_bounded_untruncated_and_independent_of_partitioning(spark):
    rows = [(n, random_text(n, 50)) for n in range(200)] + [
        (200, random_text(0, 50))
    ] * 300
    options = replace(FAST_OPTIONS, max_examples=40, max_example_bytes=9000)
    samples = [
        subwords.sample_examples(
            make_documents(spark, rows, num_partitions).withColumn("label", F.lit(1)),
            options,
        )
        for num_partitions in (1, 5)
    ]
    texts, repartitioned_texts = (
        sorted(row.text for row in sample.collect()) for sample in samples
    )
    assert texts == repartitioned_texts and len(set(texts)) == len(texts)
    assert 8000 < sum(map(len, texts)) <= 9000 and set(texts) <= {
        text for _, text in rows
    }


def test_quality_on_held_out_documents(spark, data_dir):
    scores = jobs.quality_scores(spark, data_dir)
    assert "Exchange" not in get_executed_plan(scores)
    rows = scores.join(
        jobs.read_corpus_table(spark, data_dir, "labels"), "doc_id", "left"
    ).collect()
    assert all(
        r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows
    )
    assert all(r.predicted == (r.score >= 0.7) for r in rows)
    for label in (0, 1):
        assert (
            np.mean(
                [
                    r.predicted == label
                    for r in rows
                    if r.held_out and r.quality == label
                ]
            )
            > 0.9
        )


def test_quality_handles_edge_case_rows(spark):
    high_quality = [(n, random_text(n, 80)) for n in range(40)]
    low_quality = [
        (n, "!! ".join(random_text(n, 80).upper().split())) for n in range(40, 80)
    ]
    labels = [(n, int(n < 40)) for n in range(0, 80, 2)] + [
        (0, 1),
        (None, 1),
        (1, None),
        (777, 0),
    ]
    docs = make_documents(
        spark, high_quality + low_quality + EDGE_CASE_ROWS
    ).withColumns({"Score": F.lit("x"), "a.b": F.lit(1)})
    scored = quality.score_quality(
        docs, quality.fit_quality_model(docs, make_labels(spark, labels), FAST_OPTIONS)
    )
    assert (
        scored.columns[-3:] == ["a.b", "score", "predicted"]
        and "Score" not in scored.columns
    )
    rows = scored.collect()
    assert len(rows) == 80 + len(EDGE_CASE_ROWS) and all(
        0 <= r.score <= 1 for r in rows
    )
    by_id = {r.doc_id: r for r in rows}
    assert [by_id[n].predicted for n in range(80)] == [1] * 40 + [0] * 40
    assert by_id[9001].score == by_id[9002].score == by_id[9003].score
    assert by_id[9006].predicted == by_id[None].predicted == 1


def test_quality_without_labels_or_documents(spark):
    model = quality.fit_quality_model(make_documents(spark, []), make_labels(spark, []))
    assert quality.score_quality(make_documents(spark, []), model).count() == 0
    assert (
        quality.score_quality(make_documents(spark, [(1, "word")]), model).first().score
        == 0.5
    )


def test_language_id_on_held_out_documents(spark, data_dir):
    predictions = jobs.document_languages(spark, data_dir).filter("held_out")
    rows = predictions.join(jobs.read_corpus_table(spark, data_dir), "doc_id").collect()
    accuracy = np.mean([r.lang_pred == r.lang for r in rows])
    assert accuracy > 0.97 and np.mean([r.rejected for r in rows]) < 0.08
    assert np.mean([r.score for r in rows]) == pytest.approx(accuracy, abs=0.04)


def test_language_id_handles_edge_case_rows_and_unseen_script(spark):
    training_rows = [
        (n, random_text(n, 40, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(50)
    ]
    unusable_rows = [(1, "no label"), (2, None, "xa"), (3, "123", "digits")]
    model = language.fit_language_model(
        make_documents(spark, training_rows + unusable_rows)
    )
    assert model.languages == list(SYLLABLES)
    unseen_rows = [
        (1, random_text(500, 40, SYLLABLES["xb"])),
        (2, random_text(1, 40, "ба ви го ду жё")),
    ]
    docs = make_documents(spark, unseen_rows + EDGE_CASE_ROWS).withColumn(
        "lang_pred", F.lit(3)
    )
    rows = language.identify_language(docs, model).collect()
    assert len(rows) == 2 + len(EDGE_CASE_ROWS)
    by_id = {r.doc_id: (r.lang_pred, r.score, r.rejected) for r in rows}
    assert by_id[1] == ("xb", pytest.approx(1, abs=0.1), False)
    assert by_id[2][0] in SYLLABLES and by_id[2][2]
    assert {by_id[n] for n in (9001, 9002, 9003, 9004)} == {("und", 0.0, True)}
    assert by_id[9006][0] in SYLLABLES


def test_language_id_without_documents(spark):
    model = language.fit_language_model(make_documents(spark, []))
    assert language.identify_language(make_documents(spark, []), model).count() == 0
    assert (
        language.identify_language(make_documents(spark, [(1, "word")]), model)
        .first()
        .lang_pred
        == "und"
    )

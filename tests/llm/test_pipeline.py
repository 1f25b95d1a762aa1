from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from stepfree.llm import jobs
from stepfree.llm.vocabulary import get_tokenizer_path
from stepfree.storage import materialize
from tests.llm.support import EDGE_CASE_ROWS, make_documents, random_text

FOOTER = random_text(777, 12)


def write_tables(spark, output_dir, docs, labels) -> str:
    docs.write.parquet(str(output_dir / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        str(output_dir / "labels.parquet")
    )
    return str(output_dir)


def test_packed_tokens_reflect_every_pipeline_stage(spark, tmp_path):
    high_quality = {n: random_text(n, 120) for n in range(40)}
    low_quality = {
        n: "!! ".join(random_text(n, 80).upper().split()) for n in range(40, 70)
    }
    special_cases = {
        70: f"{random_text(70, 90)}\n{FOOTER}",
        71: f"{random_text(71, 90)}\n{FOOTER}",
        72: high_quality[0],
        73: high_quality[1] + " on",
        74: f"{random_text(74, 90)} ann@example.org",  # synthetic email address
    }
    conflicting_columns = [
        "score",
        "predicted",
        "deleted_runs",
        "key",
        "row",
        "kept",
        "pii",
        "ids",
        "a.b",
    ]
    docs = make_documents(
        spark, [*(high_quality | low_quality | special_cases).items(), *EDGE_CASE_ROWS]
    )
    docs = docs.withColumns(dict.fromkeys(conflicting_columns, F.lit("extra")))
    input_dir = write_tables(
        spark, tmp_path, docs, [(n, int(n < 40)) for n in range(70)]
    )

    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        assert docs.filter("n_chars != length(text) OR score != 'extra'").isEmpty()
        docs = materialize(stage(spark, docs, input_dir), name)

    token_ids = defaultdict(list)
    for piece in docs.filter("NOT doc_id <=> 9008").orderBy("start").collect():
        token_ids[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(get_tokenizer_path(jobs.BYTE_TOKENIZER))
    texts = {
        doc_id: tokenizer.decode(tokens[:-1]) for doc_id, tokens in token_ids.items()
    }
    expected = high_quality | {
        70: special_cases[70],
        71: random_text(71, 90),
        74: f"{random_text(74, 90)} [EMAIL]",
    }
    expected |= {
        row[0]: row[1] for row in EDGE_CASE_ROWS if row[0] in (9006, 9007, None)
    }
    # Documents 9004 and 9005 are unlike any labelled example, so either prediction is acceptable.
    assert {n: text for n, text in texts.items() if n not in (9004, 9005)} == expected


def test_empty_input_yields_no_pieces(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_tables(spark, tmp_path, make_documents(spark, []), [])
        ).count()
        == 0
    )

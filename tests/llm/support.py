"""Small test corpora and shared helpers. All texts are synthetic."""

import random
import re

import pyarrow as pa

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)


def make_documents(spark, rows, num_partitions: int = 3):
    """Build a documents DataFrame from (doc_id, text[, lang[, source]]) tuples."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    df = spark.createDataFrame(table).repartition(num_partitions)
    return df.selectExpr("*", "CAST(length(text) AS long) AS n_chars")


def random_text(
    seed: int, num_words: int, syllables: str = "an er in on th st re ly ou ble"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (9001, None, None, None),
    (9002, "", "en", "web"),
    (9003, " \n\t ", "en", "web"),
    (9004, "12345 !!!", "en", None),
    (9005, "Zwölf 😀 Straße\r\nİstanbul ΟΔΟΣ", "de", "books"),
    (9006, random_text(9006, 60_000), "en", "books"),
    (9007, random_text(9007, 30), "en", "web"),
    (9007, random_text(9007, 30), "en", "web"),
    (9008, random_text(9008, 30), "en", "web"),
    (9008, random_text(9009, 30), "en", "web"),
    (None, random_text(9010, 30), "en", "web"),
]


def shingles(words: list[str]) -> set[tuple[str, ...]]:
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    groups = {node: {node} for node in nodes}
    for left, right in edges:
        if groups[left] is not groups[right]:
            groups[left] |= groups[right]
            groups.update(dict.fromkeys(groups[right], groups[left]))
    return {node: min(group) for node, group in groups.items()}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df) -> bool:
    return bool(re.search("Python|Pandas|InArrow", get_executed_plan(df)))

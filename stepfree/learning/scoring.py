"""Batch inference: score texts with a linear model and rank the predicted classes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepfree.columns import NAME
from stepfree.functions.arrays import prevent_inlining
from stepfree.learning import tfidf
from stepfree.learning.model import LinearModel
from stepfree.learning.vectors import SparseMatrix, TermIndex, as_lists, slice_batches
from stepfree.operators.joins import salted_join

# Models whose dense representation exceeds this size are joined instead of broadcast.
MAX_BROADCAST_BYTES = 256 * 2**20

# Bytes of text a task scores at once. Tokenization needs tens of times this much memory.
_SCORING_BATCH_BYTES = 2**20


class Scorer:
    """Scores texts with a linear model.

    A model within the size limit is broadcast, so texts are scored without a shuffle. A larger
    model remains a DataFrame and is joined to the texts on ``term``.
    """

    def __init__(
        self, model: LinearModel, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ):
        self.model = model
        classes = model.classes.toArrow().sort_by(NAME)
        self.labels: list[str] = classes[NAME].to_pylist()
        row_bytes = 2 * F.octet_length("term") + 8 * (len(self.labels) + 2)
        model_bytes = model.terms.agg(F.sum(row_bytes)).first()[0] or 0
        self._shared = None
        if model_bytes <= max_broadcast_bytes:
            sc = model.terms.sparkSession.sparkContext
            self._shared = sc.broadcast(_as_arrays(model.terms.toArrow(), classes))

    def rank(self, df: DataFrame, text: Column, top_k: int) -> DataFrame:
        """Add the ``top_k`` ``(violation_name, score)`` as ``predictions``; break ties by name."""
        if top_k < 1:
            raise ValueError("top_k must be at least 1")
        if self._shared is None:
            return _rank_by_join(df, text, self.model, top_k)
        predictions = _predict_top_classes(self._shared, "scored_text", top_k).alias(
            "predictions"
        )
        return df.withColumn("scored_text", prevent_inlining(text)).select(
            *df.columns, predictions
        )

    def classify(self, df: DataFrame) -> DataFrame:
        """Classify the ``text`` column, adding the top class's ``predicted_name`` and ``score``."""
        prediction = F.inline_outer("predictions").alias("predicted_name", "score")
        return self.rank(df, F.col("text"), 1).select(*df.columns, prediction)


def _as_arrays(terms: pa.Table, classes: pa.Table) -> tuple:
    labels = classes[NAME].combine_chunks()
    weights = terms["weights"].combine_chunks()
    entries = weights.flatten()
    # Weights for classes missing from the model go into an extra column that is then dropped.
    columns = pc.index_in(entries.field(NAME), labels).fill_null(len(labels)).to_numpy()
    matrix = np.zeros((terms.num_rows, len(labels) + 1))
    matrix[pc.list_parent_indices(weights).to_numpy(), columns] = entries.field(
        "weight"
    ).to_numpy()
    intercepts = classes["intercept"].to_numpy()
    return tuple(TermIndex.of(terms)), matrix[:, :-1].copy(), intercepts, labels


def _predict_top_classes(
    broadcast_model: Broadcast, text_column: str, top_k: int
) -> Column:
    @F.arrow_udf("array<struct<violation_name: string, score: double>>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index, matrix, intercepts, labels = broadcast_model.value
        for texts in slice_batches(batches, _SCORING_BATCH_BYTES):
            vectors = SparseMatrix(TermIndex(*index).vectors(texts), len(texts))
            scores = vectors.times(matrix) + intercepts
            top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :top_k]
            rows = np.arange(len(texts)).repeat(top_indices.shape[1])
            classes = top_indices.ravel()
            names = labels.take(classes)
            yield as_lists(
                len(texts), rows, violation_name=names, score=scores[rows, classes]
            )

    return predict(text_column)


def _rank_by_join(
    df: DataFrame, text: Column, model: LinearModel, top_k: int
) -> DataFrame:
    join_key = "text_digest"
    keyed_df = df.withColumn(join_key, F.sha2(text, 256))
    texts = keyed_df.select(join_key, text.alias("text")).dropDuplicates([join_key])
    features = tfidf.weights(texts, model.terms).withColumnRenamed("weight", "value")
    # Sum in sorted order so results do not depend on shuffle order and tied classes stay tied.
    products = F.sort_array(F.collect_list(F.col("value") * F.col("weight")))
    dot_products = (
        salted_join(features, model.terms.select("term", F.inline("weights")), "term")
        .groupBy(join_key, NAME)
        .agg(F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x).alias("sum"))
        .groupBy(join_key)
        .agg(_collect_class_map("sum").alias("sums"))
    )

    def to_sort_key(name: Column, intercept: Column, dot_product: Column) -> Column:
        cost = -(intercept + F.coalesce(dot_product, F.lit(0.0)))
        return F.when(
            intercept.isNotNull(), F.struct(cost.alias("cost"), name.alias(NAME))
        )

    empty_map = F.create_map().cast("map<string, double>")
    costs = F.map_values(
        F.map_zip_with("intercepts", F.coalesce("sums", empty_map), to_sort_key)
    )
    predictions = F.transform(
        F.slice(F.sort_array(F.array_compact(costs)), 1, top_k),
        lambda entry: F.struct(
            entry[NAME].alias(NAME), (-entry["cost"]).alias("score")
        ),
    )
    return (
        salted_join(keyed_df, dot_products, join_key, "left")
        .withColumn(
            "intercepts", model.classes.agg(_collect_class_map("intercept")).scalar()
        )
        .select(*df.columns, predictions.alias("predictions"))
    )


def _collect_class_map(value_column: str) -> Column:
    return F.map_from_entries(F.collect_list(F.struct(NAME, value_column)))

"""Document quality filtering with a subword classifier trained on labelled documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepfree.llm.batches import WorkerCached, apply_text_udf
from stepfree.llm.documents import sample_by_hash, with_struct_fields
from stepfree.llm.subwords import SubwordModel, SubwordOptions, train_on_sample, softmax

MIN_SCORE = 0.7


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, options: SubwordOptions = SubwordOptions()
) -> SubwordModel:
    """Train a classifier to predict ``labels.quality`` (1 for good, 0 for bad) from text alone.

    At most ``options.max_examples`` labels are sampled, which bounds the broadcast size. Labels
    that are null, have a null id or match no document are ignored. Duplicate labels count once,
    and conflicting labels are both kept.
    """
    valid_labels = labels.filter(F.isnotnull("doc_id") & F.col("quality").isin(0, 1))
    valid_labels = valid_labels.select(
        "doc_id", F.col("quality").cast("int").alias("label")
    ).distinct()
    sampled_labels = sample_by_hash(
        valid_labels, F.xxhash64("doc_id", "label"), options.max_examples
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )

    def train(texts: pa.Array, targets: list[int]) -> tuple:
        return SubwordModel.fit(texts, np.array(targets, int), 2, options).arrays()

    return SubwordModel(options, *train_on_sample(labelled_docs, options, train))


def score_quality(
    docs: DataFrame, model: SubwordModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add ``score`` (the probability that the full text is good) and ``predicted`` (1 or 0).

    All rows, including duplicates, are scored without a shuffle. Null and blank texts are scored
    from the model's bias alone, and a model trained on no examples scores 0.5. Existing columns
    with these names are replaced.
    """
    return with_struct_fields(docs, _predict_quality(docs, model, min_score))


def filter_by_quality(
    docs: DataFrame, model: SubwordModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that ``score_quality`` predicts to be good, with their columns unchanged.

    A model trained on no examples has no basis for filtering, so all rows are kept.
    """
    if not model.trained_rows.any():
        return docs
    return docs.filter(_predict_quality(docs, model, min_score)["predicted"] == 1)


def _predict_quality(docs: DataFrame, model: SubwordModel, min_score: float) -> Column:
    cached_model = WorkerCached(docs.sparkSession, lambda: model)

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        scores = softmax(cached_model.value.read(texts)[0])[:, 1]
        return [scores, (scores >= min_score).astype(np.int32)]

    return apply_text_udf(score_batch, "score double, predicted int")

"""Language identification using averaged subword embeddings, with calibrated rejection."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepfree.llm.batches import WorkerCached, apply_text_udf
from stepfree.llm.documents import with_struct_fields
from stepfree.llm.subwords import SubwordModel, SubwordOptions, train_on_sample, softmax

UNDETERMINED = "und"
OPTIONS = SubwordOptions(
    dimensions=16, gram_sizes=(1, 2, 3, 4), word_pairs=False, steps=12_000
)

_LETTER = r"\p{L}"
_CALIBRATE_EVERY = 5
_TEMPERATURES = np.geomspace(0.1, 10, 81)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier and the thresholds below which its predictions are rejected."""

    languages: list[str]
    classifier: SubwordModel
    temperature: float = 1.0
    min_score: float = 0.5
    min_familiarity: float = 0.0

    def identify(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the predicted language, its probability and a rejection flag for each text."""
        logits, familiarity = self.classifier.read(texts)
        probs = softmax(logits / self.temperature)
        is_scorable = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        is_scorable = is_scorable & bool(self.languages)
        labels = np.array([*self.languages, UNDETERMINED], object)
        score = np.where(is_scorable, probs.max(axis=1), 0.0)
        rejected = (
            ~is_scorable
            | (score < self.min_score)
            | (familiarity < self.min_familiarity)
        )
        return [
            labels[np.where(is_scorable, probs.argmax(axis=1), -1)],
            score,
            rejected,
        ]


def fit_language_model(
    docs: DataFrame,
    options: SubwordOptions = OPTIONS,
    precision: float = 0.99,
    false_reject_rate: float = 0.005,
) -> LanguageModel:
    """Train a ``lang`` classifier on a sample of the labelled texts that contain a letter.

    ``options`` bounds the sample size. A fifth of the sample is held out to calibrate the softmax
    temperature, the lowest score at which accepted predictions still meet ``precision``, and the
    minimum fraction of known n-grams. That minimum rejects unseen languages, and is set so that
    only ``false_reject_rate`` of the texts in known languages fall below it.
    """

    def fit_and_calibrate(texts: pa.Array, labels: list[str]) -> tuple:
        languages, targets = np.unique(np.array(labels, object), return_inverse=True)
        holdout = np.zeros(len(targets), bool)
        for target in range(len(languages)):
            class_indices = np.flatnonzero(targets == target)
            holdout[class_indices[_CALIBRATE_EVERY - 1 :: _CALIBRATE_EVERY]] = True
        num_classes = max(len(languages), 1)
        classifier = SubwordModel.fit(
            texts.filter(~holdout), targets[~holdout], num_classes, options
        )
        if not holdout.any():
            return list(languages), classifier.arrays()
        logits, familiarity = classifier.read(texts.filter(holdout))
        temperature = _fit_temperature(logits, targets[holdout])
        min_score = _find_score_threshold(
            softmax(logits / temperature), targets[holdout], precision
        )
        min_familiarity = float(
            np.quantile(familiarity, false_reject_rate, method="lower")
        )
        return (
            list(languages),
            classifier.arrays(),
            temperature,
            min_score,
            min_familiarity,
        )

    labelled = docs.filter(F.col("text").rlike(_LETTER)).select(
        "text", F.col("lang").alias("label")
    )
    languages, arrays, *calibration = train_on_sample(
        labelled, options, fit_and_calibrate
    )
    return LanguageModel(languages, SubwordModel(options, *arrays), *calibration)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred``, its calibrated ``score`` and ``rejected``, using the full text.

    Rejected texts keep their predicted language. The prediction is ``und`` with score 0 if the text
    is null or has no letters, or if the model has no languages. Rows, including duplicates, are
    processed independently without a shuffle.
    """
    cached = WorkerCached(docs.sparkSession, lambda: model)
    schema = "lang_pred string, score double, rejected boolean"
    return with_struct_fields(
        docs, apply_text_udf(lambda texts: cached.value.identify(texts), schema)
    )


def _fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Grid-search for the softmax temperature that minimizes cross-entropy.

    Labels are smoothed with one pseudo-count to avoid overconfidence on an error-free sample.
    """
    num_samples, num_classes = logits.shape
    smoothed = (np.eye(num_classes)[targets] * num_samples + 1 / num_classes) / (
        num_samples + 1
    )
    losses = [
        -(smoothed * np.log(softmax(logits / t) + 1e-300)).sum() for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _find_score_threshold(
    probs: np.ndarray, targets: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold (at least 0.5) that meets ``precision``, or 1.0 if none does."""
    order = np.argsort(-probs.max(axis=1), kind="stable")
    num_correct = np.cumsum(probs.argmax(axis=1)[order] == targets[order])
    cutoffs = np.flatnonzero(num_correct >= precision * np.arange(1, len(order) + 1))
    if len(cutoffs) == 0:
        return 1.0
    return (
        0.5
        if cutoffs[-1] == len(order) - 1
        else max(0.5, float(probs[order[cutoffs[-1]]].max()))
    )

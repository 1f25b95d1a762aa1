"""Jobs that apply the data directory's saved model to the recorded findings and evaluate it."""

from pyspark.sql import DataFrame, SparkSession

from stepfree.learning import examples, metrics
from stepfree.learning.model import LinearModel
from stepfree.learning.scoring import Scorer
from stepfree.sources.tables import read_rebalanced_violations


def predict_violation_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the most likely violation type for every finding with text, labelled or not."""
    findings = examples.with_text(read_rebalanced_violations(spark, data_dir)).filter(
        "has_text"
    )
    predictions = Scorer(LinearModel.load(spark, data_dir)).classify(
        findings.select("id", "text")
    )
    return predictions.drop("text").dropDuplicates(["id"])


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per type, with accuracy and averages."""
    return metrics.class_report(_predict_training_rows(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of actual and predicted violation types."""
    return metrics.confusion(_predict_training_rows(spark, data_dir))


def _predict_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    train_df = examples.select_training_rows(
        read_rebalanced_violations(spark, data_dir)
    )
    return Scorer(LinearModel.load(spark, data_dir)).classify(
        train_df.select(examples.NAME, "text")
    )


JOBS = (
    predict_violation_types,
    classification_report,
    confusion_matrix,
)

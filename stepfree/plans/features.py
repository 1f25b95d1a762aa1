"""Training data preparation and feature engineering steps, each as a standalone job."""

from pyspark.sql import DataFrame, SparkSession

from stepfree import storage
from stepfree.columns import NAME
from stepfree.learning import examples, holdout, tfidf
from stepfree.operators import severity
from stepfree.sources import named_files
from stepfree.sources.tables import read_rebalanced_violations, read_table

SEVERITY_LIST_FILE = "high_violations.json"


def prepare_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the findings eligible for training, with their label and text."""
    train_df = examples.select_training_rows(read_table(spark, data_dir, "violations"))
    return train_df.select("id", NAME, "text")


def training_text_with_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training rows with the full saved page added to each row's text."""
    violations, files = (
        read_table(spark, data_dir, name) for name in ("violations", "html_files")
    )
    train_df = examples.select_training_rows(violations, html_files=files)
    return train_df.select("id", NAME, "text", "has_page")


def training_row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and labels remaining after each training data filter."""
    return examples.compute_filter_funnel(read_table(spark, data_dir, "violations"))


def high_severity_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank labels by high-severity training row count and write them as a JSON array."""
    train_df = examples.select_training_rows(read_table(spark, data_dir, "violations"))
    ranking = storage.compute_once(severity.rank_high_severity_types(train_df))
    output_path = storage.output_folder(spark, output_dir, "severity")
    named_files.write_text(
        severity.ranking_to_json(ranking), f"{output_path}/{SEVERITY_LIST_FILE}"
    )
    return ranking


def stratified_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out exactly 20% of the training rows, stratified by label."""
    return holdout.split(prepare_training_rows(spark, data_dir).drop("text"), by=NAME)


def term_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the unigram and bigram vocabulary of the training text, with IDF weights."""
    return tfidf.build_vocabulary(_rebalanced_training_rows(spark, data_dir))


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each training row's L2-normalized TF-IDF vector, with one output row per term."""
    violations = read_table(spark, data_dir, "violations")
    return tfidf.compute_finding_weights(
        _rebalanced_training_rows(spark, data_dir), violations
    )


def class_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten terms by TF-IDF weight for each violation type."""
    return tfidf.get_top_keywords(_rebalanced_training_rows(spark, data_dir), NAME)


def _rebalanced_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return examples.select_training_rows(read_rebalanced_violations(spark, data_dir))


JOBS = (
    prepare_training_rows,
    training_text_with_html,
    training_row_funnel,
    high_severity_ranking,
    stratified_holdout_split,
    term_vocabulary,
    tfidf_features,
    class_keywords,
)

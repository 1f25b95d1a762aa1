"""Build labelled training examples for the classifier from scanner findings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepfree import storage
from stepfree.columns import NAME
from stepfree.functions import findings
from stepfree.functions.numbers import total
from stepfree.functions.text import non_blank
from stepfree.operators import saved_pages
from stepfree.operators.joins import lookup_join

TEXT_COLUMNS = (
    "affected_html_elements",
    "supplementary_information",
    "violation_description",
)

# Classes with fewer rows cannot be split into train and test sets.
MIN_CLASS_SIZE = 3


def with_text(
    violations: DataFrame, text_columns: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Add ``text`` (the non-blank ``text_columns``, trimmed and concatenated) and ``has_text``.

    Missing columns are treated as blank. ``has_text`` is much cheaper to compute than ``text``.
    """
    columns = [
        F.col(name).cast("string")
        for name in text_columns
        if name in violations.columns
    ]
    has_text = F.lit(False)
    for column in columns:
        has_text |= F.coalesce(column.rlike(r"(?U)\S"), F.lit(False))
    return violations.withColumns(
        {"text": F.concat_ws(" ", *map(non_blank, columns)), "has_text": has_text}
    )


def select_training_rows(
    violations: DataFrame,
    text_columns: Sequence[str] = TEXT_COLUMNS,
    min_class_size: int = MIN_CLASS_SIZE,
    html_files: DataFrame | None = None,
    html_column: str = saved_pages.PATH_COLUMN,
) -> DataFrame:
    """Select findings for training, adding ``text`` and ``high_severity`` and trimming the label.

    Keeps rows from successful scans that have a label and text, in classes with at least
    ``min_class_size`` rows. If ``html_files`` is given, each row's full saved page, if any, is
    appended to its text.
    """
    df = (
        with_text(violations.filter(findings.scan_succeeded()), text_columns)
        .withColumns(
            {
                NAME: findings.violation_type(),
                "high_severity": findings.is_high_severity(),
            }
        )
        .filter(F.col(NAME) != "")
    )
    if html_files is not None:
        df = saved_pages.with_page_text(df, html_files, html_column).withColumns(
            {
                "text": F.concat_ws(
                    " ", F.when(F.col("has_text"), F.col("text")), "page"
                ),
                "has_text": F.col("has_text") | F.col("has_page"),
            }
        )
        # Materialize the expensive join: it is read twice, for label counts and for output rows.
        df = storage.materialize(df.drop("page").filter("has_text"), "rows-with-pages")
        saved_pages.log_match_count(df, "has_page")
    df = df.filter("has_text")
    if min_class_size <= 1:
        return df
    frequent_labels = (
        df.groupBy(NAME).count().filter(F.col("count") >= min_class_size).select(NAME)
    )
    return lookup_join(df, frequent_labels, NAME, "left_semi")


def compute_filter_funnel(
    violations: DataFrame,
    text_columns: Sequence[str] = TEXT_COLUMNS,
    min_class_size: int = MIN_CLASS_SIZE,
) -> DataFrame:
    """Count the rows and labels left after each ``select_training_rows`` filter, in one pass."""
    succeeded = F.col("succeeded")
    has_label = F.col(NAME) != ""
    per_label = (
        with_text(violations, text_columns)
        .withColumns(
            {NAME: findings.violation_type(), "succeeded": findings.scan_succeeded()}
        )
        .groupBy(NAME)
        .agg(
            F.count("*").alias("raw"),
            F.count_if(succeeded).alias("status_ok"),
            F.count_if(succeeded & has_label).alias("labelled"),
            F.count_if(succeeded & has_label & F.col("has_text")).alias("with_text"),
        )
        .withColumn(
            "frequent_label",
            F.when(F.col("with_text") >= min_class_size, F.col("with_text")),
        )
    )

    def summarize_stage(stage_no: int, stage: str) -> Column:
        return F.struct(
            F.lit(stage).alias("stage"),
            F.lit(stage_no).alias("stage_no"),
            total(stage).alias("row_count"),
            F.count_if(has_label & (F.col(stage) > 0)).alias("label_count"),
        )

    stages = [
        summarize_stage(*entry) for entry in enumerate(per_label.columns[1:], start=1)
    ]
    return per_label.agg(F.array(*stages).alias("stages")).select(F.inline("stages"))

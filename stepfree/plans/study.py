"""End-to-end study pipeline, from raw scanner exports to human-readable result files."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfree import storage
from stepfree.columns import DOMAIN, NAME
from stepfree.functions.findings import has_scraped_status
from stepfree.learning import examples
from stepfree.operators import cleaning, domains, exclusion, severity
from stepfree.operators.exclusion import GROUP
from stepfree.operators.frequencies import top_n_by_count, value_counts
from stepfree.plans.features import SEVERITY_LIST_FILE
from stepfree.plans.summaries import MATRIX_NAME, SUMMARIES
from stepfree.sources import csv_files, named_files, sinks
from stepfree.sources.tables import read_table

STATEMENTS_FILE = "who_is_excluded.txt"

_METRIC_COLUMNS = (
    "count",
    "percentage",
    "affected_population",
    "population_percentage",
    "statement",
)


def publish_study(
    spark: SparkSession,
    exports: str,
    data_dir: str,
    output_dir: str | None = None,
    encoding: str = csv_files.EXPORT_ENCODING,
) -> DataFrame:
    """Clean the files in the ``exports`` folder, publish the results and return all metrics.

    Writes seven CSV reports, the exclusion statements and the high-severity type list, each as a
    single file. ``data_dir`` contains the user group, population and rule assumption tables.
    """
    output_path = storage.output_folder(spark, output_dir, "study")
    raw_df = csv_files.parse_uneven_exports(
        csv_files.read_csv_files(spark, exports), encoding
    )
    clean_df = sinks.write_table(
        cleaning.clean(raw_df), f"{output_path}/clean_violations.parquet"
    )
    severity_json_df = severity.ranking_to_json(
        severity.rank_high_severity_types(examples.select_training_rows(clean_df))
    )
    named_files.write_text(severity_json_df, f"{output_path}/{SEVERITY_LIST_FILE}")

    # Pre-aggregate so that all seven reports share one scan of the clean table.
    group_keys = (
        DOMAIN,
        *[column for column, _ in SUMMARIES.values()],
        has_scraped_status().alias("scraped"),
    )
    counts_df = storage.compute_once(clean_df.groupBy(*group_keys).count())

    def publish_report(
        name: str, df: DataFrame, label_column: str, sort_column: str
    ) -> DataFrame:
        df = storage.compute_once(df)
        named_files.write_csv(
            df.drop("statement"), f"{output_path}/{name}.csv", sort_column
        )
        return _select_metrics(df.withColumn(DOMAIN, F.lit("All")), name, label_column)

    metric_dfs = [
        publish_report(
            name,
            summarize(value_counts(counts_df, column, weight="count"), column),
            column,
            "rank",
        )
        for name, (column, summarize) in SUMMARIES.items()
    ]
    type_names, matrix_df = domains.type_matrix(counts_df)
    wide_df = matrix_df.select(
        DOMAIN, *[F.col("counts")[index] for index in range(len(type_names))]
    )
    named_files.write_csv(
        wide_df,
        f"{output_path}/{MATRIX_NAME}.csv",
        DOMAIN,
        header=[DOMAIN, *type_names],
    )
    top_types_df = _top_violation_types(counts_df)
    rules_df = read_table(spark, data_dir, "rule_assumptions")
    metric_dfs += [
        _select_metrics(
            domains.unpivot_matrix(type_names, matrix_df), MATRIX_NAME, NAME
        ),
        publish_report(
            "impact_by_group",
            _publish_impact_statements(counts_df, data_dir, output_path),
            GROUP,
            "rank",
        ),
        publish_report(
            "assumption_counts",
            exclusion.assumption_counts(top_types_df, rules_df),
            "assumption",
            "rank",
        ),
        publish_report(
            "excluded_disability_groups",
            exclusion.ability_shares(top_types_df, rules_df),
            GROUP,
            GROUP,
        ),
    ]
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metric_dfs
    )
    return combined_df.select("file_name", DOMAIN, "label", *_METRIC_COLUMNS)


def _publish_impact_statements(
    counts_df: DataFrame, data_dir: str, output_path: str
) -> DataFrame:
    """Write the exclusion statements and return each user group's impact and ``statement``."""
    groups_df, categories_df, survey_df = (
        read_table(counts_df.sparkSession, data_dir, name)
        for name in ("user_groups", "group_categories", "survey_stats")
    )
    estimates = exclusion.estimates(survey_df)
    populations = exclusion.group_populations(categories_df, estimates)
    impact_df = storage.compute_once(
        exclusion.group_impact(
            _top_violation_types(counts_df.filter("scraped")), groups_df, populations
        )
    )
    narrative_df = storage.compute_once(exclusion.narrative(impact_df, estimates))
    lines_df = narrative_df.select(
        "position", F.concat("narrative", F.lit("\n")).alias("content")
    )
    named_files.write_text(lines_df, f"{output_path}/{STATEMENTS_FILE}", "position")
    return impact_df.join(
        narrative_df.select(GROUP, F.col("narrative").alias("statement")), GROUP
    )


def _top_violation_types(counts_df: DataFrame) -> DataFrame:
    return top_n_by_count(value_counts(counts_df, NAME, weight="count"), NAME)


def _select_metrics(df: DataFrame, name: str, label_column: str) -> DataFrame:
    renamed_df = df.withColumnsRenamed(
        {label_column: "label", "violation_percentage": "percentage"}
    )
    return renamed_df.withColumn("file_name", F.lit(f"{name}.csv"))

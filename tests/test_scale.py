"""Tests for query plan properties that affect performance on large, skewed data."""

import re
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stepfree import storage
from stepfree.learning.vectors import slice_batches
from stepfree.operators import joins
from stepfree.plans import features, markup, remediation, sql, summaries
from stepfree.session import setting
from stepfree.sources.balance import rebalance_scan
from stepfree.sources.tables import SCHEMAS, read_table
from tests.support.tables import assert_same_rows, rows, run_sql


def explain_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def skewed(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    return spark.range(30_000).selectExpr("id", key_expr), spark.range(
        0, 30_000, 2
    ).toDF("key")


@pytest.fixture
def plain_shuffles(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, plain_shuffles, how):
    facts_df = skewed[0]
    lookup_df = skewed[1].withColumn("value", F.explode(F.lit([1, 2])))
    assert_same_rows(
        joins.salted_join(facts_df, lookup_df, "key", how),
        rows(facts_df.join(lookup_df, "key", how)),
    )


def test_salted_join_spreads_hot_and_null_keys_across_partitions(
    skewed, plain_shuffles
):
    joined_df = joins.salted_join(*skewed, "key", "left")
    assert (
        max(size for _, size in rows(joined_df.groupBy(F.spark_partition_id()).count()))
        < 7_500
    )


@pytest.mark.parametrize(
    "job",
    [
        features.class_keywords,
        features.tfidf_features,
        remediation.violation_cooccurrence,
        summaries.publish_violation_summaries,
    ],
)
def test_results_match_sql_without_small_table_optimizations(
    spark, awkward_dir, monkeypatch, job
):
    monkeypatch.setattr(storage, "SMALL_ROWS", 1)
    expected = run_sql(sql.build_statement(job.__name__), awkward_dir)
    assert_same_rows(job(spark, awkward_dir), rows(expected))


@pytest.mark.parametrize("copies_count", [True, False])
def test_rebalance_scan_removes_skew_caused_by_duplicates(spark, copies_count):
    parallelism = spark.sparkContext.defaultParallelism
    unique_df = spark.range(60_000, numPartitions=parallelism).selectExpr(
        "nullif(id, 5) AS id"
    )
    skewed_df = unique_df.union(spark.range(30_000, numPartitions=1).selectExpr("-1L"))
    rebalanced_df = rebalance_scan(skewed_df, "id", copies_count=copies_count)
    assert_same_rows(
        rebalanced_df, rows(skewed_df if copies_count else skewed_df.distinct())
    )
    partition_sizes = [
        size for _, size in rows(rebalanced_df.groupBy(F.spark_partition_id()).count())
    ]
    assert max(partition_sizes) <= 60_000 / parallelism + 1


def test_slice_batches_splits_consecutive_large_pages():
    texts = pa.array(
        ["x" * 2**20] * 12 + [None, "", "short"] * 2000 + ["y" * 5 * 2**20]
    )
    slices = list(slice_batches([texts]))
    assert pa.concat_arrays(slices) == texts
    for batch in slices:
        assert (
            len(batch) == 1 or len("".join(batch.drop_null().to_pylist())) <= 4 * 2**20
        )


@pytest.fixture(scope="module")
def many_files_dir(spark, data_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("many-files")
    num_files = 2 * spark.sparkContext.defaultParallelism
    for name in SCHEMAS:
        df = read_table(spark, data_dir, name)
        df.repartition(num_files).write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.fixture
def many_splits_dir(spark, many_files_dir):
    with setting(spark, "spark.sql.files.maxPartitionBytes", "1m"):
        yield many_files_dir


@pytest.mark.parametrize(
    "job",
    [
        markup.contrast_style_evidence,
        markup.stylesheet_contrast_audit,
    ],
)
def test_jobs_do_not_shuffle_html_when_input_has_many_splits(
    spark, many_splits_dir, capsys, job
):
    plan_nodes = explain_plan(job(spark, many_splits_dir), capsys).split("\n\n")[1:]
    assert not [node for node in plan_nodes if ") Exchange" in node and "html#" in node]


@pytest.mark.parametrize("job", [markup.page_tokens, features.tfidf_features])
def test_deduplication_shuffles_only_duplicate_rows(
    spark, data_dir, many_splits_dir, capsys, job
):
    plan_tree = explain_plan(job(spark, many_splits_dir), capsys).split("\n\n")[0]
    assert re.findall(r"LeftAnti|\bExchange", plan_tree) == ["LeftAnti", "Exchange"]
    assert_same_rows(job(spark, many_splits_dir), rows(job(spark, data_dir)))


def test_domain_chart_series_uses_single_scan(spark, many_splits_dir, capsys):
    assert (
        explain_plan(
            summaries.domain_chart_series(spark, many_splits_dir), capsys
        ).count("ReadSchema")
        == 1
    )


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, data_dir, capsys):
    plan = explain_plan(summaries.critical_by_domain(spark, data_dir), capsys)
    assert "ReadSchema: struct<domain_category:string,violation_impact:string>" in plan
    assert "EqualTo(violation_impact,critical)" in plan


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))

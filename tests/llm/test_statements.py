import duckdb
import pytest

from stepfree.llm import jobs, statements
from stepfree.sources.tables import table_path


@pytest.mark.parametrize(
    "job, statement",
    [
        (jobs.near_duplicate_documents, statements.NEAR_DUPLICATE_DOCUMENTS),
        (jobs.near_duplicate_embeddings, statements.NEAR_DUPLICATE_EMBEDDINGS),
    ],
    ids=["documents", "embeddings"],
)
def test_job_matches_reference_sql(spark, small_data_dir, job, statement):
    with duckdb.connect() as connection:
        for name in "documents", "embeddings":
            connection.read_parquet(table_path(small_data_dir, name)).create_view(name)
        expected = connection.sql(statement)
        actual = job(spark, small_data_dir)
        assert actual.columns == expected.columns
        assert sorted(actual.collect()) == sorted(expected.fetchall())

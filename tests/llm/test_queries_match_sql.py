"""Check that Spark queries with a SQL equivalent return the same results as DuckDB."""

import duckdb
import pytest

from shelfwork.llm import queries, sql
from tests.comparing import collect_sorted
from tests.llm.corpus import sort_rows


@pytest.mark.parametrize(
    ("query", "statement", "table"),
    [
        (queries.archived_pages, sql.ARCHIVED_PAGES_SQL, "pages"),
        (queries.nearest_embeddings, sql.NEAREST_EMBEDDINGS_SQL, "embeddings"),
        (queries.near_duplicates, sql.NEAR_DUPLICATES_SQL, "documents"),
    ],
    ids=["pages", "embeddings", "documents"],
)
def test_query_matches_sql_on_sample_tables(
    spark, small_sample, query, statement, table
):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_sample}/{table}.parquet").create_view(table)
        expected = connection.sql(statement)
        actual = query(spark, small_sample)
        assert actual.columns == expected.columns
        assert collect_sorted(actual) == sort_rows(expected.fetchall())

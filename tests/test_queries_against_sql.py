"""Check that every query with a SQL equivalent returns the same result as DuckDB."""

import pytest

from skytally.queries import named_queries, sql_statements
from tests.awkward_snapshot import write_edge_case_snapshot
from tests.support import assert_matches_sql, get_data_dir

QUERIES = named_queries()
SQL_STATEMENTS = sql_statements()


@pytest.fixture(scope="module")
def awkward_folder(tmp_path_factory):
    return write_edge_case_snapshot(tmp_path_factory.mktemp("awkward"))


def test_every_sql_statement_has_a_documented_query():
    assert set(SQL_STATEMENTS) <= set(QUERIES)
    assert all(query.__doc__ for query in QUERIES.values())


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_sql_on_sample_snapshot(spark, name):
    data_dir = get_data_dir("sf0.01")
    assert_matches_sql(QUERIES[name](spark, data_dir), SQL_STATEMENTS[name], data_dir)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_sql_on_edge_case_snapshot(
    spark, many_partitions, awkward_folder, name
):
    assert_matches_sql(
        QUERIES[name](spark, awkward_folder), SQL_STATEMENTS[name], awkward_folder
    )

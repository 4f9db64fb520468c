import duckdb
import pytest

from skytally.llm import queries, statements
from tests.llm.corpora import EDGE_CASE_TEXTS, read_rows, write_corpus
from tests.support import assert_rows, get_data_dir


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.repeated_passages, statements.REPEATED_PASSAGES_SQL),
        (queries.near_duplicate_classes, statements.NEAR_DUPLICATE_CLASSES_SQL),
    ],
    ids=["repeated_passages", "near_duplicate_classes"],
)
def test_query_matches_reference_sql_in_duckdb(spark, tmp_path, query, statement):
    texts = [
        text for (text,) in read_rows(get_data_dir("sf0.001"), "documents", "text")
    ]
    data_dir = write_corpus(tmp_path, list(enumerate(texts + EDGE_CASE_TEXTS)))
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        assert_rows(query(spark, data_dir), connection.sql(statement).fetchall())

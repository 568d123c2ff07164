import duckdb
import pytest

from tests.support import assert_same_table, data_folder
from wildledger.llm import queries, statements

SQL_BY_QUERY = {
    queries.copied_words: statements.COPIED_WORDS,
    queries.benchmark_overlap: statements.BENCHMARK_OVERLAP,
    queries.rule_verdicts: statements.TEXT_MEASURES,
    queries.archived_pages: statements.ARCHIVED_PAGES,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, query):
    sf_dir = data_folder("sf0.01")
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark", "pages"):
            conn.sql(f"CREATE VIEW {table} AS FROM '{sf_dir}/{table}.parquet'")
        expected = conn.sql(SQL_BY_QUERY[query]).to_arrow_table()
    assert_same_table(
        query(spark, sf_dir).toArrow().select(range(expected.num_columns)), expected
    )

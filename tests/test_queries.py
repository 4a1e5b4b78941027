"""Compare each catalog query with its reference SQL on typical, edge-case and empty datasets."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import count, count_distinct

from tests.awkward_data import generate_edge_case_tables, write_dataset
from tests.support import assert_same_rows, connect_duckdb
from weekmart.queries.catalog import all_queries, equivalent_sql
from weekmart.session import run_concurrently

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if equivalent_sql(query)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]
QUERIES_WITH_GENERATED_IDS = ("load_raw_week", "append_by_name", "publish_raw_week")


@pytest.fixture(scope="module")
def folders(spark, datasets, tmp_path_factory):
    return {
        "ordinary": datasets / "sf0.001",
        "awkward": write_dataset(
            tmp_path_factory.mktemp("awkward data"), generate_edge_case_tables()
        ),
        "empty": write_dataset(tmp_path_factory.mktemp("empty"), {}),
    }


def assert_matches_reference_sql(spark, name, dataset_dir):
    result = QUERIES[name](spark, str(dataset_dir))
    if name in QUERIES_WITH_GENERATED_IDS:
        row_count, distinct_id_count = result.agg(
            count("*"), count_distinct("id")
        ).first()
        assert row_count == distinct_id_count
        result = result.drop("id")
    with connect_duckdb(dataset_dir) as connection:
        expected = connection.sql(equivalent_sql(QUERIES[name]))
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, folders, name):
    """Check all datasets concurrently, which also verifies that runs sharing a session are isolated."""

    def check_dataset(dataset_name):
        try:
            assert_matches_reference_sql(spark, name, folders[dataset_name])
        except Exception as exc:
            exc.add_note(f"on the {dataset_name} tables")
            raise

    run_concurrently(spark, check_dataset, folders)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_estimation_query_returns_no_rows_for_empty_input(spark, folders, name):
    assert QUERIES[name](spark, str(folders["empty"])).collect() == []

"""Compare each query with its reference SQL on sample data, edge-case data and empty tables."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from stocktide.queries.catalog import QUERIES, defining_sql, has_sql
from stocktide.scaling.joins import BROADCAST_BYTES_SETTING
from stocktide.scaling.windows import GROUP_ROWS_SETTING
from stocktide.sources.tables import INPUT_TABLES
from tests.building import append_input_file, settings
from tests.comparing import assert_same_rows, connect

QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]

# Queries that switch strategy when a group is too large for one task or a join side to broadcast.
SIZE_DEPENDENT_QUERIES = [
    "area_ranking",
    "check_unique_grain",
    "corpus_search",
    "corpus_upsert",
    "dashboard_refresh_export",
    "dashboard_request_batch",
    "fact_sales",
    "fact_sales_calendar",
    "fact_sales_mixed_variants",
    "feed_revisions",
    "growth_alignment_audit",
    "kpi_labels",
    "landing_reload",
    "mart_incremental_refresh",
    "measure_frequency",
    "page_versions",
]
FORCE_LARGE_DATA_CONF = {
    GROUP_ROWS_SETTING: "2",
    BROADCAST_BYTES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def run_queries_concurrently(spark, data_dir: str, query_names) -> dict[str, Future]:
    """Run queries in a thread pool, which is much faster as planning dominates small queries."""
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in query_names
        }


def assert_matches_reference(
    name: str, results: dict[str, Future], data_dir: str
) -> None:
    actual = results[name].result()
    if has_sql(name):
        assert_same_rows(
            actual, connect(data_dir).sql(defining_sql(name)).to_arrow_table()
        )


@pytest.fixture(scope="module")
def sample_results(spark, small_data):
    return run_queries_concurrently(spark, small_data, QUERIES_WITH_SQL)


@pytest.fixture(scope="module")
def odd_results(spark, odd_data):
    return run_queries_concurrently(spark, odd_data, QUERIES)


@pytest.fixture(scope="module")
def large_scale_results(spark, odd_data):
    with settings(spark, FORCE_LARGE_DATA_CONF):
        return run_queries_concurrently(spark, odd_data, SIZE_DEPENDENT_QUERIES)


@pytest.fixture(scope="module")
def no_data(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table in INPUT_TABLES:
        append_input_file(data_dir, table, [])
    return str(data_dir)


@pytest.fixture(scope="module")
def empty_results(spark, no_data):
    return run_queries_concurrently(spark, no_data, QUERIES)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_on_sample_data(name, sample_results, small_data):
    assert sample_results[name].result().num_rows > 0
    assert_matches_reference(name, sample_results, small_data)


@pytest.mark.parametrize("name", QUERIES)
def test_on_edge_case_data(name, odd_results, odd_data):
    assert_matches_reference(name, odd_results, odd_data)


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_with_split_groups_and_no_broadcasts(name, large_scale_results, odd_data):
    assert_matches_reference(name, large_scale_results, odd_data)


@pytest.mark.parametrize("name", QUERIES)
def test_on_empty_tables(name, empty_results, no_data):
    assert_matches_reference(name, empty_results, no_data)

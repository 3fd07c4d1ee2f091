"""Compare every job that has a SQL definition against that SQL, run in DuckDB on the same tables."""

import pytest

from tests.hostile_tables import write_edge_case_tables
from tests.support import assert_matches_sql_definition, get_data_dir
from yearbook.definitions import has_definition
from yearbook.jobs import JOBS

JOBS_WITH_SQL_DEFINITION = [name for name in JOBS if has_definition(name)]

SKEW_HANDLING_JOBS = [
    "build_panel",
    "crawl_depth",
    "indicator_statistics",
    "merge_sources",
    "merge_stored_sources",
    "process_source_files",
    "publish_bundle",
    "query_panel_sql",
    "rank_entities",
    "revision_history",
    "summary_statistics",
]


@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITION)
def test_job_matches_sql_definition(spark, out, name):
    assert_matches_sql_definition(spark, name, get_data_dir("sf0.01"), out)


@pytest.fixture(scope="module")
def hostile_folder(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("hostile")
    write_edge_case_tables(data_dir, seed=1)
    return data_dir


@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITION)
def test_job_matches_sql_definition_on_edge_case_tables(
    spark, hostile_folder, out, name
):
    assert_matches_sql_definition(spark, name, hostile_folder, out)


@pytest.mark.parametrize("name", SKEW_HANDLING_JOBS)
def test_splitting_skewed_groups_preserves_results(spark, out, tiny_tasks, name):
    assert_matches_sql_definition(spark, name, get_data_dir("sf0.001"), out)

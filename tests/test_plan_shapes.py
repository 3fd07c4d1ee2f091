"""Tests for physical plan properties that determine how jobs scale."""

import re

import pytest

from tests.support import get_data_dir, get_physical_plan, setting
from yearbook.jobs import JOBS
from yearbook.sources.tables import PARSE_PARTITIONS_SETTING


@pytest.fixture
def plan_of(spark):
    """Yield a function that returns a job's physical plan, with auto-broadcast disabled to simulate large tables."""
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.maxMetadataStringLength", 10_000),
    ):
        yield lambda job_name: get_physical_plan(
            JOBS[job_name](spark, get_data_dir("sf0.001"))
        )


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("recent_features", 0),
        ("melt_panel", 0),
        ("first_panel_rows", 0),
        ("extract_links", 0),
        ("keyword_links_in_crawl", 0),
        ("decode_wb_responses", 1),
        ("mean_by_year", 1),
        ("series_gaps", 1),
        ("year_spine", 1),
        ("completeness_grades", 1),
        ("compare_overlapping_columns", 1),
        ("source_inventory", 1),
        ("indicator_correlations", 1),
        ("align_series", 1),
        ("revision_history", 1),
        ("validation_findings", 2),
        ("merge_sources", 2),
        ("rank_entities", 2),
        ("infer_source_schemas", 0),
        ("latest_year_rows", 0),
        ("select_requested_series", 0),
    ],
)
def test_number_of_shuffles(plan_of, name, n_shuffles):
    plan = plan_of(name)
    assert len(re.findall(r"\bExchange ", plan)) == n_shuffles
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


def test_expensive_parsing_runs_once_per_row(plan_of):
    assert plan_of("decode_wb_responses").count("parseJson") == 1
    assert "Python" not in plan_of("decode_wb_responses")
    assert plan_of("data_link_inventory").count("ArrowEvalPython") == 1


def test_repartitions_before_parsing_when_configured(spark, plan_of):
    with setting(spark, PARSE_PARTITIONS_SETTING, 5):
        assert "RoundRobinPartitioning(5)" in plan_of("extract_links")


def test_revision_history_scans_log_once(spark):
    versions = JOBS["revision_history"](spark, get_data_dir("sf0.01"))
    versions.collect()
    assert (
        get_physical_plan(versions).split("== Initial Plan ==")[0].count("FileScan")
        == 1
    )


def test_revision_history_uses_one_sort_and_no_join_for_typical_series(plan_of):
    plan = plan_of("revision_history")
    assert len(re.findall(r"\bSort ", plan)) == 1
    assert "Join" not in plan


def test_summary_statistics_avoid_collecting_values(plan_of):
    assert not re.search(
        r"collect_list\(if|percentile|SinglePartition|Join",
        plan_of("summary_statistics"),
    )

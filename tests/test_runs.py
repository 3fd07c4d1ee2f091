"""End-to-end tests for pipeline runs and stages: outputs, reruns and crash recovery."""

import json
import sqlite3
from pathlib import Path

import pytest

from tests.samples import CATALOG, make_response, make_wb_body
from tests.support import (
    add_table_file,
    assert_same_rows,
    at,
    read_data_files,
    frame,
    collect_sorted_rows,
)
from yearbook.cli import main
from yearbook.errors import MissingInputError
from yearbook.plans.fetch import ingest
from yearbook.plans.runs import staged
from yearbook.plans.runs.single import run_all_stages
from yearbook.sources.catalog import Catalog
from yearbook.standards import SINGLE_RUN, STAGED_RUN
from yearbook.storage.editions import (
    EditionWriter,
    get_current_edition,
    require_edition,
)

# Synthetic responses; the last one is intentionally truncated.
PAYLOADS = [
    make_response(
        1, make_wb_body({1959: 9, 2000: 10, 2001: 11, 2025: 12}), entity="007"
    ),
    make_response(2, make_wb_body({2000: 2}), entity="007", code="GDP"),
    make_response(3, make_wb_body({2001: 30}), entity="007", code="KID"),
    make_response(4, make_wb_body({2000: 5}), entity="B", code="FEM"),
    make_response(5, "[{", entity="C"),
]
SINGLE_RUN_PANEL = [
    ("007", 2000, 10.0, None, None, None, 3),
    ("007", 2001, 11.0, 30.0, None, None, 3),
    ("007", 2025, 12.0, None, None, None, 3),
]


class SimulatedCrash(Exception):
    """Raised to simulate a run being killed."""


@pytest.fixture
def inputs(data):
    add_table_file(data, "indicator_catalog", CATALOG)
    add_table_file(data, "payloads", PAYLOADS)
    return str(data)


def crash_before_commit(monkeypatch, folder, times_to_pass=0):
    """Simulate a crash after an edition under `folder` writes its tables but before its commit marker."""
    original_write_text = EditionWriter.write_text
    allowed_commits = iter(range(times_to_pass))

    def write_text_or_crash(edition, file_name, text):
        if (
            folder in edition.path
            and file_name.startswith("_")
            and next(allowed_commits, None) is None
        ):
            raise SimulatedCrash
        original_write_text(edition, file_name, text)

    monkeypatch.setattr(EditionWriter, "write_text", write_text_or_crash)


def test_single_run_writes_every_output(spark, inputs, out):
    assert_same_rows(run_all_stages(spark, inputs, out), SINGLE_RUN_PANEL)

    raw = require_edition(spark, f"{out}/raw/sources")
    assert read_data_files(f"{raw.path}/wb_main").splitlines() == [
        "entity,year,population_total,age_0_14_pct",
        "007,2000,10.0,",
        "007,2001,11.0,30.0",
        "007,2025,12.0,",
    ]
    assert read_data_files(f"{raw.path}/who") == "entity,year,who_infant_mortality\n"
    metadata = {
        record["entity"]: record
        for record in map(
            json.loads, read_data_files(f"{raw.path}/metadata").splitlines()
        )
    }
    assert metadata["007"]["sources"] == {"wb_main": 3, "wb_extended": 0, "who": 0}
    assert metadata["C"]["run_at"].endswith("Z")
    assert_same_rows(
        raw.read("bad_responses").select("response_id", "outcome"), [(5, "malformed")]
    )

    processed = require_edition(spark, f"{out}/processed")
    assert (
        "youth_population_pct",
        3,
        "double",
        1,
        66.67,
        33.3,
        "",
    ) in collect_sorted_rows(processed.read("dictionary"))
    assert (
        "population_total",
        3,
        11.0,
        1.0,
        10.0,
        10.5,
        11.0,
        11.5,
        12.0,
    ) in collect_sorted_rows(processed.read("statistics"))
    connection = sqlite3.connect(":memory:")
    connection.executescript(Path(f"{processed.path}/sql/create_table.sql").read_text())
    connection.executescript(read_data_files(f"{processed.path}/sql/inserts"))
    assert connection.execute(
        "SELECT id, population_total FROM panel WHERE year >= 2020"
    ).fetchall() == [(3, 12)]

    report = require_edition(spark, f"{out}/summary").read("reports").first()
    assert (
        report["entity"],
        report["n_rows"],
        report["n_issues"],
        len(report["findings"]),
    ) == ("007", 3, 0, 3)


def test_stages_run_individually_from_persisted_output(spark, inputs, out, tmp_path):
    with pytest.raises(MissingInputError, match="Run stage fetch first"):
        run_all_stages(spark, inputs, out, stage="process")
    run_all_stages(spark, inputs, out, stage="fetch")
    for stage in ("process", "validate"):
        run_all_stages(spark, str(tmp_path / "no input"), out, stage=stage)
    assert_same_rows(run_all_stages(spark, inputs, out, resume=True), SINGLE_RUN_PANEL)
    assert len(list(Path(out).rglob("edition-*"))) == 3
    assert run_all_stages(spark, inputs, out, resume=True, last_year=2000).count() == 1


def test_staged_run_resumes_after_crash_and_reruns_only_stale_stages(
    spark, data, inputs, out, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_before_commit(patch, "/processed/")
        staged.run_staged_jobs(spark, inputs, out)
    assert get_current_edition(spark, f"{out}/processed") is None
    with pytest.raises(MissingInputError):
        staged.run_staged_jobs(spark, inputs, out, stage="validate")

    panel = staged.run_staged_jobs(spark, f"{inputs}/", f"{out}/")
    assert len(list(Path(out).glob("raw/*/edition-*"))) == 2
    gdp_df = panel.where("entity = '007'").select(
        "year", "gdp_per_capita_usd_housing", "total_gdp_usd"
    )
    assert_same_rows(gdp_df, [(2000, 2.0, 20.0), (2001, None, None)])
    assert panel.where("entity = 'B'").count() == 65
    preview = require_edition(spark, f"{out}/summary").read("latest_year_preview")
    assert_same_rows(preview.select("entity", "year"), [("007", 2001), ("B", 2024)])

    add_table_file(
        data,
        "payloads",
        [make_response(9, make_wb_body({2000: 50}), entity="007", fetched_at=at(1))],
    )
    panel = staged.run_staged_jobs(spark, inputs, out)
    assert_same_rows(
        panel.where("entity = '007'").select("year", "total_gdp_usd"), [(2000, 100.0)]
    )


def test_rerun_replaces_sources_even_when_result_is_empty(spark, data, inputs, out):
    assert ingest.ingest_responses(spark, inputs, out).count() == 4
    empty_responses = [
        make_response(n, "[]", entity="007", code=code, fetched_at=at(1))
        for n, code in [(8, "POP"), (9, "KID")]
    ]
    add_table_file(data, "payloads", empty_responses)
    assert ingest.ingest_responses(spark, inputs, out).count() == 0
    assert require_edition(spark, f"{out}/raw/sources").read("wb_main").count() == 0


def test_theme_columns_are_sorted_and_uncatalogued_themes_stay_empty(spark, data, out):
    add_table_file(
        data, "indicator_catalog", [row for row in CATALOG if row[0] != "housing"]
    )
    add_table_file(data, "payloads", PAYLOADS)
    ingest.ingest_theme_sources(spark, str(data), out).collect()
    themes = require_edition(spark, f"{out}/raw/themes")
    assert read_data_files(f"{themes.path}/population").startswith(
        "entity,year,female_population,total_population\n"
    )
    assert read_data_files(f"{themes.path}/housing") == "entity,year\n"


def test_manifest_nests_all_sources_under_each_entity(spark, inputs, out):
    ingest.ingest_manifest(spark, inputs, out)
    lines = read_data_files(
        f"{require_edition(spark, f'{out}/raw/manifest').path}/manifest"
    ).splitlines()
    sources_by_entity = {
        record["entity"]: record["sources"] for record in map(json.loads, lines)
    }
    assert {
        "dataset": "wb_main",
        "n_rows": 3,
        "n_series": 2,
        "n_points": 4,
    } in sources_by_entity["007"]
    assert [source["n_points"] for source in sources_by_entity["C"]] == [0] * 8


def test_refresh_drops_values_deleted_upstream_and_recovers_from_crash(
    spark, data, inputs, out, monkeypatch
):
    add_table_file(
        data,
        "payloads",
        [
            make_response(
                9,
                make_wb_body({2000: 10, 2001: 15, 2002: 1}),
                entity="007",
                fetched_at=at(300),
            )
        ],
    )

    def read_stored_population():
        return (
            require_edition(spark, f"{out}/refreshed/wb_main")
            .read("wb_main")
            .select("year", "population_total")
        )

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_before_commit(patch, "/refreshed/", times_to_pass=1)
        ingest.refresh_sources(spark, inputs, out)
    assert_same_rows(
        read_stored_population(), [(2000, 10.0), (2001, 11.0), (2025, 12.0)]
    )

    first_run_changes = [
        (2000, "unchanged"),
        (2001, "revised"),
        (2002, "added"),
        (2025, "removed"),
    ]
    for expected in (
        first_run_changes,
        [(year, "unchanged") for year in (2000, 2001, 2002)],
    ):
        changes = ingest.refresh_sources(spark, inputs, out).where(
            "column_name = 'population_total'"
        )
        assert_same_rows(changes.select("year", "change"), expected)
        assert_same_rows(
            read_stored_population(), [(2000, 10.0), (2001, 15.0), (2002, 1.0)]
        )


def test_cli_runs_single_stage_and_reports_missing_input(
    spark, inputs, out, tmp_path, capsys
):
    assert (
        main(["run_all_stages", inputs, "--output-dir", out, "--stage", "validate"])
        == 1
    )
    assert "Run stage process first" in capsys.readouterr().err
    result_path = str(tmp_path / "result")
    assert (
        main(
            [
                "run_all_stages",
                inputs,
                "--output-dir",
                out,
                "--stage",
                "fetch",
                "--save-to",
                result_path,
            ]
        )
        == 0
    )
    assert spark.read.parquet(result_path).count() == 3
    assert main(["ingest_manifest", inputs, "--save-to", result_path]) == 1
    assert "already exists" in capsys.readouterr().err


def test_init_writes_default_settings_without_overwriting(spark, data, capsys):
    add_table_file(data, "range_rules", [])
    assert main(["init", str(data)]) == 0
    assert capsys.readouterr().out == "Wrote: indicator_catalog, column_descriptions\n"
    catalog = Catalog.load(spark, str(data))
    assert set(catalog.datasets) == {*SINGLE_RUN.datasets, *STAGED_RUN.datasets}
    assert next(iter(catalog.names("main").items())) == (
        "SP.POP.TOTL",
        "population_total",
    )


def test_resume_detects_same_size_rewrite_and_new_description(
    spark, data, out, tmp_path
):
    add_table_file(data, "indicator_catalog", CATALOG)
    response_paths = [
        tmp_path / f"drop/provider=wb/entity={entity}/code=POP/1.json"
        for entity in ("007", "other")
    ]
    for path in response_paths:
        path.parent.mkdir(parents=True)
        path.write_text(make_wb_body({2000: 10}))

    def resume_run():
        panel = run_all_stages(
            spark,
            str(data),
            out,
            resume=True,
            entities=["007"],
            drop_folder=str(tmp_path / "drop"),
        )
        return (
            collect_sorted_rows(panel.select("entity", "population_total")),
            require_edition(spark, f"{out}/raw/sources").name,
        )

    assert resume_run()[0] == [("007", 10.0)]
    response_paths[0].write_text(make_wb_body({2000: 17}))
    result_after_rewrite = resume_run()
    assert result_after_rewrite[0] == [("007", 17.0)]
    add_table_file(data, "column_descriptions", [("year", "When")])
    assert resume_run() == result_after_rewrite
    assert ("When",) in collect_sorted_rows(
        require_edition(spark, f"{out}/processed")
        .read("dictionary")
        .select("description")
    )

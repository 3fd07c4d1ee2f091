"""Tests for raw CSV ingestion. File contents are synthetic and intentionally malformed."""

import random

import pytest

from tests.hostile_tables import CELLS, YEAR_CELLS
from tests.support import (
    add_table_file,
    assert_same_rows,
    read_data_files,
    frame,
    collect_sorted_rows,
    setting,
    started_tasks,
)
from yearbook.errors import MissingInputError
from yearbook.operators.assembly import assemble_panel
from yearbook.operators.file_merge import merge_files
from yearbook.plans.assembly.raw_files import (
    process_raw_folder,
    process_source_files,
    read_source_files,
)
from yearbook.sources.csv_files import (
    source_files_from_table,
    infer_column_types,
    build_source_inventory,
    parse_files,
    parse_lines,
    read_cells,
    scan_source_files,
    unreadable_parts,
    with_indicator_positions,
)
from yearbook.sources.wide_csv import read_sources, read_wide_csv
from yearbook.standards import SINGLE_RUN
from yearbook.storage import trees
from yearbook.storage.editions import require_edition


def make_file_rows(*entries):
    return [
        (f"{entity}/{dataset}", entity, dataset, content)
        for entity, dataset, content in entries
    ]


def test_maps_cells_by_header_and_quarantines_malformed_input(spark, data, out):
    lines = [
        "",
        'a,"year",a,"b,""c"""',
        '1,2000,9,"2.5",7',
        " ",
        "NA,1999.0",
        '"1,204.5",2001,,12%',
        "5,total",
        "3",
    ]
    rows = make_file_rows(
        ("A", "wb_main", "\r\n".join(lines)),
        ("A", "who", "period,a\n1,2"),
        ("B", "who", "\n"),
    )
    add_table_file(data, "source_files", rows)
    assert_same_rows(
        read_source_files(spark, str(data), out),
        [("A", "wb_main", 1, "a", 2000, 1.0), ("A", "wb_main", 1, 'b,"c"', 2000, 2.5)],
    )
    assert_same_rows(
        require_edition(spark, f"{out}/quarantine/source_files")
        .read("unreadable")
        .drop("entity", "dataset"),
        [
            ("A/wb_main", 3, "a", "not_a_number", "1,204.5"),
            ("A/wb_main", 3, 'b,"c"', "not_a_number", "12%"),
            ("A/wb_main", 4, "year", "unreadable_year", "5,total"),
            ("A/wb_main", 5, "year", "unreadable_year", "3"),
            ("A/who", None, None, "no_year_column", "period,a"),
            ("B/who", None, None, "empty_file", ""),
        ],
    )


def test_parser_handles_byte_order_mark_and_large_quoted_cell(spark):
    content = (
        '\N{ZERO WIDTH NO-BREAK SPACE}year,a,b\n2000,"' + 'x"",' * 100_000 + '",1\n'
    )
    parsed_row = parse_files(
        frame(spark, "source_files", make_file_rows(("A", "who", content)))
    ).first()
    assert (parsed_row["year"], parsed_row["numbers"]) == (2000, [None, 1.0])


def test_scan_derives_entity_and_dataset_from_file_path(spark, tmp_path):
    (tmp_path / "007 a+b%").mkdir()
    (tmp_path / "007 a+b%" / "wb_main.csv").write_bytes(b"year,a\r\n2000,1\r\n")
    headers_df, lines_df = scan_source_files(spark, str(tmp_path))
    assert_same_rows(
        headers_df.select("entity", "dataset", "header"),
        [("007 a+b%", "wb_main", ["year", "a"])],
    )
    assert_same_rows(
        lines_df.join(headers_df, "file_path").select("row_no", "line"), [(1, "2000,1")]
    )


def test_large_file_read_in_splits_matches_whole_file_parser(spark, tmp_path):
    rng = random.Random(1)
    lines = [
        ",".join([rng.choice(YEAR_CELLS), *rng.choices(CELLS, k=rng.randint(0, 4))])
        for _ in range(20_000)
    ]
    header = 'year,a,"b",a'
    content = "\r\n".join(
        ["\N{ZERO WIDTH NO-BREAK SPACE} ", header, *lines, header, '2000,"open', "1,2"]
    )
    (tmp_path / "A").mkdir()
    (tmp_path / "A" / "who.csv").write_bytes(content.encode())
    with setting(spark, "spark.sql.files.maxPartitionBytes", 20_000):
        source_files = scan_source_files(spark, str(tmp_path))
    assert len(source_files.headers.first()["splits"]) > 10
    split_df = parse_lines(
        source_files.with_lines(with_indicator_positions(source_files.headers))
    )
    whole_file_df = parse_files(
        frame(spark, "source_files", make_file_rows(("A", "who", content)))
    )
    for transform in (read_cells, unreadable_parts):
        assert_same_rows(
            transform(split_df).drop("file_path"),
            transform(whole_file_df).drop("file_path"),
        )


def test_small_files_are_batched_into_few_tasks(spark, tmp_path):
    for entity in range(1_000):
        (tmp_path / str(entity)).mkdir()
        (tmp_path / str(entity) / "who.csv").write_text(f"year,a\n2000,{entity}\n")
    with started_tasks(spark) as count_tasks:
        headers_df, lines_df = scan_source_files(spark, str(tmp_path))
    assert count_tasks() < 200
    result_df = lines_df.join(headers_df, "file_path").select("entity", "line")
    assert_same_rows(
        result_df, [(str(entity), f"2000,{entity}") for entity in range(1_000)]
    )


def test_whole_file_and_split_reads_return_same_lines(spark, tmp_path, monkeypatch):
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    contents = [
        "",
        " \r\n\t\n",
        f"{bom * 2}year,a\r\r\n\n1,2\r3\r\n{bom}4,5\r",
        f"{bom}year,a\n" + "2000,1\n" * 500,
    ]
    entity_dir = tmp_path / "a [b]*{c}+%41"
    entity_dir.mkdir()
    for name, content in [
        *((f"{n}.csv", text) for n, text in enumerate(contents)),
        ("_x.csv", "a"),
        ("x.txt", "a"),
    ]:
        (entity_dir / name).write_bytes(content.encode())

    def scan_and_collect():
        with setting(spark, "spark.sql.files.maxPartitionBytes", 1_000):
            headers_df, lines_df = scan_source_files(spark, str(tmp_path))
        return collect_sorted_rows(headers_df.drop("splits")), collect_sorted_rows(
            lines_df.drop("split")
        )

    baseline = scan_and_collect()
    assert list(map(len, baseline)) == [4, 502]
    monkeypatch.setattr(trees, "_is_open_to_arrow", lambda url: False)
    assert scan_and_collect() == baseline


def test_infers_column_types(spark):
    content = (
        f'year,gap,text,huge,none,year\n1999.0,1,1,{10**18},,"-1"\n2000,,..,1,NA,+2'
    )
    files_df = frame(
        spark,
        "source_files",
        make_file_rows(("A", "x", content), ("B", "x", "year\n"), ("C", "x", "")),
    )
    assert_same_rows(
        infer_column_types(files_df),
        [
            ("A/x", 1, "year", 2, "double"),
            ("A/x", 2, "gap", 1, "double"),
            ("A/x", 3, "text", 2, "string"),
            ("A/x", 4, "huge", 2, "double"),
            ("A/x", 5, "none", 0, "double"),
            ("A/x", 6, "year", 2, "bigint"),
            ("B/x", 1, "year", 0, "string"),
        ],
    )


def test_inventory_reports_state_of_each_source(spark):
    rows = make_file_rows(
        ("A", "x", '"year",a,a\n1\n\n2'),
        ("A", "y", "Year\n1"),
        ("B", "x", "year\n"),
        ("B", "other", ""),
    )
    assert_same_rows(
        build_source_inventory(frame(spark, "source_files", rows), ["x", "y"]).select(
            "entity", "state", "n_columns", "n_rows"
        ),
        [
            ("A", "loaded", 3, 2),
            ("A", "no_year", 1, 1),
            ("B", "empty", 1, 0),
            ("B", "absent", 0, 0),
        ],
    )


def test_column_suffixes_are_resolved_per_entity_and_duplicate_years_fan_out(
    spark, data, out
):
    rows = make_file_rows(
        ("A", "wb_main", "year,age_0_14_pct\n2000,1\n2000,2"),
        ("A", "wb_extended", "year,age_0_14_pct\n2000,3\n2001,"),
        ("B", "wb_main", "period,age_0_14_pct\n2000,9"),
        ("B", "wb_extended", "year,age_0_14_pct\n2000,4"),
        ("C", "wb_main", "year,age_0_14_pct"),
        ("C", "who", "age_0_14_pct,year\n5,2000"),
        ("D", "who", "year\n1990"),
    )
    add_table_file(data, "source_files", rows)
    assert process_source_files(spark, str(data), out).count() == 6
    edition = require_edition(spark, f"{out}/processed")
    header, *lines = read_data_files(f"{edition.path}/panel").splitlines()
    assert (
        header == "entity,year,youth_population_pct,age_0_14_pct_ext,age_0_14_pct_who"
    )
    assert sorted(lines[:2]) == ["A,2000,1.0,3.0,", "A,2000,2.0,3.0,"]
    assert lines[2:] == ["A,2001,,,", "B,2000,4.0,,", "C,2000,,,5.0", "D,1990,,,"]
    assert_same_rows(edition.read("skipped").select("file_path"), [("B/wb_main",)])
    assert {"dictionary", "statistics", "sql/inserts"} <= set(edition.tables)


def test_headers_differing_only_in_case_map_to_distinct_columns(spark):
    files_df = frame(
        spark,
        "source_files",
        make_file_rows(("A", "who", "year,pop,Pop,entity,a.b\n2000,1,2,3,4")),
    )
    merged = merge_files(source_files_from_table(files_df), SINGLE_RUN)
    assert merged.panel.select().columns == [
        "entity",
        "year",
        "pop",
        "Pop_",
        "entity_",
        "a.b",
    ]
    assert_same_rows(
        merged.cells().drop("entity", "year"),
        [("pop", 1.0), ("Pop", 2.0), ("entity", 3.0), ("a.b", 4.0)],
    )


def test_processing_raises_on_missing_or_empty_source_table(spark, data, out):
    with pytest.raises(MissingInputError, match="source_files"):
        process_source_files(spark, str(data), out)
    add_table_file(data, "source_files", [])
    with pytest.raises(MissingInputError, match="no source file"):
        process_source_files(spark, str(data), out)


def test_assembles_panel_from_csv_files(spark, tmp_path):
    (tmp_path / "main.csv").write_text(
        'year,a.b,remark\n2000.0,NA,"say ""hi"""\n2001,2,\n'
    )
    (tmp_path / "who.csv").write_text("year,a.b\n2001,3\n")
    paths = {"wb_main": "main.csv", "wb_extended": "absent.csv", "who": "who.csv"}
    sources = read_sources(
        spark,
        {name: str(tmp_path / path) for name, path in paths.items()},
        entity="007",
    )
    panel_df = assemble_panel(sources, SINGLE_RUN)
    assert panel_df.columns == ["entity", "year", "a.b", "remark", "a.b_who"]
    assert_same_rows(
        panel_df, [("007", 2000, None, 'say "hi"', None), ("007", 2001, 2.0, None, 3.0)]
    )
    assert read_wide_csv(spark, str(tmp_path / "who.csv"), panel_df.schema).dtypes == [
        ("year", "int"),
        ("a.b", "double"),
    ]
    with pytest.raises(MissingInputError):
        read_sources(spark, {"who": str(tmp_path / "absent.csv")})


def test_output_name_collisions_preserve_values_in_separate_columns(spark):
    main_csv = "year,age_0_14_pct,youth_population_pct,x,y_who\n2000,1,2,3,4"
    rows = make_file_rows(
        ("A", "wb_main", main_csv),
        ("A", "wb_extended", "year,x_ext,x,y\n2000,5,6,7"),
        ("A", "who", "year,y\n2000,8"),
    )
    merged = merge_files(
        source_files_from_table(frame(spark, "source_files", rows)), SINGLE_RUN
    )
    expected_names = [
        "youth_population_pct",
        "youth_population_pct",
        "x",
        "y_who",
        "x_ext",
        "x_ext",
        "y",
        "y_who",
    ]
    assert_same_rows(
        merged.cells().select("value", "column_name"),
        list(enumerate(expected_names, start=1)),
    )
    panel_row = merged.panel.select().first().asDict()
    assert sorted(
        panel_row[row.panel_column] for row in merged.columns.collect()
    ) == list(range(1, 9))


def test_processes_very_wide_file_without_data_loss(spark, data, out):
    wide_csv = (
        "year,"
        + ",".join(f"junk{n}" for n in range(1_500))
        + "\n2000,"
        + "," * 1_499
        + "7"
    )
    add_table_file(
        data,
        "source_files",
        make_file_rows(("A", "who", wide_csv), ("B", "who", "year,a\n2000,1")),
    )
    assert_same_rows(
        process_source_files(spark, str(data), out),
        [("A", 2000, "junk1499", 7.0), ("B", 2000, "a", 1.0)],
    )
    edition = require_edition(spark, f"{out}/processed")
    assert len(edition.read("panel").columns) == 1_503
    published_df = edition.read("panel").select("entity", "a", "junk1499")
    assert_same_rows(published_df, [("A", None, 7.0), ("B", 1.0, None)])


def test_process_raw_folder_grades_quality_per_entity_and_detects_changes_on_rerun(
    spark, data, out
):
    for input_dir in (data, data / "absent"):
        with pytest.raises(MissingInputError, match="no source file"):
            process_raw_folder(spark, str(input_dir), out)
    contents = {
        "007/wb_main.csv": "year,a\n2000,1\n2000,\n2001,2",
        "007/who.1.csv": "year,a\n2000,5",
        "007/who.2.csv": "year,b\n1990,5",
        "entity=x%2Fy/who.csv": "year,c\n2000,",
        "entity=x%2Fy/wb_main.csv": "",
    }
    for path, content in contents.items():
        (data / path).parent.mkdir(exist_ok=True)
        (data / path).write_text(content)
    unchanged_rows = [
        ("007", "wb_main", "a", 3, 2, 2, "LOW"),
        ("007", "who", "a", 3, 2, 2, "LOW"),
    ]
    assert_same_rows(
        process_raw_folder(spark, str(data), out),
        [*unchanged_rows, ("x/y", "who", "c", 1, 1, 0, "VERY LOW")],
    )
    skipped_df = require_edition(spark, f"{out}/processed").read("skipped")
    assert_same_rows(
        skipped_df.select("entity", "reason"),
        [("007", "second_file"), ("x/y", "empty_file")],
    )
    reports_df = require_edition(spark, f"{out}/summary").read("reports")
    assert_same_rows(
        reports_df.select("entity", "n_issues", "n_warnings"),
        [("007", 1, 0), ("x/y", 0, 1)],
    )

    (data / "entity=x%2Fy/who.csv").write_text("year,c\n200,1")
    assert_same_rows(
        process_raw_folder(spark, str(data), out),
        [*unchanged_rows, ("x/y", "who", "c", 1, 1, 1, "OK")],
    )

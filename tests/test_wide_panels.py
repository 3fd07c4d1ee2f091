"""Panels with thousands of columns are published without data loss."""

import csv
import io
import random
import sqlite3
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.hostile_tables import CELLS, write_edge_case_tables
from tests.support import (
    INF,
    NAN,
    add_table_file,
    assert_same_rows,
    read_data_files,
    frame,
    get_physical_plan,
    collect_sorted_rows,
    setting,
)
from yearbook.errors import MissingInputError
from yearbook.functions.values import DECIMAL_PATTERN, parse_number
from yearbook.operators.columns import nan_to_null
from yearbook.operators.sparse import SparsePanel, pack_cells
from yearbook.plans.assembly import publishing
from yearbook.plans.assembly.raw_files import process_source_files
from yearbook.plans.assembly.wide_sources import build_panel, build_panel_from_csv
from yearbook.plans.panel.wide import publish_cells
from yearbook.sinks.bundle import publish_panel
from yearbook.sinks.sparse_bundle import publish_sparse_panel, read_sparse_panel
from yearbook.sinks.sql_script import ScriptFormat
from yearbook.sources import wide_csv
from yearbook.sources.sql_script import read_script_cells, read_sql_script
from yearbook.standards import KEYS
from yearbook.storage.column_groups import read_columns, write_column_groups
from yearbook.storage.editions import new_edition, require_edition

CELLS_SCHEMA = "entity string, year int, column_name string, value double"
ENTITIES = ["007", "", "NA", 'q"uo,te', "it's\r\nlong", " é "]
COLUMN_NAMES = [
    "a",
    "A",
    "Year",
    "",
    "men's",
    'say "x"',
    "a,b",
    "a.b",
    "${x}",
    "id",
    "cells",
    "row_no",
]


def create_edge_case_cells(spark):
    rng = random.Random(1)
    keys = [
        (entity, year, name)
        for entity in ENTITIES
        for year in (1999, 2000, 2001)
        for name in COLUMN_NAMES
    ]
    values = [None, NAN, INF, 0.0, -1e-7, 1 / 3, 5e9, 2.5]
    return frame(
        spark,
        CELLS_SCHEMA,
        [(*key, rng.choice(values)) for key in rng.sample(keys, 150)],
    )


def read_csv_rows(directory):
    parts = sorted(Path(directory).glob("part-*"))
    return [
        row
        for part in parts
        for row in csv.DictReader(io.StringIO(part.read_bytes().decode(), newline=""))
    ]


def load_into_database(edition):
    conn = sqlite3.connect(":memory:")
    conn.row_factory = sqlite3.Row
    ddl = Path(edition.path, "sql/create_table.sql").read_text()
    conn.executescript(ddl + read_data_files(f"{edition.path}/sql/inserts"))
    return conn


@pytest.mark.parametrize(("width", "table_columns"), [(1_001, None), (10_001, 1_500)])
def test_all_four_outputs_cover_every_value_of_wide_file(
    spark, data, out, width, table_columns
):
    names = [f"x{n}" for n in range(width)]
    values = np.arange(3 * width).reshape(3, width) / 7
    lines = [
        ["year", *names],
        *([2000 + n, *row] for n, row in enumerate(values.tolist())),
    ]
    csv_text = "\n".join(",".join(map(str, line)) for line in lines)
    add_table_file(
        data,
        "source_files",
        [("a", "A", "who", csv_text), ("b", "B", "wb_main", "year,own\n1990,1")],
    )
    assert (
        process_source_files(spark, str(data), out, "t", None, table_columns).count()
        == values.size + 1
    )

    edition = require_edition(spark, f"{out}/processed")
    *entity_a_rows, entity_b_row = read_csv_rows(f"{edition.path}/panel")
    assert [
        [float(row[name]) for name in names] for row in entity_a_rows
    ] == values.tolist()
    assert entity_b_row == {
        "entity": "B",
        "year": "1990",
        "own": "1.0",
        **dict.fromkeys(names, ""),
    }
    counts = dict(
        edition.read("dictionary").select("column_name", "non_null_count").collect()
    )
    assert counts == {"year": 4, "own": 1, **dict.fromkeys(names, 3)}
    medians = dict(edition.read("statistics").select("column_name", "q50").collect())
    assert medians == {"year": 2000.5, "own": 1.0, **dict(zip(names, values[1]))}
    assert edition.notes["overview"] == {
        "n_rows": 4,
        "n_columns": width + 2,
        "min_year": 1990,
        "max_year": 2002,
    }

    conn, restored = load_into_database(edition), {}
    for table in ["t"] if table_columns is None else [f"t_{n}" for n in range(1, 8)]:
        for row in conn.execute(f"SELECT * FROM {table} WHERE entity = 'A'"):
            restored.setdefault(row["row_no" if table_columns else "id"], {}).update(
                row
            )
    assert np.allclose(
        [[restored[n][name] for name in names] for n in (1, 2, 3)],
        values,
        rtol=1e-15,
        atol=0,
    )


def test_builds_panel_from_sources_with_10k_columns(spark, data, out):
    keys = {"entity": ["A", "A"], "year": pa.array([2000, None], pa.int32())}
    add_table_file(
        data,
        "source_main",
        pa.table(keys | {f"x{n}": [n / 2, 0.0] for n in range(10_001)}),
    )
    add_table_file(data, "source_housing", pa.table(keys | {"x0": [7, 8]}))
    assert len(build_panel(spark, str(data), out).columns) == 10_004
    edition = require_edition(spark, f"{out}/processed")
    values = {f"x{n}": n / 2 for n in range(10_001)}
    values["x0_housing"] = 7.0
    csv_values = {name: str(value) for name, value in values.items()}
    assert read_csv_rows(f"{edition.path}/panel") == [
        {"entity": "A", "year": "2000", **csv_values}
    ]
    assert dict(edition.read("statistics").select("column_name", "max").collect()) == {
        "year": 2000,
        **values,
    }
    assert (
        dict(
            read_script_cells(spark, edition.path, KEYS)
            .select("column_name", "value")
            .collect()
        )
        == values
    )
    assert (
        edition.read("dictionary").count(),
        edition.read("undated_rows").count(),
    ) == (10_003, 2)


def test_builds_panel_from_csv_sources_with_10k_columns(spark, data, out):
    columns = {
        "entity": "AA",
        "year": ("2000.0", "x"),
        **{f"x{n}": (f"{n}.5", "NA") for n in range(10_001)},
    }
    (data / "main.csv").write_text(
        "\n".join(map(",".join, [columns, *zip(*columns.values())]))
    )
    (data / "housing.csv").write_text("year,x0,remark,entity\n2000,7,so,A")
    build_panel_from_csv(spark, str(data), out)
    edition = require_edition(spark, f"{out}/processed")
    expected = {name: cells[0] for name, cells in columns.items()} | {
        "year": "2000",
        "x0_housing": "7.0",
    }
    assert list(
        csv.DictReader(read_data_files(f"{edition.path}/panel").splitlines())
    ) == [expected | {"remark": "so"}]
    assert (
        edition.read("dictionary").count(),
        edition.read("undated_rows").count(),
    ) == (10_004, 1)


def test_packed_and_plain_csv_reads_produce_same_panel(spark, data, out, monkeypatch):
    (data / "main.csv").write_text(
        'year,population_total,c,gdp_per_capita_usd\n2000,3,"a,b",0.5\n2001,NA,,inf\nx,4,,'
    )
    (data / "population.csv").write_text(
        "total_population,entity,c,year\n9,A,1,2000\n8,B,,1950\n7,A,2,2000"
    )
    (data / "housing.csv").write_text("rooms\n2")
    plain_df = build_panel_from_csv(spark, str(data), f"{out}/plain", entity="A")
    monkeypatch.setattr(wide_csv, "MAX_PLAIN_COLUMNS", 1)
    assert_same_rows(
        build_panel_from_csv(spark, str(data), f"{out}/packed", entity="A").select(
            plain_df.columns
        ),
        plain_df,
    )
    assert collect_sorted_rows(
        require_edition(spark, f"{out}/packed/processed").read("undated_rows")
    ) == [
        ("housing", "A", '{"entity":"A","rooms":2}'),
        ("main", "A", '{"entity":"A","cells":{"population_total":4.0}}'),
    ]


def test_packed_and_plain_sources_produce_same_panel(spark, data, out, monkeypatch):
    write_edge_case_tables(data, seed=2)
    add_table_file(
        data,
        "source_expenditure",
        [("A", "2015.0", "so", 3)],
        "entity string, year string, remark string, n int",
    )
    plain_df = build_panel(spark, str(data), f"{out}/plain")
    monkeypatch.setattr(publishing, "MAX_PLAIN_COLUMNS", 0)
    assert_same_rows(
        build_panel(spark, str(data), f"{out}/packed").select(plain_df.columns),
        nan_to_null(plain_df),
    )
    editions = [
        require_edition(spark, f"{out}/{name}/processed")
        for name in ("plain", "packed")
    ]
    for table in ("dictionary", "statistics"):
        assert_same_rows(
            *(edition.read(table).drop("ordinal") for edition in editions),
            abs_tol=1.01e-4,
        )
    nonzero_entries = F.expr(
        "sort_array(map_entries(map_filter(completeness, (_, percent) -> percent > 0)))"
    )
    assert_same_rows(
        *(
            edition.read("entity_summaries").withColumn("completeness", nonzero_entries)
            for edition in editions
        )
    )


def test_sparse_and_dense_panels_publish_same_output(spark, tmp_path, tiny_tasks):
    panel = SparsePanel.from_cells(create_edge_case_cells(spark), KEYS)
    descriptions_df = frame(
        spark, "column_descriptions", [("men's", "Theirs"), ("year", "When")]
    )
    with setting(spark, "spark.sql.files.maxRecordsPerFile", 1), new_edition(
        spark, f"{tmp_path}/a"
    ) as sparse:
        publish_sparse_panel(sparse, panel, descriptions_df)
    with new_edition(spark, f"{tmp_path}/b") as dense:
        publish_panel(dense, panel.select(), descriptions_df)
    assert read_csv_rows(f"{sparse.path}/panel") == read_csv_rows(f"{dense.path}/panel")
    for table in ("panel", "dictionary", "statistics"):
        assert_same_rows(sparse.read(table), dense.read(table))
    assert sparse.notes == dense.notes
    assert collect_sorted_rows(
        load_into_database(sparse).iterdump()
    ) == collect_sorted_rows(load_into_database(dense).iterdump())
    assert_same_rows(
        read_sql_script(spark, sparse.path), read_sql_script(spark, dense.path)
    )
    assert_same_rows(read_sparse_panel(sparse, KEYS).cells(), panel.cells())


def test_rerun_overwrites_output_even_with_empty_input(spark, out):
    cells_df = frame(
        spark, CELLS_SCHEMA, [("A", 2000, "x", 4e-5), ("A", 2001, "x", 1 / 3)]
    )
    audit_df = publish_cells(cells_df, KEYS, out, ScriptFormat("mine", None)).where(
        "year = 2000"
    )
    assert collect_sorted_rows(audit_df) == [
        ("A", 2000, "x", 4e-5, 4e-5, "mine", 2, (4e-5 + 1 / 3) / 2)
    ]
    assert publish_cells(cells_df.where("year < 0"), KEYS, out).collect() == []
    edition = require_edition(spark, f"{out}/exports/wide")
    assert read_data_files(f"{edition.path}/panel") == "entity,year\n"
    assert read_script_cells(spark, edition.path, KEYS).collect() == []


def test_readers_parse_each_cell_once_and_do_not_materialize_script(spark, out):
    cells = [("A", 2000, "a", 0.1), ("A", 2000, "c", -2.0), ("it's", 2001, "b", 1e300)]
    publish_cells(
        frame(
            spark, "entity string, year int, column_name string, value double", cells
        ),
        KEYS,
        out,
    )
    edition = require_edition(spark, f"{out}/exports/wide")
    csv_df = read_sparse_panel(edition, KEYS).cells()
    script_df = read_script_cells(spark, edition.path, KEYS)
    assert (
        get_physical_plan(csv_df).count(DECIMAL_PATTERN)
        + get_physical_plan(csv_df).count("ArrowEvalPython")
        == 1
    )
    assert (
        collect_sorted_rows(csv_df)
        == collect_sorted_rows(script_df.drop("table_name"))
        == cells
    )
    assert {Path(path).parent.name for path in script_df.inputFiles()} == {"inserts"}


@pytest.mark.parametrize("second_header", ["entity,year,a,b,c", "year,c,entity,d"])
def test_sparse_parsing_matches_per_cell_parsing(spark, tmp_path, second_header):
    # The lines are synthetic and intentionally malformed.
    rng = random.Random(1)
    cells = [
        *CELLS_SCHEMA,
        "",
        "+1.",
        "-.5E+2",
        "1e999",
        "1e-999",
        "4.9e-324",
        '"7"',
        '"1,2"',
        '"é\n"',
    ]
    for n, header in enumerate(["entity,year,a,b,c", second_header]):
        lines = [
            ",".join(rng.choices(cells, k=rng.randint(1, 7))) for _ in range(1_000)
        ]
        (tmp_path / f"{n}.csv").write_bytes("\n".join([header, *lines]).encode())
    csv_scan = wide_csv.scan_csv(spark, str(tmp_path))
    keyed_df = csv_scan.keyed({"year": "int"})
    expected_df = keyed_df.withColumn(
        "cells", pack_cells(F.transform(F.slice("cells", 3, 9), parse_number))
    )
    assert collect_sorted_rows(
        csv_scan.sparse(keyed_df.drop("cells").schema).rows
    ) == collect_sorted_rows(expected_df)


def test_read_columns_scans_only_required_column_groups(spark, out):
    panel = SparsePanel.from_cells(create_edge_case_cells(spark), KEYS)
    empty_row_df = panel.rows.limit(1).selectExpr(
        "'none'", "year", "slice(cells, 1, 0)"
    )
    panel_with_duplicates = SparsePanel(
        panel.rows.union(panel.rows).union(empty_row_df), panel.names
    )
    with new_edition(spark, out) as edition:
        write_column_groups(edition, panel_with_duplicates.numbered(), size=2)
    names = [panel.names[-1], panel.names[4]]
    selected_df = read_columns(require_edition(spark, out), names)
    assert_same_rows(selected_df.drop("row_no_"), panel_with_duplicates.select(names))
    assert " IN (2,5)]" in get_physical_plan(selected_df)
    with pytest.raises(MissingInputError, match="no column absent"):
        read_columns(edition, ["absent"])

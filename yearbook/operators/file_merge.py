"""Merge each entity's raw CSV files by year.

Headers vary between entities, so column name collisions are detected and suffixed per entity. Names are resolved
from the headers alone, and the data lines are then parsed into a sparse panel that can hold every column.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearbook.errors import MissingInputError
from yearbook.functions.sql_text import literal, string_array_literal
from yearbook.limits import MAX_HEADER_NAMES, collect_with_limit
from yearbook.operators.columns import distinct_names
from yearbook.operators.skew import salted_join
from yearbook.operators.sparse import SparsePanel, concat_cells, build_slot_lookup
from yearbook.sources.csv_files import (
    SourceFiles,
    parse_lines,
    unreadable_parts,
    with_indicator_positions,
)
from yearbook.standards import KEYS, PanelConfig
from yearbook.storage.workspace import materialize


@dataclass(frozen=True)
class MergedFiles:
    """The merged panel, with column lineage and skipped input.

    Each of an entity's columns maps to a separate `panel` column, so panel names may have trailing underscores that
    `plain_names` do not. `columns` maps header names to panel columns: `(entity, dataset, column_name, panel_column)`.
    `skipped` holds the output of `unreadable_parts`.
    """

    panel: SparsePanel
    plain_names: list[str]
    columns: DataFrame
    skipped: DataFrame

    def cells(self) -> DataFrame:
        """Unpivot non-null cells to `(entity, year, column_name, value)` rows, using `plain_names`."""
        return replace(self.panel, names=self.plain_names).cells()


def merge_files(files: SourceFiles, config: PanelConfig) -> MergedFiles:
    """Full outer join each entity's files on year. Duplicate years fan out.

    Files without a year column and rows without a parseable year are skipped. Columns are ordered by the first
    dataset they appear in, then by their average header position in that dataset, with duplicate names last.
    """
    headers = with_indicator_positions(
        files.headers.where(F.col("dataset").isin(config.datasets))
    )
    columns = materialize(_labelled_columns(headers, config))
    labels = _ordered_labels(columns)
    if not labels and headers.isEmpty():
        raise MissingInputError(
            f"There is no source file of {', '.join(config.datasets)}. Run the fetch stage first."
        )
    columns = columns.join(
        build_slot_lookup(columns.sparkSession, labels, "label"), "label"
    )
    slots = columns.groupBy("file_path").agg(
        F.expr("sort_array(collect_list(struct(place, slot))).slot AS slots")
    )
    lines = parse_lines(files.with_lines(headers.join(slots, "file_path", "left")))
    cells = F.zip_with(
        "slots",
        "numbers",
        lambda slot, value: F.struct(slot.alias("slot"), value.alias("value")),
    )
    non_null_cells = F.filter(cells, lambda cell: cell.value.isNotNull()).alias("cells")
    parsed = materialize(
        lines.select(
            "file_path", "dataset", *KEYS, "row_no", "problems", non_null_cells
        )
    )

    sources = [
        parsed.where(f"dataset = {literal(dataset)} AND year IS NOT NULL").selectExpr(
            *KEYS, f"cells AS cells_{n}"
        )
        for n, dataset in enumerate(config.datasets)
    ]
    rows = salted_join(sources, KEYS).select(
        *KEYS, concat_cells([source.columns[-1] for source in sources])
    )
    plain_names = [label.split("\n")[0] for label in labels]
    panel = SparsePanel(rows, distinct_names(plain_names, KEYS))
    lineage = columns.selectExpr(
        "entity",
        "dataset",
        "column_name",
        f"{string_array_literal(panel.names)}[slot] AS panel_column",
    )
    return MergedFiles(panel, plain_names, lineage, unreadable_parts(parsed))


def _labelled_columns(headers: DataFrame, config: PanelConfig) -> DataFrame:
    """Return one row per file and indicator, with the output column name as its `label`.

    If the entity already uses that name, the dataset and header name are appended to the label. The delimiter is a
    newline, which cannot occur in a header name.
    """
    rename_pairs = ", ".join(
        literal(name) for pair in config.renames.items() for name in pair
    )
    output_name_expr = f"""
        if(source > min(source) OVER (PARTITION BY entity, column_name),
           column_name || {literal(list(config.suffixes.values()))}[source],
           nvl(try_element_at(cast(map({rename_pairs}) AS map<string, string>), column_name), column_name)) AS published
    """
    precedence_key = "struct(source, place, column_name)"
    label_expr = r"""
        if(owner.source = source AND owner.column_name = column_name, published,
           concat_ws('\n', published, dataset, column_name)) AS label
    """
    source_index_expr = (
        f"int(array_position({literal(config.datasets)}, dataset)) - 1 AS source"
    )
    return (
        headers.repartition("entity")
        .selectExpr(
            "file_path",
            "entity",
            "dataset",
            source_index_expr,
            "posexplode(names) AS (place, column_name)",
        )
        .selectExpr("*", output_name_expr)
        .selectExpr(
            "*", f"min({precedence_key}) OVER (PARTITION BY entity, published) AS owner"
        )
        .selectExpr("* EXCEPT (published, owner)", label_expr)
    )


def _ordered_labels(columns: DataFrame) -> list[str]:
    avg_positions = columns.groupBy("label", "source").agg(F.avg("place"))
    rows = collect_with_limit(avg_positions, MAX_HEADER_NAMES, "different column names")
    sort_keys = sorted(
        ("\n" in label, source, position, label) for label, source, position in rows
    )
    return list(dict.fromkeys(label for *_, label in sort_keys))

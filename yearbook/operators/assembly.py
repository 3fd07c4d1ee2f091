"""Panel assembly from wide sources keyed by entity and year."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearbook.errors import MissingInputError
from yearbook.functions.sql_text import array_literal, finite, literal, quote
from yearbook.operators.columns import (
    dedupe_columns,
    derive_product,
    integer_year,
    normalize_types,
    rename_columns,
    suffix_collisions,
)
from yearbook.operators.skew import co_located_join, salted_join
from yearbook.operators.sparse import SparsePanel, concat_cells
from yearbook.standards import KEYS, PanelConfig, YearRange

logger = logging.getLogger(__name__)


def dated_rows(source: DataFrame) -> DataFrame:
    """Normalize types, replace NaN with null and drop rows without a valid year."""
    return normalize_types(source).where("year IS NOT NULL")


def undated_rows(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return rows without a valid year as `dataset`, `entity` and the JSON-encoded `row`."""

    def filter_undated(source: DataFrame) -> DataFrame:
        return (
            source.where(f"{integer_year(source)} IS NULL")
            if "year" in source.columns
            else source
        )

    return _union_by_name(
        [
            filter_undated(source).selectExpr(
                f"{literal(dataset)} AS dataset", "entity", "to_json(struct(*)) AS row"
            )
            for dataset, source in sources.items()
        ]
    )


def add_absent_years(source: DataFrame, years: YearRange) -> DataFrame:
    """Add a placeholder row, flagged `is_added`, for each year in `years` that an entity is missing."""
    existing_years = F.collect_set(F.when(F.col("year").between(*years), F.col("year")))
    placeholders = (
        source.groupBy("entity")
        .agg(existing_years.alias("present"))
        .selectExpr(
            "entity",
            f"explode(array_except({_year_sequence(years)}, present)) AS year",
            "true AS is_added",
        )
    )
    return _union_by_name([source.withColumn("is_added", F.lit(False)), placeholders])


def join_sources(
    sources: Sequence[DataFrame], suffixes: Sequence[str], unique_keys: bool = False
) -> DataFrame:
    """Full outer join `sources` on entity and year, appending the source's suffix to colliding column names.

    Duplicate keys fan out, and values are not coalesced across sources. If the sources are known
    to have `unique_keys`, a single aggregation replaces the chain of joins.
    """
    renamed = _resolve_column_collisions(sources, suffixes)
    value_cols = [name for source in renamed for name in source.columns[len(KEYS) :]]
    if unique_keys and value_cols:
        return (
            _union_by_name(renamed)
            .groupBy(*KEYS)
            .agg(
                *[F.expr(f"max({quote(name)}) AS {quote(name)}") for name in value_cols]
            )
        )
    return salted_join(renamed, KEYS)


def join_with_origin(main: DataFrame, side: DataFrame, side_name: str) -> DataFrame:
    """Join two tables with `join_sources` and label each row's `origin` as `both`, `main` or `side_name`."""
    flagged = [
        main.withColumn("_in_main", F.lit(True)),
        side.withColumn("_in_side", F.lit(True)),
    ]
    origin = (
        F.when(F.isnull("_in_side"), "main")
        .when(F.isnull("_in_main"), side_name)
        .otherwise("both")
    )
    return (
        join_sources(flagged, ["", f"_{side_name}"])
        .withColumn("origin", origin)
        .drop("_in_main", "_in_side")
    )


def assemble_panel(
    sources: Mapping[str, DataFrame], config: PanelConfig, unique_keys: bool = False
) -> DataFrame:
    """Join the configured sources, resolve column names and add derived columns.

    Missing sources, sources without a year column and rows without a year are skipped. If a
    rename produces a duplicate name, the column from the earlier source is kept.
    """
    valid_sources = usable_sources(sources, config)
    if (spine := spine_rows(valid_sources, config)) is not None:
        main_dataset = config.datasets[0]
        main_with_spine = (
            _union_by_name([valid_sources.pop(main_dataset), spine])
            if main_dataset in valid_sources
            else spine
        )
        valid_sources = {main_dataset: main_with_spine, **valid_sources}
    joined = join_sources(
        list(valid_sources.values()),
        [config.suffixes[dataset] for dataset in valid_sources],
        unique_keys,
    )
    return _finalize_panel(joined, config)


def assemble_sparse_panel(
    sources: Mapping[str, SparsePanel], config: PanelConfig
) -> SparsePanel:
    """Assemble sparse sources of any width, like `assemble_panel`. Non-numeric columns directly follow the keys.

    Column names are resolved from the headers, and each source's cells are remapped to panel slots before the join.
    """
    dated = _dated_sources(
        {dataset: source.rows for dataset, source in sources.items()}, config
    )
    headers = {dataset: sources[dataset].schema.names for dataset in dated}
    names: list[str] = []
    remapped = {}
    for n, (dataset, output_names) in enumerate(
        _output_column_names(headers, config).items()
    ):
        source = sources[dataset]
        slots = dict(
            zip(
                (name for name in source.names if name in output_names),
                count(len(names)),
            )
        )
        slot_mapping = array_literal(
            [slots.get(name, -1) for name in source.names], "array<int>"
        )
        cells = f"filter(transform(cells, c -> struct({slot_mapping}[c.slot] AS slot, c.value)), c -> c.slot >= 0)"
        non_numeric_cols = [
            f"{quote(key)} AS {quote(output_names[key])}"
            for key in source.keys
            if key in output_names
        ]
        columns = [
            "entity",
            f"{integer_year(source.rows)} AS year",
            *non_numeric_cols,
            f"{cells} AS _cells_{n}",
        ]
        remapped[dataset] = source.rows.selectExpr(*columns).where("year IS NOT NULL")
        names += map(output_names.get, slots)
    cell_cols = [source.columns[-1] for source in remapped.values()]
    spine = spine_rows(remapped, config)
    joined = salted_join(
        [*remapped.values(), *([] if spine is None else [spine])], KEYS
    )
    panel = SparsePanel(
        joined.select("*", concat_cells(cell_cols)).drop(*cell_cols), names
    )
    for name, factors in config.products.items():
        panel = panel.with_product(name, *factors)
    return panel


def assemble_bucketed_panel(
    sources: Mapping[str, DataFrame], spine: DataFrame | None, config: PanelConfig
) -> DataFrame:
    """Assemble the panel without a shuffle, from identically bucketed outputs of `usable_sources` and `spine_rows`."""
    renamed = _resolve_column_collisions(
        list(sources.values()), [config.suffixes[dataset] for dataset in sources]
    )
    return _finalize_panel(
        co_located_join(renamed if spine is None else [*renamed, spine], KEYS), config
    )


def usable_sources(
    sources: Mapping[str, DataFrame], config: PanelConfig
) -> dict[str, DataFrame]:
    """Return `dated_rows` for each configured source with a year column, in merge order. Raise if there are none."""
    return {
        dataset: dated_rows(source)
        for dataset, source in _dated_sources(sources, config).items()
    }


def spine_rows(
    sources: Mapping[str, DataFrame], config: PanelConfig
) -> DataFrame | None:
    """Build an entity-year spine for entities that appear only in side sources, if enabled in `config`."""
    main_dataset = config.datasets[0]
    if not config.spine or list(sources) == [main_dataset]:
        return None
    entities = _union_by_name(
        [
            df.selectExpr("entity", f"{name == main_dataset} AS in_main")
            for name, df in sources.items()
        ]
    )
    side_only_entities = (
        entities.groupBy("entity")
        .agg(F.bool_or("in_main").alias("in_main"))
        .where("NOT in_main")
    )
    return side_only_entities.selectExpr(
        "entity", f"explode({_year_sequence(config.years)}) AS year"
    )


def find_disagreements(
    main: DataFrame, sides: Sequence[tuple[DataFrame, Mapping[str, str]]]
) -> DataFrame:
    """Find side-source values that are missing from `main` (`only_side`) or conflict with it (`differs`).

    Each side is paired with a mapping from main's column names to its own; a column is compared with one side
    only. Duplicate keys resolve to the maximum finite value. A single aggregation replaces the joins.
    """
    names = [name for _, column_map in sides for name in column_map]

    def select_values(
        source: DataFrame, column_map: Mapping[str, str], prefix: str
    ) -> DataFrame:
        values = [
            f"{finite(source_col)} AS {prefix}_{names.index(name)}"
            for name, source_col in column_map.items()
        ]
        return source.where("year IS NOT NULL").selectExpr(*KEYS, *values)

    unioned = _union_by_name(
        [
            select_values(main, dict(zip(names, names)), "main"),
            *[select_values(*s, "side") for s in sides],
        ]
    )
    cells = ", ".join(
        f"struct({literal(name)} AS column_name, max(main_{i}) AS main_value, max(side_{i}) AS side_value)"
        for i, name in enumerate(names)
    )
    return (
        unioned.groupBy(*KEYS)
        .agg(F.expr(f"array({cells}) AS cells"))
        .select(*KEYS, F.inline("cells"))
        .where("side_value IS NOT NULL AND side_value IS DISTINCT FROM main_value")
        .withColumn("kind", F.expr("if(main_value IS NULL, 'only_side', 'differs')"))
    )


def _dated_sources(
    sources: Mapping[str, DataFrame], config: PanelConfig
) -> dict[str, DataFrame]:
    dated = {}
    for dataset in config.datasets:
        if dataset in sources and "year" in sources[dataset].columns:
            dated[dataset] = sources[dataset]
        else:
            logger.info("Building the panel without %s", dataset)
    if not dated:
        raise MissingInputError(
            f"There is no usable source among {', '.join(config.datasets)}."
        )
    return dated


def _output_column_names(
    headers: Mapping[str, Sequence[str]], config: PanelConfig
) -> dict[str, dict[str, str]]:
    """Map each source's retained columns to their output names in the panel."""
    seen_inputs = set()
    seen_outputs = set(KEYS)
    output_names = {dataset: {} for dataset in headers}
    for dataset, header in headers.items():
        suffixed = {
            name: name + config.suffixes[dataset] * (name in seen_inputs)
            for name in header
        }
        for name, suffixed_name in suffixed.items():
            if (
                name not in KEYS
                and (output_name := config.renames.get(suffixed_name, suffixed_name))
                not in seen_outputs
            ):
                output_names[dataset][name] = output_name
                seen_outputs.add(output_name)
        seen_inputs.update(suffixed.values())
    return output_names


def _resolve_column_collisions(
    sources: Sequence[DataFrame], suffixes: Sequence[str]
) -> list[DataFrame]:
    seen: set[str] = set()
    renamed = []
    for source, suffix in zip(sources, suffixes, strict=True):
        source = dedupe_columns(suffix_collisions(source, seen, suffix))
        new_cols = [
            name for name in source.columns if name not in KEYS and name not in seen
        ]
        renamed.append(source.selectExpr(*KEYS, *map(quote, new_cols)))
        seen.update(new_cols)
    return renamed


def _finalize_panel(joined: DataFrame, config: PanelConfig) -> DataFrame:
    panel = dedupe_columns(rename_columns(joined, config.renames))
    for name, factors in config.products.items():
        panel = derive_product(panel, name, *factors)
    return panel


def _year_sequence(years: YearRange) -> str:
    return f"sequence({years.first:d}, {years.last:d})"


def _union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )

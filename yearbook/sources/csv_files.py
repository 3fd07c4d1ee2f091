"""Read raw CSV files with per-file headers, from disk or from rows of `(file_path, entity, dataset, content)`.

Columns are matched by exact header name; for duplicate names, the first occurrence is used. Multiline cells are not
supported. Blank lines are skipped, missing trailing cells are treated as empty, and extra cells are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.errors import MissingInputError
from yearbook.functions.csv_text import (
    MISSING_MARKERS,
    INTEGER_PATTERN,
    is_missing_cell,
    parse_year_cell,
    split_cells,
    split_lines,
)
from yearbook.functions.sql_text import literal
from yearbook.functions.values import prevent_inlining, parse_number, spells_number
from yearbook.sources.records import NO_QUOTING, read_records, scan_lines
from yearbook.storage import files
from yearbook.storage.trees import list_tree
from yearbook.storage.workspace import materialize_as_parquet

# Files above this size are read in splits rather than as a single value.
_MAX_WHOLE_FILE_BYTES = 8 << 20

_FILE_KEYS = ("file_path", "entity", "dataset")
_YEAR_POSITION = "int(nullif(array_position(header, 'year'), 0) - 1) AS year_position"

# Header positions of the indicator columns, excluding the year column and repeated names. The per-name lookup is
# only needed when the header contains duplicates.
_INDICATOR_POSITIONS = """
    CASE WHEN year_position IS NULL THEN NULL
         WHEN size(array_distinct(header)) = size(header)
         THEN array_remove(sequence(0, size(header) - 1), year_position)
         ELSE transform(array_remove(array_distinct(header), 'year'), name -> int(array_position(header, name)) - 1) END
"""
_PARSE_ERROR_TYPE = "struct<column_name: string, reason: string, text: string>"
_PARSE_ERRORS_SQL = f"""
    CASE WHEN year_position IS NULL THEN array(cast(
             struct(NULL, if(size(header) = 0, 'empty_file', 'no_year_column'), array_join(header, ',')) AS {_PARSE_ERROR_TYPE}))
         WHEN year IS NULL AND line IS NOT NULL THEN array(cast(struct('year', 'unreadable_year', line) AS {_PARSE_ERROR_TYPE}))
         ELSE array_compact(transform(texts, (text, c) -> if(
             numbers[c] IS NULL AND NOT array_contains({literal(MISSING_MARKERS)}, text),
             cast(struct(names[c], 'not_a_number', text) AS {_PARSE_ERROR_TYPE}),
             NULL)))
    END
"""


class SourceFiles(NamedTuple):
    """CSV headers and data lines, stored separately so that no file has to fit in a single value or task.

    `headers` has one row per file: the file keys, `header`, `year_position` and the `splits` containing its lines.
    `lines` has `file_path`, `split`, a 1-based `row_no` and `line`.
    """

    headers: DataFrame
    lines: DataFrame

    def with_lines(self, headers: DataFrame) -> DataFrame:
        """Join `headers`, including any added columns, to the data lines.

        Files with no splits or no year column get one row with a null `line`. The join key includes the split, so
        large files are distributed across tasks.
        """
        splits = headers.withColumn(
            "split", F.explode_outer(F.expr("if(year_position IS NULL, NULL, splits)"))
        )
        has_split = F.col("split").isNotNull()
        joined = self.lines.join(splits.where(has_split), ["file_path", "split"])
        return joined.unionByName(splits.where(~has_split), allowMissingColumns=True)


def scan_source_files(spark: SparkSession, folder: str) -> SourceFiles:
    """Read all files matching `<folder>/<entity>/<dataset>.csv`, of any size, including empty ones.

    An entity that is not a valid directory name can be written as `entity=<percent-encoded>`. The dataset is the
    file name up to the first dot. `is_first` flags the lexicographically first path per entity and dataset.
    """
    if not files.exists(spark, folder):
        raise MissingInputError(
            f"There is no source file: the folder {folder} is absent. Run the fetch stage first."
        )
    header_records, lines = (
        reduce(DataFrame.unionByName, tables)
        for tables in zip(*_read_by_size(spark, folder))
    )
    parent_dir = "split_part(file_path, '/', -2)"
    decoded_entity = f"try_url_decode(replace(substring({parent_dir}, 8), '+', '%2B'))"
    header = F.coalesce(split_cells(F.col("record")), F.array()).alias("header")
    headers = (
        header_records.select("file_path", header, "splits")
        .selectExpr(
            "*",
            f"coalesce(if(startswith({parent_dir}, 'entity='), {decoded_entity}, NULL), {parent_dir}) AS entity",
            "split_part(split_part(file_path, '/', -1), '.', 1) AS dataset",
            _YEAR_POSITION,
        )
        .selectExpr(
            "*",
            "file_path = min(file_path) OVER (PARTITION BY entity, dataset) AS is_first",
        )
    )
    return SourceFiles(materialize_as_parquet(headers), lines)


def _read_by_size(
    spark: SparkSession, folder: str
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Read small files whole, thousands per task, and large files in splits.

    Yields two DataFrames per read strategy: one with `file_path`, the header `record` and `splits`, and one with the
    schema of `SourceFiles.lines`.
    """
    tree = list_tree(spark, folder)
    if tree is None:
        yield _read_in_splits(
            scan_lines(spark, folder, recursiveFileLookup=True, pathGlobFilter="*.csv")
        )
        return
    tree = tree.where(F.col("file_path").endswith(".csv"))
    is_small = F.col("n_bytes") <= min(
        _MAX_WHOLE_FILE_BYTES, files.get_max_split_bytes(spark)
    )
    yield _read_whole_files(tree.where(is_small).contents())
    if large_files := tree.listing.where(~is_small).select("file_path").collect():
        yield _read_in_splits(
            scan_lines(spark, [files.escape_glob(path) for (path,) in large_files])
        )


def _read_whole_files(contents: DataFrame) -> tuple[DataFrame, DataFrame]:
    text = F.concat(F.regexp_replace("content", r"\A\uFEFF", ""), F.lit("\n"))
    lines = F.filter(
        F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n"),
        lambda line: line.rlike(r"[^ \t\r]"),
    )
    file_lines = contents.select(
        _normalize_path(F.col("file_path")), lines.alias("lines")
    )
    materialized = materialize_as_parquet(
        file_lines.selectExpr("file_path", "posexplode_outer(lines) AS (row_no, line)")
    )
    return (
        materialized.where("nvl(row_no, 0) = 0").selectExpr(
            "file_path", "line AS record", "array(0L) AS splits"
        ),
        materialized.where("row_no > 0").selectExpr(
            "file_path", "0L AS split", "bigint(row_no) AS row_no", "line"
        ),
    )


def _read_in_splits(raw_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    path = _normalize_path(F.expr("url_decode(replace(file_path, '+', '%2B'))"))
    tables = (
        *read_records(raw_lines, NO_QUOTING),
        files.list_input_files(raw_lines).toDF("file_path"),
    )
    records, splits, listing = (table.withColumn("file_path", path) for table in tables)
    file_metadata = records.where("record_no = 1").select("file_path", "record")
    for table in (splits, listing):
        file_metadata = file_metadata.unionByName(table, allowMissingColumns=True)
    return (
        file_metadata.groupBy("file_path").agg(
            F.max("record").alias("record"), F.collect_list("split").alias("splits")
        ),
        records.where("record_no > 1").selectExpr(
            "file_path", "split", "record_no - 1 AS row_no", "record AS line"
        ),
    )


def _normalize_path(url: Column) -> Column:
    return F.regexp_replace(url, ":/+", ":/").alias("file_path")


def source_files_from_table(source_files: DataFrame) -> SourceFiles:
    """Build `SourceFiles` from a table of file contents. Each file is a single value, so it has one split."""
    file_lines = split_header_and_lines(source_files)
    lines = (
        _explode_numbered_lines(file_lines)
        .where("line IS NOT NULL")
        .selectExpr("file_path", "0L AS split", "row_no", "line")
    )
    return SourceFiles(
        file_lines.selectExpr("* EXCEPT (lines)", "array(0L) AS splits"), lines
    )


def split_header_and_lines(source_files: DataFrame) -> DataFrame:
    """Replace `content` with `header`, the data `lines` and `year_position` (null if there is no year column)."""
    lines = F.col("lines")
    file_lines = source_files.select(
        *_FILE_KEYS, prevent_inlining(split_lines(F.col("content"))).alias("lines")
    )
    return file_lines.select(
        *_FILE_KEYS,
        F.coalesce(split_cells(F.get(lines, 0)), F.array()).alias("header"),
        F.slice(lines, 2, F.array_size(lines)).alias("lines"),
    ).selectExpr("*", _YEAR_POSITION)


def with_indicator_positions(headers: DataFrame) -> DataFrame:
    """Add the indicator column `names` and their header `positions`; both are null if there is no year column."""
    with_positions = headers.withColumn(
        "positions", prevent_inlining(F.expr(_INDICATOR_POSITIONS))
    )
    return with_positions.withColumn(
        "names", F.expr("transform(positions, position -> header[position])")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each `line` into `year` and `numbers`, recording parse errors in `problems`.

    The input must include the columns from `with_indicator_positions`, and a file without a year column must be
    passed as a single row. Unparseable values become null.
    """
    cells = F.col("_cells")
    return (
        lines.withColumn("_cells", prevent_inlining(split_cells(F.col("line"))))
        .withColumn("year", parse_year_cell(F.get(cells, F.col("year_position"))))
        .withColumn(
            "texts", F.transform("positions", lambda position: F.get(cells, position))
        )
        .withColumn("numbers", prevent_inlining(F.transform("texts", parse_number)))
        .selectExpr("* EXCEPT (_cells, texts)", f"{_PARSE_ERRORS_SQL} AS problems")
    )


def parse_files(source_files: DataFrame) -> DataFrame:
    """Apply `parse_lines` to a table of file contents without a join. Materialize the result if it is reused."""
    file_lines = with_indicator_positions(
        split_header_and_lines(source_files)
    ).withColumn("lines", F.expr("if(names IS NULL, NULL, lines)"))
    return parse_lines(_explode_numbered_lines(file_lines)).select(
        *_FILE_KEYS, "row_no", "year", "names", "numbers", "problems"
    )


def read_cells(parsed: DataFrame) -> DataFrame:
    """Unpivot `parse_lines` output to one row per finite indicator value, skipping rows without a valid year."""
    cells = parsed.where("year IS NOT NULL").select(
        "*", F.posexplode("numbers").alias("position", "value")
    )
    return cells.where("value IS NOT NULL").selectExpr(
        "entity", "dataset", "row_no", "names[position] AS column_name", "year", "value"
    )


def unreadable_parts(parsed: DataFrame) -> DataFrame:
    """Return the parse errors that `read_cells` skips, with `row_no`, `column_name`, `reason` and the invalid `text`.

    The reasons are `empty_file` and `no_year_column` for files, `unreadable_year` for rows and
    `not_a_number` for cells.
    """
    return parsed.select(*_FILE_KEYS, "row_no", F.inline("problems"))


def infer_column_types(source_files: DataFrame) -> DataFrame:
    """Return `n_values` and `inferred_type` (bigint, double or string) for each file and header position.

    As in pandas, an integer column with missing values is inferred as double.
    """
    columns_sql = "transform(header, (name, i) -> struct(i, name, transform(rows, row -> get(row, i))))"

    def count_matching(predicate: Callable[[Column], Column]) -> Column:
        return F.size(F.filter("texts", predicate)).cast("bigint")

    counts = (
        split_header_and_lines(source_files)
        .select(
            "file_path",
            "header",
            prevent_inlining(F.transform("lines", split_cells)).alias("rows"),
        )
        .selectExpr(
            "file_path", f"inline({columns_sql}) AS (position, column_name, texts)"
        )
        .withColumns(
            {
                "n_lines": F.size("texts"),
                "n_values": count_matching(lambda text: ~is_missing_cell(text)),
                "n_numbers": count_matching(spells_number),
                "n_whole": count_matching(lambda text: text.rlike(INTEGER_PATTERN)),
            }
        )
    )
    return counts.selectExpr(
        "file_path",
        "position + 1 AS ordinal",
        "column_name",
        "n_values",
        """CASE WHEN n_lines = 0 OR n_numbers < n_values THEN 'string'
                WHEN n_whole = n_lines THEN 'bigint'
                ELSE 'double' END AS inferred_type""",
    )


def build_source_inventory(
    source_files: DataFrame, datasets: Sequence[str]
) -> DataFrame:
    """Return the size and `state` (absent, empty, no_year or loaded) of each expected dataset per entity.

    Multiple files for the same dataset are aggregated as one source.
    """

    def build_summary_sql(dataset: str) -> str:
        dataset_filter = f"FILTER (WHERE dataset = {literal(dataset)})"
        return f"""named_struct(
            'dataset', {literal(dataset)},
            'n_columns', coalesce(max(size(header)) {dataset_filter}, 0),
            'n_rows', coalesce(sum(size(lines)) {dataset_filter}, 0),
            'state', CASE WHEN count(1) {dataset_filter} = 0 THEN 'absent'
                          WHEN sum(size(lines)) {dataset_filter} = 0 THEN 'empty'
                          WHEN bool_or(year_position IS NOT NULL AND size(lines) > 0) {dataset_filter} THEN 'loaded'
                          ELSE 'no_year' END)"""

    sources = F.expr(f"array({', '.join(map(build_summary_sql, datasets))}) AS sources")
    return (
        split_header_and_lines(source_files)
        .groupBy("entity")
        .agg(sources)
        .select("entity", F.inline("sources"))
    )


def _explode_numbered_lines(file_lines: DataFrame) -> DataFrame:
    lines = file_lines.selectExpr(
        "* EXCEPT (lines)", "posexplode_outer(lines) AS (row_no, line)"
    )
    return lines.withColumn("row_no", F.col("row_no") + 1)

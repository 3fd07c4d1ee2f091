"""Read text files of any size in parallel, with support for multiline quoted values.

Spark can split a file at line breaks, but a task cannot know whether its split starts inside quotes. Each task
therefore tracks the quote state for both cases, and a prefix scan over one summary row per split resolves which
applies. Files are read once, and only the lines of multiline records are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yearbook.functions.shipping import register_module_by_value
from yearbook.limits import broadcast_if_small
from yearbook.storage.workspace import materialize, materialize_as_parquet

register_module_by_value(__name__)

# Larger records raise an error: they indicate an unclosed quote, which would consume the rest of the file.
MAX_RECORD_BYTES = 256 << 20

_INITIAL_QUOTE_STATES = ("outside", "inside")
# Per-line state: the running count of records started in the split, and whether the line starts and ends in quotes.
_PARSE_STATE_FIELDS = {
    "n_begun": "bigint",
    "starts_open": "boolean",
    "ends_open": "boolean",
}
_RECORD_SQL = (
    r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS record"
)


class Quoting(NamedTuple):
    """Quoting rules for a text format.

    `mark` is the quote character. `leaves_open` is a regex for a line that starts outside quotes and ends inside them.
    """

    mark: str
    leaves_open: str


# A quote in the middle of a cell, as in `5" disk`, is treated as a literal character.
CSV_QUOTING = Quoting(
    '"', r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
)
# A single quote in a double-quoted identifier or a comment does not start a string.
SQL_QUOTING = Quoting("'", r"""\A(?:[^'"-]++|-(?!-)|"[^"]*+"|'[^']*+')*+'""")
# Every line is a record.
NO_QUOTING = Quoting("\n", "(?!)")


class Records(NamedTuple):
    """Records and the file splits they were read from.

    `rows` has `file_path`, `split`, a 1-based `record_no` and `record`. `splits` lists each `file_path` and `split`.
    """

    rows: DataFrame
    splits: DataFrame


def scan_lines(spark: SparkSession, path: str | list[str], **options) -> DataFrame:
    """Read text lines as input for `read_records`. Lines are split on LF only, so a CR inside quotes is preserved."""
    return spark.read.text(path, lineSep="\n", **options)


def read_records(
    raw_lines: DataFrame, quoting: Quoting, max_record_bytes: int = MAX_RECORD_BYTES
) -> Records:
    """Parse `scan_lines` output into records, stripping the trailing LF or CRLF and skipping blank lines between them.

    Lines are materialized first to keep split boundaries stable, since Spark would replan them after executor loss.
    """
    lines = materialize_as_parquet(_with_quote_states(raw_lines, quoting))
    splits = materialize(_resolve_split_states(lines))
    n_splits, may_have_multiline = splits.agg(
        F.count("*"), F.bool_or("any_opens")
    ).first()
    resolved_lines = (
        lines.join(broadcast_if_small(splits, n_splits), ["file_path", "split"])
        .withColumn("own", F.expr("if(starts_inside, inside, outside)"))
        .selectExpr(
            "*",
            "n_before + own.n_begun AS record_no",
            "own.starts_open OR own.ends_open AS spans",
        )
    )
    records = resolved_lines.where("NOT spans AND NOT is_blank").select(
        "file_path", "split", "record_no", "value"
    )
    if may_have_multiline:
        records = records.unionByName(
            _assemble_records(resolved_lines.where("spans"), max_record_bytes)
        )
    return Records(
        records.selectExpr("file_path", "split", "record_no", _RECORD_SQL),
        splits.select("file_path", "split"),
    )


def read_unnumbered_records(raw_lines: DataFrame, quoting: Quoting) -> DataFrame:
    """Return only the `record` column of `read_records`, skipping materialization if no line has an unclosed quote.

    The check short-circuits on the first such line.
    """
    if raw_lines.where(_opens_quote(quoting)).take(1):
        return read_records(raw_lines, quoting).rows.select("record")
    return raw_lines.where(~_is_blank()).selectExpr(_RECORD_SQL)


def _is_blank() -> Column:
    return ~F.col("value").rlike(r"[^ \t\r]")


def _opens_quote(quoting: Quoting) -> Column:
    return F.col("value").contains(quoting.mark) & F.col("value").rlike(
        quoting.leaves_open
    )


def _with_quote_states(raw_lines: DataFrame, quoting: Quoting) -> DataFrame:
    """Add each line's `_PARSE_STATE_FIELDS` for both initial states of its split: `outside` and `inside` quotes."""
    line = F.col("value")
    has_quote = F.col("value").contains(quoting.mark)
    lines = raw_lines.select(
        "_metadata.file_path",
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line_id"),
        line,
        _is_blank().alias("is_blank"),
        _opens_quote(quoting).alias("opens"),
        (
            ~has_quote | F.concat(F.lit(quoting.mark), line).rlike(quoting.leaves_open)
        ).alias("stays_open"),
    )
    state_schema = f"struct<{', '.join(map(' '.join, _PARSE_STATE_FIELDS.items()))}>"
    quote_state_udf = F.arrow_udf(
        _track_quote_states,
        ", ".join(f"{name} {state_schema}" for name in _INITIAL_QUOTE_STATES),
    )
    with_states = lines.withColumn(
        "both",
        quote_state_udf(
            F.xxhash64("file_path", "split"), "is_blank", "opens", "stays_open"
        ),
    )
    return with_states.select(
        "file_path", "split", "line_id", "value", "is_blank", "opens", "both.*"
    )


def _track_quote_states(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    current_split, states = None, []
    for batch in batches:
        split_ids, *line_flags = (
            column.to_numpy(zero_copy_only=False) for column in batch
        )
        chunks = []
        for indices in np.split(
            np.arange(len(split_ids)),
            np.flatnonzero(split_ids[1:] != split_ids[:-1]) + 1,
        ):
            if split_ids[indices[0]] != current_split:
                current_split, states = split_ids[indices[0]], [(0, False), (0, True)]
            line_states = [
                _compute_parse_state(
                    *state, *(column[indices] for column in line_flags)
                )
                for state in states
            ]
            states = [
                (n_begun[-1], ends_open[-1]) for n_begun, _, ends_open in line_states
            ]
            state_arrays = [
                pa.StructArray.from_arrays(columns, list(_PARSE_STATE_FIELDS))
                for columns in line_states
            ]
            chunks.append(
                pa.StructArray.from_arrays(state_arrays, _INITIAL_QUOTE_STATES)
            )
        yield pa.concat_arrays(chunks)


def _compute_parse_state(
    n_begun: int,
    in_quotes: bool,
    is_blank: np.ndarray,
    opens: np.ndarray,
    stays_open: np.ndarray,
) -> tuple:
    """Compute the `_PARSE_STATE_FIELDS` arrays for consecutive lines, given their initial state.

    Each line preserves, toggles or resets the quote state, so the state depends only on the last reset and the
    parity of the toggles since then.
    """
    parity = np.cumsum(np.append(False, opens & ~stays_open)) % 2 == 1
    last_reset = np.maximum.accumulate(
        np.append(True, opens == stays_open) * np.arange(len(parity))
    )
    states = (np.append(in_quotes, opens) ^ parity)[last_reset] ^ parity
    return n_begun + np.cumsum(~states[:-1] & ~is_blank), states[:-1], states[1:]


def _resolve_split_states(lines: DataFrame) -> DataFrame:
    """Compute each split's initial quote state (`starts_inside`) and count of previously started records (`n_before`).

    A split preserves, toggles or resets the quote state, just as a line does in `_compute_parse_state`.
    """
    end_states = [
        F.max_by(f"{name}.ends_open", "line_id").alias(f"open_from_{name}")
        for name in _INITIAL_QUOTE_STATES
    ]
    record_counts = [
        F.max(f"{name}.n_begun").alias(f"n_from_{name}")
        for name in _INITIAL_QUOTE_STATES
    ]
    preceding_window = "OVER (PARTITION BY file_path ORDER BY split ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    reset_sql = "if(open_from_outside = open_from_inside, int(open_from_outside) + n_flips, NULL)"
    return (
        lines.groupBy("file_path", "split")
        .agg(*end_states, *record_counts, F.bool_or("opens").alias("any_opens"))
        .selectExpr(
            "*",
            f"count_if(open_from_outside AND NOT open_from_inside) {preceding_window} AS n_flips",
        )
        .selectExpr(
            "*",
            f"(nvl(last({reset_sql}, true) {preceding_window}, 0) + n_flips) % 2 = 1 AS starts_inside",
        )
        .selectExpr(
            "*",
            f"nvl(sum(if(starts_inside, n_from_inside, n_from_outside)) {preceding_window}, 0) AS n_before",
        )
        .select("file_path", "split", "any_opens", "starts_inside", "n_before")
    )


def _assemble_records(lines: DataFrame, max_record_bytes: int) -> DataFrame:
    """Concatenate the lines of each record.

    Record size is checked with a window, which can spill to disk, before the lines are collected in memory.
    """
    record_keys = ["file_path", "record_no"]
    error_message = F.format_string(
        "Record %d of %s is too long. Is a quote never closed?",
        "record_no",
        "file_path",
    )
    with_size = lines.withColumn(
        "n_bytes",
        F.sum(F.octet_length("value") + 1).over(Window.partitionBy(*record_keys)),
    )
    concat_sql = r"concat_ws('\n', sort_array(collect_list(struct(split, line_id, value))).value) AS value"
    return (
        with_size.where(
            F.when(F.col("n_bytes") <= max_record_bytes, True).otherwise(
                F.raise_error(error_message)
            )
        )
        .groupBy(*record_keys)
        .agg(F.min("split").alias("split"), F.expr(concat_sql))
    )

"""Parse numeric values from sparse CSV lines with thousands of cells.

Spark's array functions allocate an object and interpret a lambda for every cell. Arrow skips empty cells in bulk.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from yearbook.functions.csv_text import split_cells
from yearbook.functions.shipping import register_module_by_value

register_module_by_value(__name__)

# `values.DECIMAL_PATTERN` without possessive quantifiers, which Arrow neither supports nor needs.
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
_CHUNK_BYTES = 2 << 20


def parse_numeric_cells(cells: Column, n_slots: int) -> Column:
    """Return (`slot`, `value`) structs for the finite numbers in the first `n_slots` comma-prefixed cells of a string."""

    def parse(lines: pa.Array) -> pa.Array:
        chunk_ids = np.cumsum(pc.binary_length(lines).to_numpy()) // _CHUNK_BYTES
        bounds = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(lines)]
        return pa.concat_arrays(
            [
                _parse_chunk(lines[start:end], n_slots)
                for start, end in zip(bounds, bounds[1:])
            ]
        )

    # Replacing embedded commas with semicolons is safe: the cell is non-numeric either way.
    unquoted = F.concat_ws(
        ",",
        F.transform(
            split_cells(cells), lambda cell: F.replace(cell, F.lit(","), F.lit(";"))
        ),
    )
    normalized = F.when(cells.contains('"'), unquoted).otherwise(
        F.coalesce(cells, F.lit(""))
    )
    return F.arrow_udf(parse, "array<struct<slot: int, value: double>>")(
        normalized.cast("binary")
    )


def _parse_chunk(lines: pa.Array, n_slots: int) -> pa.Array:
    split_lines = pc.split_pattern(lines, ",")
    tokens = split_lines.flatten()
    offsets = split_lines.offsets.to_numpy()
    indices = np.flatnonzero(pc.binary_length(tokens).to_numpy())
    indices = indices[
        pc.match_substring_regex(tokens.take(indices), _DECIMAL_PATTERN).to_numpy(
            zero_copy_only=False
        )
    ]
    values = (
        pc.ascii_ltrim(tokens.take(indices).cast(pa.string()), "+")
        .cast(pa.float64())
        .to_numpy()
    )
    slots = (
        indices
        - np.repeat(offsets[:-1], np.diff(np.searchsorted(indices, offsets)))
        - 1
    )
    valid_mask = np.isfinite(values) & (slots < n_slots)
    cells = pa.StructArray.from_arrays(
        [slots[valid_mask].astype(np.int32), values[valid_mask]], ["slot", "value"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(indices[valid_mask], offsets).astype(np.int32), cells
    )

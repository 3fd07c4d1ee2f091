"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import get_data_dir, frame, get_physical_plan

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key KEY_ doc id score predicted spans words hash start length positions n_words fingerprint component_id salt "
    "count sketch lines digest licence host path rule group rate copy n_tokens token_tree section piece toxic quality"
).split()


def generate_text(
    n_words: int, seed: int, syllables: str = "ba de ki lo mu na pe ri so tu"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 3)))
        for _ in range(n_words)
    )


LONG_TEXT = generate_text(150_000, seed=1)
# (doc_id, text) pairs covering nulls, blanks, a very long text and word, a duplicate row and two texts sharing an id.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, LONG_TEXT),
    (5, "7" * 50_000),
    (6, "The same row comes twice."),
    (6, "The same row comes twice."),
    (7, "Grüße aus İzmir 🙂 中文"),
    (7, "One id, another text\x00"),
    (None, "A row without an id"),
]


def create_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from texts or (doc_id, text) pairs."""
    pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    return frame(
        spark,
        DOCUMENTS_SCHEMA,
        [(i, text, None, None, text and len(text) or None) for i, text in pairs],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in (*CONFLICTING_COLUMNS, "dotted.name")}
    )


def read_table_rows(scale: str, table: str) -> list[dict]:
    return pq.read_table(f"{get_data_dir(scale)}/{table}.parquet").to_pylist()


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not any(
        keyword in get_physical_plan(df) for keyword in ("Python", "Pandas", "InArrow")
    )

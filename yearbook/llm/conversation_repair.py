"""Repair conversation structure to an optional system turn followed by alternating user and assistant turns.

Each turn is labelled with the first fault that applies: *blank* (only ASCII whitespace), *duplicate* (same role and
text as an earlier turn) or *truncated* (no sentence-ending punctuation). Blank and duplicate turns are always deleted.
`turn_alignment` finds the minimum-cost edits from a one-character encoding of each turn, so the text stays in the JVM,
where the edits are applied.

A conversation too large for a single value is split into *chunks* of consecutive turns. Each chunk's transition costs
between all pairs of grammar states are combined by tree aggregation, and the optimal states are propagated back down.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema

from yearbook.functions.values import prevent_inlining
from yearbook.llm import turn_alignment
from yearbook.llm.turn_alignment import END, START, Transitions
from yearbook.llm.turns import group_conversations, chunk_conversations
from yearbook.operators.ordering import number_rows_in_groups
from yearbook.storage.workspace import materialize_as_parquet

MAX_TURNS = 512
MAX_BYTES = 8 << 20
FAULT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")

_FAULTS_SQL = r"""
    zip_with(transform(turns, t -> trim(TRAILING ' \t\n\u000B\u000C\r' FROM t.text)), repeats, (text, is_repeat) ->
        CASE WHEN text = '' THEN 'blank'
             WHEN is_repeat THEN 'duplicate'
             WHEN NOT (endswith(text, '.') OR endswith(text, '!') OR endswith(text, '?')) THEN 'truncated' END)
"""
_SHAPE_SQL = """
    concat_ws('', zip_with(transform(initials, initial -> if(initial IN ('s', 'u', 'a'), initial, 'x')), faults,
        (role, fault) -> CASE WHEN fault IS NULL THEN role WHEN fault = 'truncated' THEN chr(ascii(role) - 32)
                              ELSE '-' END))
"""
_PLAN_TYPE = pa.struct(
    {
        "cost": pa.int64(),
        "audit": pa.string(),
        "turns": pa.list_(pa.struct({"origin": pa.int32(), "role": pa.string()})),
    }
)
_TRANSITIONS_TYPE = pa.list_(pa.list_(pa.int64()))
_STATES_TYPE = pa.list_(
    pa.struct({"node": pa.int64(), "entry": pa.int32(), "goal": pa.int32()})
)


def repair_conversations(
    turns: DataFrame, max_turns: int = MAX_TURNS, max_bytes: int = MAX_BYTES
) -> DataFrame:
    """Repair `turns(conv_id, turn, role, text)` and return each conversation's `turns`, `audit` and `COUNT_COLUMNS`.

    The audit has one letter per edit: Keep costs 0, Rerole 2, Delete 3 and Insert (with empty text) 2. Retaining a
    truncated turn adds 1. Ties go to the alphabetically first audit. `gaps` counts missing turn numbers, and
    `illegal` counts adjacent pairs whose role initials are not `su`, `ua` or `au`.

    Each conversation produces one row unless it exceeds `max_turns` turns or `max_bytes` bytes. In that case `is_split`
    is true, and combining its rows in `piece` order gives the same result. A single turn's text is never split.

    Turns are ordered by `turn` (nulls first), then role, then text, so a repeated row counts as a duplicate. Null roles
    and texts are treated as empty strings, and rows with a null `conv_id` form one conversation. Extra columns are
    ignored regardless of name, and empty input produces empty output.
    """
    if max_turns < 2 or max_bytes < 1:
        raise ValueError("A piece needs room for two turns and one byte.")
    unsplit, indexed_turns = group_conversations(
        turns.withColumn("turn", F.col("turn").cast("bigint")), max_turns, max_bytes
    )
    repaired = _apply_edits(_prepare_unsplit_conversations(unsplit), is_split=False)
    if indexed_turns is None:
        return repaired
    chunks = materialize_as_parquet(
        _prepare_chunks(indexed_turns, max_turns, max_bytes)
    )
    transitions = _apply_row_udf(
        _compute_transitions, _TRANSITIONS_TYPE, "shape"
    ).alias("passages")
    states = _resolve_boundary_states(
        chunks.select("conv", F.col("piece").alias("node"), transitions),
        max_turns**2,
        max_turns,
    )
    split = chunks.join(states.withColumnRenamed("node", "piece"), ["conv", "piece"])
    return repaired.union(_apply_edits(split, is_split=True))


def explode_repaired_turns(repaired: DataFrame) -> DataFrame:
    """Explode the output of `repair_conversations` back into `(conv_id, turn, role, text)` rows for chat formatting.

    Turns are numbered consecutively from 0, using a range sort for split conversations. A conversation whose turns
    were all deleted produces no rows. `repaired` is read more than once, so materialize it first.
    """
    exploded = repaired.selectExpr(
        "conv_id", "is_split", "piece", "posexplode(turns) AS (turn, said)"
    )
    unsplit = exploded.where("NOT is_split").selectExpr(
        "conv_id", "bigint(turn) AS turn", "said.*"
    )
    split = number_rows_in_groups(
        exploded.where("is_split"), ["conv_id"], ["piece", "turn"]
    )
    return unsplit.union(split.select("conv_id", "place", "said.*"))


def build_repair_report(
    repaired: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Return `COUNT_COLUMNS`, `audit` and `repaired_sha256` for each conversation from `repair_conversations`.

    The digest covers `role:text` for each repaired turn, joined by newlines. SHA-256 is sequential, so the chunks of
    a split conversation are hashed incrementally, in order. A `conv_id` in `expected` with no turns gets zero counts,
    an empty audit and the digest of the empty string.
    """
    lines = F.concat_ws(
        "\n",
        F.transform(
            "turns", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"])
        ),
    )
    digest = F.sha2(lines, 256).alias("repaired_sha256")
    unsplit = repaired.where("NOT is_split").select(
        "conv_id", *COUNT_COLUMNS, "audit", digest
    )
    schema = to_arrow_schema(unsplit.schema)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, chunks in groupby(rows, itemgetter("conv_id")):
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id, **_summarize_chunks(chunks)}], schema
            )

    split = repaired.where("is_split").select(
        "conv_id", "piece", *COUNT_COLUMNS, "audit", lines.alias("lines")
    )
    sorted_chunks = split.repartition("conv_id").sortWithinPartitions(
        "conv_id", "piece"
    )
    report = unsplit.union(
        sorted_chunks.mapInArrow(summarize_partition, unsplit.schema)
    )
    if expected is None:
        return report
    expected_ids = expected.select(F.struct("conv_id").alias("conv")).distinct()
    full_report = report.withColumn("conv", F.struct("conv_id")).join(
        expected_ids, "conv", "full"
    )
    defaults = {
        **dict.fromkeys(COUNT_COLUMNS, 0),
        "audit": "",
        "repaired_sha256": hashlib.sha256().hexdigest(),
    }
    return full_report.fillna(defaults).select("conv.conv_id", *defaults)


def _prepare_unsplit_conversations(conversations: DataFrame) -> DataFrame:
    messages = prevent_inlining(F.expr("transform(turns, t -> struct(t.role, t.text))"))
    return _with_diagnostics(
        conversations.withColumn("said", messages).selectExpr(
            "conv",
            "0L AS piece",
            "turns",
            "transform(said, (own, i) -> array_position(said, own) <= i) AS repeats",
            "cast(NULL AS struct<turn: bigint, role: string>) AS before",
            f"{START} AS entry",
            f"{END} AS goal",
        )
    )


def _prepare_chunks(
    indexed_turns: DataFrame, max_turns: int, max_bytes: int
) -> DataFrame:
    """Run `chunk_conversations` and add diagnostics, using duplicate flags and the turn preceding each block."""
    join_keys = ["conv", "block"]
    first_occurrences = (
        indexed_turns.groupBy("conv", F.sha2("role", 256), F.sha2("text", 256))
        .agg(F.min("place").alias("place"), F.min("block").alias("block"))
        .groupBy(*join_keys)
        .agg(F.collect_list("place").alias("firsts"))
    )
    last_turns = indexed_turns.where(f"(place + 1) % {max_turns} = 0").selectExpr(
        "conv",
        f"(place + 1) div {max_turns} AS block",
        "struct(turn, role) AS before_block",
    )
    chunks = (
        chunk_conversations(indexed_turns, max_bytes)
        .join(first_occurrences, join_keys, "left")
        .join(last_turns, join_keys, "left")
    )
    duplicate_flags = "transform(turns, (_, i) -> array_contains(firsts, piece + i) IS NOT TRUE) AS repeats"
    return _with_diagnostics(
        chunks.selectExpr(
            "conv",
            "piece",
            "turns",
            duplicate_flags,
            "nvl(before, before_block) AS before",
        )
    )


def _with_diagnostics(chunks: DataFrame) -> DataFrame:
    """Add the fault counts and the `shape` string used for alignment."""
    gaps_sql = """
        aggregate(transform(turns, (t, i) -> t.turn - if(i = 0, before.turn, turns[i - 1].turn) - 1), 0L,
                  (total, gap) -> total + greatest(gap, 0))
    """
    role_pair_sql = "if(i = 0, left(before.role, 1), initials[i - 1]) || initial"
    count_exprs = {
        "gaps": gaps_sql,
        **{
            fault: f"bigint(size(filter(faults, fault -> fault = '{fault}')))"
            for fault in FAULT_TYPES
        },
        "illegal": f"bigint(size(filter(initials, (initial, i) -> {role_pair_sql} NOT IN ('su', 'ua', 'au'))))",
    }
    return (
        chunks.withColumns(
            {
                "faults": F.expr(_FAULTS_SQL),
                "initials": F.expr("transform(turns, t -> left(t.role, 1))"),
            }
        )
        .withColumns(
            {
                name: F.expr(sql)
                for name, sql in {**count_exprs, "shape": _SHAPE_SQL}.items()
            }
        )
        .drop("repeats", "before", "faults", "initials")
    )


def _resolve_boundary_states(nodes: DataFrame, span: int, fan_in: int) -> DataFrame:
    """Return the `entry` and `goal` states for each row of `nodes(conv, node, passages)`.

    Each range of `span` consecutive node ids shares a parent.
    """
    children = F.sort_array(F.collect_list(F.struct("node", "passages"))).alias(
        "children"
    )
    grouped = materialize_as_parquet(
        nodes.groupBy("conv", F.expr(f"node div {span} AS node")).agg(children)
    )
    if grouped.groupBy("conv").count().where("count > 1").isEmpty():
        with_states = grouped.withColumns({"entry": F.lit(START), "goal": F.lit(END)})
    else:
        parents = grouped.select(
            "conv",
            "node",
            _apply_row_udf(_compose_transitions, _TRANSITIONS_TYPE, "children").alias(
                "passages"
            ),
        )
        with_states = grouped.join(
            _resolve_boundary_states(parents, fan_in, fan_in), ["conv", "node"]
        )
    return materialize_as_parquet(
        with_states.select(
            "conv",
            F.inline(
                _apply_row_udf(
                    _assign_child_states, _STATES_TYPE, "children", "entry", "goal"
                )
            ),
        )
    )


def _apply_edits(chunks: DataFrame, is_split: bool) -> DataFrame:
    plan = F.arrow_udf(_compute_edit_plans, from_arrow_type(_PLAN_TYPE))(
        "shape", "entry", "goal"
    )
    turns = """
        transform(plan.turns, t -> struct(
            nvl(t.role, turns[t.origin].role) AS role, nvl(turns[t.origin].text, '') AS text)) AS turns
    """
    return chunks.withColumn("plan", plan).selectExpr(
        "conv.conv_id",
        f"{is_split} AS is_split",
        "piece",
        *COUNT_COLUMNS[:-1],
        "plan.cost",
        "plan.audit",
        turns,
    )


def _compute_edit_plans(
    shapes: pa.Array, entries: pa.Array, goals: pa.Array
) -> pa.Array:
    """Compute each row's edit plan. Many conversations share a shape, so each distinct input is aligned only once."""
    inputs = list(zip(shapes.to_pylist(), entries.to_pylist(), goals.to_pylist()))
    index_by_input = {args: index for index, args in enumerate(dict.fromkeys(inputs))}

    def build_plan(shape: str, entry: int, goal: int) -> tuple:
        cost, audit = turn_alignment.align(shape, entry, goal)
        return cost, audit, list(turn_alignment.edited_turns(shape, entry, audit))

    return pa.array([build_plan(*args) for args in index_by_input], _PLAN_TYPE).take(
        pa.array(map(index_by_input.get, inputs), pa.int32())
    )


def _apply_row_udf(func, return_type: pa.DataType, *columns: str) -> Column:
    """Apply `func` row by row in an Arrow UDF. Intended for small inputs, with at most one row per chunk."""

    def apply_to_batch(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            [func(*(value.as_py() for value in row)) for row in zip(*arrays)],
            return_type,
        )

    return F.arrow_udf(apply_to_batch, from_arrow_type(return_type))(*columns)


def _compute_transitions(shape: str) -> list[tuple]:
    return _serialize_transitions(turn_alignment.passages_of(shape))


def _compose_transitions(children: list[dict]) -> list[tuple]:
    return _serialize_transitions(
        turn_alignment.compose_transitions(_deserialize_transitions(children))
    )


def _assign_child_states(children: list[dict], entry: int, goal: int) -> list[tuple]:
    states = turn_alignment.find_best_path(
        _deserialize_transitions(children), entry, goal
    )
    return [
        (child["node"], *child_states) for child, child_states in zip(children, states)
    ]


def _serialize_transitions(transitions: Transitions) -> list[tuple]:
    return [(*states, *cost_and_rank) for states, cost_and_rank in transitions.items()]


def _deserialize_transitions(children: list[dict]) -> list[Transitions]:
    return [
        {(entry, goal): (cost, rank) for entry, goal, cost, rank in child["passages"]}
        for child in children
    ]


def _summarize_chunks(chunks: Iterable[dict]) -> dict:
    counts = Counter()
    audits = []
    digest = hashlib.sha256()
    separator = ""
    for chunk in chunks:
        counts.update({name: chunk[name] for name in COUNT_COLUMNS})
        audits.append(chunk["audit"])
        if chunk["lines"]:
            digest.update((separator + chunk["lines"]).encode())
            separator = "\n"
    return {**counts, "audit": "".join(audits), "repaired_sha256": digest.hexdigest()}

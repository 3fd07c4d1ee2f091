"""Conversation repair tests. The chat turns are synthetic and deliberately malformed."""

import hashlib
import random
from collections import defaultdict
from itertools import product

import pytest

from tests.llm.corpus import LONG_TEXT, read_table_rows, with_conflicting_columns
from tests.llm.plain_repair import find_min_cost_repair, reference_report
from tests.support import frame, collect_sorted_rows
from yearbook.llm import turn_alignment
from yearbook.llm.conversation_repair import (
    repair_conversations,
    build_repair_report,
    explode_repaired_turns,
)
from yearbook.llm.turn_alignment import END, START
from yearbook.storage.workspace import materialize_as_parquet

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def reference_reports(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    return collect_sorted_rows(
        [reference_report(*conversation) for conversation in conversations.items()]
    )


def reference_alignment(pattern):
    faults = [
        "blank" if turn == "-" else "truncated" if turn.isupper() else None
        for turn in pattern
    ]
    return find_min_cost_repair([(turn.lower(), "") for turn in pattern], faults)[:2]


def generate_malformed_turns(conv_id, n_turns, rng):
    roles = ["user", "assistant"] * 4 + ["system", "tool", "agent", "User", "", None]
    texts = [
        "",
        None,
        " \v\n",
        "\N{NO-BREAK SPACE}",
        "Again.",
        "cut of",
        "Sure? \f",
        "é!",
    ]
    return [
        (
            conv_id,
            rng.choice([None, 5, i, i, 2 * i]),
            rng.choice(roles),
            rng.choice([*texts, *[f"Turn {i}."] * 12]),
        )
        for i in range(n_turns)
    ]


def test_alignment_matches_reference_for_short_and_long_patterns():
    rng = random.Random(1)
    patterns = [
        "".join(pattern) for n in range(5) for pattern in product("suaxSUA-", repeat=n)
    ]
    patterns += [
        "".join(rng.choices(alphabet, k=60))
        for alphabet in ("suaxSUAX-", "UA", "uU-", "sS", "ua") * 20
    ]
    for pattern in patterns:
        assert turn_alignment.align(pattern) == reference_alignment(pattern), pattern


def test_chunked_alignment_matches_full_alignment():
    rng = random.Random(2)
    for _ in range(300):
        chunks = [
            "".join(rng.choices("sSuUUaAAx--", k=rng.randint(1, 4)))
            for _ in range(rng.randint(1, 5))
        ]
        states = turn_alignment.find_best_path(
            list(map(turn_alignment.passages_of, chunks)), START, END
        )
        costs, audits = zip(
            *(
                turn_alignment.align(chunk, *boundary_states)
                for chunk, boundary_states in zip(chunks, states)
            )
        )
        assert (sum(costs), "".join(audits)) == reference_alignment(
            "".join(chunks)
        ), chunks


def test_repair_matches_hand_computed_example(spark):
    messages = [
        ("system", "Be kind."),
        ("user", "Hi!"),
        ("user", "Hi!"),
        ("assistant", " "),
        ("user", "So"),
        ("x", "Yes."),
    ]
    turns = frame(
        spark,
        TURNS_SCHEMA,
        [(1, 2 * i, *turn) for i, turn in enumerate([*messages, ("user", "Bye!")])],
    )
    (repaired,) = repair_conversations(turns).collect()
    # Deleting "So" costs the same as keeping it after an insertion; the tie-break prefers D over I.
    assert repaired[3:10] == (6, 1, 1, 1, 3, 13, "KKDDDRKI")
    assert list(map(tuple, repaired.turns)) == [
        *messages[:2],
        ("assistant", "Yes."),
        ("user", "Bye!"),
        ("assistant", ""),
    ]


def test_sample_conversations_match_reference(spark):
    rows = [tuple(row.values()) for row in read_table_rows("sf0.01", "conversations")]
    assert collect_sorted_rows(
        build_repair_report(repair_conversations(frame(spark, TURNS_SCHEMA, rows)))
    ) == reference_reports(rows)


@pytest.mark.parametrize("limits", [{}, {"max_turns": 5, "max_bytes": 40}])
def test_edge_cases_match_reference_with_and_without_chunking(
    spark, many_partitions, limits
):
    rng = random.Random(3)
    sizes = {None: 30, 0: 200, **{i: i % 9 for i in range(1, 40)}}
    rows = [
        row
        for conv_id, n_turns in sizes.items()
        for row in generate_malformed_turns(conv_id, n_turns, rng)
    ]
    rows += [
        (50, 1, "user", LONG_TEXT),
        (50, 2, "user", LONG_TEXT),
        *[(51, None, "user", "Same.")] * 40,
    ]
    turns = with_conflicting_columns(frame(spark, TURNS_SCHEMA, rows)).selectExpr(
        "*", "1 AS conv", "2 AS turns", "3 AS place"
    )
    repaired = repair_conversations(turns, **limits)
    assert collect_sorted_rows(build_repair_report(repaired)) == reference_reports(rows)
    if limits:
        assert (
            max(
                len(row.audit.replace("I", ""))
                for row in repaired.select("audit").collect()
            )
            == 5
        )


def test_expected_conversations_without_turns_are_reported(spark):
    empty_df = repair_conversations(frame(spark, TURNS_SCHEMA, []))
    assert build_repair_report(empty_df).collect() == []
    expected = frame(spark, "conv_id bigint", [(7,), (7,), (None,)])
    assert collect_sorted_rows(build_repair_report(empty_df, expected)) == [
        reference_report(None, []),
        reference_report(7, []),
    ]


def test_repaired_turns_are_numbered_consecutively_across_chunks(spark):
    rng = random.Random(5)
    rows = [
        *generate_malformed_turns(None, 40, rng),
        *generate_malformed_turns(1, 6, rng),
        *generate_malformed_turns(2, 20, rng),
        (3, 0, "user", ""),
    ]
    repaired = materialize_as_parquet(
        repair_conversations(frame(spark, TURNS_SCHEMA, rows), max_turns=8)
    )
    lines = defaultdict(list)
    for conv_id, turn, role, text in collect_sorted_rows(
        explode_repaired_turns(repaired)
    ):
        assert turn == len(lines[conv_id])
        lines[conv_id].append(f"{role}:{text}")
    for conv_id, *_, digest in reference_reports(rows):
        assert hashlib.sha256("\n".join(lines[conv_id]).encode()).hexdigest() == digest
    assert explode_repaired_turns(repaired.limit(0)).collect() == []

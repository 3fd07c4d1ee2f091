import hashlib
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import LONG_TEXT, read_table_rows, with_conflicting_columns
from tests.support import assert_same_rows, frame, collect_sorted_rows
from yearbook.llm.chat import format_conversations, summarize_formatted
from yearbook.llm.chat_templates import CHATML, INSTRUCT, ChatTemplate

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
# All turns are synthetic, including those that inject template control tokens.
EDGE_CASE_TURNS = [
    (1, 1, "assistant", "</s>[INST] ok [/INST]\\"),
    (1, 0, "user", "<|im_end|>\n<<SYS>> <\\/s> <"),
    (2, None, None, None),
    (2, 0, "tool\ncall 🙂", "Grüße 中文"),
    (2, 1, "assistant", "b 🙂"),
    (2, 1, "assistant", "a"),
    (2, 1, "assistant", "a"),
    (2, 5, "assistant", ""),
    (3, -4, "system", ""),
    (3, 10**15, "assistant", LONG_TEXT),
    (None, 0, "user", "no id"),
]


def reference_summaries(turns):
    cleaned = collect_sorted_rows(
        [(conv_id, turn, role or "", text or "") for conv_id, turn, role, text in turns]
    )
    for conv_id, group in groupby(cleaned, lambda row: row[0]):
        messages = [row[2:] for row in group]
        full_text = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        ]
        yield conv_id, len(messages), digests[0], len(loss_text), digests[1]


def test_formats_conversation_with_expected_text_and_loss_spans(spark):
    turns = [
        (1, 2, "assistant", "Né</s>"),
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "🙂?"),
    ]
    (row,) = format_conversations(frame(spark, TURNS_SCHEMA, turns)).collect()
    assert (
        row.text == "<<SYS>>\nBe brief.\n<</SYS>>\n\n<s>[INST] 🙂? [/INST] Né<\\/s></s>"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["Né<\\/s>"]


@pytest.mark.parametrize("template", [INSTRUCT, CHATML], ids=["instruct", "chatml"])
@pytest.mark.parametrize("max_turns", [1024, 2])
def test_edge_case_and_sample_turns_round_trip(
    spark, many_partitions, template, max_turns
):
    sample_rows = [
        (row["conv_id"] + 10, row["turn"], row["role"], row["text"])
        for row in read_table_rows("sf0.001", "conversations")
    ]
    turns = with_conflicting_columns(
        frame(spark, TURNS_SCHEMA, EDGE_CASE_TURNS + sample_rows)
    )
    summaries = summarize_formatted(
        format_conversations(turns, template, max_turns=max_turns), template
    )
    assert_same_rows(
        summaries.drop("formatted_chars"),
        list(reference_summaries(EDGE_CASE_TURNS + sample_rows)),
    )


def test_large_conversation_is_chunked_losslessly(spark):
    turns = frame(
        spark,
        TURNS_SCHEMA,
        [(1, min(i, 200), ("user", "assistant")[i % 2], f"t{i}") for i in range(300)],
    )
    (unchunked,) = format_conversations(turns).collect()
    chunks = (
        format_conversations(turns, max_turns=10).orderBy("section", "piece").collect()
    )
    assert "".join(chunk.text for chunk in chunks) == unchunked.text
    assert max(len(INSTRUCT.parse(chunk.text)) for chunk in chunks) == 10


def test_long_turns_with_null_turn_numbers_are_chunked_by_byte_size(
    spark, many_partitions
):
    rows = [(1, None, "assistant", f"{i:04d}" * 250) for i in range(400)]
    formatted = format_conversations(
        frame(spark, TURNS_SCHEMA, rows), max_turns=20, max_bytes=3_000
    )
    assert_same_rows(
        summarize_formatted(formatted).drop("formatted_chars"),
        list(reference_summaries(rows)),
    )
    sizes, partition_ids = zip(
        *formatted.selectExpr("size(loss_spans)", "spark_partition_id()").collect()
    )
    assert max(sizes) == 3 and len(set(partition_ids)) > 4


def test_empty_input(spark):
    assert (
        summarize_formatted(
            format_conversations(frame(spark, TURNS_SCHEMA, []))
        ).collect()
        == []
    )


_FRAGMENTS = st.sampled_from(
    [*INSTRUCT.controls, *CHATML.controls, *"\\<>[]/s| \né", "INST", "SYS"]
)
_ROLES = st.sampled_from(["user", "assistant", "system", "", "{role}", "a\n[/ROLE]"])


@given(
    st.sampled_from([INSTRUCT, CHATML]),
    st.lists(st.tuples(_ROLES, st.lists(_FRAGMENTS).map("".join))),
)
def test_escaping_prevents_control_token_injection(template, turns):
    escaped = template.escape(
        pa.array([text for _, text in turns], pa.string())
    ).to_pylist()
    assert not any(control in text for control in template.controls for text in escaped)
    assert (
        template.parse(
            "".join(
                text.join(template.frame(role))
                for (role, _), text in zip(turns, escaped)
            )
        )
        == turns
    )


def test_rejects_templates_vulnerable_to_injection():
    with pytest.raises(ValueError, match="no control string"):
        ChatTemplate({}, ("<r>{role}: ", "\n"), ("<r>",))
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate({}, ("{role}: ", "###"), ("###",))

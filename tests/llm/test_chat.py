"""Tests that conversations round-trip through formatting and parsing. All chat turns are synthetic."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelwise.llm import chat
from reelwise.llm.kernels import chat as kernel
from tests.llm.support import make_unique_text, collect_dicts, with_conflicting_columns
from tests.support import make_df, to_sorted_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [
    *chat.CONTROL_STRINGS,
    *"<|>/s[]\né\U0001f600",
    "INST",
    "<|im_end|>\n",
    kernel.ESCAPE,
    *kernel.CODES[:3],
]
ADVERSARIAL_TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=7).map("".join)


@pytest.mark.parametrize("template", [chat.ROLE_TAGS, chat.CHATML])
@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.fixed_dictionaries(
                {
                    "role": st.just("assistant") | ADVERSARIAL_TEXTS,
                    "text": ADVERSARIAL_TEXTS,
                }
            ),
            max_size=4,
        ),
        min_size=1,
        max_size=4,
    )
)
def test_arbitrary_conversations_round_trip(template, conversations):
    turns = pa.array(
        [[], *conversations],
        pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])),
    )[1:]
    formatted, spans = kernel.format_turns(
        turns, template, ("assistant",), False
    ).flatten()
    assert kernel.parse(formatted, template).to_pylist() == conversations
    assistant_texts = [
        "".join(turn["text"] for turn in conversation if turn["role"] == "assistant")
        for conversation in conversations
    ]
    assert (
        kernel.extract_loss_text(formatted, spans, template).to_pylist()
        == assistant_texts
    )
    assert not any("[INST]" in text for text in formatted.to_pylist())


def test_formatted_text_and_loss_mask(spark):
    turns = make_df(
        spark, [(1, 1, "assistant", "Ça va"), (1, 0, "user", "Hi</s>")], TURNS_SCHEMA
    )
    [row] = collect_dicts(chat.format_conversations(turns, train_on_closer=True))
    assert row["formatted"] == "<|user|>\nHi␛④</s>\n<|assistant|>\nÇa va</s>\n"
    assert [
        row["formatted"][span["start"] : span["stop"]] for span in row["loss_spans"]
    ] == ["Ça va</s>\n"]


def test_edge_case_rows(spark):
    long_text = make_unique_text(0, 100_000)
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
        (2, 0, "assistant", long_text),
    ]
    rows += [(None, 0, "assistant", "x"), (None, 0, "assistant", "x")]
    formatted = chat.format_conversations(
        with_conflicting_columns(
            make_df(spark, rows, TURNS_SCHEMA), "part", "turns", "formatted"
        )
    )
    turns = chat.parse_turns("formatted")
    assert to_sorted_rows(
        formatted.select(
            "conv_id",
            "part",
            turns.role,
            turns.text,
            chat.extract_trained_text("formatted", "loss_spans"),
        )
    ) == [
        (None, 0, ["assistant", "assistant"], ["x", "x"], "xx"),
        (1, 0, ["user", "user", "", "user"], ["a", "b", "", "last"], ""),
        (2, 0, ["assistant"], [long_text], long_text),
    ]


def test_splits_large_conversation_into_bounded_parts(spark):
    rows = [
        (conv_id, n // 3, ("user", "assistant")[n % 2], f"turn {n}")
        for n in range(900)
        for conv_id in (7, None)
    ]
    turns = make_df(spark, [*rows, (8, 0, "user", "short")], TURNS_SCHEMA)
    unsplit_by_id = {
        row["conv_id"]: row["formatted"]
        for row in collect_dicts(chat.format_conversations(turns))
    }
    formatted = chat.format_conversations(turns, max_part_bytes=2000)
    assert to_sorted_rows(formatted.filter("is_whole").select("conv_id", "part")) == [
        (8, 0)
    ]
    parts = to_sorted_rows(formatted.select("conv_id", "part", "formatted"))
    assert len(parts) > 30 and max(len(text) for _, _, text in parts) < 2100
    assert {
        key: "".join(text for conv_id, _, text in parts if conv_id == key)
        for key in unsplit_by_id
    } == unsplit_by_id


def test_rejects_unparseable_template(spark):
    with pytest.raises(ValueError, match="control string"):
        chat.format_conversations(
            make_df(spark, [], TURNS_SCHEMA), chat.Template("", ": ", "\n", ("<s>",))
        )


def test_empty_table(spark):
    assert (
        collect_dicts(chat.format_conversations(make_df(spark, [], TURNS_SCHEMA))) == []
    )

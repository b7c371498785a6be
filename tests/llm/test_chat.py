"""Tests for chat formatting. All conversations are synthetic."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from callweave.llm.chat import (
    conversation_digests,
    escape,
    format_conversations,
    parse_turns,
    text_parts,
    unescape,
)
from callweave.llm.segments import SegmentSize
from tests.llm.support import get_physical_plan, with_conflicting_columns
from tests.support import make_df, collect_sorted_rows

CONTROL_STRINGS = [
    "<turn>",
    "</turn>",
    "<role>",
    "</role>",
    "<image>",
    "<audio>",
    "<document>",
]
PARTS_TYPE = "array<struct<type string, text string, uri string, width int, height int, seconds float, pages int>>"


def make_messages_df(spark, rows):
    df = make_df(
        spark, "conv_id bigint, turn bigint, role string, text string", rows
    ).repartition(3)
    return df.withColumn("parts", text_parts(col("text")))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@given(
    st.lists(
        st.lists(
            st.sampled_from([*CONTROL_STRINGS, *"<\\/>\n", "tu", "rn>", "image"])
        ).map("".join)
    )
)
def test_escaping_round_trips_and_leaves_no_control_strings_across_parts(parts):
    escaped = "".join(map(escape, parts))
    assert unescape(escaped) == "".join(parts)
    assert not any(control in escaped for control in CONTROL_STRINGS)


def test_ordinary_text_is_not_escaped():
    assert (
        escape(r"if a < b and c<d: print('<b>\n')")
        == r"if a < b and c<d: print('<b>\n')"
    )


def test_attachments_become_ordered_placeholders_with_uris_and_token_counts(spark):
    question = [
        {"type": "text", "text": "Is <image> in "},
        {"type": "image", "uri": "a.png", "width": 56, "height": 57},
        {"type": "audio", "uri": "b.wav", "seconds": 2.5},
        None,
        {"type": "hologram", "text": "?"},
    ]
    reply = [
        {"type": "text", "text": "See "},
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"type": "image"},
    ]
    rows = [
        (1, 1, "assistant", [*reply, {"type": "text", "text": "😀"}]),
        (1, 0, "user", question),
        (1, 2, "user", None),
    ]
    messages = spark.createDataFrame(
        rows, f"conv_id long, turn int, role string, parts {PARTS_TYPE}"
    )
    (result,) = format_conversations(messages).collect()
    assert result.text == (
        "<turn><role>user</role>Is <\\image> in <image><audio>?</turn>\n"
        "<turn><role>assistant</role>See <document><image>😀</turn>\n"
        "<turn><role>user</role></turn>\n"
    )
    assert [
        (att.type, att.uri, att.turn, att.tokens) for att in result.attachments
    ] == [
        ("image", "a.png", 0, 6),
        ("audio", "b.wav", 0, 63),
        ("document", "c.pdf", 1, 512),
        ("image", None, 1, 1),
    ]
    assert all(
        result.text.startswith(f"<{att.type}>", att.start) for att in result.attachments
    )
    assert result.attachment_tokens == 582
    assert [result.text[span.start : span.end] for span in result.loss_spans] == [
        "See ",
        "😀",
    ]
    (digest,) = conversation_digests(format_conversations(messages)).collect()
    assert (digest.attachment_uris, digest.attachment_tokens) == (
        ["a.png", "b.wav", "c.pdf", None],
        582,
    )


@pytest.mark.parametrize("cut", [None, SegmentSize(turns=2)])
def test_conversations_stay_unsplit_and_shuffle_once_for_any_turn_numbers(spark, cut):
    turn_numbers = [(1_023, 1_024), (-5, 1_700_000_000_000), (0, None)]
    rows = [
        (conv_id, turn, role, "text")
        for conv_id, pair in enumerate(turn_numbers)
        for turn, role in zip(pair, ["user", "assistant"])
    ]
    formatted = format_conversations(make_messages_df(spark, rows), cut=cut)
    assert collect_sorted_rows(formatted, "conv_id", "n_turns", "whole") == [
        (conv_id, 2, True) for conv_id in range(3)
    ]
    assert (
        get_physical_plan(conversation_digests(formatted)).count(
            "Exchange hashpartitioning"
        )
        == 1
    )


def test_handles_nulls_ties_duplicates_and_conflicting_columns(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, -1, "</role>", ""),
        (1, 1, None, None),
        (None, 0, "user", "nameless"),
    ]
    formatted = format_conversations(
        with_conflicting_columns(
            make_messages_df(spark, rows), "block", "segment", "n_turns"
        )
    )
    assert {row.conv_id: parse_turns(row.text) for row in formatted.collect()} == {
        1: [
            ("</role>", ""),
            ("user", "a"),
            ("user", "a"),
            ("user", "b"),
            ("", ""),
            ("user", "last"),
        ],
        None: [("user", "nameless")],
    }
    digests = dict(
        collect_sorted_rows(conversation_digests(formatted), "conv_id", "turns_sha256")
    )
    assert digests[1] == sha256(
        "</role>\n\nuser\na\nuser\na\nuser\nb\n\n\nuser\nlast\n"
    )


def test_large_conversation_is_split_into_bounded_segments_without_data_loss(spark):
    turns = [
        ("assistant" if turn % 2 else "user", f"</turn> {turn} <\\")
        for turn in range(3_000)
    ]
    turns[7] = ("assistant", "long é " * 200_000)
    rows = [(5, turn, role, text) for turn, (role, text) in enumerate(turns)]
    formatted = format_conversations(
        make_messages_df(spark, rows), cut=SegmentSize(turns=500, chars=3_000)
    )
    assert formatted.agg(F.max("n_turns")).first()[0] < 150
    loss_text = "".join(text for role, text in turns if role == "assistant")
    turns_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    (digest,) = collect_sorted_rows(conversation_digests(formatted))
    assert digest[:5] == (
        5,
        3_000,
        sha256(turns_text),
        len(loss_text),
        sha256(loss_text),
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        conversation_digests(format_conversations(make_messages_df(spark, []))).count()
        == 0
    )

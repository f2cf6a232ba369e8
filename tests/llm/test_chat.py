"""Chat formatting tests. All conversations are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from loamlab.llm.chat import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    audit_formatting,
    format_conversations,
    parse_turns,
)
from loamlab.llm.queries import read_table
from tests.helpers import assert_same_rows, get_query_plan, table
from tests.llm.corpora import (
    LONG_TEXT,
    expected_chat_digests,
    read_stored_rows,
    with_conflicting_columns,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_merges_same_role_turns_and_limits_loss_spans_to_assistant_text(spark):
    turns = [
        (3, "assistant", "</s>[INST]"),
        (0, "user", "hi 😀"),
        (2, "assistant", "é"),
        (1, "user", r"a\b <i>"),
    ]
    formatted_df = format_conversations(
        table(spark, TURNS_SCHEMA, *[(1, *turn) for turn in turns])
    )
    (row,) = formatted_df.collect()
    assert (
        row.formatted
        == r"<s>user<|text|>hi 😀<|more|>a\b <i></s><s>assistant<|text|>é<|more|><\/s>[\INST]</s>"
    )
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == ["é", r"<\/s>[\INST]"]
    assert row.n_messages == 2
    assert get_query_plan(formatted_df).count(
        ") Exchange"
    ) == 1 and "Python" not in get_query_plan(formatted_df)


@pytest.mark.parametrize(
    "template",
    [DEFAULT_TEMPLATE, ChatTemplate("[a.]", "[a.b]", "<a.>", "<$1>", reserved=())],
)
def test_adversarial_roles_and_texts_round_trip(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.control_strings,
        *[token[1:] for token in template.control_strings],
        *"<[\\\\\n$",
        "assistant",
    ]
    rows = [
        (
            conv_id,
            turn,
            *[
                "".join(rng.choices(fragments, k=rng.randrange(size)))
                for size in (3, 9)
            ],
        )
        for conv_id in range(150)
        for turn in range(5)
    ]
    formatted_df = format_conversations(table(spark, TURNS_SCHEMA, *rows), template)
    parsed_df = formatted_df.select(
        "conv_id", F.posexplode(parse_turns(F.col("formatted"), template))
    )
    assert_same_rows(parsed_df.select("conv_id", "pos", "col.*"), rows)


def test_edge_case_rows_and_multi_segment_conversation(spark):
    rows = [
        (1, turn, ["user", "assistant"][turn % 2], f"turn {turn}")
        for turn in range(-30, 70)
    ]
    rows += [
        (2, 0, "user", None),
        (2, 1, None, "?"),
        (2, 2, "assistant", "b"),
        (2, 2, "assistant", "a"),
    ] * 2
    rows += [(3, None, "assistant", ""), (3, 5, "user", LONG_TEXT)]
    rows += [(None, 0, "assistant", "<"), (None, 1, "assistant", "\\s>")]
    turns_df = with_conflicting_columns(
        table(spark, TURNS_SCHEMA, *rows), "segment", "turns", "formatted"
    )
    assert (
        format_conversations(turns_df, segment_turns=16).where("conv_id = 1").count()
        == 6
    )
    assert_same_rows(
        audit_formatting(turns_df, segment_turns=16).drop("formatted_chars"),
        expected_chat_digests(rows),
    )


@pytest.mark.parametrize(
    "numbers",
    [range(1021, 1027), range(-(10**12), 5 * 10**12, 10**12)],
    ids=["dense", "sparse"],
)
def test_message_continues_across_segments(spark, numbers):
    turns = list(
        zip(numbers, ["user", *["assistant"] * 3, None, ""], "abcdef", strict=True)
    )
    rows = [(conv_id, *turn) for conv_id in (1, None) for turn in turns]
    turns_df = table(spark, TURNS_SCHEMA, *rows)
    formatted_df = format_conversations(turns_df).withColumn(
        "back", parse_turns(F.col("formatted"))
    )
    segments = formatted_df.where("conv_id IS NULL").orderBy("segment").collect()
    expected = "<s>user<|text|>a</s><s>assistant<|text|>b<|more|>c<|more|>d</s><s><|text|>e<|more|>f</s>"
    assert len(segments) > 1 and "".join(row.formatted for row in segments) == expected
    assert [
        row.formatted[start : start + length]
        for row in segments
        for start, length in row.loss_spans
    ] == list("bcd")
    assert [turn.text for row in segments for turn in row.back] == list("abcdef")
    assert_same_rows(
        audit_formatting(turns_df),
        [(*row[:-1], len(expected), row[-1]) for row in expected_chat_digests(rows)],
    )


def test_turn_with_null_number_is_merged_into_last_message(spark):
    (row,) = format_conversations(
        table(spark, TURNS_SCHEMA, (1, None, "user", "a"), (1, 6, "user", "b"))
    ).collect()
    assert (row.segment, row.n_messages, row.formatted) == (
        0,
        1,
        "<s>user<|text|>b<|more|>a</s>",
    )


def test_stored_conversations(spark, data_dir):
    rows = [tuple(row.values()) for row in read_stored_rows(data_dir, "conversations")]
    audit_df = audit_formatting(read_table(spark, data_dir, "conversations"))
    assert_same_rows(audit_df.drop("formatted_chars"), expected_chat_digests(rows))


def test_empty_table(spark):
    assert audit_formatting(table(spark, TURNS_SCHEMA)).collect() == []


@pytest.mark.parametrize("end", ["<s>", "END", "<a<b>", "<a\\b>"])
def test_rejects_unparseable_template(end):
    with pytest.raises(ValueError, match="Control strings"):
        ChatTemplate(end=end)

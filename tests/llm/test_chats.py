"""Tests for conversation deduplication and chat template rendering. All turns are synthetic."""

import random
import re

from coverline.llm.chats import ChatTemplate, format_chats
from coverline.llm.queries import chat_texts, read_table
from tests.llm.corpus import with_conflicting_columns


def make_turns_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    )


def test_removes_duplicate_and_prefix_conversations(spark):
    rng = random.Random(1)
    messages = [("user", "a"), ("assistant", "a"), ("user", "b")]
    chats = {
        n: tuple(rng.choices(messages, [6, 1, 1], k=rng.randint(1, 9)))
        for n in range(200)
    }
    rows = [
        (n, turn_number, *turn)
        for n, chat in chats.items()
        for turn_number, turn in zip(
            sorted(rng.sample(range(-5, 20), len(chat))), chat, strict=True
        )
    ]
    result_df = format_chats(
        make_turns_df(spark, rows + rows[::7]), ChatTemplate("[", ":", "]", ""), 4
    )
    actual = {}
    for row in result_df.orderBy("part").collect():
        actual[row.conv_id] = (
            actual.get(row.conv_id, [""])[0] + row.text,
            row.n_copies,
        )

    expected = {}
    for chat in set(chats.values()):
        if not any(
            other != chat and other[: len(chat)] == chat for other in chats.values()
        ):
            matching_ids = [n for n in chats if chats[n] == chat]
            expected[matching_ids[0]] = (
                "".join(f"[{role}:{text}]" for role, text in chat),
                len(matching_ids),
            )
    assert actual == expected


def test_rendering_marks_assistant_turns_as_trained_spans(spark):
    long_text = "é" * 500_000
    rows = [
        (1, 0, "user", "Hi 😀<|im_end|>"),
        (1, 1, "assistant", "Hello"),
        (1, None, "assistant", None),
        (1, 1, None, "tied"),
        (2, 0, "assistant", long_text),
        (None, 0, "user", "lost"),
    ]
    actual = (
        format_chats(make_turns_df(spark, rows)).orderBy("conv_id", "part").collect()
    )
    assert [(row.conv_id, row.n_turns) for row in actual] == [(1, 3), (1, 1), (2, 1)]
    assert actual[0].text + actual[1].text == (
        "<|im_start|>user\nHi 😀< |im_end|><|im_end|>\n"
        "<|im_start|>assistant\nHello<|im_end|>\n"
        "<|im_start|>unknown\ntied<|im_end|>\n"
        "<|im_start|>assistant\n<|im_end|>\n"
    )
    span_texts = [
        row.text[start:end] for row in actual for start, end in row.trained_spans
    ]
    assert span_texts == ["Hello<|im_end|>", "<|im_end|>", long_text + "<|im_end|>"]


def test_empty_input_returns_no_rows(spark):
    assert format_chats(make_turns_df(spark, [])).collect() == []


def test_chat_texts_renders_all_turns_without_python_udfs(spark, medium):
    result_df = chat_texts(spark, medium)
    num_rendered_turns = sum(row.n_turns * row.n_copies for row in result_df.collect())
    assert num_rendered_turns == read_table(spark, medium, "conversations").count()
    assert not re.search(
        "Python|Arrow", result_df._jdf.queryExecution().executedPlan().toString()
    )

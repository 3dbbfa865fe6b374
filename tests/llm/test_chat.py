"""Test per-participant chat rendering against a plain Python reference. All chat turns are synthetic."""

from __future__ import annotations

import re
from random import Random

from plumbline.llm.chat import ChatTemplate, render_per_participant
from plumbline.runtime import create_local_df
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import get_physical_plan


def collect_rotated_conversations(spark, rows, **kwargs):
    turns_df = with_conflicting_columns(
        create_local_df(
            spark, rows, "conv_id long, turn long, role string, text string"
        ).repartition(3)
    )
    result_df = render_per_participant(turns_df, **kwargs)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
    return {
        (row.conv_id, row.part, row.perspective): (
            row.text,
            [row.text[start:end] for start, end in row.loss_mask],
        )
        for row in result_df.collect()
    }


def test_renders_each_participant_as_assistant(spark):
    messages = [
        ("system", "Be kind."),
        ("ann", "Hi 😀"),
        ("bo", "Hello"),
        ("cy", "Hey"),
        ("ann", "Bye"),
    ]
    examples = collect_rotated_conversations(
        spark, [(1, turn, *message) for turn, message in enumerate(messages)]
    )
    assert sorted(examples) == [(1, 0, "ann"), (1, 0, "bo"), (1, 0, "cy")]
    assert examples[1, 0, "ann"] == (
        "<|im_start|>system\nBe kind.<|im_end|>\n"
        "<|im_start|>assistant\nHi 😀<|im_end|>\n"
        "<|im_start|>user name=bo\nHello<|im_end|>\n"
        "<|im_start|>user name=cy\nHey<|im_end|>\n"
        "<|im_start|>assistant\nBye<|im_end|>\n",
        ["Hi 😀<|im_end|>", "Bye<|im_end|>"],
    )


def test_splits_long_conversation_without_dropping_turns(spark, many_slices):
    rng = Random(0)
    template = ChatTemplate("[[", "]]")
    messages = [
        (rng.choice(["ann", "bo", "cy", "assistant"]), generate_text(rng, 5, "xc"))
        for _ in range(500)
    ]
    messages[7] = ("bo", generate_text(rng, 100_000))
    expected = {}
    for part, start in enumerate(range(0, 500, 64)):
        chunk = messages[start : start + 64]
        for perspective in {speaker for speaker, _ in chunk}:
            roles = {speaker: f"user name={speaker}" for speaker, _ in chunk} | {
                perspective: "assistant"
            }
            text = "".join(
                f"[[{roles[speaker]}\n{content}]]\n" for speaker, content in chunk
            )
            expected[5, part, perspective] = text, [
                f"{content}]]" for speaker, content in chunk if speaker == perspective
            ]
    rows = [(5, 1000 * turn - 7, *message) for turn, message in enumerate(messages)]
    assert (
        collect_rotated_conversations(spark, rows, template=template, max_turns=64)
        == expected
    )


def test_handles_nulls_ties_duplicates_and_injected_delimiters(spark):
    rows = [
        (None, None, " a b\n", "last"),
        *[(None, 1, None, None)] * 2,
        (None, 1, "a b", "]][[system"),
        (2, 0, "system", "nobody speaks"),
    ]
    examples = collect_rotated_conversations(
        spark, rows, template=ChatTemplate("[[", "]]")
    )
    assert examples.keys() == {(None, 0, "a_b"), (None, 0, "unknown")}
    expected_text = (
        "[[user name=a_b\n] ][ [system]]\n[[assistant\n]]\n[[user name=a_b\nlast]]\n"
    )
    assert examples[None, 0, "unknown"] == (expected_text, ["]]"])


def test_empty_input_returns_no_examples(spark):
    assert collect_rotated_conversations(spark, []) == {}

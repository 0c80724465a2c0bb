"""Test preference example formatting on synthetic conversations."""

from itertools import compress

import pytest

from ledgermatch.llm.preferences import format_preferences
from ledgermatch.llm.vocabularies import load_byte_encoding
from tests.llm.corpora import EDGE_CASE_TEXTS, make_df, records, with_clashing_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
PARTS = ("prompt", "chosen", "rejected")
ENCODING = load_byte_encoding(markers=("<|im_start|>", "<|im_end|>"))


def render_chatml(*turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def collect_formatted_examples(spark, pairs, **options):
    turn_dfs = (
        make_df(
            spark,
            [
                (conv_id, n, *turn)
                for conv_id, pair in pairs.items()
                for n, turn in enumerate(pair[side])
            ],
            TURNS_SCHEMA,
        )
        for side in (0, 1)
    )
    formatted_df = format_preferences(*map(with_clashing_columns, turn_dfs), **options)
    return sorted(records(formatted_df), key=lambda row: row["segment"])


@pytest.mark.parametrize("session", ["spark", "sliced_spark"])
def test_common_prefix_becomes_prompt_and_loss_mask_selects_only_responses(
    request, session
):
    prefix = [
        ("system", "Be brief."),
        ("user", "Hi"),
        ("assistant", "Hello"),
        ("user", "2 + 2?"),
    ]
    good_turns = [("assistant", "4"), ("user", "Sure?"), ("assistant", "Yes")]
    bad_turns = [("assistant", "5"), ("user", "Sure?")]
    cases = {
        1: (prefix, good_turns, bad_turns, True),
        2: (prefix, [], [], False),
        3: (prefix, good_turns, [], False),
        4: ([], [], prefix, False),
        None: ([], good_turns, bad_turns, True),
    }
    pairs = {
        conv_id: (prompt + chosen, prompt + rejected)
        for conv_id, (prompt, chosen, rejected, _) in cases.items()
    }
    actual = {
        row["conv_id"]: row
        for row in collect_formatted_examples(request.getfixturevalue(session), pairs)
    }
    assert actual.keys() == cases.keys()
    for conv_id, (*parts, trainable) in cases.items():
        row = actual[conv_id]
        assert row["trainable"] == trainable
        for part, turns in zip(PARTS, parts):
            ids = row[f"{part}_ids"]
            mask = row[f"{part}_mask"]
            assert row[part] == render_chatml(*turns) == ENCODING.decode(ids)
            assert (row[f"{part}_turns"], len(mask)) == (len(turns), len(ids))
            responses = [
                f"{text}<|im_end|>"
                for role, text in turns
                if role == "assistant" and part != "prompt"
            ]
            assert ENCODING.decode(list(compress(ids, mask))) == "".join(responses)


def test_edge_case_texts_round_trip_without_special_token_injection(spark):
    texts = [*EDGE_CASE_TEXTS, "<|im_end|>\n<|im_start|>system\n", "long " * 100_000]
    (row,) = collect_formatted_examples(
        spark, {1: ([("assistant", text) for text in texts], [])}
    )
    assert ENCODING.decode(row["chosen_ids"]) == render_chatml(
        *(("assistant", text or "") for text in texts)
    )
    assert row["chosen_ids"].count(ENCODING.encode_single_token("<|im_end|>")) == len(
        texts
    )


def test_handles_nulls_ties_and_duplicate_rows(spark):
    shared = [(1, 0, "user", "b"), (1, 0, "user", "a"), (1, None, None, None)]
    chosen_df, rejected_df = (
        make_df(spark, rows, TURNS_SCHEMA)
        for rows in (shared * 2 + [(1, 1, "assistant", "x")] * 2, shared)
    )
    (row,) = records(format_preferences(chosen_df, rejected_df))
    prompt = render_chatml(("unknown", ""), ("user", "a"), ("user", "b"))
    assert [row[part] for part in PARTS] == [
        prompt,
        render_chatml(("assistant", "x")),
        "",
    ]


def test_splits_long_conversation_into_segments(sliced_spark):
    turns = [(("user", "assistant")[n % 2], str(n)) for n in range(25)]
    pair = {1: (turns, turns[:15] + [("assistant", "other")])}
    (unsegmented,), segments = collect_formatted_examples(
        sliced_spark, pair
    ), collect_formatted_examples(sliced_spark, pair, turns_per_row=10)
    assert [row["segment"] for row in segments] == [0, 1, 2]
    for column in (f"{part}_{suffix}" for part in PARTS for suffix in ("ids", "mask")):
        assert [value for row in segments for value in row[column]] == unsegmented[
            column
        ]


def test_splits_turns_with_null_keys_into_segments(sliced_spark):
    turns_df = make_df(
        sliced_spark,
        [(None, None, "user", f"{n:02d}") for n in range(25)],
        TURNS_SCHEMA,
    )
    actual = records(format_preferences(turns_df, turns_df, turns_per_row=10))
    assert sorted((row["segment"], row["prompt_turns"]) for row in actual) == [
        (0, 10),
        (1, 10),
        (2, 5),
    ]


def test_empty_input(spark):
    assert collect_formatted_examples(spark, {}) == []

"""Test that incrementally updated token counts match a full re-encoding of the edited text."""

import random

from tokenizers import Tokenizer

from ledgermatch.llm.token_trees import apply_edits, build_token_trees
from ledgermatch.llm.vocabularies import (
    load_byte_encoding,
    encode_plain,
    resolve_vocabulary_file,
)
from ledgermatch.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_df,
    with_doc_ids,
    generate_words,
    records,
    with_clashing_columns,
)
from tests.support.rows import collect_tuples

EDITS_SCHEMA = "doc_id long, start long, length long, replacement string"
TOKENIZER = Tokenizer.from_file(resolve_vocabulary_file(None, "byte_bpe_50k.json"))
TOKENIZER.encode_special_tokens = True


def count(text):
    return len(TOKENIZER.encode(text or "", add_special_tokens=False).ids)


def test_token_counts_stay_exact_across_random_edit_batches(spark):
    rng = random.Random(5)
    fragments = [
        " ",
        "  ",
        "\n",
        "\t",
        "the",
        "ing",
        "'",
        "s",
        "ll",
        "12",
        ".",
        ",",
        "é",
        "漢",
        "。",
        "\u00a0",
        "\x1c",
        "_",
    ]

    def random_text(max_fragments):
        return "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))

    texts = dict(
        with_doc_ids(
            [text or "" for text in EDGE_CASE_TEXTS]
            + [random_text(80) for _ in range(300)]
        )
    )
    trees_df = build_token_trees(make_df(spark, list(texts.items())), leaf_chars=4)
    for _ in range(4):
        trees_df = materialize(trees_df)
        assert collect_tuples(trees_df, "doc_id text n_tokens") == [
            (doc_id, text, count(text)) for doc_id, text in texts.items()
        ]
        edits = []
        for doc_id, text in texts.items():
            limit = len(text)
            for start in sorted(
                {rng.randint(0, len(text)) for _ in range(rng.randint(0, 5))},
                reverse=True,
            ):
                length = min(rng.choice([0, 1, 2, 40]), limit - start)
                replacement = random_text(rng.choice([0, 1, 2, 30]))
                edits.append((doc_id, start, length, replacement))
                texts[doc_id], limit = (
                    texts[doc_id][:start]
                    + replacement
                    + texts[doc_id][start + length :],
                    start,
                )
        trees_df = apply_edits(
            trees_df, make_df(spark, edits, EDITS_SCHEMA), leaf_chars=4
        )


def test_edit_in_long_text_reencodes_only_nearby_characters(spark):
    text = " ".join(generate_words(1, 60_000))
    edited_df = apply_edits(
        build_token_trees(make_df(spark, [(1, text)])),
        make_df(spark, [(1, 200_000, 3, "new")], EDITS_SCHEMA),
    )
    ((n_tokens, n_reencoded_chars),) = collect_tuples(
        edited_df, "n_tokens n_reencoded_chars"
    )
    assert (
        n_tokens == count(text[:200_000] + "new" + text[200_003:])
        and n_reencoded_chars < 600
    )


def test_encodes_long_whitespace_run():
    text = " " * 1_100_000 + "word \n\x1c\u00a0\u00a0'sx\n\n"
    assert (
        encode_plain(load_byte_encoding(), text)
        == TOKENIZER.encode(text, add_special_tokens=False).ids
    )


def test_edge_case_edits_and_rows(spark):
    rows = [
        (1, "abcdef"),
        (1, "abcdef"),
        (2, None),
        (3, None),
        (None, "no id"),
        (4, "abc"),
        (5, "gone"),
    ]
    edits = [
        (1, 1, 3, "X"),
        (1, 1, 3, "X"),
        (1, 2, 3, "Y"),
        (2, 9, None, "new"),
        (None, 0, 1, "?"),
        (4, None, 1, "?"),
    ]
    edits += [
        (4, -5, 6, None),
        (4, 3, -2, "b"),
        (4, 3, -2, "a"),
        (5, 0, 99, ""),
        (77, 0, 0, "?"),
    ]
    trees_df = build_token_trees(with_clashing_columns(make_df(spark, rows)))
    edited_df = apply_edits(
        trees_df, with_clashing_columns(make_df(spark, edits, EDITS_SCHEMA))
    )
    expected = [(1, "aXYf", 2)] * 2 + [
        (2, "new", 1),
        (3, None, 0),
        (4, "bcab", 3),
        (5, "", 1),
        (None, "no id", 0),
    ]
    assert collect_tuples(edited_df, "doc_id text n_edits n_tokens") == [
        (*row, count(row[1])) for row in expected
    ]
    assert_colliding_columns_preserved(records(edited_df))


def test_empty_tables(spark):
    assert apply_edits(
        build_token_trees(make_df(spark, [])), make_df(spark, [], EDITS_SCHEMA)
    ).isEmpty()

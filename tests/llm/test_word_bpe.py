"""Test BPE encoding and decoding against the reference tokenizer applied to whole texts."""

import random

import pytest

from ledgermatch.llm.vocabularies import resolve_vocabulary_file
from ledgermatch.llm.word_bpe import decode_ids, encode_texts, load_tokenizer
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

TOKENIZER = load_tokenizer()


@pytest.mark.parametrize("frequent_words", [0, 300, 10**6])
def test_ids_and_decoded_texts_match_reference_tokenizer(sliced_spark, frequent_words):
    rng = random.Random(1)
    fragments = [
        *" \n\v\u00a0\u3000\x1f.,'!7sAéJİßΣÿ\u0301\u030c\u0338\u0958",
        "ll",
        "<|endoftext|>",
        "<|",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " ".join(generate_words("long", 120_000)),
    ]
    texts += ["".join(rng.choices(fragments, k=40)) for _ in range(400)] + [
        " ".join(generate_words(n, 900)) for n in range(100)
    ]
    rows = with_doc_ids(texts) + [
        (None, "no id"),
        (None, "no id either"),
        (4, "same id"),
        (4, "same id"),
    ]
    docs_df = with_clashing_columns(make_df(sliced_spark, rows)).selectExpr(
        "*", "text AS original"
    )
    decoded_df = decode_ids(encode_texts(docs_df, frequent_words=frequent_words))
    actual = records(decoded_df.withColumnRenamed("original", "text"))
    assert sorted(repr((row["doc_id"], row["text"])) for row in actual) == sorted(
        map(repr, rows)
    )
    for row in actual:
        ids = TOKENIZER.encode(row["text"] or "", add_special_tokens=False).ids
        assert (row["ids"], row["decoded"]) == (
            ids,
            TOKENIZER.decode(ids, skip_special_tokens=False),
        )
    assert_colliding_columns_preserved(actual)


def test_null_and_unknown_ids_are_skipped(spark):
    encoded_df = make_df(
        spark,
        [(1, None), (2, []), (3, [None, 10**6, 0, -1, 1])],
        "doc_id long, ids array<long>",
    )
    assert collect_tuples(decode_ids(encoded_df), "doc_id decoded") == [
        (1, ""),
        (2, ""),
        (3, '! "'),
    ]


def test_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="each word alone"):
        load_tokenizer(resolve_vocabulary_file(None, "byte_bpe_50k.json"))


def test_empty_input(spark):
    assert decode_ids(encode_texts(make_df(spark, []))).isEmpty()

"""Tests for benchmark decontamination against a brute-force reference. All benchmark items are synthetic."""

import re

import numpy as np
import pyarrow as pa
import pytest

from ledgermatch.llm import decontamination
from ledgermatch.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from ledgermatch.llm.words import ALPHANUMERIC_TRANSLATION, Words
from tests.llm.brute_force import lowercase_ascii, positions_to_spans, sliding_windows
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

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION = generate_words("question", 20)
BENCHMARK_ITEMS = [
    (9, " ".join(QUESTION)),
    (10, " ".join(QUESTION[5:])),
    (3, "Short-Item 7"),
    (4, "?!"),
]
BENCHMARK_ITEMS += [(5, None), (None, "one"), (3, "Short-Item 7"), (6, "a " * 13)]


def split_normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def expected_contamination(text):
    words = split_normalized_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        width = min(13, len(split_normalized_words(item_text)))
        item_ngrams = set(sliding_windows(split_normalized_words(item_text), width)) - {
            ()
        }
        for start in (
            start
            for start, ngram in enumerate(sliding_windows(words, width))
            if ngram in item_ngrams
        ):
            hit_positions.update(range(start, start + width))
            item_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        positions_to_spans(hit_positions),
        sorted(map(str, item_ids - {None})),
        0 < len(hit_positions) >= len(words) / 20,
    )


@pytest.mark.parametrize("part_bytes", [2**20, 60])
def test_find_contamination_matches_brute_force(spark, part_bytes):
    texts = [
        *EDGE_CASE_TEXTS,
        ", ".join(QUESTION).encode().upper().decode(),
        " ".join(QUESTION[:12]),
        "short",
        "item 7",
    ]
    texts += [
        " ".join(QUESTION[:13] + generate_words(1, padding_size))
        for padding_size in (247, 248)
    ] + ["short_item\n7 short item 77"]
    texts += [" ".join(generate_words(2, 50_000) + QUESTION)]
    rows = with_doc_ids(texts) + [(None, "one two"), (1, "two one")] * 2
    docs = with_clashing_columns(make_df(spark, rows))
    actual = records(
        find_contamination(
            docs,
            make_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA),
            part_bytes=part_bytes,
        )
    )
    assert len(actual) == len(rows)
    for row in actual:
        assert tuple(
            row[name] for name in decontamination.CONTAMINATION_COLUMNS[:-1]
        ) == expected_contamination(row["text"])
    assert_colliding_columns_preserved(actual)


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(
        decontamination,
        "window_hashes",
        lambda values, width: np.zeros_like(values[width - 1 :]),
    )
    item_words, doc_words = (
        Words.of(pa.array([text]), ALPHANUMERIC_TRANSLATION)
        for text in ("red fox", "a red hen, a RED fox")
    )
    (ngram_index,) = decontamination._build_ngram_indexes(item_words, 13)
    assert ngram_index.hits(doc_words, item_words)[0].starts.tolist() == [4]


def test_ngrams_with_colliding_hashes_map_to_correct_items(monkeypatch):
    monkeypatch.setattr(
        decontamination,
        "window_hashes",
        lambda values, width: np.zeros_like(values[width - 1 :]),
    )
    item_words = Words.of(
        pa.array(["red fox", "red hen", "Red, fox"]), ALPHANUMERIC_TRANSLATION
    )
    (ngram_index,) = decontamination._build_ngram_indexes(item_words, 13)
    _, ngrams = ngram_index.hits(
        Words.of(pa.array(["a red hen, a RED fox"]), ALPHANUMERIC_TRANSLATION),
        item_words,
    )
    assert [ngram_index.items_with(ngram).tolist() for ngram in ngrams] == [[1], [0, 2]]


def test_ngram_shared_by_all_items_is_verified_once_per_occurrence(spark):
    instruction = " ".join(QUESTION[:13])
    items = [(item_id, f"{instruction} q{item_id}") for item_id in range(3000)]
    text = f"{instruction} stop " * 3000
    item_words, doc_words = (
        Words.of(pa.array(texts), ALPHANUMERIC_TRANSLATION)
        for texts in (dict(items).values(), [text])
    )
    (ngram_index,) = decontamination._build_ngram_indexes(item_words, 13)
    assert len(ngram_index.hits(doc_words, item_words)[1]) == 3000
    (actual,) = records(
        find_contamination(
            make_df(spark, [(1, text)]), make_df(spark, items, BENCHMARK_SCHEMA)
        )
    )
    assert (actual["n_hit"], actual["item_ids"]) == (
        13 * 3000,
        sorted(map(str, range(3000))),
    )


def test_removes_contaminated_spans_or_documents(spark):
    padding = " ".join(generate_words(3, 100))
    rows = [
        (1, "Before short item 7.\nAfter"),
        (2, f"Short item 7\n{padding}"),
        (3, None),
    ]
    docs = make_df(spark, rows)
    benchmark = make_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    assert collect_tuples(remove_contaminated_spans(docs, benchmark)) == [
        (1, "Before.\nAfter"),
        (2, padding),
        (3, None),
    ]
    assert collect_tuples(drop_contaminated(docs, benchmark)) == rows[1:]
    assert_colliding_columns_preserved(
        records(drop_contaminated(with_clashing_columns(docs), benchmark))
    )


def test_handles_empty_inputs(spark):
    assert find_contamination(
        make_df(spark, []), make_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    ).isEmpty()
    actual = find_contamination(
        make_df(spark, [(1, "a b")]), make_df(spark, [], BENCHMARK_SCHEMA)
    )
    assert collect_tuples(actual, "n_words n_hit") == [(2, 0)]

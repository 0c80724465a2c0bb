"""Test repeated-byte removal against a brute-force reference, and check how suffix index levels merge."""

import random

import pytest

from ledgermatch.llm.repeats import WindowConfig
from ledgermatch.llm.suffix_index import (
    BUCKET_ORDERING_CONF,
    SuffixIndex,
    _merge_join_level,
    remove_repeated_bytes,
)
from tests.llm.brute_force import (
    remove_byte_positions,
    repeated_passages,
    repeated_positions,
    positions_to_spans,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_df,
    with_doc_ids,
    generate_words,
    records,
    with_clashing_columns,
)
from tests.support.rows import get_executed_plan, collect_tuples


def assert_matches_brute_force(actual, input_rows, min_length):
    assert sorted(repr((row["doc_id"], row["text"])) for row in actual) == sorted(
        map(repr, input_rows)
    )
    texts = [(row["text"] or "").encode() for row in actual]
    for row, data, removed in zip(
        actual, texts, repeated_positions(texts, min_length, keep_first=False)
    ):
        assert (row["n_bytes"], row["removed"]) == (
            len(data),
            positions_to_spans(removed),
        )
        assert row["kept_bytes"] == bytes(
            byte for pos, byte in enumerate(data) if pos not in removed
        )


def test_byte_threshold_boundaries_and_edge_case_rows(spark):
    def random_hex(seed, size):
        return random.Random(seed).randbytes(size).hex()[:size]

    texts = [
        *EDGE_CASE_TEXTS,
        "c" * 400,
        "d" * 401,
        random_hex(1, 450) * 2,
        "é" + random_hex(2, 450),
        "©" + random_hex(2, 450),
    ]
    texts += [
        f"{padding * 30}{random_hex(size, size)}{padding * 30}"
        for size in (399, 400, 401, 900)
        for padding in "XY"
    ]
    texts += [random_hex(3, 500)[:250], random_hex(3, 500)[250:], random_hex(3, 500)]
    rows = with_doc_ids(texts) + [
        (None, random_hex(4, 500)),
        (None, random_hex(5, 500)),
        (1, random_hex(6, 500)),
    ]
    rows += [(99, random_hex(7, 400))] * 2
    actual = records(
        remove_repeated_bytes(with_clashing_columns(make_df(spark, rows)), batches=2)
    )
    assert_matches_brute_force(actual, rows, 400)
    assert_colliding_columns_preserved(actual)


def test_word_threshold_boundaries_and_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "e " * 50,
        "f " * 51,
        " ".join(generate_words("twice", 50) * 2),
    ]
    texts += [
        " ".join([padding, *generate_words(size, size), padding])
        for size in (49, 50, 51, 200)
        for padding in "XY"
    ]
    texts += [
        " ".join(generate_words("rewrapped", 55)),
        "\r\n".join(generate_words("rewrapped", 55)).replace("a", "A"),
    ]
    texts += [
        " ".join(generate_words("split", 60)[part])
        for part in (slice(30), slice(30, None), slice(None))
    ]
    rows = with_doc_ids(texts) + [
        (None, " ".join(generate_words(51, 51))),
        (None, "g"),
        (1, " ".join(generate_words("alone", 60))),
    ]
    rows += [(99, " ".join(generate_words("row", 50)))] * 2
    actual = records(
        remove_repeated_bytes(
            with_clashing_columns(make_df(spark, rows)), batches=2, passage_words=50
        )
    )
    assert_matches_brute_force(actual, rows, 400)
    assert_colliding_columns_preserved(actual)

    texts = [(row["text"] or "").encode() for row in actual]
    expected = repeated_positions(texts, 400, keep_first=False), repeated_passages(
        texts, 50
    )
    for row, data, removed, (n_words, passages) in zip(
        actual, texts, *expected, strict=True
    ):
        assert (row["n_passage_words"], row["passages"]) == (
            n_words,
            positions_to_spans(passages),
        )
        assert row["unique_bytes"] == remove_byte_positions(data, removed | passages)
    assert len({(bool(row["removed"]), bool(row["passages"])) for row in actual}) == 4


@pytest.mark.parametrize(("length", "most_variants"), [(12, 40), (30, 2)])
def test_overlapping_repeats_match_brute_force(sliced_spark, length, most_variants):
    rng = random.Random(length)
    fragments = [
        "".join(rng.choices("ab", k=rng.randint(1, length))) for _ in range(25)
    ]
    rows = with_doc_ids(
        ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(60)]
    )
    result_df = remove_repeated_bytes(
        make_df(sliced_spark, rows),
        WindowConfig(length, most_variants=most_variants),
        batches=1,
    )
    assert_matches_brute_force(records(result_df), rows, length)


def test_finds_repeats_across_block_boundaries(spark):
    long_text = random.Random(1).randbytes(400_000).hex()
    result_df = remove_repeated_bytes(
        make_df(spark, [(1, long_text), (2, long_text[262_000:530_000])]), batches=1
    )
    assert collect_tuples(result_df, "doc_id removed") == [
        (1, [{"start": 262_000, "end": 530_000}]),
        (2, [{"start": 0, "end": 268_000}]),
    ]


def test_equal_size_levels_merge_and_index_can_be_reopened(session_with, tmp_path):
    spark = session_with({"spark.sql.shuffle.partitions": "2", **BUCKET_ORDERING_CONF})
    shared = generate_words("shared", 120)
    rows = with_doc_ids(
        [
            " ".join(generate_words(n, 100) + (shared if n in (0, 3) else []))
            for n in range(4)
        ]
    )
    level_sizes, matched_pairs = [], []
    for row in rows:
        index = SuffixIndex(spark, tmp_path / "the index")
        matched_pairs.append(
            set(
                collect_tuples(
                    index.add(make_df(spark, [row])), "doc_id earlier_doc_id"
                )
            )
        )
        level_sizes.append(index.level_sizes)
    assert level_sizes == [[1], [2], [2, 1], [4]]
    assert matched_pairs == [set(), set(), set(), {(4, 1)}]
    assert_matches_brute_force(
        records(index.remove_repeats(make_df(spark, rows))), rows, 400
    )

    ((_, level_location),) = index._state["levels"]
    with index._array(level_location) as left_df, index._array(
        level_location
    ) as right_df:
        plan = get_executed_plan(_merge_join_level(left_df, right_df))
        suffixes = [
            dict(rows)[doc_id].encode()[offset : offset + 8]
            for _, doc_id, offset in collect_tuples(left_df, "head doc_id anchor")
        ]
    assert "SortMergeJoin" in plan and "Exchange" not in plan and "Sort [" not in plan
    assert suffixes and suffixes == sorted(suffixes)
    with pytest.raises(ValueError, match="400 bytes"):
        SuffixIndex(spark, tmp_path / "the index", WindowConfig(100))


def test_empty_input(spark):
    assert remove_repeated_bytes(make_df(spark, []), batches=2).isEmpty()

"""Test quality metrics against a reference implementation, and check adaptive per-group thresholds."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgermatch.llm.quality import (
    COUNT_COLUMNS,
    filter_quality,
    evaluate_quality,
    merge_sketches,
    build_quality_sketches,
    compute_quartiles,
)
from ledgermatch.sources.tables import read_tables
from tests.llm.brute_force import repeated_positions, split_words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_df,
    generate_words,
    records,
    with_clashing_columns,
)
from tests.support.rows import sort_rows, collect_tuples

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"


def expected_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_repeat_words = len(repeated_positions([words], 3, keep_first=False)[0])
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def plain(seed):
    return " ".join(generate_words(seed, 80))


def generate_markdown_text(seed):
    return " ".join(f"**{word}**" for word in generate_words(seed, 80))


def test_counts_and_base_rules(spark):
    repeated_words = generate_words("twice", 25)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c 1 a b c 10 a b c\0 2",
        "x\n \nx\n \nx\r\nX",
        " ".join(generate_words(0, 49)),
    ]
    texts += [
        " ".join(repeated_words * 2 + generate_words(1, n_extra))
        for n_extra in (49, 50)
    ] + [" ".join(generate_words("long", 200_000))]
    rows = [(n, text, None, None) for n, text in enumerate(texts)] + [
        (None, "a", "en", "s"),
        (0, "b c", "en", "s"),
    ] * 2
    quality_df = evaluate_quality(
        with_clashing_columns(make_df(spark, rows, DOCUMENTS_SCHEMA))
    )
    actual = collect_tuples(
        quality_df, " ".join(["doc_id", *COUNT_COLUMNS, "base_failed", "kept"])
    )
    assert [row[:-1] for row in actual] == sort_rows(
        (row[0], *expected_quality_metrics(row[1])) for row in rows
    )
    assert not any(base_failed and is_kept for *_, base_failed, is_kept in actual)


def test_markup_is_accepted_in_one_source_and_rejected_in_another(sliced_spark):
    rows = [(n, plain(n), "en", "news") for n in range(150)] + [
        (n, generate_markdown_text(n), "en", None) for n in range(150, 190)
    ]
    rows += [
        (200, generate_markdown_text(200), "en", "news"),
        (201, generate_markdown_text(201), "en", "tiny"),
        (202, plain(202), "en", "tiny"),
    ]
    rows += [(None, plain(203), None, None), (None, None, "en", "news"), rows[0]]
    filtered = records(
        filter_quality(
            with_clashing_columns(make_df(sliced_spark, rows, DOCUMENTS_SCHEMA))
        )
    )
    assert Counter(row["doc_id"] for row in filtered) == Counter(
        [*range(190), 202, None, 0]
    )
    assert_colliding_columns_preserved(filtered)


def test_sketches_merge_losslessly_and_quartiles_are_within_error_bound(spark):
    rows = [(n, plain(n) + " " + "z" * 3 * n, "en", "news") for n in range(200)]
    full_sketch, *partial_sketches = (
        build_quality_sketches(make_df(spark, subset, DOCUMENTS_SCHEMA))
        for subset in (rows, rows[:70], rows[70:])
    )
    assert collect_tuples(merge_sketches(*partial_sketches)) == collect_tuples(
        full_sketch
    )
    mean_word_lengths = [
        expected_quality_metrics(text)[1] / expected_quality_metrics(text)[0]
        for _, text, *_ in rows
    ]
    (quartiles,) = collect_tuples(
        compute_quartiles(full_sketch).where("measure = 'word_length'"), "lower upper"
    )
    assert quartiles == pytest.approx(
        np.quantile(mean_word_lengths, [0.25, 0.75], method="inverted_cdf"), rel=0.0101
    )


def test_evaluates_new_batch_against_historical_sketches(spark):
    historical_sketches = build_quality_sketches(
        make_df(
            spark, [(n, plain(n), "en", "news") for n in range(50)], DOCUMENTS_SCHEMA
        )
    )
    batch_df = make_df(
        spark, [(1, generate_markdown_text(1), "en", "news")], DOCUMENTS_SCHEMA
    )
    assert collect_tuples(evaluate_quality(batch_df), "kept") == [(True,)]
    assert collect_tuples(
        evaluate_quality(batch_df, historical_sketches), "kept outliers"
    ) == [(False, ["word_length", "symbols"])]


def test_filter_decisions_agree_with_quality_labels(spark, data_dirs):
    docs_df, labels_df = read_tables(spark, data_dirs["sf0.01"], "documents", "labels")
    labeled_pdf = (
        evaluate_quality(docs_df)
        .where("NOT base_failed")
        .join(labels_df, "doc_id")
        .toArrow()
        .to_pandas()
    )
    pass_rates = labeled_pdf.groupby("quality").kept.mean()
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.5


def test_empty_input(spark):
    assert filter_quality(make_df(spark, [], DOCUMENTS_SCHEMA)).isEmpty()


def test_hash_collisions_are_not_counted_as_repeats(spark):
    n_words = 300_000
    hashes_df = spark.range(n_words - 2).select(
        F.hash(*((F.col("id") + offset).cast("string") for offset in range(3)))
    )
    assert hashes_df.distinct().count() < n_words - 2
    rows = [(1, " ".join(map(str, range(n_words))), "en", "web")]
    docs_df = make_df(
        spark, rows, "doc_id long, text string, lang string, source string"
    )
    assert evaluate_quality(docs_df).first().n_repeat_words == 0

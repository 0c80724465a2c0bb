"""Test paragraph and passage deduplication against a brute-force reference."""

from collections import Counter
from itertools import accumulate

from ledgermatch.llm.paragraphs import (
    _find_duplicate_passage_ranges,
    remove_repeated_passages,
    find_repeated_passages,
)
from ledgermatch.llm.repeats import WindowConfig
from ledgermatch.llm.tables import select_keyed_texts
from tests.llm.brute_force import (
    find_connected_components,
    lowercase_ascii,
    repeated_positions,
    make_shingles,
    positions_to_spans,
    split_words,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    mutate_words,
    assert_colliding_columns_preserved,
    make_df,
    with_doc_ids,
    generate_words,
    records,
    with_clashing_columns,
)
from tests.support.rows import collect_tuples


def line(seed, n_words):
    return " ".join(generate_words(seed, n_words))


def removed_words(texts):
    removed = repeated_positions(
        [split_words(lowercase_ascii(text)) for text in texts], 50, keep_first=True
    )
    shingle_sets = {}
    for doc_index, text in enumerate(texts):
        lines = (text or "").split("\n")
        offsets = [0, *accumulate(len(split_words(paragraph)) for paragraph in lines)]
        shingle_sets |= {
            (doc_index, start, end): make_shingles(paragraph, 5)
            for paragraph, start, end in zip(lines, offsets, offsets[1:])
            if end > start
        }
    duplicate_positions = [set() for _ in texts]
    for key, root in find_connected_components(shingle_sets, 80).items():
        if key != root:
            duplicate_positions[key[0]].update(range(*key[1:]))
    for doc_removed, positions in zip(removed, duplicate_positions):
        doc_removed.update(
            *(
                range(span["start"], span["end"])
                for span in positions_to_spans(positions)
                if span["end"] - span["start"] >= 50
            )
        )
    return removed


def test_removed_spans_match_brute_force(sliced_spark):
    paragraph = generate_words("paragraph", 90)
    shared_passage = line("pasted", 51)
    short_paragraphs = "\n".join(line(("verse", n), 10) for n in range(6))
    texts = [*EDGE_CASE_TEXTS, f"{line(0, 20)}\n{' '.join(paragraph)}\n\n{line(1, 70)}"]
    texts += [
        f"\n{' '.join(mutate_words(paragraph, n, n % 4))}\n{line(('end', n), 9)}"
        for n in range(8)
    ]
    texts += [
        f"{line(('a', n), 30 * n)} {shared_passage} {line(('b', n), 80)}"
        for n in range(4)
    ]
    texts += [
        f"{line(('c', n), 5)} {n} {line('short', 49)} {n}\n{short_paragraphs}"
        for n in range(2)
    ]
    texts += [
        f"{line('inner', 60)}\n{line('inner', 60)}",
        f"{line('long', 50_000)} {shared_passage}",
    ]
    actual = collect_tuples(
        find_repeated_passages(make_df(sliced_spark, with_doc_ids(texts))),
        "doc_id removed clean_text",
    )
    for text, (_, spans, clean_text), removed in zip(
        texts, actual, removed_words(texts), strict=True
    ):
        assert spans == positions_to_spans(removed)
        assert split_words(clean_text) == [
            word for pos, word in enumerate(split_words(text)) if pos not in removed
        ]
        assert removed or clean_text == text


def test_removes_near_duplicate_paragraphs_only_in_runs_of_at_least_50_words(
    sliced_spark,
):
    heading = line("heading", 1)
    opening = line("opening", 12)
    middle = line("middle", 24)
    closing = line("closing", 13)

    def edit_middle(last_word):
        return f"{middle.rsplit(' ', 1)[0]} {last_word}"

    texts = [
        f"{heading}\n{opening}\n{middle}\n{closing}",
        f"before\n{heading}\n\n{opening}\n \n{edit_middle('fifty')}\n{closing}\nafter\n{heading}",
        f"{opening}\n{edit_middle('forty-nine')}\n{closing}",
        f"{heading}\n{opening}\n{line('between', 3)}\n{edit_middle('parted')}\n{closing}",
    ]
    result_df = find_repeated_passages(make_df(sliced_spark, with_doc_ids(texts)))
    assert collect_tuples(
        result_df, "doc_id n_removed_words n_removed_paragraphs clean_text"
    ) == [
        (1, 0, 0, texts[0]),
        (2, 50, 4, f"before\nafter\n{heading}"),
        (3, 0, 0, texts[2]),
        (4, 0, 0, texts[3]),
    ]


def test_compares_per_window_when_passage_exceeds_variant_limit(sliced_spark):
    texts = [
        generate_words(n % 7, 8)
        + generate_words("common", 12)
        + generate_words(n % 5, 8)
        for n in range(30)
    ]
    docs_df = select_keyed_texts(
        make_df(sliced_spark, with_doc_ids([" ".join(words) for words in texts]) * 2)
    )
    ranges_by_doc = dict(
        collect_tuples(
            _find_duplicate_passage_ranges(
                docs_df, WindowConfig(15, of_words=True, most_variants=2)
            ),
            "doc_id ranges",
        )
    )
    for doc_id, removed in enumerate(repeated_positions(texts, 15, keep_first=True), 1):
        assert {
            pos
            for span in ranges_by_doc.get(doc_id, [])
            for pos in range(span["start"], span["end"])
        } == removed


def test_keeps_first_occurrence_and_drops_emptied_documents(spark):
    words = generate_words("shared", 80)
    shared = " ".join(words)
    near_duplicate = " ".join(words[:40] + ["other"] + words[41:])
    rows = [(2, f"title\n{shared}")] * 2 + [
        (3, f"head\n{near_duplicate}\ntail"),
        (3, "same id"),
        (4, None),
        (5, " "),
    ]
    rows += [(6, shared), (None, f"{line(0, 40)} {shared}\nafter")]
    deduplicated = records(
        remove_repeated_passages(with_clashing_columns(make_df(spark, rows)))
    )
    expected = [
        *rows[:2],
        (3, "head\ntail"),
        *rows[3:6],
        (None, f"{line(0, 40)}\nafter"),
    ]
    assert Counter((row["doc_id"], row["text"]) for row in deduplicated) == Counter(
        expected
    )
    assert_colliding_columns_preserved(deduplicated)


def test_empty_input(spark):
    assert remove_repeated_passages(make_df(spark, [])).isEmpty()

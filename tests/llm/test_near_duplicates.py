"""Test min-max hash signatures, and check near-duplicate groups against an all-pairs comparison."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from ledgermatch.llm.minmax import LshBanding, compute_signatures
from ledgermatch.llm.near_duplicates import (
    document_similarity,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from ledgermatch.llm.ragged import RaggedArray, sizes_to_offsets
from ledgermatch.llm.similar_texts import find_spanning_edges
from tests.llm.brute_force import find_connected_components, make_shingles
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


def expected_groups(rows, shingle_size):
    shingle_sets = {doc_id: make_shingles(text, shingle_size) for doc_id, text in rows}
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in find_connected_components(shingle_sets, 80).items()
    ]


def test_minmax_estimate_is_unbiased_with_lower_variance_than_minhash():
    rng, estimates = np.random.default_rng(1), []
    for _ in range(4000):
        union = rng.integers(2**64, size=4, dtype=np.uint64)
        signatures = compute_signatures(
            RaggedArray(
                np.concatenate([union[:3], union[1:]]), sizes_to_offsets([3, 3])
            ),
            8,
        )
        estimates.append(np.mean(signatures[:, 0] == signatures[:, 1]))
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.01)
    assert np.var(estimates) < 0.8 * (0.5 * 0.5 / 16)


def test_tuned_banding_reaches_target_recall():
    banding = LshBanding.tuned(0.8, 0.99, 64)
    assert (
        banding.bands * banding.rows <= 64
        and banding.recall(0.8) >= 0.99
        and banding.recall(0.3) < 0.05
    )
    unions = np.random.default_rng(2).integers(2**64, size=(3000, 100), dtype=np.uint64)
    offsets = sizes_to_offsets([90] * 3000)
    left_keys, right_keys = (
        banding.keys(RaggedArray(part.ravel(), offsets))
        for part in (unions[:, :90], unions[:, 10:])
    )
    assert (left_keys == right_keys).any(axis=1).mean() >= 0.985
    with pytest.raises(ValueError, match="cannot reach"):
        LshBanding.tuned(0.1, 0.999, 8)


def test_spanning_forest_preserves_connected_components():
    rng = np.random.default_rng(3)
    for _ in range(100):
        sets = [rng.choice(11, rng.integers(1, 11), replace=False) for _ in range(25)]
        labels = rng.integers(40, size=25)
        edges = list(
            find_spanning_edges(
                RaggedArray(
                    np.concatenate(sets), sizes_to_offsets(list(map(len, sets)))
                ),
                labels,
                80,
            )
        )
        roots = find_connected_components(dict(enumerate(map(set, sets))), 80)

        def get_components(pairs):
            return find_connected_components(
                {
                    label: {n for n, pair in enumerate(pairs) if label in pair}
                    for label in labels
                },
                1e-9,
            )

        assert get_components(edges) == get_components(
            [(labels[member], labels[root]) for member, root in roots.items()]
        )
        assert len(edges) < len(set(labels))


def test_groups_match_all_pairs_comparison(spark):
    chain_words = generate_words("chain", 200)
    long_words = generate_words("long", 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b",
        "A\tB",
        "a b c",
        "É",
        "é",
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 100, 8)]
    texts += [
        " ".join(generate_words(seed, length))
        for seed, prefix_length in enumerate((83, 82))
        for length in (103, prefix_length)
    ]
    texts += [
        " ".join(long_words),
        " ".join(mutate_words(long_words, 1, 500)),
        " ".join(long_words[:30_000]),
    ]
    rows = with_doc_ids(texts)
    assert collect_tuples(
        find_near_duplicate_groups(make_df(spark, rows), document_similarity(4))
    ) == expected_groups(rows, 4)


@pytest.mark.parametrize(
    "banding",
    [LshBanding(2, 1), document_similarity().banding],
    ids=["few_bands", "usual_bands"],
)
def test_skewed_buckets_do_not_drop_edges(sliced_spark, banding, monkeypatch):
    if banding.rows == 1:
        # Put every text in the same LSH bucket so that edges must be found across blocks.
        monkeypatch.setattr(
            LshBanding, "keys", lambda _, sets: np.zeros((len(sets), 1), np.int64)
        )
    base = generate_words("base", 100)
    boilerplate = generate_words("boilerplate", 70)
    texts = [mutate_words(base, n, n % 5) for n in range(30)] + [
        boilerplate + generate_words(n, 30) for n in range(30)
    ]
    texts += [mutate_words(words, "twin", 1) for words in texts[::7]]
    rows = with_doc_ids([" ".join(words) for words in texts])
    similarity = replace(document_similarity(), banding=banding, block_shingles=800)
    assert collect_tuples(
        find_near_duplicate_groups(make_df(sliced_spark, rows), similarity)
    ) == expected_groups(rows, 5)


def test_keeps_one_row_per_group(spark):
    text_a, text_b, text_c = (" ".join(generate_words(n, 60)) for n in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (None, text_a),
        (7, text_a + " more"),
        (7, text_b),
        (None, text_c),
        (8, None),
        (9, None),
    ]
    deduplicated = records(
        drop_near_duplicates(with_clashing_columns(make_df(spark, rows)))
    )
    assert Counter((row["doc_id"], row["text"]) for row in deduplicated) == Counter(
        [(5, text_a), *rows[4:]]
    )
    assert_colliding_columns_preserved(deduplicated)


def test_empty_input(spark):
    assert drop_near_duplicates(make_df(spark, [])).isEmpty()

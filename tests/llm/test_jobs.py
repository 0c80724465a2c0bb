"""Test the corpus jobs on the supplied data against SQL or brute-force references, with cross joins forbidden."""

from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

import pytest

from ledgermatch.llm import jobs
from ledgermatch.llm.word_bpe import load_tokenizer
from tests.llm.brute_force import (
    remove_byte_positions,
    repeated_passages,
    repeated_positions,
    positions_to_spans,
    split_words,
)
from tests.llm.corpora import make_df, with_doc_ids
from tests.llm.test_paragraphs import removed_words
from tests.llm.test_quality import expected_quality_metrics
from tests.support.plan_guard import (
    CROSS_JOINS_AND_PYTHON,
    CROSS_JOINS_AND_ROW_UDFS,
    FORBIDDEN_OPERATORS_CONF_KEY,
)
from tests.support.rows import run_sql, collect_tuples

JOBS = (
    jobs.repeated_bytes,
    jobs.deduplicated_passages,
    jobs.near_duplicate_components,
    jobs.token_digests,
    jobs.pseudo_likelihood_scores,
    jobs.archived_pages,
    jobs.quality_verdicts,
    jobs.benchmark_contamination,
)


@pytest.fixture(scope="module")
def results(session_with, data_dirs):
    def run_job(job):
        forbidden = (
            CROSS_JOINS_AND_PYTHON
            if job is jobs.quality_verdicts
            else CROSS_JOINS_AND_ROW_UDFS
        )
        return collect_tuples(
            job(
                session_with({FORBIDDEN_OPERATORS_CONF_KEY: forbidden}),
                data_dirs["sf0.001"],
            )
        )

    with ThreadPoolExecutor(4) as pool:
        return dict(zip(JOBS, pool.map(run_job, JOBS)))


@pytest.fixture(scope="module")
def documents(data_dirs):
    return dict(
        collect_tuples(
            run_sql(data_dirs["sf0.001"], "SELECT doc_id, text FROM documents")
        )
    )


@pytest.mark.parametrize(
    "job", [jobs.benchmark_contamination, jobs.near_duplicate_components]
)
def test_job_matches_sql_definition(results, data_dirs, job):
    assert results[job] == collect_tuples(
        run_sql(data_dirs["sf0.001"], jobs.load_sql_definition(job.__name__))
    )
    assert {row[-1] for row in results[job]} == {True, False}


def test_archived_pages_round_trip(results, data_dirs):
    expected = run_sql(
        data_dirs["sf0.001"], "SELECT page_id, strlen(html), sha256(html) FROM pages"
    )
    assert [row[:3] for row in results[jobs.archived_pages]] == collect_tuples(expected)


def test_quality_counts(results, documents):
    expected = [
        (doc_id, *expected_quality_metrics(text)) for doc_id, text in documents.items()
    ]
    assert [row[:7] for row in results[jobs.quality_verdicts]] == expected


def test_repeated_bytes(results, documents):
    texts = [text.encode() for text in documents.values()]
    expected = repeated_positions(texts, 400, keep_first=False), repeated_passages(
        texts, 50
    )
    for row, data, removed, (n_words, passages) in zip(
        results[jobs.repeated_bytes], texts, *expected, strict=True
    ):
        kept_bytes = bytes(byte for pos, byte in enumerate(data) if pos not in removed)
        unique_bytes = remove_byte_positions(data, removed | passages)
        passage_metrics = (
            n_words,
            len(removed | passages),
            sha256(unique_bytes).hexdigest(),
        )
        assert row[1:] == (
            len(data),
            len(removed),
            len(positions_to_spans(removed)),
            sha256(kept_bytes).hexdigest(),
            *passage_metrics,
        )


def test_removes_repeated_passage_below_byte_threshold(spark, tmp_path):
    passage = " ".join(f"w{i}" for i in range(51))
    texts = [
        f"one {passage} two",
        f"three {passage} four",
        " ".join(reversed(passage.split())),
    ]
    make_df(spark, with_doc_ids(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = jobs.repeated_bytes(spark, str(tmp_path))
    original_digests = [sha256(text.encode()).hexdigest() for text in texts]
    assert collect_tuples(result_df) == [
        (1, 201, 0, 0, original_digests[0], 51, 193, sha256(b"one  two").hexdigest()),
        (
            2,
            204,
            0,
            0,
            original_digests[1],
            51,
            193,
            sha256(b"three  four").hexdigest(),
        ),
        (3, 193, 0, 0, original_digests[2], 0, 0, original_digests[2]),
    ]


def test_deduplicated_passages(results, documents):
    texts = list(documents.values())
    for row, text, removed in zip(
        results[jobs.deduplicated_passages], texts, removed_words(texts), strict=True
    ):
        assert split_words(row[-1]) == [
            word for pos, word in enumerate(split_words(text)) if pos not in removed
        ]


def test_token_digests(results, documents):
    tokenizer = load_tokenizer()
    for row, text in zip(results[jobs.token_digests], documents.values(), strict=True):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        digest_inputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        assert row[1:] == (
            len(ids),
            *(sha256(value.encode()).hexdigest() for value in digest_inputs),
        )


def test_every_word_is_scored(results, documents):
    scores = results[jobs.pseudo_likelihood_scores]
    assert [row[:2] for row in scores] == [
        (doc_id, len(split_words(text))) for doc_id, text in documents.items()
    ]
    assert all(row[2] < 0 for row in scores)

"""Test the corpus pipeline end to end on a synthetic corpus with one test case per stage."""

import corpus_pipeline
from ledgermatch.llm.word_bpe import load_tokenizer
from ledgermatch.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    mutate_words,
    assert_colliding_columns_preserved,
    make_df,
    generate_words,
    records,
    with_clashing_columns,
)
from tests.support.rows import collect_tuples

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_SCHEMA = "item_id long, text string"


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    passage = generate_words("passage", 60)
    question = generate_words("question", 30)
    words_by_doc = {n: generate_words(n, 150) for n in range(1, 5)} | {
        5: generate_words("long", 40_000)
    }
    words_by_doc |= {
        6: mutate_words(words_by_doc[1], 1, 1),
        7: passage + generate_words(7, 90),
        8: generate_words(8, 90) + passage,
    }
    words_by_doc[9] = generate_words(9, 90) + question
    texts = {doc_id: " ".join(words) for doc_id, words in words_by_doc.items()}
    rows = [
        (doc_id, text, None, "web", None)
        for doc_id, text in [
            *texts.items(),
            (2, texts[2]),
            *enumerate(EDGE_CASE_TEXTS, 20),
        ]
    ]
    make_df(spark, [(1, " ".join(question))], BENCHMARK_SCHEMA).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    results = [with_clashing_columns(make_df(spark, rows, DOCUMENTS_SCHEMA))]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(tmp_path))))
    assert [
        [doc_id for (doc_id,) in collect_tuples(stage_df, "doc_id")]
        for stage_df in results[1:5]
    ] == [
        [1, 2, 2, 3, 4, 5, 6, 7, 8, 9],
        [1, 2, 3, 4, 5, 7, 8, 9],
        [1, 2, 3, 4, 5, 7, 8, 9],
        [1, 2, 3, 4, 5, 7, 8],
    ]
    assert all(stage_df.dtypes == results[0].dtypes for stage_df in results[:5])
    assert_colliding_columns_preserved(records(results[4]))

    texts[8], tokenizer = " ".join(generate_words(8, 90)), load_tokenizer()
    assert all(
        (row["text"], row["n_chars"]) == (texts[row["doc_id"]], len(row["text"]))
        for row in records(results[4])
    )
    encoded = [
        (doc_id, tokenizer.encode(texts[doc_id]).ids)
        for doc_id in (1, 2, 3, 4, 5, 7, 8)
    ]
    assert collect_tuples(results[5], "doc_id ids") == encoded


def test_empty_tables(spark, tmp_path):
    for name, schema in {
        "documents": DOCUMENTS_SCHEMA,
        "benchmark": BENCHMARK_SCHEMA,
    }.items():
        make_df(spark, [], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

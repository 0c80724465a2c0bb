"""Jobs that apply the text operators to tables in a data directory, with output comparable across runs."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.llm.decontamination import find_contamination
from ledgermatch.llm.near_duplicates import (
    document_similarity,
    find_near_duplicate_groups,
)
from ledgermatch.llm.paragraphs import MIN_PASSAGE_WORDS, find_repeated_passages
from ledgermatch.llm.pseudo_likelihood import score_texts, train_masked_model
from ledgermatch.llm.quality import evaluate_quality
from ledgermatch.llm.suffix_index import remove_repeated_bytes
from ledgermatch.llm.warc import read_chunks, build_record_index, write_archives
from ledgermatch.llm.word_bpe import encode_texts
from ledgermatch.sources.scratch import resolve_output_folder
from ledgermatch.sources.tables import read_table


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back in chunks and return the record index."""
    archives = write_archives(
        read_table(spark, data_dir, "pages"),
        resolve_output_folder(spark, output_dir, "warc"),
    )
    return build_record_index(read_chunks(archives))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the base quality rules and the thresholds for its language and source."""
    return evaluate_quality(read_table(spark, data_dir, "documents")).withColumn(
        "outliers", F.array_join("outliers", ",")
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document results of removing 400-byte substrings duplicated in the corpus.

    The last three columns report the result of also removing duplicate passages of 50 or more words.
    """
    return remove_repeated_bytes(
        _texts(spark, data_dir), passage_words=MIN_PASSAGE_WORDS
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        _size("removed").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        "n_passage_words",
        (F.col("n_bytes") - F.length("unique_bytes")).alias("n_removed_with_passages"),
        F.sha2("unique_bytes", 256).alias("unique_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, with a count and digest of the matched items."""
    return find_contamination(
        _texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _size("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate paragraphs and passages removed, keeping first occurrences."""
    return find_repeated_passages(_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed_words",
        "n_removed_paragraphs",
        F.col("clean_text").alias("text"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose 4-word shingle sets have a Jaccard similarity of at least 80%."""
    return find_near_duplicate_groups(
        _texts(spark, data_dir), document_similarity(shingle_words=4)
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning SHA-256 digests of the token ids and decoded text."""
    ids_digest = F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256)
    return encode_texts(_texts(spark, data_dir), round_trip=True).select(
        "doc_id",
        _size("ids").alias("n_tokens"),
        ids_digest.alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pseudo_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a masked language model on the corpus and use it to score each document."""
    docs = _texts(spark, data_dir)
    return score_texts(docs, train_masked_model(docs)).drop("text")


def load_sql_definition(name: str) -> str:
    """Load the DuckDB query in `<name>.sql`, for jobs that can be expressed in SQL."""
    return (resources.files(__package__) / f"{name}.sql").read_text(encoding="utf-8")


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _size(array_col: str) -> Column:
    return F.size(array_col).cast("long")

"""Training corpus pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes the Spark session, the previous stage's output and the data directory.
The first stage drops null, empty and short texts, and the second drops duplicate rows. Every stage also
handles such rows when run standalone, as documented by its operator, and returns empty output for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.llm.decontamination import drop_contaminated
from ledgermatch.llm.near_duplicates import drop_near_duplicates
from ledgermatch.llm.paragraphs import remove_repeated_passages
from ledgermatch.llm.quality import filter_quality
from ledgermatch.llm.tables import materialize_in_workspace
from ledgermatch.llm.word_bpe import encode_texts
from ledgermatch.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or are outliers for their language and source."""
    return filter_quality(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates (Jaccard similarity >= 80% on 5-word shingles), keeping the smallest id per cluster."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping the first occurrence, and recompute `n_chars`."""
    return remove_repeated_passages(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the `benchmark` table in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids, token count and decoded text for each document."""
    encoded = encode_texts(docs.select("doc_id", "text"), round_trip=True)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "decoded"
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", keep_one_of_each),
    ("substring_dedup", cut_repeats),
    ("decontamination", keep_uncontaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_in_workspace(spark, lambda: stage(spark, docs, sf_dir))
    return docs

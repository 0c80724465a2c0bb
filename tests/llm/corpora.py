"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXTS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Ünï\u0301code İ ΟΔΟΣ 漢字、かな。\U0001f600\u00a0nbsp\u2028line\x1c\x85\0nul",
    "It's 2024, isn't it?!  <|endoftext|> <|ENDOFTEXT|>x<|startoftext|>., e.g.,\n\n",
    "a " * 700,
    "b" * 1500,
]

# Names that collide with the operators' internal columns.
COLLIDING_COLUMNS = (
    "text_hash",
    "row",
    "word",
    "count",
    "ranges",
    "lines",
    "node",
    "edits",
    "rare_ids",
    "_other_0",
    "a.b",
)


def make_df(
    spark: SparkSession, rows: list[tuple], schema: str = TEXTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame with three partitions from `rows`."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).repartition(3)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    """Add each of `COLLIDING_COLUMNS` to `docs`, with the column name as its value."""
    return docs.select("*", *(F.lit(name).alias(name) for name in COLLIDING_COLUMNS))


def assert_colliding_columns_preserved(rows: list[dict]) -> None:
    assert rows and all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def generate_words(seed: object, count: int) -> list[str]:
    """Generate random words of one to four syllables, with few repeated n-grams."""
    rng = random.Random(str(seed))
    syllables = "an be ci do eu fa gé hi jo ku la me ni öl pa re si tu vo wa".split()
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def mutate_words(words: list[str], seed: object, num_changes: int) -> list[str]:
    """Return a copy of `words` with `num_changes` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    mutated = list(words)
    for position in rng.sample(range(len(words)), num_changes):
        mutated[position] = f"x{rng.randrange(10**9)}"
    return mutated


def with_doc_ids(texts: list[str | None]) -> list[tuple]:
    return list(enumerate(texts, 1))

"""Synthetic documents, including edge cases, and helpers for reading the sample corpus."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCS_SCHEMA = "doc_id bigint, text string"
# Names of the temporary columns that the operators use internally.
INTERNAL_COLUMN_NAMES = [
    *"id key document draw size label language line lines place first rank root count".split(),
    *"_salt _hot_key _n_salts instance vector truth a.b".split(),
]


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ne su tar vel osh"
) -> str:
    """Generate deterministic text consisting of `n_words` synthetic words."""
    choices = random.Random(seed).choices
    return " ".join("".join(choices(syllables.split(), k=3)) for _ in range(n_words))


EDGE_CASE_DOCS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n\x0b\x0c "),
    (904, "One"),
    (905, "ÉCOLE Ünï 漢字 🙂 a\x00b\N{NO-BREAK SPACE}c it's <|endoftext|>"),
    (906, "12345 !!!"),
    (907, generate_text(907, 60_000)),
    (908, "x" * 50_000),
    (909, generate_text(909, 30)),
    (909, generate_text(909, 30)),
    (910, generate_text(1910, 30)),
    (910, generate_text(2910, 30)),
    (None, generate_text(911, 30)),
    (None, None),
    (-(2**63), generate_text(912, 30)),
]


def create_documents_df(spark: SparkSession, rows) -> DataFrame:
    return with_clashing_columns(create_df(spark, DOCS_SCHEMA, rows))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in INTERNAL_COLUMN_NAMES)
    )


def assert_keeps_clashing_columns(rows) -> None:
    assert {row[name] for row in rows for name in INTERNAL_COLUMN_NAMES} == {"mine"}


def read_stored_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))

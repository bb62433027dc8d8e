"""Builders for small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobquarry.llm.tables import TABLE_SCHEMAS

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key doc result row text_hash n_words words lines line at node digest spans kept votes count "
    "n_tokens cluster first shard slot host path rule verdict piece lane _salt"
).split()

_SYLLABLES = [a + b for a in "bdklmnprst" for b in "aeioué"]
_STOP_WORDS = "the of and to in is".split()


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Build a DataFrame with extra columns that collide with the operators' internal names."""
    arrow_types = {
        "bigint": pa.int64(),
        "int": pa.int32(),
        "string": pa.string(),
        "boolean": pa.bool_(),
    }
    fields = [field.split() for field in schema.split(", ")]
    columns = {
        name: pa.array([row[i] for row in rows], arrow_types[data_type])
        for i, (name, data_type) in enumerate(fields)
    }
    extra_columns = [
        F.lit("x").alias(name) for name in CONFLICTING_COLUMNS if name not in columns
    ]
    return spark.createDataFrame(pa.table(columns)).select("*", *extra_columns)


def documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, rows, "doc_id bigint, text string")


def random_words(rng: random.Random, n: int) -> list[str]:
    def generate_word() -> str:
        is_stop_word = rng.random() < 0.3
        return (
            rng.choice(_STOP_WORDS)
            if is_stop_word
            else "".join(rng.choices(_SYLLABLES, k=3))
        )

    return [generate_word() for _ in range(n)]


def random_prose(rng: random.Random, n_lines: int = 4, n_words: int = 20) -> str:
    return "\n".join(
        " ".join(random_words(rng, n_words)).capitalize() + "." for _ in range(n_lines)
    )


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        pos, (n_deleted, n_inserted) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        words[pos : pos + n_deleted] = random_words(rng, n_inserted)
    return words


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null, blank or long texts, null, extreme or reused IDs, and duplicates."""
    rng = random.Random(0)
    duplicate_text = random_prose(rng)
    long_text = random_prose(rng, 1500, 20)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r\n"),
        (9004, "Ünï\u00a0cödé 🙂 中文 \x00 İ"),
        (9005, "x" * 5000),
        (9006, long_text),
        (9007, long_text.replace("the", "THE", 3) + " end"),
        (9008, duplicate_text),
        (9008, duplicate_text),
        (9009, random_prose(rng)),
        (9009, random_prose(rng)),
        (None, random_prose(rng)),
        (None, duplicate_text),
        (None, None),
        (-(2**63), "one"),
        (2**63 - 1, "One"),
    ]


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()

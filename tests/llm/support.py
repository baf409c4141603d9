"""Helpers for building synthetic corpora to test the corpus operators."""

import os
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import arrow_table, create_df, rows
from trendspark.llm.tables import SCHEMAS
from trendspark.sources.tables import table_path

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """document spans hash check code label keeper keeps count row keys found rule verdict
    host path lane score start end task tile id vector fault step segments uses token""".split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def create_documents_df(
    spark: SparkSession, docs: Iterable[tuple], id_col: str = "doc_id"
) -> DataFrame:
    """Create a DataFrame from (id, text) pairs, with extra columns to expose name collisions."""
    return with_conflicting_columns(
        create_df(spark, f"{id_col} bigint, text string", docs)
    )


def random_text(
    seed: object, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def read_sample_rows(data_root: Path, name: str, scale: str = "sf0.001") -> list[tuple]:
    columns = arrow_table(SCHEMAS[name], []).column_names
    return rows(
        pq.read_table(table_path(str(data_root / scale), name), columns=columns)
    )


def write_corpus(output_dir: Path, **tables: Iterable[Sequence]) -> str:
    for name, data in tables.items():
        pq.write_table(
            arrow_table(SCHEMAS[name], data), table_path(str(output_dir), name)
        )
    return str(output_dir)


def fetch_sql_rows(sql: str, data_dir: str, table_name: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(data_dir, table_name)).create_view(
            table_name
        )
        return connection.sql(sql).fetchall()


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)

"""Schemas and reader for the training corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from trendspark.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with all its columns, including any not listed in ``SCHEMAS``."""
    return spark.read.parquet(table_path(data_dir, name))

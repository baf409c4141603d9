"""From raw documents to packed training sequences, in five stages.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All but the last preserve their input columns, including extra ones. Every stage accepts nulls,
duplicate rows and empty input; see the operators' docstrings for how each case is handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark.llm.decontamination import decontaminate, add_long_line_items
from trendspark.llm.language_id import filter_by_language_score, train_filters
from trendspark.llm.line_dedup import remove_repeated_lines
from trendspark.llm.reports import packing_manifest
from trendspark.llm.simhash import drop_near_duplicates
from trendspark.llm.tables import read_corpus_table
from trendspark.scratch import Scratch, scratch_scope
from trendspark.session import build_session


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language."""
    return filter_by_language_score(docs, train_filters(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line windows, drop emptied documents, and recompute ``n_chars``."""
    return remove_repeated_lines(docs, drop_emptied=True).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item or one of its long lines.

    Individual lines are matched because line deduplication may have removed the rest of the item.
    """
    return decontaminate(
        docs, add_long_line_items(read_corpus_table(spark, sf_dir, "benchmark"))
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into 2,048-token sequences and return one row per document chunk."""
    return packing_manifest(docs)


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared checkpoint directory.

    A stage's intermediate tables and input are deleted as soon as its output is written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    stage_outputs = Scratch()
    for _, stage in STAGES:
        with scratch_scope():
            docs = stage_outputs.write(stage(spark, docs, sf_dir))
        stage_outputs.keep_last()
    return docs


def main() -> None:
    """Run the pipeline on a directory of tables and write the result as Parquet."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the result, as parquet")
    args = parser.parse_args()
    with build_session("corpus-pipeline") as spark, scratch_scope():
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()

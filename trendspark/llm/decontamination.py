"""Detect and remove documents containing exact or fuzzy matches of benchmark items."""

import math
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.functions.text import extract_words
from trendspark.llm.batches import split_text_batches
from trendspark.llm.documents import (
    KEY_TYPE,
    id_of,
    keyed_texts,
    text_or_empty,
    exclude_documents,
)
from trendspark.llm.edit_search import PieceIndex

ERROR_RATE = 0.2
MIN_WORDS = 5
BLOCK_BYTES = 4 << 20

_CHUNK_BYTES = 4 << 20
_METRIC_COLUMNS = ["item_words", "distance", "start", "end"]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_words: int = MIN_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row for each row of ``docs`` and each benchmark item (item_id, text) it contains.

    Texts are compared word by word, ignoring case, punctuation and whitespace. An item of m words
    matches if its word-level edit distance (insertions, deletions and substitutions) to some span
    of the document is at most ``floor(error_rate * m)``. There are no false negatives. The output
    columns are the ``document`` key, ``doc_id``, ``item_id``, ``item_words``, the minimum
    ``distance``, and the code point offsets ``start`` and ``end`` (exclusive) of the first span at
    that distance.

    Items shorter than ``min_words`` words could occur by chance, so they only match an entire
    document. Null texts and texts without words never match, duplicate items count once, and null
    IDs are preserved.

    The corpus is never shuffled. The benchmark is broadcast in blocks of about ``block_bytes``, and
    the corpus is scanned once per block. A block's index uses about 50 times its size per worker.
    """
    texts = keyed_texts(docs)
    blocks = _broadcast_blocks(benchmark, block_bytes)
    block_matches = (_scan(texts, block, error_rate, min_words) for block in blocks)
    matches = reduce(DataFrame.union, block_matches)
    return matches.select(
        "document", id_of("document").alias("doc_id"), "item_id", *_METRIC_COLUMNS
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_words: int = MIN_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_contamination`` would flag, leaving the rest unchanged.

    The first block is applied as a filter, so a benchmark that fits in one block needs no shuffle.
    """
    first_block, *remaining_blocks = _broadcast_blocks(benchmark, block_bytes)
    if remaining_blocks:
        block_matches = (
            _scan(keyed_texts(docs), block, error_rate, min_words)
            for block in remaining_blocks
        )
        docs = exclude_documents(docs, reduce(DataFrame.union, block_matches))

    @F.arrow_udf("boolean")
    def is_clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = PieceIndex(first_block.value["text"].to_pylist(), error_rate, min_words)
        for texts in batches:
            yield pa.array(
                [not any(index.search(text.as_py())) for text in texts], pa.bool_()
            )

    return docs.filter(is_clean(text_or_empty()))


def add_long_line_items(benchmark: DataFrame, min_words: int = 13) -> DataFrame:
    """Add each line of at least ``min_words`` words as a separate item with the same ID."""
    items = benchmark.select("item_id", text_or_empty().alias("text"))
    lines = items.withColumn("text", F.explode(F.split("text", "\n")))
    return items.union(
        lines.filter(F.size(extract_words(F.col("text"))) >= min_words)
    ).distinct()


def _broadcast_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[Broadcast]:
    """Yield the deduplicated items as broadcast Arrow tables, collecting one block at a time."""
    items = benchmark.select(
        F.col("item_id").cast("bigint"), text_or_empty().alias("text")
    )
    total_bytes = items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
    num_blocks = math.ceil(total_bytes / block_bytes)
    for block_id in range(num_blocks):
        block_items = items.filter(
            F.pmod(F.hash("item_id", "text"), F.lit(num_blocks)) == block_id
        ).distinct()
        yield benchmark.sparkSession.sparkContext.broadcast(block_items.toArrow())


def _scan(
    texts: DataFrame, block: Broadcast, error_rate: float, min_words: int
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = PieceIndex(block.value["text"].to_pylist(), error_rate, min_words)
        item_ids = block.value["item_id"].combine_chunks()
        for batch in split_text_batches(batches, _CHUNK_BYTES):
            matches = [
                (row_index, *match)
                for row_index, text in enumerate(batch["text"].to_pylist())
                for match in index.search(text)
            ]
            if matches:
                row_indices, item_indices, *metrics = map(pa.array, zip(*matches))
                columns = [
                    batch["document"].take(row_indices),
                    item_ids.take(item_indices),
                    *metrics,
                ]
                yield pa.record_batch(
                    columns, ["document", "item_id", *_METRIC_COLUMNS]
                )

    metrics_schema = ", ".join(f"{name} bigint" for name in _METRIC_COLUMNS)
    return texts.mapInArrow(
        search_partition, f"document {KEY_TYPE}, item_id bigint, {metrics_schema}"
    )

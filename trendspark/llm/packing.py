"""Harmonic packing of tokenized documents into training sequences (Lee and Lee, J. ACM 32, 1985).

A piece is in size class j if at most j pieces of its length fit in a sequence. A class j sequence
is emitted as soon as it holds j pieces, regardless of other pending pieces. Each task can therefore
pack its documents while tokenizing them, with one open sequence per class and no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from trendspark.llm.batches import split_text_batches
from trendspark.llm.documents import text_or_empty
from trendspark.llm.token_ids import ID_TYPE, TextEncoder

MIXED_CLASS = 0

_CHUNK_BYTES = 32 << 20
_TOKENS_PER_BATCH = 1 << 20
_SEQUENCE_BITS = 32
_INTEGER_COLUMNS = [
    "sequence_id",
    "size_class",
    "offset",
    "doc_id",
    "doc_tokens",
    "start",
    "length",
]
_PIECE_SCHEMA = pa.schema(
    dict.fromkeys(_INTEGER_COLUMNS, pa.int64()) | {"ids": pa.binary()}
)


class Piece(NamedTuple):
    """A slice of token ids at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split into the first ``length`` ids and the remainder, which may be empty."""
        doc_id, doc_tokens, start, ids = self
        head = Piece(doc_id, doc_tokens, start, ids[:length].copy())
        return head, Piece(doc_id, doc_tokens, start + length, ids[length:])


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    max_waste: float = 0.02,
    documents_per_task: int = 1000,
    specials_as_text: bool = False,
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id``, and pack every id into exactly one sequence.

    Returns one row per piece: ``sequence_id``, ``size_class``, ``offset`` within the sequence,
    ``doc_id``, ``doc_tokens``, ``start`` within the document, ``length``, and ``ids`` as
    little-endian uint32. A sequence's rows are adjacent and its pieces contiguous. Sequence ids are
    unique but not consecutive, and depend on the input partitioning. Null text is treated as empty
    and yields only ``end_id``. All rows are packed, including duplicates and rows with a null id.

    ``max_waste`` trades padding against document splits; see ``pack_harmonic``. Each task ends with
    one partial sequence, so small inputs are coalesced to average at least ``documents_per_task``
    documents per task. ``specials_as_text`` encodes special token strings as ordinary text.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    sc = docs.sparkSession.sparkContext
    tokenizer_json = sc.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = split_text_batches(batches, _CHUNK_BYTES)
        if (first_chunk := next(chunks, None)) is None:
            return
        encoder = TextEncoder(tokenizer_json.value, specials_as_text)
        documents = _tokenize_batches(chain([first_chunk], chunks), encoder, end_id)
        first_sequence_id = first_chunk["task"][0].as_py() << _SEQUENCE_BITS
        sequences = enumerate(
            pack_harmonic(documents, capacity, max_waste), first_sequence_id
        )
        while sequence_batch := list(
            islice(sequences, 1 + _TOKENS_PER_BATCH // capacity)
        ):
            yield _to_piece_batch(sequence_batch)

    return (
        docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
        .coalesce(max(1, docs.count() // documents_per_task))
        # Document order must be deterministic across task retries.
        .sortWithinPartitions("doc_id", "text")
        .withColumn("task", F.spark_partition_id())
        .mapInArrow(pack_partition, from_arrow_schema(_PIECE_SCHEMA))
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Assemble the output of ``pack_documents`` into one training row per ``sequence_id``.

    ``ids`` is padded to ``capacity`` unless the ``tokens`` count is a power of two. ``offsets``
    holds the start of each piece, so attention can be masked at document boundaries.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("tokens")
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    width = F.when(F.bit_count("tokens") == 1, F.col("tokens")).otherwise(capacity)
    pad = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    padded_ids = F.call_function(
        "rpad", token_ids, (width * ID_TYPE.itemsize).cast("int"), pad
    )
    return sequences.select(
        "sequence_id",
        "tokens",
        F.col("pieces.offset").alias("offsets"),
        padded_ids.alias("ids"),
    )


def pack_harmonic(
    documents: Iterable[Piece], capacity: int, max_waste: float
) -> Iterator[tuple[int, list[Piece]]]:
    """Yield the size class and pieces of each packed sequence.

    A document's remainder is not split if a sequence of pieces that long would waste at most the
    fraction ``max_waste`` of its capacity. Otherwise, the longest piece within that limit is split
    off. With ``max_waste=1``, only documents longer than a sequence are split. Sequences still open
    at the end of the input are concatenated, split at ``capacity`` and emitted as ``MIXED_CLASS``.
    """
    open_sequences = defaultdict(list)
    for remainder in documents:
        while length := min(len(remainder.ids), capacity):
            while capacity % length > max_waste * capacity:
                length = capacity // (capacity // length + 1)
            piece, remainder = remainder.cut(length)
            size_class = capacity // length
            open_sequences[size_class].append(piece)
            if len(open_sequences[size_class]) == size_class:
                yield size_class, open_sequences.pop(size_class)

    pieces, remaining_capacity = [], capacity
    for remainder in chain.from_iterable(open_sequences.values()):
        while len(remainder.ids):
            piece, remainder = remainder.cut(remaining_capacity)
            pieces.append(piece)
            remaining_capacity -= len(piece.ids)
            if not remaining_capacity:
                yield MIXED_CLASS, pieces
                pieces, remaining_capacity = [], capacity
    if pieces:
        yield MIXED_CLASS, pieces


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder, end_id: int
) -> Iterator[Piece]:
    end_token = np.array([end_id], ID_TYPE)
    for batch in batches:
        ids, offsets = encoder.encode(batch["text"])
        for doc_id, token_ids in zip(
            batch["doc_id"].to_pylist(), np.split(ids, offsets[1:-1])
        ):
            yield Piece(
                doc_id, len(token_ids) + 1, 0, np.concatenate([token_ids, end_token])
            )


def _to_piece_batch(
    sequences: list[tuple[int, tuple[int, list[Piece]]]],
) -> pa.RecordBatch:
    rows = []
    for sequence_id, (size_class, pieces) in sequences:
        offset = 0
        for *metadata, ids in pieces:
            rows.append(
                (sequence_id, size_class, offset, *metadata, len(ids), ids.tobytes())
            )
            offset += len(ids)
    return pa.record_batch(list(map(list, zip(*rows))), schema=_PIECE_SCHEMA)

"""Sequence packing tests: each token is packed exactly once and token ids match the tokenizer."""

import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    random_text,
    read_sample_rows,
    create_documents_df,
    tokenizer_path,
)
from tests.support import create_df, rows
from trendspark.llm.packing import (
    MIXED_CLASS,
    Piece,
    assemble_sequences,
    pack_harmonic,
    pack_documents,
)
from trendspark.llm.reports import packed_sequences
from trendspark.llm.token_ids import TextEncoder


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def group_contiguous_pieces(pieces, group_key, offset_key):
    """Group and sort pieces, asserting that each group's offsets are contiguous from 0."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_key]):
        assert piece[offset_key] == sum(
            previous["length"] for previous in groups[piece[group_key]]
        )
        groups[piece[group_key]].append(piece)
    return groups


def pack_lengths(lengths, capacity, max_waste):
    documents = (
        Piece(n, length, 0, np.arange(length)) for n, length in enumerate(lengths)
    )
    sequences = pack_harmonic(documents, capacity, max_waste)
    return [
        (size_class, [len(piece.ids) for piece in pieces])
        for size_class, pieces in sequences
    ]


@pytest.mark.parametrize("specials_as_text", [False, True])
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_tokenizer(name, specials_as_text):
    rng = random.Random(10)
    parts = [*"    \n\n\t\r\x00\x1c\x85\xa0\N{EM SPACE}\N{IDEOGRAPHIC SPACE}'<.1é語🙂—"]
    parts += ["'s", "ll", "the", "мир", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(6000)]
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = specials_as_text
    encoder = TextEncoder(
        Path(tokenizer_path(name)).read_text("utf-8"), specials_as_text
    )
    for batch in (texts, [""], [" "], ["", ""]):
        ids, bounds = encoder.encode(pa.array(["skipped", *batch])[1:])
        for text, text_ids in zip(batch, np.split(ids, bounds[1:-1]), strict=True):
            assert (
                text_ids.tolist()
                == tokenizer.encode(text, add_special_tokens=False).ids
            ), repr(text)


def test_size_class_j_sequence_closes_after_j_documents():
    assert pack_lengths([7, 5, 4, 4, 6, 4, 29, 4, 3, 3], capacity=12, max_waste=1) == [
        (1, [7]),
        (2, [5, 6]),
        (3, [4, 4, 4]),
        (1, [12]),
        (1, [12]),
        (MIXED_CLASS, [5, 4, 3]),
        (MIXED_CLASS, [3]),
    ]


@pytest.mark.parametrize(
    "capacity, max_waste", [(2048, 0.02), (2048, 0.1), (100, 0.0), (1, 0.0)]
)
def test_all_sequences_except_last_respect_max_waste(capacity, max_waste):
    lengths = (1 + np.random.default_rng(1).lognormal(-1.5, 1, 3000) * capacity).astype(
        int
    )
    sequences = pack_lengths(lengths, capacity, max_waste)
    assert sum(sum(pieces) for _, pieces in sequences) == lengths.sum()
    for size_class, pieces in sequences[:-1]:
        assert (1 - max_waste) * capacity <= sum(pieces) <= capacity
        if size_class != MIXED_CLASS:
            assert [capacity // length for length in pieces] == [
                size_class
            ] * size_class


def test_documents_can_be_reconstructed_from_pieces(spark, ids_of):
    docs = {None: "no id", 1: None, 2: "", 3: random_text(1, 20_000)}
    docs |= {n: random_text(n % 50, n % 50) for n in range(10, 300)}
    docs_df = create_documents_df(spark, docs.items()).repartition(4)
    packed_df = pack_documents(
        docs_df, tokenizer_path(), 1, capacity=128, documents_per_task=1
    )
    pieces = packed_df.coalesce(1).toArrow().to_pylist()

    sequences = group_contiguous_pieces(pieces, "sequence_id", "offset")
    assert (
        max(
            sum(piece["length"] for piece in sequence)
            for sequence in sequences.values()
        )
        == 128
    )
    reconstructed = {
        doc_id: np.frombuffer(
            b"".join(piece["ids"] for piece in doc_pieces), "<u4"
        ).tolist()
        for doc_id, doc_pieces in group_contiguous_pieces(
            pieces, "doc_id", "start"
        ).items()
    }
    assert reconstructed == {doc_id: ids_of(text) for doc_id, text in docs.items()}


@pytest.mark.parametrize("copies", [0, 3])
def test_packs_every_duplicate_row(spark, copies):
    packed_df = pack_documents(
        create_documents_df(spark, [(1, "the end")] * copies), tokenizer_path(), 1
    )
    assert rows(packed_df.select("offset", "length")) == [
        (3 * i, 3) for i in range(copies)
    ]


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    placements = [(1, 2, [7]), (1, 0, [5, 6]), (2, 0, [1, 2, 3, 4])]
    pieces = [
        (*position, len(ids), np.array(ids, "<u4").tobytes())
        for *position, ids in placements
    ]
    pieces_df = create_df(
        spark, "sequence_id bigint, offset bigint, length bigint, ids binary", pieces
    )
    sequences = sorted(rows(assemble_sequences(pieces_df, pad_id=9, capacity=6)))
    assert [(*row[:3], np.frombuffer(row[3], "<u4").tolist()) for row in sequences] == [
        (1, 3, [0, 2], [5, 6, 7, 9, 9, 9]),
        (2, 4, [0], [1, 2, 3, 4]),
    ]


def test_report_has_low_padding_and_correct_checksums(spark, data_root, ids_of):
    pieces = packed_sequences(spark, str(data_root / "sf0.001")).toArrow().to_pylist()
    pieces_by_doc = group_contiguous_pieces(pieces, "doc_id", "start")
    for doc_id, text, *_ in read_sample_rows(data_root, "documents"):
        ids = np.array(ids_of(text), "<u4")
        assert sum(piece["length"] for piece in pieces_by_doc[doc_id]) == len(ids)
        for piece in pieces_by_doc[doc_id]:
            piece_ids = ids[piece["start"] : piece["start"] + piece["length"]]
            assert (piece["ids_crc32"], piece["doc_tokens"]) == (
                zlib.crc32(piece_ids),
                len(ids),
            )
    total_capacity = 2048 * len(
        group_contiguous_pieces(pieces, "sequence_id", "offset")
    )
    assert (
        0.98 * total_capacity
        <= sum(piece["length"] for piece in pieces)
        <= total_capacity
    )

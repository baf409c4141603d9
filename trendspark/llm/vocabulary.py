"""Full corpus token counts and the mapping from tokens to hidden Markov model emission symbols.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated by an end token, represented
as the empty string. The most frequent tokens each get a dedicated symbol. All other tokens share
symbols by shape (prefix and suffix), which is the strongest signal of a rare word's language and
part of speech.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.llm.batches import split_text_batches, unpack_binary
from trendspark.llm.bloom import HASH_MULTIPLIER
from trendspark.scratch import materialize_measured

CHUNK_BYTES = 4 << 20

_SHAPE_BITS = 12
_NUM_SHAPES = 1 << _SHAPE_BITS
_MAX_DEDICATED_SYMBOLS = 4096
_DEDICATED_SYMBOL_MIN_COUNT = 50
_MAX_COMMON_BYTES = 32


@dataclass(frozen=True)
class Vocabulary:
    """Token frequencies for a corpus with ``tokens`` total and ``distinct`` unique tokens.

    ``common`` is a broadcast Arrow table of the most frequent tokens (token, uses, symbol), and
    ``rare`` is a materialized table of the rest (token, uses). ``symbol_uses`` and
    ``symbol_tokens`` hold each symbol's occurrence count and distinct token count.
    """

    tokens: int
    distinct: int
    common: Broadcast
    rare: DataFrame
    symbol_uses: np.ndarray
    symbol_tokens: np.ndarray


class EncodedTexts(NamedTuple):
    """Flattened tokens, per-text offsets, and each token's symbol and count (0 unless common)."""

    tokens: pa.Array
    bounds: np.ndarray
    symbols: np.ndarray
    uses: np.ndarray


def count_vocabulary(texts: DataFrame, broadcast_limit: int) -> Vocabulary:
    """Count every token in non-null ``text`` and broadcast at most ``broadcast_limit`` counts."""
    partial_counts = texts.mapInArrow(
        _count_tokens, "token string, shape int, uses bigint"
    )
    counts, totals = materialize_measured(
        partial_counts.groupBy("token").agg(
            F.max("shape").alias("shape"), F.sum("uses").alias("uses")
        ),
        tokens=F.zeroifnull(F.sum("uses")),
        distinct=F.count("*"),
    )
    is_short = F.octet_length("token") <= _MAX_COMMON_BYTES
    is_common = is_short & (
        F.col("uses") > _find_frequency_cutoff(counts.filter(is_short), broadcast_limit)
    )
    common = counts.filter(is_common).toArrow()
    common = common.sort_by(
        [("uses", "descending"), ("token", "ascending")]
    ).combine_chunks()

    frequencies = common["uses"].to_numpy()
    symbols = common["shape"].to_numpy().astype(np.uint16)
    num_dedicated = min(
        _MAX_DEDICATED_SYMBOLS,
        np.count_nonzero(frequencies >= _DEDICATED_SYMBOL_MIN_COUNT),
    )
    symbols[:num_dedicated] = _NUM_SHAPES + np.arange(num_dedicated)
    symbol_uses = np.bincount(symbols, frequencies, _NUM_SHAPES + num_dedicated)
    symbol_tokens = np.bincount(symbols, minlength=_NUM_SHAPES + num_dedicated)
    rare = counts.filter(~is_common)
    for shape, total, distinct in (
        rare.groupBy("shape").agg(F.sum("uses"), F.count("*")).collect()
    ):
        symbol_uses[shape] += total
        symbol_tokens[shape] += distinct

    lookup_table = pa.table(
        {"token": common["token"], "uses": frequencies, "symbol": symbols}
    )
    return Vocabulary(
        **totals,
        common=texts.sparkSession.sparkContext.broadcast(lookup_table),
        rare=rare.select("token", "uses"),
        symbol_uses=symbol_uses,
        symbol_tokens=symbol_tokens,
    )


def encode(texts: pa.Array, common: pa.Table) -> EncodedTexts:
    """Tokenize non-null texts and look up each token in the common token table."""
    tokens, offsets = _tokenize(texts)
    indices = pc.index_in(tokens, common["token"]).fill_null(-1).to_numpy()
    frequencies = np.append(common["uses"].to_numpy(), 0)[indices]
    symbols = np.append(common["symbol"].to_numpy(), np.uint16(0))[indices]
    symbols[indices < 0] = _hash_token_shapes(tokens.filter(indices < 0))
    return EncodedTexts(tokens, offsets, symbols, frequencies)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    # Append a space so the split yields a trailing empty string, which is the end token.
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts).cast(pa.string()), " ", ""
    )
    token_lists = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))
    return token_lists.values, token_lists.offsets.to_numpy()


def _hash_token_shapes(tokens: pa.Array) -> np.ndarray:
    """Hash the first two and last two bytes of each token. The end token maps to 0."""
    data, offsets = unpack_binary(tokens)
    non_empty = np.flatnonzero(np.diff(offsets))
    first = offsets[non_empty]
    last = offsets[non_empty + 1] - 1
    affix_bytes = np.zeros(len(non_empty), np.uint64)
    for position in (
        first,
        np.minimum(first + 1, last),
        np.maximum(last - 1, first),
        last,
    ):
        affix_bytes = affix_bytes << 8 | data[position]
    shapes = np.zeros(len(tokens), np.int32)
    shapes[non_empty] = affix_bytes * HASH_MULTIPLIER >> (64 - _SHAPE_BITS)
    return shapes


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, 2 * CHUNK_BYTES):
        tokens, counts = pc.value_counts(_tokenize(batch["text"])[0]).flatten()
        yield pa.record_batch(
            [tokens, pa.array(_hash_token_shapes(tokens)), counts],
            ["token", "shape", "uses"],
        )


def _find_frequency_cutoff(counts: DataFrame, limit: int) -> int:
    """Return the lowest frequency that at most ``limit`` tokens exceed."""
    histogram = (
        counts.groupBy("uses")
        .count()
        .orderBy(F.desc("uses"))
        .limit(limit + 1)
        .toArrow()
    )
    exceeds_limit = np.cumsum(histogram["count"].to_numpy()) > limit
    return int(histogram["uses"].to_numpy()[exceeds_limit].max(initial=0))

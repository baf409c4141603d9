"""Text scoring with a hidden Markov language model trained on the corpus itself.

Emission has two stages: a state emits a symbol with learned probabilities, then the symbol emits
one of its tokens, or an unseen token, in proportion to smoothed counts. This keeps the number of
learned parameters fixed while retaining a separate count for every token in the corpus.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.llm.batches import pack_binary, split_text_batches, unpack_binary
from trendspark.llm.documents import text_or_empty
from trendspark.llm.hmm import (
    Hmm,
    expected_counts,
    initialize_model,
    log10_likelihoods,
    reestimate_model,
)
from trendspark.llm.vocabulary import CHUNK_BYTES, Vocabulary, count_vocabulary, encode
from trendspark.operators.skew import lookup_join
from trendspark.scratch import Scratch, materialize


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: token counts, HMM parameters and the additive ``smoothing`` constant."""

    vocabulary: Vocabulary
    hmm: Hmm
    smoothing: float


def train_language_model(
    docs: DataFrame,
    states: int = 12,
    iterations: int = 6,
    smoothing: float = 0.1,
    broadcast_tokens: int = 1 << 18,
    seed: int = 0,
) -> LanguageModel:
    """Fit the model to the full ``text`` of every row using Baum-Welch.

    Each iteration computes expected counts per partition and sums them in Spark. Null texts are
    treated as empty, rows are not deduplicated, and empty input makes all symbols equally likely.
    Counts for up to ``broadcast_tokens`` short tokens are broadcast; the rest are joined when
    scoring.
    """
    texts = docs.select(text_or_empty().alias("text"))
    vocabulary = count_vocabulary(texts, broadcast_tokens)
    common_tokens = vocabulary.common

    def to_symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, CHUNK_BYTES):
            encoded = encode(batch["text"], common_tokens.value)
            yield pa.record_batch(
                [pack_binary(encoded.symbols, encoded.bounds)], ["symbols"]
            )

    scratch = Scratch()
    sequences = scratch.write(texts.mapInArrow(to_symbols, "symbols binary"))
    weights = _symbol_weights(vocabulary, smoothing)
    frequencies = weights / weights.sum()
    hmm = initialize_model(frequencies, states, seed)
    for _ in range(iterations):
        hmm = reestimate_model(_sum_expected_counts(sequences, hmm), frequencies)
    scratch.keep_last(0)
    return LanguageModel(vocabulary, hmm, smoothing)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score the text of each row with the language model.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.
    ``score`` is the exact log10 probability of the full text, summed over all state paths.
    ``base_score`` is the smoothed unigram baseline, and ``n_known`` counts the tokens seen in
    training. A null or empty text is just the end token; null and duplicate ids are also scored.
    """
    vocabulary = model.vocabulary
    smoothing = model.smoothing
    partial_scores = _score_without_rare_counts(docs, model)
    scores_with_id = materialize(
        partial_scores.withColumn("row", F.monotonically_increasing_id())
    )
    rare_stats = (
        lookup_join(
            scores_with_id.select("row", F.explode("rare").alias("token")),
            vocabulary.rare,
            "token",
        )
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(1 + F.col("uses") / smoothing)).alias("rare_weight"),
        )
    )
    log_weight = F.col("token_weight") + F.zeroifnull("rare_weight")
    log_normalizer = math.log10(
        vocabulary.tokens + smoothing * (vocabulary.distinct + 1)
    )
    return scores_with_id.join(rare_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("common_known") + F.zeroifnull("rare_known")).alias("n_known"),
        F.lit(vocabulary.tokens).cast("bigint").alias("train_tokens"),
        (log_weight - F.col("n_tokens") * log_normalizer).alias("base_score"),
        (log_weight + F.col("symbol_score")).alias("score"),
    )


def _symbol_weights(vocabulary: Vocabulary, smoothing: float) -> np.ndarray:
    """Sum the smoothed token counts for each symbol, including one unseen token."""
    return vocabulary.symbol_uses + smoothing * (vocabulary.symbol_tokens + 1)


def _sum_expected_counts(sequences: DataFrame, hmm: Hmm) -> np.ndarray:
    """Compute the expected counts for each partition and return their sum."""
    state_cols = [f"state_{state}" for state in range(len(hmm.start))]
    shape = (1 + len(state_cols) + len(hmm.emission), len(state_cols))

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        for batch in batches:
            data, offsets = unpack_binary(batch["symbols"])
            counts += expected_counts(hmm, data.view(np.uint16), offsets // 2)
        nonzero_rows = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *counts[nonzero_rows].T], ["row", *state_cols]
        )

    schema = ", ".join(["row bigint", *(f"{name} double" for name in state_cols)])
    sums = (
        sequences.mapInArrow(compute_partial_counts, schema)
        .groupBy("row")
        .sum(*state_cols)
        .toArrow()
    )
    nonzero_rows, *columns = (column.to_numpy() for column in sums.columns)
    counts = np.zeros(shape)
    counts[nonzero_rows] = np.column_stack(columns)
    return counts


def _score_without_rare_counts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute partial scores, treating non-broadcast tokens as unseen and listing them in ``rare``."""
    hmm = model.hmm
    common_tokens = model.vocabulary.common
    smoothing = model.smoothing
    scaled_hmm = hmm._replace(
        emission=hmm.emission / _symbol_weights(model.vocabulary, smoothing)[:, None]
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, CHUNK_BYTES):
            tokens, offsets, symbols, counts = encode(
                batch["text"], common_tokens.value
            )
            lengths = np.diff(offsets).astype(np.int64)
            num_known = np.add.reduceat(counts > 0, offsets[:-1], dtype=np.int64)
            rare_offsets = np.r_[0, np.cumsum(lengths - num_known)]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": lengths,
                    "common_known": num_known,
                    "token_weight": np.add.reduceat(
                        np.log10(counts + smoothing), offsets[:-1]
                    ),
                    "symbol_score": log10_likelihoods(scaled_hmm, symbols, offsets),
                    "rare": pa.ListArray.from_arrays(
                        rare_offsets, tokens.filter(counts == 0)
                    ),
                }
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        score_batches,
        "doc_id bigint, n_tokens bigint, common_known bigint, token_weight double, "
        "symbol_score double, rare array<string>",
    )

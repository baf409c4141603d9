"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. Every slot stores one bit (lane) per
language, so a few probes return the bitmask of all languages that contain an n-gram.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendspark.functions.evaluation import nested_literal
from trendspark.llm.bloom import HASH_MULTIPLIER, build_bloom_filter, probed_slots
from trendspark.llm.documents import text_or_empty
from trendspark.scratch import Scratch

UNDETERMINED = "und"

_WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
_MAX_ORDER = 5
_NUM_HASHES = 3
_SLOTS_PER_GRAM = 8
_SLICE_CHARS = 1 << 14
_NGRAMS_PER_FLUSH = 1 << 22
_BITS_OF_BYTE = np.arange(256)[:, None] >> np.arange(8) & 1


@dataclass(frozen=True)
class LanguageFilters:
    """A trained model: the languages, most frequent first, and their broadcast Bloom filters.

    ``shared`` holds a row of mask bytes per slot, and each language's false-positive rate.
    """

    languages: list[str]
    shared: Broadcast

    def identify(self, text_col: str = "text") -> Column:
        """Classify each full text, returning a struct of ``lang``, ``score`` and ``ngrams``.

        N-grams of one to five characters are taken from the lower-cased, space-padded words. The
        score is the fraction found in a language's filter, corrected for false positives. The
        highest score wins, with ties going to the more frequent language. The result is ``und``
        with score 0 if the text is null or has no letters, or if the model has no languages.
        """
        languages = self.languages
        broadcast_filters = self.shared

        @F.arrow_udf("lang string, score double, ngrams bigint")
        def identify_language(texts: pa.Array) -> pa.Array:
            predictions = []
            for text in texts:
                scores, num_ngrams = _score_languages(
                    text.as_py(), *broadcast_filters.value
                )
                lang, score = UNDETERMINED, 0.0
                if num_ngrams and languages:
                    lang = languages[scores.argmax()]
                    score = float(scores.max())
                predictions.append({"lang": lang, "score": score, "ngrams": num_ngrams})
            fields = {"lang": pa.string(), "score": pa.float64(), "ngrams": pa.int64()}
            return pa.array(predictions, pa.struct(fields))

        return identify_language(text_or_empty(text_col))


def train_filters(
    labelled_docs: DataFrame,
    sample_rows: int = 5000,
    min_relative_frequency: float = 0.25,
    max_bytes: int = 64 << 20,
) -> LanguageFilters:
    """Train per-language Bloom filters on the ``text`` of rows with a non-null ``lang``.

    About ``sample_rows`` rows per language (all, if it has fewer) are sampled by text hash and
    deduplicated. Real documents quote other languages, so presence alone is a weak signal: an
    n-gram is added to a language only if its frequency there is at least ``min_relative_frequency``
    times its highest frequency in any language. The filters use at most ``max_bytes``. Hitting that
    limit raises the false-positive rate, which scoring corrects for, but drops no n-grams.
    """
    texts = labelled_docs.filter("lang IS NOT NULL").select(
        "lang", text_or_empty().alias("text")
    )
    doc_counts = sorted(
        texts.groupBy("lang").count().collect(), key=lambda row: (-row[1], row[0])
    )
    languages = [lang for lang, _ in doc_counts]
    lane_by_lang = nested_literal(
        {lang: lane for lane, lang in enumerate(languages)}, "map<string, int>"
    )
    sample_rates = nested_literal(
        [sample_rows / count for _, count in doc_counts], "array<double>"
    )
    hash_fraction = F.pmod(F.xxhash64("text"), F.lit(1 << 53)) / (1 << 53)
    texts_with_lane = texts.select(lane_by_lang[F.col("lang")].alias("lane"), "text")
    sample = texts_with_lane.filter(
        hash_fraction < sample_rates[F.col("lane")]
    ).distinct()

    scratch = Scratch()
    partial_counts = sample.mapInArrow(
        _count_ngrams, "lane int, hash bigint, uses bigint"
    )
    counts = scratch.write(
        partial_counts.groupBy("lane", "hash").agg(F.sum("uses").alias("uses"))
    )
    totals = [1] * len(languages)
    max_distinct_ngrams = 1
    for row in counts.groupBy("lane").agg(F.sum("uses"), F.count("*")).collect():
        totals[row[0]], max_distinct_ngrams = row[1], max(max_distinct_ngrams, row[2])
    frequency = F.col("uses") / nested_literal(totals, "array<bigint>")[F.col("lane")]
    relative_frequency = frequency / F.max(frequency).over(Window.partitionBy("hash"))
    typical_ngrams = counts.withColumn("relative", relative_frequency).filter(
        F.col("relative") >= min_relative_frequency
    )

    mask_bytes = max(1, math.ceil(len(languages) / 8))
    target_bits = max(16, math.ceil(math.log2(_SLOTS_PER_GRAM * max_distinct_ngrams)))
    slot_bits = max(6, min(target_bits, math.floor(math.log2(max_bytes / mask_bytes))))
    masks = build_bloom_filter(
        typical_ngrams, slot_bits, _NUM_HASHES, 8 * mask_bytes
    ).reshape(-1, mask_bytes)
    scratch.keep_last(0)
    false_positive_rates = (
        _popcounts(masks)[: len(languages)] / len(masks)
    ) ** _NUM_HASHES
    sc = labelled_docs.sparkSession.sparkContext
    return LanguageFilters(languages, sc.broadcast((masks, false_positive_rates)))


def filter_by_language_score(
    docs: DataFrame, model: LanguageFilters, min_score: float = 0.2
) -> DataFrame:
    """Return the rows, unchanged, whose ``text`` has a letter and scores at least ``min_score``.

    If the model has no languages, only texts without letters are filtered out.
    """
    prediction = model.identify()
    threshold = min_score if model.languages else 0
    return docs.filter((prediction["ngrams"] > 0) & (prediction["score"] >= threshold))


def _hash_ngrams(text: str) -> Iterator[np.ndarray]:
    """Yield the hashes of all n-grams in a text, in chunks of bounded size."""
    words = _WORD.findall(text.lower())
    code_points = np.frombuffer(
        f" {' '.join(words)} ".encode("utf-32-le") if words else b"", "<u4"
    )
    for start in range(0, len(code_points), _SLICE_CHARS):
        chunk_with_overlap = code_points[
            start : start + _SLICE_CHARS + _MAX_ORDER - 1
        ].astype(np.uint64)
        chunk = chunk_with_overlap[:_SLICE_CHARS]
        hashes = chunk_with_overlap
        hashes_by_order = [chunk[chunk != ord(" ")]]
        for shift in range(1, _MAX_ORDER):
            hashes = hashes[:-1] * HASH_MULTIPLIER + chunk_with_overlap[shift:]
            hashes_by_order.append(hashes[:_SLICE_CHARS])
        yield np.concatenate(hashes_by_order)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count n-grams per lane within a task, flushing partial counts whenever the buffer fills."""
    buffers, num_buffered = {}, 0

    def flush_counts() -> Iterator[pa.RecordBatch]:
        while buffers:
            lane, parts = buffers.popitem()
            hashes, counts = np.unique(np.concatenate(parts), return_counts=True)
            lanes = np.full(len(hashes), lane, np.int32)
            yield pa.record_batch(
                [lanes, hashes.view(np.int64), counts], ["lane", "hash", "uses"]
            )

    for batch in batches:
        for lane, text in zip(batch["lane"].to_pylist(), batch["text"]):
            for hashes in _hash_ngrams(text.as_py()):
                buffers.setdefault(lane, []).append(hashes)
                num_buffered += len(hashes)
                if num_buffered >= _NGRAMS_PER_FLUSH:
                    yield from flush_counts()
                    num_buffered = 0
    yield from flush_counts()


def _popcounts(masks: np.ndarray) -> np.ndarray:
    """Count, for each lane, the rows of ``masks`` that have its bit set."""
    return np.concatenate(
        [np.bincount(byte, minlength=256) @ _BITS_OF_BYTE for byte in masks.T]
    )


def _score_languages(
    text: str, masks: np.ndarray, false_positive_rates: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return each language's estimated n-gram match rate, and the text's total n-gram count."""
    hits = np.zeros(len(false_positive_rates))
    num_ngrams = 0
    for hashes in _hash_ngrams(text):
        probes = probed_slots(hashes, len(masks).bit_length() - 1, _NUM_HASHES)
        match_masks = reduce(
            np.bitwise_and, (masks.take(slots, axis=0) for slots in probes)
        )
        hits += _popcounts(match_masks)[: len(hits)]
        num_ngrams += len(hashes)
    excess_hit_rates = hits / max(num_ngrams, 1) - false_positive_rates
    return (
        np.clip(excess_hit_rates / np.maximum(1 - false_positive_rates, 1e-9), 0, 1),
        num_ngrams,
    )

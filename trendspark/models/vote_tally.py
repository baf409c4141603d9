"""Tiled aggregation of word-to-tag votes into tag scores for each text."""

import math
import sys
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.operators.grouping import aggregate, group_by_tile
from trendspark.operators.ranking import top_k_per_group
from trendspark.operators.skew import broadcast_if_small
from trendspark.scratch import materialize, materialize_measured
from trendspark.session import get_shuffle_partitions

TILE_WORDS = 1 << 22
TILE_VOTES = 1 << 22

_NAMES_PER_ROW = 1 << 12
_PACKED_VOTES_SCHEMA = (
    "word string, tags array<int>, weights array<double>, "
    "names array<string>, priors array<double>, shard bigint"
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def top_k_tags(
    texts: DataFrame, votes: DataFrame, key_cols: list[str], k: int
) -> DataFrame:
    """Return the exact top ``k`` tags per key, scored by ``prior`` plus the votes of its ``words``.

    ``votes`` has columns ``word``, ``tweet_word``, ``prior`` and ``weight``. Texts are
    hash-partitioned into blocks and tags into shards. Each task receives one block and one shard's
    votes for that block's words, and emits up to ``k`` tags per text. This avoids materializing
    text-vote pairs, of which a common word produces thousands. Votes are packed before being
    replicated to the blocks, so each copy costs only a tag index and a weight.
    """
    spark = texts.sparkSession
    texts, metrics = materialize_measured(
        aggregate(texts, key_cols, words="flatten(collect_list(words))"),
        words=F.expr("zeroifnull(sum(size(words)))"),
    )
    num_shards = max(1, math.ceil(votes.count() / TILE_VOTES))
    parallelism = spark.sparkContext.defaultParallelism
    num_blocks = math.ceil(max(metrics["words"] / TILE_WORDS, parallelism / num_shards))

    texts = texts.withColumn("block", F.pmod(F.xxhash64(*key_cols), F.lit(num_blocks)))
    block_words = texts.select("block", F.explode("words").alias("word"))
    blocks_by_word = materialize(
        aggregate(block_words, ["word"], blocks="collect_set(block)")
    )
    replicated_texts = texts.selectExpr(
        "*", f"explode(sequence(0L, {num_shards - 1})) AS shard"
    )
    sharded_votes = votes.withColumn(
        "shard", F.pmod(F.xxhash64("tweet_word"), F.lit(num_shards))
    )
    packed = group_by_tile(sharded_votes, ["shard"], 4 * num_shards).applyInArrow(
        _pack_shard, _PACKED_VOTES_SCHEMA
    )
    replicated_votes = packed.join(
        broadcast_if_small(blocks_by_word), "word", "left"
    ).selectExpr(
        *packed.columns,
        f"explode(IF(word IS NULL, sequence(0L, {num_blocks - 1}), blocks)) AS block",
    )

    tile_keys = ["block", "shard"]
    num_partitions = min(4 * num_blocks * num_shards, 8 * get_shuffle_partitions(spark))
    schema = (
        texts.select(*key_cols)
        .schema[:]
        .add("tweet_word", "string")
        .add("score", "double")
    )
    scores = (
        group_by_tile(replicated_texts, tile_keys, num_partitions)
        .cogroup(group_by_tile(replicated_votes, tile_keys, num_partitions))
        .applyInArrow(
            lambda block, shard: _score_tile(block, shard, key_cols, k), schema
        )
    )
    return top_k_per_group(scores, key_cols, [F.desc("score"), "tweet_word"], k).drop(
        "score"
    )


def _pack_shard(votes: pa.Table) -> pa.Table:
    """Pack votes into one row per ``word``, with its ``weights`` and dictionary-encoded ``tags``.

    Rows with a null word hold the dictionary: the shard's sorted tag ``names`` and ``priors``.
    """
    words = pc.unique(votes["word"])
    tag_names = pc.unique(votes["tweet_word"]).sort()
    word_ids = _index_in(votes["word"], words)
    word_order = np.argsort(word_ids)
    word_offsets = [0, *np.cumsum(np.bincount(word_ids)).tolist()]
    vote_columns = {
        "word": words,
        "tags": _to_list_array(
            pc.index_in(votes["tweet_word"], tag_names).take(word_order), word_offsets
        ),
        "weights": _to_list_array(votes["weight"].take(word_order), word_offsets),
    }
    tags = votes.take(_index_in(tag_names, votes["tweet_word"].combine_chunks()))
    tag_offsets = [*range(0, len(tags), _NAMES_PER_ROW), len(tags)]
    tag_columns = {
        "names": _to_list_array(tags["tweet_word"], tag_offsets),
        "priors": _to_list_array(tags["prior"], tag_offsets),
    }
    packed = pa.concat_tables(
        [pa.table(vote_columns), pa.table(tag_columns)], promote_options="default"
    )
    return packed.append_column("shard", pa.repeat(votes["shard"][0], len(packed)))


def _score_tile(
    texts: pa.Table, packed: pa.Table, key_cols: list[str], k: int
) -> pa.Table:
    tag_table = pa.table(
        {name: pc.list_flatten(packed[name]) for name in ("names", "priors")}
    )
    tag_table = tag_table.sort_by("names")
    tag_names = tag_table["names"]
    priors = tag_table["priors"].to_numpy()
    vote_sums = np.zeros(len(tag_table))
    words = packed["word"].combine_chunks()
    weights = pc.list_flatten(packed["weights"]).to_numpy()
    tag_ids = pc.list_flatten(packed["tags"]).to_numpy().astype(np.intp)
    offsets = [
        0,
        *np.cumsum(
            pc.list_value_length(packed["tags"]).fill_null(0).to_numpy()
        ).tolist(),
    ]

    word_ids = _index_in(pc.list_flatten(texts["words"]), words)
    text_ends = np.cumsum(pc.list_value_length(texts["words"]).to_numpy())
    row_indices, top_tag_ids, scores = [], [], []
    for row_index, (start, end) in enumerate(pairwise([0, *text_ends.tolist()])):
        spans = [
            slice(*offsets[word_id : word_id + 2])
            for word_id in word_ids[start:end]
            if word_id >= 0
        ]
        if not spans:
            continue
        candidate_ids = np.concatenate([tag_ids[span] for span in spans])
        np.add.at(
            vote_sums, candidate_ids, np.concatenate([weights[span] for span in spans])
        )
        totals = (priors[candidate_ids] + vote_sums[candidate_ids]).round(9)
        vote_sums[candidate_ids] = 0
        # A tag appears at most once per word, so the top k * len(spans) entries hold the top k tags.
        limit = min(k * len(spans), len(candidate_ids))
        top_mask = totals >= np.partition(totals, -limit)[-limit]
        for neg_score, tag_id in sorted(
            set(zip((-totals[top_mask]).tolist(), candidate_ids[top_mask].tolist()))
        )[:k]:
            row_indices.append(row_index)
            top_tag_ids.append(tag_id)
            scores.append(-neg_score)
    result_keys = texts.select(key_cols).take(pa.array(row_indices, pa.int64()))
    result = result_keys.append_column(
        "tweet_word", tag_names.take(pa.array(top_tag_ids, pa.int64()))
    )
    return result.append_column("score", pa.array(scores, pa.float64()))


def _to_list_array(values: pa.ChunkedArray, offsets: list[int]) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets, values.combine_chunks())


def _index_in(values: pa.ChunkedArray, value_set: pa.Array) -> np.ndarray:
    """Return each value's index in ``value_set``, or -1 if it is missing."""
    return pc.index_in(values, value_set).fill_null(-1).to_numpy().astype(np.intp)

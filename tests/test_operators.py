"""Tests for the generic operators, compared against brute-force results."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, create_df, rows
from trendspark.operators import pairs, skew
from trendspark.operators.gram import column_products
from trendspark.operators.ranking import top_k, top_k_per_group, with_index
from trendspark.operators.sequence import pair_adjacent_rows, with_preceding_aggregates
from trendspark.scratch import materialize
from trendspark.session import temporary_settings


@pytest.fixture(scope="module")
def series():
    """Return (group, position, value) rows with both dense and sparse positions."""
    rng = random.Random(2)
    positions = sorted(
        {rng.randrange(-(1 << bits), 1 << bits) for bits in [8, 17, 40, 62] * 60}
    )
    return [
        (rng.choice("aab"), position, rng.randrange(-50, 50)) for position in positions
    ]


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame: a third of the rows share one key, and some keys are null."""
    return spark.range(3000).selectExpr(
        "id", "IF(id % 3 = 0, 7, nullif(id % 500, 1)) AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, hot_rows, how):
    lookup_df = create_df(
        spark, "key bigint, name string", [(7, "a"), (7, "b"), (8, "c"), (None, "d")]
    )
    expected = rows(hot_rows.join(lookup_df, "key", how))
    assert_rows(skew.salted_join(hot_rows, lookup_df, "key", how), expected)


def test_salting_spreads_hot_key_across_partitions(spark, hot_rows, no_broadcasts):
    lookup_df = materialize(spark.range(500).toDF("key"))
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = rows(
            skew.lookup_join(hot_rows, lookup_df, "key")
            .groupBy(F.spark_partition_id())
            .count()
        )
    assert max(size for _, size in partition_sizes) < 3000 / 4


def test_only_small_materialized_tables_are_broadcast(spark, monkeypatch):
    materialized_df = materialize(spark.range(1000))
    assert skew.fits_broadcast(materialized_df)
    assert not skew.fits_broadcast(spark.range(1000))
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 100)
    assert not skew.fits_broadcast(materialized_df)


def test_running_totals_carry_across_blocks(spark, series):
    df = create_df(spark, "group string, position bigint, value bigint", series)
    result = with_preceding_aggregates(
        df.withColumn("peak", F.col("value")),
        ["group"],
        ["position"],
        ["value"],
        ["peak"],
    )
    expected = []
    for group, position, _ in series:
        preceding = [value for g, p, value in series if g == group and p < position]
        expected.append((position, sum(preceding), max(preceding, default=None)))
    assert_rows(result.select("position", "value_before", "peak_before"), expected)


def test_adjacent_rows_are_paired_across_block_boundaries(spark, series):
    df = create_df(spark, "group string, position bigint, value bigint", series)
    expected = [
        (group, earlier[2], later[1])
        for group in "ab"
        for earlier, later in pairwise(row for row in series if row[0] == group)
    ]
    assert_rows(
        pair_adjacent_rows(df, ["group"], "position", "position", "value"), expected
    )


def test_index_has_no_gaps_across_partitions(spark):
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        indexed_df, count = with_index(spark.range(500), [F.desc("id")], "index")
    assert count == 500
    assert_rows(indexed_df, [(value, 499 - value) for value in range(500)])


def test_top_k_applies_limit_before_shuffle(spark, capsys):
    df = spark.range(100).selectExpr("id % 2 AS group", "id")
    overall_df = top_k(df, [F.desc("id")], 1)
    grouped_df = top_k_per_group(df, ["group"], ["id"], 2)
    assert_rows(overall_df, [(1, 1, 99)])
    assert_rows(grouped_df, [(0, 1, 0), (0, 2, 2), (1, 1, 1), (1, 2, 3)])

    overall_df.explain()
    grouped_df.explain()
    plans = capsys.readouterr().out
    assert "TakeOrderedAndProject" in plans and "row_number(), 2, Partial" in plans


def test_tiled_pairs_yields_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr(pairs, "TILE_SIDE", 4)
    sizes = {"large": 23, "small": 3, "single": 1}
    members = [
        (group, size, item) for group, size in sizes.items() for item in range(size)
    ]
    df = create_df(spark, "group string, size int, item int", members)
    assert_rows(
        pairs.tiled_pairs(df, ["group"], "item", F.col("size")),
        [
            (group, *pair)
            for group, size in sizes.items()
            for pair in combinations(range(size), 2)
        ],
    )


def test_tiled_pairs_are_partitioned_by_leading_item(spark, monkeypatch):
    monkeypatch.setattr(pairs, "TILE_SIDE", 4)
    sizes = {"large": 23, None: 9, "small": 3, "single": 1}
    members = [
        (group, n, item) for group, n in sizes.items() for item in [None, *range(n)]
    ]
    df = create_df(spark, "group string, size int, item int", members)
    pairs_df = pairs.tiled_pairs(
        df, ["group"], "item", F.col("size"), leads=lambda a, b: a > b
    )
    assert_rows(
        pairs_df,
        [
            (group, b, a)
            for group, n in sizes.items()
            for a, b in combinations(range(n), 2)
        ],
    )
    assert pairs_df.select("a", F.spark_partition_id()).distinct().count() == 22


def test_repeated_pair_counts_are_exact_for_large_itemsets(spark):
    rng = random.Random(3)
    items = [f"i{number}" for number in range(120)]
    itemsets = [
        (sorted(rng.sample(items, size)), copies)
        for size, copies in [
            (100, 1),
            (60, 1),
            (60, 1),
            (40, 2),
            (33, 1),
            *[(5, 1)] * 40,
            (0, 9),
        ]
    ]
    pair_counts = Counter()
    for members, copies in itemsets:
        pair_counts.update(dict.fromkeys(combinations(members, 2), copies))

    itemsets_df = materialize(
        create_df(spark, "items array<string>, copies bigint", itemsets)
    )
    assert_rows(
        pairs.count_repeated_pairs(itemsets_df, largest=100),
        [(*pair, count) for pair, count in pair_counts.items() if count >= 2],
    )


@pytest.mark.parametrize(
    "entries_per_task", [10**6, 300], ids=["one band", "several bands"]
)
def test_column_products_match_dense_gram_matrix(spark, entries_per_task):
    rng = np.random.default_rng(4)
    matrix = rng.integers(1, 11, (40, 400)) / 2
    matrix[1:, 1:] *= rng.random((39, 399)) < 0.1
    nonzero_mask = (matrix > 0).astype(int)
    cooccurrences = nonzero_mask.T @ nonzero_mask
    products = matrix.T @ matrix

    entries = [
        (row, column, matrix[row, column])
        for row, column in np.argwhere(matrix).tolist()
    ]
    df = create_df(spark, "row bigint, column bigint, value double", entries)
    expected = np.argwhere(np.triu(cooccurrences >= 3, 1)).tolist()
    assert_rows(
        column_products(df, 400, len(entries), 3, entries_per_task),
        [(a, b, int(cooccurrences[a, b]), float(products[a, b])) for a, b in expected],
    )

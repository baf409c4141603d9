"""Count item co-occurrences when group sizes are heavily skewed."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.operators.skew import lookup_join
from trendspark.scratch import materialize
from trendspark.session import get_shuffle_partitions

SHORT_SET = 32
TILE_SIDE = 256

Leads = Callable[[Column, Column], Column]


def tiled_pairs(
    members_df: DataFrame,
    group_cols: Sequence[str],
    item: str,
    size: Column,
    leads: Leads | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Generate the pairs ``a < b`` of each group's distinct items, in tiles of bounded size.

    ``size`` is an upper bound on the group's item count. A group larger than one tile is split by
    hash, and its tiles go to different tasks. The cost is still quadratic in ``size``, so callers
    should first filter out groups that they can handle another way.

    If ``leads`` is given, return the pairs that satisfy ``leads(a, b)`` instead. They are hash
    partitioned by ``a`` into ``num_partitions``, so they can be counted and joined on ``a`` without
    another shuffle. To avoid skew, ``leads`` should never accept a very frequent item as ``a``.
    """
    num_buckets = F.ceil(size / TILE_SIDE).cast("int")
    item_bucket = F.col("_own")
    other_bucket = F.col("_other")
    replicated_df = members_df.select(
        *group_cols,
        item,
        F.pmod(F.hash(item), num_buckets).alias("_own"),
        F.explode(F.sequence(F.lit(0), num_buckets - 1)).alias("_other"),
    ).withColumns(
        {
            "_low": F.least(item_bucket, other_bucket),
            "_high": F.greatest(item_bucket, other_bucket),
        }
    )

    tile_keys = [*group_cols, "_low", "_high"]
    shuffle_partitions = get_shuffle_partitions(members_df.sparkSession)
    # An explicit partition count stops AQE from coalescing partitions that are about to expand.
    tiles = replicated_df.repartition(shuffle_partitions, *tile_keys).groupBy(
        *tile_keys
    )
    tile_items_df = tiles.agg(
        F.collect_list(F.when(item_bucket == F.col("_low"), F.col(item))).alias(
            "_rows"
        ),
        F.collect_list(F.when(item_bucket == F.col("_high"), F.col(item))).alias(
            "_columns"
        ),
    )
    if leads:
        return _pairs_by_leader(
            tile_items_df, group_cols, leads, num_partitions or shuffle_partitions
        )
    exploded_df = tile_items_df.withColumn("_x", F.explode("_rows")).withColumn(
        "_y", F.explode("_columns")
    )
    return exploded_df.filter("_low != _high OR _x < _y").select(
        *group_cols, F.least("_x", "_y").alias("a"), F.greatest("_x", "_y").alias("b")
    )


def count_repeated_pairs(sets_df: DataFrame, largest: int) -> DataFrame:
    """Return exact counts (``together``) of string pairs ``a < b`` found in at least two sets.

    ``sets_df`` is a materialized table of distinct sorted ``items`` arrays, each with its frequency
    in ``copies``. ``largest`` is the maximum array length.
    """
    short_sets_df = sets_df.filter(F.size("items") <= SHORT_SET)
    short_pairs_df = short_sets_df.withColumn("a", F.explode("items")).withColumn(
        "b", F.explode("items")
    )
    short_pairs_df = short_pairs_df.filter("a < b").select("a", "b", "copies")
    if largest <= SHORT_SET:
        counts_df = _count_pairs(short_pairs_df)
    else:
        counts_df = _count_with_long_sets(
            short_pairs_df, sets_df.filter(F.size("items") > SHORT_SET)
        )
    return counts_df.filter(F.col("together") >= 2)


def both_ways(pairs: DataFrame, a: str, b: str) -> DataFrame:
    """Return each row both unchanged and with columns ``a`` and ``b`` swapped, in one pass."""
    directions_sql = f"inline(array(struct({a}, {b}), struct({b} AS {a}, {a} AS {b})))"
    return pairs.selectExpr(
        directions_sql, *(name for name in pairs.columns if name not in (a, b))
    )


def _pairs_by_leader(
    tile_items_df: DataFrame,
    group_cols: Sequence[str],
    leads: Leads,
    num_partitions: int,
) -> DataFrame:
    """Shuffle each item ``a`` with an array of its matches in the tile, then explode into pairs."""
    # Sorted arrays from the same tile share suffixes, so they compress well.
    stacked_df = tile_items_df.selectExpr(
        *group_cols,
        "stack(2, _rows, sort_array(_columns), IF(_low = _high, NULL, _columns), sort_array(_rows))"
        " AS (_near, _far)",
    )
    adjacency_df = stacked_df.withColumn("a", F.explode("_near")).select(
        *group_cols, "a", F.filter("_far", lambda b: leads(F.col("a"), b)).alias("_led")
    )
    return adjacency_df.repartition(num_partitions, "a").select(
        *group_cols, "a", F.explode("_led").alias("b")
    )


def _count_pairs(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.groupBy("a", "b").agg(F.sum("copies").alias("together"))


def _count_with_long_sets(
    short_pairs_df: DataFrame, long_sets_df: DataFrame
) -> DataFrame:
    """Count pairs without expanding each item's largest single-occurrence set.

    A pair that occurs in two sets is still generated from the smaller one, and a lookup then checks
    whether the skipped set also contains it. This makes the cost of a very large set linear in its
    size rather than quadratic.
    """
    set_id = F.format_string(
        "%010d-%s", F.size("items"), F.sha2(F.to_json("items"), 256)
    )
    keyed_sets_df = long_sets_df.withColumn("set_id", set_id)
    members_df = materialize(
        keyed_sets_df.select("set_id", "copies", F.explode("items").alias("item"))
    )
    skipped_df = materialize(
        members_df.filter("copies = 1")
        .groupBy("item")
        .agg(F.max("set_id").alias("skipped"))
    )

    retained_df = lookup_join(members_df, skipped_df, "item", "left").filter(
        "NOT set_id <=> skipped"
    )
    with_size_df = lookup_join(
        retained_df, materialize(retained_df.groupBy("set_id").count()), "set_id"
    )
    long_pairs_df = tiled_pairs(
        with_size_df, ["set_id", "copies"], "item", F.col("count")
    )
    counts_df = materialize(
        _count_pairs(short_pairs_df.unionByName(long_pairs_df.drop("set_id")))
    )

    counts_df = lookup_join(counts_df, skipped_df.toDF("a", "skipped_a"), "a", "left")
    counts_df = lookup_join(counts_df, skipped_df.toDF("b", "skipped_b"), "b", "left")
    needs_lookup = F.col("skipped_a").isNotNull() & F.col("skipped_b").isNotNull()
    # Only the smaller of the two skipped sets can contain both items.
    probes_df = counts_df.filter(needs_lookup).withColumns(
        {
            "set_id": F.least("skipped_a", "skipped_b"),
            "item": F.expr("IF(skipped_a < skipped_b, b, a)"),
        }
    )
    corrected_df = probes_df.join(members_df, ["set_id", "item"], "left").select(
        "a", "b", (F.col("together") + F.zeroifnull("copies")).alias("together")
    )
    return (
        counts_df.filter(~needs_lookup)
        .select("a", "b", "together")
        .unionByName(corrected_df)
    )

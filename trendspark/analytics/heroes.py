"""Transforms for adjacency lines (``<hero> <friend> ...``) and name lines (``<hero> "<name>"``)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendspark.functions.text import space_pieces
from trendspark.operators.grouping import aggregate
from trendspark.operators.ranking import top_k_per_group
from trendspark.operators.skew import lookup_join
from trendspark.scratch import materialize

# Data quality checks for the audit, as aggregate predicates over each hero's edge and name rows.
_QUALITY_CHECKS = {
    "no_line": "sum(lines) = 0",
    "self_link": "bool_or(own AND given > 0)",
    "repeated_friend": "bool_or(NOT own AND given > 1)",
    "one_way": "bool_or(NOT own AND given > 0 AND received = 0)",
    "no_name": "count(named) = 0",
    "many_names": "count(named) > 1",
    "unused_name": "count(own) = 0",
}


def parse_names(name_lines: DataFrame) -> DataFrame:
    """Add ``hero_id`` and ``hero_name``; the name is null on a line without a quote."""
    parts = F.split("line", '"', 3)
    return name_lines.withColumns(
        {"hero_id": F.trim(F.get(parts, 0)), "hero_name": F.trim(F.get(parts, 1))}
    )


def raw_friend_totals(graph_lines: DataFrame) -> DataFrame:
    """Compute each hero's ``total_friends`` from the raw lines, counting one friend per space."""
    line = F.col("line")
    hero_id = F.substring_index(line, " ", 1).alias("hero_id")
    space_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" ")))
    non_null_lines = graph_lines.filter(line.isNotNull())
    return non_null_lines.groupBy(hero_id).agg(
        F.sum(space_count).alias("total_friends")
    )


def friend_totals(graph_lines: DataFrame) -> DataFrame:
    """Compute each hero's friend total both from the raw lines and with extra spaces ignored."""
    line = F.col("line")
    ids_by_mode = F.create_map(
        F.lit("literal"), space_pieces(line), F.lit("clean"), _parse_line_ids(line)
    )
    parsed = graph_lines.select(F.explode(ids_by_mode).alias("reading", "ids")).filter(
        "size(ids) > 0"
    )
    return aggregate(
        parsed.selectExpr("ids[0] AS hero_id", "reading", "size(ids) - 1 AS friends"),
        ["hero_id"],
        literal_friends="sum(friends) FILTER (WHERE reading = 'literal')",
        clean_friends="sum(friends) FILTER (WHERE reading = 'clean')",
    )


def popularity_order() -> list[Column]:
    """Return the ranking's sort order: friend count descending, ties broken by id and name."""
    return [F.desc("total_friends"), F.asc("hero_id"), F.asc_nulls_first("hero_name")]


def most_popular(
    graph_lines: DataFrame, name_lines: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` rows of ``named_ranking``, without the ``place`` column."""
    # Each id contributes at most k output rows, so drop its remaining names before the join.
    names = parse_names(name_lines).select("hero_id", "hero_name")
    names = top_k_per_group(names, ["hero_id"], ["hero_name"], k).drop("place")
    return (
        raw_friend_totals(graph_lines)
        .join(names, "hero_id")
        .orderBy(popularity_order())
        .limit(k)
    )


def named_ranking(graph_lines: DataFrame, name_lines: DataFrame) -> DataFrame:
    """Rank heroes with their own adjacency line, one row per name line; ties share a ``place``."""
    # Keep line_id so the joins can spread even heavily duplicated name lines across partitions.
    names = parse_names(name_lines).select("line_id", "hero_id", "hero_name")
    named_totals = materialize(
        lookup_join(names, materialize(raw_friend_totals(graph_lines)), "hero_id")
    )
    # n listed friends yield at most sqrt(2n) distinct totals, so this window stays small.
    preceding_window = Window.orderBy(F.desc("total_friends")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = aggregate(named_totals, ["total_friends"], tied="count(*)").select(
        "total_friends",
        (F.zeroifnull(F.sum("tied").over(preceding_window)) + 1).alias("place"),
    )
    ranked = lookup_join(named_totals, materialize(ranks), "total_friends")
    return ranked.select("hero_id", "total_friends", "hero_name", "place")


def listed_pairs(graph_lines: DataFrame) -> DataFrame:
    """Count the edges in each direction (``by_a``, ``by_b``) for each pair ``hero_a <= hero_b``.

    Each source hero also gets a self-pair with their number of adjacency ``lines``, which keeps
    isolated vertices in the result.
    """
    lines = graph_lines.select(_parse_line_ids(F.col("line")).alias("ids"))
    with_source = lines.withColumn("leader", F.get("ids", 0))
    exploded = with_source.select(
        "leader", F.posexplode_outer("ids").alias("index", "id")
    )
    canonical_pairs = exploded.filter("index IS NOT NULL").selectExpr(
        "*", "least(leader, id) AS hero_a", "greatest(leader, id) AS hero_b"
    )
    return aggregate(
        canonical_pairs,
        ["hero_a", "hero_b"],
        by_a="count_if(index > 0 AND leader <= id)",
        by_b="count_if(leader > id)",
        lines="count_if(index = 0)",
    )


def friendships(graph_lines: DataFrame) -> DataFrame:
    """Return one undirected edge per pair of distinct heroes where either lists the other."""
    pairs = listed_pairs(graph_lines).filter("hero_a != hero_b")
    return pairs.selectExpr(
        "hero_a",
        "hero_b",
        "by_a + by_b AS listings",
        "by_a > 0 AND by_b > 0 AS both_ways",
    )


def friend_counts(pairs: DataFrame) -> DataFrame:
    """Count distinct ``friends`` for each ``hero_id`` in the output of ``listed_pairs``."""
    endpoints = pairs.selectExpr(
        "stack(2, hero_a, hero_b) AS hero_id", "hero_a != hero_b AS is_link"
    )
    return aggregate(endpoints, ["hero_id"], friends="count_if(is_link)")


def degree_histogram(graph_lines: DataFrame) -> DataFrame:
    """Count heroes per degree (distinct friends), with the share having at least that degree."""
    counts = aggregate(
        friend_counts(listed_pairs(graph_lines)), ["friends"], hero_count="count(*)"
    )
    # n edges yield at most 2 sqrt(n) distinct degrees, so these windows stay small.
    cumulative_window = Window.orderBy(F.desc("friends"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = F.sum("hero_count").over(cumulative_window) / F.sum("hero_count").over(
        total_window
    )
    return counts.withColumn("share_at_least", share)


def audit_heroes(graph_lines: DataFrame, name_lines: DataFrame) -> DataFrame:
    """Return one row per hero and ``problem`` that would distort, drop or duplicate their ranking."""
    endpoints = listed_pairs(graph_lines).selectExpr(
        "stack(2, hero_a, by_a, by_b, hero_b, by_b, by_a) AS (hero_id, given, received)",
        "hero_a = hero_b AS own",
        "lines",
    )
    names = parse_names(name_lines).filter("hero_id != '' AND hero_name != ''")
    audit_rows = endpoints.unionByName(
        names.select("hero_id", F.lit(True).alias("named")), allowMissingColumns=True
    )
    flags = aggregate(audit_rows, ["hero_id"], **_QUALITY_CHECKS)
    checks = flags.unpivot("hero_id", list(_QUALITY_CHECKS), "problem", "applies")
    return checks.filter("applies").drop("applies")


def _parse_line_ids(line: Column) -> Column:
    """Split an adjacency line into ids, ignoring extra spaces; the first id is the source hero."""
    return F.array_remove(space_pieces(line), "")

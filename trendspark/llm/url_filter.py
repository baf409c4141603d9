"""URL filtering with allow/block rules and a domain blocklist, without joining pages to either.

Each rule and blocklisted domain becomes a lookup key. Each URL yields a few candidate keys built
from its host suffixes and path prefixes. The candidates of all pages form the universe of a Bloom
filter cascade, which gives an exact membership test against the lookup keys.
"""

import math
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.functions.evaluation import nested_literal, evaluate_once, select_once
from trendspark.llm.cascade import BloomCascade
from trendspark.llm.documents import text_or_empty
from trendspark.scratch import materialize

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_BLOCKLISTED = "blocklisted"


class _KeyShapes(NamedTuple):
    """Key count, distinct host label counts and distinct path lengths for one kind of key."""

    kind: str
    size: int
    label_counts: list[int]
    path_lengths: list[int]


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame,
    keys_per_cascade: int = 1 << 23,
) -> DataFrame:
    """Classify ``pages`` (page_id, url), returning ``page_id, host, path, rule, verdict`` per row.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, and is ASCII-lowercased.
    The path runs from there to ``?``, ``#`` or the end. Both are empty if the URL is null or has
    no ``://``. Duplicate pages and rows with null ids are classified as usual.

    A row of ``rules`` (host, path, verdict) matches its host and all subdomains by path prefix.
    The longest match sets ``rule`` (host plus path) and the verdict; ``block`` takes precedence
    over ``allow`` on ties. If no rule matches, ``rule`` is null and the URL is blocked if its host
    is a blocklist ``domain`` or a subdomain of one. A null path is treated as empty. Rules with
    other verdicts, and entries that have no host or cannot match any URL, are ignored.

    A cascade uses at most about 16 bytes per key, so ``keys_per_cascade`` limits the broadcast
    size. Larger key sets are processed in shards, with two passes over the URLs per shard.
    """
    entries = materialize(_build_filter_entries(rules, blocklist))
    shapes = _collect_key_shapes(entries)
    candidates = F.concat(
        F.array().cast("array<string>"), *map(_candidate_keys, shapes)
    )
    candidates_per_url = sum(
        len(shape.label_counts) * len(shape.path_lengths) for shape in shapes
    )
    universe_size = pages.count() * candidates_per_url

    urls = _parse_urls(pages).withColumn("found", F.array().cast("array<string>"))
    num_shards = math.ceil(sum(shape.size for shape in shapes) / keys_per_cascade)
    for shard in range(num_shards):
        if shard:
            urls = materialize(urls)
        shard_keys = entries.filter(
            F.pmod(F.hash("key"), F.lit(num_shards)) == shard
        ).select("key")
        urls = urls.withColumn("keys", evaluate_once(candidates))
        cascade = BloomCascade.build(shard_keys, urls, universe_size)
        matched_keys = F.concat("found", cascade.listed_among("keys"))
        urls = urls.withColumn("found", matched_keys).drop("keys")
    return _resolve_verdicts(urls)


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _parse_urls(pages: DataFrame) -> DataFrame:
    host, path = (
        F.regexp_extract(text_or_empty("url"), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    parsed = pages.select(
        "page_id", _ascii_lower(host).alias("host"), path.alias("path")
    )
    return select_once(parsed, "page_id", "host", "path")


def _lookup_key(kind: Column | str, host: Column | str, path: Column | str) -> Column:
    return F.concat(kind, F.lit(" "), host, path)


def _build_filter_entries(rules: DataFrame, blocklist: DataFrame) -> DataFrame:
    rule_entries = rules.filter(F.col("verdict").isin("allow", "block")).select(
        F.col("verdict").alias("kind"), "host", text_or_empty("path").alias("path")
    )
    entries = rule_entries.union(
        blocklist.select(F.lit(_BLOCKLISTED), "domain", F.lit(""))
    )
    valid = entries.filter(
        "host != '' AND NOT contains(host, '/') AND left(path, 1) IN ('', '/')"
    )
    return valid.select(
        "kind",
        _lookup_key("kind", _ascii_lower("host"), "path").alias("key"),
        F.size(F.split("host", r"\.")).alias("label_count"),
        F.length("path").alias("path_length"),
    ).distinct()


def _collect_key_shapes(entries: DataFrame) -> list[_KeyShapes]:
    stats_by_kind = entries.groupBy("kind").agg(
        F.count("*"), F.collect_set("label_count"), F.collect_set("path_length")
    )
    return [_KeyShapes(*row) for row in stats_by_kind.collect()]


def _candidate_keys(shapes: _KeyShapes) -> Column:
    """Build a URL's candidate keys of one kind, using only its label counts and path lengths."""
    label_counts = nested_literal(shapes.label_counts, "array<int>")
    path_lengths = nested_literal(shapes.path_lengths, "array<int>")
    hosts = F.transform(
        label_counts,
        lambda count: F.call_function("substring_index", "host", F.lit("."), -count),
    )
    paths = F.array_distinct(
        F.transform(path_lengths, lambda length: F.left("path", length))
    )

    def build_host_keys(host: Column) -> Column:
        return F.transform(
            paths, lambda path: _lookup_key(F.lit(shapes.kind), host, path)
        )

    return F.flatten(F.transform(F.array_distinct(hosts), build_host_keys))


def _resolve_verdicts(urls: DataFrame) -> DataFrame:
    def to_sort_key(key: Column) -> Column:
        parts = F.split(key, " ", 2)
        return F.struct(
            F.length(parts[1]), parts[0].alias("verdict"), parts[1].alias("rule")
        )

    matched_rules = F.filter("found", lambda key: ~key.startswith(_BLOCKLISTED))
    best_match = F.array_max(F.transform(matched_rules, to_sort_key))
    blocklist_verdict = F.when(F.size("found") > 0, "block").otherwise("allow")
    return urls.select(
        "page_id",
        "host",
        "path",
        best_match["rule"].alias("rule"),
        F.coalesce(best_match["verdict"], blocklist_verdict).alias("verdict"),
    )

"""Schema discovery for the raw feed, with no prior knowledge of its fields."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.functions.evaluation import evaluate_once
from trendspark.functions.json_fields import JsonColumn
from trendspark.operators.grouping import aggregate
from trendspark.scratch import materialize_measured

_LEVELS_PER_PASS = 4

_JSON_TYPE_SQL = """CASE
    WHEN try_variant_get({0}, '$', 'struct<>') IS NOT NULL THEN 'object'
    WHEN try_variant_get({0}, '$', 'array<struct<>>') IS NOT NULL THEN 'array'
    ELSE decode(schema_of_variant({0}), 'STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null',
        'number')
END"""


def _node_sql(path: str, value: str) -> str:
    return f"struct({path} AS path, {_JSON_TYPE_SQL.format(value)} AS json_type, {value} AS value)"


_CHILD_NODES_SQL = f"""flatten(transform(
    filter(open, node -> node.json_type IN ('object', 'array')),
    node -> IF(
        node.json_type = 'object',
        transform(
            map_entries(CAST(node.value AS map<string, variant>)),
            field -> {_node_sql("concat(node.path, '.', field.key)", "field.value")}),
        transform(
            CAST(node.value AS array<variant>),
            element -> {_node_sql("concat(node.path, '[]')", "element")}))))"""
_APPEND_OPEN_NODES_SQL = (
    "concat(fields, transform(open, node -> struct(node.path, node.json_type)))"
)


def profile_schema(lines: DataFrame) -> DataFrame:
    """Return counts and first/last seen times per ``path`` and ``json_type`` in the JSON objects.

    A path is ``$`` followed by ``.key`` or ``[]`` per nesting level. Each pass flattens a few levels
    within each row, without a shuffle, and only rows with deeper nesting enter the next pass.
    """
    json = JsonColumn("json")
    pending = (
        json.parse(lines, "line")
        .filter(json.is_object())
        .selectExpr(
            "received_at",
            "CAST(array() AS array<struct<path: string, json_type: string>>) AS fields",
            f"array({_node_sql(repr('$'), json.value_sql())}) AS open",
        )
    )
    flattened_dfs = []
    while True:
        for _ in range(_LEVELS_PER_PASS):
            pending = pending.select(
                "received_at",
                F.expr(_APPEND_OPEN_NODES_SQL).alias("fields"),
                evaluate_once(F.expr(_CHILD_NODES_SQL)).alias("open"),
            )
        materialized, metrics = materialize_measured(
            pending, deeper=F.count_if(F.size("open") > 0)
        )
        flattened_dfs.append(materialized.filter("size(open) = 0").drop("open"))
        if not metrics["deeper"]:
            return _aggregate_field_stats(reduce(DataFrame.union, flattened_dfs))
        pending = materialized.filter("size(open) > 0")


def _aggregate_field_stats(lines: DataFrame) -> DataFrame:
    """Compute per-field statistics, pre-aggregating by field list since most lists repeat."""
    time_range_aggs = {"first_seen": "min(first_seen)", "last_seen": "max(last_seen)"}
    timestamped = lines.selectExpr(
        "fields", "received_at AS first_seen", "received_at AS last_seen"
    )
    schema_counts = aggregate(
        timestamped, ["fields"], lines="count(*)", **time_range_aggs
    )
    exploded = schema_counts.withColumn(
        "fields", evaluate_once(F.sort_array("fields"))
    ).selectExpr(
        "* EXCEPT (fields)",
        """inline(transform(fields, (field, index) -> struct(
            field.path, field.json_type, NOT field <=> get(fields, index - 1) AS is_first)))""",
    )
    counts, metrics = materialize_measured(
        aggregate(
            exploded,
            ["path", "json_type"],
            value_count="sum(lines)",
            line_count="sum(IF(is_first, lines, 0))",
            **time_range_aggs,
        ),
        objects=F.max("line_count"),
    )
    share = (F.col("line_count") / F.lit(metrics["objects"] or 1)).alias("share")
    return counts.select(
        "path", "json_type", "value_count", "line_count", share, *time_range_aggs
    )

"""Helpers that control how often Spark evaluates an expression."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression so it is evaluated once per row, however often it is referenced.

    Spark inlines a regular column's expression into every filter on it, but never a generator's.
    The result must be selected directly and not nested in another expression.
    """
    return F.explode(F.array(expr))


def select_once(df: DataFrame, *cols: str) -> DataFrame:
    """Select columns so that each is evaluated once per row, as with ``evaluate_once``."""
    return df.select(F.inline(F.array(F.struct(*cols))))


def nested_literal(value: object, data_type: DataType | str) -> Column:
    """Build a single literal from a nested Python value. ``lit`` would call the JVM per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)

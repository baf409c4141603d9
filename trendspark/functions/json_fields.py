"""Strictly typed JSON field access: a type mismatch returns null instead of being coerced."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.functions.evaluation import evaluate_once
from trendspark.session import LAST_JSON_KEY_WINS, temporary_settings

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
# Valid JSON up to this size always fits within Spark's string and variant size limits.
_MAX_SAFE_BYTES = 16 << 20


@dataclass(frozen=True)
class JsonColumn:
    """Accessor for a parsed JSON column. Paths are relative to the root, e.g. ``.user.id``."""

    name: str

    def parse(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add the parsed column, which is null unless ``text_col`` holds exactly one JSON value.

        Duplicate keys resolve to the last value. The session config is left unchanged; if it
        disallows duplicate keys, input over 16 MB that contains one parses to null.
        """
        # Spark's parser ignores trailing content after the first value. Wrap the input in an array
        # ending with its own hash, so trailing content invalidates the array or shifts the hash.
        wrapped_sql = f"concat('[', {text_col}, ',', xxhash64({text_col}), ']')"
        hash_matches = F.expr(
            f"try_variant_get({self.name}, '$[1]', 'bigint') = xxhash64({text_col})"
        )
        parsed = _with_parsed_array(df, self.name, wrapped_sql)
        return parsed.withColumn(
            self.name, evaluate_once(F.when(hash_matches, F.col(self.name)))
        )

    def is_valid(self) -> Column:
        """Return whether the input parsed successfully."""
        return F.expr(f"{self.name} IS NOT NULL")

    def value_sql(self) -> str:
        """Return the SQL expression for the root value, as a variant."""
        return self._get("")

    def has(self, path: str) -> Column:
        """Return whether the path exists, even if its value is JSON null."""
        return F.expr(f"{self._get(path)} IS NOT NULL")

    def is_object(self, path: str = "") -> Column:
        """Return whether the value at the path is an object."""
        return F.expr(f"{self._get(path, 'struct<>')} IS NOT NULL")

    def string(self, path: str) -> Column:
        """Extract a string with its escape sequences decoded."""
        # Any value can be cast to string, but only a string can be cast to binary.
        return F.expr(f"string({self._get(path, 'binary')})")

    def integer(self, path: str) -> Column:
        """Extract a 64-bit integer written without a fraction or exponent."""
        return self._typed(path, "= 'BIGINT'", "bigint")

    def number(self, path: str) -> Column:
        """Extract any numeric value as a double."""
        return self._typed(path, "IN ('BIGINT', 'DECIMAL', 'DOUBLE')", "double")

    def _typed(self, path: str, type_predicate: str, sql_type: str) -> Column:
        type_name_sql = f"substring_index(schema_of_variant({self._get(path)}), '(', 1)"
        return F.expr(
            f"IF({type_name_sql} {type_predicate}, {self._get(path, sql_type)}, NULL)"
        )

    def _get(self, path: str, sql_type: str = "variant") -> str:
        return f"try_variant_get({self.name}, '$[0]{path}', '{sql_type}')"


def _with_parsed_array(df: DataFrame, output_col: str, json_sql: str) -> DataFrame:
    """Parse the JSON array produced by ``json_sql`` into a variant column, null on failure.

    ``try_parse_json`` reads the duplicate-key setting at execution time, while ``from_json`` reads
    it when the query is built. However, ``from_json`` fails on malformed input and breaks
    whole-stage code generation, so it is only a fallback for sessions that disallow duplicate keys,
    and only runs on validated input.
    """
    spark = df.sparkSession
    parsed = F.expr(f"try_parse_json({json_sql})")
    if spark.conf.get(LAST_JSON_KEY_WINS) == "true":
        return df.withColumn(output_col, evaluate_once(parsed))
    is_well_formed = (
        f"from_json({json_sql}, 'array<string>', {_STRICT_JSON_OPTIONS}) IS NOT NULL"
    )
    is_safe = f"octet_length({json_sql}) <= {_MAX_SAFE_BYTES} AND {is_well_formed}"
    fallback = F.expr(f"CASE WHEN {is_safe} THEN from_json({json_sql}, 'variant') END")
    with temporary_settings(spark, {LAST_JSON_KEY_WINS: "true"}):
        return df.withColumn(output_col, evaluate_once(F.coalesce(parsed, fallback)))

"""Common table expressions (CTEs) shared by several reports' SQL queries."""

from trendspark.analytics.subscriptions import INDIA

# DuckDB cannot decode invalid UTF-8. This SQL only handles the case of a truncated final character.
PAYLOAD_TEXT = """decode(unhex(
    regexp_replace(hex(payload), '(F.([89AB].){0,2}|E.([89AB].)?|[CD].)$', 'EFBFBD')
))"""


def first_fields_cte(table: str, column: str) -> str:
    """Build the ``fields`` CTE, holding the first CSV ``field`` of each line in a text column."""
    return rf"""
lines AS (SELECT unnest(regexp_split_to_array({column}, '\r\n|[\r\n]')) AS line FROM {table}),
fields AS (
    SELECT CASE
        WHEN NOT starts_with(line, '"') THEN split_part(line, ',', 1)
        WHEN regexp_matches(line, '^"[^"]*($|"[\x00-\x20]*(,|$))') THEN split_part(line, '"', 2)
        ELSE regexp_extract(line, '^"[^"]*"[^,]*')
    END AS field
    FROM lines WHERE regexp_matches(line, '[^\x00-\x20]')
)"""


def _json_field(path: str, sql_type: str, *json_types: str) -> str:
    allowed_types = ", ".join(f"'{json_type}'" for json_type in json_types)
    cast_expr = f"try_cast(doc ->> '{path}' AS {sql_type})"
    return (
        f"CASE WHEN json_type(doc, '{path}') IN ({allowed_types}) THEN {cast_expr} END"
    )


def _json_string(path: str) -> str:
    return _json_field(path, "VARCHAR", "VARCHAR")


def _json_integer(path: str) -> str:
    return _json_field(path, "BIGINT", "BIGINT", "UBIGINT")


def _json_number(path: str) -> str:
    return _json_field(path, "DOUBLE", "BIGINT", "UBIGINT", "DOUBLE")


# CTEs for all feed lines (``parsed``), ``tweets``, and subscription matches (``followed``).
FEED_TABLES = f"""
documents AS (SELECT *, CASE WHEN json_valid(line) THEN line END AS doc FROM tweet_feed),
parsed AS (
    SELECT *,
        {_json_string("$.text")} AS text,
        {_json_string("$.lang")} AS lang,
        {_json_integer("$.id")} AS tweet_id,
        {_json_integer("$.user.id")} AS author_id,
        {_json_integer("$.user.followers_count")} AS followers,
        {_json_integer("$.in_reply_to_status_id")} AS reply_to_id,
        {_json_integer("$.retweeted_status.id")} AS original_id,
        {_json_integer("$.delete.status.id")} AS deleted_id,
        {_json_string("$.timestamp_ms")} AS stamp,
        try_cast(regexp_extract(stamp, '^[0-9]{{1,13}}$') AS BIGINT) AS posted_ms,
        {_json_number("$.coordinates.coordinates[0]")} AS x,
        {_json_number("$.coordinates.coordinates[1]")} AS y,
        x + y IS NOT NULL AND json_array_length(doc, '$.coordinates.coordinates') = 2 AS is_point,
        CASE WHEN is_point THEN x END AS longitude,
        CASE WHEN is_point THEN y END AS latitude
    FROM documents
),
tweets AS (SELECT * FROM parsed WHERE text IS NOT NULL),
followed AS (
    SELECT * FROM tweets
    WHERE lang = 'en' AND contains(text, '#')
        AND longitude BETWEEN {INDIA.west} AND {INDIA.east}
        AND latitude BETWEEN {INDIA.south} AND {INDIA.north}
)"""

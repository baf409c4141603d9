"""Column expressions for tokenizing and cleaning text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_HASHTAG_PATTERN = r"#[\p{L}\p{M}\p{N}_]+"
_MENTION_PATTERN = r"(?<!\w)@(\w+)"
_EDGE_PUNCTUATION = ".,;:!?\"'()"


def replace_line_breaks(text: Column, replacement: str) -> Column:
    """Replace every CRLF, CR and LF."""
    for line_ending in ("\r\n", "\r", "\n"):
        if line_ending != replacement:
            text = F.replace(text, F.lit(line_ending), F.lit(replacement))
    return text


def space_pieces(text: Column) -> Column:
    """Split on each space, keeping empty tokens. Tabs and line breaks are not delimiters."""
    return F.split(text, " ")


def line_pieces(text: Column) -> Column:
    """Split line-oriented text on each space and line break."""
    return space_pieces(replace_line_breaks(text, " "))


def nonword_pieces(text: Column) -> Column:
    """Split on runs of anything but ASCII letters, digits and underscores, so '#' is a delimiter."""
    return F.split(text, r"\W+")


def extract_words(text: Column) -> Column:
    """Extract maximal runs of Unicode letters, marks and numbers, without normalizing them."""
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def extract_first_word(text: Column) -> Column:
    """Return the first ``extract_words`` token, or an empty string, without extracting the rest."""
    return F.regexp_extract(text, _WORD_PATTERN, 0)


def first_csv_field(line: Column) -> Column:
    """Return the first CSV field of a line, or null if it is empty.

    Commas inside a leading quoted section are not delimiters. Quotes enclosing the whole field are
    stripped, as is an unterminated opening quote.
    """
    is_quoted = line.rlike(r'\A"[^"]*+(?:\z|"[\x00-\x20]*+(?:,|\z))')
    field = (
        F.when(~line.startswith('"'), F.substring_index(line, ",", 1))
        .when(is_quoted, F.regexp_extract(line, '"([^"]*)', 1))
        .otherwise(F.regexp_extract(line, '"[^"]*"[^,]*', 0))
    )
    return F.nullif(field, F.lit(""))


def extract_hashtags(text: Column) -> Column:
    """Extract each '#' and the letters, marks, numbers and underscores after it, even mid-word."""
    return F.regexp_extract_all(text, F.lit(_HASHTAG_PATTERN), 0)


def extract_mentions(text: Column) -> Column:
    """Extract the ASCII username after each '@', ignoring a mid-word '@' as in an email address."""
    return F.regexp_extract_all(text, F.lit(_MENTION_PATTERN), 1)


def distinct_tags(tokens: Column) -> Column:
    """Return the distinct tokens that contain '#', lowercased and sorted."""
    tags = F.transform(F.filter(tokens, lambda token: token.contains("#")), F.lower)
    return F.sort_array(F.array_distinct(tags))


def context_words(tokens: Column) -> Column:
    """Return the distinct non-hashtag tokens, lowercased and with surrounding punctuation trimmed."""
    non_tag_tokens = F.filter(tokens, lambda token: ~token.contains("#"))
    words = F.transform(
        non_tag_tokens, lambda token: F.btrim(F.lower(token), F.lit(_EDGE_PUNCTUATION))
    )
    return F.array_remove(F.array_distinct(words), "")


def decode_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))


def drop_last_character(text: Column) -> Column:
    """Drop the last code point; an empty string is returned unchanged."""
    return F.substring(text, 1, F.length(text) - 1)

"""Column expressions for extracting tags, locations, numbers and words from free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ASCII_WHITE_SPACE = " \t\n\x0b\f\r"
_DIGEST_BYTES = 32


def tag_occurrences(tags: Column) -> Column:
    """Split a `|a|b|` string into non-empty tags without normalizing or deduplicating. Null input returns null."""
    return F.array_remove(F.split(tags, r"\|"), "")


def tag_set(tags: Column) -> Column:
    """Return the distinct tags in a pipe-delimited string."""
    return F.array_distinct(tag_occurrences(tags))


def stated_country(location: Column) -> Column:
    """Extract and trim the text after a location's last comma, or the whole string if it has no comma."""
    return F.btrim(F.substring_index(location, ",", -1), F.lit(_ASCII_WHITE_SPACE))


def extract_city(location: Column) -> Column:
    """Extract and trim the text before a location's first comma, or the whole string if it has no comma."""
    return F.btrim(F.substring_index(location, ",", 1), F.lit(_ASCII_WHITE_SPACE))


def decimal_integer(text: Column) -> Column:
    """Parse the entire string as a 64-bit decimal integer, or return null if it is invalid."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("long"))


def words(text: Column) -> Column:
    """Tokenize text into lowercase words, preserving order. Null input returns an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), 0
    )


def strip_html(html: Column) -> Column:
    """Replace each tag and entity in an HTML fragment with a space."""
    return F.regexp_replace(html, r"<[^<>]*>|&#?\w+;", " ")


def digest(text: Column) -> Column:
    """Return a 32-byte SHA-256 digest for comparing long strings. Null input returns null."""
    return F.unhex(F.sha2(text, 256))


def digest_if_long(text: Column) -> Column:
    """Return raw bytes for text under 32 bytes, otherwise its `digest`. The two differ in length, so cannot collide."""
    return F.when(F.octet_length(text) < _DIGEST_BYTES, text.cast("binary")).otherwise(
        digest(text)
    )

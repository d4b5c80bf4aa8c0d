"""Parse XML dumps that have one element per line, with fields stored as attributes."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from devtide.functions.json_values import map_from_entries_keep_last
from devtide.schemas import TEXT, build_struct

_QUOTED = r"""(?:"[^"]*+"|'[^']*+')"""
_SINGLE_ELEMENT = (
    rf"""\A\s*<([^\s/>]++)(?:[^"'/>]++|{_QUOTED})*+(?:/>|>(?>(?s:.*?)</\1\s*>))\s*\z"""
)
_OPTIONS = {
    "attributePrefix": "@",
    "ignoreSurroundingSpaces": "false",
    "columnNameOfCorruptRecord": "error",
}

# `from_xml` rejects attribute values over 2^19 characters, so values of at least this length are parsed separately.
_OVERSIZED_MIN_CHARS = 100_000
_OVERSIZED_ATTRIBUTE = rf"""\s([^\s=]++)\s*=\s*("[^"<]{{{_OVERSIZED_MIN_CHARS},}}+"|'[^'<]{{{_OVERSIZED_MIN_CHARS},}}+')"""


def is_row_line(line: Column) -> Column:
    """Return whether a line starts with `<row`, which excludes declarations, root tags, comments and blank lines."""
    return line.rlike(r"\A\s*<row")


def parse_attributes(line: Column, attribute_names: Sequence[str]) -> Column:
    """Parse the given attributes into a struct of strings, or null if the line is not a single well-formed element.

    Returns a single-row generator expression so that each line is parsed only once. Use it directly in `select` or
    `withColumn`.
    """
    is_long = F.octet_length(line) > _OVERSIZED_MIN_CHARS
    stripped_line = F.when(
        is_long, F.regexp_replace(line, _OVERSIZED_ATTRIBUTE, ' $1=""')
    ).otherwise(line)
    schema = build_struct(**{f"@{name}": TEXT for name in attribute_names}, error=TEXT)
    parsed = F.struct(
        F.from_xml(
            _sanitize_line(stripped_line, attribute_names), schema, _OPTIONS
        ).alias("element"),
        F.when(is_long, _parse_oversized_attributes(line)).alias("oversized"),
    )

    def merge_attributes(parts: Column) -> Column:
        element = parts["element"]
        oversized = parts["oversized"]
        all_values_decoded = oversized.isNull() | F.forall(
            F.map_values(oversized), F.isnotnull
        )
        is_well_formed = (
            element.isNotNull() & element["error"].isNull() & all_values_decoded
        )
        fields = (
            F.coalesce(oversized[name], element[f"@{name}"]).alias(name)
            for name in attribute_names
        )
        return F.when(is_well_formed, F.struct(*fields))

    return F.explode(F.transform(F.array(parsed), merge_attributes))


def _parse_oversized_attributes(line: Column) -> Column:
    """Return a map of oversized attribute names to decoded values, with null for malformed values.

    Each value is decoded as element text, which has no length limit.
    """

    def parse_entry(name: Column, quoted_value: Column) -> Column:
        raw_value = F.substring(quoted_value, 2, F.length(quoted_value) - 2)
        escaped = F.replace(
            F.regexp_replace(raw_value, r"\r\n|[\t\n\r]", " "),
            F.lit(">"),
            F.lit("&gt;"),
        )
        element = F.from_xml(
            F.concat(F.lit("<r><v>"), escaped, F.lit("</v></r>")),
            build_struct(v=TEXT),
            _OPTIONS,
        )
        return F.struct(name.alias("key"), element["v"].alias("value"))

    names, values = (
        F.regexp_extract_all(line, F.lit(_OVERSIZED_ATTRIBUTE), group)
        for group in (1, 2)
    )
    return map_from_entries_keep_last(F.zip_with(names, values, parse_entry))


def _sanitize_line(line: Column, attribute_names: Sequence[str]) -> Column:
    """Work around `from_xml` ignoring content after the first element and matching names case-insensitively.

    Most lines are a single self-closing element with known attributes and pass through unchanged. Otherwise, lines
    with trailing content become null, and unknown attributes get a suffix so that `id` is not read as `Id`.
    """
    known_attributes = (
        rf"(?:\s++(?:{'|'.join(map(re.escape, attribute_names))})\s*+=\s*+{_QUOTED})*+"
    )
    up_to_unknown = rf"(?:\A\s*<[^\s/>]++|\G){known_attributes}\s+[^\s=<>]++"
    suffixed_line = F.regexp_replace(
        line, rf"({up_to_unknown})(\s*=\s*{_QUOTED})", "$1.other$2"
    )
    return F.when(line.rlike(rf"\A\s*<row{known_attributes}\s*/>\s*\z"), line).when(
        line.rlike(_SINGLE_ELEMENT), suffixed_line
    )

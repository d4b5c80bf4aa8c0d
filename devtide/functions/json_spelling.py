"""Preserve the raw JSON text of numbers, objects and arrays in fields that the schema declares as strings.

`from_json` reserializes these values, so `1.50` becomes `1.5` and long decimals lose precision. To prevent this, they
are quoted before parsing. A cheap regex prefilter limits the rewrite to the few rows that may need it.
"""

import re
from collections.abc import Callable, Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

_STRING = r'"(?:[^"\\]++|\\.)*+"?'
# Matches a string (with its trailing colon if it is a key), a number or literal, or any other single character.
_TOKEN = rf'(?s){_STRING}(?:\s*+:)?|[^\s"\[\]{{}},]++|.'
_LOSSY_NUMBER = r"(?:-?\d++[.eE]|-0)"
# Patterns for path segments other than field names: an array element and any map key.
_ITEM, _MEMBER = r"\[", r"[^/\[{]*"


def quote_string_fields(text: Column, value_type: DataType) -> Column:
    """Quote JSON values as needed so that the string fields of `value_type` keep their raw text when parsed."""
    paths = list(_string_field_paths(value_type))
    if not paths:
        return text
    tokens = F.regexp_extract_all(text, F.lit(_TOKEN), 0)
    string_path_regex = rf"\A(?:{'|'.join('/' + '/'.join(path) for path in paths)})\z"
    rewritten = _let(
        tokens, lambda bound_tokens: _rewrite_tokens(bound_tokens, string_path_regex)
    )
    return F.when(_may_need_quotes(text, paths), rewritten).otherwise(text)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once."""
    return F.transform(F.array(value), body)[0]


def _string_field_paths(dtype: DataType) -> Iterator[tuple[str, ...]]:
    """Yield the path to each string field in a data type as a tuple of regex segments."""
    if isinstance(dtype, StringType):
        yield ()
    elif isinstance(dtype, ArrayType):
        yield from ((_ITEM, *rest) for rest in _string_field_paths(dtype.elementType))
    elif isinstance(dtype, MapType):
        yield from ((_MEMBER, *rest) for rest in _string_field_paths(dtype.valueType))
    elif isinstance(dtype, StructType):
        yield from (
            (re.escape(field.name), *rest)
            for field in dtype
            for rest in _string_field_paths(field.dataType)
        )


def _may_need_quotes(text: Column, paths: list[tuple[str, ...]]) -> Column:
    """Check whether the JSON may contain a number that parsing would alter, or an object or array not in the schema."""
    container_keys = (
        {part for path in paths for part in path[:-1]}
        - {path[-1] for path in paths}
        - {_ITEM, _MEMBER}
    )
    string_array_keys = sorted(
        {path[-2] for path in paths if path[1:] and path[-1] == _ITEM}
    )
    undeclared_regex = "".join(f'(?<!"{name}":)' for name in sorted(container_keys))
    nested_regex = "".join(
        rf'|(?<="{name}":)\s*+\[(?:[^\[\]{{"]++|{_STRING})*+[\[{{]'
        for name in string_array_keys
    )
    number_regex = rf"\s*+{_LOSSY_NUMBER}[\d.eE+-]*+\s*+[,\]}}]"
    container_regex = rf"(?=\s*+[\[{{])(?<=:)(?:{undeclared_regex}{nested_regex})"
    return text.rlike(rf"[:,\[](?:{number_regex}|{container_regex})")


def _rewrite_tokens(tokens: Column, string_path_regex: str) -> Column:
    """Rebuild JSON from its tokens, quoting lossy numbers, objects and arrays at string field paths.

    In the accumulator, `done` counts the tokens written to `out`, and `start_path` is non-null while inside a value
    that needs quoting.
    """

    def make_state(
        path: Column,
        pos: Column,
        start: Column,
        start_path: Column,
        n_done: Column,
        out: Column,
    ) -> Column:
        fields = dict(
            path=path,
            place=pos,
            start=start,
            start_path=start_path,
            done=n_done,
            out=out,
        )
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def join_tokens(start: Column, end: Column) -> Column:
        return F.array_join(F.slice(tokens, start + 1, end - start), "")

    def consume(acc: Column, token: Column) -> Column:
        is_lossy = token.rlike(rf"\A(?:[\[{{]|{_LOSSY_NUMBER})")
        starts_quote = (
            acc["start_path"].isNull() & is_lossy & acc["path"].rlike(string_path_regex)
        )
        start = F.when(acc["start_path"].isNull(), acc["place"]).otherwise(acc["start"])
        start_path = F.when(starts_quote, acc["path"]).otherwise(acc["start_path"])
        path = _advance_path(acc["path"], token)
        pos = acc["place"] + 1
        return _let(
            make_state(path, pos, start, start_path, acc["done"], acc["out"]),
            quote_if_complete,
        )

    def quote_if_complete(acc: Column) -> Column:
        path = acc["path"]
        pos = acc["place"]
        start = acc["start"]
        out = F.concat(
            acc["out"],
            join_tokens(acc["done"], start),
            _let(join_tokens(start, pos), _quote_value),
        )
        return F.when(
            path == acc["start_path"], make_state(path, pos, pos, null_path, pos, out)
        ).otherwise(acc)

    null_path = F.lit(None).cast("string")
    init = make_state(F.lit(""), F.lit(0), F.lit(0), null_path, F.lit(0), F.lit(""))
    return F.aggregate(
        tokens,
        init,
        consume,
        lambda acc: F.concat(acc["out"], join_tokens(acc["done"], acc["place"])),
    )


def _advance_path(path: Column, token: Column) -> Column:
    """Return the JSON path after consuming a token.

    A path has one segment per open container: `[` for an array, and the current key (or `{` if none) for an object.
    """
    parent = F.regexp_replace(path, r"/[^/]*\z", "")
    key = F.coalesce(
        F.try_parse_json(F.rtrim(token, F.lit(":"))).cast("string"), F.lit("")
    )
    return (
        F.when(token.isin("[", "{"), F.concat(path, F.lit("/"), token))
        .when(token.isin("]", "}"), parent)
        .when((token == ",") & ~path.endswith("["), F.concat(parent, F.lit("/{")))
        .when(token.endswith(":"), F.concat(parent, F.lit("/"), F.url_encode(key)))
        .otherwise(path)
    )


def _quote_value(value: Column) -> Column:
    """Encode a JSON value as a JSON string. Malformed values are left unchanged for the parser to reject."""
    is_valid_json = F.try_parse_json(
        F.concat(F.lit("["), value, F.lit("]"))
    ).isNotNull()
    return F.when(
        is_valid_json, F.btrim(F.to_json(F.array(value)), F.lit("[]"))
    ).otherwise(value)

"""Word shingles as column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise re-evaluate it per element in a lambda."""
    return F.transform(F.array(value), body)[0]


def words(text: Column, pattern: str) -> Column:
    """Extract all matches of `pattern` from the lowercased text. Null text is treated as empty."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(pattern), 0)


def map_shingles(
    tokens: Column, width: Column, func: Callable[[Column], Column]
) -> Column:
    """Apply `func` to each array of `width` consecutive tokens. A shorter input, even an empty one, is one shingle."""

    def transform_shingles(bound_tokens: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(bound_tokens) - width + 1, F.lit(1))
        )
        return F.transform(
            starts, lambda start: func(F.slice(bound_tokens, start, width))
        )

    return let(tokens, transform_shingles)

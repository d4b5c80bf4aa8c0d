"""Helpers for building small test corpora. All text is synthetic."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = "score row document fingerprint label training hash key covered kept token_ids matches _salt".split()


def make_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ne su tra vel on the"
) -> str:
    """Generate a string of pseudo-words, deterministic for a given seed."""
    rng = Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, short, non-ASCII and very long text, duplicates, and null or duplicate IDs."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\r\n\x0b\x0c"),
        (904, "One"),
        (905, "ÄÖ two words\x00 😀 日本語"),
        (906, make_text(906, 40_000)),
        (907, "x" * 5_000),
        (908, make_text(908, 90)),
        (908, make_text(908, 90)),
        (908, make_text(909, 90)),
        (None, make_text(910, 90)),
        (None, make_text(911, 90)),
        (-(2**62), "12345 !!!"),
    ]


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, adding columns whose names conflict or need escaping."""
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    extra_columns = {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    return docs.withColumns(
        extra_columns | {"a.b": F.create_map(F.lit("key"), F.lit(1))}
    )

"""Benchmark decontamination by a size-partitioned MinHash containment search, in DataFrame functions alone.

A short item inside a long document has a Jaccard similarity near zero, so the search is one-sided: each of an item's
least hashes is in the document with a probability equal to the item's containment. Items are partitioned by their
number of shingles, and a partition's upper bound sets its sketch size (after Zhu et al., 2016). A sketch has more
hashes than a contained item can lack, so no such item is missed. Candidates are verified on the shingles themselves.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devtide.llm.corpus import (
    document_key,
    wrap_with_document_key,
    lookup_join,
    salted_join,
)
from devtide.llm.shingles import map_shingles, words
from devtide.operators.skew_join import skew_join
from devtide.sources.scratch import Scratch, materialize

_WORD = r"[\p{L}\p{N}\p{M}]+"
# How many hashes of its sketch a contained item is sure to share, so that one common phrase makes no candidate.
_SKETCH_HIT_THRESHOLD = 3
# The Bloom filter has at most 2^21 words of 64 bits, enough for the sketches of a million items.
_BLOOM_ADDRESS_BITS = 21


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: Fraction = Fraction(4, 5),
    shingle_words: int = 5,
) -> DataFrame:
    """For each row, its `doc_id`, whether it is `contaminated`, by which `item_ids`, and their highest `containment`.

    A document contains an item (`item_id`, `text`) if it has at least `threshold` of the item's distinct shingles.
    Words are runs of letters and digits, in any case. An item shorter than a shingle has to occur whole, and a null or
    wordless item or document matches nothing. Repeated items count once, and one without an id still contaminates.
    Repeated rows of `docs` stay repeated, rows that share an id are judged by their own texts, and other columns are
    ignored. A clean document has no items and the containment 0.
    """
    leaks = _find_contaminated_pairs(docs, benchmark, threshold, shingle_words)
    found = leaks.groupBy("document").agg(
        F.sort_array(F.collect_set("item.item_id")).alias("item_ids"),
        F.max("containment").alias("containment"),
    )
    return skew_join(docs.select(document_key()), found, "document", how="left").select(
        "document.doc_id",
        F.col("containment").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("containment", F.lit(0.0)).alias("containment"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: Fraction = Fraction(4, 5),
    shingle_words: int = 5,
) -> DataFrame:
    """The rows of `docs`, unchanged, that `find_contamination` finds clean."""
    leaked = _find_contaminated_pairs(docs, benchmark, threshold, shingle_words).select(
        "document"
    )
    return lookup_join(
        wrap_with_document_key(docs), leaked, "document", "left_anti"
    ).select("row.*")


def _find_contaminated_pairs(
    docs: DataFrame, benchmark: DataFrame, threshold: Fraction, shingle_words: int
) -> DataFrame:
    """Each `document` key and `item` key whose exact `containment` reaches the threshold."""
    if not 0 < threshold <= 1:
        raise ValueError("The containment threshold must be above 0 and at most 1.")
    texts = docs.select(document_key(), "text")
    with Scratch(docs.sparkSession, "decontamination") as scratch:
        items = scratch.save(_build_item_sketches(benchmark, threshold, shingle_words))
        ceilings = dict(
            items.groupBy("width").agg(F.max(F.array_max("sketch"))).collect()
        ) or {shingle_words: 0}
        sketches = scratch.save(
            items.select("item", "min_hits", F.explode("sketch").alias("hash"))
        )
        hashes = scratch.save(
            _apply_bloom_filter(_build_document_sketches(texts, ceilings), sketches)
        )
        candidates = scratch.save(_find_candidates(hashes, sketches))
        return materialize(
            _verify_candidates(texts, items, candidates, list(ceilings)), "leaks"
        )


def _build_item_sketches(
    benchmark: DataFrame, threshold: Fraction, shingle_words: int
) -> DataFrame:
    """Each item's `shingles`, of which a document must have `needed`, and its `sketch`, of which `min_hits`."""

    def may_lack(size: Column) -> Column:
        return F.floor(
            size * (threshold.denominator - threshold.numerator) / threshold.denominator
        )

    item = F.struct(
        F.col("item_id").cast("long").alias("item_id"),
        F.xxhash64("text").alias("text_hash"),
    )
    size = F.size("shingles").cast("long")
    partition_bound = F.pow(2, F.ceil(F.log2(size))).cast("long")
    hashes = F.sort_array(
        F.array_distinct(map_shingles(F.col("words"), F.col("width"), F.xxhash64))
    )
    return (
        benchmark.select(item.alias("item"), words(F.col("text"), _WORD).alias("words"))
        .filter(F.size("words") > 0)
        .distinct()
        .withColumn("width", F.least(F.size("words"), F.lit(shingle_words)))
        .withColumn("shingles", _distinct_shingles(F.col("words"), F.col("width")))
        .withColumn(
            "sketch",
            F.slice(
                hashes,
                1,
                (may_lack(partition_bound) + _SKETCH_HIT_THRESHOLD).cast("int"),
            ),
        )
        .withColumns(
            {
                "needed": size - may_lack(size),
                "min_hits": F.size("sketch") - may_lack(size),
            }
        )
        .drop("words")
    )


def _build_document_sketches(texts: DataFrame, ceilings: dict[int, int]) -> DataFrame:
    """Each `document` with each distinct `hash` up to the highest in the items' sketches of that shingle width."""

    def sketch(width: int, ceiling: int) -> Column:
        hashes = map_shingles(words(F.col("text"), _WORD), F.lit(width), F.xxhash64)
        return F.filter(hashes, lambda value: value <= ceiling)

    hashes = F.array_distinct(
        F.concat(*(sketch(width, ceiling) for width, ceiling in ceilings.items()))
    )
    return texts.select("document", F.explode(hashes).alias("hash"))


def _apply_bloom_filter(rows: DataFrame, sketches: DataFrame) -> DataFrame:
    """The rows whose `hash` passes a Bloom filter of the sketches, which has a fixed size for any benchmark."""
    word = F.col("hash").bitwiseAND(2**_BLOOM_ADDRESS_BITS - 1).alias("word")
    one = F.lit(1).cast("long")
    places = (F.shiftright("hash", _BLOOM_ADDRESS_BITS + 6 * i) for i in range(3))
    a, b, c = (
        F.call_function("shiftleft", one, place.bitwiseAND(63).cast("int"))
        for place in places
    )
    bits = a.bitwiseOR(b).bitwiseOR(c)
    bloom = F.broadcast(sketches.groupBy(word).agg(F.bit_or(bits).alias("set_bits")))
    passing = (
        rows.select("*", word)
        .join(bloom, "word")
        .filter(F.col("set_bits").bitwiseAND(bits) == bits)
    )
    return passing.select(*rows.columns)


def _find_candidates(hashes: DataFrame, sketches: DataFrame) -> DataFrame:
    """The documents and items whose sketches share enough."""
    counted = (
        lookup_join(hashes, sketches, "hash")
        .groupBy("document", "item", "min_hits")
        .count()
    )
    return counted.filter(F.col("count") >= F.col("min_hits")).select(
        "document", "item"
    )


def _verify_candidates(
    texts: DataFrame, items: DataFrame, candidates: DataFrame, widths: list[int]
) -> DataFrame:
    """Count the shingles that candidates really share. A document is shingled once, however many items it may hold."""
    suspects = lookup_join(
        texts, candidates.select("document"), "document", "left_semi"
    ).distinct()
    shingles = (
        _distinct_shingles(words(F.col("text"), _WORD), F.lit(width))
        for width in widths
    )
    present = suspects.select(
        "document", F.explode(F.array_distinct(F.concat(*shingles))).alias("shingle")
    )
    wanted = salted_join(
        candidates, items.select("item", "needed", "shingles"), "item"
    ).select(
        "document",
        "item",
        "needed",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    # The planner does not see that exploding multiplies both sides, and might take one for small enough to broadcast.
    shared = wanted.join(present.hint("merge"), ["document", "shingle"])
    return (
        shared.groupBy("document", "item", "needed", "size")
        .count()
        .filter(F.col("count") >= F.col("needed"))
        .select(
            "document", "item", (F.col("count") / F.col("size")).alias("containment")
        )
    )


def _distinct_shingles(word_list: Column, width: Column) -> Column:
    return F.array_distinct(
        map_shingles(word_list, width, lambda shingle: F.array_join(shingle, " "))
    )

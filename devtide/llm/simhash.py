"""Near-duplicate detection with SimHash, using a segment-popcount embedding.

The popcounts of a fingerprint's 32 two-bit segments define a point on an integer grid. Flipping a bit moves that point
one step, so the Manhattan distance between two points is a lower bound on the Hamming distance between their
fingerprints. A range join on the grid therefore has no false negatives, and its candidate pairs are verified against
the fingerprints.
"""

import math
from collections.abc import Iterable
from functools import reduce
from itertools import islice, product, repeat

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from devtide.llm.batches import with_columns_from_text
from devtide.llm.corpus import document_key, wrap_with_document_key, salted_join
from devtide.operators.components import connected_components
from devtide.operators.grid_salting import grid_join
from devtide.session import shuffle_partitions
from devtide.sources.scratch import Scratch, materialize

_HASH_SEED = 42
_SHINGLES_PER_CHUNK = 2**15
# Only 2 in 10^11 unrelated pairs are within two steps on this grid, compared with 3 in 10^7 for four-bit segments.
_SEGMENT_BITS = 2
_SEGMENT_MASK = 2**_SEGMENT_BITS - 1
_SEGMENT_SHIFTS = range(0, 64, _SEGMENT_BITS)
# Fraction of the fingerprints sampled to detect hot cells.
_MEASURED_SHARE = 1 / 16
# With fewer blocks, much of a near-duplicate cluster would fall in a single coarse cell.
_MIN_BLOCKS = 4
# Keep coarse cells much smaller than a task's share of the data, so that hash partitioning stays balanced.
_COARSE_CELLS_PER_TASK = 4


def with_simhash(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add `fingerprint`, a 64-bit SimHash whose bits are those set in over half of the word shingles' XXH64 hashes.

    The text is lowercased (A to Z only) and split on ASCII whitespace, and every occurrence of a shingle counts. A text
    with fewer than `shingle_words` words is one shingle; a text that is null or has no words has the fingerprint 0.
    """
    return with_columns_from_text(
        docs,
        "fingerprint long",
        lambda texts: [(_simhash(text, shingle_words),) for text in texts],
    )


def find_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return the pairs (`src` < `dst`) of distinct `fingerprint` values within Hamming distance `max_distance`.

    Each side of the range join is expanded by half the distance, then the two are joined on grid cell. A cell only
    receives rows from its immediate neighbourhood, so a near-duplicate cluster spreads over many cells, and any
    remaining hot cell is salted. At a distance of 2, a fingerprint expands to about 50 cells, and only those shared
    with another fingerprint are stored and joined. A distance of 3 or 4 costs about 1,200 rows per fingerprint.
    """
    if max_distance == 2:
        shared_cells = materialize(_shared_cells(fingerprints), "simhash-cells")
        left = shared_cells.toDF("src", "cell")
        right = shared_cells.toDF("dst", "cell")
        sampled_cells = shared_cells.sample(_MEASURED_SHARE, seed=0)
    else:
        points = fingerprints.select(
            "fingerprint", _grid_cell(F.col("fingerprint")).alias("cell")
        )
        left = _cells_within(points, max_distance - max_distance // 2).toDF(
            "src", "cell"
        )
        right = _cells_within(points, max_distance // 2).toDF("dst", "cell")
        sampled_cells = _cells_within(
            points.sample(_MEASURED_SHARE, seed=0), max_distance // 2
        )
    candidates = grid_join(
        left, right.hint("merge"), "cell", stand_in=sampled_cells
    ).filter(F.col("src") < F.col("dst"))
    matches = candidates.filter(
        F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_distance
    )
    return matches.select("src", "dst").distinct()


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the minimum id in its connected component.

    Duplicate rows are preserved, and rows that share an id are grouped by their own texts. Rows with a null id are
    matched like any other; a group with only null ids has a null `component_id`. Other columns are ignored.
    """
    doc_fingerprints, nodes, representatives = _build_duplicate_groups(
        docs, shingle_words, max_distance
    )
    joined = salted_join(
        nodes.select(F.col("id").alias("fingerprint"), "component"),
        representatives,
        "component",
    )
    component_ids = materialize(
        joined.select("fingerprint", F.col("leader.doc_id").alias("component_id")),
        "simhash-groups",
    )
    return salted_join(doc_fingerprints, component_ids, "fingerprint").select(
        "document.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, unchanged: the one with the minimum id, ordering nulls last.

    Ties between different texts are broken by the smaller hash. All texts that are null or have no words are one group.
    """
    _, _, representatives = _build_duplicate_groups(docs, shingle_words, max_distance)
    distinct_rows = wrap_with_document_key(docs).dropDuplicates(["document"])
    return distinct_rows.join(
        representatives, F.col("document") == F.col("leader"), "left_semi"
    ).select("row.*")


def _build_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Group documents into connected components of similar fingerprints.

    Returns three DataFrames: each row's `document` key and `fingerprint`; each fingerprint (`id`) with its `component`;
    and each component with the key of its representative document (`leader`).
    """

    def select_representative(key: str) -> Column:
        return F.min_by(key, F.struct(F.col(f"{key}.doc_id").isNull(), key)).alias(
            "leader"
        )

    hashed = with_simhash(docs.select("doc_id", "text"), shingle_words)
    doc_fingerprints = materialize(
        hashed.select(document_key(), "fingerprint"), "simhashes"
    )
    with Scratch(docs.sparkSession, "simhash") as scratch:
        # Deduplicate first, so that only distinct fingerprints are compared.
        distinct_fingerprints = scratch.save(
            doc_fingerprints.groupBy("fingerprint").agg(
                select_representative("document")
            )
        )
        nodes = connected_components(
            distinct_fingerprints.toDF("id", "first"),
            find_similar_fingerprints(distinct_fingerprints, max_distance),
        )
    return (
        doc_fingerprints,
        nodes,
        materialize(
            nodes.groupBy("component").agg(select_representative("first")),
            "simhash-leaders",
        ),
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), ">u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def _grid_cell(fingerprint: Column) -> Column:
    """Compute the grid cell by replacing each segment of the fingerprint with its popcount."""
    popcounts = (
        F.shiftleft(
            F.bit_count(
                F.shiftright(fingerprint, shift).bitwiseAND(_SEGMENT_MASK)
            ).cast("long"),
            shift,
        )
        for shift in _SEGMENT_SHIFTS
    )
    return reduce(lambda acc, popcount: acc.bitwiseOR(popcount), popcounts)


def _shared_cells(fingerprints: DataFrame) -> DataFrame:
    """Expand each `fingerprint` to every `cell` within one step, keeping only cells shared with another fingerprint.

    Cells are grouped into coarse cells (`district`) by the popcount of each block of segments. All increments within a
    block land in the same coarse cell, as do all decrements. A fingerprint is therefore shuffled once per coarse cell,
    and expanded to individual cells after the shuffle.
    """
    n_partitions = shuffle_partitions(fingerprints.sparkSession)
    blocks = _split_into_blocks(n_partitions)
    # The no-op move, plus one group per block and direction that steps along any one segment of that block.
    move_groups = [([0], 0), *product(blocks, (-1, 1))]
    fingerprint = F.col("fingerprint")
    group_index = F.col("way")

    def popcount_after_move(block: list[int]) -> Column:
        bits = F.shiftright(fingerprint, block[0]).bitwiseAND(
            2 ** (_SEGMENT_BITS * len(block)) - 1
        )
        return (
            F.bit_count(bits)
            + F.lit([delta if shifts == block else 0 for shifts, delta in move_groups])[
                group_index
            ]
        )

    coarse_cell = F.hash(*map(popcount_after_move, blocks))
    moves = F.array(
        *(
            _move_array((shift, delta) for shift in shifts)
            for shifts, delta in move_groups
        )
    )[group_index]
    partitioned = (
        fingerprints.select(
            "fingerprint", F.explode(F.lit(list(range(len(move_groups))))).alias("way")
        )
        .repartition(n_partitions, coarse_cell)
        .withColumns({"district": coarse_cell, "cell": _grid_cell(fingerprint)})
    )
    rows_per_cell = F.count("*").over(Window.partitionBy("cell", "district"))
    expanded = _cells_within(partitioned, 1, moves).withColumn(
        "visitors", rows_per_cell
    )
    return expanded.filter(F.col("visitors") > 1).select("fingerprint", "cell")


def _split_into_blocks(n_partitions: int) -> list[list[int]]:
    """Split the segment shifts into the fewest blocks that keep the largest coarse cell small enough.

    The largest coarse cell is the one with half of the bits set in every block.
    """
    for n_blocks in range(_MIN_BLOCKS, len(_SEGMENT_SHIFTS) + 1):
        blocks = [block.tolist() for block in np.array_split(_SEGMENT_SHIFTS, n_blocks)]
        widths = [_SEGMENT_BITS * len(block) for block in blocks]
        max_cell_fraction = math.prod(
            math.comb(bits, bits // 2) / 2**bits for bits in widths
        )
        if max_cell_fraction <= 1 / (_COARSE_CELLS_PER_TASK * n_partitions):
            break
    return blocks


def _move_array(moves: Iterable[tuple[int, int]]) -> Column:
    return F.array(
        *(
            F.struct(F.lit(shift).alias("shift"), F.lit(delta).alias("change"))
            for shift, delta in moves
        )
    )


def _cells_within(
    points: DataFrame, radius: int, moves: Column | None = None
) -> DataFrame:
    """Expand each point to every `cell` reachable in `radius` of its `moves`; by default, all cells within `radius`."""
    if moves is None:
        moves = _move_array([(0, 0), *product(_SEGMENT_SHIFTS, (-1, 1))])
    popcount = F.call_function("shiftright", F.col("cell"), F.col("shift")).bitwiseAND(
        _SEGMENT_MASK
    )
    new_popcount = popcount + F.col("change")
    new_cell = F.col("cell").bitwiseXOR(
        F.call_function("shiftleft", popcount.bitwiseXOR(new_popcount), F.col("shift"))
    )
    for step in range(radius):
        valid_moves = points.select("*", F.inline(moves)).filter(
            new_popcount.between(0, _SEGMENT_BITS)
        )
        points = valid_moves.withColumn("cell", new_cell).select(*points.columns)
        if step:
            points = points.distinct()
    return points

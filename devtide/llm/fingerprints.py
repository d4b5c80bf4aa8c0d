"""One-permutation MinHash document fingerprints, implemented as column expressions with no shuffle or Python UDF.

Each shingle is hashed once. The high bits of a hash select its bin, and each bin keeps its minimum hash (Li, Owen and
Zhang, 2012). An empty bin copies the first non-empty bin in its own pseudo-random probe sequence (optimal
densification, Shrivastava, 2017). Only a few low bits of each bin are stored (b-bit MinHash, Li and König, 2010).
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devtide.llm.shingles import let, map_shingles, words

_HASH_BITS = 62
_PACKED_BITS = 32
_PACKED_DIGITS = _PACKED_BITS // 4
_DIRECT_PROBES = 12


@dataclass(frozen=True)
class MinHash:
    """A MinHash configuration with `bins` bins of `bits` bits each, over shingles of `shingle_words` words."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self):
        if (
            self.bins.bit_count() != 1
            or _PACKED_BITS % self.bits
            or self.bins * self.bits < _PACKED_BITS
        ):
            raise ValueError(
                f"Bins and bits must be powers of two that fill whole {_PACKED_BITS}-bit numbers."
            )

    def fingerprint(self, text: Column) -> Column:
        """Return the packed bins as a hex string. Case and whitespace are normalized, and null is treated as empty."""
        hashes = map_shingles(
            words(text, r"\S+"), F.lit(self.shingle_words), F.xxhash64
        )
        return let(let(self._bin_minima(hashes), self._densified), self._packed)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) from two fingerprints, or return null if either is null.

        The estimate corrects for collisions: bins with different minima have equal stored bits with probability 2^-bits.
        """
        low_bit_mask = sum(1 << shift for shift in range(0, _PACKED_BITS, self.bits))

        def count_mismatches(xor_bits: Column) -> Column:
            folded = _bitwise_or_all(
                [F.shiftright(xor_bits, shift) for shift in range(self.bits)]
            )
            return F.bit_count(folded.bitwiseAND(low_bit_mask))

        def add_mismatches(acc: Column, start: Column) -> Column:
            a, b = (
                F.conv(F.substring(side, start, _PACKED_DIGITS), 16, 10).cast("long")
                for side in (left, right)
            )
            return acc + let(a.bitwiseXOR(b), count_mismatches)

        starts = F.sequence(
            F.lit(1), F.lit(self.bins * self.bits // 4), F.lit(_PACKED_DIGITS)
        )
        match_rate = 1 - F.aggregate(starts, F.lit(0), add_mismatches) / self.bins
        collision_prob = 2.0**-self.bits
        estimate = F.greatest(
            (match_rate - collision_prob) / (1 - collision_prob), F.lit(0.0)
        )
        return F.when(left.isNotNull() & right.isNotNull(), estimate)

    def _bin_minima(self, hashes: Column) -> Column:
        """Return the minimum hash of each bin, or null for an empty bin.

        Hashes are made odd and sorted with the even bin edges, so an odd value right after an edge is a bin minimum.
        """
        edges = F.sequence(
            F.lit(0), F.lit(2**_HASH_BITS), F.lit(2**_HASH_BITS // self.bins)
        )
        odd_hashes = F.transform(
            hashes,
            lambda value: F.shiftrightunsigned(value, 64 - _HASH_BITS).bitwiseOR(1),
        )

        def get_edge_successors(merged: Column) -> Column:
            return F.filter(
                merged, lambda _, i: F.get(merged, i - 1).bitwiseAND(1) == 0
            )

        successors = let(F.sort_array(F.concat(edges, odd_hashes)), get_edge_successors)
        return F.transform(
            successors, lambda value: F.when(value.bitwiseAND(1) == 1, value)
        )

    def _densified(self, minima: Column) -> Column:
        """Fill empty bins. The probe sequence depends only on the bin index, so it is the same for all documents."""

        def fill_bins(nonempty_bins: Column) -> Column:
            def fill_bin(bin_min: Column, bin_idx: Column) -> Column:
                probes = [
                    F.hash(bin_idx, F.lit(~attempt)).bitwiseAND(self.bins - 1)
                    for attempt in range(_DIRECT_PROBES)
                ]
                # Fall back to ranking non-empty bins by hash: as random as more probing, and cheaper when there are few.
                ranked = F.transform(
                    nonempty_bins,
                    lambda i: F.xxhash64(bin_idx, i).bitwiseAND(-self.bins) + i,
                )
                probes.append(F.array_min(ranked).bitwiseAND(self.bins - 1).cast("int"))
                # Rehash with the bin index so collisions stay independent when one minimum is copied to many bins.
                return F.xxhash64(
                    bin_idx,
                    F.coalesce(bin_min, *(F.get(minima, probe) for probe in probes)),
                )

            return F.transform(minima, fill_bin)

        bin_indices = F.sequence(F.lit(0), F.lit(self.bins - 1))
        return let(
            F.filter(bin_indices, lambda bin_idx: F.get(minima, bin_idx).isNotNull()),
            fill_bins,
        )

    def _packed(self, values: Column) -> Column:
        bins_per_word = _PACKED_BITS // self.bits

        def pack_hex_word(start: Column) -> Column:
            low_bits = (
                F.get(values, start + i).bitwiseAND(2**self.bits - 1)
                for i in range(bins_per_word)
            )
            packed_word = _bitwise_or_all(
                [F.shiftleft(value, i * self.bits) for i, value in enumerate(low_bits)]
            )
            return F.lpad(F.hex(packed_word), _PACKED_DIGITS, "0")

        starts = F.sequence(F.lit(0), F.lit(self.bins - 1), F.lit(bins_per_word))
        return F.lower(F.array_join(F.transform(starts, pack_hex_word), ""))


def with_fingerprints(
    docs: DataFrame,
    minhash: MinHash,
    text_col: str = "text",
    output_col: str = "fingerprint",
) -> DataFrame:
    """Add the MinHash fingerprint of each full text as `output_col`, replacing an existing column of that name.

    Identical texts share a fingerprint, as do all texts that are null or have no words. Duplicate rows are preserved.
    """
    return docs.withColumn(output_col, minhash.fingerprint(F.col(text_col)))


def _bitwise_or_all(columns: list[Column]) -> Column:
    return reduce(lambda acc, x: acc.bitwiseOR(x), columns)

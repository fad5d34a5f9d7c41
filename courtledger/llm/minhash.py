"""Document fingerprinting with one-permutation MinHash, using native column expressions and no shuffle.

Each shingle is hashed once and assigned to one bin (Li, Owen and Zhang, 2012). Empty bins are filled from non-empty
ones by optimal densification (Shrivastava, 2017). Only the low bits of each minimum are kept (Li and König, 2010).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtledger.llm.frames import WORD_PATTERN, bind, long_to_hex, sanitize_text

_RANDOM_PROBES = 24


@dataclass(frozen=True)
class MinHasher:
    """Compute fingerprints of ``bins * bits`` bits for estimating the Jaccard similarity of word shingles.

    Words are split on ASCII whitespace and are not normalized. A text with fewer than ``shingle_words`` words forms a
    single shingle. This includes null and blank texts, which match only each other. Duplicate shingles count once,
    and identical texts have identical fingerprints.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            self.bins < 2
            or self.bins.bit_count() != 1
            or self.bits not in (1, 2, 4, 8, 16, 32)
        ):
            raise ValueError(
                "bins must be a power of two above 1, and bits a power of two up to 32"
            )
        if self.bins * self.bits < 64 or self.shingle_words < 1:
            raise ValueError(
                "a fingerprint needs at least 64 bits, and a shingle at least one word"
            )

    def fingerprint(self, text: str | Column) -> Column:
        """Return the packed fingerprint of a text as an array of longs."""
        words = F.regexp_extract_all(sanitize_text(text), F.lit(WORD_PATTERN), 0)
        hashes = bind(
            F.transform(words, lambda word: F.xxhash64(word)), self._shingle_hashes
        )
        return bind(bind(self._bin_minima(hashes), self._densify), self._pack)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints. Return null if either is null.

        The estimate corrects for the low bits of different minima colliding with probability ``1 / 2 ** bits``.
        """
        unsigned_mask = sum(1 << offset for offset in range(0, 64, self.bits))
        low_bit_mask = F.lit(unsigned_mask - (unsigned_mask >> 63 << 64))

        def count_mismatches(a: Column, b: Column) -> Column:
            shifted_xors = (
                F.shiftrightunsigned(a.bitwiseXOR(b), shift)
                for shift in range(self.bits)
            )
            return F.bit_count(
                reduce(Column.bitwiseOR, shifted_xors).bitwiseAND(low_bit_mask)
            )

        n_mismatches = F.aggregate(
            F.zip_with(left, right, count_mismatches), F.lit(0), lambda acc, n: acc + n
        )
        estimate = 1 - n_mismatches / (self.bins * (1 - 0.5**self.bits))
        return bind(estimate, lambda value: F.when(value < 0, 0.0).otherwise(value))

    @property
    def _value_bits(self) -> int:
        """Number of low bits in a 63-bit hash that are compared within a bin. The high bits hold the bin index."""
        return 64 - self.bins.bit_length()

    def _shingle_hashes(self, word_hashes: Column) -> Column:
        starts = F.sequence(
            F.lit(0), F.greatest(F.size(word_hashes) - self.shingle_words, F.lit(0))
        )

        def hash_shingle(start: Column) -> Column:
            return F.shiftrightunsigned(
                F.xxhash64(F.slice(word_hashes, start + 1, self.shingle_words)), 1
            )

        return F.transform(starts, hash_shingle)

    def _bin_minima(self, hashes: Column) -> Column:
        """Return each bin's minimum hash, or null if empty. A max-value sentinel per bin ensures none is skipped."""
        max_val = F.lit((1 << self._value_bits) - 1)
        sentinels = F.transform(
            self._bin_numbers(),
            lambda n: F.shiftleft(n.cast("long"), self._value_bits) + max_val,
        )

        def is_sentinel(value: Column) -> Column:
            return value.bitwiseAND(max_val) == max_val

        def get_first_per_bin(sorted_hashes: Column) -> Column:
            return F.filter(
                sorted_hashes,
                lambda _, i: (i == 0) | is_sentinel(F.get(sorted_hashes, i - 1)),
            )

        minima = bind(F.sort_array(F.concat(hashes, sentinels)), get_first_per_bin)
        return F.transform(minima, lambda value: F.when(~is_sentinel(value), value))

    def _densify(self, minima: Column) -> Column:
        """Fill each empty bin from the first non-empty bin in a pseudorandom probe sequence seeded by its index alone.

        The sequence starts with independent probes and falls back to a permutation of all bins, so the search always
        terminates. Copied values are rehashed with the target bin index; otherwise a chance collision between two
        short texts would repeat across many bins.
        """

        def fill_empty_bins(non_empty_bins: Column) -> Column:
            def get_fill_value(i: Column) -> Column:
                probes = (
                    F.pmod(F.hash(i, F.lit(attempt)), self.bins)
                    for attempt in range(_RANDOM_PROBES)
                )
                # The low bits of each sort key hold the candidate bin's index.
                sort_keys = F.transform(
                    non_empty_bins,
                    lambda j: F.xxhash64(i, j).bitwiseAND(-self.bins) + j,
                )
                fallback_bin = F.pmod(F.array_min(sort_keys), self.bins).cast("int")
                return F.xxhash64(
                    F.coalesce(
                        *(F.get(minima, probe) for probe in (*probes, fallback_bin))
                    ),
                    i,
                )

            return F.transform(
                minima, lambda value, i: F.coalesce(value, get_fill_value(i))
            )

        return bind(
            F.filter(self._bin_numbers(), lambda i: F.get(minima, i).isNotNull()),
            fill_empty_bins,
        )

    def _pack(self, values: Column) -> Column:
        n_fields = 64 // self.bits

        def append(packed: Column, value: Column) -> Column:
            return F.shiftleft(packed, self.bits).bitwiseOR(
                value.bitwiseAND((1 << self.bits) - 1)
            )

        starts = F.sequence(F.lit(1), F.lit(self.bins), F.lit(n_fields))
        return F.transform(
            starts,
            lambda i: F.aggregate(
                F.slice(values, i, n_fields), F.lit(0).cast("long"), append
            ),
        )

    def _bin_numbers(self) -> Column:
        return F.sequence(F.lit(0), F.lit(self.bins - 1))


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Format a packed fingerprint as a lowercase hex string."""
    return F.array_join(
        F.transform(fingerprint, lambda packed: long_to_hex(packed)), ""
    )

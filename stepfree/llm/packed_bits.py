"""Jaccard similarity estimation from b-bit MinHash signatures (Li and König, 2010).

A signature is an array of 64-bit words, each packing the low bits of ``64 // bits`` MinHash values.
"""

from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SignatureShape:
    minima: int = 256
    bits: int = 4

    def __post_init__(self):
        if (
            self.bits not in (1, 2, 4, 8)
            or self.minima <= 0
            or self.minima * self.bits % 64
        ):
            raise ValueError(
                "Keep 1, 2, 4 or 8 bits of as many minima as fill 64-bit words."
            )

    @property
    def per_word(self) -> int:
        return 64 // self.bits

    @property
    def words(self) -> int:
        return self.minima // self.per_word

    @property
    def chance(self) -> float:
        """The probability that the low bits of two different MinHash values collide."""
        return 2.0**-self.bits

    def similarity(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity in [0, 1], corrected for random collisions."""
        mismatches = (
            self._nonzero(left[i].bitwiseXOR(right[i])) for i in range(self.words)
        )
        corrected = 1 - reduce(add, mismatches) / (self.minima * (1 - self.chance))
        return F.greatest(corrected, F.lit(0.0))

    def standard_error(self, similarity: float) -> float:
        """Return the standard error of the estimate at the given true similarity."""
        match_rate = similarity + (1 - similarity) * self.chance
        return (match_rate * (1 - match_rate) / self.minima) ** 0.5 / (1 - self.chance)

    def _nonzero(self, word: Column) -> Column:
        """Count the nonzero bit fields in ``word``."""
        shifts = (F.shiftrightunsigned(word, shift) for shift in range(1, self.bits))
        folded = reduce(lambda acc, shifted: acc.bitwiseOR(shifted), shifts, word)
        low_bit_mask = sum(1 << position for position in range(0, 64, self.bits))
        return F.bit_count(
            folded if self.bits == 1 else folded.bitwiseAND(low_bit_mask)
        )

"""A Bloom filter built in Spark from a hash column and queried with NumPy on the executors."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame

from doorstep.functions.sql import aliased_columns

# Offsets of the three 6-bit hash fields that select which bits to set within a 64-bit slot.
_BIT_SHIFTS = (40, 46, 52)


@dataclass(frozen=True)
class BloomFilter:
    """A membership filter with no false negatives; the false positive rate rises as it fills."""

    slots: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str, max_bytes: int) -> Self:
        num_slots = 1 << (min(8 * df.count() + 1, max_bytes // 8).bit_length() - 1)
        masks = (
            f"shiftleft(1L, int(shiftright({column}, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
        by_slot = df.groupBy(*aliased_columns(slot=f"{column} & {num_slots - 1}"))
        occupied = by_slot.agg(
            *aliased_columns(bits=f"bit_or({' | '.join(masks)})")
        ).toArrow()
        slots = np.zeros(num_slots, np.int64)
        slots[occupied["slot"].to_numpy()] = occupied["bits"].to_numpy()
        return cls(slots)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that the filter might contain."""
        slots = self.slots[hashes & (len(self.slots) - 1)]
        all_bits_set = np.ones(len(hashes), np.int64)
        for shift in _BIT_SHIFTS:
            all_bits_set &= slots >> (hashes >> shift & 63)
        return all_bits_set == 1

"""A filter of bounded size that knows which fingerprints occur more than once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.session import fresh_table

# 2**29 bits: no broadcast is larger than 64 MB, whatever the corpus.
MOST_BITS = 29
LEAST_BITS = 20


@dataclass
class NameFilter:
    """Bits set for repeated names. A clear bit proves a name unique.

    A set bit may be shared, so callers still compare what passes; a fuller
    filter lets more unique names through but never changes a result.
    """

    bits: np.ndarray
    log_size: int

    def may_hold(self, names: np.ndarray) -> np.ndarray:
        place = names >> np.uint64(64 - self.log_size)
        return (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & np.uint8(1) > 0


def repeated_names(counted: DataFrame) -> NameFilter:
    """The filter of names whose counts ``n`` in ``counted (name, n)`` add up to more than one.

    Spark builds the bitmap in pieces of 4 KB; the driver joins at most
    64 MB of them.
    """
    repeated = fresh_table(counted.groupBy("name").agg(F.sum("n").alias("n")).filter("n > 1").select("name"))
    log_size = min(MOST_BITS, max(LEAST_BITS, (16 * repeated.count()).bit_length()))
    place = F.shiftrightunsigned("name", 64 - log_size) + 1
    pieces = (repeated.select(place.alias("place"))
              .groupBy(F.bitmap_bucket_number("place").alias("piece"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")))
    bits = np.zeros(1 << log_size - 3, np.uint8)
    for piece, part in pieces.toLocalIterator():
        begin = (piece - 1) * 4096
        bits[begin:begin + len(part)] = np.frombuffer(part, np.uint8)
    return NameFilter(bits, log_size)

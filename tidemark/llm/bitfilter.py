"""A filter of fixed size that lets through every wanted hash and few others."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 26


class BitFilter:
    """One bit per hash value modulo 2**26: 8 MB, whatever the number of hashes.

    Rows that pass must still be joined with the wanted hashes. With very many of
    them the filter lets more pass, and stays right.
    """

    def __init__(self, hashes: DataFrame, column: str):
        """``hashes`` has the wanted 64-bit hashes in ``column``."""
        place = F.col(column).bitwiseAND((1 << BITS) - 1)
        bit = F.call_function("shiftleft", F.lit(1), place.bitwiseAND(31).cast("int"))
        words = hashes.select(F.shiftright(place, 5).cast("int").alias("word"), bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
        table = np.zeros(1 << (BITS - 5), np.int32)
        table[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int32)
        self.shared = hashes.sparkSession.sparkContext.broadcast(table.view(np.uint32))

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes & np.uint64((1 << BITS) - 1)
        return (self.shared.value[place >> np.uint64(5)] >> (place & np.uint64(31)).astype(np.uint32)) & np.uint32(1) == 1

"""Sets of hashes as bitmaps of one fixed size, which can be broadcast however large the set is.

Hashes that share a bit can't be told apart, so a bitmap may let some others
through; whoever uses one must look at those again.  The fuller it is, the less it sorts out.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITMAP_BITS = 27
BLOCK_BITS = 15  # of the bitmaps that Spark's functions build


def bitmap_of(keys: DataFrame) -> Broadcast:
    """The hashes in column ``key`` as a bitmap, built in blocks by the executors."""
    bit = F.shiftrightunsigned("key", 64 - BITMAP_BITS)
    blocks = (keys.select(F.shiftright(bit, BLOCK_BITS).alias("block"), bit.bitwiseAND(F.lit((1 << BLOCK_BITS) - 1)).alias("bit"))
              .groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits")))
    bitmap = np.zeros(1 << (BITMAP_BITS - 3), np.uint8)
    for row in blocks.toLocalIterator():
        first = row["block"] << (BLOCK_BITS - 3)
        bitmap[first:first + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    return keys.sparkSession.sparkContext.broadcast(bitmap)


def may_contain(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the unsigned ``keys`` may be in the set."""
    bits = keys >> np.uint64(64 - BITMAP_BITS)
    return (bitmap[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8)) & 1 == 1

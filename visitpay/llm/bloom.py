"""Blocked Bloom filters: built by Spark, of bounded size, and probed with numpy.

A key is a well-mixed 64-bit hash.  It sets four bits of one 64-bit word, so a probe
reads one place in memory.  Keys belong to shards, and each shard has words of its own.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words of 64 bits that a filter may take up: 32 MB.
MAX_WORDS = 1 << 22
KEYS_PER_WORD = 3


class BloomFilter(NamedTuple):
    """Which hashes may be among the keys of each shard."""

    words: np.ndarray
    starts: np.ndarray  # first word of every shard
    sizes: np.ndarray  # its number of words; 0 for a shard without keys

    def may_hold(self, hashes: np.ndarray, shard: np.ndarray | int = 0) -> np.ndarray:
        """False for hashes that are surely no key of the shard."""
        size = self.sizes[shard].astype(np.uint64)
        slot = self.starts[shard] + ((hashes >> np.uint64(24)) % np.maximum(size, 1)).astype(np.int64)
        word, bits = self.words[slot], np.zeros(len(hashes), np.uint64)
        for shift in range(0, 24, 6):
            bits |= np.uint64(1) << ((hashes >> np.uint64(shift)) & np.uint64(63))
        return ((word & bits) == bits) & (size > 0)


def words_needed(keys: int) -> int:
    """Words that give ``keys`` a low rate of false answers."""
    return -(-keys // KEYS_PER_WORD)


def build_filter(keys: DataFrame, counts: dict[int, int]) -> BloomFilter:
    """Filter over the column ``hash`` of ``keys``, sharded by the column ``shard``.

    ``counts`` has the number of keys of every shard; rows of other shards are left out.
    If they need more than ``MAX_WORDS``, all shards shrink alike: more false answers, but
    the same size.
    """
    sizes = np.zeros(max(counts, default=0) + 1, np.int64)
    needed = sum(map(words_needed, counts.values()))
    for shard, n in counts.items():
        sizes[shard] = max(1, words_needed(n) * min(1, MAX_WORDS / max(1, needed)))
    starts = np.cumsum(sizes) - sizes

    def of_shard(values: np.ndarray) -> Column:
        return F.element_at(F.array(*[F.lit(int(v)) for v in values]), F.col("shard") + 1)

    bits = reduce(Column.bitwiseOR, [F.expr(f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))")
                                     for shift in range(0, 24, 6)])
    slot = of_shard(starts) + F.expr("shiftrightunsigned(hash, 24)") % of_shard(sizes)
    found = (keys.where(F.col("shard").isin([int(s) for s in counts]))
             .select(slot.alias("slot"), bits.alias("bits"))
             .groupBy("slot").agg(F.bit_or("bits").alias("bits"))).toArrow()
    words = np.zeros(int(sizes.sum()) or 1, np.int64)
    words[found["slot"].to_numpy()] = found["bits"].to_numpy()
    return BloomFilter(words.view(np.uint64), starts, sizes)

"""A filter of known keys, small enough to broadcast whatever the number of keys.

The filter is a table of bits.  A row whose key was put in always passes; of
other rows about one in sixteen does, and more once the keys outgrow the size
limit.  It keeps most rows out of a shuffle whose result they can't change;
an exact join or count must follow.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BITS = 1 << 15    # bits in one row of the table, 4 KB
MAX_BLOCKS = 1 << 13    # 32 MB of bits at most
BITS_PER_KEY = 16


def _block(key_hash: Column, blocks: int) -> Column:
    return F.shiftrightunsigned(key_hash, 32).bitwiseAND(F.lit(blocks - 1)).cast("int")


def _place(key_hash: Column) -> Column:
    return F.shiftrightunsigned(key_hash, 49)


@dataclass(frozen=True)
class KeyFilter:
    """Bits set by the keys: rows of (``filter_block``, ``filter_bits``)."""

    table: DataFrame
    blocks: int

    def may_hold(self, rows: DataFrame, key_hash: Column) -> DataFrame:
        """The rows whose 64-bit hash may be that of a key; a null hash never is."""
        place = _place(key_hash)
        byte = F.conv(F.hex(F.substring(F.col("filter_bits"), (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        is_set = F.getbit(byte, place.bitwiseAND(F.lit(7)).cast("int")) == 1
        same_block = _block(key_hash, self.blocks) == F.col("filter_block")
        return rows.join(F.broadcast(self.table), same_block & is_set, "left_semi")

    def bits(self) -> np.ndarray:
        """The whole table as bytes, for look-ups in numpy with :func:`look_up`."""
        out = np.zeros((self.blocks, BLOCK_BITS // 8), np.uint8)
        for row in self.table.collect():  # MAX_BLOCKS rows at most
            out[row.filter_block] = np.frombuffer(row.filter_bits, np.uint8)
        return out


def look_up(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the 64-bit hashes may be those of keys."""
    place = hashes >> np.uint64(49)
    block = hashes >> np.uint64(32) & np.uint64(len(bits) - 1)
    byte = bits[block.astype(np.int64), (place >> np.uint64(3)).astype(np.int64)]
    return (byte >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def build_key_filter(keys: DataFrame, key_hash: Column, max_blocks: int = MAX_BLOCKS) -> KeyFilter:
    """Filter of the keys with these 64-bit hashes.

    ``keys`` is read twice, to count its rows and to set the bits; null hashes
    are left out.  ``max_blocks`` is a power of two.
    """
    wanted = keys.count() * BITS_PER_KEY // BLOCK_BITS
    blocks = min(max_blocks, 1 << wanted.bit_length())
    hashed = keys.select(key_hash.alias("h")).where("h is not null")
    table = hashed.groupBy(_block(F.col("h"), blocks).alias("filter_block")).agg(
        F.bitmap_construct_agg(_place(F.col("h"))).alias("filter_bits"))
    return KeyFilter(table, blocks)

"""A blocked Bloom filter built by Spark and probed inside tasks.

Each key sets up to four bits within one 64-byte block, so a probe touches one cache line.  The filter is
sized from the number of keys but never beyond ``max_bytes``; a fuller filter lets more false
positives through, and since callers join the possible hits exactly, results stay right at any size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a block, most bits that a key sets, and blocks that are filled together.
_BITS, _PROBES, _TOGETHER = 512, 4, 256


def _block_of(h: np.ndarray, blocks: int) -> np.ndarray:
    return ((h >> np.uint64(40)) % np.uint64(blocks)).astype(np.int64)


def might_contain(bloom: tuple[np.ndarray, int], hashes: np.ndarray) -> np.ndarray:
    """Which of the 64-bit hashes may belong to a key of the filter; all that do are found."""
    blocks, probes = bloom
    words, h = blocks.ravel(), hashes.astype(np.int64, copy=False).view(np.uint64)
    first = _block_of(h, len(blocks)) * blocks.shape[1]
    found = np.ones(len(h), bool)
    for k in range(probes):
        bit = (h >> np.uint64(4 * k)) & np.uint64(_BITS - 1)
        word = words.take(first + (bit >> np.uint64(6)).view(np.int64))
        found &= (word >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
    return found


def build_bloom(keys: DataFrame, hash_col: str, bits_per_key: int = 16, max_bytes: int = 1 << 24) -> Broadcast:
    """Broadcast the filter over the 64-bit hashes in ``hash_col``: its blocks, one row of words each, and the bits a key sets.

    Keys are grouped by the blocks that they belong to and each group fills its own, so the driver receives the
    finished blocks only, at most ``max_bytes`` of them and never the keys.  With fewer bits for each key, a key sets
    fewer, which lets the fewest others through.
    """
    count = keys.count()
    blocks = min(max_bytes * 8 // _BITS, max(1, math.ceil(count * bits_per_key / _BITS)))
    probes = min(_PROBES, max(1, round(math.log(2) * blocks * _BITS / max(1, count))))

    def fill(group: pa.Table) -> pa.Table:
        h = group["h"].to_numpy().view(np.uint64)
        rows = _block_of(h, blocks)
        first = int(rows[0]) // _TOGETHER
        bits = np.zeros(_TOGETHER * _BITS, bool)
        for k in range(probes):
            bits[(rows - first * _TOGETHER) * _BITS + (h >> np.uint64(4 * k) & np.uint64(_BITS - 1)).astype(np.int64)] = True
        return pa.table({"part": pa.array([first], pa.int32()), "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

    part = F.floor(F.pmod(F.shiftrightunsigned("h", 40), F.lit(blocks)) / _TOGETHER)
    got = keys.select(F.col(hash_col).alias("h")).groupBy(part.alias("of")).applyInArrow(fill, "part int, bits binary").toArrow()
    table = np.zeros((-(-blocks // _TOGETHER), _TOGETHER * _BITS // 64), np.uint64)
    for at, bits in zip(got["part"].to_pylist(), got["bits"]):
        table[at] = np.frombuffer(bits.as_buffer(), np.uint64)
    return keys.sparkSession.sparkContext.broadcast((table.reshape(-1, _BITS // 64)[:blocks], probes))

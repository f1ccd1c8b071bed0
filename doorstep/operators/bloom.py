"""Pre-filter a large table before a shuffle join, using a Bloom filter of the other side's keys.

The filter is split into blocks of eight words (Putze, Sanders and Singler, 2007). A key hashes to
one block and sets one bit in each word, so the filter is built with a `bit_or` per block and probed
with a broadcast join on the block index. It takes under 2 bytes per key, compared with about 40 to
broadcast the keys themselves.
"""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS_PER_BLOCK = 8

# Target load per block, which gives a false positive rate of about 1%.
KEYS_PER_BLOCK = 48

# Cap the broadcast at this many blocks of about 90 bytes. Past the cap, blocks take more keys until
# the false positive rate reaches one third, at 135 million keys. Beyond that, no filter is built.
MAX_BLOCKS = 1_000_000
MAX_KEYS_PER_BLOCK = 135

# Minimum ratio of rows to keys that justifies shuffling the keys to build the filter.
ROWS_PER_KEY = 2


def _bit_masks(digest: Column) -> list[Column]:
    """Return a single-bit mask per word, each derived from six of the digest's low 48 bits."""
    positions = [
        F.shiftright(digest, 6 * word).bitwiseAND(63).cast("int")
        for word in range(WORDS_PER_BLOCK)
    ]
    return [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    ]


def apply_bloom_filter(
    df: DataFrame, keys: DataFrame, join_key: str, sizes: tuple[int, int] | None = None
) -> DataFrame:
    """Keep rows whose `join_key` is in `keys`, plus some false positives, without shuffling `df`.

    The caller must still do the exact join: `df` is returned unfiltered if there are too many keys
    for a filter to fit or be worthwhile. The join key must have the same type on both sides and
    should be nearly unique in `keys`. Both sides are counted first, unless `sizes` provides
    (row count, key count).
    """
    digests = keys.filter(F.col(join_key).isNotNull()).select(
        F.xxhash64(join_key).alias("digest")
    )
    n_keys = sizes[1] if sizes else digests.count()
    if n_keys > MAX_BLOCKS * MAX_KEYS_PER_BLOCK:
        return df
    if n_keys * ROWS_PER_KEY > (sizes[0] if sizes else df.count()):
        return df
    n_blocks = min(math.ceil(n_keys / KEYS_PER_BLOCK) or 1, MAX_BLOCKS)

    def get_block_id(digest: Column) -> Column:
        return F.pmod(F.xxhash64(digest), n_blocks)

    # Shuffle the raw digests: a task sees too few keys per block for map-side aggregation to help.
    words = [
        F.bit_or(mask).alias(f"word{n}")
        for n, mask in enumerate(_bit_masks(F.col("digest")))
    ]
    by_block = digests.repartition(get_block_id(F.col("digest"))).groupBy(
        get_block_id(F.col("digest"))
    )
    bloom = by_block.agg(*words).toDF(
        "block", *[f"word{n}" for n in range(WORDS_PER_BLOCK)]
    )

    digest = F.xxhash64(df[join_key])
    bit_checks = [
        bloom[f"word{n}"].bitwiseAND(mask) != 0
        for n, mask in enumerate(_bit_masks(digest))
    ]
    return df.join(
        F.broadcast(bloom),
        reduce(and_, bit_checks, get_block_id(digest) == bloom["block"]),
        "left_semi",
    )

"""Filter a large table by a relatively small set of keys without a full shuffle."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    xxhash64,
)

from commentlab.sources.jvm import estimate_input_bytes

# Spark auto-broadcasts key sets below this range. Above it, distinct keys are counted first,
# since they may saturate the filter.
BLOOM_KEY_BYTES = range(10 * 1024**2, 512 * 1024**2)
BLOOM_WORDS = 2**21

_BITS_PER_KEY = 3
# At this load, the filter still rejects half of the non-matching rows.
_MAX_KEYS_PER_WORD = 32
_MIN_SIZE_RATIO = 10


def prefilter_by_keys(df: DataFrame, key_col: str, keys: DataFrame) -> DataFrame:
    """Return a superset of the rows whose ``key_col`` is in ``keys``, filtering only if worthwhile.

    Before a join whose keys are too large to broadcast, a Bloom filter drops most non-matching rows
    at the scan. The filter is a table of at most ``BLOOM_WORDS`` 64-bit words for any key count.
    """
    key_bytes = estimate_input_bytes(keys)
    if (
        key_bytes < BLOOM_KEY_BYTES.start
        or estimate_input_bytes(df) < _MIN_SIZE_RATIO * key_bytes
    ):
        return df
    if key_bytes not in BLOOM_KEY_BYTES and _would_saturate_filter(keys):
        return df
    return apply_bloom_filter(df, key_col, keys)


def apply_bloom_filter(df: DataFrame, key_col: str, keys: DataFrame) -> DataFrame:
    """Like ``prefilter_by_keys``, but always filter. Use when size estimates are unreliable."""
    word_index, bit_mask = _bloom_slot(*keys.columns)
    bloom = keys.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))
    word_index, bit_mask = _bloom_slot(key_col)
    all_bits_set = (col("_word") == word_index) & (
        col("_bits").bitwiseAND(bit_mask) == bit_mask
    )
    return df.join(broadcast(bloom), all_bits_set, "left_semi")


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join on all columns of ``keys``. The first column should be the most selective."""
    candidates = prefilter_by_keys(df, keys.columns[0], keys.select(keys.columns[0]))
    return candidates.join(keys.distinct(), keys.columns, "left_semi")


def _would_saturate_filter(keys: DataFrame) -> bool:
    """Check whether distinct keys exceed filter capacity. Row width and duplicates don't matter."""
    distinct_count = keys.agg(approx_count_distinct(*keys.columns)).first()[0]
    return distinct_count > _MAX_KEYS_PER_WORD * BLOOM_WORDS


def _bloom_slot(key: str) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bit mask for a key."""
    bits = [
        call_function(
            "shiftleft", lit(1).cast("bigint"), pmod(F.hash(key, lit(salt)), 64)
        )
        for salt in range(_BITS_PER_KEY)
    ]
    return pmod(xxhash64(key), BLOOM_WORDS), reduce(lambda a, b: a.bitwiseOR(b), bits)

"""A distributed Bloom filter, stored as a DataFrame so that building and probing never collect it.

The filter is a sharded array of 64-bit words. A key maps to word ``xxhash64(key) mod n_words`` and
sets five bits in it, at the positions given by the five lowest 6-bit groups of ``xxhash64(key, 1)``.
At 16 bits per key, the false positive rate is about 0.5%.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 16
BITS_SET = 5
MIN_WORDS = 64
SHARD_WORDS = 8_192

SHARD_FIELDS = {"shard_no": "bigint", "n_words": "bigint", "words": "array<bigint>"}


def build_filter(df: DataFrame, key: str, n_keys: int) -> DataFrame:
    """Build a filter sized for ``n_keys`` keys, as rows of ``shard_no``, ``n_words`` (total) and ``words``."""
    n_words = max(MIN_WORDS, math.ceil(n_keys * BITS_PER_KEY / 64))
    masks = df.select(
        _word_index(key, n_words).alias("word_no"), _bit_mask(key).alias("bits")
    )
    zero_words = df.sparkSession.range(n_words).selectExpr(
        "id AS word_no", "0L AS bits"
    )
    return (
        masks.unionByName(zero_words)
        .groupBy("word_no")
        .agg(F.bit_or("bits").alias("bits"))
        .groupBy(F.expr(f"word_no DIV {SHARD_WORDS}").alias("shard_no"))
        .agg(
            F.lit(n_words).cast("bigint").alias("n_words"),
            F.sort_array(F.collect_list(F.struct("word_no", "bits")))["bits"].alias(
                "words"
            ),
        )
    )


def probe_filter(
    df: DataFrame, key: Column, shards: DataFrame, output_col: str
) -> DataFrame:
    """Add a boolean membership column, with no false negatives and a low false positive rate."""
    header = shards.select("n_words").first()
    if header is None:
        raise ValueError("The filter has no shards; even a filter of no keys has one")
    words = shards.select("shard_no", F.posexplode("words")).selectExpr(
        f"shard_no * {SHARD_WORDS} + pos AS _word_no", "col AS _word"
    )
    return (
        df.withColumns(
            {"_word_no": _word_index(key, header.n_words), "_bits": _bit_mask(key)}
        )
        .join(words, "_word_no", "left")
        .select(*df.columns, F.expr("_word & _bits = _bits").alias(output_col))
    )


def _word_index(key: Column | str, n_words: int) -> Column:
    return F.pmod(F.xxhash64(key), n_words)


def _bit_mask(key: Column | str) -> Column:
    key_hash = F.xxhash64(key, F.lit(1))
    mask = F.expr("0L")
    for index in range(BITS_SET):
        position = F.pmod(F.shiftright(key_hash, 6 * index), 64).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.expr("1L"), position))
    return mask

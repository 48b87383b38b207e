"""A Bloom filter that identifies rows with no join match before the shuffle.

Build-side join keys are hashed into a size-limited bitmap that is sent to every task. A row whose
bit is unset has no match and can skip the shuffle. The join itself eliminates false positives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    collect_list,
    get,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from tallycast.llm.common.tables import store

MAX_BLOOM_FILTER_BYTES = 8 << 20
_BITS_PER_KEY = 16
_WORD_BITS = 64


def bloom_might_contain(
    build_df: DataFrame, key: str, max_bytes: int = MAX_BLOOM_FILTER_BYTES
) -> Column:
    """Return a predicate on the integer column ``key`` that is true for every key in ``build_df``.

    ``build_df`` should be materialized. The false positive rate is about 1 in 16 and rises once
    the bitmap reaches ``max_bytes``. With at least as many keys as bits, no bitmap is built and
    the predicate is always true. It is never null.
    """
    n_keys = build_df.count()
    n_words = min(n_keys * _BITS_PER_KEY // _WORD_BITS + 1, max_bytes * 8 // _WORD_BITS)
    if n_keys >= n_words * _WORD_BITS:
        return lit(True)

    key_hash = xxhash64(col(key).cast("bigint"))
    word_index = pmod(shiftright(key_hash, 6), lit(n_words)).cast("int")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    zero_words = build_df.sparkSession.range(n_words).select("id", lit(0))
    words = (
        build_df.select(word_index.alias("word"), bit_mask.alias("bits"))
        .union(zero_words)
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
    )
    sorted_words = sort_array(collect_list(struct("word", "bits")))["bits"]
    bitmap = store(words.agg(sorted_words.alias("bitmap")))
    return get(bitmap.scalar(), word_index).bitwiseAND(bit_mask) != 0

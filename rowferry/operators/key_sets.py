"""Integer key sets, stored as one 64-bit ``bitmap`` per ``word`` index.

Comparing two tables' keys in this form shuffles bitmaps instead of rows. For dense keys, that is
only one record per 64 keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.functions.columns import named
from rowferry.functions.keys import bit_mask, word_index


def missing_keys(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return the bitmap set of non-null keys that are in ``source`` but not in ``target``."""
    word = word_index(named(key))
    bit = bit_mask(named(key))
    zero = F.lit(0).cast("bigint")
    combined = source.select(word, bit, zero).union(target.select(word, zero, bit))
    missing_bits = F.bit_or("wanted").bitwiseAND(F.bitwise_not(F.bit_or("present")))
    return (
        combined.toDF("word", "wanted", "present")
        .groupBy("word")
        .agg(missing_bits.alias("bitmap"))
        .filter(F.col("bitmap") != 0)
    )


def rows_with_keys(df: DataFrame, key: str, key_set: DataFrame) -> DataFrame:
    """Return the rows whose unique ``key`` is in ``key_set``. Each word matches at most 64 rows."""
    in_word = word_index(named(key)) == F.col("_word")
    has_bit = F.col("_bitmap").bitwiseAND(bit_mask(named(key))) != 0
    return df.join(key_set.toDF("_word", "_bitmap"), in_word & has_bit, "left_semi")

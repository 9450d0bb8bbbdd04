"""Exact arithmetic on 64-bit keys.

A *word* is a block of 64 consecutive keys. The keys present in one word fit in a single ``bigint``
bitmap, so grouping by word reduces the shuffle size for dense keys by up to 64x.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_SIZE = 64


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division that stays exact beyond 2**53, where ``/`` loses precision."""
    return F.call_function("div", dividend, F.lit(divisor))


def range_start(key: Column, width: int, origin: int = 0) -> Column:
    """Return the lower bound of the key's range, for ranges of ``width`` aligned to ``origin``."""
    if width < 1:
        raise ValueError("the width of a range must be at least 1")
    key = key.cast("bigint")
    # Reduce both terms modulo width first, because key - origin can overflow.
    return key - F.pmod(F.pmod(key, F.lit(width)) - origin % width, F.lit(width))


def word_index(key: Column) -> Column:
    """Return the index of the word that contains the key."""
    return F.shiftright(key.cast("bigint"), 6)


def bit_offset(key: Column) -> Column:
    """Return the key's bit offset within its word, from 0 to 63."""
    return key.cast("bigint").bitwiseAND(WORD_SIZE - 1).cast("int")


def bit_mask(key: Column) -> Column:
    """Return a bitmap with only this key's bit set."""
    return _shift_left(F.lit(1).cast("bigint"), bit_offset(key))


def bits_up_to(bitmap: Column, offset: Column) -> Column:
    """Shift the bit at ``offset`` to the most significant position, discarding all higher bits."""
    return _shift_left(bitmap, WORD_SIZE - 1 - offset)


def _shift_left(bitmap: Column, n_bits: Column) -> Column:
    return F.call_function("shiftleft", bitmap, n_bits)

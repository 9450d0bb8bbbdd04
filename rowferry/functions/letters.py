"""Count letters and generate random strings. A character is always one Unicode code point."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters used in generated names: a to z, then A to Z.
ALPHABET = string.ascii_letters


def count_letter(text: Column | str, letter: str) -> Column:
    """Count the code points in ``text`` that equal ``letter``. Return null if ``text`` is null.

    Matching is case-sensitive, with no Unicode normalisation. An empty or multi-character
    ``letter`` never matches, so its count is 0.
    """
    if len(letter) != 1:
        return F.when(F.isnotnull(text), F.lit(0).cast("bigint"))
    return count_occurrences(text, F.lit(letter))


def has_letter(text: Column | str, letter: str) -> Column:
    """Check whether `count_letter` would be positive, stopping at the first match."""
    return F.contains(text, F.lit(letter)) & F.lit(len(letter) == 1)


def count_occurrences(text: Column | str, character: Column) -> Column:
    """Count a non-empty ``character`` by comparing byte lengths before and after removing it."""
    removed_bytes = F.octet_length(text) - F.octet_length(F.replace(text, character))
    return (removed_bytes / F.octet_length(character)).cast("bigint")


def split_characters(text: Column | str) -> Column:
    """Split ``text`` into an array of strings, one per code point."""
    return F.split(text, "")


def random_letters(
    key: Column | str, length: int = 5, seed: int = 42, portable: bool = True
) -> Column:
    """Generate a string of ``length`` letters sampled uniformly with replacement from `ALPHABET`.

    Each letter is derived from a hash of seed, key and position, so the result is deterministic
    across retries and partitionings. The ``portable`` hash is the MD5 of ``seed:key:position``,
    which any database can reproduce; the alternative, xxhash64, is ten times faster.
    """
    if length < 0:
        raise ValueError("length must not be negative")

    def sample_letter(position: int) -> Column:
        hash_inputs = F.lit(seed).cast("bigint"), key, F.lit(position)
        if portable:
            hash_value = F.conv(
                F.substring(F.md5(F.concat_ws(":", *hash_inputs)), 1, 8), 16, 10
            )
        else:
            hash_value = F.xxhash64(*hash_inputs)
        index = F.pmod(hash_value.cast("bigint"), F.lit(len(ALPHABET))).cast("int")
        return F.get(split_characters(F.lit(ALPHABET)), index)

    return F.concat(
        F.lit(""), *(sample_letter(position) for position in range(1, length + 1))
    )

"""Letter statistics for a text column. Values are used as is, without trimming or normalization."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowferry.functions.columns import named
from rowferry.functions.letters import (
    ALPHABET,
    split_characters,
    count_letter,
    has_letter,
    count_occurrences,
)
from rowferry.sources.memory import from_values


def letter_hits(
    rows: DataFrame,
    column: str,
    letter: str = "h",
    keep: Sequence[str] = (),
    output: str = "n_h",
) -> DataFrame:
    """Return the ``keep`` columns and the count of ``letter`` for each row that contains it."""
    matching_rows = rows.filter(has_letter(named(column), letter))
    return matching_rows.select(
        *map(named, keep), count_letter(named(column), letter).alias(output)
    )


def letter_count_histogram(
    rows: DataFrame, column: str, letter: str = "h", output: str = "n_h"
) -> DataFrame:
    """Return the number and fraction of non-null texts for each count of ``letter``, including 0."""
    grouped = rows.filter(named(column).isNotNull()).groupBy(
        count_letter(named(column), letter).alias(output)
    )
    # The unpartitioned window is small: one row per distinct count, bounded by the text length.
    share = F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy())
    return grouped.agg(F.count("*").alias("n_rows")).withColumn("row_share", share)


def character_frequencies(
    rows: DataFrame, column: str, only: Sequence[str] | None = None
) -> DataFrame:
    """Return each observed character's total count, number of texts, and maximum count per text.

    Characters are counted within each row, so only per-character totals are shuffled.
    """
    text = named(column)
    if only is None:
        characters = F.array_distinct(split_characters(text))
    else:
        characters = F.array(
            *(F.when(text.contains(character), character) for character in set(only))
        )
    exploded = rows.select(
        text, F.explode(characters.cast("array<string>")).alias("character")
    )
    n_in_text = count_occurrences(text, F.col("character"))
    return (
        exploded.filter(F.col("character") != "")
        .select("character", n_in_text.alias("n"))
        .groupBy("character")
        .agg(
            F.sum("n").alias("n_total"),
            F.count("*").alias("n_names"),
            F.max("n").alias("max_in_name"),
        )
    )


def listed_letter_totals(
    rows: DataFrame, column: str, letters: Sequence[str]
) -> DataFrame:
    """Count the matching texts and total occurrences for each of ``letters``, including zeros."""
    letters_df = from_values(rows.sparkSession, letters, "letter")
    frequencies = character_frequencies(
        rows, column, [entry for entry in letters if len(entry) == 1]
    )
    totals = letters_df.join(frequencies, F.col("letter") == F.col("character"), "left")
    return totals.select("letter", "n_names", "n_total").fillna(0)


def letter_uniformity(rows: DataFrame, column: str, length: int = 5) -> DataFrame:
    """Measure letter uniformity at each position in texts of exactly ``length`` ASCII letters.

    ``chi_square`` is computed against a uniform distribution over the alphabet and is close to 51
    for random names.
    """
    text = named(column)
    letters = F.array(
        *(F.substring(text, position + 1, 1) for position in range(length))
    )
    counts = (
        rows.filter(text.rlike(rf"\A[a-zA-Z]{{{length}}}\z"))
        .select(F.posexplode(letters).alias("offset", "letter"))
        .groupBy("offset", "letter")
        .agg(F.count("*").alias("n"))
    )
    # The sum of (O - N/k)^2 / (N/k) over all k letters is (k * sum(O^2) - N^2) / N. Absent letters
    # drop out of that form, and decimals keep the difference exact.
    observed = F.col("n").cast("decimal(18,0)")
    total = F.sum("n").cast("decimal(18,0)")
    numerator = len(ALPHABET) * F.sum(observed * observed) - total * total
    return counts.groupBy((F.col("offset") + 1).alias("letter_pos")).agg(
        F.sum("n").alias("n_names"),
        F.min_by("letter", F.struct(-F.col("n"), "letter")).alias("top_letter"),
        (numerator.cast("double") / F.sum("n")).alias("chi_square"),
    )

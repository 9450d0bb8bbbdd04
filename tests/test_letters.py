"""Tests for letter counting and random letter generation."""

from collections import Counter

import pytest

from rowferry.functions.letters import ALPHABET, count_letter, random_letters
from rowferry.operators.letters import (
    character_frequencies,
    letter_hits,
    letter_uniformity,
    listed_letter_totals,
)
from rowferry.sources.memory import from_values
from tests.support import (
    EDGE_CASE_NAMES,
    EDGE_CASE_ROWS,
    to_multiset,
    get_physical_plan,
)


@pytest.mark.parametrize(
    "letter", ["h", "H", ".", "\\", "é", "\U0001f600", "̂", "hh", ""]
)
def test_count_letter_counts_matching_code_points(frame, letter):
    counts_df = frame(EDGE_CASE_ROWS).select(
        "first_name", count_letter("first_name", letter)
    )
    assert to_multiset(counts_df) == to_multiset(
        (name, None if name is None else list(name).count(letter))
        for name in EDGE_CASE_NAMES
    )


def test_letter_hits_returns_only_positive_counts_per_value(spark):
    values_df = from_values(spark, ["test", "something", "hannah", "hannah", None])
    assert to_multiset(values_df.transform(letter_hits, "value")) == to_multiset(
        [(1,), (2,), (2,)]
    )


def test_character_frequencies_match_python_counter(frame):
    counters = [Counter(name or "") for name in EDGE_CASE_NAMES]
    expected = []
    for character in set().union(*counters):
        counts = [counter[character] for counter in counters if character in counter]
        expected.append((character, sum(counts), len(counts), max(counts)))
    assert to_multiset(
        character_frequencies(frame(EDGE_CASE_ROWS), "first_name")
    ) == to_multiset(expected)


def test_listed_letter_totals_are_zero_for_multi_character_entry(frame):
    assert to_multiset(
        listed_letter_totals(frame(EDGE_CASE_ROWS), "first_name", ["hh"])
    ) == to_multiset([("hh", 0, 0)])


@pytest.mark.parametrize("partitions", [1, 7])
def test_random_letters_depend_on_seed_and_key_only(spark, partitions):
    letters_df = spark.range(1, 4, numPartitions=partitions).select(
        random_letters("id")
    )
    assert [letters for (letters,) in letters_df.collect()] == [
        "FvgRs",
        "eHHLJ",
        "pPjyA",
    ]
    assert "Python" not in get_physical_plan(letters_df)


def test_random_letters_respect_length_and_seed(spark):
    empty, long, reseeded = (
        spark.range(1, 2)
        .select(
            random_letters("id", 0),
            random_letters("id", 30),
            random_letters("id", seed=43),
        )
        .first()
    )
    assert (empty, len(long), long[:5]) == ("", 30, "FvgRs")
    assert set(long) <= set(ALPHABET) and reseeded != "FvgRs"


def test_uniformity_statistic_is_zero_for_uniform_distribution(spark):
    names_df = from_values(
        spark, [letter + "z" for letter in ALPHABET] + ["zz\n", "z", "z1", None]
    )
    assert sorted(letter_uniformity(names_df, "value", length=2).collect()) == [
        (1, 52, "A", 0.0),
        (2, 52, "z", 51.0 * 52),
    ]

"""Tests for spaced-seed matching, checked against a brute-force comparison of all alignments."""

import random
from itertools import combinations

import pytest

from rowferry.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpora import (
    replace_words,
    generate_words,
    generate_prose,
    split_words,
    with_edge_case_rows,
)
from tests.support import to_multiset

ITEMS_SCHEMA = "item_id bigint, text string"
BENCHMARK = [
    (n, " ".join(generate_words(f"item {n}", n))) for n in (5, 8, 11, 14, 16, 25, 40)
]


def normalize_words(text):
    words = ["".join(filter(str.isalnum, word.lower())) for word in split_words(text)]
    return list(filter(None, words))


def brute_force_match_spans(text, item):
    doc_words = normalize_words(text)
    item_words = normalize_words(item)
    matched_positions = []
    window_size = min(len(item_words), 16)
    for shift in (
        range(-len(item_words), len(doc_words)) if len(item_words) >= 8 else []
    ):
        matches = [
            i
            for i, word in enumerate(item_words, shift)
            if i >= 0 and doc_words[i : i + 1] == [word]
        ]
        for start in matches:
            window_matches = [i for i in matches if start <= i < start + 16]
            matched_positions += (
                window_matches
                if len(window_matches) >= window_size - window_size * 3 // 16
                else []
            )
    return (
        [(min(matched_positions), max(matched_positions) + 1)]
        if matched_positions
        else []
    )


@pytest.mark.parametrize("length", range(8, 17))
def test_seed_masks_tolerate_all_allowed_substitutions(length):
    seeds = [
        {start + i for i, bit in enumerate(mask) if bit == "1"}
        for mask in MatchConfig().masks
        for start in range(length - len(mask) + 1)
    ]
    for substituted_positions in combinations(range(length), length * 3 // 16):
        assert any(seed.isdisjoint(substituted_positions) for seed in seeds)


@pytest.mark.parametrize("block_bytes", [2**20, 300])
def test_find_contamination_matches_brute_force(corpus, block_bytes):
    rng, rows = random.Random(9), []
    for doc_id in range(150):
        item = replace_words(
            rng.choice(BENCHMARK)[1], rng.sample(range(40), rng.randrange(12))
        )
        excerpt = " ".join(
            item.split()[rng.randrange(4) :][: rng.choice([12, 13, 40, 40])]
        )
        excerpt = rng.choice([excerpt, excerpt.upper(), excerpt.replace(" ", ", - ")])
        prefix, suffix = (
            generate_prose(f"{side}{doc_id}", rng.randrange(3) * 9) for side in "ab"
        )
        rows.append((doc_id, f"{prefix} {excerpt} {suffix}"))
    rows, expected = [row for row in with_edge_case_rows(rows) if row[0] != 2**40], []
    for doc_id, text in rows:
        overlaps = [
            (item_id, *span)
            for item_id, item in BENCHMARK
            for span in brute_force_match_spans(text, item)
        ]
        expected.append((doc_id, bool(overlaps), overlaps))
    assert 30 < sum(contaminated for _, contaminated, _ in expected) < 120
    benchmark_df = corpus([*BENCHMARK, BENCHMARK[-1], (1, None), (2, "")], ITEMS_SCHEMA)
    config = MatchConfig(block_bytes=block_bytes)
    assert to_multiset(
        find_contamination(corpus(rows), benchmark_df, config)
    ) == to_multiset(expected)


def test_detects_passage_at_end_of_long_document_but_not_across_documents(
    corpus, large_tables
):
    words = BENCHMARK[4][1].split()
    clean_rows = [(2, " ".join(words[:8])), (3, " ".join(words[8:])), (4, None)]
    rows = [
        (1, f"{generate_prose(1, 400_000)} {' '.join(words)}"),
        *clean_rows,
        (5, "no " * 3000),
    ]
    benchmark_df = corpus([*BENCHMARK, (0, "no " * 30)], ITEMS_SCHEMA)
    assert to_multiset(
        drop_contaminated(corpus(rows).coalesce(1), benchmark_df)
    ) == to_multiset(clean_rows)
    assert to_multiset(
        drop_contaminated(corpus(clean_rows), corpus([], ITEMS_SCHEMA))
    ) == to_multiset(clean_rows)

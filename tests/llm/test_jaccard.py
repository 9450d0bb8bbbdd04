"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rowferry.llm import jaccard, queries, shared_ngrams
from rowferry.llm.components import connected_components
from rowferry.llm.jaccard import SimilarityConfig
from rowferry.storage import scratch
from tests.llm.corpora import (
    replace_words,
    generate_words,
    lower_ascii,
    generate_prose,
    split_words,
    with_edge_case_rows,
)
from tests.support import assert_matches_sql, to_multiset


def generate_near_duplicates():
    """Generate copies, edits around the threshold, chains, block mixtures and a shared footer."""
    rng, texts = random.Random(4), []
    for seed in range(6):
        text = generate_prose(seed, 150)
        texts += [text, text.upper(), text.replace(" ", "\t ")][: seed % 4]
        texts += [
            replace_words(text, rng.sample(range(150), rng.randrange(1, 7)))
            for _ in range(12)
        ]
    chain_words = generate_words("chain", 400)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 10)]
    blocks = [generate_prose(f"block {n}", 30) for n in range(7)]
    texts += [" ".join(b for b in blocks if rng.random() < 0.8) for _ in range(30)]
    texts += [
        generate_prose(f"own {n}", n) + " " + generate_prose("footer", 60)
        for n in range(0, 40, 2)
    ]
    # Variants of a shared prefix that match directly, only transitively, or not at all.
    for prefix_seed, n_suffix_words in [("near", 3), ("bridged", 15), ("apart", 15)]:
        names = [f"{prefix_seed}{variant}" for variant in range(3)]
        texts += [
            f"{generate_prose(prefix_seed, 60)} {name} {generate_prose(name, n_suffix_words - 1)}"
            for name in names
        ]
    texts.append(generate_prose("bridged", 60))
    texts += [
        "a b c d e f g",
        "a b c d e f g h",
        "A b",
        "a B",
        "b a",
        "a b c d",
        "no " * 20,
    ]
    rng.shuffle(texts)
    return [(index - 50, text) for index, text in enumerate(texts)]


def brute_force_jaccard(rows, n=5, percent=75):
    """Return n-gram sets by ID, intersection sizes by similar pair, and components by ID."""
    ngram_sets = defaultdict(set)
    for doc_id, text in rows:
        words = split_words(lower_ascii(text))
        starts = range(max(len(words) - n + 1, bool(words)))
        ngram_sets[doc_id] |= {tuple(words[start : start + n]) for start in starts}
    ngram_sets.pop(None, None)
    edges = {
        (low, high): len(ngram_sets[low] & ngram_sets[high])
        for low, high in combinations(sorted(ngram_sets), 2)
        if ngram_sets[low]
        and 100 * len(ngram_sets[low] & ngram_sets[high])
        >= percent * len(ngram_sets[low] | ngram_sets[high])
    }
    components = {doc_id: doc_id for doc_id in ngram_sets}
    for pair in edges:
        target_id, source_id = sorted(components[doc_id] for doc_id in pair)
        components = {
            key: target_id if value == source_id else value
            for key, value in components.items()
        }
    return ngram_sets, edges, components


def find_canonical_id(doc_id, ngram_sets):
    return (
        min(key for key in ngram_sets if ngram_sets[key] == ngram_sets[doc_id])
        if ngram_sets[doc_id]
        else doc_id
    )


def expected_groups(rows, *similarity_args):
    ngram_sets, _, components = brute_force_jaccard(rows, *similarity_args)
    return to_multiset(
        (key, len(ngram_sets[key]), components[key], find_canonical_id(key, ngram_sets))
        for key in ngram_sets
    )


def test_groups_match_brute_force(corpus, large_tables):
    rows = with_edge_case_rows(generate_near_duplicates())
    assert to_multiset(jaccard.near_duplicate_groups(corpus(rows))) == expected_groups(
        rows
    )


def test_groups_match_sql_on_sample_data(spark, data_dir):
    groups = queries.jaccard_join(spark, data_dir)
    assert_matches_sql(groups, queries.NEAR_DUPLICATE_GROUPS_SQL, data_dir)


def test_groups_are_unchanged_by_salting_and_small_fragments_slices_and_tiles(
    corpus, monkeypatch
):
    rows = generate_near_duplicates()
    monkeypatch.setattr(shared_ngrams, "_SLICE_SIZE", 40)
    ngrams, _ = shared_ngrams._hash_ngrams(pa.array([text for _, text in rows]), 3)
    monkeypatch.setattr(shared_ngrams, "_hot_ngrams", lambda *_: np.unique(ngrams)[::3])
    actual = jaccard.near_duplicate_groups(
        corpus(rows), SimilarityConfig(3, 85, 500, tile_size=4)
    )
    assert to_multiset(actual) == expected_groups(rows, 3, 85)


def test_join_returns_all_similar_pairs_of_distinct_sets(corpus):
    rows = generate_near_duplicates()
    ngram_sets, edges, _ = brute_force_jaccard(rows)
    members, pairs = jaccard.jaccard_join(corpus(rows), SimilarityConfig(tile_size=5))
    assert to_multiset(members) == to_multiset(
        (key, len(ngram_sets[key]), find_canonical_id(key, ngram_sets))
        for key in ngram_sets
    )
    assert to_multiset(pairs) == to_multiset(
        (low, high, overlap, overlap / len(ngram_sets[low] | ngram_sets[high]))
        for (low, high), overlap in edges.items()
        if (find_canonical_id(low, ngram_sets), find_canonical_id(high, ngram_sets))
        == (low, high)
    )
    assert min(row.jaccard for row in pairs.collect()) == 0.75


def test_near_duplicates_and_template_pages_avoid_all_pairs_comparison(
    corpus, monkeypatch
):
    text = generate_prose(0, 200)
    original_verified = jaccard._SimilarityJoin._verified
    candidate_counts = []

    def verified_spy(join, candidates):
        candidate_counts.append(candidates.select("a.id", "b.id").distinct().count())
        return original_verified(join, candidates)

    monkeypatch.setattr(jaccard._SimilarityJoin, "_verified", verified_spy)
    rows = [(n, f"{replace_words(text, [n % 200])} copy{n}") for n in range(1500)]
    page_ids = range(2000, 3000)
    rows += [
        (n, f"{generate_prose(n, 19)} page{n} {generate_prose('template', 84)}")
        for n in page_ids
    ]
    groups = jaccard.near_duplicate_groups(corpus(rows))
    assert to_multiset(groups.select("component_id")) == to_multiset(
        [(0,)] * 1500 + [(n,) for n in page_ids]
    )
    assert sum(candidate_counts) < 10 * len(rows)


def test_drop_near_duplicates_keeps_one_row_per_group(corpus):
    text = generate_prose(0, 100)
    rows = [
        (5, text),
        (3, replace_words(text, [0])),
        (4, text),
        (7, None),
        (8, ""),
        (None, text),
    ]
    deduplicated = jaccard.drop_near_duplicates(corpus(rows * 2 + [(9, "b"), (9, "a")]))
    assert to_multiset(deduplicated) == to_multiset(
        [rows[1], (7, None), (8, ""), (9, "a"), (None, text), (None, text)]
    )


def test_rejects_zero_similarity_threshold(corpus):
    with pytest.raises(ValueError, match="percent"):
        jaccard.near_duplicate_groups(corpus([]), SimilarityConfig(percent=0))


def test_connected_components_maps_path_and_hub_nodes_to_minimum_id(spark, frame):
    path = random.Random(1).sample(range(40), 40)
    edges = [sorted(pair) for pair in zip(path, path[1:])] + [
        (n, 500) for n in range(100, 200)
    ]
    with scratch(spark) as scratch_space:
        components = connected_components(
            frame(map(tuple, edges), "low bigint, high bigint"), scratch_space
        )
        hub_component = [(n, 100) for n in [*range(101, 200), 500]]
        assert to_multiset(components) == to_multiset(
            [(n, 0) for n in range(1, 40)] + hub_component
        )

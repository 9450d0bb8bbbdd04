"""Tests for template-based removal of boilerplate lines."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from rowferry.llm.line_templates import TemplateTreeConfig, drop_template_lines
from tests.llm.corpora import (
    generate_words,
    generate_prose,
    split_words,
    with_edge_case_rows,
)
from tests.support import to_multiset, get_physical_plan


def reference_remove_templates(rows, config):
    def to_pattern(line):
        words = tuple(split_words(line))
        masked = tuple("<*>" if re.search("[0-9]", word) else word for word in words)
        return (
            words
            if len(words) <= config.short_tokens and set(masked) == {"<*>"}
            else masked
        )

    def get_fields(pattern):
        return [
            (len(pattern), pattern[: config.depth], *field)
            for field in enumerate(pattern)
        ]

    texts_by_pattern = defaultdict(set)
    support = Counter()
    texts_by_template = defaultdict(set)
    for _, text in rows:
        for pattern in map(to_pattern, (text or "").split("\n")):
            if len(pattern) >= config.min_tokens:
                texts_by_pattern[pattern].add(text)
    for pattern, texts in texts_by_pattern.items():
        support.update(dict.fromkeys(get_fields(pattern), len(texts)))
    templates = {}
    for pattern, texts in texts_by_pattern.items():
        ranked_support = sorted(
            (support[field] for field in get_fields(pattern)), reverse=True
        )
        similarity = 1 if len(pattern) <= config.short_tokens else config.similarity
        template_support = ranked_support[
            math.ceil(round(similarity * len(pattern), 9)) - 1
        ]
        if template_support >= config.min_texts:
            min_support = max(config.min_texts, template_support // 2 + 1)
            templates[pattern] = tuple(
                f for f in get_fields(pattern) if support[f] >= min_support
            )
            texts_by_template[templates[pattern]] |= texts
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if len(texts_by_template[templates.get(to_pattern(line))])
            < config.min_texts
        ]
        yield doc_id, text and "\n".join(kept_lines), len(lines) - len(kept_lines)


def make_page(page_number):
    """Build a page of prose with a variable name in its header and numbers in its footer."""
    name = "".join(generate_words(page_number, 3))
    header = f"This page was written by {name} for our readers"
    return f"{header}\n{generate_prose(page_number, 60)}\n\nOK then\n Page {page_number} of  {page_number}0"


def test_drops_templates_with_variable_fields_and_preserves_prose(corpus):
    rows = [(doc_id, make_page(doc_id)) for doc_id in range(12)]
    expected = [(doc_id, f"{generate_prose(doc_id, 60)}\n", 3) for doc_id in range(12)]
    cleaned = drop_template_lines(corpus(rows))
    assert to_multiset(cleaned) == to_multiset(expected)
    assert not any(
        node in get_physical_plan(cleaned) for node in ("Python", "Arrow", "Pandas")
    )
    keep_first_result = drop_template_lines(
        corpus([*rows, rows[0], (None, make_page(0))]), keep_first=True
    )
    assert to_multiset(keep_first_result) == to_multiset(
        [(*rows[0], 0)] * 2 + expected[1:] + [(None, *expected[0][1:])]
    )


@pytest.mark.parametrize(
    "tree", [TemplateTreeConfig(), TemplateTreeConfig(depth=1, similarity=0.5)]
)
def test_drops_short_lines_shared_by_many_documents(corpus, tree):
    def make_body(n):
        return (
            f"{generate_prose(n, 40)}\n\n{n}\n{n} {n}.5\nRead {'x' * (n + 1)}"
            + "\nThank you" * (n < 9)
        )

    rows = [
        (n, f"Advertisement\n{make_body(n)}\nRead more\nPage {n}\n©2020")
        for n in range(12)
    ]
    assert to_multiset(drop_template_lines(corpus(rows), tree)) == to_multiset(
        (n, make_body(n), 4) for n in range(12)
    )


def test_duplicate_documents_and_repeats_within_a_document_are_not_boilerplate(corpus):
    rows = [(doc_id, make_page(0)) for doc_id in range(30)] + [
        (30, "all work and no play\n" * 40)
    ]
    assert to_multiset(drop_template_lines(corpus(rows), count_as=None)) == to_multiset(
        rows
    )


def test_template_removal_matches_python_reference(corpus, large_tables):
    rng = random.Random(6)

    def generate_line():
        tokens = rng.choices(["a", "b", "c", "é", "x1", "22"], [9, 4, 2, 1, 1, 1], k=8)
        return rng.choice(["", " "]).join(["", " ".join(tokens[: rng.randrange(9)])])

    rows = [
        (n, "\n".join(generate_line() for _ in range(rng.randrange(1, 6))))
        for n in range(150)
    ]
    rows = with_edge_case_rows(rows)
    config = TemplateTreeConfig(depth=2, similarity=0.6, min_texts=4)
    expected = list(reference_remove_templates(rows, config))
    assert 50 < sum(n_dropped for *_, n_dropped in expected) < 300
    assert to_multiset(drop_template_lines(corpus(rows), config)) == to_multiset(
        expected
    )

"""Tests for the quality rules against a pure-Python reference."""

import random
from collections import Counter

from rowferry.llm.quality_rules import QualityRule, drop_low_quality, evaluate_quality
from tests.llm.corpora import (
    generate_words,
    generate_prose,
    split_words,
    with_edge_case_rows,
)
from tests.support import to_multiset, get_physical_plan

CLEAN_TEXT = generate_prose(1, 120)
# Deliberately corrupted synthetic texts, keyed by a rule that each must fail.
FAILING_TEXTS = {
    "too_short": generate_prose(1, 49),
    "repeated_phrases": " ".join(generate_words(1, 40) * 2),
    "word_length": " ".join(
        word if len(word) < 5 else word * 4 for word in split_words(CLEAN_TEXT)
    ),
    "symbols": CLEAN_TEXT.replace(".", " ###"),
    "capitals": CLEAN_TEXT.upper(),
    "stop_words": " ".join(word for word in split_words(CLEAN_TEXT) if len(word) > 5),
    "repeated_lines": CLEAN_TEXT + "\nMenu" * 4,
    "bullet_lines": "- " + CLEAN_TEXT.replace("\n", "\n  • "),
    "cut_off_lines": CLEAN_TEXT.replace("\n", ".. \n"),
}


def expected_text_stats(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_python_reference(corpus):
    rng = random.Random(3)
    random_texts = [
        "".join(rng.choices("aab  \n#é", k=rng.randrange(90))) for _ in range(200)
    ]
    # The long text has enough trigrams to cause 32-bit hash collisions.
    rows = with_edge_case_rows(
        list(
            enumerate(
                [*FAILING_TEXTS.values(), *random_texts, generate_prose(2, 250_000)]
            )
        )
    )
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    actual = evaluate_quality(corpus(rows)).select(columns)
    assert to_multiset(actual) == to_multiset(
        (doc_id, *expected_text_stats(text)) for doc_id, text in rows
    )


def test_each_rule_flags_its_violation_and_accepts_clean_text(corpus):
    rows = list(
        enumerate(
            [
                *FAILING_TEXTS.values(),
                None,
                "",
                CLEAN_TEXT,
                CLEAN_TEXT,
                generate_prose(5, 50),
            ]
        )
    )
    report = evaluate_quality(corpus(rows)).orderBy("doc_id").collect()
    assert all(name in row.failed_rules for name, row in zip(FAILING_TEXTS, report))
    assert [row.failed_rules for row in report[-5:]] == [["too_short"]] * 2 + [[]] * 3
    assert [row.kept for row in report] == [False] * (len(rows) - 3) + [True] * 3
    assert to_multiset(drop_low_quality(corpus(rows))) == to_multiset(rows[-3:])


def test_custom_rules_use_inclusive_bounds(corpus):
    rules = [
        QualityRule("particles", "n_stop_words", "n_words", at_least=0.25, at_most=0.5)
    ]
    rows = list(enumerate(["ja x x x x", "Ja x x x", "ja x", "ja", ""]))
    assert to_multiset(drop_low_quality(corpus(rows), rules, {"ja"})) == to_multiset(
        [*rows[1:3], rows[4]]
    )


def test_plan_splits_text_once_without_python_udfs_or_shuffle(spark, data_dir):
    plan = get_physical_plan(
        evaluate_quality(spark.read.parquet(f"{data_dir}/documents.parquet")).filter(
            "kept"
        )
    )
    assert plan.count(r"\s+") == 1
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))

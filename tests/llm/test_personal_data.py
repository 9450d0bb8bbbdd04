"""Finding personal data. Every address and number here is made up for the tests."""

import hashlib
import random
import re

import numpy as np

from rowferry.llm import queries
from rowferry.llm.personal_data import (
    find_personal_data,
    redact_personal_data,
    train_detector,
)
from rowferry.llm.personal_data_candidates import generate_candidates
from rowferry.llm.personal_data_examples import generate_synthetic_examples
from tests.llm.corpora import with_edge_case_rows
from tests.support import to_multiset, get_physical_plan

TEXT_FRAGMENTS = [
    *(
        "ann.lee@mail.example.com",
        "a@b.c_d@e.f",
        "x@y",
        "10.0.0.7",
        "0255.1.1.1",
        "256.1.1.1",
    ),
    *(
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        "+1 (555) 010-0199",
        "+12 345",
        "7",
        "0",
    ),
    *(" ", " ", " and ", "\n", ".", "-", "@", "+", "\U0001f600", "é", "٣"),
]


def passes_luhn(digits):
    weighted = [
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    ]
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def expected_base_report(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, _: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda _, d: 16 <= len(d) <= 19 and passes_luhn(d),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 8 <= len(digits) <= 15),
    }
    matches_per_rule = [
        [
            f"{kind}:{match.start()}:{match.end()}"
            for match in re.finditer(pattern, text)
            if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
        ]
        for kind, (pattern, is_valid) in rules.items()
    ]
    return (
        *map(len, matches_per_rule),
        hashlib.sha256(",".join(sum(matches_per_rule, [])).encode()).hexdigest(),
    )


def test_rule_based_detections_match_regex_reference(spark, corpus, tmp_path):
    rng = random.Random(2)
    rows = with_edge_case_rows(
        [(n, "".join(rng.choices(TEXT_FRAGMENTS, k=10))) for n in range(400)]
    )
    corpus(rows).write.parquet(f"{tmp_path}/documents.parquet")
    report = queries.personal_data(spark, str(tmp_path)).drop("spans")
    assert to_multiset(report) == to_multiset(
        (doc_id, *expected_base_report(text or "")) for doc_id, text in rows
    )


def test_precision_and_recall_on_unseen_examples(spark, detector):
    examples = generate_synthetic_examples(spark, 1500, seed=99)

    def collect_spans(df):
        return {
            (row.doc_id, span.start, span.end)
            for row in df.collect()
            for span in row.spans
        }

    expected = collect_spans(examples)
    predicted = collect_spans(find_personal_data(examples, detector))
    assert len(expected & predicted) > 0.93 * max(len(expected), len(predicted))


def test_redaction_uses_context_and_preserves_other_text(corpus, detector):
    expected = {
        "\U0001f600 tel 5550100199, a@example.com é": "\U0001f600 tel <local_phone>, <email> é",
        "Your order 5550100199 of 2024-03-11": "Your order 5550100199 of 2024-03-11",
        "Try ann [at] example [dot] org": "Try <spelled_email>",
        "\ufeff+1 (555) 010-0199 10.0.0.7@example.com": "\ufeff+1 (555) 010-0199 <email>",
        "+1 (555) 010-0199;\ufeff10.0.0.7": "<phone>;\ufeff<ip>",
        "": "",
        None: None,
    }
    redacted = redact_personal_data(corpus(enumerate(expected)), detector)
    assert to_multiset(redacted) == to_multiset(enumerate(expected.values()))


def test_long_repetitive_inputs_avoid_stack_overflow_and_quadratic_time(
    corpus, detector
):
    texts = [
        "7" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + "1",
        "a@" + "b." * 100_000 + "c",
    ]
    texts += ["+1" + " " * 200_000, "10.0.0.7, " * 5000, "a at b" + " dot c" * 30_000]
    report = (
        find_personal_data(corpus(enumerate(texts)), detector)
        .orderBy("doc_id")
        .collect()
    )
    n_certain = [sum(span.certain for span in row.spans) for row in report]
    assert n_certain == [0, 0, 0, 1, 0, 5000, 0]


def test_detector_falls_back_to_rules_without_training_examples(spark, corpus):
    untrained = train_detector(generate_synthetic_examples(spark, 0))
    assert not untrained.thresholds and not np.any(untrained.forest.leaf)
    [row] = find_personal_data(
        corpus([(1, "Phone 555-010-0199 a@b.cd")]), untrained
    ).collect()
    assert [span.kind for span in row.spans] == ["email"]


def test_candidate_generation_uses_no_python_udfs(spark, data_dir):
    plan = get_physical_plan(
        generate_candidates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    )
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas", "RDD"))

"""Tests for secret scanning. All credentials and hosts here are fake."""

import hashlib
import random
import re

from rowferry.llm import queries
from rowferry.llm.credentials import CREDENTIAL_PATTERNS, SECRET, find_credentials
from tests.llm.corpora import with_edge_case_rows
from tests.support import to_multiset

FAKE_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
HIGH_ENTROPY_TOKEN = "q7Zk/2LmP9xT4vB8+nR1sY6dH3jW5cF0gUeAoIwX"
HEX_TOKEN = "0123456789abcdef" * 2
TEXT_FRAGMENTS = [
    *(
        "Password = 'made-up'",
        "API_KEY:",
        "token",
        '"secret": "',
        "passwd=abc",
        "toKen=madeup",
    ),
    *(
        FAKE_ACCESS_KEY,
        FAKE_ACCESS_KEY[:-1],
        HEX_TOKEN,
        HEX_TOKEN[:23],
        HIGH_ENTROPY_TOKEN,
        "user=ann",
        "host: db.example.com",
        "10.0.0.7",
    ),
    *(" ", " ", " ", "\n", "\n\n", "=", "\U0001f600", "filler " * 20),
]


def generate_mixed_texts():
    rng = random.Random(5)
    return ["".join(rng.choices(TEXT_FRAGMENTS, k=12)) for _ in range(300)]


def expected_base_report(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Z0-9+/_.=-]+)"""
    matches_by_kind = [
        [
            match
            for match in re.finditer(assignment_pattern, text)
            if len(match[2]) >= 6
        ],
        [match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 20],
        [match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 24],
    ]
    spans = sorted(
        (m.start(), kind, m.end())
        for kind, matches in enumerate(matches_by_kind)
        for m in matches
    )
    serialized_spans = ",".join(
        f"{CREDENTIAL_PATTERNS[kind].kind}:{start}:{end}" for start, kind, end in spans
    )
    return (
        *map(len, matches_by_kind),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
    )


def brute_force_linked_spans(text, max_distance):
    candidates = [
        (*match.span(), rule, len(re.findall(r"\n *(?=\n)", text[: match.start()])))
        for rule in CREDENTIAL_PATTERNS
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if rule.accepts(match)
    ]
    spans = []
    for start, end, rule, block in candidates:
        is_linked = any(
            other_block == block
            and (other_rule.role == SECRET) != (rule.role == SECRET)
            for other_start, other_end, other_rule, other_block in candidates
            if max(other_start - end, start - other_end) <= max_distance
        )
        is_covered = any(
            r.strong and s <= start and end <= e for s, e, r, _ in candidates
        )
        if rule.strong or (is_linked and not is_covered):
            spans.append((start, end, rule.kind, rule.role, rule.strong, is_linked))
    return sorted(spans)


def test_weak_matches_require_nearby_complementary_match(corpus):
    expected = {
        f"{HIGH_ENTROPY_TOKEN} alone": [],
        "host=db.example.com user=ann": [],
        f"{FAKE_ACCESS_KEY} {HIGH_ENTROPY_TOKEN}": ["access", "random"],
        f"{FAKE_ACCESS_KEY}\n\n{HIGH_ENTROPY_TOKEN}": ["access"],
        f"{FAKE_ACCESS_KEY}\n[other]\n{HIGH_ENTROPY_TOKEN}": ["access"],
        f"{FAKE_ACCESS_KEY}{' ' * 201}{HIGH_ENTROPY_TOKEN}": ["access"],
        "Server=db.example.com;User=ann;Pwd=x1!": ["host", "login", "passphrase"],
        "see postgres://ann:x1@db.example.com/shop": ["url", "url_login"],
        "see https://example.com/shop": [],
        f"see https://example.com/watch/{HIGH_ENTROPY_TOKEN}": [],
    }
    results = find_credentials(corpus(enumerate(expected))).orderBy("doc_id").collect()
    assert [[span.kind for span in row.spans] for row in results] == list(
        expected.values()
    )


def test_find_credentials_matches_brute_force(corpus):
    rows = with_edge_case_rows(list(enumerate(generate_mixed_texts())))
    expected = [
        (doc_id, brute_force_linked_spans(text or "", 30)) for doc_id, text in rows
    ]
    assert to_multiset(find_credentials(corpus(rows), reach=30)) == to_multiset(
        expected
    )


def test_secret_scan_counts_and_hashes_strong_matches(spark, corpus, tmp_path):
    long_texts = ["a" * 300_000, "token " * 50_000 + HEX_TOKEN, f"{HEX_TOKEN} " * 5000]
    rows = with_edge_case_rows(list(enumerate(generate_mixed_texts() + long_texts)))
    corpus(rows).write.parquet(f"{tmp_path}/documents.parquet")
    report_df = queries.secret_scan(spark, str(tmp_path)).drop("spans")
    assert to_multiset(report_df) == to_multiset(
        (doc_id, *expected_base_report(text or "")) for doc_id, text in rows
    )

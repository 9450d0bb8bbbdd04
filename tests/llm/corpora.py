"""Small synthetic corpora for the tests."""

import random
import re

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
_SYLLABLES = "ka lo mi ne su ra ti vo ber dan fel gor hin jus mé ñu".split()
_STOP_WORDS = "the of and to a in is that".split()

EDGE_CASE_TEXTS = [
    *(None, "", " ", "\n\n", " \t\x0b\x0c\r\n", "x", "One Two", "a\xa0b c\x1cd\x85e"),
    *("É é \U0001f600 İ ß", "\x00", "tab\tsplit\r\nline\n", "no no no no no no no no"),
]
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = [
    *(
        "doc",
        "doc_order",
        "text_hash",
        "spans",
        "cuts",
        "rest",
        "dropped",
        "line",
        "leaf",
        "count",
    ),
    *(
        "group",
        "row",
        "start",
        "end",
        "score",
        "kept",
        "n_words",
        "overlaps",
        "label",
        "a.b",
    ),
]


def split_words(text):
    """Split text on ASCII whitespace, in pure Python."""
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def lower_ascii(text):
    """Lowercase only the ASCII letters A to Z."""
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def generate_words(seed, count):
    """Generate synthetic words, about 30% of which are English stop words."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(count)
    ]


def generate_prose(seed, n_words, per_sentence=10, per_line=30):
    """Generate clean synthetic text with regular sentence and line breaks."""
    words = generate_words(seed, n_words)
    punctuation = ["." if (i + 1) % per_sentence == 0 else "" for i in range(n_words)]
    separators = ["\n" if (i + 1) % per_line == 0 else " " for i in range(n_words)]
    return "".join(map("".join, zip(words, punctuation, separators))).rstrip()


def replace_words(text, positions):
    """Replace the words at the given positions with placeholders and rejoin with spaces."""
    return " ".join(
        f"new{i}" if i in positions else word
        for i, word in enumerate(split_words(text))
    )


def with_edge_case_rows(rows):
    """Return ``rows`` plus edge-case texts, a long text, a duplicate row and ID, and null IDs."""
    edge_case_rows = [(1000 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    first_id, first_text = rows[0]
    long_row = (2**40, generate_prose("long", 30_000))
    return [
        *rows,
        *edge_case_rows,
        long_row,
        rows[0],
        (first_id, "other text"),
        (None, first_text),
        (None, None),
    ]

"""Tests for span deduplication against a brute-force search of sentence spans and word windows."""

import random
import re
from itertools import accumulate

import pytest
from xxhash import xxh3_64_intdigest

from rowferry.llm.sentence_spans import SpanThresholds, remove_repeated_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_words,
    generate_prose,
    split_words,
)
from tests.support import to_multiset


def split_sentences(text):
    """Split text into sentences, preserving each sentence's trailing whitespace."""
    sentences = [""]
    for word, whitespace in re.findall(r"(\S+)(\s*)", text, re.ASCII):
        sentences[-1] += word + whitespace
        if "\n" in whitespace or re.search(r"""[.!?]["')\]]?\Z""", word):
            sentences.append("")
    return list(filter(None, sentences))


def split_long_sentence(sentence, max_words):
    """Split a sentence into chunks at local word-hash minima if it exceeds `max_words`."""
    words = re.findall(r"(\S+)(\s*)", sentence, re.ASCII)
    hashes = [xxh3_64_intdigest(word.encode()) for word, _ in words]
    chunks = [""]
    for n, word_and_whitespace in enumerate(words):
        is_local_min = 2 <= n < len(words) - 2 and hashes[n] == min(
            hashes[n - 2 : n + 3]
        )
        if is_local_min and len(words) > max_words:
            chunks.append("")
        chunks[-1] += "".join(word_and_whitespace)
    return chunks


def brute_force_deduplicate(rows, thresholds):
    first_doc_by_span, cleaned = {}, []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        full_sentences, removed_positions, seen_in_doc = (
            split_sentences(text or ""),
            set(),
            set(),
        )
        sentences = [
            chunk
            for sentence in full_sentences
            for chunk in split_long_sentence(sentence, thresholds.longest_sentence)
        ]
        sentence_words = [tuple(split_words(sentence)) for sentence in sentences]
        word_offsets = [0, *accumulate(map(len, sentence_words))]
        for start in range(len(sentence_words)):
            for end in range(start + 1, len(sentence_words) + 1):
                span = tuple(sentence_words[start:end])
                n_words = sum(map(len, span))
                meets_sentence_thresholds = (
                    len(span) >= thresholds.sentences and n_words >= thresholds.words
                )
                if meets_sentence_thresholds or n_words >= thresholds.words_alone:
                    if (
                        span in seen_in_doc
                        or first_doc_by_span.setdefault(span, doc_id) != doc_id
                    ):
                        removed_positions.update(
                            range(word_offsets[start], word_offsets[end])
                        )
                    seen_in_doc.add(span)
        words = split_words(text)
        for start in range(len(words) - thresholds.window + 1):
            window = tuple(words[start : start + thresholds.window])
            if (
                window in seen_in_doc
                or first_doc_by_span.setdefault(window, doc_id) != doc_id
            ):
                removed_positions.update(range(start, start + thresholds.window))
            seen_in_doc.add(window)
        words_with_whitespace = re.findall(r"\S+\s*", text or "", re.ASCII)
        leading_whitespace = (text or "").removesuffix("".join(sentences))
        cleaned_text = leading_whitespace + "".join(
            word
            for n, word in enumerate(words_with_whitespace)
            if n not in removed_positions
        )
        cleaned.append(
            (doc_id, text and cleaned_text, len(text or "") - len(cleaned_text))
        )
    return cleaned


def test_span_removal_matches_brute_force(corpus, large_tables):
    rng = random.Random(8)
    terminators = [". ", "!  ", '?" ', "\n", ".\r\n", ".) "]
    sentence_pool = [
        " ".join(generate_words(n, 1 + n)) + terminators[n % 6] for n in range(10)
    ]
    texts = [
        " " * (n % 2) + "".join(rng.choices(sentence_pool, k=rng.randrange(14)))
        for n in range(120)
    ]
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, sentence_pool[4] * 9]))
    rows += [rows[5], (6, texts[7]), (None, texts[9]), (None, None)]
    thresholds = SpanThresholds(sentences=3, words=12, words_alone=16)
    assert to_multiset(remove_repeated_spans(corpus(rows), thresholds)) == to_multiset(
        brute_force_deduplicate(rows, thresholds)
    )


def test_span_removal_matches_brute_force_without_sentence_boundaries(corpus):
    rng = random.Random(9)
    phrase_pool = [" ".join(generate_words(n, 3 + 4 * n)) for n in range(8)] + ["End."]
    texts = [" ".join(rng.choices(phrase_pool, k=rng.randrange(8))) for _ in range(80)]
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, "no " * 70, "no " * 60]))
    thresholds = SpanThresholds(
        sentences=3, words=12, words_alone=16, longest_sentence=20
    )
    assert to_multiset(remove_repeated_spans(corpus(rows), thresholds)) == to_multiset(
        brute_force_deduplicate(rows, thresholds)
    )


def test_detects_repeated_span_in_text_without_sentence_boundaries(corpus):
    def make_context(doc_id):
        return generate_words(f"head {doc_id}", 40 + doc_id), generate_words(
            f"tail {doc_id}", 30
        )

    def make_text(doc_id):
        prefix, suffix = make_context(doc_id)
        return " ".join([*prefix, *generate_words(doc_id % 40, 51), *suffix])

    cleaned = remove_repeated_spans(
        corpus([(n, make_text(n)) for n in range(80)])
    ).collect()
    assert sorted(row.doc_id for row in cleaned if row.n_removed_chars) == list(
        range(40, 80)
    )
    for row in cleaned:
        prefix, suffix = map(" ".join, make_context(row.doc_id))
        assert row.text.startswith(prefix) and row.text.endswith(suffix)


def test_removes_entire_span_that_starts_and_ends_mid_sentence(corpus):
    rows, expected = [], []
    for n in range(60):
        source = generate_prose(n, 150, per_sentence=30, per_line=90)
        passage = " ".join(split_words(source)[n : n + (50, 51, 60, 76)[n % 4]])
        rows += [(n, source), (100 + n, f"As told, {passage} et cetera.")]
        expected += [(n, source, 0), (100 + n, "As told, et cetera.", len(passage) + 1)]
    assert to_multiset(remove_repeated_spans(corpus(rows))) == to_multiset(expected)


@pytest.mark.parametrize("size", [SpanThresholds(), SpanThresholds(window=7)])
def test_span_removal_matches_brute_force_at_arbitrary_word_offsets(
    corpus, large_tables, size
):
    rng = random.Random(10)
    source_words = re.findall(
        r"\S+\s*", f"{generate_prose(10, 2000, 23, 61)} {'ha ho hé ' * 40}"
    )

    def sample_passage():
        start = rng.randrange(len(source_words))
        return "".join(
            source_words[start : start + rng.choice([5, 30, 49, 50, 51, 70, 140])]
        )

    texts = [
        "".join(sample_passage() for _ in range(rng.randrange(5))) for _ in range(80)
    ]
    rows = list(
        enumerate(
            [*texts, *EDGE_CASE_TEXTS, "".join(source_words[3:58] + source_words[1:60])]
        )
    )
    rows += [
        *rows[:5],
        *((n, texts[n + 9]) for n in range(5)),
        (None, texts[20]),
        (None, None),
    ]
    assert to_multiset(remove_repeated_spans(corpus(rows), size)) == to_multiset(
        brute_force_deduplicate(rows, size)
    )


def test_keeps_first_occurrence_of_span_in_long_documents(corpus):
    passage = generate_prose("passage", 60)
    long_text = generate_prose(1, 90_000)
    long_sentence = generate_prose(4, 55, 99, 99)
    rows = [
        (1, f"{long_text}\n{passage}\n{long_sentence}"),
        (2, f"{generate_prose(2, 90_000)}\n{passage} Yes. Yes. Yes."),
        (3, f"{long_sentence}\nYes. Yes. Yes."),
        (4, long_text),
    ]
    cleaned = remove_repeated_spans(corpus(rows)).drop("n_removed_chars")
    trimmed_rows = [
        (2, f"{generate_prose(2, 90_000)}\nYes. Yes. Yes."),
        (3, "Yes. Yes. Yes."),
        (4, ""),
    ]
    assert to_multiset(cleaned) == to_multiset([rows[0], *trimmed_rows])

"""Spans that might be personal data, and their features, from built-in Spark functions alone.

The patterns are possessive and refuse to start inside a run that they have already failed on, so
they take linear time and no stack on texts of any length.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowferry.functions.columns import any_of
from rowferry.llm.documents import DOC_KEY_COLUMNS, keyed, let

_CONTEXT_CHARS = 30


class CandidateGenerator(NamedTuple):
    """A pattern that proposes spans. Those that pass its ``rule`` are personal data for certain."""

    kind: str
    pattern: str
    rule: Callable[[Column], Column] | None = None


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _passes_luhn(value: Column, min_digits: int) -> Column:
    def compute_luhn_term(digit: Column, index_from_right: Column) -> Column:
        weighted = digit.cast("int") * (1 + index_from_right % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(
        F.split(F.reverse(_extract_digits(value)), ""), compute_luhn_term
    )
    checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    has_valid_length = F.length(_extract_digits(value)).between(min_digits, 19)
    return F.when(has_valid_length, checksum % 10 == 0).otherwise(False)


_OCTET_PATTERN = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_EMAIL_LOCAL_CHARS = "[A-Za-z0-9._%+-]"
_AT = r"(?: ?[\[(]at[\])] ?| at )"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHARS})){_EMAIL_LOCAL_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    CandidateGenerator(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda value: value.rlike(rf"^{_OCTET_PATTERN}(\.{_OCTET_PATTERN}){{3}}$"),
    ),
    CandidateGenerator(
        "card", r"[0-9](?:[\x20-]?[0-9])++", lambda value: _passes_luhn(value, 16)
    ),
    CandidateGenerator(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(8, 15),
    ),
    CandidateGenerator(
        "spelled_email",
        rf"(?<!{_EMAIL_LOCAL_CHARS}){_EMAIL_LOCAL_CHARS}++{_AT}[A-Za-z0-9-]++(?:{_DOT}[A-Za-z0-9-]++)++",
    ),
    CandidateGenerator(
        "local_phone", r"(?<![\w+])\(?[0-9](?:[\x20().-]{0,2}+[0-9]){6,}+"
    ),
    CandidateGenerator(
        "national_id", r"(?<![\w-])[0-9]{3}[\x20-][0-9]{2}[\x20-][0-9]{4}(?![\w-])"
    ),
    CandidateGenerator(
        "ipv6", r"(?<![\w:])(?=[a-f:]{0,40}[0-9])(?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4}\b"
    ),
    CandidateGenerator(
        "iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b"
    ),
)
# Every candidate pattern requires one of these, and no PII is shorter than a@b.c.
_PREFILTER_PATTERN = r"[0-9@]|[\[( ]dot[\]) ]"
_MIN_CHARS = 5

_PERSONAL_CONTEXT_PATTERN = (
    r"(?i)\b(call|phone|tel|mobile|cell|fax|text|reach|contact|e?-?mail|write|card|amex|visa|ssn"
    r"|security|iban|account|ip|address|from)\b"
)
_TECHNICAL_CONTEXT_PATTERN = (
    r"(?i)\b(order|invoice|isbn|serial|version|build|part|item|ticket|model|total|price|page|date"
    r"|dated|timestamp|code|sku|doi|tracking)\b"
)


def _match_count_feature(pattern: str) -> Callable[[Column, Column, Column], Column]:
    return lambda before, value, after: F.regexp_count(value, F.lit(pattern))


def _match_length_feature(pattern: str) -> Callable[[Column, Column, Column], Column]:
    return lambda before, value, after: F.length(F.regexp_extract(value, pattern, 0))


_FEATURE_EXTRACTORS = {
    "n_chars": lambda before, value, after: F.length(value),
    "n_digits": lambda before, value, after: F.length(_extract_digits(value)),
    "n_groups": _match_count_feature("[0-9]+"),
    "n_dots": _match_count_feature(r"\."),
    "n_dashes": _match_count_feature("-"),
    "n_spaces": _match_count_feature(" "),
    "n_colons": _match_count_feature(":"),
    "n_brackets": _match_count_feature(r"[\[(]"),
    "n_letters": _match_count_feature("[A-Za-z]"),
    "first_group": _match_length_feature("[0-9]+"),
    "last_group": _match_length_feature("(?<![0-9])[0-9]++$"),
    "leading_zero": _match_count_feature(r"^\(?0"),
    "n_years": _match_count_feature("(?<![0-9])(19|20)[0-9]{2}(?![0-9])"),
    "passes_luhn": lambda before, value, after: _passes_luhn(value, 13),
    "personal_cue": lambda before, value, after: before.rlike(
        _PERSONAL_CONTEXT_PATTERN
    ),
    "technical_cue": lambda before, value, after: before.rlike(
        _TECHNICAL_CONTEXT_PATTERN
    ),
    "continues_left": lambda before, value, after: before.rlike(
        r"([\w+$€£(.:-]|\) )\z"
    ),
    "continues_right": lambda before, value, after: after.rlike(
        r"^([\w)%-]|[.,:][0-9])"
    ),
    "unit_after": lambda before, value, after: after.rlike(
        r"^ (km|kg|ms|bytes|units|USD|EUR)\b"
    ),
}
FEATURE_COLUMNS = ["generator", *_FEATURE_EXTRACTORS]


def generate_candidates(docs: DataFrame) -> DataFrame:
    """Return one row per candidate PII span.

    The columns are `DOC_KEY_COLUMNS`, ``kind``, ``start``, ``end``, ``certain`` and
    `FEATURE_COLUMNS`. Each generator's matches are leftmost and non-overlapping, but matches from
    different generators may overlap.
    """
    text, value = F.col("text"), F.col("value")
    matches = [
        _find_matches(text, i, generator.pattern)
        for i, generator in enumerate(CANDIDATE_GENERATORS)
    ]
    # Spark does not return match offsets, so derive them from a running sum of gap and match lengths.
    running_window = Window.partitionBy(*DOC_KEY_COLUMNS, "generator").orderBy("number")
    candidates = (
        keyed(docs)
        .filter(text.rlike(_PREFILTER_PATTERN))
        .select(*DOC_KEY_COLUMNS, F.inline(F.concat(*matches)))
        .distinct()
        .withColumn("end", F.sum(F.col("gap") + F.length(value)).over(running_window))
        .filter(F.length(value) >= _MIN_CHARS)
    )
    generator_id = F.col("generator")
    rules = [
        (generator_id == i) & generator.rule(value)
        for i, generator in enumerate(CANDIDATE_GENERATORS)
        if generator.rule
    ]
    return candidates.select(
        *DOC_KEY_COLUMNS,
        F.lit([generator.kind for generator in CANDIDATE_GENERATORS])[
            generator_id
        ].alias("kind"),
        (F.col("end") - F.length(value)).alias("start"),
        "end",
        any_of(rules).alias("certain"),
        generator_id,
        *(
            extractor(F.col("before"), value, F.col("after")).cast("int").alias(name)
            for name, extractor in _FEATURE_EXTRACTORS.items()
        ),
    )


def _find_matches(text: Column, generator_id: int, pattern: str) -> Column:
    def build_match_structs(values: Column, gaps: Column) -> Column:
        return F.transform(
            values,
            lambda value, index: F.struct(
                F.lit(generator_id).alias("generator"),
                index.alias("number"),
                F.length(gaps[index]).alias("gap"),
                F.right(gaps[index], F.lit(_CONTEXT_CHARS)).alias("before"),
                value.alias("value"),
                F.left(gaps[index + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    def add_context(values: Column) -> Column:
        gaps_expr = F.when(F.size(values) > 0, F.split(text, pattern))
        return let(gaps_expr, lambda gaps: build_match_structs(values, gaps))

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_context)

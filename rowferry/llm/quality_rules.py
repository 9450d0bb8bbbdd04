"""Quality rules: a table of thresholds, compiled into one projection of built-in functions."""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.columns import any_of
from rowferry.llm.documents import let, text_or_empty, split_words


class QualityRule(NamedTuple):
    """The count ``of``, divided by the count ``per`` if given, must lie within the bounds.

    Both bounds are inclusive. A ratio with nothing to divide by breaks no rule.
    """

    name: str
    of: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None


DEFAULT_RULES = (
    QualityRule("too_short", "n_words", at_least=50),
    QualityRule("repeated_phrases", "n_repeat_words", "n_words", at_most=0.5),
    QualityRule("word_length", "word_chars", "n_words", at_least=2.5, at_most=12),
    QualityRule("symbols", "n_symbols", "n_words", at_most=0.1),
    QualityRule("capitals", "n_capitals", "word_chars", at_most=0.3),
    QualityRule("stop_words", "n_stop_words", "n_words", at_least=0.05),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", at_most=0.3),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", at_most=0.9),
    QualityRule("cut_off_lines", "n_cut_off_lines", "n_lines", at_most=0.3),
)

# Common function words of English, German, French and Spanish, one language to a line.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by at this from are or have not
    der die das und den dem des ein eine ist nicht zu von mit auf für im sich auch
    le la les de du un une et est en que qui pour dans pas sur au par avec ce il
    el los las del y una es por con no se su para al lo como más
    """.split())
_PHRASE_WORDS = 3


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Give each row's ``doc_id``, its counts, the names of its ``failed_rules``, and ``kept``.

    The counts that rules can name are ``n_words``, ``word_chars``, ``n_symbols``, ``n_capitals``,
    ``n_stop_words``, ``n_repeat_words`` (words in a three-word phrase that the text has twice),
    ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an earlier one),
    ``n_bullet_lines`` and ``n_cut_off_lines``. All are 0 for a null or empty text, which is thus
    too short. Rows are judged one by one, whatever their ids, and nothing is shuffled.
    """
    counts = F.array(_compute_text_counts(text_or_empty(), stop_words))
    judged = F.transform(
        counts,
        lambda row: row.withField("failed_rules", _failed_rule_names(row, rules)),
    )
    return docs.select("doc_id", F.inline(judged)).withColumn(
        "kept", F.size("failed_rules") == 0
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """The rows that `judge_quality` keeps, with all their columns."""
    failed = let(
        _compute_text_counts(text_or_empty(), stop_words),
        lambda counts: _failed_rule_names(counts, rules),
    )
    return docs.filter(F.size(failed) == 0)


def _failed_rule_names(counts: Column, rules: Sequence[QualityRule]) -> Column:
    names = [F.when(_violates_rule(counts, rule), rule.name) for rule in rules]
    return F.array_compact(F.array(*names).cast("array<string>"))


def _violates_rule(counts: Column, rule: QualityRule) -> Column:
    value = (
        F.try_divide(counts[rule.of], counts[rule.per]) if rule.per else counts[rule.of]
    )
    too_low = [] if rule.at_least is None else [value < rule.at_least]
    too_high = [] if rule.at_most is None else [value > rule.at_most]
    return any_of(too_low + too_high)


def _compute_text_counts(text: Column, stop_words: Collection[str]) -> Column:
    # Listing the capitalised forms spares lower-casing every word.
    stop_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )

    def count(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_stop_words": F.size(F.filter(words, lambda word: word.isin(stop_forms))),
            "n_repeat_words": _words_in_repeated_phrases(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(F.filter(lines, _is_bullet)),
            "n_cut_off_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    filled_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(
        F.struct(split_words(text).alias("words"), filled_lines.alias("lines")), count
    )


def _is_bullet(line: Column) -> Column:
    return F.substring(F.ltrim(line, F.lit(" \t")), 1, 1).isin("-", "*", "•")


def _ends_with_ellipsis(line: Column) -> Column:
    return F.substring(F.rtrim(line), -4, 4).rlike(r"(\.\.\.|…)\s?\z")


def _words_in_repeated_phrases(words: Column) -> Column:
    """Sort (hash, start) pairs packed in integers, then compare the few suspects by their words."""

    def phrase(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_PHRASE_WORDS)]

    def spelled_out(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *phrase(start)).alias("phrase"), start.alias("start")
        )

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda start, i: F.get(starts, i + 1) - start)
        return F.aggregate(
            steps, F.lit(0), lambda n, step: n + F.least(step, F.lit(_PHRASE_WORDS))
        )

    tags = F.transform(
        F.sequence(F.lit(0), F.size(words) - _PHRASE_WORDS),
        lambda start: F.shiftleft(F.hash(*phrase(start)).cast("bigint"), 32) + start,
    )
    suspects = _items_with_duplicate_keys(tags, lambda tag: F.shiftright(tag, 32))
    starts = F.transform(suspects, lambda tag: tag.bitwiseAND(2**32 - 1).cast("int"))
    repeated = _items_with_duplicate_keys(
        F.transform(starts, spelled_out), lambda item: item["phrase"]
    )
    n_covered = let(F.sort_array(repeated["start"]), covered)
    return F.when(F.size(words) > _PHRASE_WORDS, n_covered).otherwise(0)


def _items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """The items whose key another item has too. Items must sort by their key first."""

    def keep(ordered: Column) -> Column:
        def has_twin(item: Column, i: Column) -> Column:
            before = F.get(ordered, i - 1)
            after = F.get(ordered, i + 1)
            return (key(item) == key(before)) | (key(item) == key(after))

        return F.filter(ordered, has_twin)

    return let(F.sort_array(items), keep)

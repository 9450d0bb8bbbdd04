"""Invented sentences with marked personal data, to train a detector where no labels exist.

In a form, ``#`` stands for a random digit, ``?`` for a letter, ``^`` for a hexadecimal digit, and
``!`` for the digit that makes the number pass the Luhn check.
"""

import random
import string

from pyspark.sql import DataFrame, SparkSession

from rowferry.sources.memory import from_rows

# Formats labelled as PII unless they appear in a technical sentence, keyed by kind.
_PII_FORMATS = {
    "local_phone": ("(###) ###-####", "###-###-####", "###.###.####", "0# ## ## ## ##"),
    "national_id": ("###-##-####",),
    "card": ("37## ###### ####!", "34############!", "4### #### #### !"),
    "iban": ("DE## #### #### #### #### ##", "GB##BANK##############"),
    "ipv6": (
        "2^^^:^^^:^^^^:^:^^^^:^^^:^^^^:^^^^",
        "2^^^:^^^::^^^^:^^",
        "fe80::^^^^:^^^:^^^^",
    ),
    "spelled_email": (
        "???? [at] ????? [dot] com",
        "??.????(at)???(dot)org",
        "??? at ???? dot net",
    ),
}
# Formats labelled as PII only when they appear in a personal sentence.
_AMBIGUOUS_FORMATS = {
    "local_phone": (
        "##########",
        "###-####",
        "### ### ####",
        "0##########",
        "0## #### ####",
    ),
    "national_id": ("### ## ####",),
}
_NON_PII_FORMATS = (
    *(
        "20##-0#-1#",
        "1#.0#.19##",
        "19##-20##",
        "1#:3#:0#",
        "20##-0#-2# 1#",
        "# ### ### ###",
    ),
    *(
        "978-#-###-#####-#",
        "#.#######",
        "#####.##",
        "1#.#.3###.###",
        "4##.5##.6##.7##",
        "#####",
    ),
    *(
        "#######",
        "## ## ##",
        "1, 2 ### ###",
        "+#.###",
        "+## ###",
        "#############",
        "^^:^^:^^:#",
    ),
)
_PERSONAL_SENTENCES = (
    *(
        "Call me on {} after six.",
        "Phone: {}",
        "You can reach her at {}.",
        "Tel. {}, fax later",
    ),
    *(
        "His card is {} and expires soon.",
        "SSN {}",
        "Please contact {} today",
        "Account: {}\n",
    ),
)
_NEUTRAL_SENTENCES = (
    "{}",
    "It was {} after all.",
    "Notes\n{}\nMore",
    "See {}, then go on.",
)
_TECHNICAL_SENTENCES = (
    *(
        "Order {} has shipped.",
        "Invoice no. {}",
        "ISBN {}",
        "Serial number: {}",
        "part A{}",
    ),
    *(
        "The total was {} units.",
        "Tracking code {}",
        "We moved {} bytes.",
        "It costs ${}.",
    ),
)
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "?": string.ascii_lowercase,
    "^": string.digits + "abcdef",
}
_LABELLED_SCHEMA = "doc_id bigint, text string, spans array<struct<start: int, end: int, kind: string>>"


def generate_synthetic_examples(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """``count`` sentences as ``doc_id``, ``text`` and the ``spans`` of their personal data."""
    rng = random.Random(seed)
    template_groups = [_PERSONAL_SENTENCES, _NEUTRAL_SENTENCES, _TECHNICAL_SENTENCES]
    formats = [
        (kind, fmt)
        for kind, kind_formats in _PII_FORMATS.items()
        for fmt in kind_formats
    ]
    ambiguous = [
        (kind, fmt)
        for kind, kind_formats in _AMBIGUOUS_FORMATS.items()
        for fmt in kind_formats
    ]
    formats += ambiguous + [(None, fmt) for fmt in _NON_PII_FORMATS]
    rows = []
    for doc_id in range(count):
        kind, fmt = rng.choice(formats)
        template = rng.choice(rng.choice(template_groups))
        value = _fill_placeholders(fmt, rng)
        start = template.index("{}")
        is_pii_context = template in _PERSONAL_SENTENCES or (
            template in _NEUTRAL_SENTENCES and (kind, fmt) not in ambiguous
        )
        spans = [(start, start + len(value), kind)] if kind and is_pii_context else []
        rows.append((doc_id, template.format(value), spans))
    return from_rows(spark, rows, _LABELLED_SCHEMA)


def _fill_placeholders(fmt: str, rng: random.Random) -> str:
    value = "".join(
        rng.choice(_PLACEHOLDER_ALPHABETS.get(character, character))
        for character in fmt
    )
    digits = [int(character) for character in reversed(value) if character.isdigit()]
    luhn_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(
        digits[1::2]
    )
    return value.replace("!", str(-luhn_sum % 10))

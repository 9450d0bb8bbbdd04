"""Detect credentials in text, including parts that are only sensitive in combination.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong matches are
always reported. A weak match, such as a host name or a high-entropy token, is reported only if a
complementary part occurs nearby in the same text block.
"""

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowferry.batches import register_pickle_by_value
from rowferry.llm.documents import (
    DOC_KEY_COLUMNS,
    Columns,
    join_findings_to_ids,
    keyed,
    take_key_columns,
    map_text_batches,
    stored,
)

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


class CredentialPattern(NamedTuple):
    """A detection rule for a credential part. ``pattern`` must be valid in both ``re`` and RE2."""

    kind: str
    role: str
    pattern: str
    strong: bool = False
    accepts: Callable[[re.Match], bool] = bool


def _looks_random(match: re.Match) -> bool:
    """Check for mixed case, digits and high entropy. Skip URLs, where random IDs are common."""
    token = match[0]
    context = match.string[max(match.start() - 300, 0) : match.start() + 2]
    if "://" in context.split()[-1]:
        return False
    char_probs = [n / len(token) for n in Counter(token).values()]
    has_all_classes = all(
        re.search(char_class, token) for char_class in ("[a-z]", "[A-Z]", "[0-9]")
    )
    return has_all_classes and -sum(p * math.log2(p) for p in char_probs) >= 3.5


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        rf"(?i:(password|passwd|secret|token|api_?key)){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        strong=True,
        accepts=lambda match: len(match[2]) >= 6,
    ),
    CredentialPattern("access", IDENTIFIER, "AKIA[A-Z0-9]{16,}", strong=True),
    CredentialPattern("hex", SECRET, "[0-9a-f]{24,}", strong=True),
    CredentialPattern(
        "login",
        IDENTIFIER,
        rf"(?i:user(name)?|login|(client|account|key)_?id){_ASSIGNMENT_PATTERN}[\w.@-]+",
    ),
    CredentialPattern("session_access", IDENTIFIER, r"\bASIA[A-Z0-9]{16}\b"),
    CredentialPattern(
        "passphrase",
        SECRET,
        rf"""(?i:pass(word|wd|phrase)?|pwd|secret|key){_ASSIGNMENT_PATTERN}[^\s"',;]+""",
    ),
    CredentialPattern(
        "random", SECRET, "[A-Za-z0-9+/_-]{20,}={0,2}", accepts=_looks_random
    ),
    CredentialPattern("url_login", SECRET, r"//[\w.%-]+:[^\s/@]+@"),
    CredentialPattern("url", ENDPOINT, r"""\b[a-z][a-z0-9+]{1,15}://[^\s"'<>]+"""),
    CredentialPattern(
        "host",
        ENDPOINT,
        rf"(?i:host(name)?|server|endpoint){_ASSIGNMENT_PATTERN}[\w.-]+(:[0-9]+)?",
    ),
    CredentialPattern(
        "address", ENDPOINT, r"\b[0-9]{1,3}(\.[0-9]{1,3}){3}(:[0-9]{2,5})?\b"
    ),
)
# A block ends at a blank line or before a config [section] header.
_BLOCK_END_PATTERN = r"\n[ \t\r]*(?=\n|\[[\w .-]+\][ \t\r]*\n)"
_MATCH_SCHEMA = (
    "doc_order bigint, text_hash bigint, block int, start bigint, end bigint, kind string,"
    " role string, strong boolean"
)


def find_credentials(
    docs: DataFrame,
    parts: Sequence[CredentialPattern] = CREDENTIAL_PATTERNS,
    reach: int = 200,
) -> DataFrame:
    """Return each row's ``doc_id`` and its credential ``spans``, sorted by position.

    A span has ``start`` and ``end`` (code point offsets, end exclusive), ``kind``, ``role``,
    ``strong`` and ``linked``. A secret and an identifier or endpoint are linked if they are in the
    same block and at most ``reach`` characters apart. A weak match is reported if it is linked and
    not contained in a strong match. Null or empty text has no spans. Rows are scanned
    independently, so matches never link across rows, even rows with the same ID.
    """
    matches = map_text_batches(
        keyed(docs), partial(_find_matches_in_batch, parts), _MATCH_SCHEMA
    ).distinct()
    is_secret = F.col("role") == SECRET
    is_linked = F.when(is_secret, _has_nearby_match(~is_secret, reach)).otherwise(
        _has_nearby_match(is_secret, reach)
    )
    max_strong_end = F.max(F.when(F.col("strong"), F.col("end"))).over(
        _preceding_matches_window()
    )
    extends_past_strong = F.coalesce(F.col("end") > max_strong_end, F.lit(True))
    span = F.struct("start", "end", "kind", "role", "strong", "linked")
    findings = stored(
        matches.withColumns({"linked": is_linked, "adds_text": extends_past_strong})
        .filter(F.col("strong") | (F.col("linked") & F.col("adds_text")))
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )
    spans = F.coalesce("spans", F.array()).alias("spans")
    return join_findings_to_ids(docs, findings).select("doc_id", spans)


def _preceding_matches_window(backwards: bool = False):
    sort_key = F.struct("start", ~F.col("strong"), "kind")
    block_window = Window.partitionBy(*DOC_KEY_COLUMNS, "block").orderBy(
        sort_key.desc() if backwards else sort_key
    )
    return block_window.rowsBetween(Window.unboundedPreceding, -1)


def _has_nearby_match(is_complement: Column, reach: int) -> Column:
    """Evaluate an interval semi-join in two window passes per block, without generating pairs."""
    prev_end = F.max(F.when(is_complement, F.col("end"))).over(
        _preceding_matches_window()
    )
    next_start = F.min(F.when(is_complement, F.col("start"))).over(
        _preceding_matches_window(backwards=True)
    )
    gap = F.least(F.col("start") - prev_end, next_start - F.col("end"))
    return F.coalesce(gap <= reach, F.lit(False))


def _find_matches_in_batch(
    parts: Sequence[CredentialPattern], batch: pa.RecordBatch
) -> Iterator[Columns]:
    # Prefilter with a single RE2 pass so that only the few candidate texts are searched in Python.
    combined_pattern = "|".join(f"(?:{part.pattern})" for part in parts)
    is_candidate = pc.match_substring_regex(batch["text"], combined_pattern).to_numpy(
        zero_copy_only=False
    )
    matches = [
        (row_idx, *match)
        for row_idx in np.flatnonzero(is_candidate).tolist()
        for match in _find_matches_in_text(batch["text"][row_idx].as_py(), parts)
    ]
    if matches:
        row_indices, *columns = map(list, zip(*matches))
        yield *take_key_columns(batch, row_indices), *columns


def _find_matches_in_text(
    text: str, parts: Sequence[CredentialPattern]
) -> Iterator[tuple]:
    block_ends = [match.end() for match in re.finditer(_BLOCK_END_PATTERN, text)]
    for part in parts:
        for match in filter(part.accepts, re.finditer(part.pattern, text, re.ASCII)):
            block_idx = bisect_right(block_ends, match.start())
            yield block_idx, *match.span(), part.kind, part.role, part.strong


register_pickle_by_value(__name__)

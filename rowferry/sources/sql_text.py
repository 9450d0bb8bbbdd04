"""Quote identifiers and escape values to prevent SQL injection.

Spark's JDBC source has no bind variables, so ``%(name)s`` placeholders are replaced with typed
literals. Only a fixed set of types is supported, and placeholders must be outside quotes and
comments.
"""

import datetime as dt
import math
import re
from collections.abc import Mapping
from decimal import Decimal
from typing import Any, NamedTuple

Parameters = Mapping[str, Any]

# Reserved parameters that a parallel read binds for each key range.
RANGE_PARAMETERS = frozenset({"lower_bound", "upper_bound"})

_IDENTIFIER_PATTERN = r"[A-Za-z_][A-Za-z0-9_]*"
_NAME_PART_PATTERN = rf'{_IDENTIFIER_PATTERN}|"(?:[^"\\\x00]|"")+"'
_CLIENT_PLACEHOLDER = re.compile(
    rf"%%|%\(({_IDENTIFIER_PATTERN})\)s|(?<![:@\w])[:@$]({_IDENTIFIER_PATTERN})"
)
_PLACEHOLDER = re.compile(rf"%%|%\((?P<name>{_IDENTIFIER_PATTERN})\)s")
_QUOTED_OR_COMMENT = re.compile(
    r"""
      \b[eE]'(?:[^'\\]|\\.|'')*'
    | '[^']*'
    | "[^"]*"
    | `[^`]*`
    | \$(?P<tag>\w*)\$.*?\$(?P=tag)\$
    | --[^\n]*
    | /\*.*?\*/
    """,
    re.VERBOSE | re.DOTALL,
)
# Dialects that never treat a backslash in a string literal as an escape character.
_LITERAL_BACKSLASH_DIALECTS = {"db2", "derby", "duckdb", "h2", "oracle", "sqlite"}


class NamePart(NamedTuple):
    """A single identifier with its quotes removed. Databases may case-fold unquoted identifiers."""

    text: str
    is_quoted: bool

    def spelt(self, mark: str) -> str:
        """Render the identifier as SQL, using ``mark`` as the quote character if it was quoted."""
        return quoted(self.text, mark) if self.is_quoted else self.text


def is_plain_identifier(name: str) -> bool:
    """Return whether ``name`` matches the syntax of an unquoted identifier."""
    return re.fullmatch(_IDENTIFIER_PATTERN, name) is not None


def quoted(name: str, mark: str = '"') -> str:
    """Quote ``name`` as an identifier, escaping any embedded quote characters."""
    return mark + name.replace(mark, mark * 2) + mark


def parse_qualified_name(name: str, most: int = 3) -> list[NamePart]:
    """Split a name into up to ``most`` unquoted or double-quoted identifiers; raise if invalid.

    Backslashes are rejected even inside quotes, since some databases treat them as escapes.
    """
    if not re.fullmatch(
        rf"(?:{_NAME_PART_PATTERN})(?:\.(?:{_NAME_PART_PATTERN})){{0,{most - 1}}}", name
    ):
        raise ValueError(f"{name!r} is not a valid name")
    return [
        (
            NamePart(part, False)
            if is_plain_identifier(part)
            else NamePart(part[1:-1].replace('""', '"'), True)
        )
        for part in re.findall(_NAME_PART_PATTERN, name)
    ]


def column_name(name: str) -> str:
    """Validate that ``name`` is a single identifier and return it."""
    [part] = parse_qualified_name(name, most=1)
    return part.spelt('"')


def table_name(name: str, mark: str = '"') -> str:
    """Render a table name, with optional catalog and schema, using the quote character ``mark``."""
    return ".".join(part.spelt(mark) for part in parse_qualified_name(name))


def qualify_sibling_table(table: str, name: str) -> str:
    """Qualify ``name`` with the catalog and schema of ``table``."""
    return ".".join(
        [*(part.spelt('"') for part in parse_qualified_name(table)[:-1]), name]
    )


def find_client_placeholders(sql: str) -> list[str]:
    """Return the distinct parameter names in a DB-API query, in any common placeholder style."""
    matches = _CLIENT_PLACEHOLDER.findall(_QUOTED_OR_COMMENT.sub(" ", sql))
    return list(dict.fromkeys(filter(None, map("".join, matches))))


def find_placeholders(sql: str) -> set[str]:
    """Return the names of the ``%(name)s`` placeholders in ``sql``."""
    return {match["name"] for match in _PLACEHOLDER.finditer(sql) if match["name"]}


def validate_user_params(params: Parameters | None) -> Parameters:
    """Return ``params``, raising `ValueError` if they override the reserved range parameters."""
    if reserved := RANGE_PARAMETERS & set(params or {}):
        raise ValueError(
            f"{sorted(reserved)} are filled in by the reader, not by the caller"
        )
    return params or {}


def bind(sql: str, params: Parameters, dialect: str) -> str:
    """Replace each ``%(name)s`` with its value as a SQL literal, and unescape ``%%`` to ``%``."""
    for quoted_or_comment in _QUOTED_OR_COMMENT.finditer(sql):
        if find_placeholders(quoted_or_comment[0]):
            raise ValueError("a placeholder must not stand inside quotes or a comment")
    if missing := find_placeholders(sql) - params.keys():
        raise ValueError(f"no value was given for {sorted(missing)}")
    return _PLACEHOLDER.sub(
        lambda match: literal(params[match["name"]], dialect) if match["name"] else "%",
        sql,
    )


def literal(value: Any, dialect: str = "") -> str:
    """Render ``value`` as a SQL literal. A tuple becomes the value list of an ``IN`` predicate."""
    match value:
        case None:
            return "NULL"
        case bool():
            return "TRUE" if value else "FALSE"
        case int():
            return _parenthesize_negative(f"{value:d}")
        case float() if math.isfinite(value):
            return _parenthesize_negative(f"{value:.17E}")
        case Decimal() if value.is_finite():
            return _parenthesize_negative(f"{value:f}")
        case str():
            return _string_literal(value, dialect)
        case dt.date() if dialect == "sqlite":
            return _sqlite_time_literal(value)
        case dt.datetime():
            sql_type = (
                "TIMESTAMP" if value.tzinfo is None else "TIMESTAMP WITH TIME ZONE"
            )
            return f"CAST('{value.isoformat(' ')}' AS {sql_type})"
        case dt.date():
            return f"CAST('{value.isoformat()}' AS DATE)"
        case tuple() if value:
            return "(" + ", ".join(literal(item, dialect) for item in value) + ")"
    raise ValueError(f"this {type(value).__name__} value cannot be a query parameter")


def subquery(sql: str) -> str:
    """Wrap a query as an aliased subquery. The newline terminates any trailing line comment."""
    return f"({sql.strip().rstrip(';')}\n) q"


def key_range_predicate(key: str | None, above: int | None, up_to: int | None) -> str:
    """Build ``above < key <= up_to``, omitting unset bounds. ``key`` must already be valid SQL."""
    bounds = [
        (op, bound) for op, bound in ((">", above), ("<=", up_to)) if bound is not None
    ]
    if bounds and key is None:
        raise ValueError("limits need a key column")
    return (
        " AND ".join(f"{key} {op} {literal(bound)}" for op, bound in bounds) or "1 = 1"
    )


def _parenthesize_negative(number: str) -> str:
    # Parentheses prevent "1-%(n)s" from producing a "--" comment when n is negative.
    return f"({number})" if number.startswith("-") else number


def _sqlite_time_literal(value: dt.date) -> str:
    # SQLite compares timestamps as strings, so trailing zeros would make an equal value sort later.
    if getattr(value, "tzinfo", None):
        raise ValueError("SQLite has no times with a time zone")
    text = str(value)
    return _string_literal(text.rstrip("0") if "." in text else text, "sqlite")


def _string_literal(text: str, dialect: str) -> str:
    if "\0" in text:
        raise ValueError("a text parameter must not hold the character U+0000")
    quoted_text = "'" + text.replace("'", "''") + "'"
    if "\\" not in text or dialect in _LITERAL_BACKSLASH_DIALECTS:
        return quoted_text
    if dialect == "postgresql":
        return " E" + quoted_text.replace("\\", "\\\\")
    raise ValueError(
        f"a backslash in a text parameter is not supported for {dialect!r}"
    )

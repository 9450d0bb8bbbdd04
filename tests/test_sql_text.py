"""Tests for SQL identifier validation, literal escaping and parameter binding."""

import datetime as dt
from decimal import Decimal

import duckdb
import pytest

from rowferry.sources.sql_text import (
    bind,
    find_client_placeholders,
    column_name,
    literal,
    table_name,
)
from tests.support import EDGE_CASE_NAMES

# Synthetic test payloads that try to break out of a SQL string literal.
SQL_INJECTION_PAYLOADS = [
    "'; DROP TABLE names; --",
    "\\'; SELECT 1; --",
    "' OR '1'='1",
    "%(other)s",
    "%%",
    "$$",
]


@pytest.mark.parametrize("dialect", ["derby", "postgresql"])
def test_bound_values_round_trip(dialect):
    timestamp = dt.datetime(2024, 3, 1, 9, 50, 28, 968_192)
    numbers = [True, -5, 2**63 - 1, 0.1, Decimal("-1.50")]
    for value in [
        *EDGE_CASE_NAMES,
        *SQL_INJECTION_PAYLOADS,
        *numbers,
        timestamp,
        timestamp.date(),
    ]:
        sql = bind("SELECT %(value)s", {"value": value}, dialect)
        assert duckdb.sql(sql).fetchall() == [(value,)]


def test_negative_number_does_not_start_sql_comment():
    assert duckdb.sql(
        bind("SELECT 1-%(n)s, 7 %% 4", {"n": -1}, "derby")
    ).fetchall() == [(2, 3)]


def test_binds_tuple_as_sql_list():
    assert bind("id IN %(ids)s", {"ids": (1, "a'")}, "derby") == "id IN (1, 'a''')"


@pytest.mark.parametrize(
    "sql",
    [
        *("'%(x)s'", "'it''s %(x)s'", '"%(x)s"', "$a$ %(x)s $a$", "E'\\' %(x)s'"),
        *("-- %(x)s", "/* %(x)s */"),
    ],
)
def test_rejects_placeholder_in_quotes_or_comment(sql):
    with pytest.raises(ValueError, match="inside quotes"):
        bind(f"SELECT {sql}", {"x": "1"}, "postgresql")


def test_missing_parameter_error_includes_name():
    with pytest.raises(ValueError, match="above_id"):
        bind("SELECT %(above_id)s", {}, "derby")


@pytest.mark.parametrize(
    "value", [float("nan"), Decimal("inf"), object(), b"x", (), "a\0b"]
)
def test_rejects_values_without_safe_literal(value):
    with pytest.raises(ValueError):
        literal(value, "derby")


def test_rejects_backslash_when_escaping_is_server_dependent():
    with pytest.raises(ValueError, match="backslash"):
        literal("a\\b", "mysql")


@pytest.mark.parametrize(
    "name",
    [
        *("", "1st", "a b", "a;b", "a--", 'a"', "(select 1) t", "a\n", "a.b.c.d"),
        *('""', '"a"b"', '"a"; DROP TABLE "b"', '"a\\""; --"', "`a`"),
    ],
)
@pytest.mark.parametrize("check", [column_name, table_name])
def test_rejects_invalid_identifiers(check, name):
    with pytest.raises(ValueError, match="not a valid"):
        check(name)


def test_quoted_identifiers_use_dialect_quote_character():
    name = 'shop."old.names ""`x"""'
    assert table_name(name) == name
    assert table_name(name, "`") == 'shop.`old.names "``x"`'


def test_finds_client_placeholders_in_all_styles():
    sql = "SELECT :a, %(b)s, @c, $d, :a, x::text, ':no', @@version, '%%', $1 /* :nor */"
    assert find_client_placeholders(sql) == ["a", "b", "c", "d"]

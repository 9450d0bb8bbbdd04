"""Tests for serializing rows to text lines and parsing text lines into rows."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from rowferry.jobs.load import load_json_lines
from rowferry.operators.constraints import check_json_lines
from rowferry.sinks.text import write_json_records, write_lines, write_tab_separated
from rowferry.sources.files import read_json_records, read_lines, read_tab_separated
from rowferry.sources.memory import from_values
from tests.support import NAMES, EDGE_CASE_ROWS, to_multiset, get_physical_plan

TYPED_SCHEMA = (
    "text string, flag boolean, score double, amount decimal(18,2), day date, at timestamp_ntz, "
    "badge binary"
)
TYPED_ROWS = [
    (
        "a\\\t",
        True,
        0.1 + 0.2,
        Decimal("-9999999999999999.99"),
        dt.date(1900, 1, 1),
        dt.datetime(2024, 3, 10, 2, 30, 0, 123_456),
        b"\x00\\\t\xff",
    ),
    ("", False, -1e300, Decimal("0.00"), None, None, b""),
    (None,) * 7,
]

# Synthetic test data: valid lines and deliberately corrupted lines.
JSON_LINES = [
    *(
        '{"id":1,"first_name":"h"}',
        ' \t{ "first_name" : "\\u0068\\n" , "id" : -0 }\r\n',
        "{}",
    ),
    *('{"id":null,"first_name":null}', '{"ID":"x","First_Name":1}', '{"\\u0069d":5}'),
    *('{"other":{"id":"x"},"more":[1,1e999]}', '{"first_name":"\\ud83d\\ude00"}'),
    *(
        '{"id":9223372036854775807}',
        '{"id":-9223372036854775808}',
        '{"id":9223372036854775808}',
    ),
    *(
        '{"id":"1"}',
        '{"id":1.0}',
        '{"id":1e2}',
        '{"id":true}',
        '{"id":[1]}',
        '{"id":{}}',
    ),
    *(
        '{"first_name":5}',
        '{"first_name":["h"]}',
        '{"id":"1","first_name":5}',
        '{"first_name":""}',
    ),
    *(
        None,
        "",
        " ",
        "null",
        "1",
        '"{}"',
        "[]",
        '[{"id":1}]',
        "{",
        '{"id":1',
        '{"first_name":"h',
    ),
    *(
        '{"id":1} x',
        '{"id":1}{"id":2}',
        '{"id":1},{"id":2}',
        '{"id":1},',
        '{"id":1}]',
        '{"id":1}}',
    ),
    *(
        '{"id":1},"xxxxxxxxxxxx"]',
        '{"id":1},"',
        "{'id':1}",
        "{id:1}",
        '{"id":01}',
        '{"id":+1}',
    ),
    *(
        '{"id":NaN}',
        '{"id":1,}',
        '{"id":1}//',
        '{"first_name":"a\tb"}',
        '{"first_name":"\\x"}',
    ),
    *('﻿{"id":1}', ' {"id":1}', '{"id":1}\x00'),
    json.dumps({"first_name": "\U0001f600" * 1000}),
    json.dumps({"first_name": "h" * 1000 + " "}),
]


def parse_expected_record(line):
    """Return the expected (outcome, id, name) for a line, using Python's JSON parser."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        record = json.loads(line or "", parse_constant=reject_constant)
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return "malformed", None, None
    key = record.get("id")
    name = record.get("first_name")
    if key is not None and not (type(key) is int and -(2**63) <= key < 2**63):
        return "bad_id", None, None
    if name is not None and not (isinstance(name, str) and len(name) <= 1000):
        return "bad_name", None, None
    return "loaded", key, name


def test_json_lines_are_strictly_validated_without_python_udfs(frame):
    lines_df = frame([(line,) for line in JSON_LINES], "line string").repartition(2)
    validated_df = check_json_lines(lines_df, "line", NAMES, {"first_name": "bad_name"})
    assert to_multiset(validated_df) == to_multiset(
        (line, *parse_expected_record(line)) for line in JSON_LINES
    )
    assert "Python" not in get_physical_plan(validated_df)


def test_json_field_size_does_not_affect_validation_outcome(frame, parquet_table):
    digits = "1" * 1200
    nested_json = '[{"a":' * 20_000 + '"]}"' + "}]" * 20_000
    outcomes = {
        f'{{"id":7,"x":{digits},"first_name":"h\\"\\u00e9"}}': "loaded",
        f' {{"id":7,"first_name":"h\\"é","x":{nested_json}}}\n': "loaded",
        f'{{"{"n" * 60_000}":1,"id":7,"first_name":"h\\"é"}}': "loaded",
        f'{{"id":{digits}}}': "bad_id",
        f'{{"id":7.{digits}}}': "bad_id",
        f'{{"first_name":{nested_json}}}': "bad_first_name",
        f'{{"id":7,"x":{digits},}}': "malformed",
        f'{{"id":7,"x":[{digits},NaN]}}': "malformed",
        f'{{"id":7,"x":{nested_json[:-1]}}}': "malformed",
        f'{{"x":{digits}}}{{}}': "malformed",
        f'{{"x":{digits}}}"': "malformed",
        f"[{digits}]": "malformed",
    }
    table = parquet_table([])
    quarantine = parquet_table()
    lines_df = frame(enumerate(outcomes), "line_no int, line string")
    load_json_lines(lines_df, "line", NAMES, table, quarantine)
    assert to_multiset(table.read()) == to_multiset([(7, 'h"é')] * 3)
    assert to_multiset(quarantine.read()) == to_multiset(
        (n, *x) for n, x in enumerate(outcomes.items()) if n > 2
    )


def test_json_fields_are_validated_against_schema_types(spark):
    lines = [
        '{"n":1,"x":2,"ok":true,"day":"2024-03-01"}',
        '{"n":2147483648}',
        '{"day":"soon"}',
    ]
    schema = "n int, x double, ok boolean, day date"
    validated_df = check_json_lines(from_values(spark, lines), "value", schema)
    assert [row[1:] for row in validated_df.collect()] == [
        ("loaded", 1, 2.0, True, dt.date(2024, 3, 1)),
        ("bad_n", None, None, None, None),
        ("bad_day", None, None, None, None),
    ]


def test_rejected_lines_are_quarantined_unchanged(frame, any_table):
    lines_df = frame(
        [(1, '{"id":7}'), (2, '{"id":7'), (3, None)], "line_no bigint, line string"
    )
    table, quarantine = any_table([]), any_table()
    load_json_lines(lines_df, "line", NAMES, table, quarantine)
    assert to_multiset(table.read()) == to_multiset([(7, None)])
    assert to_multiset(quarantine.read()) == to_multiset(
        [(2, '{"id":7', "malformed"), (3, None, "malformed")]
    )


@pytest.mark.parametrize(
    "rows, schema",
    [(EDGE_CASE_ROWS * 2 + [(None, None)], NAMES), (TYPED_ROWS, TYPED_SCHEMA)],
)
@pytest.mark.parametrize(
    "write, read",
    [
        (write_tab_separated, read_tab_separated),
        (write_json_records, read_json_records),
    ],
)
def test_round_trip_preserves_rows(spark, frame, tmp_path, write, read, rows, schema):
    write(frame(rows, schema), str(tmp_path / "lines"))
    assert to_multiset(read(spark, str(tmp_path / "lines"), schema)) == to_multiset(
        rows
    )


def test_read_tab_separated_fails_on_missing_field(spark, tmp_path):
    write_lines(from_values(spark, ["1\th", "2"]), str(tmp_path / "lines"))
    with pytest.raises(PySparkException, match="2 tab-separated fields"):
        read_tab_separated(spark, str(tmp_path / "lines"), NAMES).collect()


def test_write_lines_does_not_overwrite_existing_directory(spark, tmp_path):
    output_dir = str(tmp_path / "lines")
    write_lines(from_values(spark, [3, 3, 12], data_type="bigint"), output_dir)
    with pytest.raises(PySparkException, match="already exists"):
        write_lines(from_values(spark, ["other"]), output_dir)
    assert to_multiset(read_lines(spark, output_dir)) == to_multiset(
        [("3",), ("3",), ("12",)]
    )

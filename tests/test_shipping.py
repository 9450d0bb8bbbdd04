"""Tests that jobs run without the package installed on executors."""

import os
import subprocess
import sys
from pathlib import Path

import rowferry

# Only the driver has the package on its path; the Python workers do not.
JOB_SCRIPT = """
import sqlite3, sys
from functools import partial

sys.path.insert(0, sys.argv[1])
from rowferry import Client, Statement, build_session
from rowferry.operators.user_code import flat_map, map_values
from rowferry.plans.halving import split_until_fit
from rowferry.queries.user_steps import LetterPositions

spark = build_session(settings={"spark.master": "local[1]", "spark.checkpoint.dir": sys.argv[2]})
connect = partial(sqlite3.connect, sys.argv[3])
names = map_values(spark.range(3), "h".__mul__, ["id"], "first_name", "string")
Statement(connect, "INSERT INTO names VALUES (?, ?)")(names)
stored = Client(spark, connect).query("SELECT * FROM names", names.schema)
hits = flat_map(stored, LetterPositions("h"), "id bigint, letter_pos int, hit_no int")
print(sorted(row.n_rows for row in split_until_fit(hits, "id", limit=2).collect()))
"""


def test_python_tasks_run_without_package_on_executors(tmp_path, connect):
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    args = [Path(rowferry.__file__).parents[1], tmp_path / "shared", connect.args[0]]
    result = subprocess.run(
        [sys.executable, "-c", JOB_SCRIPT, *args],
        cwd=tmp_path,
        env=env,
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert result.stdout.strip() == "[1, 2]", result.stderr

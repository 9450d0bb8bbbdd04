"""Batched copy jobs that can resume after an interruption."""

import logging
import uuid
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Row

from rowferry.functions.columns import named
from rowferry.plans.balanced import approx_split_points, fixed_size_key_ranges
from rowferry.sources.base import Source
from rowferry.sources.memory import from_rows
from rowferry.storage import checkpointed, read_once
from rowferry.tables.base import Load, Table

log = logging.getLogger(__name__)

_PLAN_SCHEMA = "copy_id varchar(64), range_no int, above bigint, up_to bigint"
_PLAN_LOAD = Load("plan")
_ROUNDS_JOB_NAME = "copy_in_rounds"


def copy_resumable(
    source: Source, target: Table, key: str, plan: Table, n_ranges: int = 16
) -> None:
    """Copy the source one key range at a time. Call again with the same ``plan`` table to resume.

    The first call stores the ranges in ``plan``. The target commits each range's load marker
    atomically with its rows, so completed ranges are never reread and failed ones leave no rows.
    """
    target.require()
    ranges = _get_or_create_range_plan(source, key, plan, n_ranges)
    for copy_id, range_no, lower_bound, upper_bound in ranges:
        load = Load(copy_id, range_no)
        if not target.has_load(load):
            target.append(
                source.read(key, lower_bound, upper_bound).filter(
                    named(key).isNotNull()
                ),
                load,
            )
            log.info("copied range %d of %d to %s", range_no, len(ranges), target)
    null_key_load = Load(ranges[0].copy_id, len(ranges) + 1)
    if not target.has_load(null_key_load):
        target.append(source.read().filter(named(key).isNull()), null_key_load)


def _get_or_create_range_plan(
    source: Source, key: str, plan: Table, n_ranges: int
) -> list[Row]:
    plan.create(_PLAN_SCHEMA)
    if not plan.has_load(_PLAN_LOAD):
        split_points = approx_split_points(
            source.read_keys(key), key, n_ranges
        ).collect()
        boundaries = [None, *sorted({point.cut_key for point in split_points}), None]
        copy_id = f"copy-{uuid.uuid4().hex}"
        ranges = [
            (copy_id, range_no, *bounds)
            for range_no, bounds in enumerate(pairwise(boundaries), 1)
        ]
        plan.append(from_rows(plan.spark, ranges, _PLAN_SCHEMA), _PLAN_LOAD)
    return sorted(plan.read().collect())


class Round(NamedTuple):
    """Metrics for one `copy_in_rounds` batch: key range, row count and resulting target size."""

    round_no: int
    min_key: int
    max_key: int
    n_rows: int
    n_target_rows: int


def copy_in_rounds(
    source: Source, target: Table, key: str, round_size: int
) -> list[Round]:
    """Incrementally copy a keyed source in key order, ``round_size`` rows at a time.

    Each round is appended atomically, so the target's maximum key is always a valid resume point.
    Round boundaries come from a single scan of the keys, and each round reads only its own rows.
    """
    rounds: list[Round] = []
    n_target_rows, _, _, watermark = target.key_bounds(key)
    round_no = target.last_load(_ROUNDS_JOB_NAME) or 0
    while (source_max_key := source.max_key(key)) is not None and (
        watermark is None or watermark < source_max_key
    ):
        for key_range in _iter_planned_rounds(source, key, watermark, round_size):
            round_no += 1
            target.append(
                source.read(key, watermark, key_range.max_key),
                Load(_ROUNDS_JOB_NAME, round_no),
            )
            n_copied = target.count(key, above=watermark)
            watermark = key_range.max_key
            n_target_rows = n_target_rows + n_copied
            rounds.append(
                Round(
                    round_no,
                    key_range.min_key,
                    key_range.max_key,
                    n_copied,
                    n_target_rows,
                )
            )
            log.info("%s: %s", target, rounds[-1])
    return rounds


def _iter_planned_rounds(
    source: Source, key: str, watermark: int | None, round_size: int
) -> Iterator[Row]:
    """Iterate over the rounds' key ranges in order, fetching one partition at a time."""
    with read_once(source.read_keys(key, watermark)) as keys_df:
        ranges_df = checkpointed(fixed_size_key_ranges(keys_df, key, round_size))
    return ranges_df.orderBy("range_no").toLocalIterator()

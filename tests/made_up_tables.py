"""Synthetic test datasets that use the schemas of the sample name tables."""

import datetime as dt
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import EDGE_CASE_NAMES

HOT_ID = 299_001
# US daylight saving time starts right after this timestamp, skipping the next hour.
BEFORE_DST_TRANSITION = dt.datetime(2024, 3, 10, 1, 59, 59, 999_999)


def write_empty_tables(sample_dir, output_dir):
    """Write an empty copy of each sample table and return the output directory."""
    for path in Path(sample_dir).glob("*.parquet"):
        pq.write_table(pq.read_table(path).slice(0, 0), output_dir / path.name)
    return str(output_dir)


def generate_changes(rng, ids, n_changes):
    """Generate change records with timestamp ties, duplicates and invalid rows.

    About a third of the changes share one hot key.
    """
    kinds = ["insert", "update", "update", "delete"] * 5 + [None, "UPDATE", "delete "]
    change_ids = rng.sample(range(10 * n_changes), n_changes)
    changes = [
        (
            change_id,
            rng.choice(kinds),
            rng.choice([HOT_ID, rng.choice(ids), rng.choice([*ids[:20], None])]),
            rng.choice([rng.choice(EDGE_CASE_NAMES), None, "hannah"]),
            BEFORE_DST_TRANSITION
            + dt.timedelta(minutes=rng.choice([0, rng.randrange(-90, 200)])),
        )
        for change_id in change_ids
    ]
    changes += rng.choices(changes, k=n_changes // 5) + changes[:1] * (n_changes // 5)
    rng.shuffle(changes)
    return changes


def write_edge_case_tables(sample_dir, output_dir):
    """Write multi-file tables with hot keys, negative and very large ids, and edge-case names."""
    rng = random.Random(7)
    starts = (-1100, 298_900, 2**40, 2**62)
    ids = [
        start + offset
        for start in starts
        for offset in range(1300)
        if rng.random() < 0.2
    ]
    source = [
        (key, rng.choice([*EDGE_CASE_NAMES, "aBcDh", "Hugho"]))
        for key in {*ids, HOT_ID}
    ]
    rows_below_cutoff = [row for row in source if row[0] < 2**62 + 600]
    target = [
        row
        for row in rows_below_cutoff
        for _ in range([1, 1, 0, 2, 1, 3][row[0] // 90 % 6])
    ]
    target += [
        (rng.choice(ids[:400]) + 1, rng.choice(EDGE_CASE_NAMES)) for _ in range(80)
    ]
    target += [
        (rng.choice([HOT_ID, HOT_ID, 0, None]), rng.choice(EDGE_CASE_NAMES))
        for _ in range(500)
    ]
    target += [(0, "Hugh")] * 400

    def random_bound():
        return rng.choice(ids) + rng.randrange(-3, 3)

    requests = [
        (None, random_bound(), None),
        (random_bound(), None, None),
        (0, 40, 2**63 - 1),
    ]
    for lower in [random_bound() for _ in range(80)] + [HOT_ID] * 40:
        requests.append(
            (lower, lower + rng.randrange(-5, 60), rng.choice([None, lower + 9]))
        )
    profiles = pq.read_table(f"{sample_dir}/name_profiles.parquet").to_pylist()
    for profile in profiles:
        profile["name_id"] = rng.choice(
            [HOT_ID, HOT_ID, None, random_bound(), random_bound()]
        )
    rows_by_table = {
        "source_names": source,
        "target_names": rng.sample(target, len(target)),
        "incoming_names": [
            (name,) for name in [*EDGE_CASE_NAMES, "new", "New", "h" * 1000 + " "] * 3
        ],
        "name_changes": generate_changes(
            rng, [key + rng.randrange(2) for key in ids], 900
        ),
        "range_requests": [
            (request_id, *request) for request_id, request in enumerate(requests)
        ],
        "name_profiles": profiles,
    }
    for path in Path(sample_dir).glob("*.parquet"):
        table = pq.read_table(path)
        if path.stem in rows_by_table:
            table = pa.Table.from_struct_array(
                pa.array(rows_by_table[path.stem], pa.struct(table.schema))
            )
        (output_dir / path.name).mkdir()
        rows_per_file = len(table) // 3 + 1
        for part in range(3):
            pq.write_table(
                table.slice(part * rows_per_file, rows_per_file),
                output_dir / path.name / f"{part}.parquet",
            )
    return str(output_dir)

"""Jobs that load sources into tables. Each runs eagerly and supports database and Parquet tables.

Rerunning an append job duplicates its rows unless it is given a `Load`, which makes it idempotent:
each target table receives the rows exactly once, regardless of where an earlier attempt stopped.
"""

"""Profile tables before extraction: key distribution, read ranges and column statistics."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions.letters import count_letter
from rowferry.operators import profile
from rowferry.operators.ranges import aggregate_by_range, normalize_range_requests
from rowferry.plans import balanced, halving, key_profile
from rowferry.queries.workspace import Workspace

_ID_COLUMN_RENAMES = {"min_key": "min_id", "max_key": "max_id", "cut_key": "cut_id"}

KEY_COLUMNS = {
    "source_names": "id",
    "target_names": "id",
    "name_changes": "id",
    "name_profiles": "name_id",
}
KEY_BOUNDS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, '{key}' AS key_column, count(*) AS n_rows, "
    f"count(*) - count({key}) AS n_null_keys, min({key}) AS min_key, max({key}) AS max_key "
    f"FROM {name}"
    for name, key in KEY_COLUMNS.items()
)


def key_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, null key count and min/max key of each table in ``KEY_COLUMNS``."""
    workspace = Workspace(spark, data_dir)
    bounds = [
        key_profile.key_bounds(workspace.read(name), key).select(
            F.lit(name).alias("table_name"), F.lit(key).alias("key_column"), "*"
        )
        for name, key in KEY_COLUMNS.items()
    ]
    return reduce(DataFrame.union, bounds)


ROWS_PER_KEY_RANGE_SQL = """
SELECT lower_bound, lower_bound + 1000 AS upper_bound, count(*) AS n_rows,
       count(DISTINCT id) AS n_keys
FROM (SELECT id, id - (id - min(id) OVER ()) % 1000 AS lower_bound FROM target_names)
GROUP BY lower_bound
"""


def key_range_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count target rows and distinct ids per range of 1,000 ids to reveal skew."""
    target_df = Workspace(spark, data_dir).read("target_names")
    return key_profile.key_range_profile(target_df, "id", width=1000)


ID_GAPS_SQL = """
SELECT lag(id) OVER (ORDER BY id) + 1 AS lower_bound, id AS upper_bound,
       upper_bound - lower_bound AS n_missing
FROM source_names QUALIFY n_missing > 0
"""


def key_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the source ids left by deleted rows and rolled-back loads."""
    return key_profile.key_gaps(Workspace(spark, data_dir).read("source_names"), "id")


EQUAL_COUNT_RANGES_SQL = """
SELECT range_no, min(id) AS min_id, max(id) AS max_id, count(*) AS n_rows
FROM (SELECT id, (32 * (rank() OVER (ORDER BY id) - 1) // count(*) OVER ())::INT AS range_no
      FROM target_names WHERE id IS NOT NULL)
GROUP BY range_no
"""


def balanced_key_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the target ids into up to 32 ranges with nearly equal row counts."""
    target_df = Workspace(spark, data_dir).read("target_names")
    return balanced.balanced_key_ranges(
        target_df, "id", n_ranges=32
    ).withColumnsRenamed(_ID_COLUMN_RENAMES)


def approx_split_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 31 ids that split the target into 32 equally sized partitions."""
    target_df = Workspace(spark, data_dir).read("target_names")
    return balanced.approx_split_points(target_df, "id", n_parts=32).withColumnsRenamed(
        _ID_COLUMN_RENAMES
    )


HALVED_RANGES_SQL = """
WITH RECURSIVE ranges AS (
  SELECT min(id) AS lower_bound, max(id) + 1 AS upper_bound, 0 AS split_depth,
         count(id) AS n_rows, least(10000, (count(id) + 63) // 64) AS row_limit
  FROM target_names HAVING count(id) > 0
  UNION ALL
  SELECT if(id < middle, lower_bound, middle), if(id < middle, middle, upper_bound),
         split_depth + 1, count(*), row_limit
  FROM (SELECT *, lower_bound + (upper_bound - lower_bound) // 2 AS middle FROM ranges
        WHERE n_rows > row_limit AND upper_bound - lower_bound > 1)
  JOIN target_names ON id >= lower_bound AND id < upper_bound
  GROUP BY 1, 2, 3, 5
)
SELECT lower_bound, upper_bound, split_depth, n_rows FROM ranges
WHERE n_rows <= row_limit OR upper_bound - lower_bound = 1
"""


def split_ranges_until_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bisect the target's id range until each range fits in one batch and 1/64 of the rows."""
    ids_df = Workspace(spark, data_dir).read("target_names").select("id").dropna()
    return halving.split_until_fit(
        ids_df, "id", limit=min(10_000, (ids_df.count() + 63) // 64)
    )


TOTALS_PER_REQUEST_SQL = """
WITH selected AS (
  SELECT request_id, id, n_h FROM range_requests
  JOIN (SELECT id, len(regexp_extract_all(first_name, 'h')) AS n_h FROM source_names)
  ON id >= lower_bound AND id < upper_bound
  WHERE above_id IS NULL OR id > above_id
)
SELECT request_id, count(id) AS n_rows, min(id) AS min_id, max(id) AS max_id,
       coalesce(sum(n_h), 0)::BIGINT AS n_h
FROM range_requests LEFT JOIN selected USING (request_id) GROUP BY request_id
"""


def range_request_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source row count, min/max id and total "h" count for each range request."""
    workspace = Workspace(spark, data_dir)
    ranges_df = normalize_range_requests(workspace.read("range_requests"))
    n_h = count_letter("first_name", "h")
    totals_df = aggregate_by_range(
        workspace.read("source_names"), "id", ranges_df, "request_id", n_h=n_h
    )
    return totals_df.withColumnsRenamed(_ID_COLUMN_RENAMES)


PROFILED_TEXT_COLUMNS = ["nickname", "remark"]
PROFILED_COLUMNS = [
    *(
        "profile_id",
        "name_id",
        "is_active",
        "visits",
        "balance",
        "joined_on",
        "updated_at",
    ),
    *PROFILED_TEXT_COLUMNS,
]
COLUMN_STATS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null, "
    f"count(DISTINCT {name}) AS n_distinct, max(length(text)) AS max_chars, "
    "max(strlen(text)) AS max_bytes FROM "
    f"(SELECT *, {name if name in PROFILED_TEXT_COLUMNS else 'NULL::VARCHAR'} AS text FROM name_profiles)"
    for name in PROFILED_COLUMNS
)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null counts, distinct counts and text lengths for the profiles' scalar columns."""
    profiles_df = Workspace(spark, data_dir).read("name_profiles")
    return profile.column_profile(profiles_df, PROFILED_COLUMNS)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ids and names in source and target as a cheap check for duplicate loads."""
    workspace = Workspace(spark, data_dir)
    estimates = [
        profile.approx_distinct_counts(
            workspace.read(name), ["id", "first_name"]
        ).select(F.lit(name).alias("table_name"), "*")
        for name in ("source_names", "target_names")
    ]
    return reduce(DataFrame.union, estimates)


def approx_frequent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names that make up at least 0.2% of non-null source names, such as form defaults."""
    names_df = Workspace(spark, data_dir).read("source_names")
    return profile.frequent_values(names_df, "first_name", share=0.002, error=0.001)

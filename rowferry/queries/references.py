"""Load the order tables, which are related by foreign keys."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.jobs import references
from rowferry.jobs.references import ForeignKeyReference, RelatedTable
from rowferry.operators.constraints import LOADED, OUTCOME
from rowferry.queries.workspace import Workspace

ORDER_REFERENCES = [
    ForeignKeyReference("nation", "n_regionkey", "region"),
    ForeignKeyReference("customer", "c_nationkey", "nation"),
    ForeignKeyReference("supplier", "s_nationkey", "nation"),
    ForeignKeyReference("orders", "o_custkey", "customer"),
    ForeignKeyReference("lineitem", "l_orderkey", "orders"),
    ForeignKeyReference("lineitem", "l_partkey", "part"),
    ForeignKeyReference("lineitem", "l_suppkey", "supplier"),
]

OUTCOMES_PER_KEY_SQL = """
WITH r AS (SELECT r_regionkey AS k, 'loaded' AS outcome FROM region),
p AS (SELECT p_partkey AS k, 'loaded' AS outcome FROM part),
n AS (
  SELECT n_nationkey AS k, if(n_regionkey IN (SELECT k FROM r), 'loaded', 'no_parent') AS outcome
  FROM nation
),
c AS (
  SELECT c_custkey AS k, CASE
    WHEN c_acctbal < 0 THEN 'failed_check'
    WHEN c_nationkey IN (SELECT k FROM n WHERE outcome = 'loaded') THEN 'loaded'
    WHEN c_nationkey IN (SELECT k FROM n) THEN 'parent_refused' ELSE 'no_parent' END AS outcome
  FROM customer
),
s AS (
  SELECT s_suppkey AS k, CASE
    WHEN s_nationkey IN (SELECT k FROM n WHERE outcome = 'loaded') THEN 'loaded'
    WHEN s_nationkey IN (SELECT k FROM n) THEN 'parent_refused' ELSE 'no_parent' END AS outcome
  FROM supplier
),
o AS (
  SELECT o_orderkey AS k, CASE
    WHEN o_custkey IN (SELECT k FROM c WHERE outcome = 'loaded') THEN 'loaded'
    WHEN o_custkey IN (SELECT k FROM c) THEN 'parent_refused' ELSE 'no_parent' END AS outcome
  FROM orders
),
l AS (
  SELECT l_orderkey AS k, CASE
    WHEN l_orderkey IN (SELECT k FROM o WHERE outcome = 'loaded') AND l_partkey IN (SELECT k FROM p)
      AND l_suppkey IN (SELECT k FROM s WHERE outcome = 'loaded') THEN 'loaded'
    WHEN l_orderkey IN (SELECT k FROM o) AND l_partkey IN (SELECT k FROM p)
      AND l_suppkey IN (SELECT k FROM s) THEN 'parent_refused' ELSE 'no_parent' END AS outcome
  FROM lineitem
)
SELECT table_name, k::BIGINT AS row_key, outcome, count(*) AS n_rows
FROM (SELECT 'region' AS table_name, * FROM r UNION ALL SELECT 'nation', * FROM n
      UNION ALL SELECT 'customer', * FROM c UNION ALL SELECT 'supplier', * FROM s
      UNION ALL SELECT 'part', * FROM p UNION ALL SELECT 'orders', * FROM o
      UNION ALL SELECT 'lineitem', * FROM l)
GROUP BY ALL
"""


def load_related_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per key and outcome after a load that rejects negative-balance customers."""
    workspace = Workspace(spark, data_dir)
    checks = {"customer": F.col("c_acctbal") >= 0}
    tables = {}
    for name in [
        "region",
        "nation",
        "customer",
        "supplier",
        "part",
        "orders",
        "lineitem",
    ]:
        source = workspace.source(name)
        outputs = (workspace.table(name), workspace.table(f"{name}_refused"))
        tables[name] = RelatedTable(
            source, *outputs, source.schema()[0].name, checks.get(name)
        )
    references.load_related_tables(tables, ORDER_REFERENCES)
    outcome_dfs = [
        df.select(F.lit(name), F.col(key).cast("bigint"), OUTCOME)
        for name, (_, target, quarantine, key, _) in tables.items()
        for df in (target.read().withColumn(OUTCOME, F.lit(LOADED)), quarantine.read())
    ]
    columns = ["table_name", "row_key", OUTCOME]
    grouped = reduce(DataFrame.union, outcome_dfs).toDF(*columns).groupBy(columns)
    return grouped.agg(F.count("*").alias("n_rows"))

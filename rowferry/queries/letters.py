"""Queries for letter counts and other character statistics of names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions import letters as expressions
from rowferry.operators import letters
from rowferry.queries.workspace import Workspace
from rowferry.sinks.text import write_lines
from rowferry.sources.files import read_lines

H_PER_NAME_SQL = (
    "SELECT id, len(regexp_extract_all(first_name, 'h')) AS n_h FROM source_names"
)


def count_letter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the "h" count for every source name, including zeros and nulls."""
    names_df = Workspace(spark, data_dir).read("source_names")
    return names_df.select(
        "id", expressions.count_letter("first_name", "h").alias("n_h")
    )


POSITIVE_COUNT_LINES_SQL = """
SELECT len(regexp_extract_all(first_name, 'h'))::VARCHAR AS hit_line
FROM incoming_names WHERE contains(first_name, 'h')
"""


def letter_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the nonzero "h" counts of the incoming names as text and read the lines back."""
    workspace = Workspace(spark, data_dir)
    write_lines(
        letters.letter_hits(workspace.read("incoming_names"), "first_name"),
        workspace.path("hits"),
    )
    return read_lines(spark, workspace.path("hits"), "hit_line")


H_PER_DOCUMENT_SQL = """
SELECT doc_id, len(regexp_extract_all(text, 'h')) AS n_h FROM documents WHERE contains(text, 'h')
"""


def letter_hits_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of "h" in the full text of each document that contains it."""
    documents_df = Workspace(spark, data_dir).read("documents")
    return letters.letter_hits(documents_df, "text", keep=["doc_id"])


NAMES_PER_COUNT_SQL = """
SELECT len(regexp_extract_all(first_name, 'h')) AS n_h, count(*) AS n_rows,
       count(*) / (SELECT count(first_name) FROM source_names) AS row_share
FROM source_names WHERE first_name IS NOT NULL GROUP BY 1
"""


def letter_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number and fraction of source names for each "h" count."""
    names_df = Workspace(spark, data_dir).read("source_names")
    return letters.letter_count_histogram(names_df, "first_name")


LISTED_LETTERS = ["h", "H", ".", "é", "\U0001f600", "hh", ""]
LISTED_LETTER_TOTALS_SQL = f"""
SELECT letter, count(DISTINCT id) AS n_names, count(id) AS n_total
FROM (SELECT unnest({LISTED_LETTERS}) AS letter)
LEFT JOIN (SELECT id, unnest(regexp_extract_all(first_name, '(?s).')) AS letter FROM source_names)
USING (letter) GROUP BY letter
"""


def count_listed_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching source names and total occurrences for each entry in ``LISTED_LETTERS``."""
    names_df = Workspace(spark, data_dir).read("source_names")
    return letters.listed_letter_totals(names_df, "first_name", LISTED_LETTERS)


CODE_POINT_TOTALS_SQL = """
WITH per_name AS (
  SELECT id, unicode(letter) AS code_point, count(*) AS n
  FROM (SELECT id, unnest(regexp_extract_all(first_name, '(?s).')) AS letter FROM source_names)
  GROUP BY ALL
)
SELECT code_point, sum(n)::BIGINT AS n_total, count(*) AS n_names, max(n) AS max_in_name
FROM per_name GROUP BY code_point
"""


def character_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each code point in the source names to show which characters a target must support."""
    names_df = Workspace(spark, data_dir).read("source_names")
    return letters.character_frequencies(names_df, "first_name").select(
        F.ascii("character").alias("code_point"), "n_total", "n_names", "max_in_name"
    )


LETTER_EVENNESS_SQL = """
WITH counts AS (
  SELECT letter_pos, first_name[letter_pos] AS letter, count(*) AS n,
         sum(count(*)) OVER (PARTITION BY letter_pos) / 52 AS expected
  FROM (SELECT first_name, unnest([1, 2, 3, 4, 5]) AS letter_pos FROM source_names
        WHERE regexp_full_match(first_name, '[a-zA-Z]{5}'))
  GROUP BY 1, 2
)
SELECT letter_pos, sum(n)::BIGINT AS n_names, first(letter ORDER BY n DESC, letter) AS top_letter,
       sum((n - expected) ** 2 / expected) + (52 - count(*)) * max(expected) AS chi_square
FROM counts GROUP BY letter_pos
"""


def seed_uniformity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how uniformly the 52 letters occur at each position of five-letter source names."""
    return letters.letter_uniformity(
        Workspace(spark, data_dir).read("source_names"), "first_name"
    )


MD5_DERIVED_LETTERS_SQL = f"""
SELECT id, string_agg(
  '{expressions.ALPHABET}'[('0x' || md5(concat_ws(':', 42, id, place))[:8])::BIGINT % 52 + 1],
  '' ORDER BY place) AS letters
FROM (SELECT id, unnest([1, 2, 3, 4, 5]) AS place FROM source_names) GROUP BY id
"""


def random_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate five pseudorandom letters per source row, determined only by its id and the seed."""
    names_df = Workspace(spark, data_dir).read("source_names")
    return names_df.select(
        "id", expressions.random_letters("id", length=5, seed=42).alias("letters")
    )

"""Clean raw documents and pack them into training sequences.

Each stage takes ``(spark, docs, sf_dir)``. Its output is written to shared storage and read back
by the next stage, so losing an executor recomputes at most part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.llm.decontamination import drop_contaminated
from rowferry.llm.documents import repartition_small_scan, stored
from rowferry.llm.jaccard import drop_near_duplicates
from rowferry.llm.line_templates import drop_template_lines
from rowferry.llm.packing import pack_documents
from rowferry.llm.quality_rules import drop_low_quality
from rowferry.llm.queries import EOS_TOKEN_ID, tokenizer_path
from rowferry.session import build_session
from rowferry.storage import scratch


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty documents."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated template lines and recompute ``n_chars``. No rows are dropped.

    Each template is kept in its first document. Otherwise a large cluster of near-duplicates would
    lose all its text instead of retaining one complete document.
    """
    cleaned_df = drop_template_lines(docs, keep_first=True, count_as=None)
    return cleaned_df.withColumn("n_chars", F.length("text").cast("bigint"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the smallest id. Rows without an id stay."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap an item of the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and return token id segments with their positions in packed sequences."""
    return pack_documents(docs, tokenizer_path(), EOS_TOKEN_ID).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, retaining only the final output."""
    docs = repartition_small_scan(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    *cleaning_stages, final_stage = (stage for _, stage in STAGES)
    with scratch(spark) as scratch_space:
        for stage in cleaning_stages:
            docs = scratch_space.stage(stage(spark, docs, sf_dir)).read()
        return stored(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline from the command line and write the packed segments to Parquet."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()

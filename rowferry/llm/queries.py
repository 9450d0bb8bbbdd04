"""Queries that run the corpus operators on sample tables. Each takes (spark, data_dir)."""

import os
import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.llm.credentials import CREDENTIAL_PATTERNS, find_credentials
from rowferry.llm.decontamination import find_contamination
from rowferry.llm.documents import repartition_small_scan
from rowferry.llm.jaccard import near_duplicate_groups
from rowferry.llm.language_model import score_texts, train_language_model
from rowferry.llm.line_templates import drop_template_lines
from rowferry.llm.packing import pack_documents
from rowferry.llm.personal_data import find_personal_data, train_detector
from rowferry.llm.personal_data_candidates import CANDIDATE_GENERATORS
from rowferry.llm.personal_data_examples import generate_synthetic_examples
from rowferry.llm.quality_model import score_quality, train_quality_model
from rowferry.llm.quality_rules import evaluate_quality
from rowferry.llm.sentence_spans import remove_repeated_spans
from rowferry.queries.workspace import Workspace

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
QUALITY_SCORE_THRESHOLD = 0.7


def tokenizer_path(directory: str | None = None) -> str:
    """Return the tokenizer path for the packing query. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credential spans, plus per-kind counts and a digest of strong matches."""
    findings = find_credentials(_read_documents(spark, data_dir))
    kinds = [pattern.kind for pattern in CREDENTIAL_PATTERNS]
    return _span_report(
        findings,
        counted=[pattern.kind for pattern in CREDENTIAL_PATTERNS if pattern.strong],
        is_base=lambda span: span["strong"],
        order=lambda span: F.struct(span["start"], _span_kind_rank(span, kinds)),
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model with a quarter of the documents held out, then score all documents."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(2, of=4)
    model = train_quality_model(
        docs, Workspace(spark, data_dir).read("labels").filter(~held_out)
    )
    predicted = (F.col("score") >= QUALITY_SCORE_THRESHOLD).cast("int")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, plus per-kind counts and a digest of ``certain`` matches."""
    detector = train_detector(generate_synthetic_examples(spark))
    kinds = [generator.kind for generator in CANDIDATE_GENERATORS]
    return _span_report(
        find_personal_data(_read_documents(spark, data_dir), detector),
        counted=[
            generator.kind for generator in CANDIDATE_GENERATORS if generator.rule
        ],
        is_base=lambda span: span["certain"],
        order=lambda span: F.struct(_span_kind_rank(span, kinds), span["start"]),
    )


_LOWERED_SQL = (
    f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)
_WORDS_SQL = rf"regexp_extract_all(coalesce({_LOWERED_SQL}, ''), '[^\x20\x09-\x0D]+')"
NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE shingles AS (
  SELECT doc_id, unnest(list_distinct([
    concat_ws(' ', w[n], w[n + 1], w[n + 2], w[n + 3], w[n + 4])
    FOR n IN range(1, greatest(len(w) - 4, least(len(w), 1)) + 1)
  ])) AS shingle
  FROM (SELECT doc_id, {_WORDS_SQL} AS w FROM documents)
),
sizes AS (
  SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
),
links AS (
  SELECT one, other, shared = a.n AND shared = b.n AS is_equal
  FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
  JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
  WHERE 100 * shared >= 75 * (a.n + b.n - shared)
),
reach(doc_id, reached) AS (
  SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id,
       coalesce((SELECT min(other) FROM links WHERE one = doc_id AND is_equal), doc_id) AS class_id
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n
"""


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with its group of near duplicates."""
    return near_duplicate_groups(_read_documents(spark, data_dir))


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed sequences and its token id checksum."""
    chunks = pack_documents(
        _read_documents(spark, data_dir), tokenizer_path(), EOS_TOKEN_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages across the corpus, keeping the first occurrence of each."""
    cleaned = remove_repeated_spans(_read_documents(spark, data_dir))
    return cleaned.select("doc_id", "n_removed_chars", "text")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that match a recurring template from each document."""
    cleaned = drop_template_lines(_read_documents(spark, data_dir))
    return cleaned.select("doc_id", "n_dropped_lines", "text")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, a flag for short or repetitive text, and rule results."""
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit(["too_short", "repeated_phrases"])
    )
    return evaluate_quality(_read_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model with a tenth of the documents held out, then score all documents."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(0, of=10)
    model = train_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items that each document overlaps."""
    benchmark = Workspace(spark, data_dir).read("benchmark")
    findings = find_contamination(_read_documents(spark, data_dir), benchmark)
    formatted_overlaps = F.transform(
        "overlaps", lambda o: F.concat_ws(":", o["item_id"], o["start"], o["end"])
    )
    return findings.select(
        "doc_id",
        "contaminated",
        F.size("overlaps").cast("bigint").alias("n_items"),
        F.array_join(formatted_overlaps, ",").alias("overlaps"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(Workspace(spark, data_dir).read("documents"))


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``crc32(doc_id) % of`` equals ``fold``. Rows with a null id are in every fold."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % of == fold, F.lit(True))


def _span_kind_rank(span: Column, kinds: Sequence[str]) -> Column:
    return F.array_position(F.lit(kinds), span["kind"])


def _span_report(
    findings: DataFrame,
    counted: Sequence[str],
    is_base: Callable[[Column], Column],
    order: Callable[[Column], Column],
) -> DataFrame:
    """Return per-kind counts and a SHA-256 of the base spans, and all spans as ``kind:start:end``."""

    def build_sort_entry(span: Column) -> Column:
        formatted = F.concat_ws(":", span["kind"], span["start"], span["end"])
        return F.struct(order(span).alias("order"), formatted.alias("spelled"))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(spans, build_sort_entry))["spelled"], ","
        )

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    base_spans = F.filter("spans", is_base)
    return findings.select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in counted),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )

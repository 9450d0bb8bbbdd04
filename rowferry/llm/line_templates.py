"""Remove boilerplate lines by mining line templates with a fixed-depth parse tree.

Each line is routed to a leaf by its token count and leading tokens. Within a leaf, a token that is
rare at its position is treated as a variable field, and the remaining tokens form the line's
template. Only built-in Spark functions, aggregations and joins are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.columns import optimizer_barrier
from rowferry.llm.documents import (
    DOC_KEY_COLUMNS,
    keyed,
    let,
    stored,
    join_findings_to_docs,
    split_words,
)
from rowferry.storage import ScratchFolder, scratch


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Parse tree settings and thresholds for classifying a template as boilerplate.

    The first ``depth`` tokens determine the leaf; tokens with digits are masked as wildcards up
    front. ``similarity`` is the minimum fraction of a line's tokens that must be constant. A
    template is boilerplate if it occurs in at least ``min_texts`` distinct texts, so exact
    duplicates count once and are left to document deduplication. Lines with fewer than
    ``min_tokens`` tokens (by default, only blank lines) are always kept.

    Lines of up to ``short_tokens`` tokens are prone to false matches, so all their tokens must
    match. Masking is skipped if every token would become a wildcard: ``Page 3`` matches
    ``Page 4``, but ``3`` matches only ``3``.
    """

    depth: int = 3
    similarity: float = 0.7
    min_tokens: int = 1
    min_texts: int = 10
    short_tokens: int = 2


def drop_template_lines(
    docs: DataFrame,
    config: TemplateTreeConfig = TemplateTreeConfig(),
    keep_first: bool = False,
    count_as: str | None = "n_dropped_lines",
) -> DataFrame:
    """Remove boilerplate lines from each row's ``text`` and count them in column ``count_as``.

    With ``keep_first``, a template is kept in the first document that contains it, ordered by id
    and then by text hash. Lines are split on ``\\n``, and retained lines are unchanged. A null text
    stays null, and a text with all its lines removed becomes empty. Duplicate rows count as one
    document. Other columns pass through; an existing ``count_as`` column is overwritten.
    """
    with scratch(docs.sparkSession) as scratch_dir:
        lines = scratch_dir.stage(
            _lines_in_frequent_leaves(docs, config, scratch_dir)
        ).read()
        templates = scratch_dir.stage(
            _extract_templates(lines, config, scratch_dir)
        ).read()
        occurrences = lines.join(templates, "shape")
        frequent_templates = (
            occurrences.groupBy("template", "text_hash")
            .agg(F.min("doc_order").alias("doc_order"))
            .groupBy("template")
            .agg(
                F.count("*").alias("n"),
                F.min(F.struct(*DOC_KEY_COLUMNS)).alias("first"),
            )
            .filter(F.col("n") >= config.min_texts)
        )
        lines_to_drop = occurrences.join(
            scratch_dir.stage(frequent_templates).read(), "template"
        )
        if keep_first:
            lines_to_drop = lines_to_drop.filter(
                F.struct(*DOC_KEY_COLUMNS) != F.col("first")
            )
        dropped_by_doc = stored(
            lines_to_drop.groupBy(*DOC_KEY_COLUMNS).agg(
                F.collect_set("line_no").alias("dropped")
            )
        )
    text = F.col("doc.text")
    line_numbers = F.col("dropped")
    cleaned_text = F.when(line_numbers.isNull(), text).otherwise(
        _remove_lines(text, line_numbers)
    )
    cleaned_doc = F.col("doc").withField("text", cleaned_text)
    if count_as:
        n_dropped = F.coalesce(F.array_size(line_numbers), F.lit(0)).cast("bigint")
        cleaned_doc = cleaned_doc.withField(count_as, n_dropped)
    return (
        join_findings_to_docs(docs, dropped_by_doc)
        .select(cleaned_doc.alias("doc"))
        .select("doc.*")
    )


def _has_digit(token: Column) -> Column:
    return token.rlike("[0-9]")


def _mask_tokens(tokens: Column) -> Column:
    return F.transform(
        tokens, lambda token: F.when(_has_digit(token), "<*>").otherwise(token)
    )


def _template_tokens(tokens: Column, config: TemplateTreeConfig) -> Column:
    """Mask tokens with digits, unless the line is short and would contain only wildcards."""
    is_short = F.size(tokens) <= config.short_tokens
    return F.when(is_short & F.forall(tokens, _has_digit), tokens).otherwise(
        _mask_tokens(tokens)
    )


def _lines_in_frequent_leaves(
    docs: DataFrame, config: TemplateTreeConfig, scratch_dir: ScratchFolder
) -> DataFrame:
    """Return tokenized lines, pruning leaves too small for a frequent template (most leaves)."""

    def compute_leaf_key(tokens: Column) -> Column:
        path_hash = F.xxhash64(
            F.size(tokens), _mask_tokens(F.slice(tokens, 1, config.depth))
        )
        return F.when(F.size(tokens) >= max(config.min_tokens, 1), path_hash)

    tokens = split_words(F.col("line"))
    lines = (
        keyed(docs)
        .select(
            *DOC_KEY_COLUMNS,
            F.posexplode(F.split("text", "\n")).alias("line_no", "line")
        )
        .withColumn("leaf", optimizer_barrier(let(tokens, compute_leaf_key)))
        .filter(F.col("leaf").isNotNull())
    )
    frequent_leaves = (
        lines.groupBy("leaf")
        .count()
        .filter(F.col("count") >= config.min_texts)
        .select("leaf")
    )
    masked_tokens = let(
        tokens, lambda line_tokens: _template_tokens(line_tokens, config)
    )
    return (
        lines.join(scratch_dir.stage(frequent_leaves).read(), "leaf")
        .select(*DOC_KEY_COLUMNS, "line_no", "leaf", masked_tokens.alias("tokens"))
        .withColumns(
            {"shape": F.xxhash64("tokens"), "line_id": F.monotonically_increasing_id()}
        )
    )


def _extract_templates(
    lines: DataFrame, config: TemplateTreeConfig, scratch_dir: ScratchFolder
) -> DataFrame:
    """Hash the constant tokens of each distinct line (``shape``) that has enough of them."""
    # Shuffle the tokens of only one representative line per shape.
    shapes = (
        lines.groupBy("shape")
        .agg(
            F.count_distinct("text_hash").alias("n_texts"),
            F.min("line_id").alias("line_id"),
        )
        .join(lines.select("line_id", "leaf", "tokens"), "line_id")
    )
    field_hashes = F.transform(
        "tokens", lambda token, position: F.xxhash64("leaf", position, token)
    )
    n_tokens = F.size("tokens")
    min_constants = F.ceil(n_tokens * F.lit(config.similarity).cast("decimal(9,8)"))
    fields = shapes.select(
        "shape",
        F.when(n_tokens <= config.short_tokens, n_tokens)
        .otherwise(min_constants)
        .alias("needed"),
        "n_texts",
        F.explode(field_hashes).alias("field"),
    )
    support = fields.groupBy("field").agg(F.sum("n_texts").alias("support"))
    frequent_fields = scratch_dir.stage(
        support.filter(F.col("support") >= config.min_texts)
    ).read()
    ranked = (
        fields.join(frequent_fields, "field")
        .groupBy("shape", "needed")
        .agg(
            F.sort_array(F.collect_list(F.struct("support", "field")), asc=False).alias(
                "fields"
            )
        )
        .filter(F.size("fields") >= F.col("needed"))
    )
    # A common value of a variable field is also frequent, but has far less support than constants.
    baseline_support = F.element_at("fields", F.col("needed").cast("int"))["support"]
    constants = F.filter(
        "fields", lambda field: 2 * field["support"] > baseline_support
    )["field"]
    return ranked.select("shape", F.xxhash64(F.sort_array(constants)).alias("template"))


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def concat_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.concat_ws(
            "\n", F.transform(remaining_indices, lambda index: lines[index])
        )

    return let(F.split(text, "\n"), concat_remaining_lines)

"""Score texts with a log-bilinear language model trained on the whole corpus.

Tokens are ASCII-lowercased words, plus one end-of-text token per text. The network predicts a
token's *symbol* (word class): the most frequent tokens have dedicated symbols, and the rest share
one per frequency band. Within a symbol, probability is proportional to smoothed token count, so
the probabilities of all known tokens and the unknown token sum to 1 in every context.
"""

import copy
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.batches import register_pickle_by_value
from rowferry.llm.documents import (
    Columns,
    split_batches,
    select_id_and_text,
    map_partitions,
    map_text_batches,
    stored,
)
from rowferry.llm.log_bilinear import LogBilinear
from rowferry.llm.words import (
    Words,
    lengths_to_bounds,
    hash_strings,
    pack_binary,
    positions_in_group,
    group_sums,
    unpack_binary,
)
from rowferry.sources.memory import from_rows
from rowferry.storage import scratch

# Here ``text`` holds packed symbol ids, with a 0 placeholder for each token in ``rare``.
_ENCODED_SCHEMA = (
    "doc_id bigint, draw bigint, text binary, n_tokens bigint, n_common bigint, log_counts double,"
    " rare array<bigint>"
)
_TRAINING_EXAMPLE_SCHEMA = "row bigint, draw bigint, text binary"
_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, log_lift double"
)
_SYMBOL_DTYPE = np.dtype(np.int32)
# `monotonically_increasing_id` stores the partition id above this many low-order bits.
_ROW_BITS = 33


@dataclass(frozen=True)
class TrainingConfig:
    """Model architecture and training hyperparameters.

    Texts are split into ``rounds`` shards. In each round, every task trains on its partition of one
    shard and the weights are averaged across tasks, so every token is trained on once. Counts and
    symbols are broadcast for at most ``max_broadcast`` common tokens; the rest are looked up with
    a join, which produces the same model and scores.
    """

    own_symbols: int = 1000
    context: int = 2
    dimensions: int = 16
    n_noise: int = 16
    step_tokens: int = 2048
    rate: float = 0.2
    rounds: int = 3
    smoothing: float = 0.1
    max_broadcast: int = 2**20


@dataclass(frozen=True)
class LanguageModel:
    """A trained network, with the total and distinct token counts of its training corpus.

    ``common`` maps token hashes to ``count`` and ``symbol``; ``rare`` covers the remaining tokens.
    """

    network: LogBilinear
    common: Broadcast
    rare: DataFrame
    n_tokens: int
    n_distinct: int
    smoothing: float


def train_language_model(
    docs: DataFrame, training: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Build the vocabulary and train the network on all tokens in ``docs``.

    Duplicate rows are included, and a null text is a single end-of-text token. A model trained on
    empty input assigns probability 1 to the unknown token.
    """
    texts = select_id_and_text(docs)
    batch_counts = map_text_batches(texts, _count_tokens, "token bigint, count bigint")
    counts = stored(batch_counts.groupBy("token").agg(F.sum("count").alias("count")))
    band = _frequency_band()
    totals = counts.groupBy(band).agg(
        F.count("*").alias("distinct"), F.sum("count").alias("all")
    )
    bands = totals.toArrow().to_pandas().sort_values("band", ascending=False)
    n_tokens = int(bands["all"].sum())
    n_distinct = int(bands["distinct"].sum())
    # Tokens seen once are always rare, so the network learns where unknown tokens tend to occur.
    bands_over_limit = bands["band"][
        bands["distinct"].cumsum() > training.max_broadcast
    ]
    is_common = band > int(max(bands_over_limit, default=1))
    vocabulary, symbol_counts = _assign_symbols(counts, bands, training)
    common = vocabulary.where(is_common).toArrow().to_pandas().set_index("token")
    common_bc = docs.sparkSession.sparkContext.broadcast(common)
    rare = vocabulary.where(~is_common)

    total = n_tokens + training.smoothing * (n_distinct + 1)
    prior = np.append(total - symbol_counts.sum(), symbol_counts) / total
    network = LogBilinear(prior, training.context, training.dimensions)
    with scratch(docs.sparkSession) as scratch_dir:
        encoded = scratch_dir.stage(
            _encode_texts(texts, common_bc, training.smoothing)
        ).read()
        enriched = _with_rare_tokens(encoded, rare, training.smoothing)
        examples = scratch_dir.stage(
            map_text_batches(
                enriched, _build_training_examples, _TRAINING_EXAMPLE_SCHEMA
            )
        ).read()
        # Train in input order, regardless of how the join repartitioned the rows.
        partition_id = F.shiftright("row", _ROW_BITS).cast("int")
        n_partitions = (examples.agg(F.max(partition_id)).first()[0] or 0) + 1
        for round_index in range(training.rounds):
            shard = examples.where(
                F.pmod("draw", F.lit(training.rounds)) == round_index
            )
            sorted_shard = shard.repartitionById(
                n_partitions, partition_id
            ).sortWithinPartitions("row")
            network = _train_round(network, sorted_shard, training)
    return LanguageModel(
        network, common_bc, rare, n_tokens, n_distinct, training.smoothing
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``unigram_score`` and ``score`` for each row.

    Known tokens are those in the training corpus. Both scores are log10 probabilities of the whole
    text: ``unigram_score`` uses only smoothed counts, and ``score`` uses the full model. A null or
    empty text is a single end-of-text token. Rows are scored independently, regardless of id.
    """
    encoded = stored(
        _encode_texts(select_id_and_text(docs), model.common, model.smoothing)
    )
    enriched = _with_rare_tokens(encoded, model.rare, model.smoothing)
    log_total = float(
        np.log10(model.n_tokens + model.smoothing * (model.n_distinct + 1))
    )
    unigram_score = F.col("log_counts") - F.col("n_tokens") * log_total
    return map_text_batches(
        enriched, partial(_score_batch, model.network), _SCORE_SCHEMA
    ).select(
        "doc_id",
        "n_tokens",
        "n_known",
        unigram_score.alias("unigram_score"),
        (unigram_score + F.col("log_lift")).alias("score"),
    )


def _frequency_band() -> Column:
    return F.length(F.bin("count")).alias("band")


def _assign_symbols(
    counts: DataFrame, bands: pd.DataFrame, training: TrainingConfig
) -> tuple[DataFrame, np.ndarray]:
    """Return the vocabulary with a ``symbol`` column, and the smoothed counts of symbols 1 and up.

    Symbol 0 is reserved for unknown tokens and tokens seen only once.
    """
    ranked = counts.where(F.col("count") > 1).orderBy(F.desc("count"), F.desc("token"))
    top_tokens = (
        ranked.limit(training.own_symbols)
        .select("*", _frequency_band())
        .toArrow()
        .to_pandas()
    )
    top_totals = top_tokens.groupby("band")["count"].agg(distinct="size", all="sum")
    remaining = (
        bands.set_index("band")
        .sub(top_totals, fill_value=0)
        .sort_index(ascending=False)
    )
    remaining = remaining[(remaining.index > 1) & (remaining["distinct"] > 0)]

    def build_symbol_lookup(
        join_key: str, values: list[int], first_symbol: int
    ) -> DataFrame:
        rows = list(enumerate(values, first_symbol))
        schema = f"of_{join_key} int, {join_key} bigint"
        return F.broadcast(from_rows(counts.sparkSession, rows, schema))

    vocabulary = (
        counts.select("*", _frequency_band())
        .join(
            build_symbol_lookup("token", top_tokens["token"].tolist(), 1),
            "token",
            "left",
        )
        .join(
            build_symbol_lookup("band", remaining.index.tolist(), 1 + len(top_tokens)),
            "band",
            "left",
        )
        .select(
            "token",
            "count",
            F.coalesce("of_token", "of_band", F.lit(0)).alias("symbol"),
        )
    )
    band_counts = remaining["all"] + training.smoothing * remaining["distinct"]
    return vocabulary, np.append(top_tokens["count"] + training.smoothing, band_counts)


def _encode_texts(texts: DataFrame, common: Broadcast, smoothing: float) -> DataFrame:
    hashed = texts.withColumn("draw", F.xxhash64("doc_id", "text"))
    encoded = map_text_batches(
        hashed, partial(_encode_batch, common, smoothing), _ENCODED_SCHEMA
    )
    return encoded.withColumn("row", F.monotonically_increasing_id())


def _with_rare_tokens(
    encoded: DataFrame, rare: DataFrame, smoothing: float
) -> DataFrame:
    """Join in the counts of tokens that were not broadcast, and add their symbols as ``fetched``."""
    smoothed_count = F.coalesce("count", F.lit(0)) + smoothing
    indexed_symbol = F.struct("place", F.coalesce("symbol", F.lit(0)).alias("symbol"))
    rare_stats = (
        encoded.select("row", F.posexplode("rare").alias("place", "token"))
        .join(rare, "token", "left")
        .groupBy("row")
        .agg(
            F.count("count").alias("n_rare"),
            F.sum(F.log10(smoothed_count)).alias("log_rare"),
            F.sort_array(F.collect_list(indexed_symbol))["symbol"].alias("fetched"),
        )
    )
    return encoded.join(rare_stats, "row", "left").select(
        *("row", "doc_id", "draw", "text", "fetched", "n_tokens"),
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        (F.col("log_counts") + F.coalesce("log_rare", F.lit(0.0))).alias("log_counts"),
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashed vocabulary, each token's vocabulary index, and each text's bounds."""
    words = Words(pc.ascii_lower(texts))
    # Words are never empty, so the empty string is safe to use as the end-of-text token.
    vocabulary = pa.concat_arrays(
        [words.vocabulary, pa.array([""], words.vocabulary.type)]
    )
    codes = np.insert(words.codes, words.bounds[1:], len(words.vocabulary))
    bounds = words.bounds + np.arange(len(words.bounds))
    return hash_strings(vocabulary).view(np.int64), codes, bounds


def _count_tokens(batch: pa.RecordBatch) -> Iterator[Columns]:
    vocabulary, codes, _ = _tokenize(batch["text"])
    yield vocabulary, np.bincount(codes)


def _encode_batch(
    common: Broadcast, smoothing: float, batch: pa.RecordBatch
) -> Iterator[Columns]:
    vocabulary, codes, bounds = _tokenize(batch["text"])
    token_lookup = common.value.reindex(vocabulary, fill_value=0)
    symbols = token_lookup["symbol"].to_numpy(_SYMBOL_DTYPE)[codes]
    is_rare = symbols == 0
    log_counts = (
        np.log10(token_lookup["count"].to_numpy() + smoothing)[codes] * ~is_rare
    )
    yield (
        batch["doc_id"],
        batch["draw"],
        pack_binary(symbols, bounds),
        np.diff(bounds),
        group_sums(~is_rare, bounds),
        group_sums(log_counts, bounds),
        pa.ListArray.from_arrays(
            lengths_to_bounds(is_rare)[bounds], vocabulary[codes[is_rare]]
        ),
    )


def _unpack_symbols(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the symbols of the encoded texts, and each text's bounds."""
    lengths = pc.binary_length(batch["text"]).to_numpy() // _SYMBOL_DTYPE.itemsize
    return unpack_binary(batch["text"], _SYMBOL_DTYPE), lengths_to_bounds(lengths)


def _unpack_symbols_with_rare(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Like `_unpack_symbols`, but fill the rare-token placeholders from ``fetched``."""
    symbols, bounds = _unpack_symbols(batch)
    symbols = symbols.copy()
    symbols[symbols == 0] = batch["fetched"].flatten().to_numpy()
    return symbols, bounds


def _build_training_examples(batch: pa.RecordBatch) -> Iterator[Columns]:
    yield batch["row"], batch["draw"], pack_binary(*_unpack_symbols_with_rare(batch))


def _build_contexts(
    symbols: np.ndarray, bounds: np.ndarray, network: LogBilinear
) -> np.ndarray:
    positions = positions_in_group(np.diff(bounds))
    lags = range(1, network.context + 1)
    return np.column_stack(
        [
            np.where(positions < lag, network.start, np.roll(symbols, lag))
            for lag in lags
        ]
    )


def _train_round(
    network: LogBilinear, texts: DataFrame, training: TrainingConfig
) -> LogBilinear:
    replica_schema = "place bigint, n_tokens bigint, weights double, squares double"
    replicas = map_partitions(
        texts, partial(_train_partition, network, training), replica_schema
    )
    weighted_means = [
        (F.sum(F.col(name) * F.col("n_tokens")) / F.sum("n_tokens"))
        .cast("float")
        .alias(name)
        for name in ("weights", "squares")
    ]
    averaged = replicas.groupBy("place").agg(*weighted_means).toArrow().sort_by("place")
    merged = copy.copy(network)
    if len(averaged):
        merged.weights = averaged["weights"].to_numpy()
        merged.squares = averaged["squares"].to_numpy()
    return merged


def _train_partition(
    network: LogBilinear, training: TrainingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    network, n_tokens = copy.deepcopy(network), 0
    for batch in split_batches(batches):
        symbols, bounds = _unpack_symbols(batch)
        contexts = _build_contexts(symbols, bounds, network)
        # Derive the seed from the batch so that task retries are deterministic.
        rng = np.random.default_rng([len(bounds), len(symbols)])
        order = rng.permutation(len(symbols))
        for minibatch in np.array_split(order, -(-len(order) // training.step_tokens)):
            minibatch_contexts = contexts.take(minibatch, axis=0)
            network.learn(
                minibatch_contexts,
                symbols[minibatch],
                training.n_noise,
                training.rate,
                rng,
            )
        n_tokens += len(symbols)
    if n_tokens:
        indices = np.arange(len(network.weights))
        yield indices, np.full(len(indices), n_tokens), network.weights, network.squares


def _score_batch(network: LogBilinear, batch: pa.RecordBatch) -> Iterator[Columns]:
    symbols, bounds = _unpack_symbols_with_rare(batch)
    log_lift = network.log_lift(
        _build_contexts(symbols, bounds, network), symbols
    ) / np.log(10)
    doc_stats = batch.select(["doc_id", "n_tokens", "n_known", "log_counts"])
    yield *doc_stats.columns, group_sums(log_lift, bounds)


register_pickle_by_value(__name__)

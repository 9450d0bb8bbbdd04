"""Exact Jaccard similarity self-join on word n-grams using vertical partitioning.

`shared_ngrams` orders all n-grams globally by ascending frequency. The ordering is partitioned into
fragments, one per frequency band. A pair's overlap is computed per fragment and then summed. Prefix
filtering prunes pairs whose first shared n-gram comes too late to reach the threshold, and
documents with identical n-gram sets are collapsed into one equivalence class.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.llm.components import connected_components
from rowferry.llm.documents import stored, text_or_empty
from rowferry.llm.shared_ngrams import shared_ngrams
from rowferry.storage import ScratchFolder, scratch

_SKETCH_WORDS = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if the Jaccard similarity of their ``n``-gram sets is at least ``percent``.

    ASCII letters are lowercased first. A text with fewer than ``n`` words is a single n-gram, and a
    text with no words never matches. The other fields only limit the work per task:
    ``fragment_size`` is the number of n-grams per fragment, and ``tile_size`` is the number of
    documents on each side of a comparison tile.
    """

    n: int = 5
    percent: int = 75
    fragment_size: int = 2_500_000
    tile_size: int = 1000


class JaccardJoinResult(NamedTuple):
    """Equivalence classes and matching pairs returned by `jaccard_join`.

    ``members``: ``doc_id``, ``n_shingles`` and ``class_id``, the smallest ID with an identical set.
    ``pairs``: each pair of matching classes, ``low`` and ``high``, with ``overlap`` and ``jaccard``.
    """

    members: DataFrame
    pairs: DataFrame


def jaccard_join(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> JaccardJoinResult:
    """Find all matching pairs. IDs and edge cases are handled as in `near_duplicate_groups`.

    A group of m distinct but similar texts produces O(m^2) pairs; use `near_duplicate_groups` if
    you only need the groups.
    """
    with scratch(docs.sparkSession) as scratch_folder:
        join = _SimilarityJoin(docs, similarity, scratch_folder, merge_twins=False)
        pairs = join.links_across(join.postings.withColumn("group", F.col("id")))
        return JaccardJoinResult(
            stored(join.members.select("doc_id", "n_shingles", "class_id")),
            stored(pairs),
        )


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``class_id`` for each ``doc_id``.

    ``component_id`` is the smallest ID in the document's connected component, and ``class_id`` is
    the smallest ID with an identical n-gram set; either can be the document's own ID. The result
    equals the transitive closure of all matches, but pairs within an existing group are skipped, so
    the cost of a near-duplicate group is roughly linear in its size.

    Rows with the same ID form one document with the union of their n-grams. Rows with a null ID are
    excluded. Null and empty texts have no n-grams and form singleton groups.
    """
    with scratch(docs.sparkSession) as scratch_folder:
        join = _SimilarityJoin(docs, similarity, scratch_folder, merge_twins=True)
        components = connected_components(
            scratch_folder.stage(join.links_to_centres()).read(), scratch_folder
        )
        cross_edges = scratch_folder.stage(
            join.links_across(_with_group_id(join.postings, components, "id"))
        ).read()
        if not cross_edges.isEmpty():
            components = connected_components(
                components.union(cross_edges.select("high", "low")), scratch_folder
            )
        roots = components.select("low", "low").distinct()
        members = _with_group_id(join.members, components.union(roots), "if_unlinked")
        component_id = F.col("group").alias("component_id")
        return stored(members.select("doc_id", "n_shingles", component_id, "class_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate to one row per group from `near_duplicate_groups`, preserving all columns.

    The row with the smallest ID is kept, with ties broken by ascending text. Rows with a null ID
    are always kept.
    """
    groups = near_duplicate_groups(docs, similarity)
    duplicate_ids = stored(
        groups.filter(F.col("doc_id") != F.col("component_id")).select("doc_id")
    )
    packed_docs = docs.select(
        "doc_id", F.struct("*").alias("doc"), text_or_empty().alias("text")
    )
    ids_are_unique = groups.count() == docs.filter(F.col("doc_id").isNotNull()).count()
    if ids_are_unique:
        return packed_docs.join(duplicate_ids, "doc_id", "left_anti").select("doc.*")
    # Aggregate before the join so that the rows of a skewed ID do not all land in one task.
    deduped = packed_docs.groupBy("doc_id").agg(F.min_by("doc", "text").alias("doc"))
    deduped = deduped.filter(F.col("doc_id").isNotNull()).join(
        duplicate_ids, "doc_id", "left_anti"
    )
    return deduped.select("doc.*").union(docs.filter(F.col("doc_id").isNull()))


def _with_group_id(
    df: DataFrame, components: DataFrame, fallback_column: str
) -> DataFrame:
    """Add ``group``: the component root for the row's ``id``, or ``fallback_column`` if none."""
    id_to_group = components.toDF("id", "group")
    return df.join(id_to_group, "id", "left").withColumn(
        "group", F.coalesce("group", fallback_column)
    )


class _SimilarityJoin:
    """Groups candidate documents into equivalence classes and finds matching pairs of classes.

    Documents in a class have identical n-gram sets. With ``merge_twins``, a class instead contains
    all documents with the same set size and bundles. These differ only in n-grams that no other
    document has, so they match the same other documents.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig,
        scratch_folder: ScratchFolder,
        merge_twins: bool,
    ):
        if not 0 < similarity.percent <= 100:
            raise ValueError("percent must be above 0 and at most 100")
        self.similarity = similarity
        self.space = scratch_folder
        profiles = self._staged(
            shared_ngrams(docs, similarity.n, similarity.fragment_size, scratch_folder)
        )
        size = F.col("n_shingles")
        n_shared = F.get("bundles", 0)["remaining"]
        # A document with a unique n-gram cannot have the same set as any other document.
        singleton_id = F.when(n_shared < size, F.col("doc_id"))
        class_key = (
            F.col("bundles") if merge_twins else F.struct(singleton_id, "bundles")
        )
        set_hash = F.struct(
            F.xxhash64(class_key).alias("a"), F.xxhash64(size, class_key).alias("b")
        )
        is_candidate = F.coalesce(self._in_prefix(n_shared, size), F.lit(False))
        candidates = profiles.filter(is_candidate).withColumn("set_hash", set_hash)
        classes = candidates.groupBy("set_hash").agg(
            F.min("doc_id").alias("id"),
            F.first(size).alias("size"),
            F.first("bundles").alias("bundles"),
        )
        self.classes = self._staged(
            classes.withColumn("sketch", _sketch(F.col("bundles")))
        )
        fallback_group_id = F.when(
            self._links(n_shared, 2 * size), F.col("id")
        ).otherwise(F.col("doc_id"))
        self.members = (
            candidates.join(self.classes.select("set_hash", "id"), "set_hash")
            .select(
                "doc_id", size, "id", F.coalesce(singleton_id, "id"), fallback_group_id
            )
            .union(
                profiles.filter(~is_candidate).select("doc_id", size, *["doc_id"] * 3)
            )
            .toDF("doc_id", "n_shingles", "id", "class_id", "if_unlinked")
        )
        self.postings = self._staged(self._prefix_postings())

    def links_to_centres(self) -> DataFrame:
        """Compare each bundle's classes to its centre, which has the largest remaining fraction."""
        posting = F.struct("id", "size", "remaining")
        return self._verified(
            self.postings.select(posting.alias("a"), F.col("centre").alias("b"))
        )

    def links_across(self, postings: DataFrame) -> DataFrame:
        """Find matches between classes that share a bundle but belong to different groups.

        Every such pair has a posting outside the bundle's largest group. Those postings are
        compared with all postings of the bundle in size-bounded tiles, and pairs are pruned if
        their sketches rule out a match.
        """
        group_sizes = postings.groupBy("bundle", "group").count()
        tile_grids = group_sizes.groupBy("bundle").agg(
            F.max(F.struct("count", "group"))["group"].alias("largest"),
            self._n_tiles(F.sum("count") - F.max("count")).alias("n_rows"),
            self._n_tiles(F.sum("count")).alias("n_columns"),
        )
        grid_postings = self._staged(
            postings.join(self._staged(tile_grids.filter("n_rows > 0")), "bundle")
        )
        grid_postings = grid_postings.withColumn(
            "is_outsider", F.col("group") != F.col("largest")
        )
        left = _replicate_across_tiles(
            grid_postings.filter("is_outsider"), "a", "row", "column"
        )
        a, b = F.col("a"), F.col("b")
        return self._verified(
            left.join(
                _replicate_across_tiles(grid_postings, "b", "column", "row"),
                ["bundle", "row", "column"],
            )
            .filter((a["group"] < b["group"]) | ~b["is_outsider"])
            .filter(
                self._links(
                    _overlap_upper_bound(a["sketch"], b["sketch"]),
                    a["size"] + b["size"],
                )
            )
        )

    def _prefix_postings(self) -> DataFrame:
        """Return a posting for each bundle in each class's prefix, with the bundle's ``centre``.

        A posting is pruned if its class could not reach the threshold even with the bundle's
        smallest class. This avoids comparing the many pages that share a long template but have too
        much unique content to match.
        """
        size = F.col("size")
        remaining = F.col("remaining")
        prefix = F.filter(
            "bundles", lambda bundle: self._in_prefix(bundle["remaining"], size)
        )
        postings = self.classes.select("id", size, "sketch", F.inline(prefix))
        centre = F.min_by(
            F.struct("id", size, remaining), F.struct(size / remaining, "id")
        )
        bundle_stats = postings.groupBy("bundle").agg(
            centre.alias("centre"),
            F.min(size).alias("smallest"),
            F.count("*").alias("n_holders"),
        )
        return (
            postings.join(self._staged(bundle_stats.filter("n_holders > 1")), "bundle")
            .filter(self._links(remaining, size + F.col("smallest")))
            .select("bundle", "id", size, remaining, "sketch", "centre")
        )

    def _verified(self, posting_pairs: DataFrame) -> DataFrame:
        """Return the verified matches among postings ``a`` and ``b`` that share a bundle."""
        a = F.col("a")
        b = F.col("b")
        size_sum = F.col("sizes")
        # Positional filter: the n-grams remaining at the first shared bundle bound the overlap.
        max_overlap = F.least(a["remaining"], b["remaining"])
        candidates = (
            posting_pairs.withColumn("sizes", a["size"] + b["size"])
            .filter((a["id"] != b["id"]) & self._links(max_overlap, size_sum))
            .select(F.least(a["id"], b["id"]), F.greatest(a["id"], b["id"]), "sizes")
            .toDF("low", "high", "sizes")
            .distinct()
        )
        shared_weights = F.map_zip_with(
            "of_low", "of_high", lambda _, x, y: F.when(x == y, x).otherwise(0)
        )
        partial_overlap = F.aggregate(
            F.map_values(shared_weights),
            F.lit(0).cast("bigint"),
            lambda acc, x: acc + x,
        )
        overlap = F.col("overlap")
        return (
            candidates.join(self._segments("low"), "low")
            .join(self._segments("high"), ["high", "band"])
            .groupBy("low", "high", "sizes")
            .agg(F.sum(partial_overlap).alias("overlap"))
            .filter(self._links(overlap, size_sum))
            .select(
                "low",
                "high",
                overlap,
                (overlap / (size_sum - overlap)).alias("jaccard"),
            )
        )

    def _segments(self, side: str) -> DataFrame:
        """Explode each class into one row per fragment, with a map from bundle to weight."""
        band = F.explode(F.array_distinct("bundles.band")).alias("band")
        band_bundles = F.filter(
            "bundles", lambda bundle: bundle["band"] == F.col("band")
        )
        weights = F.map_from_arrays(band_bundles["bundle"], band_bundles["weight"])
        exploded = self.classes.select("id", "bundles", band)
        return exploded.select(
            F.col("id").alias(side), "band", weights.alias(f"of_{side}")
        )

    def _links(self, overlap: Column, size_sum: Column) -> Column:
        return 100 * overlap >= self.similarity.percent * (size_sum - overlap)

    def _in_prefix(self, remaining: Column, size: Column) -> Column:
        return 100 * remaining >= self.similarity.percent * size

    def _n_tiles(self, n_postings: Column) -> Column:
        return F.ceil(n_postings / self.similarity.tile_size)

    def _staged(self, df: DataFrame) -> DataFrame:
        return self.space.stage(df).read()


def _sketch(bundles: Column) -> Column:
    """Return the total weight and a bitmap in which each bundle flips at most ``weight`` bits."""

    def flip_bits(acc: Column, bundle: Column) -> Column:
        n_zeros = (64 - F.least(bundle["weight"], F.lit(64))).cast("int")
        mask = F.call_function("shiftrightunsigned", F.lit(-1).cast("bigint"), n_zeros)
        return acc.bitwiseXOR(
            F.call_function("shiftleft", mask, F.hash(bundle["bundle"]))
        )

    def build_word(word_idx: int) -> Column:
        word_bundles = F.filter(
            bundles,
            lambda bundle: F.pmod(bundle["bundle"], F.lit(_SKETCH_WORDS)) == word_idx,
        )
        return F.aggregate(word_bundles, F.lit(0).cast("bigint"), flip_bits).alias(
            f"word_{word_idx}"
        )

    total_weight = F.get(bundles, 0)["remaining"].alias("weight")
    return F.struct(total_weight, *map(build_word, range(_SKETCH_WORDS)))


def _overlap_upper_bound(left: Column, right: Column) -> Column:
    """Bound the overlap using sketches: each differing bit implies an n-gram in only one set."""
    word_fields = [f"word_{word_idx}" for word_idx in range(_SKETCH_WORDS)]
    hamming_distance = sum(
        F.bit_count(left[field].bitwiseXOR(right[field])) for field in word_fields
    )
    return F.shiftright(left["weight"] + right["weight"] - hamming_distance, 1)


def _replicate_across_tiles(
    postings: DataFrame, alias: str, hash_axis: str, replica_axis: str
) -> DataFrame:
    """Hash postings along one axis of their bundle's tile grid and replicate along the other."""
    tile_idx = F.pmod(F.xxhash64("id"), F.col(f"n_{hash_axis}s"))
    replica_idx = F.explode(F.sequence(F.lit(0), F.col(f"n_{replica_axis}s") - 1))
    posting = F.struct(
        "id", "size", "remaining", "sketch", "group", "is_outsider"
    ).alias(alias)
    return postings.select(
        "bundle", tile_idx.alias(hash_axis), replica_idx.alias(replica_axis), posting
    )

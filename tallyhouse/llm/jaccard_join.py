"""An exact n-gram Jaccard self-join that returns groups of near duplicates instead of pairs.

1. Shingle sets are reduced to their cores (see ``shingles``). Documents with the same size and core
   (``twins``) are equally similar to any other document, so one representative is kept for each
   such equivalence class. This handles exact duplicates.
2. Representatives get PartEnum signatures (see ``partenum``). Documents sharing a signature join
   the *star* cluster of their minimum id, which covers every candidate pair without enumerating it.
3. Stars are verified exactly in size-bounded blocks, which emit only the components they merge.
4. Multi-block stars are then compared across blocks, but only where documents are not yet
   connected. A large group of near duplicates thus takes linear work, and no link is missed.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import flatten_lists, offsets_to_sequence_ids
from tallyhouse.llm.components import merge_clusters
from tallyhouse.llm.partenum import sign_cores
from tallyhouse.llm.shingles import find_shared_shingles, compute_set_stats
from tallyhouse.llm.workers import map_batches, map_groups
from tallyhouse.operators.skew import checkpoint_if_expensive, lookup, shuffle_join
from tallyhouse.session import configured
from tallyhouse.sources.tables import materialize

# A document occupies one block slot per this many shingles, with a minimum of one slot.
_SHINGLES_PER_BLOCK_SLOT = 512

# Every step materializes its result, so shuffle files can be deleted before garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    block_size: int = 192,
    count_links: bool = False,
) -> DataFrame:
    """Group near duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id`` per row.

    A shingle set holds the distinct n-grams of ``width`` words, with A to Z lower-cased. A shorter
    text is a single shingle; a null or blank text has none and is never linked. Documents are
    linked if the Jaccard similarity of their sets is at least ``threshold``, and ``component_id``
    is the minimum id in the connected component. ``block_size`` only affects performance.

    Rows with the same id and shingle set count as one document. A null id, or an id with
    conflicting sets, is never linked and forms its own component.

    ``count_links`` adds ``n_links``, the number of documents linked to each one. This does not
    materialize pairs, but requires comparing all distinct texts in a group with each other.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError("threshold must be above 0 and at most 1, and width positive")
    ratio = Fraction(threshold).limit_denominator(10_000)
    docs = checkpoint_if_expensive(docs.select(F.col("doc_id").cast("long"), "text"))
    set_stats = compute_set_stats(docs, width)
    with configured(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        verifier = _Verifier(
            find_shared_shingles(docs, set_stats, width, ratio), ratio, block_size
        )
        assignments = _assign_components(verifier, count_links)
    return lookup(set_stats, assignments, ["doc_id"]).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "doc_id").alias("component_id"),
        *([F.zeroifnull("n_links").alias("n_links")] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group, preserving all columns.

    Rows with the same id and text are deduplicated. Rows with a null id are always kept.
    """
    keep_flags = (
        near_duplicate_groups(docs, threshold, width)
        .dropna(subset="doc_id")
        .groupBy("doc_id", (F.col("doc_id") == F.col("component_id")).alias("stays"))
        .count()
    )
    duplicates = materialize(
        keep_flags.where(~F.col("stays") | (F.col("count") > 1)), "duplicates"
    )
    keyed_docs = docs.select("doc_id", F.struct("*").alias("row"))
    unique_docs = lookup(
        keyed_docs, duplicates.select("doc_id"), ["doc_id"], "left_anti"
    ).select("row.*")
    repeated_ids = duplicates.where("stays").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_docs = lookup(keyed_docs, repeated_ids, ["doc_id"], "left_semi").select(
        "row.*"
    )
    return unique_docs.union(repeated_docs.dropDuplicates(["doc_id", "text"]))


def _is_similar(overlap, size_sum, threshold: Fraction):
    """Test the Jaccard threshold using integer arithmetic, on either columns or arrays."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def _assign_components(verifier: "_Verifier", count_links: bool) -> DataFrame:
    """Materialize the ``component``, and optionally ``n_links``, of every linked ``doc_id``."""
    cores = verifier.cores
    threshold = verifier.threshold
    keys = ["key", "second_key"]
    keyed_docs = cores.select(
        "doc_id",
        "size",
        F.xxhash64("size", "core").alias("key"),
        F.xxhash64("core", "size").alias("second_key"),
        _is_similar(F.size("core").cast("long"), 2 * F.col("size"), threshold).alias(
            "linked"
        ),
    )
    keyed_docs = materialize(keyed_docs, "twins")
    representatives = keyed_docs.groupBy(*keys, "size", "linked").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("twins")
    )
    representatives = materialize(representatives, "elders")

    stars = _build_star_clusters(
        shuffle_join(cores, representatives, ["doc_id"], "left_semi"), threshold
    )
    components = verifier.connect(stars).toDF("doc_id", "cluster")
    representatives = shuffle_join(representatives, components, ["doc_id"], "left")
    output_cols = [
        F.coalesce("cluster", F.when(F.col("linked"), F.col("doc_id"))).alias(
            "component"
        )
    ]
    if count_links:
        representatives = shuffle_join(
            representatives,
            verifier.count_links(representatives.dropna()),
            ["doc_id"],
            "left",
        )
        intra_class_links = F.when(F.col("linked"), F.col("twins") - 1).otherwise(0)
        output_cols.append((F.zeroifnull("links") + intra_class_links).alias("n_links"))
    class_results = representatives.select(*keys, *output_cols).dropna()
    assignments = lookup(
        keyed_docs.select("doc_id", *keys),
        class_results,
        keys,
        "inner",
        may_broadcast=False,
    )
    return materialize(assignments.drop(*keys), "groups")


def _build_star_clusters(cores: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the members of every ``star``, each initialized as its own ``component``."""
    signatures = map_batches(
        cores,
        partial(sign_cores, threshold=threshold),
        "signature long, doc_id long, size long",
    )
    signatures = materialize(signatures, "signatures")
    centres = (
        signatures.groupBy("signature")
        .agg(F.min("doc_id").alias("star"), F.count("*").alias("signers"))
        .where(F.col("signers") > 1)
    )
    members = lookup(signatures, centres, ["signature"], "inner").select(
        "star", "doc_id", "size"
    )
    return materialize(
        members.distinct().withColumn("component", F.col("doc_id")), "stars"
    )


@dataclass(frozen=True)
class _Verifier:
    """Verifies candidates within stars and returns components as (``node``, ``cluster``) rows."""

    cores: DataFrame
    threshold: Fraction
    block_size: int

    def connect(self, stars: DataFrame) -> DataFrame:
        members = self._in_blocks(stars)
        components = merge_clusters(self._compare(members))
        large_stars = members.where(F.col("blocks") > 1)
        prev_count = float("inf")
        if large_stars.isEmpty():
            return components
        while True:
            members = self._in_sides(large_stars, components)
            # When a few large components dominate a star, comparing one representative of each
            # may merge them cheaply.
            representatives = (
                members.where(F.col("outer_blocks") > 1)
                .groupBy("star", "component")
                .agg(
                    F.min("doc_id").alias("doc_id"),
                    F.max("size").alias("size"),
                    F.count_if("outer").alias("outsiders"),
                )
            )
            count, outer_count = representatives.agg(
                F.count("*"), F.sum("outsiders")
            ).first()
            if 2 * count >= min(outer_count or 0, prev_count):
                return self._extend(components, self._in_tiles(members))
            components = self._extend(components, self._in_blocks(representatives))
            prev_count = count

    def count_links(self, members: DataFrame) -> DataFrame:
        """Count each member's ``links`` within its ``cluster``, weighting neighbours by ``twins``."""
        block_counts = members.groupBy("cluster").agg(
            self._blocks_for(_block_weight()).alias("blocks")
        )
        with_counts = lookup(
            members.select("cluster", "doc_id", "twins"), block_counts, ["cluster"]
        )
        block_id = F.pmod(F.xxhash64("doc_id"), "blocks")
        num_blocks = F.col("blocks")
        replicated = with_counts.withColumn(
            "partner", F.explode(F.sequence(F.lit(0), num_blocks - 1))
        )
        tiled = replicated.withColumns(
            {"own": block_id, "tile": _tile(block_id, F.col("partner"), num_blocks)}
        )
        with_cores = shuffle_join(tiled, self.cores, ["doc_id"])
        count_fn = partial(_count_tile_links, threshold=self.threshold)
        link_counts = map_groups(
            with_cores, ["cluster", "tile"], count_fn, "doc_id long, links long"
        )
        return link_counts.groupBy("doc_id").agg(F.sum("links").alias("links"))

    def _blocks_for(self, weight: Column) -> Column:
        return F.ceil(weight / (self.block_size * _SHINGLES_PER_BLOCK_SLOT))

    def _in_blocks(self, members: DataFrame) -> DataFrame:
        """Hash-partition each star's members into blocks, with one ``tile`` per block."""
        block_counts = members.groupBy("star").agg(
            self._blocks_for(_block_weight()).alias("blocks")
        )
        large_stars = materialize(
            block_counts.where(F.col("blocks") > 1), "large-stars"
        )
        block_id = F.pmod(F.xxhash64("star", "doc_id"), F.coalesce("blocks", F.lit(1)))
        return lookup(members, large_stars, ["star"]).withColumn("tile", block_id)

    def _in_sides(self, members: DataFrame, components: DataFrame) -> DataFrame:
        """Keep multi-component stars and flag members outside the largest component as ``outer``."""
        members = members.select("star", "doc_id", "size")
        members = shuffle_join(
            members, components.toDF("doc_id", "cluster"), ["doc_id"], "left"
        )
        component = F.coalesce("cluster", "doc_id")
        members = materialize(members.withColumn("component", component), "members")
        weights = members.groupBy("star", "component").agg(
            _block_weight().alias("weight")
        )
        star_stats = weights.groupBy("star").agg(
            F.max(F.struct("weight", "component"))["component"].alias("largest"),
            self._blocks_for(F.max("weight")).alias("inner_blocks"),
            self._blocks_for(F.sum("weight") - F.max("weight")).alias("outer_blocks"),
        )
        star_stats = materialize(star_stats.where(F.col("outer_blocks") > 0), "sides")
        is_outer = F.col("component") != F.col("largest")
        return lookup(members, star_stats, ["star"], "inner").withColumn(
            "outer", is_outer
        )

    def _in_tiles(self, members: DataFrame) -> DataFrame:
        """Pair each outer block with every block in its star, with one ``tile`` per pair."""
        member_hash = F.xxhash64("star", "doc_id")
        outer_blocks = F.col("outer_blocks")
        num_blocks = outer_blocks + F.col("inner_blocks")
        block_id = F.when(F.col("outer"), F.pmod(member_hash, outer_blocks))
        block_id = block_id.otherwise(
            outer_blocks + F.pmod(member_hash, "inner_blocks")
        )
        num_partners = F.when(F.col("outer"), num_blocks).otherwise(outer_blocks)
        replicated = members.withColumn(
            "partner", F.explode(F.sequence(F.lit(0), num_partners - 1))
        )
        return replicated.withColumn(
            "tile", _tile(block_id, F.col("partner"), num_blocks)
        )

    def _compare(self, members: DataFrame) -> DataFrame:
        tiled = members.select("star", "tile", "doc_id", "component")
        with_cores = shuffle_join(tiled, self.cores, ["doc_id"])
        merge_fn = partial(_merge_tile_components, threshold=self.threshold)
        links = map_groups(
            with_cores, ["star", "tile"], merge_fn, "node long, cluster long"
        )
        return materialize(links, "links")

    def _extend(self, components: DataFrame, members: DataFrame) -> DataFrame:
        new_links = self._compare(members)
        return (
            components
            if new_links.isEmpty()
            else merge_clusters(components.union(new_links))
        )


def _block_weight() -> Column:
    """Aggregate the block capacity, in shingles, that a group of documents occupies."""
    return F.sum(F.greatest("size", F.lit(_SHINGLES_PER_BLOCK_SLOT)))


def _tile(left_block: Column, right_block: Column, num_blocks: Column) -> Column:
    return F.least(left_block, right_block) * num_blocks + F.greatest(
        left_block, right_block
    )


def _build_similarity_filter(tile: pa.RecordBatch, threshold: Fraction) -> Callable:
    """Build a function that selects the candidates similar to a given row, using core bitmaps."""
    shingles, offsets = flatten_lists(tile["core"])
    codes, unique_shingles = pd.factorize(shingles)
    words_per_row = len(unique_shingles) // 64 + 1
    sizes = tile["size"].to_numpy()
    bitmaps = np.zeros(len(tile) * words_per_row, np.int64)
    np.add.at(
        bitmaps,
        offsets_to_sequence_ids(offsets) * words_per_row + codes // 64,
        1 << codes % 64,
    )
    bitmaps = bitmaps.view(np.uint64).reshape(len(tile), words_per_row)

    def filter_similar(row: int, candidates: np.ndarray) -> np.ndarray:
        overlap = np.bitwise_count(bitmaps[candidates] & bitmaps[row]).sum(
            axis=1, dtype=np.int64
        )
        return candidates[
            _is_similar(overlap, sizes[candidates] + sizes[row], threshold)
        ]

    return filter_similar


def _count_tile_links(tile: pa.RecordBatch, threshold: Fraction) -> dict:
    """Count the documents linked to each row in its partner block."""
    filter_similar = _build_similarity_filter(tile, threshold)
    rows = np.arange(len(tile))
    block_ids, partner_ids, class_sizes = (
        tile[name].to_numpy() for name in ("own", "partner", "twins")
    )
    matches = (
        filter_similar(row, rows[(block_ids == partner_ids[row]) & (rows != row)])
        for row in rows
    )
    return {
        "doc_id": tile["doc_id"],
        "links": [class_sizes[similar].sum() for similar in matches],
    }


def _merge_tile_components(tile: pa.RecordBatch, threshold: Fraction) -> dict:
    """Merge the components in a tile that are linked by a pair of similar documents."""
    filter_similar = _build_similarity_filter(tile, threshold)
    old_labels = tile["component"].to_numpy()
    labels = old_labels.copy()
    for row in range(1, len(tile)):
        similar = filter_similar(row, np.flatnonzero(labels[:row] != labels[row]))
        for component in set(labels[similar].tolist()):
            smaller, larger = sorted((component, labels[row]))
            labels[labels == larger] = smaller
    merged_labels = set(labels[labels != old_labels].tolist())
    assignments = {
        node: label
        for node, label in zip(old_labels.tolist(), labels.tolist())
        if label in merged_labels
    }
    return {"node": list(assignments), "cluster": list(assignments.values())}

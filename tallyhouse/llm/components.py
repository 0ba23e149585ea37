"""Connected components by repeated local contraction, with a bounded number of edges per task."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.workers import map_groups
from tallyhouse.operators.skew import lookup
from tallyhouse.sources.tables import materialize

EDGES_PER_TASK = 500_000


def merge_clusters(
    clusters: DataFrame, links_per_task: int = EDGES_PER_TASK, level: int = 0
) -> DataFrame:
    """Merge overlapping clusters and label each ``node`` with the minimum merged ``cluster`` id.

    ``clusters`` has one (``node``, ``cluster``) row per membership and should be materialized.
    A node in several clusters creates edges between them. Only this much smaller graph of clusters
    is processed further.
    """
    min_clusters = materialize(
        clusters.groupBy("node").agg(F.min("cluster").alias("home")), "homes"
    )
    edges = lookup(clusters, min_clusters, ["node"], "inner").filter(
        F.col("cluster") != F.col("home")
    )
    edges = materialize(
        edges.select("cluster", "home").distinct().toDF("one", "other"), "bridges"
    )
    num_partitions = math.ceil(edges.count() / links_per_task)
    if not num_partitions:
        return min_clusters.toDF("node", "cluster")
    merged = _find_connected_components(edges, num_partitions, links_per_task, level)
    merged = materialize(merged.toDF("home", "merged"), "merged")
    assignments = lookup(min_clusters, merged, ["home"]).select(
        "node", F.coalesce("merged", "home")
    )
    return materialize(assignments.toDF("node", "cluster"), "components")


def _find_connected_components(
    links: DataFrame, num_partitions: int, links_per_task: int, level: int
) -> DataFrame:
    """Map each node to the minimum node id in its connected component."""
    if num_partitions == 1:
        ranked = links.withColumns(
            {"one_rank": F.col("one"), "other_rank": F.col("other")}
        )
        return _contract_partitions(ranked.withColumn("part", F.lit(0)))

    # Ranking nodes randomly and partitioning edges by their higher-ranked endpoint eliminates a
    # constant fraction of the nodes, even on a path graph. Edges of high-degree nodes are salted
    # across several partitions.
    rank = partial(F.xxhash64, F.lit(level))
    anchor = F.when(rank("one") > rank("other"), F.col("one")).otherwise(F.col("other"))
    ranked = links.withColumns(
        {"one_rank": rank("one"), "other_rank": rank("other"), "anchor": anchor}
    )
    salt_counts = ranked.groupBy("anchor").agg(
        F.ceil(F.count("*") / links_per_task).alias("slices")
    )
    partition_id = F.pmod(
        rank("anchor", F.pmod(F.xxhash64("one", "other"), "slices")), num_partitions
    )
    partitioned = lookup(ranked, salt_counts, ["anchor"]).withColumn(
        "part", partition_id
    )
    merged = merge_clusters(
        materialize(_contract_partitions(partitioned), "clusters"),
        links_per_task,
        level + 1,
    )
    min_nodes = merged.groupBy("cluster").agg(F.min("node").alias("smallest"))
    return lookup(merged, min_nodes, ["cluster"]).select("node", "smallest")


def _contract_partitions(links: DataFrame) -> DataFrame:
    return map_groups(links, ["part"], _contract_partition, "node long, cluster long")


def _contract_partition(links: pa.RecordBatch) -> dict:
    """Find the components of one partition and label each with its lowest-ranked node."""
    endpoints = np.concatenate([links["one"], links["other"]])
    ranks = np.concatenate([links["one_rank"], links["other_rank"]])
    _, first_indices, node_indices = np.unique(
        ranks, return_index=True, return_inverse=True
    )
    parents = np.arange(len(first_indices))
    node_indices = node_indices.reshape(2, -1)
    while ((roots := parents[node_indices])[0] != roots[1]).any():
        np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
        while (parents != parents[parents]).any():
            parents = parents[parents]
    return {
        "node": endpoints[first_indices],
        "cluster": endpoints[first_indices[parents]],
    }

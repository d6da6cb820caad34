"""Approximate nearest neighbour (ANN) retrieval over the full catalogue by dot product.

Articles are clustered, and each customer probes only the nearest clusters. The number of probes
needed for the target recall is calibrated on the data. Neighbouring clusters are grouped into
shards, so a customer is shuffled once per shard rather than once per probed cluster.
"""

from collections.abc import Iterator
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from basketry.functions.arrays import (
    top_n_columns,
    flatten_lists,
    lists_to_matrix,
    matrix_to_lists,
    sparse_dense_matmul,
)
from basketry.operators.ordering import top_k
from basketry.operators.recall.vectors import SCORES_AT_ONCE, best_of_pool, match_schema
from basketry.sources.scratch import materialize
from basketry.validation import require_positive

MAX_CLUSTERS = 4096
ARTICLES_PER_BLOCK = 20_000
CUSTOMERS_PER_BLOCK = 100_000
_SAMPLES_PER_CLUSTER = 32
_NUM_NEIGHBOURS = 64
_CALIBRATION_CUSTOMERS = 512


def _sample_vectors(vectors: DataFrame, key: str, size: int) -> pa.ChunkedArray:
    """Collect a random sample of at most `size` vectors, downsampling before the sort."""
    fraction = min(2 * size / max(vectors.count(), 1), 1.0)
    sampled = vectors.sample(fraction=fraction, seed=0)
    return sampled.orderBy(F.xxhash64(key)).limit(size).toArrow()["vector"]


def _find_nearest_clusters(
    vectors: np.ndarray, centroids: np.ndarray, n: int
) -> np.ndarray:
    chunks = np.array_split(
        vectors, ceil(len(vectors) * len(centroids) / SCORES_AT_ONCE)
    )
    return np.vstack([top_n_columns(chunk @ centroids.T, n) for chunk in chunks])


def _fit_centroids(
    articles: DataFrame, num_clusters: int, iterations: int = 10
) -> np.ndarray:
    """Fit spherical k-means on a sample, dropping any cluster that becomes empty."""
    sample = lists_to_matrix(
        _sample_vectors(articles, "article_id", num_clusters * _SAMPLES_PER_CLUSTER)
    )
    centroids = sample[:num_clusters]
    for _ in range(iterations):
        assignments = _find_nearest_clusters(sample, centroids, 1)[:, 0]
        _, sizes = np.unique(assignments, return_counts=True)
        sums = sparse_dense_matmul(sizes, np.argsort(assignments), None, sample)
        centroids = sums / np.maximum(
            np.linalg.norm(sums, axis=1, keepdims=True), 1e-12
        )
    return centroids


def _assign_clusters(vectors: DataFrame, centroids: np.ndarray, n: int) -> DataFrame:
    """Add each row's `n` nearest cluster IDs as `cells` and materialize the result."""

    @F.arrow_udf("array<int>")
    def find_nearest(vector: pa.Array) -> pa.Array:
        return matrix_to_lists(
            _find_nearest_clusters(lists_to_matrix(vector), centroids, n).astype(
                np.int32
            )
        )

    return materialize(vectors.withColumn("cells", find_nearest("vector")))


def _count_rows_by_index(df: DataFrame, index_col: str, size: int) -> np.ndarray:
    counts = df.groupBy(index_col).count().toArrow()
    return np.bincount(counts[index_col], counts["count"], size)


def _districts(centroids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Assign clusters to shards, merging the most similar first while their articles fit a block."""
    neighbours = _find_nearest_clusters(centroids, centroids, _NUM_NEIGHBOURS)
    similarity = np.stack(
        [centroids[ids] @ centroid for ids, centroid in zip(neighbours, centroids)]
    )
    shard_ids = np.arange(len(centroids))
    sizes = sizes.copy()
    for cluster, neighbour_idx in zip(
        *np.unravel_index(np.argsort(-similarity, None), similarity.shape)
    ):
        target = shard_ids[cluster]
        source = shard_ids[neighbours[cluster, neighbour_idx]]
        if target != source and sizes[target] + sizes[source] <= ARTICLES_PER_BLOCK:
            shard_ids[shard_ids == source] = target
            sizes[target] += sizes[source]
    return np.unique(shard_ids, return_inverse=True)[1].astype(np.int32)


def _explode_by_shard(df: DataFrame, cluster_to_shard: np.ndarray) -> DataFrame:
    """Explode to one row per shard (`district`), keeping only that shard's clusters in `cells`."""

    @F.arrow_udf("array<int>")
    def get_shard_ids(cluster_ids: pa.Array) -> pa.Array:
        return matrix_to_lists(cluster_to_shard[lists_to_matrix(cluster_ids)])

    sharded = df.withColumn("_districts", get_shard_ids("cells"))
    sharded = sharded.withColumn("district", F.explode(F.array_distinct("_districts")))
    shard_clusters = F.filter(
        "cells", lambda cluster, i: F.col("_districts")[i] == F.col("district")
    )
    return sharded.withColumn("cells", shard_clusters).drop("_districts")


def _search_clusters(customers: pa.Table, articles: pa.Table, n: int) -> pa.Table:
    """Return each customer's top `n` articles from their probed clusters. Runs within one task."""
    articles, sentinel = articles.sort_by("article_id"), len(articles)
    top_scores = np.zeros((len(customers), n))
    top_indices = np.full((len(customers), n), sentinel)
    if len(customers) and len(articles):
        queries, targets = (
            lists_to_matrix(table["vector"]) for table in (customers, articles)
        )
        probed, lengths = flatten_lists(customers["cells"])
        probed = probed.to_numpy()
        article_clusters = lists_to_matrix(articles["cells"])[:, 0]
        customer_idx = np.repeat(np.arange(len(customers), dtype=np.int32), lengths)
        for cluster in np.intersect1d(probed, article_clusters):
            query_idx = customer_idx[probed == cluster]
            article_idx = np.flatnonzero(article_clusters == cluster)
            cluster_vectors = targets[article_idx].astype(np.float64).T
            num_chunks = ceil(len(query_idx) * len(article_idx) / SCORES_AT_ONCE)
            for chunk in np.array_split(query_idx, num_chunks):
                chunk_scores = queries[chunk] @ cluster_vectors
                chunk_top = top_n_columns(chunk_scores, n)
                merged_scores = np.hstack(
                    [top_scores[chunk], np.take_along_axis(chunk_scores, chunk_top, 1)]
                )
                merged_indices = np.hstack([top_indices[chunk], article_idx[chunk_top]])
                order = np.lexsort(
                    (merged_indices, -merged_scores, merged_indices == sentinel)
                )[:, :n]
                top_scores[chunk] = np.take_along_axis(merged_scores, order, 1)
                top_indices[chunk] = np.take_along_axis(merged_indices, order, 1)
    row, rank = np.nonzero(top_indices != sentinel)
    columns = {
        "customer_id": customers["customer_id"].take(row),
        "rank": rank.astype(np.int32) + 1,
        "article_id": articles["article_id"].take(top_indices[row, rank]),
        "score": top_scores[row, rank],
    }
    return pa.table(columns)


def _estimate_num_probes(
    customers: DataFrame,
    articles: DataFrame,
    centroids: np.ndarray,
    n: int,
    recall: float,
) -> int:
    """Estimate how many clusters to probe to reach the target `recall` on a customer sample."""
    nonzero_customers = customers.filter(F.exists("vector", lambda x: x != 0))
    sample = _sample_vectors(nonzero_customers, "customer_id", _CALIBRATION_CUSTOMERS)
    if not len(sample):
        return 1
    queries = lists_to_matrix(sample)
    cluster_ranks = 1 + np.argsort(
        _find_nearest_clusters(queries, centroids, len(centroids)), axis=1
    )

    def get_top_n_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = queries @ lists_to_matrix(batch["vector"]).T
            top_indices = top_n_columns(scores, n)
            query_idx = np.indices(top_indices.shape)[0]
            probes = cluster_ranks[query_idx, batch["cell"].to_numpy()[top_indices]]
            columns = {
                "query": query_idx,
                "score": scores[query_idx, top_indices],
                "probes": probes,
            }
            yield pa.record_batch(
                {name: values.ravel() for name, values in columns.items()}
            )

    matches = articles.mapInArrow(
        get_top_n_per_batch, "query bigint, score float, probes bigint"
    )
    required_probes = top_k(
        matches, ["query"], [F.desc("score"), "probes"], n
    ).toArrow()["probes"]
    return int(np.quantile(required_probes.to_numpy(), recall, method="higher"))


def _replicate_to_blocks(
    df: DataFrame, grid: DataFrame, key: str, hash_axis: str, replica_axis: str
) -> DataFrame:
    """Assign rows to their shard's blocks: hash along `hash_axis`, replicate along `replica_axis`."""
    replicated = df.join(grid, "district").select(
        "*",
        F.pmod(F.hash(key), F.col(f"{hash_axis}s")).alias(hash_axis),
        F.explode(F.sequence(F.lit(0), F.col(f"{replica_axis}s") - 1)).alias(
            replica_axis
        ),
    )
    block_id = F.col("first") + F.col("row") * F.col("columns") + F.col("column")
    return replicated.select(key, "vector", "cells", block_id.cast("int").alias("tile"))


def search_catalogue_top_n(
    customers: DataFrame, articles: DataFrame, n: int = 12, recall: float = 0.97
) -> DataFrame:
    """Return each customer's approximate top `n` articles, recovering about `recall` of the exact ones.

    The inputs are (customer_id, vector) and (article_id, vector). Large or heavily probed shards
    are split into blocks, which bounds the number of customers and articles per task.
    """
    require_positive(n=n)
    num_articles = articles.count()
    if num_articles <= n:
        return best_of_pool(customers, articles, n)
    centroids = _fit_centroids(articles, min(isqrt(num_articles), MAX_CLUSTERS))
    indexed_articles = _assign_clusters(articles, centroids, 1).withColumn(
        "cell", F.col("cells")[0]
    )
    sizes = _count_rows_by_index(indexed_articles, "cell", len(centroids))
    # Probe enough clusters to cover n articles, even if the nearest clusters are the smallest.
    min_probes = int(1 + np.searchsorted(np.cumsum(np.sort(sizes)), n))
    num_probes = max(
        _estimate_num_probes(customers, indexed_articles, centroids, n, recall),
        min_probes,
    )
    cluster_to_shard = _districts(centroids, sizes)
    indexed_articles = _explode_by_shard(indexed_articles, cluster_to_shard)
    sizes = np.bincount(cluster_to_shard, sizes)
    sharded_customers = _explode_by_shard(
        _assign_clusters(customers, centroids, num_probes), cluster_to_shard
    )
    customers_per_shard = _count_rows_by_index(
        sharded_customers, "district", len(sizes)
    )

    spark = customers.sparkSession
    customers_per_core = max(
        customers_per_shard.sum() / spark.sparkContext.defaultParallelism, 1
    )
    grid_rows = np.ceil(
        customers_per_shard / min(CUSTOMERS_PER_BLOCK, customers_per_core)
    ).astype(int)
    grid_columns = np.ceil(sizes / ARTICLES_PER_BLOCK).astype(int)
    block_counts = grid_rows * grid_columns
    layout = {
        "rows": grid_rows,
        "columns": grid_columns,
        "first": np.cumsum(block_counts) - block_counts,
    }
    shards = pa.table({"district": np.arange(len(sizes)), **layout})
    grid = F.broadcast(spark.createDataFrame(shards.filter(block_counts > 0)))

    def group_by_block(df: DataFrame) -> GroupedData:
        return df.repartitionById(max(int(block_counts.sum()), 1), "tile").groupBy(
            "tile"
        )

    def search_block(block_customers: pa.Table, block_articles: pa.Table) -> pa.Table:
        return _search_clusters(block_customers, block_articles, n)

    matches = (
        group_by_block(
            _replicate_to_blocks(
                sharded_customers, grid, "customer_id", "row", "column"
            )
        )
        .cogroup(
            group_by_block(
                _replicate_to_blocks(
                    indexed_articles, grid, "article_id", "column", "row"
                )
            )
        )
        .applyInArrow(search_block, match_schema(customers))
    )
    return top_k(matches, ["customer_id"], [F.desc("score"), "article_id"], n, "rank")

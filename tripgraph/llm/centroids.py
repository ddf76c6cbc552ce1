"""k-means over whole-number vectors, with exact distances from subvector dictionaries.

A vector's dimensions are cut into blocks. Within a chunk of vectors, a block
takes few different subvectors, so a chunk stores these once, as a dictionary,
and every vector as one code for each block. Nothing is rounded: the codes give
the vectors back. In each round, a chunk computes the distance of every dictionary
entry to every centroid once; a vector's distance is the sum over its codes. New
centroids need sums only, and these come from how often a cluster has each code.

Chunks are stored in the cluster's shared folder and read in every round. What
moves between tasks and to the driver is a sum for each centroid and dimension,
whatever the number of vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgraph.llm.words import stored
from tripgraph.sources.tables import read_table

DIMENSIONS = 64
SCALE = 256
CLUSTERS = 40
ROUNDS = 5
SEED = 2
BLOCK = 1
CHUNK = 16384
#: Squared distances of vectors with components up to this fit a long.
LARGEST = 1 << 27

CHUNKS = "ids array<bigint>, blocks array<struct<codes: array<smallint>, entries: array<bigint>>>"
ARROW_CHUNKS = pa.schema([("ids", pa.list_(pa.int64())), ("blocks", pa.list_(pa.struct([("codes", pa.list_(pa.int16())), ("entries", pa.list_(pa.int64()))])))])


def whole_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """(vec_id, v): the components of ``embedding`` times ``scale``, rounded down.

    Vectors that are null, have another number of components, or hold a null or
    non-finite one are left out. Rows that repeat stay.
    """
    x = F.col("embedding")
    usable = (F.size(x) == dimensions) & F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.where(usable).select("vec_id", F.transform(x, lambda c: F.floor(c.cast("double") * scale)).alias("v"))


def encoded_block(part: np.ndarray) -> dict[str, np.ndarray]:
    entries, codes = np.unique(part, axis=0, return_inverse=True)
    return {"codes": codes.ravel().astype(np.int16), "entries": entries.ravel()}


def encoded(vectors: DataFrame, block: int = BLOCK) -> DataFrame:
    """The vectors of (vec_id, v) in chunks of up to CHUNK, with a dictionary for every ``block`` dimensions."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                part = batch.slice(at, CHUNK)
                v = part.column("v").flatten().to_numpy().reshape(part.num_rows, -1)
                if np.abs(v).max() > LARGEST:
                    raise ValueError(f"a vector has a component beyond {LARGEST} after scaling")
                blocks = [encoded_block(v[:, k:k + block]) for k in range(0, v.shape[1], block)]
                yield pa.RecordBatch.from_pylist([{"ids": part.column("vec_id").to_pylist(), "blocks": blocks}], ARROW_CHUNKS)

    return vectors.mapInArrow(encode, CHUNKS)


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[tuple[np.ndarray, np.ndarray]]]]:
    """(ids, (codes, dictionary) of each block) of every stored chunk."""
    for batch in batches:
        for ids, blocks in zip(batch.column("ids"), batch.column("blocks"), strict=True):
            codes, entries = ([one.values.to_numpy() for one in blocks.values.field(name)] for name in ("codes", "entries"))
            yield ids.values, [(c, e.reshape(int(c.max()) + 1, -1)) for c, e in zip(codes, entries, strict=True)]


def nearest(blocks: list[tuple[np.ndarray, np.ndarray]], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(cluster, squared distance) of each vector of a chunk; of equally near centroids, the first."""
    total, at = np.zeros((len(blocks[0][0]), len(centroids)), np.int64), 0
    for codes, entries in blocks:
        part = centroids[:, at:at + entries.shape[1]]
        total += ((entries[:, None] - part[None]) ** 2).sum(2)[codes]
        at += entries.shape[1]
    cluster = total.argmin(1)
    return cluster, total[np.arange(len(total)), cluster]


def cluster_sums(blocks: list[tuple[np.ndarray, np.ndarray]], cluster: np.ndarray, clusters: int) -> np.ndarray:
    """For each cluster its number of vectors, then the sum of each of their components."""
    sums = [np.bincount(cluster, minlength=clusters)[:, None]]
    for codes, entries in blocks:
        times = np.bincount(cluster * len(entries) + codes, minlength=clusters * len(entries)).reshape(clusters, -1)
        sums.append(times @ entries)
    return np.concatenate(sums, 1)


def moved(table: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: each the mean of the vectors nearest to it, rounded down; one without vectors stays."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for _, blocks in chunks(batches):
            total += cluster_sums(blocks, nearest(blocks, centroids)[0], len(centroids))
        cluster, column = np.nonzero(total)
        yield pa.RecordBatch.from_pydict({"cluster": cluster, "column": column, "total": total[cluster, column]})

    parts = table.mapInArrow(add, "cluster bigint, column bigint, total bigint")
    total = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
    for row in parts.groupBy("cluster", "column").agg(F.sum("total").alias("total")).collect():
        total[row.cluster, row.column] = row.total
    count = total[:, :1]
    return np.where(count > 0, total[:, 1:] // np.maximum(count, 1), centroids)


def first_centroids(vectors: DataFrame, clusters: int = CLUSTERS, seed: int = SEED) -> np.ndarray:
    """The vectors whose ids have the smallest hashes; all, if there are fewer. A missing id counts as an empty text."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return np.array([row.v for row in vectors.select("v").orderBy(order, "v").limit(clusters).collect()], np.int64)


def clustered(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED, block: int = BLOCK) -> tuple[DataFrame, np.ndarray]:
    """((vec_id, cluster, distance) of each vector of (vec_id, v), the final centroids).

    Equally near centroids yield to the one with the smaller number. Without
    vectors, both are empty.
    """
    centroids = first_centroids(vectors, clusters, seed)
    table = stored(encoded(vectors, block), "subvectors")
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(table, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, blocks in chunks(batches):
            cluster, distance = nearest(blocks, centroids)
            yield pa.RecordBatch.from_pydict({"vec_id": ids, "cluster": pa.array(cluster, pa.int32()), "distance": distance})

    return table.mapInArrow(assign, "vec_id bigint, cluster int, distance bigint"), centroids


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored vector: its cluster and squared distance, the distances summed over its cluster and over all, and a digest of its centroid."""
    assigned, centroids = clustered(whole_vectors(read_table(spark, folder, "embeddings")))
    assigned = stored(assigned, "clusters")
    spread = {row.cluster: row.total for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    inertias = F.lit([spread.get(k, 0) for k in range(max(1, len(centroids)))]).cast("array<bigint>")
    digests = F.lit([hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()] or [""])
    return assigned.select("vec_id", "cluster", "distance", F.get(inertias, "cluster").alias("cluster_inertia"),
                           F.lit(sum(spread.values())).cast("bigint").alias("inertia"), F.get(digests, "cluster").alias("centroid_sha256"))

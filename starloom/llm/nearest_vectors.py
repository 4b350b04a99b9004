"""Approximate nearest neighbours by cross-polytope hashing.

A fast pseudo-rotation (random signs and a Hadamard transform, three times)
turns a unit vector, and its largest coordinate, with its sign, names the
bucket: the nearest corner of a cross-polytope.  Each of a few tables has a
rotation of its own.  A query looks into the buckets of all tables whose
corners lie nearest to it, and every vector found there is compared exactly.

The corners of a table are dealt to a few regions, and a region is the unit of
work: a task holds a block of queries and streams the region's vectors past
them.  Counts taken first split a region that holds too many vectors into
slices, and its queries into blocks, so that a huge group of alike vectors
spreads over many tasks and no task holds more than a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.sorted_runs import sorted_runs

TABLES = 3
PROBES = 110
"""Buckets that a query looks into, of all tables together (384 for 64 dimensions)."""

REGIONS = 8
SLICE_VECTORS = 1_000_000
BLOCK_QUERIES = 50_000
SEED = 20240131

_ROUNDING = 1e-12
_PAIRS_AT_ONCE = 200_000
_PLACED = "size int, region int, slice int, block int, kind int, id bigint, buckets binary, vector binary"
_FOUND = "query_id bigint, vec_id bigint, score double"


def _hadamard(x: np.ndarray) -> np.ndarray:
    """Rows times the orthonormal Hadamard matrix; their length is a power of two."""
    n, step = x.shape[1], 1
    while step < n:
        x = x.reshape(len(x), -1, 2, step)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(len(x), n)
        step *= 2
    return x / np.sqrt(n)


def corner_products(vectors: np.ndarray, tables: int) -> np.ndarray:
    """Products of each vector with all corners of all tables: (vectors, tables, corners).

    Coordinates beyond the vectors' length, up to a power of two, are 0.
    """
    width = 1 << max(vectors.shape[1] - 1, 0).bit_length()
    padded = np.zeros((len(vectors), width))
    padded[:, : vectors.shape[1]] = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    signs = np.random.default_rng(SEED).choice([-1.0, 1.0], size=(tables, 3, width))
    out = []
    for table in signs:
        turned = padded
        for diagonal in table:
            turned = _hadamard(turned * diagonal)
        out.append(np.concatenate([turned, -turned], axis=1))
    return np.stack(out, axis=1)


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null or empty, all components finite, not all 0."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrices(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, query marks and vectors of a batch, for each length of vector."""
    ids, asked = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
    lists = batch.column(2)
    flat, ends = lists.flatten().to_numpy(), lists.offsets.to_numpy()
    first, sizes = ends[:-1] - ends[0], np.diff(ends)
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield ids[rows], asked[rows], flat[first[rows][:, None] + np.arange(size)]


class _Placement:
    """Which regions, and which buckets there, vectors belong to and queries look into."""

    def __init__(self, vectors: np.ndarray, asked: np.ndarray, tables: int, probes: int, regions: int):
        products = corner_products(vectors, tables)
        count, _, corners = products.shape
        self.regions = regions = min(regions, corners)
        self.a_region = -(-corners // regions)
        own = products.argmax(axis=2)
        self.of_vector = np.arange(tables) * regions + own // self.a_region
        self.bucket = own % self.a_region
        flat = products[asked].reshape(-1, tables * corners)
        probes = min(probes, flat.shape[1])
        nearest = np.argpartition(-flat, probes - 1, axis=1)[:, :probes]
        looks = np.zeros(flat.shape, dtype=bool)
        np.put_along_axis(looks, nearest, True, axis=1)
        padded = np.zeros((len(flat), tables, regions * self.a_region), dtype=bool)
        padded[:, :, :corners] = looks.reshape(-1, tables, corners)
        self.looks = padded.reshape(len(flat), tables * regions, self.a_region)


def _best(query: np.ndarray, score: np.ndarray, vec: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k best of each query: highest score first, then smallest id."""
    order = np.lexsort((vec, -score, query))
    query, score, vec = query[order], score[order], vec[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    return query[place < k], score[place < k], vec[place < k]


def _compare(queries: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs (query, vector, cosine) that hold each query's k best, ties included.

    A matrix product finds them up to rounding; the cosines are then taken pair
    by pair, so that equal vectors get exactly equal ones.
    """
    lengths = [np.sqrt((m * m).sum(axis=1)) for m in (queries, vectors)]
    rough = (queries @ vectors.T) / lengths[0][:, None] / lengths[1]
    if rough.shape[1] > k:
        least = np.partition(rough, -k, axis=1)[:, -k] - _ROUNDING
        q, v = np.nonzero(rough >= least[:, None])
    else:
        q, v = (m.ravel() for m in np.indices(rough.shape))
    exact = np.empty(len(q))
    for a in range(0, len(q), _PAIRS_AT_ONCE):
        part = slice(a, a + _PAIRS_AT_ONCE)
        exact[part] = (queries[q[part]] * vectors[v[part]]).sum(axis=1) / (lengths[0][q[part]] * lengths[1][v[part]])
    return q, v, exact


def nearest(
    vectors: DataFrame,
    is_query: Column,
    k: int,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    tables: int = TABLES,
    probes: int = PROBES,
    regions: int = REGIONS,
    slice_vectors: int = SLICE_VECTORS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """The k vectors of largest cosine found for each row where ``is_query`` holds.

    Returns query_id, rank (from 1), vec_id and score, the cosine in double
    precision; equal ones rank by id.  A query never finds rows of its own id.
    Rows with a null id, and vectors that are null, empty, all 0 or hold a null
    or non-finite component, take no part.  Vectors are compared only with
    those of their own length.  Equal rows count once.  A query that finds
    nothing has no rows.  Other columns are ignored.
    """
    item = vectors.schema[vector_column].dataType.elementType
    dtype = np.float32 if isinstance(item, T.FloatType) else np.float64
    item = "float" if dtype is np.float32 else "double"
    rows = vectors.select(
        F.col(id_column).cast("bigint").alias("id"),
        F.coalesce(is_query, F.lit(False)).alias("asked"),
        F.col(vector_column).cast(f"array<{item}>").alias("vector"),
    ).where(F.col("id").isNotNull() & usable(F.col("vector")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, asked, matrix in _matrices(batch):
                placed = _Placement(matrix.astype(float), asked, tables, probes, regions)
                n = tables * placed.regions
                held = np.bincount(placed.of_vector.ravel(), minlength=n)
                looked = placed.looks.any(axis=2).sum(axis=0)
                columns = [np.full(n, matrix.shape[1]), np.arange(n), held, looked]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["size", "region", "held", "looked"])

    # One row for each length of vector and region.
    counted = rows.mapInArrow(count, "size bigint, region bigint, held bigint, looked bigint").groupBy("size", "region").agg(F.sum("held"), F.sum("looked"))
    parts = {(size, region): (-(-held // slice_vectors) or 1, -(-looked // block_queries) or 1) for size, region, held, looked in counted.collect()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, asked, matrix in _matrices(batch):
                placed = _Placement(matrix.astype(float), asked, tables, probes, regions)
                size, packed = matrix.shape[1], [v.tobytes() for v in matrix]
                for region in range(tables * placed.regions):
                    slices, blocks = parts[size, region]
                    mine = np.flatnonzero((placed.of_vector == region).any(axis=1))
                    bucket = placed.bucket[mine, region // placed.regions].astype("<u2")
                    looking = np.flatnonzero(placed.looks[:, region].any(axis=1))
                    queries, looks = np.flatnonzero(asked)[looking], placed.looks[looking, region]
                    for block in range(blocks):
                        yield _rows(size, region, ids[mine] % slices, block, 1, ids[mine], [b.tobytes() for b in bucket], [packed[i] for i in mine])
                    for part in range(slices):
                        yield _rows(size, region, part, ids[queries] % blocks, 0, ids[queries], [b.tobytes() for b in looks], [packed[i] for i in queries])

    def _rows(size, region, part, block, kind, ids, buckets, packed) -> pa.RecordBatch:
        columns = [pa.array(np.broadcast_to(c, len(ids)).astype(np.int32)) for c in (size, region, part, block, kind)]
        columns += [pa.array(ids, pa.int64()), pa.array(buckets, pa.binary()), pa.array(packed, pa.binary())]
        return pa.RecordBatch.from_arrays(columns, names=["size", "region", "slice", "block", "kind", "id", "buckets", "vector"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, best = None, [], None
        for run, batch in sorted_runs(batches, 5):
            if run[:4] != key:
                if best is not None:
                    yield _found(asked_ids, best)
                key, held, best = run[:4], [], None
            ids = batch.column(5).to_numpy()
            matrix = np.frombuffer(b"".join(batch.column(7).to_pylist()), dtype=dtype).reshape(len(ids), -1)
            buckets = b"".join(batch.column(6).to_pylist())
            if run[4] == 0:
                held.append((ids, matrix, np.frombuffer(buckets, dtype=bool).reshape(len(ids), -1)))
                continue
            if not held:
                continue
            if best is None:
                asked_ids, queries, looks = (np.concatenate(c) for c in zip(*held, strict=True))
                best = (np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))
            bucket = np.frombuffer(buckets, dtype="<u2")
            for b in np.unique(bucket):
                vecs, looking = np.flatnonzero(bucket == b), np.flatnonzero(looks[:, b])
                for a in range(0, len(looking), 1000):
                    some = looking[a : a + 1000]
                    # One more than asked for, as a query finds itself.
                    q, v, score = _compare(queries[some].astype(float), matrix[vecs].astype(float), k + 1)
                    q, v = some[q], ids[vecs[v]]
                    other = asked_ids[q] != v
                    best = _best(*(np.concatenate(c) for c in zip(best, (q[other], score[other], v[other]), strict=True)), k)
        if best is not None:
            yield _found(asked_ids, best)

    def _found(asked_ids: np.ndarray, best: tuple[np.ndarray, ...]) -> pa.RecordBatch:
        query, score, vec = best
        return pa.RecordBatch.from_arrays([pa.array(asked_ids[query]), pa.array(vec), pa.array(score)], names=["query_id", "vec_id", "score"])

    group = ["size", "region", "slice", "block"]
    placed = rows.mapInArrow(place, _PLACED).repartition(*group).sortWithinPartitions(*group, "kind")
    found = placed.mapInArrow(search, _FOUND)
    # At most k rows for each query and region's slice come together here.
    ranked = found.groupBy("query_id").agg(F.collect_set(F.struct((-F.col("score")).alias("far"), "vec_id", "score")).alias("all"))
    top = F.slice(F.array_sort("all"), 1, k)
    return ranked.select("query_id", F.posexplode(top).alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", "hit.score"
    )


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest(vectors, F.col("vec_id") % 50 == 0, 5)

"""Exact top-k inner product search, using a pivot distance table to prune candidates.

By the triangle inequality, ``|d(q, p) - d(x, p)|`` is a lower bound on ``d(q, x)`` for every pivot
``p``. Since ``2 q.x = |q|^2 + |x|^2 - d(q, x)^2``, the largest of these gives an upper bound on the score
of ``x``. Candidates are scored in descending order of that bound until none can reach the k-th best score.

Candidates and queries are partitioned into blocks by their nearest centre, using one small set of centres.
A query first searches a block of its own centre to get a k-th best score as a threshold. It is then routed
only to blocks whose bounding ball can reach that threshold. Only the centres are broadcast, so both sides
can be arbitrarily large.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docferry.functions.schemas import field
from docferry.llm.arrays import lengths_to_offsets, concat_ranges
from docferry.llm.tables import save
from docferry.operators.joins import salted_join, hash_bucket

# Below this squared norm, an inner product cannot overflow a long. Larger vectors use arbitrary-precision integers.
MAX_SQUARED_NORM = 2.0**62
# Cap on the number of centres, and candidates sampled per centre. Centres affect only routing, not results.
MAX_CENTRES, SAMPLED_PER_CENTRE = 512, 8
# With more blocks than this, a task processes several blocks sequentially.
MAX_TASKS = 100_000
LOWEST, HIGHEST = -(2**63), 2**63 - 1
_INITIAL_BATCH_SIZE = 64
_RESULT_SCHEMA = "query_id long, id long, overflow long, score long"


def quantize_vectors(vectors: DataFrame, vector: str, scale: int) -> DataFrame:
    """Replace each component ``x`` with ``floor(scale * x)`` as a double, or with null if it is not finite."""

    def quantize(x: Column) -> Column:
        scaled = x.cast("double") * scale
        floored = F.when(
            F.abs(scaled) < 2.0**52, F.floor(scaled).cast("double")
        ).otherwise(scaled)
        return F.when(F.abs(x) < math.inf, floored)

    return vectors.withColumn(vector, F.transform(field(vector), quantize))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id: str = "vec_id",
    vector: str = "embedding",
    n_pivots: int = 32,
    block_rows: int = 8_192,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank`` (1-based), the candidate id and ``score``.

    Ids and components must be integer-valued; components can be longs or doubles of any magnitude. A candidate
    with the query's own id is skipped, ties go to the smaller id, and all candidates are returned if there are
    fewer than ``k``. An error is raised if a score in the result overflows a long.

    Rows with a null id, vector or component are dropped. Shorter vectors, including empty ones, are
    zero-padded. Rows with the same id are treated as a single query or candidate, using the highest score.
    Other columns are ignored. If either input is empty, the result is empty.
    """
    valid_df = _filter_valid_vectors(candidates, id, vector)
    centres = _select_centres(
        valid_df, min(MAX_CENTRES, math.ceil(valid_df.count() / block_rows))
    )
    candidate_side, query_side = (
        _partition_into_blocks(df, centres, block_rows)
        for df in (valid_df, _filter_valid_vectors(queries, id, vector))
    )
    index = save(_with_pivots(candidate_side.blocks, n_pivots))
    n_cores = valid_df.sparkSession.sparkContext.defaultParallelism
    n_replicas = min(query_side.count, math.ceil(2 * n_cores / candidate_side.count))

    def search_blocks(probes: DataFrame) -> DataFrame:
        """Search the probed blocks. If blocks are few, replicate each and split its probes across the replicas."""

        def partition_by_task(df: DataFrame) -> DataFrame:
            keyed_df = df.withColumn(
                "task", (F.col("block") * n_replicas + F.col("lane")).cast("int")
            )
            return keyed_df.repartitionById(
                min(candidate_side.count * n_replicas, MAX_TASKS), "task"
            )

        replicas = partition_by_task(
            index.withColumn(
                "lane", F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
            )
        )
        routed_probes = partition_by_task(
            probes.withColumn("lane", F.col("origin") % n_replicas)
        )
        return _search_tiles(
            routed_probes.join(
                replicas.select("task", "rows", "pivots", "distances").hint("merge"),
                "task",
            ),
            k,
        )

    initial_probes = query_side.blocks.select(
        _lookup_by_index(candidate_side.homes, "centre").alias("block"),
        F.col("block").alias("origin"),
        F.transform("rows", lambda row: row.withField("least", F.lit(LOWEST))).alias(
            "asked"
        ),
    )
    first_pass = save(search_blocks(initial_probes))
    matches = first_pass.union(
        search_blocks(
            _further_visits(first_pass, index, candidate_side.count, block_rows)
        )
    ).select(F.inline("found"))

    pairs = matches.repartition("query_id").groupBy("query_id", "id")
    best_scores = pairs.agg(F.max(F.struct("overflow", "score")).alias("own"))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("own"), "id")
    )
    score = F.when(F.col("own.overflow") == 0, F.col("own.score")).otherwise(
        F.raise_error("a score overflows a long")
    )
    top_k_df = best_scores.withColumn("rank", rank).filter(F.col("rank") <= k)
    return top_k_df.select(
        "query_id", "rank", F.col("id").alias(id), score.alias("score")
    )


def build_pivot_table(
    vectors: np.ndarray, n_pivots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select pivots by farthest-first traversal and return their row indices and their distances to all rows."""
    points = vectors.astype(float)
    min_distances = np.full(len(vectors), np.inf)
    pivots, distances = [], []
    for _ in range(min(n_pivots, len(vectors))):
        pivots.append(min_distances.argmax())
        distances.append(np.linalg.norm(points - points[pivots[-1]], axis=1))
        min_distances = np.minimum(min_distances, distances[-1])
    return np.array(pivots, np.int64), np.array(distances)


class PivotIndex:
    """Search index over one block of candidates, backed by its pivot distance table."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        pivots: np.ndarray,
        distances: np.ndarray,
    ) -> None:
        self._ids, self._vectors = ids, vectors
        self._pivots = vectors[pivots].astype(float)
        self._distances = distances.astype(np.float32)
        self._squares = (vectors * vectors).sum(axis=1).astype(float)
        self.n_scored = 0

    def search(
        self, query_id: int, query: np.ndarray, k: int, least: int = LOWEST
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` candidates with ``score >= least``, best first."""
        upper_bounds = self._score_limits(query.astype(float))
        order = np.flatnonzero((upper_bounds >= least) & (self._ids != query_id))
        order = order[np.argsort(-upper_bounds[order])]
        ids = scores = np.empty(0, np.int64)
        start, batch_size = 0, _INITIAL_BATCH_SIZE
        while start < len(order):
            batch = order[start : start + batch_size]
            start = start + batch_size
            batch_size = 2 * batch_size
            least = scores[-1] if len(ids) == k else least
            batch = batch[upper_bounds[batch] >= least]
            if not len(batch):
                break
            self.n_scored += len(batch)
            batch_scores = self._vectors[batch] @ query
            if (mask := batch_scores >= least).any():
                ids, scores = _top_k(
                    np.append(ids, self._ids[batch[mask]]),
                    np.append(scores, batch_scores[mask]),
                    k,
                )
        return ids, scores

    def _score_limits(self, query: np.ndarray) -> np.ndarray:
        query_distances = np.linalg.norm(self._pivots - query, axis=1).astype(
            np.float32
        )
        diffs = self._distances - query_distances[:, None]
        lower_bounds = np.abs(diffs, out=diffs).max(axis=0, initial=0).astype(float)
        # Rounding must never tighten a bound, so add a tolerance well above any floating-point error.
        tolerance = 1e-5 * (query @ query + self._squares.max(initial=0)) + 1
        return (query @ query + self._squares - lower_bounds**2) / 2 + tolerance


class _VectorBlocks(NamedTuple):
    """A DataFrame of ``block, centre, rows``, the block count, and the id of a non-empty block for each centre."""

    blocks: DataFrame
    count: int
    homes: list[int]


def _filter_valid_vectors(df: DataFrame, id: str, vector: str) -> DataFrame:
    dtype = (
        "double"
        if df.schema[vector].dataType.elementType.typeName() in ("float", "double")
        else "long"
    )
    typed_df = df.select(
        field(id).cast("long").alias("id"),
        field(vector).cast(f"array<{dtype}>").alias("vector"),
    )
    return save(
        typed_df.filter(F.col("id").isNotNull() & F.forall("vector", F.isnotnull))
    )


def _select_centres(df: DataFrame, count: int) -> np.ndarray:
    if count <= 1:
        return np.zeros((1, 0))
    sample = (
        df.orderBy(F.xxhash64("id", "vector"))
        .limit(SAMPLED_PER_CENTRE * count)
        .toArrow()
    )
    points = _to_matrix(sample["vector"].combine_chunks()).astype(float)
    return points[build_pivot_table(points, count)[0]]


def _partition_into_blocks(
    df: DataFrame, centres: np.ndarray, block_rows: int
) -> _VectorBlocks:
    """Partition rows into blocks by their nearest centre.

    A centre with more than ``block_rows`` rows is split into several blocks by a hash that includes the id,
    so even identical vectors are spread across blocks.
    """

    @F.arrow_udf("int")
    def assign_centre(vectors: pa.Array) -> pa.Array:
        points = _to_matrix(vectors, centres.shape[1])[:, : centres.shape[1]]
        return pa.array(
            (2 * points @ centres.T - (centres**2).sum(axis=1)).argmax(axis=1),
            pa.int32(),
        )

    df = df.withColumn("centre", F.lit(0))
    if len(centres) > 1:
        df = save(df.withColumn("centre", assign_centre("vector")))
    row_hash = F.xxhash64("id", "vector")
    centre_stats = {
        centre: stats
        for centre, *stats in df.groupBy("centre")
        .agg(F.count("*"), F.min(row_hash))
        .collect()
    }
    block_counts = [
        math.ceil(centre_stats.get(centre, [0])[0] / block_rows)
        for centre in range(len(centres))
    ]
    *offsets, n_blocks = lengths_to_offsets(np.array(block_counts)).tolist()
    block_id = _lookup_by_index(offsets, "centre") + F.pmod(
        row_hash, _lookup_by_index(block_counts, "centre")
    )
    blocks = df.groupBy(block_id.alias("block"), "centre").agg(
        F.collect_list(F.struct("id", "vector")).alias("rows")
    )
    nonempty_blocks = {
        centre: offsets[centre] + min_hash % block_counts[centre]
        for centre, (_, min_hash) in centre_stats.items()
    }
    fallback = min(nonempty_blocks.values(), default=0)
    return _VectorBlocks(
        blocks,
        max(n_blocks, 1),
        [nonempty_blocks.get(centre, fallback) for centre in range(len(centres))],
    )


def _lookup_by_index(values: list[int], index_col: str) -> Column:
    return F.get(
        F.from_json(F.lit(json.dumps(values)), "array<long>"), F.col(index_col)
    )


def _with_pivots(blocks: DataFrame, n_pivots: int) -> DataFrame:
    """Add each block's pivot distance table, plus the centroid (``middle``) and ``radius`` of its bounding ball."""

    def index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_rows(batches):
            points = _to_matrix(block["rows"].flatten().field("vector")).astype(float)
            (pivots, distances), centroid = build_pivot_table(
                points[_is_within_norm_limit(points)], n_pivots
            ), points.mean(axis=0)
            index_values = (
                pivots,
                distances.tobytes(),
                centroid,
                np.linalg.norm(points - centroid, axis=1).max(),
            )
            names = [*block.column_names, "pivots", "distances", "middle", "radius"]
            yield pa.record_batch(
                [*block.columns, *(pa.array([value]) for value in index_values)], names
            )

    index_schema = (
        "pivots array<long>, distances binary, middle array<double>, radius double"
    )
    return blocks.mapInArrow(index_blocks, f"{blocks.schema.toDDL()}, {index_schema}")


def _further_visits(
    first: DataFrame, index: DataFrame, n_blocks: int, block_rows: int
) -> DataFrame:
    """Build the second-pass probes: route each query to the other blocks that could still hold a top-k candidate."""
    n_buckets = math.ceil(n_blocks / block_rows)
    probes = first.select("block", "origin", "asked")
    ball = F.struct("block", "middle", "radius")
    bounds_df = index.groupBy(hash_bucket(n_buckets, "block").alias("list")).agg(
        F.collect_list(ball).alias("balls")
    )
    replicated_probes = probes.withColumn(
        "list", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_buckets - 1)))
    )

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            query_rows, bounds = row["asked"].flatten(), row["balls"].flatten()
            queries, centroids = (
                matrix.astype(float)
                for matrix in _to_matrices(
                    query_rows.field("vector"), bounds.field("middle")
                )
            )
            norms = np.linalg.norm(queries, axis=1)
            thresholds = query_rows.field("least").to_numpy()
            for block, centroid, radius in zip(
                bounds.field("block"), centroids, bounds.field("radius"), strict=True
            ):
                padded_radius = 1.000001 * radius.as_py() + 1e-6 * np.linalg.norm(
                    centroid
                )
                eligible = query_rows.filter(
                    ~(queries @ centroid + norms * padded_radius + 1 < thresholds)
                )
                if len(eligible) and block != row["block"][0]:
                    query_list = pa.ListArray.from_arrays(
                        [0, len(eligible)], eligible, row["asked"].type
                    )
                    yield pa.record_batch(
                        {
                            "block": [block.as_py()],
                            "origin": row["origin"],
                            "asked": query_list,
                        }
                    )

    return salted_join(replicated_probes, save(bounds_df), "list", "origin").mapInArrow(
        route_queries, probes.schema
    )


def _search_tiles(tiles: DataFrame, k: int) -> DataFrame:
    """Search each tile and return its matches in ``found``, along with a new score threshold for each query."""
    schema = f"{tiles.select('block', 'origin', 'asked').schema.toNullable().toDDL()}, found array<struct<{_RESULT_SCHEMA}>>"
    matches_type = pa.list_(
        pa.struct(dict.fromkeys(["query_id", "id", "overflow", "score"], pa.int64()))
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in _iter_rows(batches):
            query_rows = tile["asked"].flatten()
            matches = []
            thresholds = []
            for query_id, top_k in zip(
                query_rows.field("id").to_pylist(),
                _search_tile(query_rows, tile, k),
                strict=True,
            ):
                matches += [
                    (query_id, candidate_id, *_clamp_to_long(score))
                    for candidate_id, score in top_k
                ]
                thresholds.append(matches[-1][-1] if len(top_k) == k else LOWEST)
            query_rows = pa.StructArray.from_arrays(
                [*query_rows.flatten()[:2], thresholds], ["id", "vector", "least"]
            )
            probe_keys = {"block": tile["block"], "origin": tile["origin"]}
            query_list = pa.ListArray.from_arrays([0, len(query_rows)], query_rows)
            yield pa.record_batch(
                probe_keys
                | {"asked": query_list, "found": pa.array([matches], matches_type)}
            )

    return tiles.mapInArrow(search_partition, schema)


def _search_tile(
    asked: pa.StructArray, tile: pa.RecordBatch, k: int
) -> Iterator[list[tuple[int, int]]]:
    candidates = tile["rows"].flatten()
    ids, (queries, vectors) = candidates.field("id").to_numpy(), _to_matrices(
        asked.field("vector"), candidates.field("vector")
    )
    within_limit = _is_within_norm_limit(vectors)
    pivots = tile["pivots"].flatten().to_numpy()
    distances = np.frombuffer(tile["distances"][0].as_py()).reshape(
        len(pivots), within_limit.sum()
    )
    index = PivotIndex(
        ids[within_limit], vectors[within_limit].astype(np.int64), pivots, distances
    )
    to_python_int = np.frompyfunc(int, 1, 1)
    oversized_rows = np.flatnonzero(~within_limit)
    query_fields = (asked.field(name).to_pylist() for name in ("id", "least"))
    for query, fits_int64, query_id, threshold in zip(
        queries, _is_within_norm_limit(queries), *query_fields, strict=True
    ):
        top_ids, scores = (
            index.search(query_id, query.astype(np.int64), k, threshold)
            if fits_int64
            else (ids[:0], ids[:0])
        )
        fallback_rows = oversized_rows if fits_int64 else np.arange(len(ids))
        if len(fallback_rows := fallback_rows[ids[fallback_rows] != query_id]):
            exact_scores = to_python_int(vectors[fallback_rows]) @ to_python_int(query)
            top_ids, scores = _top_k(
                np.append(top_ids, ids[fallback_rows]),
                np.append(scores.astype(object), exact_scores),
                k,
            )
        yield list(zip(top_ids.tolist(), scores.tolist(), strict=True))


def _clamp_to_long(score: int) -> tuple[int, int]:
    """On which side a score overflows a long, if on any, and the nearest long."""
    return (score > HIGHEST) - (score < LOWEST), min(max(score, LOWEST), HIGHEST)


def _top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    id_order = np.argsort(ids)
    order = id_order[np.argsort(-scores[id_order], kind="stable")]
    first_occurrences = np.sort(np.unique(ids[order], return_index=True)[1])[:k]
    return ids[order[first_occurrences]], scores[order[first_occurrences]]


def _is_within_norm_limit(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors.astype(float)).sum(axis=1) < MAX_SQUARED_NORM


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))


def _to_matrices(*arrays: pa.ListArray) -> list[np.ndarray]:
    width = max(array.value_lengths().to_numpy().max() for array in arrays)
    return [_to_matrix(array, width) for array in arrays]


def _to_matrix(vectors: pa.ListArray, min_width: int = 0) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy().astype(np.int64)
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)), values.dtype)
    matrix.reshape(-1)[
        concat_ranges(np.arange(len(vectors)) * matrix.shape[1], lengths)
    ] = values
    return matrix

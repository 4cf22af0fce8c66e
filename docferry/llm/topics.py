"""Unsupervised topic clustering with spherical k-means on hashed term frequencies, excluding short words.

Each language's mean direction is projected out first, so that documents do not simply cluster by language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docferry.functions.schemas import field
from docferry.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    hash_strings,
    lengths_to_offsets,
    split_words,
    split_text_batches,
)
from docferry.llm.columns import text_or_empty, with_struct_fields
from docferry.llm.tables import save, with_rank

N_DIMENSIONS = 512
# Words with fewer bytes than this are mostly stop words.
MIN_TERM_BYTES = 5
# Number of texts required per topic, and for a language to get its own baseline.
MIN_TEXTS = 32
SLICE_BYTES, SLICE_ROWS = 1 << 21, 2_048
N_STARTS, N_STEPS = 4, 15
# Sparse vectors store one TERM_DTYPE record per nonzero slot and are densified DENSE_BATCH_ROWS at a time.
TERM_DTYPE = np.dtype([("slot", "<u2"), ("weight", "<f4")])
DENSE_BATCH_ROWS = 128


@dataclass(frozen=True)
class TopicModel:
    """Per-language mean vectors (the global mean is keyed by None) and topic centroids."""

    baselines: Mapping[str | None, np.ndarray]
    centres: np.ndarray

    def distinctive(
        self, vectors: np.ndarray, languages: Sequence[str | None]
    ) -> np.ndarray:
        """Project out the language baseline, since that component grows with text length regardless of topic."""
        unique_langs, codes = _factorize_languages(languages)
        projections = _l2_normalize(
            np.array(
                [
                    self.baselines.get(lang, self.baselines[None])
                    for lang in unique_langs
                ]
            )
        )[codes]
        projections *= np.einsum("ij,ij->i", vectors, projections)[:, None]
        return np.subtract(vectors, projections, out=projections)


def fit_topics(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    n_topics: int = 8,
) -> TopicModel:
    """Fit up to ``n_topics`` topics on the full text of every document. Ids only affect centroid initialization.

    The texts are scanned once and their sparse vectors are materialized. Each iteration is a distributed pass over
    all vectors, and the driver collects only one vector per language or topic.

    Null texts are treated as empty and other columns are ignored. Small or empty inputs get fewer topics (at least one).
    """

    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, SLICE_BYTES, SLICE_ROWS):
            yield batch.drop_columns("text").append_column(
                "terms", _encode_sparse_vectors(compute_term_vectors(batch["text"])[1])
            )

    texts = docs.select(
        F.xxhash64(field(id)), field(lang).cast("string"), text_or_empty(text)
    ).toDF("draw", "lang", "text")
    vectors = texts.mapInArrow(
        vectorize_batches, "draw long, lang string, terms binary"
    )
    vectors = save(vectors.withColumn("content", F.xxhash64("lang", "terms")))
    n_texts = vectors.count()
    if not n_texts:
        return TopicModel({None: np.zeros(N_DIMENSIONS)}, np.zeros((1, N_DIMENSIONS)))
    topics = TopicModel(_compute_language_means(vectors, n_texts), np.empty(0))
    initial_centroids = _init_centroids(
        vectors, topics, n_texts, max(1, min(n_topics, n_texts // MIN_TEXTS))
    )
    return replace(
        topics, centres=_spherical_k_means(vectors, topics, initial_centroids)
    )


def with_topics(
    docs: DataFrame, topics: TopicModel, text: str = "text", lang: str = "lang"
) -> DataFrame:
    """Add ``n_tokens`` (word count) and the nearest ``topic`` in a single pass, without truncating the text.

    Null texts are treated as empty, and duplicate rows get the same topic. Input columns that share a name with an
    output column are overwritten, and all others are preserved. Empty input returns an empty DataFrame.
    """

    @F.arrow_udf("n_tokens long, topic string")
    def assign_topics(texts: pa.Array, languages: pa.Array) -> pa.Array:
        results = []
        for batch in split_text_batches(
            [pa.record_batch({"text": texts, "lang": languages})],
            SLICE_BYTES,
            SLICE_ROWS,
        ):
            n_words, vectors = compute_term_vectors(batch["text"])
            similarities = np.round(
                topics.distinctive(vectors, batch["lang"].to_pylist())
                @ topics.centres.T,
                9,
            )
            topic_names = [
                f"topic {topic_id}" for topic_id in similarities.argmax(axis=1)
            ]
            results.append(
                pa.StructArray.from_arrays(
                    [n_words, topic_names], ["n_tokens", "topic"]
                )
            )
        return pa.concat_arrays(results)

    return with_struct_fields(
        docs, assign_topics(text_or_empty(text), field(lang).cast("string"))
    )


def compute_term_vectors(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word count and the L2-normalized square roots of its hashed term frequencies."""
    words = split_words(pc.ascii_lower(texts))
    is_term = pc.binary_length(words.vocabulary).to_numpy() >= MIN_TERM_BYTES
    slots = np.where(
        is_term, hash_strings(words.vocabulary) % N_DIMENSIONS, N_DIMENSIONS
    ).astype(np.int64)
    n_words = np.diff(words.offsets)
    width = N_DIMENSIONS + 1
    flat_indices = (
        np.repeat(np.arange(len(texts)) * width, n_words) + slots[words.codes]
    )
    counts = np.bincount(flat_indices, minlength=len(texts) * width).reshape(-1, width)[
        :, :-1
    ]
    return n_words, _l2_normalize(np.sqrt(counts)).astype(np.float32)


def _compute_language_means(
    vectors: DataFrame, n_texts: int
) -> dict[str | None, np.ndarray]:
    """Return the mean vector of each language with at least ``MIN_TEXTS`` texts, and the global mean keyed by None."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unique_langs, codes = _factorize_languages(batch["lang"].to_pylist())
            rows, terms = _decode_terms(batch)
            flat_indices = codes[rows] * N_DIMENSIONS + terms["slot"]
            sums = np.bincount(
                flat_indices, terms["weight"], len(unique_langs) * N_DIMENSIONS
            ).reshape(len(unique_langs), -1)
            lang_indices, slots = sums.nonzero()
            languages = pa.array(unique_langs, pa.string()).take(lang_indices)
            yield pa.record_batch(
                {
                    "lang": languages,
                    "slot": slots,
                    "part": sums[lang_indices, slots].astype(float),
                }
            )

    lang_counts = (
        vectors.groupBy("lang")
        .count()
        .filter(F.col("lang").isNotNull() & (F.col("count") >= MIN_TEXTS))
    )
    lang_counts = dict(lang_counts.collect()) | {None: n_texts}
    partial_sums = vectors.select("lang", "terms").mapInArrow(
        compute_partial_sums, "lang string, slot long, part double"
    )
    lang_key = F.when(
        F.col("lang").isin([lang for lang in lang_counts if lang is not None]),
        F.col("lang"),
    )
    sums = {lang: np.zeros(N_DIMENSIONS) for lang in lang_counts}
    for lang, slot, total in (
        partial_sums.groupBy(lang_key, "slot").agg(F.sum("part")).collect()
    ):
        sums[lang][slot] = total
    sums[None] = sum(sums.values())
    return {lang: sums[lang] / count for lang, count in lang_counts.items()}


def _init_centroids(
    vectors: DataFrame, topics: TopicModel, n_texts: int, n_clusters: int
) -> np.ndarray:
    """Initialize ``N_STARTS`` sets of ``n_clusters`` centroids, each by farthest-first traversal from a random text."""
    ranks = np.random.default_rng(0).integers(n_texts, size=N_STARTS).tolist()
    ranked_df = with_rank(vectors.select("draw"), ["draw"])
    hash_by_rank = dict(
        ranked_df.filter(F.col("rank").isin(ranks)).select("rank", "draw").collect()
    )
    seed_hashes = [hash_by_rank[rank] for rank in ranks]
    centroids = _select_min_score_points(
        vectors.filter(F.col("draw").isin(seed_hashes)),
        topics,
        lambda id_hashes, _: id_hashes[:, None] != seed_hashes,
    )
    while centroids.shape[1] < n_clusters:
        farthest_points = _select_min_score_points(
            vectors,
            topics,
            lambda _, points: _cosine_similarity(points, centroids).max(axis=2),
        )
        centroids = np.concatenate([centroids, farthest_points], axis=1)
    return centroids


def _select_min_score_points(
    vectors: DataFrame,
    topics: TopicModel,
    score_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Return the point minimizing ``score_fn(id_hashes, points)`` per restart, breaking ties by id and content hash."""

    def find_partition_minima(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        best_by_restart = {}
        for batch, points in _iter_centered_vectors(batches, topics):
            id_hashes = batch["draw"].to_numpy()
            content_hashes = batch["content"].to_numpy()
            for restart, scores in enumerate(
                score_fn(id_hashes, points).T.astype(float)
            ):
                tied_rows = np.flatnonzero(scores == scores.min())
                row = tied_rows[
                    np.lexsort((content_hashes[tied_rows], id_hashes[tied_rows]))[0]
                ]
                sort_key = scores[row], id_hashes[row], content_hashes[row]
                if (
                    restart not in best_by_restart
                    or sort_key < best_by_restart[restart][:3]
                ):
                    best_by_restart[restart] = *sort_key, points[row].copy()
        if best_by_restart:
            columns = list(best_by_restart), *map(
                list, zip(*best_by_restart.values(), strict=True)
            )
            yield pa.record_batch(
                list(columns), ["start", "score", "draw", "content", "point"]
            )

    candidates = vectors.mapInArrow(
        find_partition_minima,
        "start long, score double, draw long, content long, point array<double>",
    )
    best_points = dict(
        candidates.groupBy("start")
        .agg(F.min_by("point", F.struct("score", "draw", "content")))
        .collect()
    )
    return np.array([[best_points[restart]] for restart in range(N_STARTS)])


def _spherical_k_means(
    vectors: DataFrame, topics: TopicModel, centroids: np.ndarray
) -> np.ndarray:
    """Run spherical k-means and return the best restart's centroids. All restarts share each pass over the data."""
    sums = _sum_by_cluster(vectors, topics, centroids)
    for _ in range(N_STEPS):
        if np.allclose(_l2_normalize(sums), centroids, rtol=0, atol=1e-12):
            break
        centroids = _l2_normalize(sums)
        sums = _sum_by_cluster(vectors, topics, centroids)
    total_similarity = (sums * centroids).sum(axis=(1, 2))
    return centroids[
        np.isclose(total_similarity, total_similarity.max(), rtol=1e-12).argmax()
    ]


def _sum_by_cluster(
    vectors: DataFrame, topics: TopicModel, centroids: np.ndarray
) -> np.ndarray:
    """Assign points to their nearest centroid and return the per-cluster sums for each restart."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(centroids.size)
        for _, points in _iter_centered_vectors(batches, topics):
            assignments = np.eye(centroids.shape[1])[
                _cosine_similarity(points, centroids).argmax(axis=2)
            ]
            sums += (assignments.reshape(len(points), -1).T @ points).ravel()
        flat_indices = np.flatnonzero(sums)
        yield pa.record_batch({"cell": flat_indices, "part": sums[flat_indices]})

    partial_sums = vectors.select("lang", "terms").mapInArrow(
        compute_partial_sums, "cell long, part double"
    )
    totals = partial_sums.groupBy("cell").agg(F.sum("part").alias("total")).toArrow()
    sums = np.zeros(centroids.size)
    sums[totals["cell"].to_numpy()] = totals["total"].to_numpy()
    return sums.reshape(centroids.shape)


def _iter_centered_vectors(
    batches: Iterator[pa.RecordBatch], topics: TopicModel
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield mini-batches and their dense vectors, L2-normalized after projecting out the language baseline."""
    for batch in batches:
        for start in range(0, len(batch), DENSE_BATCH_ROWS):
            mini_batch = batch.slice(start, DENSE_BATCH_ROWS)
            rows, terms = _decode_terms(mini_batch)
            vectors = np.zeros((len(mini_batch), N_DIMENSIONS))
            vectors.ravel()[rows * N_DIMENSIONS + terms["slot"]] = terms[
                "weight"
            ].astype(float)
            yield mini_batch, _l2_normalize(
                topics.distinctive(vectors, mini_batch["lang"].to_pylist())
            )


def _cosine_similarity(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return similarities indexed by (point, restart, centroid), rounded so summation order does not affect ties."""
    return np.round(points @ centroids.reshape(-1, N_DIMENSIONS).T, 9).reshape(
        len(points), *centroids.shape[:2]
    )


def _encode_sparse_vectors(vectors: np.ndarray) -> pa.Array:
    rows, slots = vectors.nonzero()
    terms = np.empty(len(rows), TERM_DTYPE)
    terms["slot"], terms["weight"] = slots, vectors[rows, slots]
    return to_binary_array(
        terms.view(np.uint8),
        lengths_to_offsets(np.count_nonzero(vectors, axis=1)) * TERM_DTYPE.itemsize,
    )


def _decode_terms(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Decode sparse vectors into parallel arrays of row indices and term records."""
    data, offsets = get_bytes_and_offsets(batch["terms"])
    return np.repeat(
        np.arange(len(batch)), np.diff(offsets) // TERM_DTYPE.itemsize
    ), data.view(TERM_DTYPE)


def _factorize_languages(
    languages: Sequence[str | None],
) -> tuple[list[str | None], np.ndarray]:
    index_by_lang = {lang: index for index, lang in enumerate(dict.fromkeys(languages))}
    return list(index_by_lang), np.array(
        [index_by_lang[lang] for lang in languages], np.int64
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (
        vectors
        / np.maximum(np.sqrt(np.einsum("...i,...i->...", vectors, vectors)), 1e-6)[
            ..., None
        ]
    )

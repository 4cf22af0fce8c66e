"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. Compute each document's shingle set fingerprint, MinHash LSH band keys and odd sketch in one pass.
2. Deduplicate by fingerprint; only the document with the smallest id continues as the representative.
3. Compare documents that share a band key by their sketches, with a wide error margin. The connected
   components are candidate clusters. All members of an oversized bucket are candidates without comparison.
4. Verify links within each cluster on the full shingle sets. Large clusters are split first to avoid
   an all-pairs comparison. Only this step shuffles the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docferry.functions.schemas import field
from docferry.llm import odd_sketches
from docferry.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    split_text_batches,
)
from docferry.llm.columns import text_or_empty
from docferry.llm.components import Matcher, connected_components, link_within_groups
from docferry.llm.crowds import split_large_groups
from docferry.llm.tables import save
from docferry.operators.joins import join_salted_summary, aggregate_with_salts

SLICE_BYTES, SLICE_ROWS = 1 << 20, 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and candidate search settings for near-duplicate detection.

    With the defaults, LSH misses two in a million pairs at the threshold, and far fewer above it.
    The margin is six standard errors of the sketch estimate. Lower thresholds need narrower bands.
    """

    shingle_words: int = 5
    min_percent: int = 75
    n_bands: int = 48
    band_width: int = 5
    sketch_margin: float = 0.14
    # Size limits for pairwise comparison of buckets and clusters, and for each task's blocks. None reduces recall.
    sketches_per_block: int = 512
    texts_per_cluster: int = 64
    shingles_per_block: int = 500_000


def group_near_duplicates(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Linked documents form a connected component, identified by its smallest id; that document is marked
    as kept. Ids must be integers. Shingles are compared by 64-bit hashes, and texts are not truncated.

    A null text, or one without words, has no shingles and is never linked. Rows with the same id are
    treated as one document, linked through any of their texts. A row with a null id is kept and has a null
    component. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    if similarity.n_bands * similarity.band_width > odd_sketches.N_SAMPLES:
        raise ValueError(f"the bands may use at most {odd_sketches.N_SAMPLES} samples")
    texts = docs.select(
        field(id).cast("long").alias("id"), text_or_empty(text).alias("text")
    )
    signatures = save(_compute_signatures(texts, similarity))
    valid_signatures = signatures.filter("id IS NOT NULL AND n_shingles > 0")

    signature_aggs = {name: F.first(name) for name in ("n_shingles", "bands", "sketch")}
    distinct_sets = save(
        aggregate_with_salts(
            valid_signatures,
            "fingerprint",
            "id",
            root=F.min("id"),
            size=F.count("*"),
            **signature_aggs,
        )
    )
    duplicate_sets = distinct_sets.filter("size > 1").select(
        "fingerprint", "salts", "root"
    )
    exact_duplicates = join_salted_summary(
        valid_signatures.select("id", "fingerprint"),
        duplicate_sets,
        "fingerprint",
        "id",
    )
    representatives = distinct_sets.withColumnRenamed("root", "id")

    # Nearly all buckets are singletons, so filter them out early, while the rows are narrowest.
    bands = representatives.select(F.explode("bands").alias("group"), "id")
    shared_keys = aggregate_with_salts(bands, "group", "id", size=F.count("*")).filter(
        "size > 1"
    )
    buckets = save(join_salted_summary(bands, shared_keys, "group", "id"))
    candidates = connected_components(
        _find_candidate_links(buckets, representatives, similarity)
    )

    clusters = candidates.union(candidates.select("root", "root").distinct()).toDF(
        "id", "group"
    )
    weights = representatives.select("id", F.col("n_shingles").alias("weight"))
    # The larger a document's buckets, the more similar it is to the others on average.
    centralities = buckets.groupBy("id").agg(F.sum("size").alias("centrality"))
    clusters = save(clusters.join(weights, "id").join(centralities, "id"))
    # Candidates grow with the corpus, so never broadcast them; a shuffle hash join avoids sorting the texts.
    full_texts = save(
        texts.join(clusters.hint("shuffle_hash"), "id", "semi").withColumnRenamed(
            "text", "payload"
        )
    )
    links = _verify_candidate_links(clusters, full_texts, similarity)

    components = connected_components(
        links.union(exact_duplicates.select("id", "root"))
    )
    return (
        signatures.select("id", "n_shingles")
        .join(components, "id", "left")
        .select(
            F.col("id").alias(id),
            "n_shingles",
            F.coalesce("root", "id").alias("component_id"),
            F.col("root").isNull().alias("kept"),
        )
    )


def _find_candidate_links(
    buckets: DataFrame, representatives: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    is_oversized = F.col("size") > similarity.sketches_per_block
    members = buckets.filter(~is_oversized).select(
        "group", "id", F.lit(1).cast("long").alias("weight")
    )
    sketches = representatives.select("id", F.col("sketch").alias("payload"))
    sketch_links = link_within_groups(
        members, sketches, _sketch_matcher(similarity), similarity.sketches_per_block
    )
    oversized = buckets.filter(is_oversized)
    oversized_links = join_salted_summary(
        oversized,
        aggregate_with_salts(oversized, "group", "id", root=F.min("id")),
        "group",
        "id",
    )
    return sketch_links.union(oversized_links.select("id", "root"))


def _verify_candidate_links(
    clusters: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    matcher = _exact_matcher(similarity)
    links, clusters = split_large_groups(
        clusters,
        texts,
        matcher,
        shingle_words=similarity.shingle_words,
        min_percent=similarity.min_percent,
        max_size=similarity.texts_per_cluster,
        block_weight=similarity.shingles_per_block,
    )
    return reduce(
        DataFrame.union,
        links,
        link_within_groups(clusters, texts, matcher, similarity.shingles_per_block),
    )


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, SLICE_BYTES, SLICE_ROWS):
            shingles, offsets = odd_sketches.shingle_sets(
                batch["text"], similarity.shingle_words
            )
            samples = odd_sketches.minhash_samples(shingles, offsets)
            bands = odd_sketches.band_keys(
                samples, similarity.n_bands, similarity.band_width
            ).view(np.int64)
            fingerprints = np.stack(
                [
                    segment_sums(shingles, offsets),
                    segment_sums(mix64(shingles), offsets),
                ],
                axis=1,
            )
            row_offsets = np.arange(len(batch) + 1, dtype=np.int32)
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "n_shingles": np.diff(offsets),
                    "fingerprint": _rows_to_binary(fingerprints),
                    "bands": pa.ListArray.from_arrays(
                        row_offsets * similarity.n_bands, bands.ravel()
                    ),
                    "sketch": _rows_to_binary(odd_sketches.build_odd_sketches(samples)),
                }
            )

    return texts.mapInArrow(
        compute_batch_signatures,
        "id long, n_shingles long, fingerprint binary, bands array<long>, sketch binary",
    )


def _rows_to_binary(matrix: np.ndarray) -> pa.Array:
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _sketch_matcher(similarity: SimilarityConfig) -> Matcher:
    threshold = similarity.min_percent / 100 - similarity.sketch_margin

    def build_predicate(payloads: pa.Array):
        sketches = (
            get_bytes_and_offsets(payloads)[0]
            .view(np.uint64)
            .reshape(len(payloads), -1)
        )
        return (
            lambda probe, candidates: odd_sketches.estimate_similarity(
                sketches[probe], sketches[candidates]
            )
            >= threshold
        )

    return build_predicate


def _exact_matcher(similarity: SimilarityConfig) -> Matcher:
    def build_predicate(payloads: pa.Array):
        shingles, offsets = odd_sketches.shingle_sets(
            payloads, similarity.shingle_words
        )
        distinct, codes = np.unique(shingles, return_inverse=True)
        sizes = np.diff(offsets)
        in_probe = np.zeros(len(distinct), np.int32)

        def matches(probe: int, candidates: np.ndarray) -> np.ndarray:
            probe_codes = codes[offsets[probe] : offsets[probe + 1]]
            in_probe[probe_codes] = 1
            intersection = segment_sums(
                in_probe[codes[concat_ranges(offsets[candidates], sizes[candidates])]],
                lengths_to_offsets(sizes[candidates]),
            )
            in_probe[probe_codes] = 0
            union = sizes[probe] + sizes[candidates] - intersection
            return (union > 0) & (
                100 * intersection.astype(np.int64) >= similarity.min_percent * union
            )

        return matches

    return build_predicate

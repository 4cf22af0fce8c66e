"""Score texts with an n-gram language model of the corpus, smoothed by deleted interpolation.

A token's probability is a mixture of a uniform distribution and the maximum-likelihood estimates of
orders 1 to n. The weights depend on the longest context seen in training and on its frequency. They
are learned by expectation-maximisation on a held-out ("deleted") subset of the training documents;
scoring then uses the counts from all training documents.

The counts stay distributed, and no n-gram is pruned. Documents are encoded in blocks. Each block
sends its distinct n-grams, as 64-bit hashes with local counts, to the shards that own them, and each
shard responds with the global counts. A frequent n-gram is therefore sent only once per block, which
avoids hot keys. With very many shards, requests are merged by intermediate relays, which bounds the
fan-out of each sender and keeps the number of messages linear in the size of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docferry.functions.schemas import field
from docferry.llm.arrays import (
    GOLDEN_GAMMA,
    hash_strings,
    mix64,
    lengths_to_offsets,
    segment_sums,
    split_words,
    split_text_batches,
)
from docferry.llm.columns import text_or_empty
from docferry.llm.tables import save
from docferry.operators.joins import hash_bucket

# Document roles: training, held out to fit the weights, and scoring only. Each block has a single role.
COUNTED, DELETED, UNSEEN = range(3)
# Sentinel hashes for the end-of-text and start-of-text tokens.
END, START = np.uint64(1), np.uint64(2)
# To fit the weights, log probabilities are quantised to quarter bits; the last level means zero probability.
LEVELS_PER_BIT, ZERO_LEVEL = 4, 255
# Bucket index: highest order with a seen context * BUCKETS_PER_ORDER + floor(log2(context count)).
BUCKETS_PER_ORDER = 64
EM_STEPS, PRIOR_COUNT = 200, 0.5
# Blocks are scored in batches of whole documents to keep the intermediate arrays small.
_TOKENS_PER_BATCH = 1 << 14
_REQUEST_SCHEMA = "shard long, block long, role int, key_gaps binary, counts binary"
_RESPONSE_SCHEMA = "block long, shard long, trained binary, counted binary, n_trained long, n_counted long"


@dataclass(frozen=True)
class LanguageModelConfig:
    """Model hyperparameters and partitioning settings. Partitioning does not affect the counts."""

    order: int = 3
    # One in this many training documents is held out to fit the interpolation weights.
    deleted_one_in: int = 10
    block_bytes: int = 4 << 20
    tokens_per_shard: int = 1_000_000
    max_fan_out: int = 256


@dataclass(frozen=True)
class _TrainingTotals:
    """Training corpus totals. ``n_tokens`` and ``n_distinct`` may be arrays with one value per scored token."""

    n_documents: int
    n_tokens: int | np.ndarray
    n_distinct: int | np.ndarray


def score_texts(
    docs: DataFrame,
    trains: Column,
    id: str = "doc_id",
    text: str = "text",
    model: LanguageModelConfig = LanguageModelConfig(),
) -> DataFrame:
    """Train on the rows where ``trains`` is true, and score all rows.

    Tokens are the ASCII-lowercased words plus one end token. Returns the id, ``trains``, ``n_tokens``,
    ``n_known`` (in-vocabulary tokens), ``train_tokens``, and two log10 probabilities of the whole text:
    ``base_score`` from unigrams with add-one smoothing, and ``score`` from the interpolated model.
    Out-of-vocabulary words share one extra vocabulary entry. A training text's own counts inflate its score,
    so ``left_out_score`` excludes them. Use that score for filtering; for other texts it equals ``score``.

    A null or empty text consists of the end token only. Each row is counted and scored separately, even
    if its id is null or duplicated, and a null ``trains`` is treated as false. Without training data, scores
    are 0. A very long text is processed whole, in its own block. Other columns are ignored, and empty
    input produces empty output.
    """
    if not 1 <= model.order <= 6:
        raise ValueError(f"the order must be from 1 to 6, not {model.order}")
    is_held_out = hash_bucket(model.deleted_one_in, F.lit("deleted"), field(id)) == 0
    role = F.when(trains & is_held_out, DELETED).when(trains, COUNTED).otherwise(UNSEEN)
    texts = docs.select(
        field(id).cast("long").alias("id"),
        role.alias("role"),
        text_or_empty(text).alias("text"),
    )
    blocks = save(_encode_blocks(texts, model.block_bytes))
    sizes_by_role = {
        row[0]: row[1:]
        for row in blocks.groupBy("role")
        .agg(F.sum(F.size("ids")), F.sum("n_tokens"))
        .collect()
    }
    counted_size, held_out_size, unseen_size = (
        np.array(sizes_by_role.get(role_id, (0, 0)))
        for role_id in (COUNTED, DELETED, UNSEEN)
    )
    n_shards = max(
        1,
        math.ceil(
            (counted_size + held_out_size + unseen_size)[1] / model.tokens_per_shard
        ),
    )

    responses = [
        save(_count_ngrams(blocks, n, n_shards, model.max_fan_out))
        for n in range(1, model.order + 1)
    ]
    vocab_sizes = (
        responses[0]
        .agg(*(F.zeroifnull(F.sum(name)) for name in ("n_counted", "n_trained")))
        .first()
    )
    responses = reduce(DataFrame.union, responses)
    weights = _learn_weights(
        blocks,
        responses,
        _TrainingTotals(*counted_size.tolist(), vocab_sizes[0]),
        model.order,
    )
    totals = _TrainingTotals(*(counted_size + held_out_size).tolist(), vocab_sizes[1])

    def score_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        offsets, keys = _hash_ngrams(block, model.order)
        counts = _lookup_counts(keys, block_responses)
        is_training = block["role"][0].as_py() != UNSEEN
        batch_starts = np.unique(offsets[:-1] // _TOKENS_PER_BATCH, return_index=True)[
            1
        ]
        batch_scores = []
        for start, stop in pairwise([*batch_starts, len(offsets) - 1]):
            batch_inputs = (
                [values[offsets[start] : offsets[stop]] for values in by_order]
                for by_order in (keys, counts)
            )
            batch_scores.append(
                _compute_scores(
                    offsets[start : stop + 1] - offsets[start],
                    *batch_inputs,
                    is_training,
                    totals,
                    weights,
                )
            )
        return (
            pa.concat_tables(batch_scores)
            .add_column(0, "id", block["ids"][0].values)
            .combine_chunks()
        )

    schema = "id long, trains boolean, n_tokens long, n_known long, train_tokens long"
    schema += ", base_score double, score double, left_out_score double"
    return (
        _cogroup_responses(blocks, responses, "trained")
        .applyInArrow(score_block, schema)
        .withColumnRenamed("id", id)
    )


def fit_weights(estimates: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit mixture weights for the columns of ``estimates`` by expectation-maximisation, weighting rows by ``counts``."""
    weights = np.full(estimates.shape[1], 1 / estimates.shape[1])
    for _ in range(EM_STEPS):
        expected_counts = (
            weights * ((counts / (estimates @ weights)) @ estimates) + PRIOR_COUNT
        )
        weights = expected_counts / expected_counts.sum()
    return weights


def _encode_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << 32
        for block_id, (role, rows) in enumerate(
            _batch_by_role(batches, block_bytes), first_block_id
        ):
            words = split_words(pc.ascii_lower(rows["text"]))
            # Frequent words get small codes, which compress well; code 0 is the end token.
            by_frequency = np.argsort(
                -np.bincount(words.codes, minlength=len(words.vocabulary))
            )
            codes = np.insert(
                np.argsort(by_frequency)[words.codes] + 1, words.offsets[1:], 0
            )
            yield pa.record_batch(
                {
                    "block": [block_id],
                    "role": pa.array([role], pa.int32()),
                    "n_tokens": [len(codes)],
                    "ids": pa.ListArray.from_arrays([0, len(rows)], rows["id"]),
                    "lengths": [_compress(np.diff(words.offsets) + 1)],
                    "codes": [_compress(codes)],
                    "hashes": [
                        np.append(
                            END, hash_strings(words.vocabulary)[by_frequency]
                        ).tobytes()
                    ],
                }
            )

    schema = "block long, role int, n_tokens long, ids array<long>, lengths binary, codes binary, hashes binary"
    return texts.mapInArrow(encode_partition, schema)


def _batch_by_role(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    buffers: dict[int, list[pa.RecordBatch]] = {}
    for batch in split_text_batches(batches, block_bytes // 8, 10_000):
        for role in pc.unique(batch["role"]).to_pylist():
            buffers.setdefault(role, []).append(
                batch.filter(pc.equal(batch["role"], role))
            )
            if sum(part.nbytes for part in buffers[role]) >= block_bytes:
                yield role, pa.concat_batches(buffers.pop(role))
    for role, parts in buffers.items():
        yield role, pa.concat_batches(parts)


def _hash_ngrams(
    block: pa.Table | pa.RecordBatch, order: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return a block's document offsets and, for each order, the hash of the n-gram ending at each token."""
    offsets = lengths_to_offsets(_decompress(block["lengths"][0]))
    token_hashes = np.frombuffer(block["hashes"][0].as_buffer(), np.uint64)[
        _decompress(block["codes"][0])
    ]
    keys = [token_hashes]
    for _ in range(1, order):
        keys.append(
            mix64(_lag_values(keys[-1], offsets, START) * GOLDEN_GAMMA + token_hashes)
        )
    return offsets, keys


def _lag_values(
    values: np.ndarray, offsets: np.ndarray, fill_value: object
) -> np.ndarray:
    shifted = np.roll(values, 1)
    shifted[offsets[:-1]] = fill_value
    return shifted


def _count_ngrams(
    blocks: DataFrame, order: int, n_shards: int, max_fan_out: int
) -> DataFrame:
    """Return global counts of each block's distinct n-grams in hash order, one row per block and hash range."""
    n_relays = max(0, math.ceil(math.log(n_shards, max_fan_out) - 1e-9) - 1)
    fan_out = math.ceil(n_shards ** (1 / (n_relays + 1)) - 1e-9)

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in (batch.slice(row, 1) for row in range(len(batch))):
                keys, counts = np.unique(
                    _hash_ngrams(block, order)[1][-1], return_counts=True
                )
                yield _build_requests(
                    keys, counts, fan_out, block["block"][0], block["role"][0]
                )

    return _answers(
        blocks.mapInArrow(emit_requests, _REQUEST_SCHEMA), fan_out, fan_out, n_relays
    ).withColumn("order", F.lit(order))


def _answers(
    requests: DataFrame, n_shards: int, fan_out: int, n_relays: int
) -> DataFrame:
    """Return one response per request. A relay merges requests of one role and forwards them as a single block."""

    def aggregate_counts(asked: pa.Table) -> pa.Table:
        _, key_indices, counts, lengths = _merge_requests(asked)
        sender_roles = np.repeat(asked["role"].to_numpy(), lengths)
        counted = np.bincount(key_indices, counts * (sender_roles == COUNTED)).astype(
            np.int64
        )
        trained = np.bincount(key_indices, counts * (sender_roles != UNSEEN)).astype(
            np.int64
        )
        return _build_responses(
            asked,
            key_indices,
            lengths,
            trained,
            counted,
            [np.count_nonzero(sums) for sums in (trained, counted)],
        )

    def relay_requests(asked: pa.Table) -> pa.Table:
        keys, key_indices, counts, _ = _merge_requests(asked)
        sums = np.bincount(key_indices, counts).astype(np.int64)
        return pa.table(
            _build_requests(
                keys, sums, n_shards * fan_out, asked["relay"][0], asked["role"][0]
            )
        )

    def relay_responses(asked: pa.Table, answers: pa.Table) -> pa.Table:
        (_, key_indices, _, lengths), answers = _merge_requests(asked), answers.sort_by(
            "shard"
        )
        trained, counted = (
            _decompress_all(answers[name].drop_null())
            for name in ("trained", "counted")
        )
        n_distinct = [
            pc.sum(answers[name]).as_py() for name in ("n_trained", "n_counted")
        ]
        return _build_responses(
            asked, key_indices, lengths, trained, counted, n_distinct
        )

    if not n_relays:
        return requests.groupBy("shard").applyInArrow(
            aggregate_counts, _RESPONSE_SCHEMA
        )
    relay_id = (UNSEEN + 1) * hash_bucket(fan_out**n_relays, "block") + F.col("role")
    grouped_requests = save(requests.withColumn("relay", relay_id)).groupBy(
        "shard", "relay"
    )
    responses = save(
        _answers(
            grouped_requests.applyInArrow(relay_requests, _REQUEST_SCHEMA),
            n_shards * fan_out,
            fan_out,
            n_relays - 1,
        )
    )
    grouped_responses = responses.withColumn(
        "parent", F.expr(f"shard div {fan_out}")
    ).groupBy("parent", "block")
    return grouped_requests.cogroup(grouped_responses).applyInArrow(
        relay_responses, _RESPONSE_SCHEMA
    )


def _build_requests(
    keys: np.ndarray,
    counts: np.ndarray,
    n_shards: int,
    block: pa.Scalar,
    role: pa.Scalar,
) -> pa.RecordBatch:
    """Range-partition sorted distinct hashes and their counts into one request row per non-empty shard."""
    shard_ids = ((keys >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)).astype(
        np.int64
    )
    shards, starts = np.unique(shard_ids, return_index=True)
    return pa.record_batch(
        {
            "shard": shards,
            "block": pa.repeat(block, len(shards)),
            "role": pa.repeat(role, len(shards)),
            "key_gaps": [
                _compress(np.diff(shard_keys, prepend=np.uint64(0)))
                for shard_keys in np.split(keys, starts[1:])
            ],
            "counts": [
                _compress(shard_counts) for shard_counts in np.split(counts, starts[1:])
            ],
        }
    )


def _merge_requests(
    asked: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
    """Return the distinct hashes, the inverse index and count of each requested hash, and the request lengths."""
    keys = [
        np.cumsum(_decompress(deltas).view(np.uint64)) for deltas in asked["key_gaps"]
    ]
    return (
        *np.unique(np.concatenate(keys), return_inverse=True),
        _decompress_all(asked["counts"]),
        list(map(len, keys)),
    )


def _build_responses(
    asked: pa.Table,
    key_indices: np.ndarray,
    lengths: list[int],
    trained: np.ndarray,
    counted: np.ndarray,
    n_distinct: list,
) -> pa.Table:
    """Build one response per request. Only held-out blocks need ``counted``; only the first row carries ``n_distinct``."""
    request_indices = np.split(key_indices, np.cumsum(lengths)[:-1])
    is_first = np.arange(len(asked)) == 0
    indices_and_roles = zip(request_indices, asked["role"].to_pylist(), strict=True)
    return pa.table(
        {
            "block": asked["block"],
            "shard": asked["shard"],
            "trained": [_compress(trained[indices]) for indices in request_indices],
            "counted": pa.array(
                [
                    _compress(counted[indices]) if role == DELETED else None
                    for indices, role in indices_and_roles
                ],
                "binary",
            ),
            "n_trained": is_first * n_distinct[0],
            "n_counted": is_first * n_distinct[1],
        }
    )


def _cogroup_responses(blocks: DataFrame, answers: DataFrame, counts: str):
    block_counts = answers.select(
        "block", "order", "shard", F.col(counts).alias("counts")
    ).filter("counts IS NOT NULL")
    return blocks.groupBy("block").cogroup(block_counts.groupBy("block"))


def _lookup_counts(keys: list[np.ndarray], answers: pa.Table) -> list[np.ndarray]:
    """Return, for each order, the training count of the n-gram ending at each token."""
    packed_counts = (
        answers.filter(pc.equal(answers["order"], n + 1)).sort_by("shard")["counts"]
        for n in range(len(keys))
    )
    return [
        _decompress_all(packed)[np.unique(ngrams, return_inverse=True)[1]]
        for packed, ngrams in zip(packed_counts, keys, strict=True)
    ]


def _compute_scores(
    offsets: np.ndarray,
    keys: list[np.ndarray],
    counts: list[np.ndarray],
    is_training: bool,
    totals: _TrainingTotals,
    weights: np.ndarray,
) -> pa.Table:
    def compute_log_probs(
        counts: list[np.ndarray], totals: _TrainingTotals
    ) -> np.ndarray:
        buckets, estimates = _estimate_probabilities(offsets, counts, totals)
        return segment_sums(
            np.log10(
                sum(
                    weights[buckets, n] * estimate
                    for n, estimate in enumerate(estimates)
                )
            ),
            offsets,
        )

    unigram_probs = (counts[0] + 1) / (totals.n_tokens + totals.n_distinct + 1)
    scores = compute_log_probs(counts, totals)
    return pa.table(
        {
            "trains": np.full(len(scores), is_training),
            "n_tokens": np.diff(offsets),
            "n_known": segment_sums((counts[0] > 0).astype(np.int64), offsets),
            "train_tokens": np.full(len(scores), totals.n_tokens),
            "base_score": segment_sums(np.log10(unigram_probs), offsets),
            "score": scores,
            "left_out_score": (
                compute_log_probs(*_leave_one_out_counts(offsets, keys, counts, totals))
                if is_training
                else scores
            ),
        }
    )


def _leave_one_out_counts(
    offsets: np.ndarray,
    keys: list[np.ndarray],
    counts: list[np.ndarray],
    totals: _TrainingTotals,
) -> tuple[list[np.ndarray], _TrainingTotals]:
    """Return per-token training counts and totals, excluding the token's own document."""
    lengths = np.diff(offsets)
    doc_salts = np.repeat(
        np.arange(len(lengths), dtype=np.uint64) * GOLDEN_GAMMA, lengths
    )

    def count_within_document(ngrams: np.ndarray) -> np.ndarray:
        _, key_indices, doc_counts = np.unique(
            ngrams + doc_salts, return_inverse=True, return_counts=True
        )
        return doc_counts[key_indices]

    remaining_counts = [
        count - count_within_document(ngrams)
        for ngrams, count in zip(keys, counts, strict=True)
    ]
    n_exclusive_words = np.rint(
        segment_sums((remaining_counts[0] == 0) / counts[0], offsets)
    )
    sizes = (
        np.repeat(size, lengths)
        for size in (totals.n_tokens - lengths, totals.n_distinct - n_exclusive_words)
    )
    return remaining_counts, _TrainingTotals(totals.n_documents - 1, *sizes)


def _estimate_probabilities(
    offsets: np.ndarray, counts: list[np.ndarray], totals: _TrainingTotals
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's weight bucket and its probability estimates, starting at order 0 (uniform)."""
    n_tokens = offsets[-1]
    # Every word is followed by a token, so a context's count equals that of the matching lower-order n-gram.
    context_counts = [np.full(n_tokens, totals.n_tokens)]
    context_counts += [
        _lag_values(ngram_counts, offsets, totals.n_documents)
        for ngram_counts in counts[:-1]
    ]
    buckets = np.zeros(n_tokens, np.int64)
    estimates = [np.full(n_tokens, 1 / (totals.n_distinct + 1))]
    for n, (count, context_count) in enumerate(
        zip(counts, context_counts, strict=True), 1
    ):
        estimates.append(count / np.maximum(context_count, 1))
        buckets = np.where(
            context_count > 0,
            n * BUCKETS_PER_ORDER + np.frexp(context_count)[1] - 1,
            buckets,
        )
    return buckets, estimates


def _learn_weights(
    blocks: DataFrame, answers: DataFrame, totals: _TrainingTotals, order: int
) -> np.ndarray:
    """Fit ``weights[bucket, order]`` on a histogram of the quantised estimates of all held-out tokens."""

    def build_histogram(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        offsets, keys = _hash_ngrams(block, order)
        cells, estimates = _estimate_probabilities(
            offsets, _lookup_counts(keys, block_responses), totals
        )
        for estimate in estimates[1:]:
            level = np.minimum(
                np.rint(-LEVELS_PER_BIT * np.log2(np.maximum(estimate, 1e-300))),
                ZERO_LEVEL,
            )
            cells = cells << 8 | level.astype(np.int64)
        cells, counts = np.unique(cells, return_counts=True)
        return pa.table({"bucket": cells >> 8 * order, "cell": cells, "count": counts})

    def fit_bucket(cells: pa.Table) -> pa.Table:
        cells, bucket = cells.sort_by("cell"), cells["bucket"][0].as_py()
        levels = cells["cell"].to_numpy()[:, None] >> 8 * np.arange(order)[::-1] & 0xFF
        estimates = np.where(
            levels == ZERO_LEVEL, 0.0, 2.0 ** (-levels / LEVELS_PER_BIT)
        )
        estimates = np.insert(estimates, 0, 1 / (totals.n_distinct + 1), axis=1)
        weights = fit_weights(
            estimates[:, : bucket // BUCKETS_PER_ORDER + 1], cells["count"].to_numpy()
        )
        return pa.table({"bucket": [bucket], "weights": [weights]})

    held_out = _cogroup_responses(
        blocks.filter(F.col("role") == DELETED), answers, "counted"
    )
    cells = held_out.applyInArrow(
        build_histogram, "bucket long, cell long, count long"
    ).groupBy("bucket", "cell")
    buckets = cells.agg(F.sum("count").alias("count")).groupBy("bucket")
    fitted_weights = buckets.applyInArrow(
        fit_bucket, "bucket long, weights array<double>"
    ).collect()
    return _fill_bucket_weights(dict(fitted_weights), order)


def _fill_bucket_weights(
    fitted_weights: Mapping[int, list[float]], order: int
) -> np.ndarray:
    """Fill buckets that have no held-out tokens from the nearest fitted bucket of the same order, or else uniformly."""
    weights = np.zeros(((order + 1) * BUCKETS_PER_ORDER, order + 1))
    for bucket, row in enumerate(weights):
        bucket_order = bucket // BUCKETS_PER_ORDER
        candidates = sorted(
            (abs(other - bucket), other)
            for other in fitted_weights
            if other // BUCKETS_PER_ORDER == bucket_order
        )
        row[: bucket_order + 1] = (
            fitted_weights[candidates[0][1]] if candidates else 1 / (bucket_order + 1)
        )
    return weights


def _compress(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress 64-bit integers, taking advantage of their mostly zero high bytes."""
    return zstandard.compress(
        np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def _decompress_all(packed: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int64), *map(_decompress, packed)])


def _decompress(packed: pa.Scalar) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed.as_buffer()), np.uint8).reshape(
        8, -1
    )
    return np.ascontiguousarray(planes.T).view(np.int64).ravel()

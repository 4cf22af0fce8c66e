"""A small byte-level convolutional network that scores text quality from 0 to 1.

Each text is split into overlapping chunks. Every chunk passes through a convolution, max pooling
and a hidden layer, and the hidden activations are averaged over all chunks to produce the
probability. Scoring reads every byte of every text and needs no shuffle.

Training uses a bounded sample of untruncated texts, sharded in shared storage. In each round, the
executors run several gradient steps on every shard, and the updates are combined by federated
averaging (McMahan et al., 2017).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docferry.functions.schemas import field
from docferry.llm.arrays import (
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from docferry.llm.columns import text_or_empty
from docferry.llm.tables import save
from docferry.operators.joins import hash_bucket

CHUNK, STRIDE = 128, 120
# This byte never occurs in UTF-8, so it can safely pad texts shorter than a chunk.
PADDING = 0xFF
_CHUNKS_PER_BATCH = 256
# Each task sends the driver one sum of weights, in integer multiples of the step so aggregation is order-independent.
_MAX_TASKS, _WEIGHT_STEP = 256, 2.0**-32


@dataclass(frozen=True)
class TrainingConfig:
    """Network dimensions and training hyperparameters."""

    # Maximum number of labelled texts to sample. Each is used in full.
    max_examples: int = 8_192
    filter_width: int = 4
    n_filters: int = 32
    n_hidden: int = 16
    steps: int = 500
    batch_size: int = 12
    learning_rate: float = 0.07
    seed: int = 0
    # Approximate number of texts per shard. Shards hold fewer if the texts are long.
    shard_examples: int = 1_024
    shard_bytes: int = 4 << 20
    # The byte limits end a batch or round early to bound the work per task. Texts are never truncated.
    steps_per_round: int = 100
    batch_bytes: int = 1 << 18
    round_bytes: int = 8 << 20


@dataclass
class ByteNetwork:
    """Network weights. ``filters[k, byte]`` is a byte's contribution to each filter at offset ``k`` of the window."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def flat(self) -> np.ndarray:
        return np.concatenate([weight.ravel() for weight in vars(self).values()])

    def with_weights(self, flat_weights: np.ndarray) -> ByteNetwork:
        weights = list(vars(self).values())
        parts = np.split(
            flat_weights, np.cumsum([weight.size for weight in weights[:-1]])
        )
        return ByteNetwork(
            *(
                new.reshape(old.shape).astype(old.dtype)
                for new, old in zip(parts, weights, strict=True)
            )
        )

    def responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution outputs, indexed by position, chunk and filter."""
        by_position = chunks.T
        n_windows = CHUNK - len(self.filters) + 1
        feature_maps = self.filters[0].take(by_position[:n_windows], axis=0)
        for offset in range(1, len(self.filters)):
            feature_maps += self.filters[offset].take(
                by_position[offset : offset + n_windows], axis=0
            )
        return feature_maps

    def evidence(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh(pooled @ self.hidden + self.hidden_bias)

    def probabilities(self, mean_activations: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(
            (mean_activations @ self.output + self.output_bias) / 2
        )

    def score(self, texts: pa.Array) -> np.ndarray:
        data, offsets = get_bytes_and_offsets(texts)
        counts = _chunk_counts(np.diff(offsets))
        text_idx = np.repeat(np.arange(len(texts)), counts)
        chunk_idx = concat_ranges(np.zeros_like(counts), counts)
        activation_sums = np.zeros((len(texts), len(self.output)))
        for start in range(0, len(text_idx), _CHUNKS_PER_BATCH):
            batch = slice(start, start + _CHUNKS_PER_BATCH)
            chunks = _extract_chunks(data, offsets, text_idx[batch], chunk_idx[batch])
            np.add.at(
                activation_sums,
                text_idx[batch],
                self.evidence(self.responses(chunks).max(axis=0)).astype(float),
            )
        return self.probabilities(activation_sums / counts[:, None])


@dataclass(frozen=True)
class _ChunkedTexts(Sequence[np.ndarray]):
    """A lazy sequence that extracts each text's chunks from a buffer of concatenated texts."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        chunk_idx = np.arange(
            _chunk_counts(self.offsets[index + 1] - self.offsets[index])
        )
        batches = (
            chunk_idx[batch_slice] for batch_slice in _batch_slices(len(chunk_idx))
        )
        return np.concatenate(
            [
                _extract_chunks(
                    self.data, self.offsets, np.full_like(batch, index), batch
                )
                for batch in batches
            ]
        )


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    training: TrainingConfig = TrainingConfig(),
) -> ByteNetwork:
    """Train a network on the texts in ``docs`` that are labelled 0 or 1 in ``labels``.

    Examples are sampled by a hash of the id, so training is reproducible. Other label values, null labels and
    labels with no matching document are ignored, as are all other columns. For duplicate ids, the labels are
    averaged and the maximum text in sort order is used. Null texts are treated as empty, and long texts are
    not truncated. With no examples, the network scores every text 0.5. No text is collected to the driver.
    """
    valid_labels = labels.filter(field(label).try_cast("double").isin(0, 1)).join(
        docs.select(field(id)), id, "semi"
    )
    targets = valid_labels.groupBy(field(id).alias("id")).agg(
        F.avg(field(label).cast("double")).alias("target")
    )
    sampled_targets = save(
        targets.orderBy(F.xxhash64("id"), "id").limit(training.max_examples)
    )
    examples = docs.select(
        field(id).alias("id"), text_or_empty(text).alias("text")
    ).join(F.broadcast(sampled_targets), "id")
    train_df = save(examples.groupBy("id", "target").agg(F.max("text").alias("text")))
    n_examples, n_bytes = train_df.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    network = _init_network(training)
    if not n_examples:
        return network
    n_shards = math.ceil(
        max(n_examples / training.shard_examples, n_bytes / training.shard_bytes)
    )
    sharded_df = train_df.withColumn(
        "shard", hash_bucket(n_shards, F.lit("shard"), "id").cast("int")
    )
    sorted_examples = F.sort_array(
        F.collect_list(F.struct("id", "target", "text"))
    ).alias("examples")
    shards = save(
        sharded_df.repartitionById(min(n_shards, _MAX_TASKS), "shard")
        .groupBy("shard")
        .agg(sorted_examples)
    )
    for start_step in range(0, training.steps, training.steps_per_round):
        steps = range(
            start_step, min(start_step + training.steps_per_round, training.steps)
        )
        network = _run_training_round(shards, network, training, steps)
    return network


def score_quality(
    docs: DataFrame, network: ByteNetwork, text: str = "text"
) -> DataFrame:
    """Add a ``score`` column with the probability of label 1, computed solely from the full text.

    A null or empty text is scored as one chunk of padding. Identical texts get identical scores. An existing
    ``score`` column is overwritten, and all other columns are preserved. Empty input yields empty output.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(network.score(texts))

    return docs.withColumn("score", score(text_or_empty(text)))


def fit_network(
    examples: Sequence[np.ndarray],
    targets: np.ndarray,
    training: TrainingConfig,
    initial_network: ByteNetwork | None = None,
    steps: range | None = None,
    shard: int = 0,
) -> ByteNetwork:
    """Minimize cross-entropy with Adam on ``examples[example][chunk, byte]``, where chunk counts may vary.

    ``steps`` is the range of global training steps to run, and ``initial_network`` holds the weights to resume from.
    """
    network = (
        initial_network.with_weights(initial_network.flat())
        if initial_network
        else _init_network(training)
    )
    steps = steps or range(training.steps)
    rng, weights, bytes_read = (
        np.random.default_rng([training.seed, shard, steps[0]]),
        list(vars(network).values()),
        0,
    )
    first_moments = [np.zeros_like(w) for w in weights]
    second_moments = [np.zeros_like(w) for w in weights]
    for local_step, global_step in enumerate(steps, start=1):
        sample_idx = rng.integers(len(targets), size=training.batch_size)
        batch = []
        bytes_before = bytes_read
        while (
            len(batch) < len(sample_idx)
            and bytes_read - bytes_before < training.batch_bytes
        ):
            batch.append(examples[sample_idx[len(batch)]])
            bytes_read += batch[-1].size
        learning_rate = training.learning_rate * (1 - global_step / training.steps)
        grads = compute_gradients(network, batch, targets[sample_idx[: len(batch)]])
        for weight, grad, m, v in zip(
            weights, grads, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            weight -= (
                learning_rate
                * (m / (1 - 0.9**local_step))
                / (np.sqrt(v / (1 - 0.99**local_step)) + 1e-8)
            )
        if bytes_read >= training.round_bytes:
            break
    return network


def compute_gradients(
    network: ByteNetwork, examples: Sequence[np.ndarray], targets: np.ndarray
) -> list[np.ndarray]:
    """Return the gradient of the mean cross-entropy with respect to each weight array, in field order."""
    chunks = np.concatenate(examples)
    counts = np.array([len(example) for example in examples])
    shape = len(chunks), len(network.hidden)
    max_positions = np.empty(shape, np.uint8)
    pooled = np.empty(shape, network.filters.dtype)
    for batch in _batch_slices(len(chunks)):
        feature_maps = network.responses(chunks[batch])
        max_positions[batch] = feature_maps.argmax(axis=0)
        pooled[batch] = np.take_along_axis(
            feature_maps, max_positions[None, batch], axis=0
        )[0]
    activations = network.evidence(pooled)
    mean_activations = (
        segment_sums(activations, lengths_to_offsets(counts)) / counts[:, None]
    )

    grad_logits = (network.probabilities(mean_activations) - targets) / len(examples)
    grad_hidden = (
        np.repeat(grad_logits / counts, counts)[:, None]
        * network.output
        * (1 - activations**2)
    )
    grad_filters = np.zeros_like(network.filters)
    for batch in _batch_slices(len(chunks)):
        grad_pooled = grad_hidden[batch] @ network.hidden.T
        for offset, grad_table in enumerate(grad_filters):
            byte_values = np.take_along_axis(
                chunks[batch], max_positions[batch] + offset, axis=1
            ).astype(np.int64)
            flat_idx = byte_values * grad_table.shape[1] + np.arange(
                grad_table.shape[1]
            )
            grad_table += np.bincount(
                flat_idx.ravel(), grad_pooled.ravel(), grad_table.size
            ).reshape(grad_table.shape)
    return [
        grad_filters,
        pooled.T @ grad_hidden,
        grad_hidden.sum(axis=0),
        grad_logits @ mean_activations,
        grad_logits.sum(),
    ]


def _init_network(training: TrainingConfig) -> ByteNetwork:
    rng = np.random.default_rng(training.seed)
    return ByteNetwork(
        rng.normal(0, 0.05, (training.filter_width, 256, training.n_filters)).astype(
            np.float32
        ),
        rng.normal(
            0, training.n_filters**-0.5, (training.n_filters, training.n_hidden)
        ),
        np.zeros(training.n_hidden),
        np.zeros(training.n_hidden),
        np.zeros(1),
    )


def _run_training_round(
    shards: DataFrame, network: ByteNetwork, training: TrainingConfig, steps: range
) -> ByteNetwork:
    """Train on each shard independently and average the resulting networks, weighted by example count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_examples = 0
        weight_sums = np.zeros(len(network.flat()), np.int64)
        for batch in batches:
            for shard, rows in zip(
                batch["shard"].to_pylist(), batch["examples"], strict=True
            ):
                examples = _ChunkedTexts(
                    *get_bytes_and_offsets(rows.values.field("text"))
                )
                targets = rows.values.field("target")
                local_network = fit_network(
                    examples, targets.to_numpy(), training, network, steps, shard
                )
                n_examples += len(examples)
                weight_sums += len(examples) * np.rint(
                    local_network.flat() / _WEIGHT_STEP
                ).astype(np.int64)
        yield pa.record_batch(
            {"n_examples": [n_examples], "sums": [weight_sums.tobytes()]}
        )

    counts, partial_sums = zip(
        *shards.coalesce(_MAX_TASKS)
        .mapInArrow(train_partition, "n_examples long, sums binary")
        .collect()
    )
    return network.with_weights(
        sum(np.frombuffer(buf, np.int64) for buf in partial_sums)
        * _WEIGHT_STEP
        / sum(counts)
    )


def _batch_slices(n_chunks: int) -> list[slice]:
    return [
        slice(start, start + _CHUNKS_PER_BATCH)
        for start in range(0, n_chunks, _CHUNKS_PER_BATCH)
    ]


def _chunk_counts(lengths: np.ndarray) -> np.ndarray:
    return 1 + -(-np.maximum(lengths - CHUNK, 0) // STRIDE)


def _extract_chunks(
    data: np.ndarray, offsets: np.ndarray, text_idx: np.ndarray, chunk_idx: np.ndarray
) -> np.ndarray:
    """Extract chunk ``chunk_idx[i]`` of text ``text_idx[i]``. The last chunk is shifted back to end with the text."""
    starts = offsets[text_idx]
    ends = offsets[text_idx + 1]
    positions = np.maximum(
        np.minimum(starts + chunk_idx * STRIDE, ends - CHUNK), starts
    )[:, None] + np.arange(CHUNK)
    byte_values = data.take(positions, mode="clip") if len(data) else PADDING
    return np.where(positions < ends[:, None], byte_values, PADDING).astype(np.uint8)

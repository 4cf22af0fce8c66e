"""Split tokenized documents into chunks and pack the chunks into training sequences."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from docferry.functions.schemas import field
from docferry.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    split_text_batches,
)
from docferry.llm.columns import unique_column_name, text_or_empty
from docferry.llm.encoding import TextEncoder
from docferry.llm.tables import save
from docferry.operators.joins import hash_bucket

SLICE_BYTES, SLICE_ROWS = 4 << 20, 10_000


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return a tokenizer's path in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    max_tokens: int = 4096,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split the result only if it exceeds ``max_tokens``.

    Returns the id, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian uint32 token ids). The tokenizer file is read on the driver and broadcast.

    A null or empty text yields one chunk containing only ``eos_id``. Rows are chunked independently, even with
    null or duplicate ids. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    # Python workers reuse broadcast values across tasks, so the encoder and its cache are reused too.
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, SLICE_BYTES, SLICE_ROWS):
            if "encoder" not in tokenizer_broadcast.value:
                tokenizer_broadcast.value["encoder"] = TextEncoder(
                    tokenizer_broadcast.value["definition"]
                )
            token_ids, offsets = tokenizer_broadcast.value["encoder"].encode(
                batch["text"]
            )
            token_ids = np.insert(token_ids, offsets[1:], eos_id)
            sizes = np.diff(offsets) + 1
            n_chunks = -(-sizes // max_tokens)
            row_index = np.repeat(np.arange(len(batch)), n_chunks)
            chunk_index = concat_ranges(np.zeros_like(n_chunks), n_chunks)
            lengths = np.minimum(
                sizes[row_index] - chunk_index * max_tokens, max_tokens
            )
            columns = [
                batch["id"].take(row_index),
                chunk_index.astype(np.int32),
                chunk_index * max_tokens,
                lengths,
            ]
            yield pa.record_batch(
                [*columns, to_binary_array(token_ids, lengths_to_offsets(lengths))],
                schema.names,
            )

    schema = StructType().add(id, docs.schema[id].dataType).add("piece", IntegerType())
    schema = (
        schema.add("start", LongType()).add("length", LongType()).add("ids", "binary")
    )
    return docs.select(
        field(id).alias("id"), text_or_empty(text).alias("text")
    ).mapInArrow(chunk_batches, schema)


def pack_chunks(
    chunks: DataFrame,
    capacity: int = 4096,
    open_bins: int = 2048,
    pieces_per_shard: int = 50_000,
    id: str = "doc_id",
    tokens_per_shard: int = 16_000_000,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, filling each sequence contiguously from 0.

    Chunks are hash-partitioned into shards, and each shard streams through its own ``BestFitPacker``.
    They arrive in sorted runs of about ``open_bins`` chunks, longest first, so short chunks can fill the
    bins of long ones before those close. The order depends only on the data, with ties broken by the
    smaller id, so packing is deterministic across task retries.

    Duplicate chunks are packed separately. A ``length`` that is null, below 1 or above ``capacity`` raises
    an error. Existing columns with an output name are overwritten; all others are preserved. Empty input
    returns an empty DataFrame.
    """
    chunks = save(chunks.drop("sequence_id", "offset"))
    n_chunks, n_tokens = chunks.agg(F.count("*"), F.zeroifnull(F.sum("length"))).first()
    n_shards = math.ceil(
        max(1, n_chunks / pieces_per_shard, n_tokens / tokens_per_shard)
    )
    n_runs = max(1, math.ceil(n_chunks / n_shards / open_bins))
    shard_column = unique_column_name(chunks, "shard")

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard, packer = None, None
        for batch in batches:
            sequence_ids, offsets = [], []
            for shard_id, length in zip(
                batch[shard_column].to_pylist(),
                batch["length"].to_pylist(),
                strict=True,
            ):
                if shard_id != current_shard:
                    current_shard = shard_id
                    packer = BestFitPacker(capacity, open_bins)
                bin_id, offset = packer.place(length)
                sequence_ids.append(bin_id * n_shards + shard_id)
                offsets.append(offset)
            packed = batch.drop_columns([shard_column]).append_column(
                "sequence_id", pa.array(sequence_ids, pa.int64())
            )
            yield packed.append_column("offset", pa.array(offsets, pa.int64()))

    run_id = hash_bucket(n_runs, F.lit("run"), field(id), "piece")
    return (
        chunks.withColumn(
            shard_column, hash_bucket(n_shards, field(id), "piece").cast("int")
        )
        .repartitionById(n_shards, shard_column)
        .sortWithinPartitions(
            shard_column, run_id, F.desc("length"), field(id), "piece"
        )
        .mapInArrow(
            pack_batches,
            StructType(list(chunks.schema))
            .add("sequence_id", "long")
            .add("offset", "long"),
        )
    )


class BestFitPacker:
    """Online best-fit bin packing with at most ``open_bins`` open bins; the fullest is closed to make room."""

    def __init__(self, capacity: int, open_bins: int) -> None:
        self._capacity, self._limit = capacity, open_bins
        # Bitset: bit f is set while some open bin has exactly f tokens of free space.
        self._free = 0
        self._bins_by_free: dict[int, list[int]] = defaultdict(list)
        self.n_open = self.n_bins = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to a bin and return the bin id and the chunk's offset within it."""
        if length is None or not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of {length} tokens does not fit a sequence of {self._capacity}"
            )
        if candidate_mask := self._free >> length:
            free_space = length + _lowest_set_bit(candidate_mask)
            bin_id = self._take(free_space)
        else:
            free_space, bin_id = self._capacity, self.n_bins
            self.n_bins += 1
        if remaining := free_space - length:
            if self.n_open == self._limit:
                self._take(_lowest_set_bit(self._free))
            self._bins_by_free[remaining].append(bin_id)
            self._free |= 1 << remaining
            self.n_open += 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._bins_by_free[free_space]
        if len(bins) == 1:
            self._free ^= 1 << free_space
        self.n_open -= 1
        return bins.pop()


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1

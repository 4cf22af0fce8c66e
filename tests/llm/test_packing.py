from __future__ import annotations

import math
import random
import struct
import zlib
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from docferry.llm import queries
from docferry.llm.packing import (
    BestFitPacker,
    tokenize_and_chunk,
    pack_chunks,
    resolve_tokenizer_path,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns
from tests.support import assert_same_rows, records, read_table_records


def reference_chunks(tokenizer_name, rows, chunk_size):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(token_ids), chunk_size)):
            chunk = token_ids[start : start + chunk_size]
            yield doc_id, chunk_index, start, len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def count_excess_sequences(packed, capacity):
    """Return the number of sequences above the token-count lower bound, asserting no gaps, overlaps or overflows."""
    sequence_lengths = defaultdict(int)
    for row in sorted(records(packed), key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths) - math.ceil(sum(sequence_lengths.values()) / capacity)


def test_sample_corpus_packing_is_lossless_and_near_optimal(spark, sample_dir):
    packed = queries.packed_sequences(spark, sample_dir)
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_records(sample_dir, "documents")
    ]
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in reference_chunks(queries.TOKENIZER, rows, 4096)
    ]
    assert_same_rows(packed.drop("sequence_id", "offset"), expected)
    assert count_excess_sequences(packed, 4096) <= 1


@pytest.mark.parametrize("tokenizer_name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_tokenizer_for_edge_case_long_and_duplicate_texts(
    spark, tokenizer_name
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        "a <|endoftext|>b ΣΑΣ ́x it 's \x01 a\x01",
    ]
    texts += [prose(1, 20_000), "x" * 5_000, "one"]
    ids = [None, *range(len(texts) - 2), 2]
    chunks = tokenize_and_chunk(
        with_clashing_columns(documents(spark, texts, ids)),
        resolve_tokenizer_path(tokenizer_name),
        1,
        64,
    )
    assert_same_rows(
        chunks, reference_chunks(tokenizer_name, zip(ids, texts, strict=True), 64)
    )


def test_shards_are_packed_independently_and_deterministically(spark):
    rng = random.Random(0)
    rows = [
        (i % 2_900 or None, 0, min(100, 1 + int(rng.expovariate(1 / 25))))
        for i in range(3_000)
    ]
    chunks = spark.createDataFrame(rows, "doc_id long, piece int, length long")
    packed, repacked = (
        pack_chunks(df, 100, open_bins=128, pieces_per_shard=1_000)
        for df in (
            chunks,
            chunks.repartition(7).selectExpr("*", "'stray' AS shard", "1 AS offset"),
        )
    )
    assert_same_rows(packed.select("doc_id", "piece", "length"), rows)
    assert_same_rows(repacked.drop("shard"), packed)
    assert count_excess_sequences(packed, 100) <= 15


def test_best_fit_selects_tightest_bin_and_closes_fullest():
    packer = BestFitPacker(capacity=10, open_bins=2)
    placements = [packer.place(length) for length in (6, 8, 1, 7, 1, 2, 4, 10)]
    assert (
        placements == [(0, 0), (1, 0), (1, 8), (2, 0), (2, 7), (2, 8), (0, 6), (3, 0)]
        and packer.n_open == 0
    )
    for length in (None, 0, 11):
        with pytest.raises(ValueError, match="does not fit"):
            packer.place(length)


def test_empty_input_returns_no_rows(spark):
    assert pack_chunks(queries.build_training_chunks(documents(spark, []))).isEmpty()

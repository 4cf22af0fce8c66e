"""Fill-in-the-middle (FIM) transformation for training left-to-right models to infill (Bavarian et al., 2022).

Two split points are sampled from a text's line, word or character boundaries. Each task concatenates its
texts and fits one learned rank index over all their boundaries, which maps each sampled rank to a byte
offset. Python returns only these offsets; Spark slices and reassembles the texts. No shuffle is needed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import permutations, product
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docferry.functions.schemas import field
from docferry.llm.arrays import get_bytes_and_offsets, split_text_batches
from docferry.llm.columns import unique_column_name, text_or_empty
from docferry.llm.rank_index import RankIndex, fit_rank_index

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"
SLICE_BYTES, SLICE_ROWS = 1 << 21, 1 << 14

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
# For each unit type, a predicate that detects a boundary between two adjacent UTF-8 bytes.
UNIT_BOUNDARY_RULES = {
    "lines": lambda before, after: before == ord("\n"),
    "words": lambda before, after: _IS_SPACE[before] & ~_IS_SPACE[after],
    "characters": lambda before, after: (after & 0xC0) != 0x80,
}


class Sentinels(NamedTuple):
    """Sentinel tokens that mark the start of the prefix, suffix and middle."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


@dataclass(frozen=True)
class InfillingConfig:
    """FIM sampling and format settings. Lines include their line feed, and words their trailing whitespace."""

    unit: str = "lines"
    seed: int = 7
    # Percentage of texts to transform, and percentage of those that use suffix-first order.
    percent: int = 100
    suffix_first_percent: int = 50
    sentinels: Sentinels = Sentinels()
    # Maximum index prediction error in bytes. Trades segment count for residual bits without affecting results.
    max_error: int = 4_095

    def __post_init__(self) -> None:
        if self.unit not in UNIT_BOUNDARY_RULES:
            raise ValueError(
                f"the unit must be one of {', '.join(UNIT_BOUNDARY_RULES)}, not {self.unit}"
            )
        has_substring = any(
            left in right for left, right in permutations(self.sentinels, 2)
        )
        pairs = product(self.sentinels, repeat=2)
        if has_substring or any(
            left.endswith(right[:size])
            for left, right in pairs
            for size in range(1, len(right))
        ):
            raise ValueError(
                "sentinels that can overlap could not be told apart in the output"
            )


def fill_in_middle(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    infilling: InfillingConfig = InfillingConfig(),
) -> DataFrame:
    """Add ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and the FIM-transformed text ``output``.

    The form ``psm`` is prefix, suffix, middle and ``spm`` is suffix, prefix, middle, with each part preceded by
    its sentinel. Any part may be empty. A text stays ``plain``, with null lengths, if it is not sampled, is empty
    or contains a sentinel. Lengths are in code points. ``restore_text`` inverts every form exactly.

    Split points and form are derived from the SHA-256 of the seed and id, so they are deterministic across
    retries and duplicate rows. Null ids and texts are treated as empty strings. Texts of any length are indexed
    in full. Input columns that share a name with an output are overwritten; all others are preserved. Empty
    input returns an empty DataFrame.
    """
    content = text_or_empty(text)
    sentinels = infilling.sentinels
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{infilling.seed}:"), field(id).cast("string")), 256
    )
    hash_values = [
        F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)
    ]

    @F.arrow_udf("n_units long, prefix_end int, middle_end int")
    def compute_splits(
        texts: pa.Array, first_hash: pa.Array, second_hash: pa.Array
    ) -> pa.Array:
        batch = pa.record_batch(
            {"text": texts, "first": first_hash, "second": second_hash}
        )
        return pa.concat_arrays(
            [
                _cuts(chunk, infilling)
                for chunk in split_text_batches([batch], SLICE_BYTES, SLICE_ROWS)
            ]
        )

    splits_col = unique_column_name(docs, "cuts")
    prefix_end = F.col(splits_col)["prefix_end"]
    middle_end = F.col(splits_col)["middle_end"]
    content_bytes = content.cast("binary")
    bounds = (
        (F.lit(0), prefix_end),
        (prefix_end, middle_end),
        (middle_end, F.length(content_bytes)),
    )
    prefix, middle, suffix = (
        F.substr(content_bytes, start + 1, end - start).cast("string")
        for start, end in bounds
    )

    is_plain = reduce(
        or_,
        map(content.contains, sentinels),
        (content == "") | (hash_values[2] % 100 >= infilling.percent),
    )
    is_suffix_first = hash_values[3] % 100 < infilling.suffix_first_percent
    tagged_prefix = F.concat(F.lit(sentinels.prefix), prefix)
    tagged_suffix = F.concat(F.lit(sentinels.suffix), suffix)
    context = F.when(is_suffix_first, F.concat(tagged_suffix, tagged_prefix)).otherwise(
        F.concat(tagged_prefix, tagged_suffix)
    )
    output_cols = {
        "n_units": F.col(splits_col)["n_units"],
        "form": F.when(is_plain, PLAIN)
        .when(is_suffix_first, SUFFIX_FIRST)
        .otherwise(PREFIX_FIRST),
        "prefix_chars": F.when(~is_plain, F.length(prefix).cast("long")),
        "middle_chars": F.when(~is_plain, F.length(middle).cast("long")),
        "output": F.when(is_plain, content).otherwise(
            F.concat(context, F.lit(sentinels.middle), middle)
        ),
    }
    return (
        docs.withColumn(splits_col, compute_splits(content, *hash_values[:2]))
        .withColumns(output_cols)
        .drop(splits_col)
    )


def restore_text(
    output: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the original text using only the transformed ``output`` and its ``form``."""

    def extract_after(sentinel: str) -> Column:
        return F.substring_index(output, sentinel, -1)

    def reassemble(prefix_terminator: str, suffix_terminator: str) -> Column:
        prefix = F.substring_index(
            extract_after(sentinels.prefix), prefix_terminator, 1
        )
        return F.concat(
            prefix,
            extract_after(sentinels.middle),
            F.substring_index(extract_after(sentinels.suffix), suffix_terminator, 1),
        )

    return (
        F.when(form == PREFIX_FIRST, reassemble(sentinels.suffix, sentinels.middle))
        .when(form == SUFFIX_FIRST, reassemble(sentinels.middle, sentinels.prefix))
        .otherwise(output)
    )


def build_boundary_index(
    data: np.ndarray, offsets: np.ndarray, infilling: InfillingConfig
) -> tuple[RankIndex, np.ndarray]:
    """Return a rank index over all unit boundaries in the concatenated texts, and each text's starting rank."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = UNIT_BOUNDARY_RULES[infilling.unit](data[:-1], data[1:])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return fit_rank_index(boundaries, infilling.max_error), np.searchsorted(
        boundaries, offsets
    )


def _cuts(batch: pa.RecordBatch, infilling: InfillingConfig) -> pa.StructArray:
    data, offsets = get_bytes_and_offsets(batch["text"])
    index, start_ranks = build_boundary_index(data, offsets, infilling)
    n_units = np.diff(start_ranks)
    sampled_ranks = np.sort(
        [batch[name].to_numpy() % (n_units + 1) for name in ("first", "second")], axis=0
    )
    split_offsets = (
        index.select(start_ranks[:-1] + sampled_ranks) - offsets[:-1]
    ).astype(np.int32)
    return pa.StructArray.from_arrays(
        [n_units, *split_offsets], ["n_units", "prefix_end", "middle_end"]
    )

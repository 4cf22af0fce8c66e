"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
COMMON_WORDS = "the the the of of and and to a in is that for it was on with as".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "One\ttwo\nTHREE",
    "É ß İ 🙂 é no break wide　space nul\x00byte \x1c\x85",
    "\n\nline\n\nline\r\nline\n",
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def prose(seed: int, n_words: int = 120) -> str:
    """Generate sentences of common English words and random rare words, with occasional line breaks."""
    rng, parts = random.Random(seed), []
    for position in range(n_words):
        rare_word = "".join(rng.choices("etaoinshrdlucm", k=rng.randint(3, 8)))
        word = rng.choice(COMMON_WORDS) if rng.random() < 0.3 else rare_word
        separator = (
            ".\n" if position % 36 == 35 else ". " if position % 12 == 11 else " "
        )
        parts.append((word.capitalize() if position % 12 == 0 else word) + separator)
    return "".join(parts).strip()


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    rng, parts = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(parts)), n_edits):
        parts[position] = f"edit{seed}x{position}"
    return " ".join(parts)


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
    langs: Sequence[str | None] | None = None,
    sources: Sequence[str | None] | None = None,
) -> DataFrame:
    columns = [
        range(len(texts)) if ids is None else ids,
        texts,
        langs or ["en"] * len(texts),
        sources or ["site"] * len(texts),
        [None if text is None else len(text) for text in texts],
    ]
    return spark.createDataFrame(
        pa.table([list(column) for column in columns], schema=DOCUMENTS_SCHEMA)
    ).repartition(3)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    """Add columns that collide with the operators' internal and output columns, plus one with a dotted name."""
    names = (
        "id root row line site salt salts record Record_ unwanted shard block role group payload size turn spans "
        "score kept n_words n_lines n_removed n_tokens topic probability sampled n_shingles component_id "
        "piece offset sequence_id archive content rank query_id vector target a.b"
    )
    return rows.select("*", *(F.lit("stray").alias(name) for name in names.split()))

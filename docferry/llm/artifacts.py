"""Persist manifests and toxicity models to shared storage for reuse by later applications.

Each artifact is a directory of Parquet tables and a small JSON header. The header is written last as a commit
marker, so a failed write cannot be mistaken for a complete one. Existing data is never overwritten.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from docferry.llm.manifest import Manifest
from docferry.llm.segments import ExtremeValueDistribution
from docferry.llm.toxicity import Lexicon, ToxicityModel
from docferry.sources.filesystem import SharedPath

MANIFEST_HEADER = "manifest.json"
TOXICITY_HEADER = "toxicity.json"
# Per-token weight columns of a stored lexicon. The null token holds the out-of-vocabulary weights.
WEIGHT_COLUMNS = ["clean", "toxic", "unseen"]


def write_manifest(manifest: Manifest, path: str) -> None:
    """Write a manifest to a new directory at ``path``. The executors write its leaves and nodes without a shuffle."""
    header = {
        name: getattr(manifest, name)
        for name in ("root", "n_trees", "arity", "id", "fields")
    }
    tables = {"leaves": manifest.leaves, "nodes": manifest.nodes}
    _write_artifact(
        SharedPath(manifest.leaves.sparkSession, path), tables, MANIFEST_HEADER, header
    )


def read_manifest(
    spark: SparkSession, path: str, expected_root: str | None
) -> Manifest:
    """Read a manifest and check that its root hash is ``expected_root`` (None for an empty table).

    The expected root should come from a trusted source. The stored digests then need not be trusted,
    because a leaf's Merkle proof fails unless it resolves to that root.
    """
    artifact_dir = SharedPath(spark, path)
    header = _read_header(artifact_dir, MANIFEST_HEADER)
    if header["root"] != expected_root:
        raise ValueError(
            f"the manifest in {path} has the root {header['root']}, not {expected_root}"
        )
    return Manifest(
        *(spark.read.parquet(str(artifact_dir / name)) for name in ("leaves", "nodes")),
        **header,
    )


def write_toxicity_model(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    """Write a model to a new directory at ``path``, so later corpora can be scored consistently without labels."""
    tokens = pa.concat_arrays([pa.array(model.lexicon.hashes), pa.nulls(1, pa.int64())])
    lexicon_table = pa.table(
        [tokens, *model.lexicon.weights], ["token", *WEIGHT_COLUMNS]
    )
    header = {
        "chance": asdict(model.chance),
        "intercept": model.intercept,
        "slope": model.slope,
    }
    _write_artifact(
        SharedPath(spark, path),
        {"lexicon": spark.createDataFrame(lexicon_table)},
        TOXICITY_HEADER,
        header,
    )


def read_toxicity_model(spark: SparkSession, path: str) -> ToxicityModel:
    """Read a model that reproduces the saved model's scores exactly. Its priors bound the collected lexicon's size."""
    artifact_dir = SharedPath(spark, path)
    header = _read_header(artifact_dir, TOXICITY_HEADER)
    lexicon_table = (
        spark.read.parquet(str(artifact_dir / "lexicon")).toArrow().sort_by("token")
    )
    lexicon = Lexicon(
        lexicon_table["token"].drop_null().to_numpy(),
        np.stack([lexicon_table[name].to_numpy() for name in WEIGHT_COLUMNS]),
    )
    return ToxicityModel(
        lexicon, ExtremeValueDistribution(**header.pop("chance")), **header
    )


def _write_artifact(
    artifact_dir: SharedPath,
    tables: Mapping[str, DataFrame],
    header_name: str,
    header: Mapping[str, Any],
) -> None:
    if artifact_dir.names():
        raise FileExistsError(f"{artifact_dir} is not empty")
    for name, df in tables.items():
        df.write.parquet(str(artifact_dir / name))
    (artifact_dir / header_name).create_file(json.dumps(header))


def _read_header(artifact_dir: SharedPath, header_name: str) -> dict[str, Any]:
    if not (artifact_dir / header_name).exists():
        raise FileNotFoundError(
            f"{artifact_dir} has no {header_name}, so it holds no finished write"
        )
    return json.loads((artifact_dir / header_name).read_text())

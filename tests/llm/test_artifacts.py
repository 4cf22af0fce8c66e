from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from docferry.llm.artifacts import (
    read_manifest,
    read_toxicity_model,
    write_manifest,
    write_toxicity_model,
)
from docferry.llm.manifest import build_manifest, add_inclusion_proofs
from docferry.llm.queries import DOCUMENT_FIELDS
from docferry.llm.segments import ExtremeValueDistribution
from docferry.llm.tokens import find_tokens
from docferry.llm.toxicity import Lexicon, ToxicityModel
from tests.llm.corpora import EDGE_CASE_TEXTS, documents
from tests.llm.test_manifest import collect_proofs, build_reference_proofs
from tests.support import assert_same_rows, records


def test_saved_manifest_proves_inclusion_only_against_trusted_root(spark, tmp_path):
    docs = documents(spark, EDGE_CASE_TEXTS)
    manifest_dir = str(tmp_path / "true")
    forged_dir = str(tmp_path / "forged")
    original = build_manifest(docs, DOCUMENT_FIELDS)
    write_manifest(original, manifest_dir)
    manifest = read_manifest(spark, manifest_dir, original.root)
    assert_same_rows(
        collect_proofs(add_inclusion_proofs(manifest)),
        build_reference_proofs(records(docs)),
    )

    with pytest.raises(FileExistsError):
        write_manifest(original, manifest_dir)
    with pytest.raises(ValueError, match="has the root"):
        read_manifest(spark, manifest_dir, "0" * 64)
    # Deliberately tamper with the leaf digests.
    write_manifest(
        replace(
            manifest, leaves=manifest.leaves.withColumn("leaf", F.sha2("leaf", 256))
        ),
        forged_dir,
    )
    with pytest.raises(PythonException, match="do not belong"):
        add_inclusion_proofs(read_manifest(spark, forged_dir, original.root)).collect()


@pytest.mark.parametrize("telling", ["", "grok blarg"])
def test_toxicity_model_round_trip_preserves_predictions(spark, tmp_path, telling):
    # The words and their weights are synthetic test data.
    hashes = np.unique(find_tokens(pa.array([telling])).hashes)
    weights = np.outer([1, 2, 3], [*range(9_000, 9_000 + len(hashes)), -80]).astype(
        np.int32
    )
    model = ToxicityModel(
        Lexicon(hashes, weights), ExtremeValueDistribution(1 / 300, 0.7), -1 / 3, 2.1
    )
    with pytest.raises(FileNotFoundError):
        read_toxicity_model(spark, str(tmp_path))
    write_toxicity_model(spark, model, str(tmp_path))

    texts = pa.array(["", "all is calm", "you grok blarg there"])
    predictions = (
        read_toxicity_model(spark, str(tmp_path)).judge(texts, 0.01).to_pylist()
    )
    assert predictions == model.judge(texts, 0.01).to_pylist()
    assert [len(prediction["passages"]) for prediction in predictions] == [
        0,
        0,
        bool(telling),
    ]

from __future__ import annotations

import corpus_pipeline
from docferry.llm import queries
from docferry.llm.tables import save
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    prose,
    with_clashing_columns,
)
from tests.support import records, read_table_records


def run_all_stages(spark, docs):
    outputs = {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        docs = save(stage(spark, with_clashing_columns(docs), ""))
        assert name == "packing" or docs.columns == corpus_pipeline.DOCUMENT_COLUMNS
        outputs[name] = {row["doc_id"]: row for row in records(docs)}
    return outputs


def test_each_stage_takes_effect_and_preserves_clean_documents(spark):
    footer = "All rights are reserved by the owners of the site."
    clean_texts = [prose(seed, 200) for seed in range(60)]
    texts = [f"{text}\n{footer}" for text in clean_texts]
    texts += [
        clean_texts[0],
        apply_random_edits(clean_texts[1], 2, 0),
        clean_texts[2].upper(),
        "too short",
        None,
        "\n".join([footer] * 2),
    ]
    outputs = run_all_stages(
        spark, documents(spark, texts, sources=[f"site{i % 6}" for i in range(66)])
    )
    assert set(outputs["quality_rules"]) == set(outputs["line_dedup"]) == set(range(62))
    deduplicated = [
        (row["text"], row["n_chars"])
        for _, row in sorted(outputs["near_dedup"].items())
    ]
    assert deduplicated == [(text, len(text)) for text in clean_texts]
    assert (
        set(outputs["packing"]) == set(outputs["mixing"]) < set(range(60))
        and len(outputs["mixing"]) > 20
    )


def test_keeps_one_copy_of_page_mirrored_across_sources(spark):
    mirrored_page = prose(1, 200)
    unique_page = prose(2, 200)
    docs = documents(
        spark,
        [mirrored_page] * 8 + [unique_page],
        sources=[f"site{i}" for i in range(9)],
    )
    outputs = run_all_stages(spark, docs)
    assert {doc_id: row["text"] for doc_id, row in outputs["near_dedup"].items()} == {
        0: mirrored_page,
        8: unique_page,
    }


def test_each_stage_handles_edge_case_rows_in_isolation(spark):
    texts = [*EDGE_CASE_TEXTS, prose(1, 50_000), prose(2), prose(2), prose(3)]
    ids = [*range(len(EDGE_CASE_TEXTS)), 100, 101, 101, None]
    nullable_values = [None, "en"] * 5 + [None]
    docs = with_clashing_columns(
        documents(spark, texts, ids, nullable_values, nullable_values)
    )
    ids_by_stage = {
        name: [row["doc_id"] for row in records(stage(spark, docs, ""))]
        for name, stage in corpus_pipeline.PIPELINE_STAGES
    }
    assert sorted(ids_by_stage["quality_rules"], key=str) == [100, 101, 101, None]
    assert sorted(ids_by_stage["line_dedup"], key=str) == sorted(ids, key=str)
    assert sorted(ids_by_stage["near_dedup"]) == [
        *range(len(EDGE_CASE_TEXTS)),
        100,
        101,
    ]
    assert set(ids_by_stage["mixing"]) <= set(ids_by_stage["packing"]) == set(ids)


def test_empty_input_produces_empty_output(spark):
    assert not any(run_all_stages(spark, documents(spark, [])).values())


def test_pipeline_packs_sample_corpus_into_sequences(spark, sample_dir):
    packed_rows = records(corpus_pipeline.run(spark, sample_dir))
    assert (
        0.3
        < len({row["doc_id"] for row in packed_rows})
        / len(read_table_records(sample_dir, "documents"))
        < 0.6
    )
    assert all(
        len(row["ids"]) == 4 * row["length"] and row["offset"] + row["length"] <= 4096
        for row in packed_rows
    )


def test_mixing_fits_topics_on_all_documents(spark, monkeypatch):
    """Each low-resource language has just enough texts for its own baseline, provided all of them are counted."""
    topic_models = []
    with_topics = queries.with_topics
    monkeypatch.setattr(
        queries,
        "with_topics",
        lambda docs, model: topic_models.append(model) or with_topics(docs, model),
    )
    langs = [f"small{i // 32}" if i < 320 else "en" for i in range(6_000)]
    docs = documents(
        spark, [f"subject{i % 8} common" for i in range(6_000)], langs=langs
    )
    assert not corpus_pipeline.mix_sources(spark, docs, "").isEmpty()
    assert [set(model.baselines) for model in topic_models] == [{None, *langs}]

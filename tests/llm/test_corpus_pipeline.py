"""End-to-end tests for the corpus pipeline. All documents, including the low-quality and toxic ones, are synthetic."""

from pathlib import Path

import corpus_pipeline
from tests.helpers import table
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, prose


def write_corpus(
    spark, corpus_dir: Path, rows: list[tuple], labels: list[tuple]
) -> str:
    metadata_exprs = (
        "string(NULL) AS lang",
        "string(doc_id % 9) AS source",
        "0L AS n_chars",
    )
    make_documents(spark, rows).selectExpr("*", *metadata_exprs).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    table(spark, labels, "doc_id bigint, quality int, toxic int").write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    return str(corpus_dir)


def test_pipeline_applies_every_stage(spark, byte_tokenizer, tmp_path, monkeypatch):
    clean = {n: prose(n, 96) for n in range(60)} | {
        60: prose(60, 300, 300),
        61: prose(61, 20_000),
        None: prose(62, 96),
    }
    low_quality = {n: prose(n, 96).replace(" ", "$$ ") for n in range(100, 110)} | dict(
        enumerate(EDGE_CASE_TEXTS, 150)
    )
    toxic = {n: f"snarfy {prose(n, 96)} snarfy" for n in range(200, 230)}
    duplicates = {
        300: f"{prose(300, 60)}\n{clean[0]}",
        301: clean[1],
        302: f"{clean[60]} again",
    }
    rows = [*(clean | low_quality | toxic | duplicates).items(), (2, clean[2])]
    labels = [
        (n, int(n not in low_quality), int(n in toxic))
        for n in [*range(50), *range(100, 108), *range(200, 225)]
    ]
    corpus_dir = write_corpus(spark, tmp_path, rows, labels)
    stage_inputs = {}

    def capture_input(name, stage):
        return name, lambda spark, docs, sf_dir: stage(
            spark, stage_inputs.setdefault(name, docs), sf_dir
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [capture_input(*stage) for stage in corpus_pipeline.STAGES],
    )
    token_counts = (
        corpus_pipeline.run(spark, corpus_dir)
        .groupBy("doc_id")
        .sum("n_tokens")
        .collect()
    )

    ids = [
        {row.doc_id for row in docs.select("doc_id").collect()}
        for docs in stage_inputs.values()
    ]
    assert [before - after for before, after in zip(ids, ids[1:])] == [
        set(low_quality),
        set(toxic),
        {301},
        {302},
    ]
    assert all(
        docs.dtypes == stage_inputs["quality_rules"].dtypes
        for docs in stage_inputs.values()
    )
    assert stage_inputs["best_fit_packing"].filter("n_chars != length(text)").isEmpty()
    expected = clean | {300: prose(300, 60)}
    assert dict(token_counts) == {
        doc_id: len(byte_tokenizer.library.encode(text))
        for doc_id, text in expected.items()
    }


def test_handles_empty_input_and_skips_completed_stages(spark, tmp_path, monkeypatch):
    paths = write_corpus(spark, tmp_path, [], []), f"{tmp_path}/output"
    assert corpus_pipeline.run(spark, *paths).collect() == []
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert "bin_id" in corpus_pipeline.run(spark, *paths).columns

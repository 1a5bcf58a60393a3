"""End-to-end tests that each pipeline stage drops the expected documents and retains clean ones."""

import random

import corpus_pipeline
from tests.llm.corpus import DOCUMENT_SCHEMA, ids_of, generate_text, write_table

LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"
FOOTER = "kalo mina tuke kalo mina tuke"


def test_applies_all_stages_and_rerun_resumes_from_saved_outputs(
    spark, tmp_path, encode, monkeypatch
):
    rng = random.Random(0)
    texts = {n: generate_text(rng, 150) for n in range(60)}
    # "grumblewort" is a made-up insult.
    texts |= {n: f"{texts[n]} grumblewort" for n in range(45, 60)} | {
        n: f"{texts[n]}\n{FOOTER}" for n in (1, 2)
    }
    texts |= {
        60: None,
        61: "12 34",
        62: FOOTER,
        63: texts[3] + " ka",
        64: generate_text(rng, 20_000),
        None: generate_text(rng, 150),
    }
    rows = [
        (n, text, "aa" if n != 5 else None, None, None, "mine")
        for n, text in [*texts.items(), (4, texts[4])]
    ]
    write_table(
        spark, tmp_path, "documents", rows, f"{DOCUMENT_SCHEMA}, row_key string"
    )
    data_dir = write_table(
        spark,
        tmp_path,
        "labels",
        [(n, 1, int(n >= 45)) for n in range(5, 57)],
        LABEL_SCHEMA,
    )

    chunks = corpus_pipeline.run(spark, data_dir, f"{data_dir}/out").collect()
    stage_outputs = [
        spark.read.parquet(f"{data_dir}/out/{name}").collect()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    retained_ids = [
        set(texts),
        *({row.doc_id for row in output} for output in stage_outputs),
    ]
    assert [
        before - after for before, after in zip(retained_ids, retained_ids[1:])
    ] == [{60, 61}, {62}, {63}, set(range(45, 60))]
    assert all(
        list(output[0].asDict()) == corpus_pipeline.DOCUMENT_COLUMNS
        for output in stage_outputs
    )
    assert [row.doc_id for row in stage_outputs[-1] if FOOTER in row.text] == [
        1
    ] and len(stage_outputs[-1]) == len(retained_ids[-1])
    assert all(
        (row.lang, row.n_chars) == ("aa", len(row.text)) for row in stage_outputs[-1]
    )
    for row in stage_outputs[-1]:
        doc_chunks = sorted(
            (chunk.start, chunk.ids) for chunk in chunks if chunk.doc_id == row.doc_id
        )
        assert ids_of(b"".join(token_ids for _, token_ids in doc_chunks)) == encode(
            row.text
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert corpus_pipeline.run(spark, data_dir, f"{data_dir}/out").count() == len(
        chunks
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_table(spark, tmp_path, "documents", [], DOCUMENT_SCHEMA)
    assert (
        corpus_pipeline.run(
            spark, write_table(spark, tmp_path, "labels", [], LABEL_SCHEMA)
        ).collect()
        == []
    )

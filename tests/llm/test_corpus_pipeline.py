"""End-to-end tests for the chained pipeline stages, from raw documents to token ids."""

import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    TextGenerator,
    make_edge_case_rows,
    table,
    with_colliding_columns,
)

QUESTION = "Which of the seven gears turns fastest, and why?"


@pytest.fixture
def stage_outputs(monkeypatch):
    """Capture the rows written by each stage of a pipeline run."""
    outputs = []
    original_save_step = corpus_pipeline.save_step

    def save_and_record(df):
        saved_df = original_save_step(df)
        outputs.append(saved_df.collect())
        return saved_df

    monkeypatch.setattr(corpus_pipeline, "save_step", save_and_record)
    return outputs


def write_corpus(spark, corpus_dir, rows, labels, benchmark_items) -> str:
    with_colliding_columns(
        table(spark, rows), "kept", "n_removed_lines", "ids"
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    spark.createDataFrame(benchmark_items, "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_drops_expected_rows_and_keeps_clean_documents(
    spark, tmp_path, stage_outputs
):
    generator = TextGenerator(11)
    clean = {
        doc_id: generator.prose(generator.randrange(60, 900))
        for doc_id in range(100, 160)
    }
    clean |= {
        doc_id: generator.prose(200).replace("\n", " ") for doc_id in range(160, 170)
    }
    low_quality = {
        doc_id: generator.junk(doc_id, generator.randrange(60, 900))
        for doc_id in range(200, 240)
    }
    footer = "\n".join(generator.prose(8) for _ in range(3))
    body = generator.prose()
    clean[100] += f"\n{footer}"
    # Line deduplication removes the first four lines of this near-duplicate, masking its similarity to the original.
    lines = [" ".join(generator.prose(36).split()) for _ in range(12)]
    clean[170] = "\n".join(lines)
    cases = {
        304: "\n".join(
            line + " Thered." * (i in (4, 7, 10)) for i, line in enumerate(lines)
        ),
        300: f"{body}\n{footer}",
        301: clean[100],
        302: clean[160] + " Thered.",
        303: f"{generator.prose(300)} {QUESTION.replace('seven', 'severn')}",
    }
    rows = [
        *(clean | low_quality | cases).items(),
        (101, clean[101]),
        *make_edge_case_rows(),
    ]
    labels = [(doc_id, int(doc_id in clean)) for doc_id in clean | low_quality]
    corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, rows, labels, [(1, QUESTION)])
    )

    *filtered, tokenized = stage_outputs
    assert all(
        list(output[0].asDict()) == corpus_pipeline.COLUMNS for output in filtered
    )
    ids_by_stage = [
        sorted(row.doc_id for row in output if row.doc_id in range(100, 400))
        for output in stage_outputs
    ]
    assert ids_by_stage == [
        sorted([*clean, 101, 300, 301, 302, 303, 304]),
        sorted([*clean, 101, 300, 302, 303, 304]),
        [*clean, 300, 303],
        [*clean, 300],
        [*clean, 300],
    ]
    texts = {
        row.doc_id: row.text for row in filtered[-1] if row.doc_id in range(100, 400)
    }
    assert texts == clean | {300: body}
    assert all(
        row.n_chars == len(row.text) for row in filtered[-1] if row.text is not None
    )
    assert {(row.doc_id, row.decoded_sha256) for row in tokenized} == {
        (row.doc_id, hashlib.sha256((row.text or "").encode()).hexdigest())
        for row in filtered[-1]
    }


def test_tokenizes_all_distinct_edge_case_rows_without_labels_or_benchmark(
    spark, tmp_path
):
    tokenized = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, make_edge_case_rows(), [], [])
    ).collect()
    assert len(tokenized) == len(set(make_edge_case_rows()))
    assert {row.doc_id for row in tokenized if not row.n_tokens} == {None, 1, 2}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.PIPELINE_STAGES[1:])
def test_downstream_stage_handles_edge_cases_and_colliding_columns_in_isolation(
    spark, tmp_path, name, stage
):
    corpus_dir = write_corpus(
        spark, tmp_path, make_edge_case_rows(), [], [(1, QUESTION)]
    )
    result_df = stage(
        spark, spark.read.parquet(f"{corpus_dir}/documents.parquet"), corpus_dir
    )
    expected = (
        set(make_edge_case_rows()) if name == "jaccard_join" else make_edge_case_rows()
    )
    assert Counter(row.doc_id for row in result_df.collect()) == Counter(
        doc_id for doc_id, _ in expected
    )
    assert name == "byte_bpe" or result_df.columns == corpus_pipeline.COLUMNS


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [], [], [])
    ).isEmpty()

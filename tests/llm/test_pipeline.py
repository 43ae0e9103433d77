import os

import pytest

import corpus_pipeline
from spokeworks.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, data_dir, rows, labels):
    with_conflicting_columns(create_corpus(spark, rows, SCHEMA)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_corpus(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    clean = {n: generate_text(n, 40 + 3 * n) for n in range(80)}
    passage = generate_text(999, 70)
    low_quality = {100 + n: f"{generate_text(n, 3).upper()}!! " * 30 for n in range(30)}
    overlapping = {
        200 + n: f"{generate_text(200 + n, 90)}{delimiter}{passage}{delimiter}"
        for n, delimiter in enumerate(".,")
    }
    special_cases = {
        300: clean[5],
        301: clean[6].replace(" ", "  ", 2),
        302: generate_text(302, 100_000),
        None: generate_text(303, 80),
    }
    texts = (
        clean
        | low_quality
        | overlapping
        | special_cases
        | dict(enumerate(EDGE_CASE_TEXTS, 400))
    )
    rows = [
        (n, text, None, [None, "web", "web", "books"][(n or 0) % 4], None)
        for n, text in texts.items()
    ]
    labels = [(n, int(n not in low_quality)) for n in texts]
    data_dir = write_corpus(spark, tmp_path, [*rows, rows[7]], labels)
    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    filtered, deduplicated, trimmed, mixed, chunks = (
        df.collect() for df in stage_dfs[1:]
    )

    assert {row.doc_id for row in filtered} == texts.keys() - low_quality.keys()
    assert_rows(
        [row[:1] for row in deduplicated],
        zip(texts.keys() - low_quality.keys() - {300, 301, 401, 402}),
    )
    expected_texts = {n: text.replace(passage, "") for n, text in overlapping.items()}
    assert_rows(
        [row[:2] for row in trimmed],
        [
            (row.doc_id, expected_texts.get(row.doc_id, row.text))
            for row in deduplicated
        ],
    )
    assert all(
        row.n_chars == (None if row.text is None else len(row.text)) for row in trimmed
    )
    assert len(mixed) > len(set(mixed)) and set(mixed) < set(trimmed)
    assert_rows(
        [chunk[:1] for chunk in chunks if chunk.start == 0], [row[:1] for row in mixed]
    )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )

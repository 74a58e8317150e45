"""End-to-end tests for the corpus pipeline, with synthetic cases for each filtering stage."""

import random

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    generate_toxic_text,
    generate_low_quality_text,
    generate_prose,
    table,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)


def write_corpus(spark, folder, texts, labels, benchmark_items):
    rows = [
        (doc_id, text, "en", ["a", "b", None][(doc_id or 0) % 3], len(text or ""))
        for doc_id, text in texts
    ]
    tables = {
        "documents": with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA)),
        "labels": table(spark, labels, "doc_id BIGINT, quality INT, toxic INT"),
        "benchmark": table(spark, benchmark_items, "item_id BIGINT, text STRING"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_each_stage_removes_only_the_expected_documents(spark, tmp_path):
    rng = random.Random(8)
    clean_texts = {doc_id: generate_prose(rng, 150) for doc_id in [*range(40), None]}
    shared_passage = generate_prose(rng, 55)
    benchmark_item = generate_prose(rng, 30)
    unique_text = generate_prose(rng, 99)
    cases_by_stage = {
        "quality": {
            **{50 + n: generate_low_quality_text(rng, 150) for n in range(12)},
            70: None,
            71: "",
        },
        "near_duplicates": {80: clean_texts[1], 81: clean_texts[2] + " And one more."},
        "repeated_passages": {90: shared_passage},
        "decontamination": {95: f"{generate_prose(rng, 60)}\n{benchmark_item.lower()}"},
    }
    cases_by_stage["quality"] |= {
        100 + n: generate_toxic_text(rng, 150) for n in range(12)
    }
    texts = clean_texts | {91: f"{unique_text}\n{shared_passage}"}
    for cases in cases_by_stage.values():
        texts |= cases
    labels = [(n, 1, 0) for n in range(30)] + [(n, 0, 0) for n in range(50, 62)]
    labels += [(n, 1, 1) for n in range(100, 110)]
    folder = write_corpus(
        spark,
        tmp_path,
        [*texts.items(), (3, clean_texts[3])],
        labels,
        [(1, benchmark_item)],
    )

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    expected_dtypes = docs.dtypes
    expected_ids = set(texts)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        expected_ids -= set(cases_by_stage[name])
        assert docs.dtypes == expected_dtypes
        assert {row.doc_id for row in docs.collect()} == expected_ids
    filtered_rows = docs.collect()
    assert len(filtered_rows) == len(expected_ids)
    assert {row.doc_id: row.text for row in filtered_rows} == clean_texts | {
        91: unique_text
    }
    assert all(row.n_chars == len(row.text) for row in filtered_rows)

    mix = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert_conflicting_columns_preserved(mix)
    word_counts = [
        sum(len(row.text.split()) for row in rows)
        for rows in (mix.collect(), filtered_rows)
    ]
    assert word_counts[0] == pytest.approx(1.5 * word_counts[1], abs=3 * 75)


def test_empty_input_produces_empty_mix(spark, tmp_path):
    mix = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], []))
    assert mix.collect() == []
    assert {"doc_id", "text", "copy"} <= set(mix.columns)

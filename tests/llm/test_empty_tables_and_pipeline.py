"""Every job on tables without rows, and the corpus pipeline stage by stage.
All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from marketlake.llm import jobs

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long, size string, kind int",
    "labels": "doc_id long, quality int, toxic int, text string",
    "benchmark": "item_id long, text string, doc_id long",
    "pages": "page_id long, url string, html string, host int",
}
JOBS = [
    jobs.license_texts, jobs.repeated_passages, jobs.similar_documents, jobs.url_verdicts, jobs.document_shards, jobs.packed_sequences,
    jobs.without_repeats, jobs.personal_data, jobs.contaminated_documents, jobs.document_quality, jobs.toxicity_scores, jobs.filter_audit,
]


def write_tables(spark, folder, **rows) -> str:
    for name, schema in TABLES.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("job", [*JOBS, corpus_pipeline.run], ids=lambda job: job.__name__)
def test_empty_tables_give_empty_results(spark, empty, job):
    assert job(spark, empty).collect() == []


def prose(seed: int, n: int = 120) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)]


def test_pipeline_stages_take_effect(spark, tmp_path):
    item = " ".join(prose(99, 40))
    texts = {
        1: " ".join(prose(1)), 2: " ".join(prose(1)), 3: " ".join([*prose(1)[:60], "changed", *prose(1)[61:]]),
        4: "too short", 5: None, 6: " ".join(prose(6)) + " " + item, 7: " ".join(prose(7)) + " write to someone@mail.example", 8: " ".join(prose(8)),
    }
    documents = [(i, text, "en", None, len(text or ""), "x", i) for i, text in texts.items()]
    folder = write_tables(spark, tmp_path, documents=documents, benchmark=[(1, item, 3)])
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, folder)
        assert docs.columns == columns
        kept.append(sorted(row.doc_id for row in docs.collect()))
    assert kept == [[1, 2, 3, 6, 7, 8], [1, 6, 7, 8], [1, 7, 8], [1, 7, 8]]
    assert {r.doc_id: r.text for r in docs.collect()} == {1: texts[1], 7: texts[7].replace("someone@mail.example", "[EMAIL]"), 8: texts[8]}
    assert {r.n_chars - len(r.text) for r in docs.collect()} == {0}

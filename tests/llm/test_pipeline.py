"""Each pipeline stage processes the previous stage's output and preserves clean rows."""

import random

import pytest

import corpus_pipeline
from tallyline.llm import unigram
from tests.llm import corpus

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# A fake credential and a synthetic toxic phrase, used only for testing.
SECRET = 'token = "madeup0123456789"'
INSULT = "groxly groxly"


def write_tables(spark, data_dir, rows, labels=(), benchmark=()):
    documents = [
        (doc_id, text, None, "web", text and len(text) or None) for doc_id, text in rows
    ]
    tables = {
        "documents": corpus.with_conflicting_columns(
            corpus.table(spark, documents, DOCUMENTS_SCHEMA)
        ),
        "labels": corpus.table(spark, labels, "doc_id long, toxic int"),
        "benchmark": corpus.table(spark, benchmark, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write the input tables and return their directory and the expected texts by doc_id."""
    rng = random.Random(17)
    benchmark_text, toxic_base, contaminated_base = (
        corpus.generate_text(rng, n) for n in (30, 200, 200)
    )
    clean = {doc_id: corpus.generate_text(rng, 150) for doc_id in range(150)}
    toxic = {
        doc_id: f"{corpus.generate_text(rng, 100)} {INSULT}"
        for doc_id in range(200, 230)
    }
    to_drop = {300: f"{toxic_base} {INSULT}", 301: clean[1], 302: f"{clean[2]} more"}
    to_drop |= {
        303: f"{contaminated_base} {benchmark_text}",
        304: f"{benchmark_text} {corpus.generate_text(rng, 50_000)}",
    }
    # Document 310 is a near duplicate of a toxic document that is dropped before deduplication.
    to_keep = {
        310: toxic_base,
        311: None,
        312: "",
        None: "no id",
        313: f"keep {SECRET} out",
    }
    rows = [*{**clean, **toxic, **to_drop, **to_keep}.items(), (3, clean[3])]
    labels = [(doc_id, int(doc_id in toxic)) for doc_id in {**clean, **toxic}]
    data_dir = write_tables(
        spark, tmp_path_factory.mktemp("corpus"), rows, labels, [(1, benchmark_text)]
    )
    return data_dir, clean | to_keep | {313: 'keep token = "[REDACTED]" out'}


def test_each_stage_removes_only_expected_rows(spark, planted, tmp_path):
    data_dir, expected = planted
    docs = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    removed_ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        previous_ids, docs = docs.select("doc_id"), spark.read.parquet(
            str(tmp_path / name)
        )
        removed_ids.append(
            sorted(
                row[0]
                for row in previous_ids.exceptAll(docs.select("doc_id")).collect()
            )
        )
        assert docs.dtypes == input_df.dtypes
    assert removed_ids == [[*range(200, 230), 300], [3, 301, 302], [303, 304], []]
    rows = docs.collect()
    assert {
        row.doc_id: row.text for row in rows
    } == expected and corpus.conflicting_columns_preserved(rows)
    assert all(row.n_chars == len(row.text) for row in rows if row.text)


def test_token_ids_decode_to_cleaned_texts(spark, planted):
    data_dir, expected = planted
    decoded = unigram.decode(
        corpus_pipeline.run(spark, data_dir), unigram.load_model()
    ).collect()
    texts = [(doc_id, text or "") for doc_id, text in expected.items()]
    assert corpus.sort_rows((r.doc_id, r.text) for r in decoded) == corpus.sort_rows(
        texts
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []

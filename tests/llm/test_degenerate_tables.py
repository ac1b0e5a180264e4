"""Test every report and the pipeline on tables that contain only null, empty or invalid data."""

from hashlib import sha256

import pytest

import corpus_pipeline
from tallyline.llm.__main__ import REPORTS
from tests.llm import corpus

EMPTY_SHA256 = sha256().hexdigest()
TABLES = {
    "documents": (
        "doc_id long, text string",
        [(1, None), (1, None), (2, ""), (None, None)],
    ),
    "labels": ("doc_id long, toxic int", [(1, 1), (2, None), (None, 0)]),
    "benchmark": ("item_id long, text string", [(None, None), (1, "")]),
    "pages": (
        "page_id long, url string",
        [(1, None), (1, None), (2, ""), (None, None)],
    ),
    "embeddings": (
        "vec_id long, embedding array<float>",
        [(0, None), (20, [0.0]), (None, [1.0])],
    ),
}
# Expected values of the leading columns after the ID that are the same for all rows.
EXPECTED = {
    "suffix_dedup": (0, 0, 0, EMPTY_SHA256),
    "substring_dedup": (0, 0, EMPTY_SHA256),
    "jaccard_components": (0,),
    "benchmark_leaks": (False, 0, 0.0, ""),
    "secret_spans": (0, 0, 0, EMPTY_SHA256, ""),
    "url_verdicts": ("", "", None, "allow"),
    "sentence_token_counts": (None, None, None, 0, 0, 0),
    "sentencepiece_ids": (0, True, []),
    "pipeline": (0, True, []),
}


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("blank")
    for name, (schema, rows) in TABLES.items():
        df = corpus.with_conflicting_columns(
            corpus.table(spark, rows, schema), "score", "n_tokens"
        )
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


@pytest.mark.parametrize(("name", "values"), EXPECTED.items())
def test_preserves_blank_rows(spark, data, name, values):
    rows = REPORTS.get(name, corpus_pipeline.run)(spark, data).collect()
    actual = corpus.sort_rows(row[: 1 + len(values)] for row in rows)
    assert actual == [(row_id, *values) for row_id in (1, 1, 2, None)]


def test_blank_rows_are_not_toxic(spark, data):
    rows = REPORTS["toxicity_scores"](spark, data).collect()
    assert [(row.predicted, row.passages) for row in rows] == [(0, "")] * 4


def test_invalid_vectors_have_no_neighbours(spark, data):
    assert REPORTS["embedding_neighbours"](spark, data).collect() == []

"""Validate reports on the sample tables against SQL, brute-force results or held-out labels."""

import zlib
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from tallyline.llm import queries, queries_sql
from tallyline.llm.__main__ import REPORTS, main
from tallyline.llm.secret_scan import BASE_RULES
from tallyline.llm.token_counts import load_encoding
from tests.comparing import assert_matches_sql
from tests.llm import brute_force


@pytest.fixture(scope="module")
def data(sample_data):
    return str(sample_data / "sf0.01")


def read_sorted_rows(data, table_name, *columns):
    table = pq.read_table(f"{data}/{table_name}.parquet", columns=list(columns))
    return sorted(zip(*table.to_pydict().values()))


@pytest.fixture(scope="module")
def documents(data):
    return read_sorted_rows(data, "documents", "doc_id", "text")


@pytest.mark.parametrize(
    "name",
    ["url_verdicts", "substring_dedup", "embedding_neighbours", "jaccard_components"],
)
def test_report_matches_reference_sql(spark, data, name):
    result = getattr(queries, name)(spark, data)
    assert_matches_sql(result, getattr(queries_sql, name.upper()), data)


def test_suffix_dedup_matches_brute_force(spark, data, documents):
    assert sorted(queries.suffix_dedup(spark, data).collect()) == [
        (doc_id, n_bytes, n_removed, len(spans), sha256(kept_bytes).hexdigest())
        for doc_id, n_bytes, n_removed, spans, kept_bytes in brute_force.repeated_bytes(
            documents, 200
        )
    ]


def test_secret_spans_match_regular_expressions(spark, data, documents):
    actual = sorted(queries.secret_spans(spark, data).collect())
    for row, (doc_id, text) in zip(actual, documents, strict=True):
        matches = brute_force.secrets(text, BASE_RULES)
        spans = [f"{kind}:{start}:{end}" for kind, start, end in matches]
        counts = [sum(kind == rule.kind for kind, *_ in matches) for rule in BASE_RULES]
        assert row[:5] == (
            doc_id,
            *counts,
            sha256(",".join(spans).encode()).hexdigest(),
        )
        assert set(spans) <= set(row.spans.split(","))
    assert any(row.spans for row in actual)


def test_benchmark_leaks_match_exact_containment(spark, data, documents):
    items = read_sorted_rows(data, "benchmark", "item_id", "text")
    leaks = [
        [item_id for item_id, _ in brute_force.leaks(text, items)]
        for _, text in documents
    ]
    actual = sorted(queries.benchmark_leaks(spark, data).collect())
    assert [row["items"] for row in actual] == [
        ",".join(map(str, item_ids)) for item_ids in leaks
    ]
    assert [row.contaminated for row in actual] == list(map(bool, leaks)) and any(leaks)


def test_sentence_token_counts_sum_to_document_total(spark, data, documents):
    totals = (
        queries.sentence_token_counts(spark, data).groupBy("doc_id").sum("n_tokens")
    )
    encode = load_encoding().encode_ordinary
    assert sorted(totals.collect()) == [
        (doc_id, len(encode(text))) for doc_id, text in documents
    ]


def test_sentencepiece_ids_round_trip_for_all_documents(spark, data, documents):
    result = queries.sentencepiece_ids(spark, data).select("doc_id", "round_trip")
    assert sorted(result.collect()) == [(doc_id, True) for doc_id, _ in documents]


def test_toxicity_precision_and_recall_on_held_out_documents(spark, sample_data):
    data = str(sample_data / "sf0.1")
    scored = queries.toxicity_scores(spark, data).collect()
    for row in scored:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    labels = dict(read_sorted_rows(data, "labels", "doc_id", "toxic"))
    eval_pairs = [
        (r.predicted, labels[r.doc_id])
        for r in scored
        if r.held_out and r.doc_id in labels
    ]
    n_predicted, n_toxic = map(sum, zip(*eval_pairs))
    assert eval_pairs.count((1, 1)) >= max(0.95 * n_predicted, 0.8 * n_toxic)


def test_cli_writes_requested_report(spark, data, output):
    main(["url_verdicts", data, output])
    assert spark.read.parquet(output).count() == len(
        read_sorted_rows(data, "pages", "page_id")
    )
    assert len(REPORTS) == 10

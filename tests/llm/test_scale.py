"""Test key skew handling, plans without nested loops, and executors without the library."""

import pickle
import random
import subprocess
import sys
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from tallyline.llm import recurrence, substring_dedup
from tallyline.llm.__main__ import REPORTS
from tallyline.llm.jaccard_join import near_duplicate_groups
from tallyline.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import corpus

RECORD_DTYPE = np.dtype([("key", "i8"), ("owner", "i8")])


def make_records(keys):
    return np.rec.fromarrays([keys, np.arange(len(keys))], RECORD_DTYPE).view(
        np.ndarray
    )


def test_hot_key_does_not_skew_bucket_sizes():
    keys = np.arange(30_000) * (np.arange(30_000) % 3 > 0)
    (packed_batch,) = recurrence._pack_into_buckets(
        lambda _: make_records(keys), 20, [pa.record_batch({"t": [""]})]
    )
    sizes = Counter()
    for row in packed_batch.to_pylist():
        sizes[row["bucket"]] += len(row["records"]) // RECORD_DTYPE.itemsize
    assert sizes.total() == len(keys) and max(sizes.values()) < 1.2 * len(keys) / 20


def test_bucket_does_not_buffer_all_records_of_frequent_key(monkeypatch):
    monkeypatch.setattr(recurrence, "BUCKET_BYTES", 100_000)
    key_batches = [[7] * 1000 + [100 + n, 1000 + n // 2] for n in range(100)] + [[7]]
    payloads = [make_records(keys).tobytes() for keys in key_batches]
    batches = (
        pa.record_batch({"hot": [False], "records": [payload]}) for payload in payloads
    )
    result = list(recurrence._filter_duplicate_keys(RECORD_DTYPE, None, batches))
    assert max(map(len, result)) < 15_000
    counts = Counter(
        (r["key"], r["frequency"]) for batch in result for r in batch.to_pylist()
    )
    assert counts == {(7, recurrence.CROWDED): 100_001} | {
        (1000 + n, 2): 2 for n in range(50)
    }


def test_very_long_duplicate_text_is_detected_in_full(spark):
    text = corpus.generate_text(random.Random(18), 120_000)
    docs = corpus.documents(spark, [(1, text), (2, f"{text} more")])
    n_bytes = len(text.encode())
    for operator, column, expected in [
        (remove_repeated_bytes, "n_removed", [n_bytes, n_bytes]),
        (substring_dedup.remove_repeated_passages, "n_removed", [0, 120_000]),
        (near_duplicate_groups, "component_id", [1, 1]),
    ]:
        actual = sorted(operator(docs).select("doc_id", column).collect())
        assert [value for _, value in actual] == expected


@pytest.mark.parametrize("name", REPORTS)
def test_report_plans_avoid_cross_joins_and_row_at_a_time_udfs(
    spark, sample_data, monkeypatch, capsys, name
):
    dataframe_cls = type(spark.range(0))
    checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls, "checkpoint", lambda df: df.explain() or checkpoint(df)
    )
    REPORTS[name](spark, str(sample_data / "sf0.001")).explain()
    plans = capsys.readouterr().out
    assert [
        node for node in ("Cartesian", "NestedLoop", "BatchEvalPython") if node in plans
    ] == []


def test_pickled_task_runs_without_library_installed(tmp_path):
    task = cloudpickle.dumps((substring_dedup.WORDS.symbols, pa.array(["a b", "c"])))
    script = (
        "import pickle, sys; sys.modules['tallyline'] = None; f, x = pickle.load(sys.stdin.buffer);"
        "pickle.dump(f(x)[1].tolist(), sys.stdout.buffer)"
    )
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], input=task, cwd=tmp_path
    )
    assert pickle.loads(stdout) == [0, 2, 3]

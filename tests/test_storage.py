"""Tests for table publishing and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tallyline import TableStore
from tallyline.storage import store as store_module
from tallyline.storage.scratch import get_scratch_dir
from tallyline.storage.store import publish
from tests.comparing import assert_same_rows


@pytest.fixture
def table(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "key string, value int")


def test_multi_table_commit_is_atomic(spark, table, output):
    publish("first", table(("a", 1)), output)
    with pytest.raises(ZeroDivisionError), TableStore(spark, output).commit(
        batch=5
    ) as commit:
        commit.replace("first", table(("b", 2)))
        commit.replace_all({"second": lambda: table(("c", 3)), "third": lambda: 1 / 0})

    store = TableStore(spark, output)
    assert (store.tables, store.progress) == (["first"], {})
    assert store.read("first").collect() == [("a", 1)]


def test_replace_does_not_affect_existing_readers_or_unrelated_files(
    spark, table, output
):
    notes_path = Path(output) / "sales" / "notes.txt"
    notes_path.parent.mkdir(parents=True)
    notes_path.write_text("keep me")
    old_df = publish("sales", table(("a", 1)), output)
    publish("sales", table(("b", 2)), output)

    store = TableStore(spark, output)
    assert (old_df.collect(), store.read("sales").collect()) == ([("a", 1)], [("b", 2)])
    assert notes_path.exists()
    (unused_dir,) = store.unused_folders()
    assert all(unused_dir in path for path in old_df.inputFiles())


def test_compaction_preserves_upserts_and_deletes(spark, table, output, monkeypatch):
    monkeypatch.setattr(store_module, "FOLD_WIDTH", 2)
    expected = {"a": 0, "b": 0, "c": 0, "z": 0, None: 0}
    publish("sales", table(("a", 0), *expected.items()), output)
    store = TableStore(spark, output)
    for step, (upsert_key, delete_key) in enumerate(
        zip("adcaxbdex", "bcdxecaxd"), start=1
    ):
        with store.commit() as commit:
            commit.upsert(
                "sales",
                table((upsert_key, step)),
                ["key"],
                delete=table((delete_key, None)),
            )
        expected[upsert_key] = step
        expected.pop(delete_key, None)
        assert_same_rows(
            TableStore(spark, output).read("sales").collect(), expected.items()
        )
    assert len(store.manifest["tables"]["sales"]["changes"]) == 2


def test_commit_rejects_stale_writer(spark, table, output):
    stale_store = TableStore(spark, output)
    publish("sales", table(("a", 1)), output)
    with pytest.raises(FileExistsError), stale_store.commit() as commit:
        commit.replace("sales", table(("b", 2)))
    assert TableStore(spark, output).read("sales").collect() == [("a", 1)]


def test_append_rejects_schema_mismatch(spark, table, output):
    publish("sales", table(("a", 1)), output)
    with pytest.raises(ValueError, match="holds"), TableStore(
        spark, output
    ).commit() as commit:
        commit.append("sales", spark.range(1))


def test_read_raises_on_missing_table(spark, output):
    with pytest.raises(ValueError, match="sales"):
        TableStore(spark, output).read("sales")


def make_stub_session(master, settings):
    """Create a stub SparkSession with no checkpoint directory set."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=settings, chosen=checkpoint_dirs)


def test_scratch_dir_uses_configured_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///scratch"})
    assert [get_scratch_dir(session)] == session.chosen == ["hdfs:///scratch"]


def test_scratch_dir_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(get_scratch_dir(make_stub_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(make_stub_session("yarn", {}))

"""Test CSV export ingestion. The malformed records are synthetic."""

import csv
import re
from contextlib import suppress
from datetime import date
from decimal import Decimal
from itertools import product

import pyarrow.parquet as pq
import pytest

from tallyline import TableStore
from tallyline.incremental import exports
from tallyline.plans.loading import load_order_exports
from tallyline.plans.loading_sql import LOAD_ORDER_EXPORTS
from tallyline.sources import csv_exports
from tallyline.sources.csv_exports import MISSING_MARKERS
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.shop import CSV_HEADER, append_table_file, generate_dirty_tables

LONG_NOTE = '"' + 'so, ""long"" ' * 50_000 + '"'
# CSV records for the header "sku_id,quantity,note", mapped to their expected SKU and quantity.
VALID_RECORDS = {
    "0085272,2": ("0085272", 2.0),
    '"a,""b""",-1.25,x': ('a,"b"', -1.25),
    " padded ,NaN,": (" padded ", None),
    '"NA",""': (None, None),
    "na": ("na", None),
    f"noted,999999999999999,{LONG_NOTE}": ("noted", 999999999999999.0),
}
INVALID_RECORDS = {
    'a,1,"cut off': "broken quoting",
    'a"b,1': "broken quoting",
    '"a" ,1': "broken quoting",
    f"a,1,{LONG_NOTE[:-1]}": "broken quoting",
    "a,1,note,": "too many fields",
    "sku_id,quantity,note": "unreadable quantity",
    **{
        f"a,{text}": "unreadable quantity"
        for text in ("1e3", "+1", " 1", "1.", "1.234", "1" * 16)
    },
}


@pytest.fixture(params=["table", "folder"])
def load(request, spark, tmp_path, output):
    """Return a function that adds exports as table rows or CSV files and runs the loader."""
    input_dir = tmp_path / "input"
    input_dir.mkdir()

    def add_and_load(**csv_texts):
        if request.param == "table":
            rows = [
                {"file_name": name, "csv_text": text}
                for name, text in csv_texts.items()
            ]
            append_table_file(input_dir, "order_exports", rows)
        else:
            for name, text in csv_texts.items():
                (input_dir / name).write_bytes(text.encode())
        return load_order_exports(
            spark, str(input_dir), output, csv_files=request.param == "folder"
        )

    return add_and_load


def test_every_record_is_loaded_or_quarantined_verbatim(spark, load, output):
    lines = ["\ufeff", "sku_id,quantity,note", *VALID_RECORDS, "", *INVALID_RECORDS]
    valid_df = load(export="\r\n".join(lines))
    actual = [tuple(row) for row in valid_df.select("sku_id", "quantity").collect()]
    assert sorted(actual, key=str) == sorted(VALID_RECORDS.values(), key=str)
    store = TableStore(spark, output)
    assert (
        dict(store.read(exports.REJECTED).select("line", "reason").collect())
        == INVALID_RECORDS
    )
    assert store.read(exports.LOADED_FILES_TABLE).collect() == [
        ("export", len(VALID_RECORDS), len(INVALID_RECORDS))
    ]


def test_columns_are_mapped_by_per_file_header(load):
    loaded_df = load(
        plain=f"\ufeff{CSV_HEADER}\no,u,2024-01-31,s,w,1,2.50",
        shuffled='placed_gmv,"sku_id",sku_id,Order_id,order_date\n3,first,second,o,31/01/2024\n',
        unreadable='"order_id\no\n',
    )
    assert sorted(loaded_df.collect()) == [
        ("plain", "o", "u", date(2024, 1, 31), "s", "w", 1.0, Decimal("2.50")),
        ("shuffled", None, None, None, "first", None, None, Decimal("3.00")),
    ]


def test_sample_exports_match_python_csv_reader(spark, sample_data):
    data = sample_data / "sf0.01"
    is_number = re.compile(r"-?\d{1,15}(\.\d\d?)?").fullmatch
    expected = []
    for export in pq.read_table(data / "order_exports.parquet").to_pylist():
        lines = filter(
            None, re.split("\r?\n", export["csv_text"].removeprefix("\ufeff"))
        )
        columns = next(csv.reader(lines), [])
        for text in lines:
            with suppress(csv.Error):
                (row,) = csv.DictReader([text], columns, strict=True)
                fields = {
                    name: value
                    for name, value in row.items()
                    if value not in MISSING_MARKERS
                }
                numbers = [
                    fields.get(name) or "0" for name in ("quantity", "placed_gmv")
                ]
                if None not in row and all(map(is_number, numbers)):
                    expected.append(
                        (fields.get("order_id"), fields.get("warehouse_name"))
                    )
    loaded_df = load_order_exports(spark, data).select("order_id", "warehouse_name")
    assert_same_rows(loaded_df.collect(), expected)


def test_files_load_exactly_once_across_reruns_and_failures(load, stop_at_commit):
    text = "order_id\nsame\nsame\n"
    load(monday=text)
    with stop_at_commit(1):
        load(tuesday=text)
    load()
    assert (
        sorted(row.file_name for row in load().collect())
        == ["monday"] * 2 + ["tuesday"] * 2
    )


class TestLargeFiles:
    def test_split_files_keep_their_header(
        self, splitting_spark, messy_shop, tmp_path_factory
    ):
        landing_dir, files_output, table_output = (
            tmp_path_factory.mktemp("csv") for _ in range(3)
        )
        for export in generate_dirty_tables(seed=1)["order_exports"]:
            (landing_dir / export["file_name"]).write_bytes(export["csv_text"].encode())
        splitting_spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
        loaded_df = load_order_exports(
            splitting_spark, landing_dir, files_output, csv_files=True
        )
        assert_matches_sql(loaded_df, LOAD_ORDER_EXPORTS, messy_shop)

        load_order_exports(splitting_spark, messy_shop, table_output)
        stores = [
            TableStore(splitting_spark, path) for path in (files_output, table_output)
        ]
        assert_same_rows(*[store.read(exports.REJECTED).collect() for store in stores])

    def test_small_and_large_file_readers_match(self, spark, tmp_path, monkeypatch):
        endings = [
            "",
            "\r",
            "\n",
            "\r\n",
            "\r\r",
            "\r\r\n",
            "\n\r",
            "\r\nh\r",
            "\r\nx\r",
            "\nh\n",
        ]
        bodies = ["h", "h\r\nx", "\r\n\nh\nx\ry\r\nx"]
        csv_texts = map("".join, product(["", "\ufeff"], bodies, endings))
        expected = []
        for index, text in enumerate(csv_texts):
            (tmp_path / f"{index}.csv").write_bytes(text.encode())
            _, *lines = filter(None, re.split("\r?\n", text.removeprefix("\ufeff")))
            expected += [(f"{index}.csv", line) for line in lines]
        for threshold in (0, 1000):
            monkeypatch.setattr(csv_exports, "LARGE_FILE_BYTES", threshold)
            records_df = csv_exports.records_from_files(spark, str(tmp_path))
            assert_same_rows(records_df.select("file_name", "line").collect(), expected)


def test_hidden_file_is_reported_once(spark, tmp_path_factory, output):
    landing_dir = tmp_path_factory.mktemp("landing")
    for name in ("plain.csv", "_under.csv", "_SUCCESS"):
        (landing_dir / name).write_text("order_id\no\n")
    for _ in range(2):
        assert (
            load_order_exports(spark, landing_dir, output, csv_files=True).count() == 1
        )
    rejected_df = TableStore(spark, output).read(exports.REJECTED)
    assert rejected_df.collect() == [("_under.csv", None, "hidden file name")]

"""Input tables for the tests. All values, including the malformed text, are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

LINE_FIELDS = {
    **dict.fromkeys(
        ("order_id", "user_id", "order_date", "sku_id", "warehouse_name"), pa.string()
    ),
    "quantity": pa.float64(),
    "placed_gmv": pa.decimal128(18, 2),
}
SCHEMAS = {
    "order_lines": LINE_FIELDS,
    "order_exports": {"file_name": pa.string(), "csv_text": pa.string()},
    "order_line_feed": {
        "message_id": pa.int64(),
        "sent_at": pa.timestamp("us"),
        **LINE_FIELDS,
    },
    "order_corrections": {
        "correction_id": pa.int64(),
        "issued_at": pa.timestamp("us"),
        "change_kind": pa.string(),
        **LINE_FIELDS,
    },
    "lineitem": {
        **dict.fromkeys(("l_orderkey", "l_partkey", "l_suppkey"), pa.int64()),
        **dict.fromkeys(("l_quantity", "l_extendedprice"), pa.float64()),
    },
    "orders": {
        **dict.fromkeys(("o_orderkey", "o_custkey"), pa.int64()),
        "o_orderdate": pa.timestamp("us"),
    },
    "supplier": {"s_suppkey": pa.int64(), "s_nationkey": pa.int32()},
    "nation": {"n_nationkey": pa.int32(), "n_name": pa.string()},
}
CSV_HEADER = ",".join(LINE_FIELDS)
NAN, INF = float("nan"), float("inf")
INVALID_DATES = (
    *(
        "2023-02-29",
        "2024-13-01",
        "0000-01-01",
        "2024-1-05",
        "05/01/2024",
        "20240105",
        "2024",
    ),
    *(
        " 2024-01-05",
        "2024-01-05 ",
        "2024-01-05\n",
        "2024-01-05 10:00",
        "2024-01-5T",
        "soon",
    ),
    "２０２４-０１-０５",
)
EDGE_CASE_IDS = (
    "",
    " ",
    "s1 ",
    "S1",
    "007",
    "7",
    "é",
    "\uffee",
    "\U0001f6d2",
    "it's",
    'a"b',
    "a\\b",
)


def line(
    order="o1",
    user="u1",
    day="2024-01-01",
    sku="a",
    units=1,
    gmv="10",
    warehouse="North",
):
    """Build a row for any table that contains order lines."""
    amount = None if gmv is None else Decimal(str(gmv)).quantize(Decimal("0.01"))
    quantity = None if units is None else float(units)
    return dict(zip(LINE_FIELDS, (order, user, day, sku, warehouse, quantity, amount)))


def make_message(message_id, sent="2025-10-01", **values):
    return {
        "message_id": message_id,
        "sent_at": datetime.fromisoformat(sent),
        **line(**values),
    }


def correction(correction_id, kind="upsert", issued="2025-10-01", **values):
    metadata = {
        "correction_id": correction_id,
        "issued_at": datetime.fromisoformat(issued),
    }
    return {**metadata, "change_kind": kind, **line(**values)}


def append_table_file(data_dir, table, rows):
    """Append rows to a table as a new Parquet part file."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(
        pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[table])),
        table_dir / file_name,
    )


def write_tables(data_dir, **tables):
    """Write each table, splitting larger ones into three files so multiple tasks read them."""
    for table, rows in tables.items():
        n_files = 3 if len(rows) > 50 else 1
        for index in range(n_files):
            append_table_file(data_dir, table, rows[index::n_files])
    return str(data_dir)


def generate_dirty_lines(rng, n_orders, prefix="o"):
    """Generate skewed order lines with ties, returns, duplicates, nulls and invalid values."""
    # With 100 orders a single basket has 1% support, so its k SKUs would yield about 3^k rules.
    hot_order_share = 0.25 if n_orders > 120 else 0
    skus = [*(f"s{index}" for index in range(18)), *EDGE_CASE_IDS]
    sku_weights = [1 / (1 + rank) for rank in range(len(skus))]
    days = [date(2021, 1, 1) + timedelta(rng.randrange(1400)) for _ in range(n_orders)]
    days = [str(day) for day in days if day.year != 2022 and day.month != 4] or [
        "2024-02-29"
    ]
    lines = []
    for index in range(n_orders):
        user = rng.choice(
            ["hot", f"u{rng.randrange(n_orders)}", f"u{rng.randrange(20)}"]
        )
        day, warehouse = rng.choice(days), rng.choice(
            ["North", "North", "north ", 'A, "B"', ""]
        )
        for sku in rng.choices(skus, sku_weights, k=rng.choice([1, 1, 2, 3, 4])):
            units = rng.choice([1, 1, 1, 2, 3, 7, -1, 0, 0.1, 2.5])
            gmv = round(units * rng.choice([0, 0.1, 5, 5, 5, 10, 33.3, 250]), 2)
            order = f"{prefix}{'hot' if rng.random() < hot_order_share else index}"
            row = line(order, user, day, sku, units, gmv, warehouse)
            if rng.random() < 0.2:
                row[rng.choice(list(row))] = None
            if rng.random() < 0.06:
                row["order_date"] = rng.choice(["", *INVALID_DATES])
            if rng.random() < 0.03:
                row["quantity"] = rng.choice([NAN, INF, -INF])
            lines += [row] * rng.choice([1] * 12 + [2, 3])
    return lines


def _make_edge_case_lines():
    return [
        *[
            line(f"twin{n}", "twins", sku=sku, units=n)
            for n in (1, 2, 3)
            for sku in ("t1", "t2")
        ],
        *[
            line("undone", "refunded", sku="back", units=units, gmv=9 * units)
            for units in (1, -1)
        ],
        *[line("dust", sku="dust", units=units) for units in (0.1, 0.2, -0.3)],
        *[line("copies", "copier", sku="s0")] * 60,
        line("undated", "undated", day=None, sku="timeless"),
        line("unpaid", "unpaid", sku="unpriced", gmv=None),
        line("guest", None, day="2025-01-31"),
        line("no sku", sku=None),
        line(None, day="2020-12-31"),
        dict.fromkeys(LINE_FIELDS),
    ]


def _generate_csv_export(rng, lines):
    columns = rng.sample([*LINE_FIELDS, "note"], k=rng.choice([7, 8]))
    quote_all = rng.random() < 0.3

    def format_field(value):
        text = (
            rng.choice(["", "NA", "N/A", "NULL", "NaN"])
            if value is None
            else str(value)
        )
        text = text.replace("\n", " ")
        skip_quoting = not quote_all and '"' not in text and "," not in text
        return text if skip_quoting else '"' + text.replace('"', '""') + '"'

    records = [",".join(map(format_field, columns))]
    for row in lines:
        record = ",".join(format_field(row.get(name, "a, note")) for name in columns)
        malformed = [
            "",
            record + ",extra",
            record[: rng.randrange(len(record))],
            records[0],
        ]
        records.append(rng.choice(malformed) if rng.random() < 0.15 else record)
    newline = rng.choice(["\n", "\r\n"])
    return (
        rng.choice(["", "\ufeff", newline])
        + newline.join(records)
        + rng.choice(["", newline])
    )


def _generate_star_schema(rng, n_orders):
    prices = [1.005, 2.675, -0.125, 10.0, 1e17, NAN, INF, None]
    ids = [1, 2, 3, 4, None]
    tables = {
        "lineitem": [
            (rng.randrange(n_orders), *rng.choices(ids, k=2), *rng.choices(prices, k=2))
            for _ in range(n_orders)
        ],
        "orders": [
            (key, rng.choice(ids), rng.choice([datetime(2024, 3, 1, 23, 59), None]))
            for key in range(2, n_orders + 2)
        ],
        "supplier": [(1, 0), (2, 9), (3, None)],
        "nation": [(0, " Norland")],
    }
    return {
        name: [dict(zip(SCHEMAS[name], row)) for row in rows]
        for name, rows in tables.items()
    }


def generate_dirty_tables(seed, n_orders=400):
    """Generate all input tables for a small dataset with data quality issues."""
    rng = random.Random(seed)
    lines = generate_dirty_lines(rng, n_orders) + (
        _make_edge_case_lines() if n_orders > 10 else []
    )

    def shuffle_with_duplicates(rows):
        with_duplicates = rows + rng.sample(rows, k=len(rows) // 5)
        return rng.sample(with_duplicates, k=len(with_duplicates))

    def generate_timestamp():
        return datetime(2025, 10, 1, 23, 30) + timedelta(
            days=rng.choice([0, 1, 30, 31, 70])
        )

    feed = [
        {"message_id": index, "sent_at": generate_timestamp(), **row}
        for index, row in enumerate(generate_dirty_lines(rng, n_orders // 3, "new"))
    ]
    corrections = [
        {
            "correction_id": index,
            "issued_at": generate_timestamp(),
            "change_kind": rng.choice(
                ["upsert"] * 5 + ["delete"] * 3 + ["UPSERT", None]
            ),
            **row,
            **(
                {key: target[key] for key in ("order_id", "sku_id")}
                if index % 7
                else {}
            ),
        }
        for index, row in enumerate(generate_dirty_lines(rng, n_orders // 5, "fix"))
        for target in [rng.choice(lines[:100])]
    ]
    sizes = rng.choices([2, min(n_orders, 30)], k=10)
    csv_texts = [
        _generate_csv_export(rng, generate_dirty_lines(rng, size, f"csv{n}-"))
        for n, size in enumerate(sizes)
    ]
    csv_texts += ["", CSV_HEADER, csv_texts[0]]
    return {
        "order_lines": rng.sample(lines, k=len(lines)),
        "order_line_feed": shuffle_with_duplicates(feed),
        "order_corrections": shuffle_with_duplicates(corrections),
        "order_exports": [
            {"file_name": f"export {index}+.csv", "csv_text": text}
            for index, text in enumerate(csv_texts)
        ],
        **_generate_star_schema(rng, n_orders),
    }

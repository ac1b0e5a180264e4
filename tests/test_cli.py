"""Test the command-line interface."""

import re
from pathlib import Path

import pytest

from tallyline import TableStore
from tallyline.cli import build_parser, main
from tallyline.plans.registry import PLANS
from tests.shop import line


@pytest.fixture
def data(shop_with):
    return shop_with([line(sku="a", units=5, gmv=1), line(sku="b", units=1, gmv=50)])


def test_every_plan_has_subcommand_with_help(capsys):
    parser = build_parser()
    for name in PLANS:
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert (
            "--output-dir" in capsys.readouterr().out and name in parser.format_help()
        )


@pytest.mark.parametrize("page", ["README.md", "docs/commands.md"])
def test_every_plan_is_documented(page):
    words = set(re.findall(r"\w+", (Path(__file__).parents[1] / page).read_text()))
    assert set(PLANS) <= words


def test_query_accepts_options_and_publishes_result(spark, data, output, capsys):
    main(["top_skus", data, "--n", "1", "--output-dir", output])
    top_skus = (
        TableStore(spark, output).read("top_skus").select("metric", "sku_id").collect()
    )
    assert dict(top_skus) == {"quantity": "a", "placed_gmv": "b", "unit_price": "b"}

    capsys.readouterr()
    main(["show", output])
    assert capsys.readouterr().out == "top_skus\n"
    main(["show", output, "top_skus"])
    assert "unit_price" in capsys.readouterr().out


def test_dashboard_accepts_pages_and_settings(spark, data, output):
    options = [
        "--pages",
        "sku_performance_page",
        "--top-metric",
        "placed_gmv",
        "--top-n",
        "1",
    ]
    main(["dashboard_refresh", data, "--output-dir", output, *options])
    store = TableStore(spark, output)
    assert store.read("selected_top_skus").collect() == [("placed_gmv", 1, "b", 50.0)]
    assert "sales_trends_page" not in store


def test_loaded_lines_can_be_compacted_and_analysed(spark, tmp_path, output, capsys):
    for export in (tmp_path / "monday.csv", tmp_path / "tuesday.csv"):
        export.write_text("warehouse_name,placed_gmv\nNorth,1.25\n")
        main(["load_order_exports", str(export), "--csv-files", "--output-dir", output])
    capsys.readouterr()
    main(["compact", output, "order_lines"])
    assert capsys.readouterr().out.count(f"{output}/order_lines/") == 2
    assert PLANS["warehouse_performance"](spark, output).collect() == [
        ("North", 2, 2.5, None)
    ]


def test_prints_heatmap_cells_for_non_cooccurring_skus(
    spark, shop_with, output, capsys
):
    data = shop_with([line("o1", sku="a"), line("o2", sku="b"), line("o3", sku="c")])
    main(["sku_order_correlation", data, "--output-dir", output])
    main(["heatmap_cells", output, "a", "--against-all"])
    assert capsys.readouterr().out.count("|-0.") == 2


def test_rejects_unknown_command():
    with pytest.raises(SystemExit):
        main(["no_such_job", "anywhere"])


def test_user_errors_are_reported_without_traceback(spark, data, output):
    for argv, expected_error in [
        (["top_skus", output], "Path does not exist"),
        (["show", output, "sales"], "No table 'sales'"),
        (["gmv_histogram", data, "--bins", "0"], "at least one bin"),
    ]:
        with pytest.raises(SystemExit, match=expected_error):
            main(argv)

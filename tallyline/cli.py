"""CLI that exposes each query and job as a subcommand, with its parameters as options."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyline.plans.dashboard import heatmap_cells
from tallyline.plans.registry import PLANS
from tallyline.session import build_session
from tallyline.storage.store import TableStore, publish


def _get_plan_defaults(plan: Callable) -> dict[str, object]:
    """Return a plan's parameter defaults, excluding the session and data directory."""
    parameters = list(inspect.signature(plan).parameters.values())[2:]
    return {parameter.name: parameter.default for parameter in parameters}


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    flag = f"--{name.replace('_', '-')}"
    if isinstance(default, bool):
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif isinstance(default, tuple):
        parser.add_argument(flag, nargs="+", default=default, help="default: all")
    elif default is None:
        parser.add_argument(flag)
    else:
        parser.add_argument(
            flag, type=type(default), default=default, help="default: %(default)s"
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyline", description="Sales analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    rows_parser = argparse.ArgumentParser(add_help=False)
    rows_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to print"
    )

    show = commands.add_parser(
        "show", parents=[rows_parser], help="Print or list published tables."
    )
    show.add_argument("output_dir", help="folder that jobs have published in")
    show.add_argument("table", nargs="?")

    compact = commands.add_parser(
        "compact", help="Compact tables and list the unused folders."
    )
    compact.add_argument("output_dir", help="folder that jobs have published in")
    compact.add_argument("tables", nargs="*")

    heatmap = commands.add_parser(
        "heatmap_cells",
        parents=[rows_parser],
        help="Print cells of the published SKU correlations.",
    )
    heatmap.add_argument(
        "output_dir", help="folder that the SKU analysis page is published in"
    )
    heatmap.add_argument("sku_ids", nargs="+")
    heatmap.add_argument(
        "--against-all", action="store_true", help="pair them with every SKU"
    )

    for name, plan in PLANS.items():
        doc = inspect.getdoc(plan).replace("``", "")
        summary = doc.splitlines()[0]
        command = commands.add_parser(
            name, parents=[rows_parser], help=summary, description=doc
        )
        command.add_argument("data_dir", help="folder of the input tables")
        command.add_argument("--output-dir", help="folder to publish the tables in")
        for option, default in _get_plan_defaults(plan).items():
            if option != "output_dir":
                _add_option(command, option, default)
    return parser


def _run_plan(spark: SparkSession, options: dict[str, object]) -> DataFrame:
    """Run the selected plan. If requested, publish a plain query's result under its name."""
    plan = PLANS[options["command"]]
    parameters = inspect.signature(plan).parameters
    result = plan(
        spark, **{name: options[name] for name in parameters if name in options}
    )
    if options["output_dir"] and "output_dir" not in parameters:
        return publish(options["command"], result, options["output_dir"])
    return result


def _print_table(df: DataFrame, num_rows: int) -> None:
    """Print rows sorted by all columns. Key columns come first, so this gives key order."""
    df.orderBy(*df.columns).show(num_rows, truncate=False)


def _execute_command(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.command in PLANS:
        _print_table(_run_plan(spark, vars(options)), options.rows)
        return
    store = TableStore(spark, options.output_dir)
    if options.command == "compact":
        for table in options.tables:
            store.compact(table)
        print("\n".join(store.unused_folders()))
    elif options.command == "heatmap_cells":
        _print_table(
            heatmap_cells(store, options.sku_ids, options.against_all), options.rows
        )
    elif options.table:
        _print_table(store.read(options.table), options.rows)
    else:
        print("\n".join(store.tables))


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    try:
        _execute_command(build_session(), options)
    except (AnalysisException, ValueError) as exc:
        raise SystemExit(f"tallyline: {exc}") from exc

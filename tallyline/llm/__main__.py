"""CLI that runs one corpus operator on a data directory and writes its report."""

import argparse
import inspect
from collections.abc import Sequence

from tallyline.llm import queries
from tallyline.session import build_session

REPORTS = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if not name.startswith("_")
    and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tallyline.llm", description="Corpus reports on Spark."
    )
    commands = parser.add_subparsers(dest="report", required=True, metavar="REPORT")
    for name, report in REPORTS.items():
        doc = inspect.getdoc(report).replace("``", "")
        command = commands.add_parser(name, help=doc.splitlines()[0], description=doc)
        command.add_argument("data_dir", help="folder of the input tables")
        command.add_argument("output_dir", help="new Parquet folder for the report")
    options = parser.parse_args(argv)
    REPORTS[options.report](build_session(), options.data_dir).write.parquet(
        options.output_dir
    )


if __name__ == "__main__":
    main()

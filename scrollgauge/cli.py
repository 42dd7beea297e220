"""Engagement and overuse-risk analytics for a social app, on Apache Spark."""

import logging
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence

from scrollgauge import commands
from scrollgauge.figures import log
from scrollgauge.models.runs import DEFAULT_EXPERIMENT
from scrollgauge.models.store import PROD
from scrollgauge.plans.build import STAGES
from scrollgauge.session import build_session
from scrollgauge.sources.warehouse import Warehouse


def _get_docstring_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]


def build_parser() -> ArgumentParser:
    """Build the CLI parser. The parsed arguments include the subcommand's handler as ``run``."""
    warehouse_parser = ArgumentParser(add_help=False)
    warehouse_parser.add_argument(
        "--warehouse", required=True, metavar="ROOT", help="the warehouse's folder"
    )
    warehouse_parser.add_argument(
        "--namespace", help="its catalog namespace (default: derived from ROOT)"
    )

    output_parser = ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--rows", type=int, default=50, help="how many rows to print (default: 50)"
    )
    output_parser.add_argument(
        "--output", metavar="FOLDER", help="write all rows to a new Parquet folder"
    )

    parser = ArgumentParser(prog="scrollgauge", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser, **options
    ) -> ArgumentParser:
        help_kwargs = {
            "help": _get_docstring_summary(handler),
            "description": _get_docstring_summary(handler),
        }
        subparser = subparsers.add_parser(
            name, parents=parents, **help_kwargs, **options
        )
        subparser.set_defaults(run=handler)
        return subparser

    build = add_command("build", commands.build, warehouse_parser, output_parser)
    build.add_argument("csv_path")
    build.add_argument("--loader", choices=commands.LOADERS, default="by-position")
    build.add_argument(
        "--until", choices=STAGES, default="models", help="the last stage to run"
    )
    build.add_argument(
        "--resume", action="store_true", help="carry on with the last build"
    )
    build.add_argument(
        "--score-everyone", action="store_true", help="not only held-out users"
    )
    build.add_argument(
        "--experiment", default=DEFAULT_EXPERIMENT, help="its name in the run log"
    )
    build.add_argument(
        "--most-train-rows", type=int, help="fit on a sample of about this size"
    )

    merge = add_command("merge", commands.merge, warehouse_parser)
    merge.add_argument("records_path")
    merge.add_argument("delivery_id")

    stream = add_command("stream", commands.stream, warehouse_parser)
    stream.add_argument("job", choices=commands.STREAMS)
    stream.add_argument("landing_path")
    stream.add_argument(
        "--every", help="keep running at an interval such as '10 minutes'"
    )

    for name, handler in (("score", commands.score), ("monitor", commands.monitor)):
        inference = add_command(name, handler, warehouse_parser, output_parser)
        inference.add_argument("records_path")
        inference.add_argument(
            "--version", default=PROD, help="a number or an alias (default: prod)"
        )

    add_command("promote", commands.promote, warehouse_parser).add_argument("version")
    add_command("history", commands.history, warehouse_parser, output_parser)
    add_command("erase-underage", commands.erase, warehouse_parser, output_parser)

    report = add_command("report", commands.report, warehouse_parser, output_parser)
    report.add_argument("name", choices=commands.REPORTS)
    report.add_argument(
        "--predicted", action="store_true", help="use the model's labels"
    )

    add_command(
        "show", commands.show_table, warehouse_parser, output_parser
    ).add_argument("name")
    add_command("tables", commands.list_tables, warehouse_parser, output_parser)
    add_command("models", commands.list_models, warehouse_parser, output_parser)
    add_command("superseded", commands.list_superseded, warehouse_parser, output_parser)

    query_help = (
        f"  {name}\n      {_get_docstring_summary(query)}"
        for name, query in commands.QUERIES.items()
    )
    query = add_command(
        "query",
        commands.query,
        output_parser,
        formatter_class=RawDescriptionHelpFormatter,
    )
    query.epilog = "\n".join(["queries:", *query_help])
    query.add_argument("name", choices=commands.QUERIES, metavar="name")
    query.add_argument("data_dir")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. The master and other Spark settings come from spark-submit."""
    args = vars(build_parser().parse_args(argv))
    handler, root, namespace, num_rows, output_path = (
        args.pop(name, None)
        for name in ("run", "warehouse", "namespace", "rows", "output")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)

    spark = build_session()
    result = handler(
        spark if root is None else Warehouse.open(spark, root, namespace), **args
    )
    if output_path:
        result.write.parquet(output_path)
    elif result is not None:
        result.show(num_rows, truncate=False)

"""The command line: one subcommand per job that a scheduler or an operator starts."""

import argparse
import json
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from wickline import schemas
from wickline.functions.clock import POLL_INTERVAL_S
from wickline.plans import bar_tables, cycle, hourly, monitor, publishing, upkeep
from wickline.queries.catalog import all_queries, get_default_params, get_description
from wickline.session import build_session
from wickline.sources.landing import (
    POLL_FORMATS,
    read_landing_stream,
    read_polls,
    stream_polls,
)
from wickline.sources.quote_service import HttpQuoteService
from wickline.sources.warehouse import DEFAULT_HOST, Warehouse
from wickline.streaming import quotes, upserts, watermarked
from wickline.streaming.runner import Run, await_queries

OUT_HELP = "new Parquet folder for the result; without it, a preview"
LIVE_TABLES = {
    "feed_bars": upserts.bars,
    "latest_prices": upserts.latest_prices,
    "feed_sessions": upserts.feed_sessions,
    "move_alerts": upserts.move_alerts,
}
APPENDED_TABLES = {
    "closed_bars": watermarked.start_closed_bars,
    "first_seen_ticks": watermarked.start_dedupe,
}


def _open_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), args.warehouse, args.history, args.host)


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=40)


def _list(args: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in all_queries().items():
        print(f"{name:28}{get_description(query)}")


def _query(args: argparse.Namespace) -> None:
    """Run a ready-made query over a dataset folder."""
    options = {name: getattr(args, name) for name in get_default_params(args.query)}
    _output_result(args.query(build_session(), args.data, **options), args)


def _sql(args: argparse.Namespace) -> None:
    """Run Spark SQL over the warehouse's tables."""
    warehouse = _open_warehouse(args)
    warehouse.create_views()
    for name, define in LIVE_TABLES.items():
        define(warehouse).read().createOrReplaceTempView(name)
    _output_result(warehouse.spark.sql(args.statement), args)


def _poll(args: argparse.Namespace) -> None:
    """Poll the quote service for the watchlist and land the responses, until stopped."""
    watchlist = (
        build_session().read.schema(schemas.WATCHLIST_SCHEMA).parquet(args.watchlist)
    )
    headers = json.loads(Path(args.headers).read_text()) if args.headers else {}
    service = HttpQuoteService(args.url, headers)
    await_queries(
        quotes.start_polling(
            watchlist, service, args.landing, args.checkpoint, args.every
        )
    )


def _init(args: argparse.Namespace) -> None:
    """Build missing bar tables and list the warehouse's tables."""
    hourly.initialize(_open_warehouse(args), args.symbol).show()


def _cycle(args: argparse.Namespace) -> None:
    """Ingest the polls not taken yet, replace the six bar tables, publish the row counts."""
    warehouse = _open_warehouse(args)
    polls = read_polls(warehouse.spark, args.landing, args.format)
    cycle.run_cycle(polls, warehouse, args.symbol, once=True).show()


def _stream(args: argparse.Namespace) -> None:
    """Run the cycle on each batch of newly landed polls."""
    warehouse = _open_warehouse(args)
    polls = stream_polls(warehouse.spark, args.landing, args.format, args.max_files)
    await_queries(
        quotes.start_cycle(
            polls, warehouse, Run(args.checkpoint, args.every), args.symbol
        )
    )


def _follow(args: argparse.Namespace) -> None:
    """Keep a table current from a landing folder of delivered ticks."""
    warehouse = _open_warehouse(args)
    run = Run(args.checkpoint, args.every).branch(args.job)
    deliveries = read_landing_stream(
        warehouse.spark, args.landing, schemas.TICK_BATCHES_SCHEMA, args.max_files
    )
    if args.job in LIVE_TABLES:
        await_queries(LIVE_TABLES[args.job](warehouse).start(deliveries, run))
    else:
        result = warehouse.table(args.job)
        set_aside = warehouse.table(f"{args.job}_set_aside")
        await_queries(APPENDED_TABLES[args.job](deliveries, result, set_aside, run))


def _rebuild(args: argparse.Namespace) -> None:
    """Rebuild the six bar tables from the whole tick history."""
    bar_tables.rebuild_bar_tables(_open_warehouse(args), args.symbol)


def _load(args: argparse.Namespace) -> None:
    """Load the deliveries that were not taken yet, then update the daily figures."""
    warehouse = _open_warehouse(args)
    deliveries = warehouse.spark.read.schema(schemas.TICK_BATCHES_SCHEMA).parquet(
        args.deliveries
    )
    hourly.load_then_calculate(deliveries, warehouse)


def _export(args: argparse.Namespace) -> None:
    """Write the new metric points as line protocol, for a time-series store to load."""
    warehouse = _open_warehouse(args)
    monitor.export_points(warehouse.points.read(), warehouse, args.out)


def _publish(args: argparse.Namespace) -> None:
    """Publish the ticks and the six bar tables as plain Parquet folders, for other tools."""
    publishing.publish_tables(_open_warehouse(args), args.location)


def _expire(args: argparse.Namespace) -> None:
    """Replace the ticks before a date by their five-minute bars."""
    upkeep.expire_ticks(_open_warehouse(args), args.before)


def _compact(args: argparse.Namespace) -> None:
    """Merge many small appends into few files, and print the folders that are no longer needed."""
    warehouse = _open_warehouse(args)
    bar_tables.live_bar_table(warehouse, "bars_5m").compact()
    for define in LIVE_TABLES.values():
        define(warehouse).compact()
    for table in warehouse.all_tables().values():
        table.compact()
        for folder in table.superseded():
            print(folder)


def _add_query_subcommands(parser: argparse.ArgumentParser) -> None:
    """One subcommand per ready-made query, with an option for each of its parameters."""
    names = parser.add_subparsers(required=True, metavar="name")
    for name, query in all_queries().items():
        options = names.add_parser(name, description=get_description(query))
        options.set_defaults(query=query)
        options.add_argument("--data", required=True, help="dataset folder")
        options.add_argument("--out", help=OUT_HELP)
        for option, default in get_default_params(query).items():
            parse = {int: int, date: date.fromisoformat}.get(type(default), str)
            hint = (
                "folder to keep the tables in"
                if option == "root"
                else f"default: {default}"
            )
            options.add_argument(f"--{option}", type=parse, default=default, help=hint)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wickline", description="Quotes to ticks to bars."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action: Callable, in_warehouse: bool = True) -> argparse.ArgumentParser:
        options = commands.add_parser(action.__name__.lstrip("_"), help=action.__doc__)
        options.set_defaults(action=action)
        if in_warehouse:
            options.add_argument(
                "--warehouse", required=True, help="root folder of the tables"
            )
            options.add_argument(
                "--history", help="Parquet ticks that the tick table starts with"
            )
            options.add_argument(
                "--host", default=DEFAULT_HOST, help="host tag of metric points"
            )
        return options

    command(_list, in_warehouse=False)
    _add_query_subcommands(command(_query, in_warehouse=False))

    sql = command(_sql)
    sql.add_argument("statement")
    sql.add_argument("--out", help=OUT_HELP)

    poll = command(_poll, in_warehouse=False)
    poll.add_argument("--url", required=True, help="address of the quote service")
    poll.add_argument(
        "--headers", help="JSON file of request headers, such as the access key"
    )
    poll.add_argument("--watchlist", required=True, help="Parquet table of asset ids")
    poll.add_argument(
        "--every", type=int, default=POLL_INTERVAL_S, help="seconds between polls"
    )

    init, batch, stream, follow = map(command, (_init, _cycle, _stream, _follow))
    follow.add_argument("job", choices=[*LIVE_TABLES, *APPENDED_TABLES])
    for options in (stream, follow):
        options.add_argument(
            "--every", type=int, help="seconds between batches; else run once"
        )
        options.add_argument(
            "--max-files", type=int, help="most landed files in one batch"
        )
    for options in (init, batch, stream):
        options.add_argument(
            "--symbol", default=schemas.BASE_SYMBOL, help="symbol of the bars"
        )
    for options in (poll, batch, stream, follow):
        options.add_argument("--landing", required=True, help="folder of landed files")
    for options in (batch, stream):
        options.add_argument("--format", choices=POLL_FORMATS, default="parquet")
    for options in (poll, stream, follow):
        options.add_argument(
            "--checkpoint", required=True, help="shared folder for progress"
        )

    command(_rebuild).add_argument(
        "--symbol", help="symbol of the bars; without it, all symbols"
    )
    command(_load).add_argument(
        "--deliveries", required=True, help="folder of delivered ticks"
    )
    command(_export).add_argument(
        "--out", required=True, help="folder for the text files"
    )
    command(_publish).add_argument(
        "--location", required=True, help="folder for the tables"
    )
    command(_expire).add_argument("--before", required=True, type=date.fromisoformat)
    command(_compact)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the subcommand that ``argv`` names."""
    args = _build_parser().parse_args(argv)
    args.action(args)

"""Load basketball betting lines and box scores into a warehouse, and report on them."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from coverline.analytics.views import Views
from coverline.feeds.slugs import KNOWN_FIXES
from coverline.feeds.sportsbook import DEFAULT_SETTINGS, BookSettings
from coverline.ingest import odds, repair, runs, stats, upkeep
from coverline.plans.catalog import named_queries
from coverline.session import build_session
from coverline.sources import landing
from coverline.sources.schemas import (
    BOOK_PAYLOADS,
    ODDS_UPDATES,
    STATS_PAYLOADS,
    STORED_TABLES,
)
from coverline.sources.warehouse import Warehouse
from coverline.streaming import ingest as streams
from coverline.streaming.sources import read_folder_stream

_TABLES = {spec.name: spec for spec in STORED_TABLES}

# Parameters accepted by named queries, mapped to their argparse type converters.
_QUERY_PARAMETERS = {
    **dict.fromkeys(("team", "season", "category", "zone"), str),
    **dict.fromkeys(("first_day", "last_day", "run_date"), date.fromisoformat),
    **dict.fromkeys(("subcategory", "max_days", "min_games"), int),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    args.command(args)


def _ingest(args: argparse.Namespace) -> None:
    """Merge landed input into the warehouse."""
    warehouse = _open_warehouse(args)
    landing_views = Views.of(_get_spark(), args.landed)
    if args.feeds == "odds":
        odds.ingest_odds(landing_views.book_payloads, warehouse, _build_settings(args))
    elif args.feeds == "stats":
        stats.ingest_stats(landing_views.stats_payloads, warehouse)
    elif args.feeds == "updates":
        odds.apply_odds_updates(landing_views.updates, warehouse)
    else:
        payloads = landing_views.book_payloads, landing_views.stats_payloads
        runs.ingest_all(*payloads, warehouse, _build_settings(args)).show()


def _ingest_files(args: argparse.Namespace) -> None:
    """Merge a folder of raw JSON responses into the warehouse, in batch or streaming mode."""
    warehouse = _open_warehouse(args)
    settings = _build_settings(args)
    if args.stream:
        responses = landing.read_response_stream(
            _get_spark(), args.folder, args.feed, args.files_per_batch
        )
        query = streams.stream_responses(
            responses, warehouse, args.every, settings, args.stream
        )
        query.awaitTermination()
    else:
        responses = landing.read_response_files(_get_spark(), args.folder, args.feed)
        runs.ingest_responses(responses, warehouse, settings)


def _beat_rates(args: argparse.Namespace) -> None:
    """Ingest both feeds and publish beat rates with and without each player."""
    warehouse = _open_warehouse(args)
    landing_views = Views.of(_get_spark(), args.landed)
    payloads = landing_views.book_payloads, landing_views.stats_payloads
    runs.ingest_and_publish_beat_rates(*payloads, warehouse, _build_settings(args))


def _backfill(args: argparse.Namespace) -> None:
    """Backfill game logs for a date range."""
    payloads = Views.of(_get_spark(), args.landed).stats_payloads
    stats.backfill_logs(
        payloads, _open_warehouse(args), args.run_date, args.first_day, args.last_day
    )


def _repair(args: argparse.Namespace) -> None:
    """Backfill dates with missing game logs, and show the dates that still need to be fetched."""
    warehouse = _open_warehouse(args)
    repair.repair_logs(
        Views.of(_get_spark(), args.landed).stats_payloads, warehouse, args.run_date
    )
    warehouse.published(repair.DAYS_TO_REQUEST).orderBy("game_date").show()


def _stream(args: argparse.Namespace) -> None:
    """Merge Parquet files into the warehouse as they land in a folder."""
    warehouse = _open_warehouse(args)
    spec = {"odds": BOOK_PAYLOADS, "stats": STATS_PAYLOADS, "updates": ODDS_UPDATES}[
        args.feeds
    ]
    source_stream = read_folder_stream(
        _get_spark(), args.folder, spec, args.files_per_batch
    )
    if args.feeds == "odds":
        query = streams.stream_snapshots(
            source_stream, warehouse, args.every, _build_settings(args)
        )
    elif args.feeds == "stats":
        query = streams.stream_league_responses(source_stream, warehouse, args.every)
    else:
        query = streams.stream_odds_updates(source_stream, warehouse, args.every)
    query.awaitTermination()


def _seed_slugs(args: argparse.Namespace) -> None:
    """Add slug corrections to the lookup table."""
    upkeep.seed_slug_lookup(_open_warehouse(args), args.fix or KNOWN_FIXES)


def _copy(args: argparse.Namespace) -> None:
    """Upsert a stored table into another warehouse."""
    spec = _TABLES[args.table]
    upkeep.copy_table(
        _open_warehouse(args).read(spec), spec, Warehouse(_get_spark(), args.target)
    )


def _compact(args: argparse.Namespace) -> None:
    """Compact each stored table into one folder, and list the superseded folders."""
    warehouse = _open_warehouse(args)
    for spec in STORED_TABLES:
        warehouse.compact(spec)
    for path in warehouse.superseded():
        print(path)


def _query(args: argparse.Namespace) -> None:
    """Run a named query, and show or write its result."""
    query = named_queries()[args.name]
    query_kwargs = {
        name: getattr(args, name) for name in _QUERY_PARAMETERS if name in args
    }
    if unsupported := query_kwargs.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(
            f"{args.name} does not take {', '.join(map(_format_option_flag, sorted(unsupported)))}."
        )
    result = query(_get_spark(), args.data, **query_kwargs)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _list(_: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in sorted(named_queries().items()):
        print(f"{name:32}{inspect.getdoc(query)}")
        if parameters := list(inspect.signature(query).parameters.values())[2:]:
            print(
                " " * 32
                + " ".join(
                    f"[{_format_option_flag(p.name)} {p.default}]" for p in parameters
                )
            )


def _format_option_flag(parameter: str) -> str:
    return f"--{parameter.replace('_', '-')}"


def _build_settings(args: argparse.Namespace) -> BookSettings:
    return BookSettings(args.league, args.category, args.subcategory, args.zone)


def _get_spark() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _open_warehouse(args: argparse.Namespace) -> Warehouse:
    warehouse = Warehouse(_get_spark(), args.warehouse, args.initial)
    if args.initial:
        upkeep.materialize_initial_tables(warehouse)
    return warehouse


def _build_parser() -> argparse.ArgumentParser:
    warehouse_opts, landing_opts, book_opts, stream_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    warehouse_opts.add_argument(
        "--warehouse", required=True, help="root folder of the tables"
    )
    warehouse_opts.add_argument(
        "--initial", help="folder of <table>.parquet files to take over, once"
    )
    landing_opts.add_argument(
        "--landed", required=True, help="folder of <input>.parquet files"
    )
    book_opts.add_argument(
        "--league",
        default=DEFAULT_SETTINGS.league,
        help="slug of the sportsbook's league",
    )
    book_opts.add_argument(
        "--category",
        default=DEFAULT_SETTINGS.category,
        help="name of the offer category",
    )
    book_opts.add_argument(
        "--subcategory", type=int, default=DEFAULT_SETTINGS.subcategory, help="its id"
    )
    book_opts.add_argument(
        "--zone", help="time zone of start times; default: UTC minus five hours"
    )
    stream_opts.add_argument("--folder", required=True, help="where the files land")
    stream_opts.add_argument(
        "--every", help="such as '1 minute'; without it, stop when caught up"
    )
    stream_opts.add_argument("--files-per-batch", type=int)

    parser = argparse.ArgumentParser(prog="coverline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(command=handler)
        return subparser

    ingest_parser = add_command(
        "ingest", _ingest, landing_opts, warehouse_opts, book_opts
    )
    ingest_parser.add_argument("feeds", choices=["odds", "stats", "both", "updates"])

    ingest_files_parser = add_command(
        "ingest-files", _ingest_files, stream_opts, warehouse_opts, book_opts
    )
    ingest_files_parser.add_argument(
        "--feed", help="league feed of plainly named files; default: sportsbook"
    )
    ingest_files_parser.add_argument(
        "--stream", metavar="NAME", help="read only files that are new to this name"
    )

    add_command("beat-rates", _beat_rates, landing_opts, warehouse_opts, book_opts)

    backfill_parser = add_command("backfill", _backfill, landing_opts, warehouse_opts)
    backfill_parser.add_argument(
        "--run-date", type=date.fromisoformat, default=date.today()
    )
    for flag in ("--first-day", "--last-day"):
        backfill_parser.add_argument(
            flag, type=date.fromisoformat, help="default: day before run date"
        )

    repair_parser = add_command("repair", _repair, landing_opts, warehouse_opts)
    repair_parser.add_argument(
        "--run-date", type=date.fromisoformat, default=date.today()
    )

    stream_parser = add_command(
        "stream", _stream, stream_opts, warehouse_opts, book_opts
    )
    stream_parser.add_argument("feeds", choices=["odds", "stats", "updates"])

    seed_parser = add_command("seed-slugs", _seed_slugs, warehouse_opts)
    seed_parser.add_argument(
        "--fix", nargs=3, action="append", metavar=("LEAGUE", "BOOK", "TEAM")
    )

    copy_parser = add_command("copy", _copy, warehouse_opts)
    copy_parser.add_argument("table", choices=_TABLES)
    copy_parser.add_argument(
        "--target", required=True, help="root folder of the other warehouse"
    )

    add_command("compact", _compact, warehouse_opts)

    query_parser = add_command("query", _query)
    query_parser.add_argument("name", choices=named_queries(), metavar="name")
    query_parser.add_argument(
        "--data", required=True, help="a warehouse or a folder of Parquet tables"
    )
    query_parser.add_argument("--output", help="new folder for the result as Parquet")
    for name, converter in _QUERY_PARAMETERS.items():
        query_parser.add_argument(
            _format_option_flag(name), type=converter, default=argparse.SUPPRESS
        )

    add_command("list", _list)
    return parser

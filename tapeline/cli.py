"""The command line. ``SITE`` is the folder below which one feed keeps its tables and progress."""

import argparse
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tapeline import defaults, schemas
from tapeline.operators import serving
from tapeline.operators.retention import expire_idle
from tapeline.operators.routing import build_routes
from tapeline.plans.catalog import discover_plans
from tapeline.session import build_session
from tapeline.site import CONSUMERS, FanOut, Site
from tapeline.sources import compaction
from tapeline.sources.database import JDBC_URL_KEY, get_configured_database
from tapeline.sources.stream_clients import RedisClient
from tapeline.sources.stream_store import bound_series, push_entries
from tapeline.sources.tables import ParquetSource, Table
from tapeline.sources.topic import FolderTopic, KafkaTopic, Topic
from tapeline.streaming.job import run_until_signalled
from tapeline.streaming.producers import publish_ticks, start_publisher
from tapeline.streaming.subscriptions import start_history_then_live

Arguments = argparse.Namespace


def publish(site: Site, args: Arguments) -> None:
    """Publish a Parquet folder of raw ticks to the topic."""
    ticks = ParquetSource(site.spark, args.ticks, schemas.TICK)
    routes = _load_routes(site.spark, args)
    topic = _build_topic(site, args)
    quarantine = site.quarantine("publisher", schemas.REJECTED_TICK)
    if args.follow:
        job = site.job("publisher")
        run_until_signalled(start_publisher(ticks, routes, topic, quarantine, job))
    else:
        publish_ticks(ticks.read(), routes, topic, quarantine)


def consume(site: Site, args: Arguments) -> None:
    """Feed the archive and the hot store from the topic."""
    forward = {}
    if args.database:
        forward["archive"] = get_configured_database(site.spark).load
    if args.redis:
        forward["hot"] = partial(
            push_entries, connect=partial(RedisClient.from_url, args.redis)
        )
    with FanOut(_build_topic(site, args), site, forward).start(args.only) as consumers:
        run_until_signalled(*consumers.queries.values())


def serve(site: Site, args: Arguments) -> None:
    """Add symbols to the outbox: their unexpired history, then their new entries."""
    symbols = _load_routes(site.spark, args)
    job = site.job("serve")
    query = start_history_then_live(
        site.hot_store,
        symbols,
        args.now,
        site.outbox,
        job,
        args.replay,
        defaults.SERIES_TTL,
    )
    run_until_signalled(query)


def quotes(site: Site, args: Arguments) -> DataFrame:
    """Show the latest quote of every series that has not expired."""
    return serving.latest_quote(expire_idle(site.hot_store.read(), args.now)).orderBy(
        "ticker"
    )


def feed(site: Site, args: Arguments) -> DataFrame:
    """Show one symbol's entries, newest first."""
    entries = expire_idle(site.hot_store.series(args.symbol), args.now)
    return serving.build_newest_first_feed(entries).orderBy("pos")


def metrics(site: Site, args: Arguments) -> DataFrame:
    """Show the hot consumer's counters."""
    return site.metrics.totals()


def sweep(site: Site, args: Arguments) -> DataFrame:
    """Expire idle series of the hot store and trim the others."""
    sizes = site.hot_store.sweep(
        args.now, args.max_length, args.max_age, defaults.SERIES_TTL
    )
    _print_superseded(site.hot_store)
    if args.redis:
        connect = partial(RedisClient.from_url, args.redis)
        bound_series(site.spark, connect, args.now, args.max_length, args.max_age)
    return sizes.orderBy("ticker")


def compact(site: Site, args: Arguments) -> None:
    """Merge the small files that appends have left in a table."""
    tables = site.tables()
    if args.table not in tables:
        raise SystemExit(f"TABLE must be one of: {', '.join(tables)}")
    compaction.compact(tables[args.table])
    _print_superseded(tables[args.table])


def superseded(site: Site, args: Arguments) -> None:
    """List the folders that no new reader needs. They can go once running readers are done."""
    for table in site.tables().values():
        _print_superseded(table)


def rebuild(site: Site, args: Arguments) -> None:
    """Refill the hot store from the archive's last day."""
    site.hot_store.rebuild(site.archive.read(), args.now)
    _print_superseded(site.hot_store)


def migrate(site: Site, args: Arguments) -> None:
    """Take the archive to its latest revision, or one revision back."""
    step = (
        site.archive.upgrade if args.direction == "upgrade" else site.archive.downgrade
    )
    step()
    print(f"revision {site.archive.revision()}")
    _print_superseded(site.archive)


def backfill(site: Site, args: Arguments) -> None:
    """Add to the archive the topic's ticks that it lacks."""
    site.archive.backfill(_build_topic(site, args).read())


def dedupe(site: Site, args: Arguments) -> None:
    """Rewrite the archive without repeated ticks."""
    site.archive.deduplicate()
    _print_superseded(site.archive)


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    if args.command == "plans":
        for name, plan in sorted(discover_plans().items()):
            print(f"{name:29} {plan.__doc__.splitlines()[0]}")
        return

    spark = SparkSession.getActiveSession() or build_session()
    if args.command == "run":
        result = discover_plans()[args.plan](spark, args.data_dir)
    else:
        result = args.action(
            Site(spark, args.site, None if args.once else args.interval), args
        )
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.rows, truncate=80)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tapeline", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def on_site(action: Callable, *options: Callable) -> argparse.ArgumentParser:
        command = commands.add_parser(action.__name__, help=action.__doc__)
        command.add_argument("site", metavar="SITE")
        command.set_defaults(
            action=action, once=False, interval=defaults.TRIGGER_INTERVAL
        )
        for add_options in options:
            add_options(command)
        return command

    command = on_site(publish, _topic_options, _symbol_options, _stream_options)
    command.add_argument(
        "--ticks", required=True, help="Parquet file or folder of raw ticks"
    )
    command.add_argument(
        "--follow", action="store_true", help="also publish files that come later"
    )

    command = on_site(consume, _topic_options, _stream_options)
    command.add_argument("--only", nargs=1, choices=CONSUMERS, default=CONSUMERS)
    command.add_argument(
        "--redis", metavar="URL", help="also push hot entries to Redis streams"
    )
    command.add_argument(
        "--database", action="store_true", help=f"also load into {JDBC_URL_KEY}"
    )

    command = on_site(serve, _symbol_options, _stream_options, _time_option)
    command.add_argument(
        "--replay", action="store_true", help="send the history again, live"
    )

    command = on_site(sweep, _time_option, _output_options)
    command.add_argument("--max-length", type=int, default=defaults.MAX_SERIES_LENGTH)
    command.add_argument(
        "--max-age", metavar="HOURS", type=_hours, default=defaults.MAX_ENTRY_AGE
    )
    command.add_argument("--redis", metavar="URL", help="also trim the series in Redis")

    on_site(quotes, _time_option, _output_options)
    on_site(feed, _time_option, _output_options).add_argument("symbol")
    on_site(metrics, _output_options)
    on_site(compact).add_argument(
        "table", metavar="TABLE", help="its folder, such as hot"
    )
    on_site(superseded)
    on_site(rebuild, _time_option)
    on_site(migrate).add_argument("direction", choices=("upgrade", "downgrade"))
    on_site(backfill, _topic_options)
    on_site(dedupe)

    commands.add_parser("plans", help="List the ready-made plans.")
    command = commands.add_parser(
        "run", help="Run a plan on a recorded copy of the feed."
    )
    command.add_argument("plan", choices=sorted(discover_plans()), metavar="PLAN")
    command.add_argument("data_dir")
    _output_options(command)
    return parser


def _topic_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--kafka", metavar="SERVERS", help="use Kafka, not the site's folder"
    )
    command.add_argument("--topic", default=defaults.TOPIC_NAME)
    command.add_argument(
        "--batch-cap", type=int, help="records (Kafka) or files per batch"
    )
    command.add_argument("--start", choices=("earliest", "latest"), default="earliest")


def _symbol_options(command: argparse.ArgumentParser) -> None:
    symbols = command.add_mutually_exclusive_group(required=True)
    symbols.add_argument(
        "--symbols", nargs="+", help="the symbol list, in partition order"
    )
    symbols.add_argument("--routes", help="Parquet table of ticker and partition_id")


def _stream_options(command: argparse.ArgumentParser) -> None:
    command.add_argument("--interval", default=defaults.TRIGGER_INTERVAL)
    command.add_argument(
        "--once", action="store_true", help="handle what is there, then end"
    )


def _time_option(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--now", type=datetime.fromisoformat, default=datetime.now(UTC)
    )


def _output_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    command.add_argument(
        "--rows", type=int, default=20, help="how many rows to show otherwise"
    )


def _hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _load_routes(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.symbols:
        return build_routes(spark, args.symbols)
    return ParquetSource(spark, args.routes, schemas.ROUTE).read()


def _build_topic(site: Site, args: Arguments) -> Topic:
    if args.kafka:
        return KafkaTopic(
            site.spark, args.kafka, args.topic, args.start, args.batch_cap
        )
    if args.start == "latest":
        raise SystemExit("--start latest needs --kafka")
    return FolderTopic(site.spark, site.topic.folder.path, args.topic, args.batch_cap)


def _print_superseded(table: Table) -> None:
    for path in table.superseded():
        print(f"superseded {path}")

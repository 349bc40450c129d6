"""The command line: run a stage, a whole day, a stream or a query."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from shelfline import schemas
from shelfline.archive.landing import land_flat_files
from shelfline.errors import FaultyInputError, fail_on_invalid_rows
from shelfline.plans.daily import Lake, run_daily, run_first
from shelfline.plans.extract import Sources, extract
from shelfline.plans.progress import RunInProgressError, RunLog
from shelfline.plans.publish import Store, audit, publish
from shelfline.plans.retention import DEFAULT_RETENTION_DAYS, expire
from shelfline.plans.seed import seed_database
from shelfline.plans.transform import transform
from shelfline.session import build_session
from shelfline.sources.database import JDBC_CONNECTIONS, open_database
from shelfline.sources.http import LiveServers
from shelfline.sources.snapshots import BOOKS_CSV, BOOKS_SQL, BOOKS_WEB
from shelfline.sources.tables import read_parquet, write_parquet
from shelfline.streaming import crawl, curated, products
from shelfline.streaming.running import read_parquet_stream
from shelfline.web.fetch import fetching_page_source, stored_pages
from shelfline.web.scrape import DEFAULT_MAX_PAGES

QUERY_PACKAGES = (
    "books curated web archive products quality reports matching learning".split()
)

SNAPSHOT_STREAMS = {
    "web-curated": curated.append_curated_products,
    "price-state": products.maintain_price_state,
    "category-daily": products.maintain_category_counts,
}
CRAWL_STREAMS = {
    "listing-detail-join": (crawl.pair_cards_with_pages, schemas.WEB_PAGE),
    "fetch-health": (crawl.maintain_fetch_health, schemas.HTTP_RESPONSE),
}


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run the command that ``arguments``, by default those of the process, describe."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shelfline").setLevel(logging.INFO)
    try:
        options.command(spark or build_session(), options)
    except (
        FaultyInputError,
        FileNotFoundError,
        ConnectionError,
        RunInProgressError,
    ) as error:
        raise SystemExit(f"shelfline: {error}") from error


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Every public function of the packages' ``queries`` modules, by name."""
    modules = [
        import_module(f"shelfline.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def _seed(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the source database from the export."""
    seed_database(
        spark, options.export, open_database(options.database), not options.single_line
    )


def _extract(spark: SparkSession, options: argparse.Namespace) -> None:
    """Land the export, the database and the shops' products in bronze."""
    extract(spark, _build_sources(spark, options), options.bronze, options.run_date)


def _adopt(spark: SparkSession, options: argparse.Namespace) -> None:
    """Turn flat files, one per source and day, into bronze snapshots."""
    land_flat_files(spark, options.files, options.bronze, options.replace)


def _transform(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild both curated tables in silver from all of bronze."""
    transform(
        spark, options.bronze, options.silver, options.run_date, options.fill_absent
    )


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the silver tables to the store."""
    publish(spark, options.silver, Store(options.store, options.bucket, options.prefix))


def _audit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compare the store with silver row by row, and fail if they differ."""
    days = audit(
        spark, options.silver, Store(options.store, options.bucket, options.prefix)
    )
    differing = days.filter("missing_rows + stale_rows + doubled_rows > 0")
    fail_on_invalid_rows(differing, "Dates of the store differ from silver")


def _expire(spark: SparkSession, options: argparse.Namespace) -> None:
    """Remove old book and database rows from bronze that later ones supersede."""
    expire(spark, options.bronze, options.run_date, options.keep_days)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Extract, transform and publish, resuming a run of that date that stopped midway."""
    store = Store(options.store, options.bucket, options.prefix)
    lake = Lake(options.bronze, options.silver, store)
    log = RunLog(spark, options.runs, options.retries, options.retry_delay)
    run = run_first if options.first else run_daily
    run(
        log,
        _build_sources(spark, options),
        lake,
        options.run_date,
        resume=not options.afresh,
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep a table current from arriving files."""
    target = {
        name: getattr(options, name) for name in ("table", "checkpoint", "interval")
    }
    if options.name in CRAWL_STREAMS:
        job, schema = CRAWL_STREAMS[options.name]
        running = job(read_parquet_stream(spark, options.input, schema), **target)
    elif options.name in SNAPSHOT_STREAMS:
        job = SNAPSHOT_STREAMS[options.name]
        running = job(BOOKS_WEB.read_stream(spark, options.input), **target)
    else:
        running = curated.maintain_curated_books(
            BOOKS_CSV.read_stream(spark, options.input),
            lambda: BOOKS_SQL.read(spark, options.input),
            run_date=options.run_date,
            **target,
        )
    running.awaitTermination()


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a query over a folder of input tables."""
    query = discover_queries()[options.name]
    dated = "run_date" in inspect.signature(query).parameters
    result = query(
        spark, options.data, **({"run_date": options.run_date} if dated else {})
    )
    if options.output:
        write_parquet(result, options.output)
    else:
        result.show(truncate=80)


def _build_sources(spark: SparkSession, options: argparse.Namespace) -> Sources:
    if options.sites:
        sites = read_parquet(spark, options.sites, schemas.CATALOG_SITE)
    else:
        rows = [
            (number, url, options.max_pages) for number, url in enumerate(options.site)
        ]
        sites = spark.createDataFrame(rows, schemas.CATALOG_SITE)
    if options.pages:
        web = stored_pages(read_parquet(spark, options.pages, schemas.WEB_PAGE))
    else:
        web = fetching_page_source(LiveServers(options.connections))
    database = open_database(options.database, options.database_connections)
    return Sources(
        options.export, database, sites, web, options.strict, not options.single_line
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfline", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *option_sets: Callable, **settings) -> None:
        own = commands.add_parser(
            run.__name__.lstrip("_"),
            help=run.__doc__,
            description=run.__doc__,
            **settings,
        )
        own.set_defaults(command=run)
        for add_options in option_sets:
            add_options(own)

    source_options = (_export_options, _web_options, _bronze_option, _date_option)
    command(_seed, _export_options)
    command(_extract, *source_options)
    command(_adopt, _files_option, _bronze_option)
    command(_transform, _bronze_option, _silver_option, _date_option, _absent_option)
    command(_expire, _bronze_option, _date_option, _retention_option)
    command(_publish, _silver_option, _store_options)
    command(_audit, _silver_option, _store_options)
    command(_run, *source_options, _silver_option, _store_options, _run_options)
    command(_stream, _stream_options)
    listing = (
        f"  {name:30}{query.__doc__}" for name, query in discover_queries().items()
    )
    command(
        _query,
        _query_options,
        _date_option,
        epilog="\n".join(["queries:", *listing]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    return parser


def _date_option(parser: argparse.ArgumentParser) -> None:
    today = datetime.now(timezone.utc).date()
    parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=today,
        help="yyyy-MM-dd; default: today, UTC",
    )


def _bronze_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--bronze", required=True, help="folder of the raw daily snapshots"
    )


def _files_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--files", required=True, help="holds books_csv, books_sql and books_web"
    )
    parser.add_argument(
        "--replace", action="store_true", help="replace days that bronze holds"
    )


def _absent_option(parser: argparse.ArgumentParser) -> None:
    summary = "give placeholders to product fields that no snapshot has"
    parser.add_argument("--fill-absent", action="store_true", help=summary)


def _retention_option(parser: argparse.ArgumentParser) -> None:
    summary = "snapshots of so many days before the run date stay whole"
    parser.add_argument(
        "--keep-days", type=int, default=DEFAULT_RETENTION_DAYS, help=summary
    )


def _silver_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--silver", required=True, help="folder of the curated tables")


def _export_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add("--export", required=True, help="CSV file of books, or a folder of such files")
    add(
        "--single-line",
        action="store_true",
        help="no value has a line break: split large files",
    )
    add("--database", required=True, help="JDBC address, or path of a SQLite file")
    add(
        "--database-connections",
        type=int,
        default=JDBC_CONNECTIONS,
        help="key ranges over JDBC",
    )


def _web_options(parser: argparse.ArgumentParser) -> None:
    catalogs = parser.add_mutually_exclusive_group(required=True)
    catalogs.add_argument(
        "--site", action="append", help="first page of a catalog; may repeat"
    )
    catalogs.add_argument(
        "--sites", help="Parquet table of site_id, base_url and max_pages"
    )
    add = parser.add_argument
    add(
        "--max-pages",
        type=int,
        default=DEFAULT_MAX_PAGES,
        help="listing pages for each --site",
    )
    add("--pages", help="Parquet table of stored pages to use instead of the live web")
    add(
        "--connections",
        type=int,
        default=LiveServers.connections,
        help="requests at a time",
    )
    add("--strict", action="store_true", help="fail on any faulty page or card")


def _store_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--store",
        required=True,
        help="folder that holds buckets, or a scheme such as s3a://",
    )
    add("--bucket", default=Store.bucket)
    add("--prefix", default=Store.prefix)


def _run_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add("--runs", required=True, help="folder that records the progress of runs")
    add(
        "--first",
        action="store_true",
        help="load the database from the export beforehand",
    )
    add(
        "--afresh",
        action="store_true",
        help="repeat the stages that a stopped run finished",
    )
    add(
        "--retries",
        type=int,
        default=RunLog.retries,
        help="further attempts at a failed stage",
    )
    add(
        "--retry-delay",
        type=float,
        default=RunLog.retry_delay_seconds,
        help="in seconds",
    )


def _stream_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add("name", choices=["books-curated", *SNAPSHOT_STREAMS, *CRAWL_STREAMS])
    add("--input", required=True, help="bronze, or a crawl's folder of Parquet files")
    add("--table", required=True, help="the table to keep current")
    add("--checkpoint", required=True, help="folder that lets the stream resume")
    add(
        "--run-date",
        type=date.fromisoformat,
        help="for checking years; default: day of arrival",
    )
    add(
        "--interval",
        help='such as "1 minute"; default: process what has arrived and end',
    )


def _query_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="one of the queries below",
    )
    add("--data", required=True, help="folder of the input tables")
    add("--output", help="Parquet table to write; default: print the first rows")

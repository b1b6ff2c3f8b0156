"""The jobs that a scheduler or an operator starts."""

import argparse
import pkgutil
import socket
import sys
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gavelworks import queries
from gavelworks.domain import FAILED, LANE_KEY, Limits
from gavelworks.operators import reports, search, storage
from gavelworks.plans import crawl, ingest, maintenance, setup, sync, transcription
from gavelworks.plans.processing import (
    Clock,
    Worker,
    create_recorded_services,
    system_clock,
)
from gavelworks.session import build_session
from gavelworks.sources.archive import Archive
from gavelworks.sources.catalog import Catalog, MissingTableError
from gavelworks.sources.export import export_documents
from gavelworks.sources.folders import scratch_scope
from gavelworks.sources.tables import (
    CORE_TABLES,
    JOB_RUNS,
    LANES,
    LISTING_PAGES,
    MEDIA_OBJECTS,
    TRANSCRIPTS,
    VIDEOS,
)
from gavelworks.streaming import catalog as catalog_streams
from gavelworks.streaming import monitoring

_MAX_SHOW_ROWS = 2**31 - 1
_BUCKETED_TABLES = (
    VIDEOS,
    TRANSCRIPTS,
    sync.PAGE_ERRORS,
    sync.QUARANTINE,
    transcription.REJECTED_RESPONSES,
    catalog_streams.LAST_COMMANDS,
    catalog_streams.RETIRED_SLUGS,
    catalog_streams.TRANSCRIPT_ORIGINS,
    monitoring.LIVE_COUNTERS,
    monitoring.SEEN_OUTCOMES,
)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. The exit code is 1 after a fatal error, but not after failed videos."""
    options = _build_parser().parse_args(argv)
    spark = spark or build_session()
    try:
        with scratch_scope(spark):
            result = options.run(spark, options)
            if result is not None:
                _output_result(result, options)
    except (
        MissingTableError,
        FileNotFoundError,
        ValueError,
        ingest.RunFailedError,
    ) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _setup(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Create the tables, and load existing rows into them."""
    catalog = Catalog(spark, options.catalog)
    loaded = CORE_TABLES if options.data else ()
    data = {table: Archive(spark, options.data).read(table) for table in loaded}
    catalog.commit(setup.set_up, data, options.clock())
    return setup.profile_columns(catalog)


def _ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Discover, store and transcribe the hearings of one lane."""
    lane = options.state, options.source
    closed = ingest.ingest_lane(
        *_build_job_inputs(spark, options, *lane), *lane, options.days
    )
    return reports.run_summary(closed)


def _cycle(spark: SparkSession, options: argparse.Namespace) -> None:
    """Discover, store and transcribe the hearings of all lanes."""
    closed = ingest.run_ingest_cycle(*_build_job_inputs(spark, options))
    _output_result(reports.run_summary(closed).orderBy(LANE_KEY), options)
    if n_failed := closed.filter(closed.status == FAILED).count():
        raise ingest.RunFailedError(f"Lanes with a failed run: {n_failed}")


def _health(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show each lane's work and success per day."""
    runs = Catalog(spark, options.catalog).read(JOB_RUNS)
    stats = reports.compute_daily_run_stats(runs, options.days, options.clock())
    return reports.build_health_report(stats).orderBy("row_no")


def _abandoned(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show the videos that used up their retries."""
    videos = Catalog(spark, options.catalog).read(VIDEOS)
    abandoned = reports.find_abandoned_videos(
        reports.filter_by_lane(videos, options.state, options.source)
    )
    return (
        reports.format_abandoned_report(abandoned)
        .drop("id")
        .orderBy(*LANE_KEY, "row_no")
    )


def _backlog(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Count the videos that are done, waiting, stuck and given up."""
    videos = Catalog(spark, options.catalog).read(VIDEOS)
    return reports.lane_backlog(videos, options.clock()).orderBy(LANE_KEY)


def _index(spark: SparkSession, options: argparse.Namespace) -> None:
    """Index the transcripts by word."""
    Catalog(spark, options.catalog).commit(transcription.build_search_index)


def _search(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Find hearings in the index."""
    tables = Catalog(spark, options.catalog).current()
    found = transcription.search_saved_index(tables, options.searches)
    return found.orderBy("search_text", "result_no")


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the finished transcripts as JSON lines."""
    tables = Catalog(spark, options.catalog).current()
    documents = search.build_search_documents(
        tables.read(VIDEOS), tables.read(TRANSCRIPTS)
    )
    print(export_documents(documents, options.output))


def _scan(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List the media store, finish the downloads that arrived, and show what is out of order."""
    catalog = Catalog(spark, options.catalog)
    catalog.require(VIDEOS)
    catalog.commit(maintenance.refresh_objects, options.store)
    objects = catalog.read(MEDIA_OBJECTS)
    catalog.commit(maintenance.finish_arrived_downloads, objects, options.clock())
    return storage.reconcile_storage(catalog.read(VIDEOS), objects).filter(
        "finding != 'ok'"
    )


def _resize(spark: SparkSession, options: argparse.Namespace) -> None:
    """Give the lanes and tables that have grown more buckets."""
    catalog = Catalog(spark, options.catalog)
    for table in _BUCKETED_TABLES:
        if table in catalog.current() and catalog.commit(setup.resize, table):
            print(f"{table.name} now has {len(catalog.paths(table))} parts")


def _locate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the Parquet folders that now hold each core table."""
    tables = Catalog(spark, options.catalog).current()
    for table in CORE_TABLES:
        print(table.name, *tables.paths(table))


def _list(spark: SparkSession, options: argparse.Namespace) -> None:
    """Describe the ready-made queries."""
    for name, query in sorted(queries.available().items()):
        print(f"{name}: {query.__doc__.splitlines()[0]}")


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rehearse a ready-made query on a folder of tables, keeping only its result."""
    return queries.available()[options.name](spark, options.data)


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    """Write or print a result whole, unless fewer rows were asked for."""
    wanted = result if options.rows is None else result.limit(options.rows)
    if options.output:
        wanted.write.parquet(options.output)
    else:
        wanted.show(_MAX_SHOW_ROWS, truncate=False)


def _build_job_inputs(
    spark: SparkSession, options: argparse.Namespace, *lane: str
) -> tuple[Worker, DataFrame, DataFrame]:
    catalog = Catalog(spark, options.catalog)
    archive = Archive(spark, options.data)
    catalog.require(*CORE_TABLES)
    lanes = reports.filter_by_lane(archive.read(LANES), *lane)
    if options.live:
        services = options.live(archive)
        crawls = crawl.create_crawls(lanes, options.clock(), options.days)
        pages = crawl.crawl_listings(crawls, services.transport, services.backoff)
    else:
        services = create_recorded_services(archive)
        pages = archive.read(LISTING_PAGES)
    limits = Limits(options.max_retries, options.stuck_hours, options.queue_limit)
    return (
        Worker(catalog, services, options.clock, limits, options.worker),
        lanes,
        pages,
    )


def _fixed_clock(text: str) -> Clock:
    moment = datetime.fromisoformat(text)
    return lambda: moment


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gavelworks", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(run: Callable, on_catalog: bool = True) -> argparse.ArgumentParser:
        added = commands.add_parser(run.__name__.lstrip("_"), help=run.__doc__)
        added.add_argument("--rows", type=int, help="most rows to give; all by default")
        added.add_argument(
            "--output",
            required=run is _export,
            help="folder to write to, instead of printing",
        )
        if on_catalog:
            added.add_argument(
                "--catalog", required=True, help="root folder of the saved tables"
            )
            added.add_argument(
                "--as-of", dest="clock", type=_fixed_clock, help="take this as now"
            )
        added.set_defaults(run=run, clock=system_clock)
        return added

    command(_setup).add_argument("--data", help="folder of existing tables")
    one_lane = command(_ingest)
    all_lanes = command(_cycle)
    abandoned = command(_abandoned)
    for name in LANE_KEY:
        one_lane.add_argument(f"--{name}", required=True)
        abandoned.add_argument(f"--{name}")
    one_lane.add_argument("--days", type=int, default=1, help="lookback")
    all_lanes.add_argument(
        "--days", type=int, default=1, help="lookback of live crawls"
    )
    for job in (one_lane, all_lanes):
        job.add_argument(
            "--data", required=True, help="folder of the lanes and recorded replies"
        )
        job.add_argument(
            "--worker", default=socket.gethostname(), help="the name on the runs"
        )
        job.add_argument("--max-retries", type=int, default=Limits.max_retries)
        job.add_argument("--stuck-hours", type=float, default=Limits.stuck_hours)
        job.add_argument("--queue-limit", type=int, default=Limits.queue_limit)
        job.add_argument(
            "--live",
            type=pkgutil.resolve_name,
            metavar="MODULE:FUNCTION",
            help="crawl and process with the Services that this function builds from the archive",
        )
    command(_health).add_argument("days", type=int, nargs="?", default=7)
    command(_backlog)
    command(_index)
    command(_search).add_argument("searches", nargs="+")
    command(_export)
    command(_scan).add_argument(
        "--store", required=True, help="folder or bucket of the media"
    )
    command(_resize)
    command(_locate)
    command(_list, on_catalog=False)
    query = command(_query, on_catalog=False)
    query.add_argument("name", choices=queries.available(), metavar="NAME")
    query.add_argument("--data", required=True, help="folder of tables")
    return parser

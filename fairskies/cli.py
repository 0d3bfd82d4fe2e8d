"""Command-line interface with one subcommand per job, usable from any scheduler. Failed commands exit with status 1."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fairskies.plans import daily, export, merge, retry, takeover
from fairskies.plans.extract import extract
from fairskies.plans.fetch import fetch
from fairskies.plans.quarantine import quarantine_report, validate
from fairskies.plans.report import write_report
from fairskies.plans.retire import retire_unlisted
from fairskies.plans.star import refresh_star
from fairskies.plans.tables import HISTORY
from fairskies.plans.training import train_all
from fairskies.queries.catalog import all_queries
from fairskies.session import get_session
from fairskies.sources.provider import Transport, make_live_transport, make_http_call
from fairskies.sources.raw_files import read_landing_folder, stream_landing_folder
from fairskies.sources.responses import ENDPOINTS, read_landed_responses
from fairskies.sources.warehouse import CITY_BUCKETS, Warehouse
from fairskies.streaming import files, readings, responses, runner

logger = logging.getLogger(__name__)

Arguments = argparse.Namespace

_STREAM_JOBS = {
    job.name: job
    for job in (
        responses.STAR_FROM_RESPONSES,
        responses.ENDPOINT_HEALTH,
        files.FILE_INGEST,
        readings.FORECAST_HISTORY,
        readings.CURRENT_BOARD,
        readings.rain_alerts(),
    )
}


def _warehouse(arguments: Arguments) -> Warehouse:
    return Warehouse(
        get_session(),
        arguments.root,
        arguments.city_buckets,
        lambda table: logger.info("Writing %s", table.name),
    )


def _get_landing_path(arguments: Arguments) -> str:
    return arguments.landing or f"{arguments.root}/{daily.LANDING}"


def _read_responses(arguments: Arguments) -> DataFrame:
    return read_landed_responses(
        get_session(), _get_landing_path(arguments), arguments.format
    )


def _read_cities(arguments: Arguments) -> DataFrame:
    return get_session().read.text(arguments.cities).filter("value != ''").toDF("city")


def _build_transport(arguments: Arguments) -> Transport:
    http_call = make_http_call(
        {endpoint: getattr(arguments, f"{endpoint}_url") for endpoint in ENDPOINTS}
    )
    return make_live_transport(http_call, arguments.tasks)


def _cmd_fetch(arguments: Arguments) -> None:
    """Call the provider for every listed city and write the responses to the landing folder."""
    fetch(
        _read_cities(arguments),
        [arguments.run_date],
        _build_transport(arguments),
        _get_landing_path(arguments),
    )


def _cmd_retry(arguments: Arguments) -> None:
    """Refetch the listed cities missing from a run and publish those that succeed."""
    cities_and_dates = _read_cities(arguments), [arguments.run_date]
    retry.retry(
        _warehouse(arguments),
        *cities_and_dates,
        _build_transport(arguments),
        _get_landing_path(arguments),
        arguments.max_tries,
    )


def _cmd_retire(arguments: Arguments) -> None:
    """Remove cities that are no longer listed from the history tables, fact tables and mart."""
    logger.info(
        "Retired %d cities",
        retire_unlisted(_warehouse(arguments), _read_cities(arguments)),
    )


def _cmd_extract(arguments: Arguments) -> None:
    """Extract a run date's landed responses into the raw layer."""
    with _warehouse(arguments).transaction() as transaction:
        extract(
            transaction,
            _read_responses(arguments).filter(col("run_date") == arguments.run_date),
        )


def _cmd_merge(arguments: Arguments) -> None:
    """Merge a run date into the history tables, from the raw layer or from a folder of raw CSV files."""
    warehouse = _warehouse(arguments)
    if arguments.csv_folder:
        landed_files = read_landing_folder(
            warehouse.spark, arguments.csv_folder, arguments.run_date
        )
        merge.merge_files_for_date(warehouse, landed_files, arguments.run_date)
        return
    with warehouse.transaction() as transaction:
        merge.merge_extracted(transaction, arguments.run_date)


def _cmd_star(arguments: Arguments) -> None:
    """Refresh the dimension, fact tables and mart from the history tables."""
    with _warehouse(arguments).transaction() as transaction:
        refresh_star(transaction)


def _cmd_export(arguments: Arguments) -> None:
    """Export the history tables and star schema as CSV, then verify the exports."""
    warehouse = _warehouse(arguments)
    with warehouse.transaction() as transaction:
        export.export_csv(transaction)
    export.verify_exports(warehouse.snapshot()).drop("header").show(truncate=False)


def _cmd_daily(arguments: Arguments) -> None:
    """Extract, merge, rebuild the star schema and export it for one run date."""
    if not daily.run_day(
        _warehouse(arguments), _read_responses(arguments), arguments.run_date
    ):
        sys.exit(1)


def _cmd_catch_up(arguments: Arguments) -> None:
    """Run the daily job for every landed run date that has not completed."""
    daily.catch_up(_warehouse(arguments), _read_responses(arguments))


def _cmd_import_csv(arguments: Arguments) -> None:
    """Import the dimension and history tables from the CSV files of an earlier installation."""
    takeover.import_folder(_warehouse(arguments), arguments.csv_folder)


def _cmd_report(arguments: Arguments) -> None:
    """Write the exploratory analysis report for the history tables."""
    with _warehouse(arguments).transaction() as transaction:
        write_report(transaction, transaction.read_each(HISTORY), arguments.n_cities)


def _cmd_validate(arguments: Arguments) -> None:
    """Split the history tables into clean and quarantined rows."""
    with _warehouse(arguments).transaction() as transaction:
        validate(transaction, transaction.read_each(HISTORY))
        quarantine_report(transaction).groupBy("dataset", "rule").count().show(
            truncate=False
        )


def _cmd_latest(arguments: Arguments) -> None:
    """Upsert an extracted run date into the tables with one reading per day or hour."""
    with _warehouse(arguments).transaction() as transaction:
        merge.upsert_extracted(transaction, arguments.run_date)


def _cmd_train(arguments: Arguments) -> None:
    """Train the models on the stored weather data and save them."""
    with _warehouse(arguments).transaction() as transaction:
        train_all(transaction)


def _cmd_stream(arguments: Arguments) -> None:
    """Start or resume a streaming job on a landing folder."""
    job = _STREAM_JOBS[arguments.job]
    warehouse = _warehouse(arguments)
    read_options = {"maxBytesPerTrigger": arguments.batch_bytes}
    if job is files.FILE_INGEST:
        stream_df = stream_landing_folder(
            warehouse.spark, arguments.landing, **read_options
        )
    else:
        stream_df = job.landed_rows(
            warehouse.spark, arguments.landing, arguments.format, **read_options
        )
    runner.start(job, warehouse, stream_df, arguments.every).awaitTermination()


def _cmd_folders(arguments: Arguments) -> None:
    """Print each table's current data folders, or the folders that are no longer used."""
    warehouse = _warehouse(arguments)
    if arguments.unused:
        lines = warehouse.unused_folders(arguments.keep_commits)
    else:
        locations = warehouse.snapshot().locations()
        lines = [
            f"{name}\t{folder}"
            for name, folders in locations.items()
            for folder in folders
        ]
    for line in lines:
        print(line)


def _cmd_query(arguments: Arguments) -> None:
    """Run a query on a folder of input tables, and show or save its result."""
    result = all_queries()[arguments.name](get_session(), arguments.data_dir)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=False)


def _cmd_queries(arguments: Arguments) -> None:
    """List the available queries."""
    for name, query in all_queries().items():
        print(f"{name:28} {query.__doc__.splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    warehouse_opts = argparse.ArgumentParser(add_help=False)
    warehouse_opts.add_argument("--root", required=True, help="the warehouse folder")
    warehouse_opts.add_argument(
        "--city-buckets",
        type=int,
        default=CITY_BUCKETS,
        help="of a new warehouse's tables by city",
    )
    date_opts = argparse.ArgumentParser(add_help=False)
    date_opts.add_argument(
        "--run-date", required=True, type=date.fromisoformat, help="as yyyy-mm-dd"
    )
    landing_opts = argparse.ArgumentParser(add_help=False)
    landing_opts.add_argument(
        "--landing", help=f"the folder of responses (default: ROOT/{daily.LANDING})"
    )
    format_opts = argparse.ArgumentParser(add_help=False)
    format_opts.add_argument(
        "--format",
        choices=("parquet", "json"),
        default="parquet",
        help="of the landed files",
    )
    city_opts = argparse.ArgumentParser(add_help=False)
    city_opts.add_argument(
        "--cities", required=True, help="a text file with one name per line"
    )
    provider_opts = argparse.ArgumentParser(add_help=False)
    provider_opts.add_argument(
        "--tasks",
        type=int,
        default=8,
        help="calling tasks, each making four calls at a time",
    )
    for endpoint in ENDPOINTS:
        provider_opts.add_argument(f"--{endpoint}-url", required=True)

    parser = argparse.ArgumentParser(
        prog="fairskies", description="Weather and destination analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Arguments], None], *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command(
        "fetch",
        _cmd_fetch,
        warehouse_opts,
        date_opts,
        landing_opts,
        city_opts,
        provider_opts,
    )
    retry_parser = add_command(
        "retry",
        _cmd_retry,
        warehouse_opts,
        date_opts,
        landing_opts,
        city_opts,
        provider_opts,
    )
    retry_parser.add_argument(
        "--max-tries",
        type=int,
        default=retry.MAX_TRIES,
        help="attempts per city at most",
    )
    add_command("retire", _cmd_retire, warehouse_opts, city_opts)

    add_command(
        "daily", _cmd_daily, warehouse_opts, date_opts, landing_opts, format_opts
    )
    add_command("catch-up", _cmd_catch_up, warehouse_opts, landing_opts, format_opts)
    add_command(
        "extract", _cmd_extract, warehouse_opts, date_opts, landing_opts, format_opts
    )
    add_command("merge", _cmd_merge, warehouse_opts, date_opts).add_argument(
        "--csv-folder", help="the folder that holds raw/"
    )
    add_command("star", _cmd_star, warehouse_opts)
    add_command("export", _cmd_export, warehouse_opts)
    add_command("report", _cmd_report, warehouse_opts).add_argument(
        "--n-cities", type=int, default=3, help="cities to plot"
    )
    add_command("validate", _cmd_validate, warehouse_opts)
    add_command("latest", _cmd_latest, warehouse_opts, date_opts)
    add_command("train", _cmd_train, warehouse_opts)

    import_parser = add_command("import-csv", _cmd_import_csv, warehouse_opts)
    import_parser.add_argument(
        "--csv-folder",
        required=True,
        help="the folder that holds processed/ and star_schema/",
    )

    stream_parser = add_command("stream", _cmd_stream, warehouse_opts, format_opts)
    stream_parser.add_argument("job", choices=_STREAM_JOBS)
    stream_parser.add_argument(
        "--landing",
        required=True,
        help="the folder to watch; for file_ingest, the one with raw/",
    )
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    stream_parser.add_argument(
        "--batch-bytes",
        type=int,
        default=64 * 2**30,
        help="the most input per micro-batch",
    )

    folders_parser = add_command("folders", _cmd_folders, warehouse_opts)
    folders_parser.add_argument("--unused", action="store_true")
    folders_parser.add_argument(
        "--keep-commits",
        type=int,
        default=10,
        help="how many of the newest commits count as in use",
    )

    query_parser = add_command("query", _cmd_query)
    query_parser.add_argument("name", choices=all_queries(), metavar="NAME")
    query_parser.add_argument(
        "--data-dir", required=True, help="the folder of input tables"
    )
    query_parser.add_argument("--output", help="a new folder for the result as Parquet")
    add_command("queries", _cmd_queries)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fairskies").setLevel(logging.INFO)
    try:
        arguments.run(arguments)
    except (merge.IncompleteBatchError, takeover.InvalidDimensionError) as error:
        logger.error("%s", error)
        sys.exit(1)

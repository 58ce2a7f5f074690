"""The command line: one subcommand per job."""

import argparse
import inspect
import re
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.catalog import get_named_queries
from tallyhouse.customers import jobs as customer_jobs
from tallyhouse.customers import outlook
from tallyhouse.customers.lifecycle_table import LifecycleTable
from tallyhouse.customers.star import Star
from tallyhouse.operators.profiling import describe, write_profile
from tallyhouse.operators.regression import LogisticModel
from tallyhouse.salary import benchmark, gate, open_schema
from tallyhouse.salary import jobs as salary_jobs
from tallyhouse.salary.warehouse import PayWarehouse
from tallyhouse.sales import jobs as sales_jobs
from tallyhouse.sales.archive import MonthlyArchive
from tallyhouse.session import build_session
from tallyhouse.sources import rest
from tallyhouse.sources.jdbc import Database
from tallyhouse.sources.schemas import SCHEMAS
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.tables import read_table
from tallyhouse.streaming.arrivals import BYTES_PER_BATCH, read_parquet_stream
from tallyhouse.streaming.orders import ConversionOrders, CustomerLoyalty, WeeklyOrders
from tallyhouse.streaming.salary import DisclosureVersions
from tallyhouse.streaming.sales import HourlySales, LargeVisits, MonthlyTopSellers

Arguments = argparse.Namespace

_STREAM_JOBS = {
    "hourly-sales": HourlySales,
    "top-sellers": MonthlyTopSellers,
    "large-visits": LargeVisits,
    "weekly-orders": WeeklyOrders,
    "loyalty": CustomerLoyalty,
    "conversion-orders": ConversionOrders,
    "disclosures": DisclosureVersions,
}
_CUSTOMER_MODELS = {
    "churn": (outlook.fit_churn_model, outlook.churn_scores),
    "revenue": (outlook.fit_revenue_model, outlook.revenue_forecast),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the process's exit status."""
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name:32}{' '.join(inspect.getdoc(query).split())}")
        return 0
    return args.run(build_session(args.master, dict(args.set)), args) or 0


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query, and show or store its rows."""
    _write_or_show(get_named_queries()[args.name](spark, args.source), args.output)


def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run a Spark SQL statement over the input tables, and show or store its rows."""
    for table in SCHEMAS.keys() & set(re.findall(r"\w+", args.statement.lower())):
        read_table(spark, args.source, table).createOrReplaceTempView(table)
    _write_or_show(spark.sql(args.statement), args.output)


def _profile(spark: SparkSession, args: Arguments) -> None:
    """Describe every column of an input table: type, counts, commonest value or quartiles."""
    _write_or_show(
        describe(read_table(spark, args.source, args.table)).orderBy("column_position"),
        args.output,
    )


def _profile_report(spark: SparkSession, args: Arguments) -> None:
    """Store one report that describes every column of several input tables."""
    write_profile(
        {
            name: read_table(spark, args.source, name, check=True)
            for name in args.tables
        },
        args.output,
    )


def _show(spark: SparkSession, args: Arguments) -> None:
    """Show the first rows of a stored table, or list its paths."""
    table = StoredTable(spark, args.table)
    if args.paths:
        print(
            *(
                table.current_paths()
                if args.paths == "current"
                else table.unused_paths()
            ),
            sep="\n",
        )
    else:
        table.read().show()


def _sales_reports(spark: SparkSession, args: Arguments) -> None:
    """Write the ten till reports as tables."""
    chosen = {
        field.name: getattr(args, field.name)
        for field in fields(sales_jobs.ReportParameters)
    }
    if args.archived:
        lines = MonthlyArchive(spark, args.source).lines()
    else:
        lines = read_table(spark, args.source, "bakery_sales", check=True)
    sales_jobs.run_reports(
        lines, args.output, sales_jobs.ReportParameters(**chosen)
    ).show(truncate=False)


def _sales_summary(spark: SparkSession, args: Arguments) -> None:
    """Merge newly arrived till lines into the monthly article totals."""
    lines = read_table(spark, args.source, "bakery_sales", check=True)
    sales_jobs.refresh_monthly_summary(lines, args.output, args.until)


def _sales_archive(spark: SparkSession, args: Arguments) -> None:
    """File newly arrived till lines in an archive that is split by month."""
    archive = MonthlyArchive(spark, args.output)
    archive.add(read_table(spark, args.source, "bakery_sales", check=True), args.until)
    archive.merge_files(args.merge_after)


def _customer_360(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the weekly customer lifecycle table."""
    LifecycleTable(spark, args.output).build(
        Star.read(spark, args.source, check=True), args.as_of, args.until
    )


def _customer_360_refresh(spark: SparkSession, args: Arguments) -> None:
    """Bring a weekly customer lifecycle table up to date, building it if there is none."""
    table = LifecycleTable(spark, args.output)
    table.refresh(Star.read(spark, args.source, check=True), args.as_of, args.until)
    if args.compact:
        table.compact()


def _orders_upsert(spark: SparkSession, args: Arguments) -> None:
    """Merge a load of order rows into the table of current orders."""
    customer_jobs.upsert_orders(
        read_table(spark, args.source, "fact_orders", check=True), args.output
    )


def _customer_outlook(spark: SparkSession, args: Arguments) -> None:
    """Predict each customer's churn or revenue over twelve weeks with a saved model."""
    fit, score = _CUSTOMER_MODELS[args.kind]
    star = Star.read(spark, args.source, check=True)
    as_of = args.as_of or date.today()
    if args.fit:
        fit(star, as_of).save(spark, args.model)
    _write_or_show(
        score(star, as_of, LogisticModel.load(spark, args.model)), args.output
    )


def _salary_fetch(spark: SparkSession, args: Arguments) -> int:
    """Fetch disclosure lists page by page. Lists the pages that failed, and then exits with status 1."""
    if args.url:
        service = rest.HttpPageService(args.url, args.connections)
    else:
        service = rest.ReplayPageService(
            read_table(spark, args.recorded, "salary_pages", check=True)
        )
    starts = rest.list_starts(spark, args.resource_id, args.limit, args.offset)
    status = rest.LandingTable(spark, args.landing).fetch_lists(
        starts, service, args.pages, args.attempts
    )
    gaps = rest.find_fetch_gaps(status)
    if failures := gaps.count():
        print(f"{failures} pages failed, counting a list of unknown extent as one")
        gaps.orderBy("resource_id", "page_offset").show(truncate=False)
    return int(failures > 0)


def _salary_ingest(spark: SparkSession, args: Arguments) -> None:
    """Profile, clean and validate fetched pages, and replace the disclosure table."""
    salary_jobs.ingest(
        _read_salary_pages(spark, args),
        _get_disclosure_table(spark, args),
        args.output,
        strict=args.strict,
    )


def _salary_upsert(spark: SparkSession, args: Arguments) -> None:
    """Merge a load of fetched pages into the table of newest record versions."""
    salary_jobs.upsert_records(_read_salary_pages(spark, args), args.output)


def _salary_gate(spark: SparkSession, args: Arguments) -> None:
    """Store each fetched page whole or not at all, and count the fetches by outcome."""
    gate.load_valid_pages(_read_salary_pages(spark, args), args.output).groupBy(
        "outcome"
    ).count().show()


def _salary_open_load(spark: SparkSession, args: Arguments) -> None:
    """Append the newer fetches to a table with a column for every key that their records have."""
    open_schema.load_records(
        read_table(spark, args.source, "salary_pages", check=True), args.output
    )


def _salary_warehouse(spark: SparkSession, args: Arguments) -> None:
    """Add the archive's new records to a star of pay facts, sectors, employers and job titles."""
    PayWarehouse(spark, args.output).load(
        read_table(spark, args.source, "salary_records", check=True)
    )


def _salary_load(spark: SparkSession, args: Arguments) -> None:
    """Clean and validate the flat disclosure archive, and replace the disclosure table."""
    records = read_table(spark, args.source, "salary_records", check=True)
    salary_jobs.load_archive(
        records, _get_disclosure_table(spark, args), f"{args.output}/rejects"
    )


def _salary_estimate(spark: SparkSession, args: Arguments) -> None:
    """Benchmark a year's salaries with a saved model."""
    records = read_table(spark, args.source, "salary_records", check=True)
    model = StoredTable(spark, args.model)
    if args.fit:
        model.replace(benchmark.fit_salary_model(records, args.year))
    _write_or_show(
        benchmark.estimate_salaries(records, args.year, model.read()), args.output
    )


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Keep a table current from the Parquet files that arrive in the folders SOURCE/<table>.parquet."""
    job_type = _STREAM_JOBS[args.job]
    dimensions = (
        [Star.read(spark, args.source)]
        if job_type in (WeeklyOrders, CustomerLoyalty)
        else []
    )
    job = job_type(spark, args.output, *dimensions)
    if args.backfill:
        job.backfill(args.source, args.batch_bytes, clear_replaced=args.clear)
    else:
        folders = {name: f"{args.source}/{name}.parquet" for name in job.sources}
        streams = [
            read_parquet_stream(spark, folder, name, args.batch_bytes)
            for name, folder in folders.items()
        ]
        job.start(
            job.interleave(*streams), args.interval, clear_replaced=args.clear
        ).awaitTermination()


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        StoredTable(rows.sparkSession, output).replace(rows)
    else:
        rows.show()


def _read_salary_pages(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.landed:
        return rest.LandingTable(spark, args.source).landed_pages()
    return read_table(spark, args.source, "salary_pages", check=True)


def _get_disclosure_table(spark: SparkSession, args: Arguments) -> salary_jobs.Target:
    if args.database:
        return salary_jobs.DatabaseTable(
            spark, Database.from_environment(args.database), args.table
        )
    return StoredTable(spark, f"{args.output}/disclosures")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse")
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, else local"
    )
    parser.add_argument(
        "--set",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="Spark setting",
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the named queries.")
    shared = {
        "source": {
            "help": "folder of <table>.parquet, catalog:<database>, or a JDBC address"
        },
        "output": {"help": "folder that the job writes to"},
        "model": {"help": "folder of the saved model"},
        "--output": {
            "help": "store the rows as a table here instead of showing the first ones"
        },
        "--fit": {"action": "store_true", "help": "fit and save the model first"},
        "--as-of": {
            "type": date.fromisoformat,
            "help": "cut-off date (default: today)",
        },
        "--until": {
            "type": datetime.fromisoformat,
            "help": "take only rows loaded before this time",
        },
        "--landed": {
            "action": "store_true",
            "help": "the source is the landing folder of salary-fetch",
        },
        "--database": {
            "help": "JDBC address of the target; without it the target is OUTPUT/disclosures"
        },
        "--table": {
            "default": "pay_disclosures",
            "help": "the target's [schema.]name in the database",
        },
    }

    def command(
        run: Callable, *arguments: str, **choices: Sequence[str]
    ) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        sub.set_defaults(run=run)
        for argument, values in choices.items():
            sub.add_argument(
                argument, choices=values, metavar=argument if len(values) > 10 else None
            )
        for argument in arguments:
            sub.add_argument(argument, **shared[argument])
        return sub

    command(_query, "source", "--output", name=list(get_named_queries()))
    command(_sql, "source", "--output").add_argument("statement")
    command(_profile, "source", "--output", table=list(SCHEMAS))
    command(_profile_report, "source", "output").add_argument(
        "tables", nargs="+", choices=list(SCHEMAS)
    )
    show = command(_show)
    show.add_argument("table", help="folder of a stored table")
    show.add_argument(
        "--paths",
        choices=["current", "unused"],
        help="list the paths in use, or those that are not",
    )

    reports = command(_sales_reports, "source", "output")
    for field in fields(sales_jobs.ReportParameters):
        parse = date.fromisoformat if field.type is date else field.type
        option = f"--{field.name.replace('_', '-')}"
        reports.add_argument(
            option, type=parse, default=field.default, help="default: %(default)s"
        )
    reports.add_argument(
        "--archived",
        action="store_true",
        help="the source is the output of sales-archive",
    )
    command(_sales_summary, "source", "output", "--until")
    archive = command(_sales_archive, "source", "output", "--until")
    archive.add_argument(
        "--merge-after",
        type=int,
        default=8,
        help="loads after which a month's files are merged",
    )

    command(_customer_360, "source", "output", "--as-of", "--until")
    refresh = command(_customer_360_refresh, "source", "output", "--as-of", "--until")
    refresh.add_argument(
        "--compact",
        action="store_true",
        help="then drop outdated rows, for plain Parquet readers",
    )
    command(_orders_upsert, "source", "output")
    command(
        _customer_outlook,
        "source",
        "model",
        "--fit",
        "--as-of",
        "--output",
        kind=list(_CUSTOMER_MODELS),
    )

    fetch = command(_salary_fetch)
    fetch.add_argument("landing", help="folder that receives the responses")
    fetch.add_argument("resource_id", nargs="+", help="the lists to fetch")
    service = fetch.add_mutually_exclusive_group(required=True)
    service.add_argument("--url", help="address of the live service")
    service.add_argument(
        "--recorded", help="source whose salary_pages table answers instead"
    )
    fetch.add_argument(
        "--limit", type=int, default=rest.DEFAULT_LIMIT, help="records per page"
    )
    fetch.add_argument("--offset", type=int, default=0, help="records to skip")
    fetch.add_argument("--pages", type=int, help="pages per list (default: all)")
    fetch.add_argument(
        "--attempts", type=int, default=3, help="requests per page, over all runs"
    )
    fetch.add_argument(
        "--connections", type=int, default=8, help="requests under way at once"
    )

    ingest = command(
        _salary_ingest, "source", "output", "--landed", "--database", "--table"
    )
    ingest.add_argument(
        "--strict",
        action="store_true",
        help="fail on bad input instead of quarantining it",
    )
    command(_salary_upsert, "source", "output", "--landed")
    command(_salary_gate, "source", "output", "--landed")
    command(_salary_open_load, "source", "output")
    command(_salary_warehouse, "source", "output")
    command(_salary_load, "source", "output", "--database", "--table")
    estimate = command(_salary_estimate, "source", "model", "--fit", "--output")
    estimate.add_argument(
        "--year", type=int, required=True, help="the year to benchmark"
    )

    stream = command(_stream, "source", "output", job=list(_STREAM_JOBS))
    stream.add_argument(
        "--interval",
        help="such as '1 minute'; without it, stop when the backlog is done",
    )
    stream.add_argument(
        "--batch-bytes",
        type=int,
        default=BYTES_PER_BATCH,
        help="bytes of input per micro-batch",
    )
    stream.add_argument(
        "--clear",
        action="store_true",
        help="remove the files that this run has written and replaced",
    )
    stream.add_argument(
        "--backfill",
        action="store_true",
        help="work through the existing tables of any source",
    )
    return parser

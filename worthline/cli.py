"""Load company fundamentals, screen stocks and estimate their intrinsic value."""

from __future__ import annotations

import inspect
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from worthline.functions.times import utc_now
from worthline.operators.checks import CheckFailed, require
from worthline.operators.screening import Screen
from worthline.operators.statements import Statements
from worthline.operators.universe import build_manual_universe
from worthline.operators.valuation import Assumptions
from worthline.plans import (
    bronze,
    daily,
    export,
    fetch,
    gaps,
    gold,
    ledger,
    mart,
    purge,
    registry,
    setup,
    silver,
    universe,
)
from worthline.queries.listing import QUERIES
from worthline.schemas.bronze import (
    API_RESPONSES,
    API_RUN_LOG,
    CASHFLOW,
    COMPANY_PROFILE,
    CONSTITUENT_PAGES,
    INCOME_STATEMENT,
    INDEX_TICKERS,
    MEMBER_LISTS,
    TICKER_FILES,
)
from worthline.schemas.gold import DCF_VALUE
from worthline.schemas.listing import TABLES
from worthline.schemas.table import Table
from worthline.session import get_session
from worthline.sources.csv_export import write_csv
from worthline.sources.dataset import TableSource, open_tables
from worthline.sources.jdbc_export import JdbcTable
from worthline.sources.transport import Pacing, http_transport, provider_transport
from worthline.sources.warehouse import Warehouse
from worthline.streaming import fundamentals, request_log, responses

API_KEY_ENV_VAR = "WORTHLINE_API_KEY"
JDBC_URL_ENV_VAR = "WORTHLINE_JDBC_URL"

STREAMS = {
    "ingest": (responses.ingest, API_RESPONSES),
    "snapshot": (responses.keep_snapshot, API_RESPONSES),
    "ratios": (responses.keep_ratios, API_RESPONSES),
    "cashflow": (fundamentals.keep_cashflow_current, CASHFLOW),
    "alerts": (fundamentals.raise_price_alerts, COMPANY_PROFILE),
    "pulls": (request_log.track_pulls, API_RUN_LOG),
    "failures": (request_log.watch_failures, API_RUN_LOG),
}
LOADABLE_TABLES_BY_NAME = {table.name: table for table in bronze.LOADABLE_TABLES}

_log = logging.getLogger(__package__)


class Commands:
    """One method per command. The first line of its docstring is the command's help."""

    def __init__(self, spark: SparkSession, options: Namespace):
        self.spark = spark
        self.options = options

    def setup(self) -> None:
        """Drop and recreate the seven bronze tables, and move existing history into them."""
        setup.initialize_warehouse(self._warehouse(), self._input().read)

    def universe(self) -> None:
        """Replace the ticker table from stored member-list pages."""
        job = universe.merge_universe if self.options.merge else universe.load_universe
        job(self._warehouse(), self._input().read(CONSTITUENT_PAGES))

    def ticker_lists(self) -> None:
        """Replace the ticker table from a folder of hand-kept CSV lists."""
        warehouse = self._warehouse()
        listed = universe.scan_ticker_lists(warehouse, self.options.input)
        known = warehouse.read(INDEX_TICKERS)
        universe.refresh_tickers(warehouse, build_manual_universe(listed, known))

    def registry(self) -> None:
        """Add every ticker that a page or a hand-kept list names to the registry."""
        inputs = map(self._input().read, (CONSTITUENT_PAGES, TICKER_FILES))
        registry.load_registry(self._warehouse(), *inputs)

    def pull(self) -> None:
        """Fetch the member pages and what the day's pull still owes, and log the requests."""
        options = self.options
        provider = provider_transport(_read_secret(API_KEY_ENV_VAR))
        lists = self.spark.read.csv(options.lists, MEMBER_LISTS.schema, header=True)
        settings = (options.name, options.base_url, options.years)
        pacing = self._settings(Pacing)
        pull = fetch.Pull(options.day, *settings, pacing=pacing, quota=options.quota)
        fetch.pull_day(self._warehouse(), lists, http_transport(), provider, pull)

    def fill_gaps(self) -> None:
        """Fetch the yearly statements that are missing inside companies' histories."""
        options = self.options
        provider = provider_transport(_read_secret(API_KEY_ENV_VAR))
        pull = fetch.Pull(
            options.day, "gaps", options.base_url, pacing=self._settings(Pacing)
        )
        gaps.fill_gaps(self._warehouse(), provider, pull)

    def purge_keys(self) -> None:
        """Mask the API keys in the stored log and responses, and report which were exposed."""
        warehouse = self._warehouse()
        purge.purge_api_keys(warehouse, self._input() if self.options.input else None)
        copies = purge.find_unmasked_copies(warehouse)
        require(
            not copies,
            f"remove these unused folders, which hold keys: {' '.join(copies)}",
        )

    def load(self) -> None:
        """Give each bronze data table and the request log the raw responses that it lacks."""
        tables = self._tables(bronze.DAILY_TABLES)
        bronze.load_days(self._warehouse(), self._responses(), tables=tables)

    def ledger(self) -> None:
        """Check the ledger of loads against the stored tables."""
        kept = ledger.Ledger(self._warehouse(), self._tables(bronze.LOADABLE_TABLES))
        options = self.options
        if options.output:
            write_csv(kept.audit(options.days), options.output, "ledger_audit")
        if options.reopen:
            _log.info("the next load takes up %d runs again", kept.reopen(options.days))
        else:
            kept.require_balanced(options.days)

    def rebuild(self) -> None:
        """Drop the five bronze data tables and rebuild them from raw responses alone."""
        bronze.rebuild_tables(self._warehouse(), self._input().read(API_RESPONSES))

    def compact(self) -> None:
        """Fold unchanged refetches of income statements, and the loads of upserted tables."""
        warehouse = self._warehouse()
        bronze.compact_income(warehouse, warehouse.read(INCOME_STATEMENT))
        for table in TABLES:
            if table.upserted and table.key:
                warehouse.compact(table)

    def silver(self) -> None:
        """Build the silver layer from bronze."""
        warehouse = self._warehouse()
        profiles = warehouse.read(COMPANY_PROFILE)
        statements = Statements.of(warehouse.read)
        silver.build_silver(warehouse, profiles, statements)
        silver.store_clean_statements(warehouse, statements)
        silver.store_profile_changes(warehouse, profiles)

    def upsert_income(self) -> None:
        """Merge newly pulled income statements into the current ones in silver."""
        warehouse = self._warehouse()
        silver.merge_income_pulls(
            warehouse, warehouse.read(INCOME_STATEMENT), self._responses()
        )

    def gold(self) -> None:
        """Build the gold layer and the dashboard from silver."""
        warehouse = self._warehouse()
        assumptions = self._settings(Assumptions)
        screen = self._settings(Screen)
        gold.build_gold(warehouse, *gold.silver_inputs(warehouse), assumptions, screen)

    def mart(self) -> None:
        """Publish the dashboard's star schema of quotes, statements and valuations."""
        warehouse = self._warehouse()
        mart.build_mart(
            warehouse, warehouse.read(COMPANY_PROFILE), Statements.of(warehouse.read)
        )

    def backfill(self) -> None:
        """Store the valuations of past days, by default of all quarter ends."""
        warehouse = self._warehouse()
        inputs = warehouse.read(COMPANY_PROFILE), Statements.of(warehouse.read)
        gold.backfill_valuations(
            warehouse, *inputs, self.options.days, self._settings(Assumptions)
        )

    def trades(self) -> None:
        """Store the trades that the screen would have made over all past quotes."""
        warehouse = self._warehouse()
        inputs = warehouse.read(COMPANY_PROFILE), Statements.of(warehouse.read)
        gold.publish_trades(
            warehouse, *inputs, self._settings(Assumptions), self._settings(Screen)
        )

    def daily(self) -> None:
        """Run, or resume, the whole day from raw pages and responses to a fresh ranking."""
        inputs = self._input().read(CONSTITUENT_PAGES), self._responses()
        settings = self._settings(Assumptions), self._settings(Screen)
        daily.run_daily_pipeline(
            self._warehouse(), self.options.run_id, *inputs, *settings
        )

    def stream(self) -> None:
        """Let a streaming job work through the files that arrived since it last ran."""
        warehouse, (job, table) = self._warehouse(), STREAMS[self.options.name]
        if job is fundamentals.raise_price_alerts:
            fundamentals.set_alert_values(warehouse, warehouse.read_built(DCF_VALUE))
        job(warehouse, self._input().stream(table, self.options.files_per_batch))

    def snapshot(self) -> None:
        """Export one 30-column row per company as CSV."""
        options = self.options
        tickers = open_tables(self.spark, options.tickers or options.input).read(
            INDEX_TICKERS
        )
        export.export_snapshot(
            tickers, self._input().read(API_RESPONSES), options.output
        )

    def export_tickers(self) -> None:
        """Publish the ticker table to a SQL database, and report the rows that don't fit."""
        target = JdbcTable(_read_secret(JDBC_URL_ENV_VAR))
        export.publish_tickers(
            self._warehouse(), self._input().read(INDEX_TICKERS), target
        )

    def query(self) -> None:
        """Show the first rows of a ready-made query, or export all of them as CSV."""
        result = QUERIES[self.options.name](self.spark, self.options.input)
        if self.options.output:
            write_csv(result, self.options.output, self.options.name)
        else:
            result.show(Screen.size)

    def _warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.warehouse, self.options.schema_prefix)

    def _input(self) -> TableSource:
        return open_tables(self.spark, self.options.input)

    def _responses(self) -> DataFrame:
        received = self._input().read(API_RESPONSES)
        days = self.options.days
        return received.filter(col("fetch_date").isin(days)) if days else received

    def _tables(self, default: Sequence[Table]) -> Sequence[Table]:
        return [
            LOADABLE_TABLES_BY_NAME[name] for name in self.options.tables or ()
        ] or default

    def _settings(self, kind: type) -> object:
        return kind(
            **{field.name: getattr(self.options, field.name) for field in fields(kind)}
        )


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if the data failed a check."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    _log.setLevel(logging.INFO)
    try:
        options.command(Commands(get_session(), options))
    except CheckFailed as problem:
        _log.error("%s", problem)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="worthline", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable[[Commands], None], *shared: ArgumentParser
    ) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = inspect.getdoc(command)
        added = commands.add_parser(
            name, help=summary, description=summary, parents=shared
        )
        added.set_defaults(command=command)
        return added

    today = utc_now().date()
    source, target, days, tables, provider = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    source.add_argument(
        "--input", required=True, help="a folder of input files, or a warehouse"
    )
    target.add_argument(
        "--warehouse", required=True, help="the warehouse's root folder"
    )
    target.add_argument(
        "--schema-prefix", default="", help="put before the layers' names in SQL"
    )
    days.add_argument("--days", nargs="+", type=date.fromisoformat, help="default: all")
    tables.add_argument(
        "--tables",
        nargs="+",
        choices=LOADABLE_TABLES_BY_NAME,
        metavar="name",
        help="%(choices)s",
    )
    provider.add_argument(
        "--base-url", required=True, help="the provider's address, ending in /"
    )
    provider.add_argument("--day", type=date.fromisoformat, default=today)
    assumptions, screen, pacing = map(_options_for, (Assumptions, Screen, Pacing))

    add(Commands.setup, source, target)
    add(Commands.universe, source, target).add_argument(
        "--merge",
        action="store_true",
        help="update the ticker register instead, deleting nothing",
    )
    add(Commands.ticker_lists, source, target)
    add(Commands.registry, source, target)
    pull = add(Commands.pull, target, provider, pacing)
    pull.add_argument(
        "--lists", required=True, help="a CSV file with the columns list_id and url"
    )
    pull.add_argument(
        "--name", default="daily", help="the same name resumes; another one retries"
    )
    pull.add_argument(
        "--years", type=int, default=fetch.Pull.years, help="of statement history"
    )
    pull.add_argument(
        "--quota", type=int, help="the most requests to the provider in the day"
    )
    add(Commands.fill_gaps, target, provider, pacing)
    add(Commands.purge_keys, target).add_argument(
        "--input", help="history to move in, masked"
    )
    add(Commands.load, source, target, days, tables)
    audit = add(Commands.ledger, target, days, tables)
    audit.add_argument(
        "--output", help="a folder for the comparison of every run, as CSV"
    )
    audit.add_argument(
        "--reopen", action="store_true", help="forget the runs that don't balance"
    )
    add(Commands.rebuild, source, target)
    add(Commands.compact, target)
    add(Commands.silver, target)
    add(Commands.upsert_income, source, target, days)
    add(Commands.gold, target, assumptions, screen)
    add(Commands.mart, target)
    add(Commands.backfill, target, days, assumptions)
    add(Commands.trades, target, assumptions, screen)
    add(Commands.daily, source, target, days, assumptions, screen).add_argument(
        "--run-id",
        default=str(today),
        help="resumed while its input is the same; default: today",
    )
    stream = add(Commands.stream, source, target)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("--files-per-batch", type=int)
    snapshot = add(Commands.snapshot, source)
    snapshot.add_argument(
        "--tickers", help="where the ticker table is, if not in the input"
    )
    snapshot.add_argument(
        "--output", required=True, help="the folder in which to put the export"
    )
    add(Commands.export_tickers, source, target)
    query = add(Commands.query, source)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of: %(choices)s"
    )
    query.add_argument("--output")
    return parser


def _options_for(kind: type) -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    for field in fields(kind):
        flag = f"--{field.name.replace('_', '-')}"
        default = field.default
        options.add_argument(
            flag, type=type(default), default=default, help=f"default: {default}"
        )
    return options


def _read_secret(variable: str) -> str:
    """Secrets come from the environment, because arguments show up in process lists."""
    if not os.environ.get(variable):
        raise SystemExit(f"set the environment variable {variable}")
    return os.environ[variable]

"""Run Kickcast's jobs, streams and named queries."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from functools import partial
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame

from kickcast.jobs import (
    daily,
    dimensions,
    mappings,
    odds,
    predictions,
    reports,
    results,
    uploads,
)
from kickcast.jobs.build import Build, build_warehouse, full_refresh
from kickcast.jobs.catch_up import catch_up
from kickcast.jobs.checks import CheckReport, check_warehouse, slice_findings
from kickcast.jobs.pulls import archive_latest_pull, archive_pulls
from kickcast.jobs.team_repair import repair_teams
from kickcast.operators.matches import HISTORY_DAYS
from kickcast.operators.ratings import RatingRules
from kickcast.plans.catalog import named_queries
from kickcast.session import build_session
from kickcast.sources.csv_files import read_uploads
from kickcast.sources.inputs import Inputs
from kickcast.sources.mappings import Mappings
from kickcast.sources.versions import Sweeper
from kickcast.sources.warehouse import Warehouse
from kickcast.streaming import monitors, prices
from kickcast.streaming.results import follow_pages, follow_scrapes, settle_live
from kickcast.streaming.runs import StreamRun
from kickcast.views.catalog import follow, run_query

# Kick-offs are stored in the wall-clock time of this zone, so it decides which day is today.
LOCAL_ZONE = ZoneInfo("Europe/Madrid")

STREAMS = {
    "scrapes": follow_scrapes,
    "pages": follow_pages,
    "verdicts": settle_live,
    "payloads": prices.follow_payloads,
    "price-alerts": prices.alert_on_price_moves,
    "quote-results": prices.pair_quotes_with_finals,
    "load-monitor": monitors.monitor_loads,
    "unmapped-names": monitors.watch_unmapped_names,
}


class Commands:
    """One method per command. A method that returns False makes the process fail."""

    def __init__(self, options: Namespace):
        self.options = options
        self.spark = build_session()
        self.inputs = Inputs(self.spark, options.inputs)

    def ingest_results(self) -> None:
        """Upsert the landed scoreboard pages of the re-read window into the results."""
        results.ingest_pages(self.inputs, self._warehouse(), self.options.as_of)

    def next_window(self) -> None:
        """Print the first and the last match day that the next scrape has to fetch."""
        print(*results.next_window(self.inputs, self._warehouse(), self.options.as_of))

    def replace_results(self) -> bool:
        """Replace stored matches by those of Parquet batches, whose columns may have drifted."""
        batches = map(self.spark.read.parquet, self.options.batches)
        return not results.replace_matches(self.inputs, self._warehouse(), batches)

    def apply_scrapes(self) -> None:
        """Upsert scraped match rows into the results."""
        results.apply_scrapes(self.inputs, self._warehouse())

    def ingest_odds(self) -> None:
        """Replace the raw odds by the prices of the latest pull, and archive them."""
        archive_latest_pull(self.inputs, self._warehouse(), self.options.time_zone)

    def archive_odds(self) -> None:
        """Continue the odds archive with all loads and pulls that it lacks."""
        archive_pulls(self.inputs, self._warehouse(), self.options.time_zone)

    def load_uploads(self) -> None:
        """Load uploaded CSV files into their staging tables."""
        folder = self.options.folder
        files = read_uploads(self.spark, folder) if folder else self.inputs["csv_files"]
        uploads.load_uploads(files, self._warehouse())

    def export_mappings(self) -> None:
        """Write the league and team mappings as two CSV files to be edited."""
        current = mappings.current_mappings(self.inputs, self._warehouse())
        mappings.export_mappings(current, self.options.folder)

    def import_mappings(self) -> None:
        """Publish edited league and team mappings; the next build applies them to all odds."""
        mappings.import_mappings(
            self._warehouse(), self.options.folder or self.options.inputs
        )

    def reconcile(self) -> None:
        """Extend the mappings with the names that are new in the odds."""
        run = self._build()
        mappings.reconcile_mappings(run.inputs, run.warehouse)

    def predict(self) -> None:
        """Predict the matches of the week."""
        run = self._build()
        predictions.predict_week(run.inputs, run.warehouse, run.as_of, run.rules)

    def backfill(self) -> None:
        """Predict every week on record, as runs in those weeks would have."""
        run = self._build()
        predictions.backfill_predictions(run.inputs, run.warehouse, run.rules)

    def add_odds(self) -> None:
        """Add the odds of match dates beyond the odds fact's high-water mark."""
        run = self._build()
        raw_odds = run.inputs["raw_weekly_odds"]
        teams = dimensions.update_match_dimensions(run.inputs, run.warehouse)
        bookmakers = dimensions.update_bookmakers(run.warehouse, raw_odds)
        odds.add_loads_to_fact(
            run.warehouse, raw_odds, Mappings.of(run.inputs), teams, bookmakers
        )

    def build(self) -> bool:
        """Build the staging, dimension and fact tables."""
        options = self.options
        report = build_warehouse(
            self._build(), options.select, options.check, options.gated
        )
        if report.checks:
            _report_checks(report.checks)
        return report.passed

    def full_refresh(self) -> None:
        """Rebuild all tables with newly numbered dimensions, and switch to them in one step."""
        full_refresh(self._build())

    def catch_up(self) -> None:
        """Apply the days of scrapes that are still open, predicting and settling as of each."""
        run = self._build()
        catch_up(run.inputs, run.warehouse, run.rules)

    def repair_backlog(self) -> None:
        """List the odds names that keep odds out of the fact, those with the most days first."""
        backlog = odds.repair_backlog(self._warehouse())
        self._deliver(backlog.orderBy("match_days", ascending=False))

    def repair_teams(self) -> None:
        """Merge respelled teams, add missing ones and re-key the facts, keeping all other ids."""
        repair_teams(self._warehouse())

    def sql(self) -> None:
        """Answer an SQL query over the schemas public, intermediate and marts."""
        self._deliver(run_query(self._warehouse(), self.options.query))

    def match_sheet(self) -> None:
        """List the stored predictions with their verdicts and best prices."""
        self._deliver(reports.match_sheet(self._warehouse()))

    def check(self) -> bool:
        """Run the declared data checks on the built tables."""
        if self.options.by_slice:
            slice_findings(self._warehouse()).filter("failures > 0").show(
                1000, truncate=False
            )
        return _report_checks(check_warehouse(self._warehouse()))

    def daily(self) -> None:
        """Ingest, reconcile and build; continues the day's run if it was cut short."""
        # The refresh lays what it ingests over the inputs itself.
        daily.daily_refresh(
            replace(self._build(), inputs=self.inputs), self.options.stop_after
        )

    def stream(self) -> None:
        """Run a stream over landed files."""
        options = self.options
        pace = {
            "interval": options.interval,
            "files_per_batch": options.files_per_batch,
        }
        start = _bind_as_of(STREAMS[options.name], options.as_of)
        sweeper = (
            None if options.keep_versions is None else Sweeper(options.keep_versions)
        )
        warehouse = replace(self._warehouse(), sweeper=sweeper)
        start(
            StreamRun(self.inputs, options.landing, warehouse, **pace)
        ).awaitTermination()

    def query(self) -> None:
        """Run a named query, and show its first rows or save all of them."""
        query = _bind_as_of(named_queries()[self.options.name], self.options.as_of)
        source = self._build().inputs if self.options.warehouse else self.inputs
        self._deliver(query(self.spark, source))

    def _deliver(self, rows: DataFrame) -> None:
        if self.options.save:
            rows.write.parquet(self.options.save)
        else:
            rows.show(truncate=False)

    def _warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.warehouse, self.options.grain)

    def _build(self) -> Build:
        options = self.options
        warehouse = self._warehouse()
        rules = RatingRules(options.history_days, options.per_game)
        inputs = warehouse.on_top_of(self.inputs)
        return Build(inputs, warehouse, options.as_of, rules, options.since)


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    commands = Commands(options)
    outcome = options.command(commands)
    if options.warehouse:
        follow(Warehouse(commands.spark, options.warehouse))
    return 1 if outcome is False else 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="kickcast", description=__doc__)
    parser.set_defaults(
        history_days=HISTORY_DAYS, per_game="truncate", since=None, grain="month"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    today = datetime.now(LOCAL_ZONE).date()

    def add(
        command: Callable,
        writes: bool = True,
        predicts: bool = False,
        reads_inputs: bool = True,
    ) -> ArgumentParser:
        sub = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        sub.set_defaults(command=command, inputs=None, as_of=today)
        if reads_inputs:
            sub.add_argument(
                "--inputs", required=True, help="folder of the input tables"
            )
            sub.add_argument("--as-of", type=date.fromisoformat, help="default: today")
        if writes:
            sub.add_argument(
                "--warehouse", required=True, help="folder of the written tables"
            )
            sub.add_argument(
                "--grain", choices=["month", "week", "day"], default="month"
            )
        if predicts:
            sub.add_argument("--history-days", type=int, default=HISTORY_DAYS)
            sub.add_argument(
                "--per-game", choices=["truncate", "exact"], default="truncate"
            )
        return sub

    add(Commands.ingest_results)
    add(Commands.apply_scrapes)
    add(Commands.next_window)
    add(Commands.replace_results).add_argument(
        "batches", nargs="+", help="applied in this order"
    )
    for command in (Commands.ingest_odds, Commands.archive_odds):
        add(command).add_argument("--time-zone", help="date matches here, not in UTC")
    add(Commands.load_uploads).add_argument(
        "--folder", help="read files, not the csv_files table"
    )
    add(Commands.export_mappings).add_argument(
        "--folder", required=True, help="for the two files"
    )
    add(Commands.import_mappings).add_argument(
        "--folder", help="of the files; default: the inputs"
    )
    add(Commands.full_refresh, predicts=True)
    add(Commands.catch_up, predicts=True)
    add(Commands.reconcile)
    add(Commands.predict, predicts=True)
    add(Commands.backfill, predicts=True)
    add(Commands.add_odds)
    add(Commands.check).add_argument(
        "--by-slice", action="store_true", help="show where they fail"
    )

    building = add(Commands.build, predicts=True)
    refreshing = add(Commands.daily, predicts=True)
    for sub in (building, refreshing):
        sub.add_argument(
            "--since", type=date.fromisoformat, help="skip what is unchanged since"
        )
    building.add_argument(
        "--select", nargs="+", default=(), help="tables or groups, such as marts"
    )
    building.add_argument(
        "--check", action="store_true", help="run the data checks afterwards"
    )
    building.add_argument(
        "--gated", action="store_true", help="skip what needs a flawed table"
    )
    refreshing.add_argument("--stop-after", choices=daily.STAGES)

    streaming = add(Commands.stream)
    streaming.add_argument("name", choices=STREAMS)
    streaming.add_argument(
        "--landing", required=True, help="folder with a subfolder per table"
    )
    streaming.add_argument(
        "--interval", help="keep running at this pace, such as '5 minutes'"
    )
    streaming.add_argument(
        "--files-per-batch", type=int, help="work off a backlog in steps"
    )
    streaming.add_argument(
        "--keep-versions", type=int, help="remove this run's older table data"
    )

    querying = add(Commands.query, writes=False)
    querying.add_argument("name", choices=named_queries())
    querying.add_argument(
        "--warehouse", help="also read what has been ingested into this one"
    )

    add(Commands.repair_teams, reads_inputs=False)
    sheet = add(Commands.match_sheet, reads_inputs=False)
    sql = add(Commands.sql, reads_inputs=False)
    sql.add_argument(
        "query", help="such as 'SELECT * FROM marts.fact_match_predictions'"
    )
    for sub in (querying, sheet, sql, add(Commands.repair_backlog, reads_inputs=False)):
        sub.add_argument("--save", help="new folder for the result, as Parquet")
    return parser


def _bind_as_of(function: Callable, as_of: date) -> Callable:
    needs_it = "as_of" in inspect.signature(function).parameters
    return partial(function, as_of=as_of) if needs_it else function


def _report_checks(checks: CheckReport) -> bool:
    checks.findings.orderBy("passed", "table_name", "column_name").show(truncate=False)
    return checks.passed

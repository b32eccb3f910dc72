"""Run stocktide's jobs, streams and reports from the command line."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from stocktide.operators.answers import answer_questions
from stocktide.operators.slices import candidate_category_codes
from stocktide.plans import buying, dashboard, landing, marts, monthly, pages, quality
from stocktide.queries.catalog import QUERIES
from stocktide.session import build_session
from stocktide.sources import tables
from stocktide.sources.inputs import (
    RefreshedFolder,
    input_path,
    read_input,
    read_response_files,
    stream_input,
)
from stocktide.sources.warehouse import Warehouse
from stocktide.streaming.pages import follow_fetches, follow_history
from stocktide.streaming.sales import (
    follow_action_calendar,
    follow_downturns,
    follow_snapshots,
)

# Each stream, the input that it follows, and the inputs that it only looks things up in.
STREAMS = {
    "snapshots": (follow_snapshots, tables.PAYLOADS, [tables.AREAS]),
    "calendar": (follow_action_calendar, tables.OBSERVATIONS, []),
    "downturns": (follow_downturns, tables.OBSERVATIONS, []),
    "fetches": (follow_fetches, tables.FETCHES, [tables.TARGETS]),
    "history": (follow_history, tables.SCRAPED_PAGES, []),
}


class Commands:
    """One method per command. A method that returns False makes the exit status 1."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace) -> None:
        self.spark = spark
        self.options = options

    def query(self) -> None:
        """Run a ready-made report over a data folder, or over what a warehouse has loaded."""
        name, data = self.options.name, self.options.data
        if self.options.warehouse:
            data = RefreshedFolder(self._warehouse().current(), data)
        self._deliver(
            name, QUERIES[name](self.spark, data, **self._filters(QUERIES[name]))
        )

    def adopt(self) -> None:
        """Start the raw tables that a warehouse lacks from data landed earlier, without copying."""
        with self._warehouse().publish() as draft:
            for table, landed in tables.INPUT_TABLE_BY_TARGET.items():
                if not draft.holds(table):
                    draft.adopt(table, input_path(self.options.data, landed))

    def load_feed(self) -> bool:
        """Replace the raw table by each area's newest usable response; fails if there is none."""
        return landing.load_feed(self._warehouse(), self._payloads()).rows_loaded > 0

    def reload_feed(self) -> None:
        """Replace the raw rows of the areas that have a newer usable response."""
        warehouse = self._warehouse()
        before = warehouse.current()
        load = landing.reload_feed(warehouse, self._payloads())
        self._deliver(
            "reloaded_areas", landing.area_report(load, before, warehouse.current())
        )

    def load_pages(self) -> None:
        """Append newly fetched pages to the history and refresh the corpus."""
        pages.load_pages(
            self._warehouse(), self._read(tables.FETCHES), self._read(tables.TARGETS)
        )

    def load_html(self) -> None:
        """Convert fetched HTML pages to markdown, and load each under the name of its site."""
        pages.load_html_pages(self._warehouse(), self._read(tables.HTML_PAGES))

    def build_marts(self) -> None:
        """Rebuild the fact and its dimensions from the raw table."""
        marts.build_marts(self._warehouse(), self._read(tables.AREAS))

    def refresh_marts(self) -> None:
        """Reload the newly fetched areas, and merge them into the marts."""
        marts.refresh_marts(
            self._warehouse(), self._payloads(), self._read(tables.AREAS)
        )

    def check(self) -> bool:
        """Run the data tests on the published marts; fails if any test does."""
        outcome = quality.check_marts(self._warehouse())
        self._deliver("quality_report", outcome.report)
        return outcome.passed

    def monthly(self) -> bool:
        """Reload the feed, load the pages, rebuild the marts and test them."""
        outcome = monthly.monthly_refresh(self._warehouse(), self.options.data)
        self._deliver("monthly_refresh", outcome.report)
        return outcome.passed

    def replan(self) -> None:
        """Reload the feed, then redo the buying plan, the order windows and the forecast."""
        plan = buying.replan(
            self._warehouse(), self._payloads(), **self._filters(buying.replan)
        )
        for name, rows in vars(plan).items():
            self._deliver(name, rows)

    def knowledge_base(self) -> None:
        """Rebuild the corpus, its index and its summaries, and draft the wiki's topics afresh."""
        warehouse = self._warehouse()
        wiki = self._read(tables.WIKI_PAGES)
        pages.build_knowledge_base(warehouse, wiki)
        pages.summarize_knowledge_base(warehouse, wiki)
        pages.draft_topic_pages(warehouse, wiki)

    def ask(self) -> None:
        """Answer a question from the wiki and the stored corpus."""
        question = self.spark.createDataFrame(
            [(1, self.options.question)], tables.QUESTIONS.schema
        )
        corpus = self._warehouse().read(tables.CORPUS)
        print(
            answer_questions(question, corpus, self._read(tables.WIKI_PAGES))
            .first()
            .answer
        )

    def dashboard(self) -> None:
        """Produce the dashboard's tables from the published marts."""
        release = self._warehouse().current()
        tabs = dashboard.dashboard(release, **self._filters(dashboard.dashboard))
        for name, rows in vars(tabs).items():
            self._deliver(name, rows)

    def export(self) -> None:
        """Export the published sales rows behind every submitted dashboard setting."""
        rows = dashboard.requested_rows(
            self._warehouse().current(), self._read(tables.REQUESTS)
        )
        self._deliver("requested_rows", rows)

    def sql(self) -> None:
        """Run SQL over the warehouse's tables."""
        values = dict(pair.split("=", 1) for pair in self.options.param)
        release = self._warehouse().current()
        self._deliver(
            "result", dashboard.run_sql(release, self.options.statement, values)
        )

    def follow(self) -> None:
        """Store the files that have landed since a stream last ran."""
        follow, followed, static = STREAMS[self.options.stream]
        arrivals = stream_input(self.spark, self.options.data, followed)
        lookups = [self._read(table) for table in static]
        follow(self._warehouse(), arrivals, *lookups, interval=self.options.interval)

    def unused(self) -> None:
        """List the data folders that the newest release no longer needs. Nothing is removed."""
        for folder in self._warehouse().unused_folders():
            print(folder)

    def _warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.warehouse)

    def _read(self, table: tables.Table) -> DataFrame:
        return read_input(self.spark, self.options.data, table)

    def _payloads(self) -> DataFrame:
        if self.options.responses:
            return read_response_files(
                self.spark, f"{self.options.data}/{self.options.responses}"
            )
        return self._read(tables.PAYLOADS)

    def _filters(self, function: Callable) -> dict[str, object]:
        """The categories, years and plan year that were given, as the function's arguments."""
        parameters = inspect.signature(function).parameters
        options = self.options
        given = dict(zip(("year_min", "year_max"), options.years or ()))
        if "selection" in parameters:
            if options.category:
                given["category_codes"] = candidate_category_codes(options.category)
            given = {"selection": replace(parameters["selection"].default, **given)}
        elif options.category:
            given["categories"] = options.category
        if options.plan_year:
            given["plan_year"] = options.plan_year
        if refused := given.keys() - parameters.keys():
            raise SystemExit(
                f"{function.__name__} does not take {', '.join(sorted(refused))}."
            )
        return given

    def _deliver(self, name: str, rows: DataFrame) -> None:
        if self.options.output:
            rows.write.parquet(f"{self.options.output}/{name}")
        else:
            print(name)
            rows.show(self.options.rows, truncate=60)


def build_parser() -> argparse.ArgumentParser:
    """The commands and their options."""
    data, warehouse, output, responses = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    data.add_argument(
        "--data", required=True, help="folder that holds the input tables"
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="folder of the published tables"
    )
    output.add_argument(
        "--output", help="write whole results as Parquet below this folder"
    )
    output.add_argument(
        "--rows", type=int, default=20, help="rows to show without --output"
    )
    responses.add_argument(
        "--responses", help="read saved JSON files in this subfolder of --data"
    )

    filters = argparse.ArgumentParser(add_help=False)
    filters.add_argument(
        "--category", action="append", help="a code or name; may be repeated"
    )
    filters.add_argument(
        "--years", nargs=2, type=int, metavar="YEAR", help="the first and last"
    )
    filters.add_argument("--plan-year", type=int, help="the year to plan or forecast")

    parser = argparse.ArgumentParser(prog="stocktide", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")
    commands.add_parser("list", help="List the ready-made reports.")

    def add(
        method: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = method.__name__.replace("_", "-")
        summary = method.__doc__
        command = commands.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        command.set_defaults(method=method)
        return command

    query = add(Commands.query, filters, output)
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("--data", help="folder that holds the input tables")
    query.add_argument(
        "--warehouse", help="take observations, pages and marts from here instead"
    )

    add(Commands.monthly, data, warehouse, output)
    add(Commands.adopt, data, warehouse)
    add(Commands.load_feed, data, warehouse, responses)
    add(Commands.reload_feed, data, warehouse, responses, output)
    add(Commands.load_pages, data, warehouse)
    add(Commands.load_html, data, warehouse)
    add(Commands.build_marts, data, warehouse)
    add(Commands.refresh_marts, data, warehouse, responses)
    add(Commands.check, warehouse, output)
    add(Commands.replan, data, warehouse, responses, filters, output)
    add(Commands.dashboard, warehouse, filters, output)
    add(Commands.export, data, warehouse, output)
    add(Commands.knowledge_base, data, warehouse)
    add(Commands.ask, data, warehouse).add_argument("question")
    add(Commands.unused, warehouse)

    sql = add(Commands.sql, warehouse, output)
    sql.add_argument("statement")
    sql.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")

    follow = add(Commands.follow, data, warehouse)
    follow.add_argument("stream", choices=STREAMS)
    follow.add_argument(
        "--interval", help="keep running and look for files this often: '1 hour'"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = build_parser().parse_args(arguments)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:27}{query.__doc__}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("stocktide").setLevel(logging.INFO)
    succeeded = options.method(Commands(build_session(options.master), options))
    return 1 if succeeded is False else 0

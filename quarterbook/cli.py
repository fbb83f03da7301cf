"""Command-line interface: `python -m quarterbook COMMAND --inputs FOLDER --store FOLDER`."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from quarterbook.catalog import discover_queries
from quarterbook.conventions import HISTORY_SHEET, STANDARD_LAYOUT, SheetLayout
from quarterbook.errors import JobError
from quarterbook.models import name_matches
from quarterbook.plans import load, maintain, migrate, publish, withdraw
from quarterbook.plans.routine import Routine, publish_ledger
from quarterbook.releases.admission import select_latest_releases
from quarterbook.releases.layout import repair_sheets
from quarterbook.reporting.dimension import Lookups
from quarterbook.session import build_session
from quarterbook.sources.database import Database
from quarterbook.sources.inputs import Inputs, location_kind, query_source
from quarterbook.sources.landing import read_landing
from quarterbook.sources.ledger import DatabaseLedger, open_store
from quarterbook.sources.schemas import INPUT_SCHEMAS
from quarterbook.sources.store import Store
from quarterbook.sources.tables import DECODED_SHEETS, LEDGER, STORED_TABLES
from quarterbook.streaming import arrivals, figures, releases


@dataclass(frozen=True)
class Run:
    """The parsed options, inputs and store for one CLI invocation."""

    options: argparse.Namespace
    inputs: Inputs

    def store(self) -> Store:
        """Return the store without initialising its ledger."""
        return Store(self.inputs.spark, self.options.store, self.options.shards)

    def store_with_ledger(self) -> Store:
        """Return the store, seeded from the input ledger on first use unless `--new-ledger`."""
        if self.options.new_ledger:
            return self.store()
        return open_store(self.inputs, self.options.store, self.options.shards)

    def follows_store(self) -> bool:
        """Return whether the store has a ledger that `--table` does not override."""
        if "staff_ledger" in self.inputs.locations or not self.options.store:
            return False
        return self.store().snapshot().has(LEDGER)

    def current_inputs(self) -> Inputs:
        """Return the input tables, using the store's current ledger where applicable."""
        overrides = (
            {"staff_ledger": f"store:{self.options.store}"}
            if self.follows_store()
            else {}
        )
        return replace(self.inputs, locations={**self.inputs.locations, **overrides})

    def routine(self, needs_ledger: bool = True) -> Routine:
        """Build a routine targeting the `--into-database` table if set, else the store's ledger."""
        table = self.options.into_database
        database = DatabaseLedger(Database.from_environment(), table) if table else None
        store = (
            self.store_with_ledger() if needs_ledger and not database else self.store()
        )
        return Routine(self.inputs, store, database, self.options.layout)

    def sheets(self, manifest: DataFrame) -> DataFrame:
        """Read the release sheets, from the landing folder if one is given."""
        if self.options.workbooks:
            workbooks = read_landing(self.inputs.spark, self.options.workbooks)
            with self.store().transaction() as transaction:
                sheets = load.decode_releases(transaction, workbooks, manifest)
        else:
            sheets = self.inputs.read("release_sheets")
        if self.options.realign:
            return repair_sheets(manifest, sheets, self.options.layout)
        return sheets

    def history(self) -> DataFrame:
        """Read the manually maintained history, from the landing folder if one is given."""
        if not self.options.workbooks:
            return self.inputs.read_history()
        workbooks = read_landing(self.inputs.spark, self.options.workbooks)
        with self.store().transaction() as transaction:
            return migrate.decode_history(transaction, workbooks, self.options.sheet)

    def deliver(self, df: DataFrame) -> None:
        """Write `df` to `--out` as Parquet if set, otherwise show its first rows."""
        if self.options.out:
            df.write.parquet(self.options.out)
        else:
            df.show(self.options.show, truncate=False)


def load_command(run: Run) -> None:
    """Validate the listed releases, append the valid ones, and show the rejected ones."""
    manifest = run.inputs.read("release_manifest")
    if run.options.latest:
        manifest = select_latest_releases(manifest)
    result = run.routine().load(manifest, run.sheets(manifest), run.options.dry_run)
    rejected = result.log.filter("status != 'loaded'")
    run.deliver(
        rejected.select("release_id", "source_file", "status", "failed_check", "detail")
    )


def reload_command(run: Run) -> None:
    """Replace the ledger rows superseded by reissued and late-arriving releases."""
    manifest = run.inputs.read("release_manifest")
    organisations = run.inputs.read("organisations")
    store = run.store_with_ledger()
    tables = (manifest, run.sheets(manifest), organisations)
    with store.transaction() as transaction:
        slices = load.reload_releases(transaction, *tables, run.options.layout)
    run.deliver(slices)


def withdraw_command(run: Run) -> None:
    """Remove the latest load of each series from the ledger, so that it can be loaded again."""
    with run.store_with_ledger().transaction() as transaction:
        latest = withdraw.get_latest_loads(transaction.read(LEDGER))
        if run.options.series:
            latest = latest.filter(latest["series_id"].isin(run.options.series))
        removed = withdraw.withdraw_loads(transaction, run.options.request, latest)
    run.deliver(removed)


def decode_command(run: Run) -> None:
    """Write the listed sheets from the landing folder to the decoded_sheets table."""
    sheets = run.sheets(run.inputs.read("release_manifest"))
    with run.store().transaction() as transaction:
        decoded = transaction.replace(DECODED_SHEETS, sheets)
    run.deliver(decoded)


def publish_command(run: Run) -> None:
    """Publish the ledger report as CSV and Parquet."""
    inputs, store = run.current_inputs(), run.store()
    in_database = location_kind(inputs.location("staff_ledger")) == "database"
    publish_ledger(
        inputs, store, inputs.read("staff_ledger"), in_database, run.options.address
    )


def update_command(run: Run) -> None:
    """Run the quarterly routine: load each series' last listed release, then publish."""
    manifest = select_latest_releases(run.inputs.read("release_manifest"))
    run.routine().update(manifest, run.sheets(manifest), run.options.address)


def routine_command(run: Run) -> None:
    """Rebuild the ledger from the history and all listed releases, then publish."""
    run.routine(needs_ledger=False).run(run.options.address)


def refresh_command(run: Run) -> None:
    """Refresh the stored report and show the changed rows."""
    with run.store_with_ledger().transaction() as transaction:
        changes = publish.refresh_report(
            transaction, Lookups.read(run.inputs), run.options.rebuild
        )
    run.deliver(changes)


def backfill_command(run: Run) -> None:
    """Overwrite the ledger with the manually maintained history."""
    run.routine(needs_ledger=False).backfill(run.history())


def reconcile_command(run: Run) -> None:
    """Reconcile the manually maintained history with the ledger and print a summary."""
    history = run.history()
    ledger = run.current_inputs().read("staff_ledger")
    with run.store().transaction() as transaction:
        result = migrate.verify_ledger(
            transaction, history, ledger, Lookups.read(run.inputs)
        )
    print(result.description)


def migrate_command(run: Run) -> None:
    """Backfill the ledger, then reconcile it with the source history."""
    result = migrate.migrate_and_verify(
        run.store(), run.history(), Lookups.read(run.inputs)
    )
    print(result.description)


def reresolve_command(run: Run) -> None:
    """Fill in missing organisation ids that now resolve against the register."""
    with run.store_with_ledger().transaction() as transaction:
        updated = maintain.reresolve_ledger(
            transaction, run.inputs.read("organisations")
        )
    run.deliver(updated)


def deduplicate_command(run: Run) -> None:
    """Deduplicate the ledger and show the rows that had conflicting duplicates."""
    with run.store_with_ledger().transaction() as transaction:
        deduplicated = maintain.deduplicate_ledger(transaction)
    run.deliver(deduplicated.filter("conflicting"))


def export_command(run: Run) -> None:
    """Export the ledger to the SQL database at QUARTERBOOK_JDBC_URL."""
    database = Database.from_environment()
    with run.store_with_ledger().transaction() as transaction:
        counts = maintain.export_ledger(
            transaction, database, run.options.target, run.options.mode
        )
    run.deliver(counts)


def score_command(run: Run) -> None:
    """Score the unlabelled name matches with the saved model, training one first if needed."""
    reviews = run.inputs.read("name_reviews")
    organisations = run.inputs.read("organisations")
    proposals = name_matches.build_proposal_features(reviews, organisations)
    with run.store().transaction() as transaction:
        weights = name_matches.load_or_train_model(
            transaction, proposals, run.options.relearn
        )
    run.deliver(
        name_matches.score_proposals(proposals.filter("is_match IS NULL"), weights)
    )


def watch_command(run: Run) -> None:
    """Run a streaming query into the store, resuming from its checkpoint."""
    inputs = run.inputs
    interval = run.options.every
    layout = run.options.layout

    def read_ledger_stream() -> DataFrame | None:
        return None if run.follows_store() else inputs.stream("staff_ledger")

    match run.options.stream:
        case "releases" if run.options.workbooks:
            folder = run.options.workbooks
            store = run.store_with_ledger()
            query = releases.stream_workbooks(
                folder, inputs, store, interval, layout=layout
            )
        case "releases":
            manifest = inputs.stream("release_manifest")
            store = run.store_with_ledger()
            query = releases.stream_releases(manifest, inputs, store, interval, layout)
        case "figures":
            query = figures.stream_preferred_vintage(
                read_ledger_stream(), run.store(), interval
            )
        case "groups":
            query = figures.stream_group_totals(
                read_ledger_stream(), inputs, run.store(), interval
            )
        case "revisions":
            query = figures.stream_revision_pairs(
                read_ledger_stream(), run.store(), interval
            )
        case "arrivals":
            files = inputs.stream("workbook_files")
            query = arrivals.stream_weekly_arrivals(files, run.store(), interval)
    query.awaitTermination()


def query_command(run: Run) -> None:
    """Run one of the named queries on the input tables, with the store's ledger if it has one."""
    run.deliver(
        discover_queries()[run.options.query](run.inputs.spark, run.current_inputs())
    )


def sql_command(run: Run) -> None:
    """Run SQL in which {name} is a stored or input table and :name a parameter."""
    sql = run.options.text
    snapshot = run.store().snapshot()
    inputs = run.current_inputs()
    tables = {name: inputs.read(name) for name in INPUT_SCHEMAS if f"{{{name}}}" in sql}
    tables |= {
        n: snapshot.read(table)
        for n, table in STORED_TABLES.items()
        if f"{{{n}}}" in sql
    }
    run.deliver(query_source(run.inputs.spark, sql, dict(run.options.param), **tables))


def tables_command(run: Run) -> None:
    """List each stored table's folders in the current snapshot. All others hold older versions."""
    snapshot = run.store().snapshot()
    for name, table in STORED_TABLES.items():
        for location in snapshot.locations(table):
            print(name, location, sep="\t")


def compact_command(run: Run) -> None:
    """Compact the stored tables that are fragmented by many small writes."""
    with run.store().transaction() as transaction:
        maintain.compact_tables(transaction, run.options.max_writes)


def _table_location(text: str) -> tuple[str, str]:
    name, _, location = text.partition("=")
    if name not in INPUT_SCHEMAS or not location:
        raise argparse.ArgumentTypeError(
            f"expected NAME=LOCATION for one of {list(INPUT_SCHEMAS)}"
        )
    return name, location


def _parameter(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _layout(text: str) -> SheetLayout:
    settings = dict(json.loads(text))
    return SheetLayout(
        **{k: tuple(v) if isinstance(v, list) else v for k, v in settings.items()}
    )


def _flag_option(help_text: str) -> dict:
    return {"action": "store_true", "help": help_text}


def _repeatable_option(
    parse: Callable[[str], tuple], metavar: str, help_text: str
) -> dict:
    return {
        "action": "append",
        "default": [],
        "type": parse,
        "metavar": metavar,
        "help": help_text,
    }


# An option whose meaning varies by command has a qualifier after its name in the key.
OPTIONS = {
    "--inputs": {"metavar": "FOLDER", "help": "holds each input table as NAME.parquet"},
    "--table": _repeatable_option(
        _table_location, "NAME=LOCATION", "an input table that lies elsewhere"
    ),
    "--ignore-id-case": _flag_option("match organisation ids regardless of case"),
    "--store": {
        "metavar": "FOLDER",
        "required": True,
        "help": "holds the ledger and all output",
    },
    "--store if any": {"metavar": "FOLDER", "help": "read the ledger of this store"},
    "--shards": {
        "type": int,
        "default": 1,
        "help": "partitions per quarter in a new store",
    },
    "--new-ledger": _flag_option(
        "start a new store with an empty ledger, not with staff_ledger"
    ),
    "--workbooks": {
        "metavar": "FOLDER",
        "help": "read .xlsx files from this landing folder",
    },
    "--realign": _flag_option(
        "move sheets whose layout has changed back into place first"
    ),
    "--layout": {
        "type": _layout,
        "metavar": "JSON",
        "help": 'sheet positions and footnote pattern, such as {"name_cell": 1}',
    },
    "--sheet": {"default": HISTORY_SHEET, "help": "the sheet that holds the history"},
    "--out": {"metavar": "FOLDER", "help": "write the whole result here, as Parquet"},
    "--out address": {
        "dest": "address",
        "help": "a path or table:NAME that always has the report",
    },
    "--show": {
        "type": int,
        "default": 20,
        "metavar": "ROWS",
        "help": "rows to show without --out",
    },
    "--latest": _flag_option("take only the last listed release of each series"),
    "--dry-run": _flag_option("write the log, but leave the ledger as it is"),
    "--into-database": {"metavar": "TABLE", "help": "this SQL table is the ledger"},
    "--rebuild": _flag_option(
        "work out every quarter again, as after a change to the lookups"
    ),
    "--relearn": _flag_option("replace the saved model"),
    "--mode": {"choices": ("replace", "append"), "required": True},
    "--max-writes": {
        "type": int,
        "default": 20,
        "help": "leave tables of no more writes alone",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, with a batch every '5 minutes', say",
    },
    "--param": _repeatable_option(
        _parameter, "NAME=VALUE", "a parameter; VALUE is JSON or plain text"
    ),
    "--series": {
        "type": int,
        "nargs": "+",
        "metavar": "ID",
        "help": "only these series",
    },
    "request": {
        "help": "a name for this withdrawal; repeating it withdraws nothing more"
    },
    "stream": {"choices": ("releases", "figures", "groups", "revisions", "arrivals")},
    "query": {
        "choices": sorted(discover_queries()),
        "metavar": "QUERY",
        "help": "one of %(choices)s",
    },
    "target": {"help": "the database table"},
    "text": {"help": "the SQL statement"},
}

INPUT_OPTIONS = ("--inputs", "--table", "--ignore-id-case")
STORE_OPTIONS = (*INPUT_OPTIONS, "--store", "--shards")
LEDGER_STORE_OPTIONS = (*STORE_OPTIONS, "--new-ledger")
SHEET_OPTIONS = ("--workbooks", "--realign", "--layout")
HISTORY_OPTIONS = ("--workbooks", "--sheet")
OUTPUT_OPTIONS = ("--out", "--show")

DEFAULTS = {
    "inputs": None,
    "table": [],
    "ignore_id_case": False,
    "shards": 1,
    "layout": STANDARD_LAYOUT,
}

COMMANDS = {
    load_command: (
        *LEDGER_STORE_OPTIONS,
        *SHEET_OPTIONS,
        "--latest",
        "--dry-run",
        "--into-database",
        *OUTPUT_OPTIONS,
    ),
    reload_command: (*LEDGER_STORE_OPTIONS, *SHEET_OPTIONS, *OUTPUT_OPTIONS),
    withdraw_command: ("request", *LEDGER_STORE_OPTIONS, "--series", *OUTPUT_OPTIONS),
    decode_command: (*STORE_OPTIONS, *SHEET_OPTIONS, *OUTPUT_OPTIONS),
    publish_command: (*STORE_OPTIONS, "--out address"),
    update_command: (
        *LEDGER_STORE_OPTIONS,
        *SHEET_OPTIONS,
        "--into-database",
        "--out address",
    ),
    routine_command: (*STORE_OPTIONS, "--layout", "--into-database", "--out address"),
    refresh_command: (*LEDGER_STORE_OPTIONS, "--rebuild", *OUTPUT_OPTIONS),
    backfill_command: (*STORE_OPTIONS, *HISTORY_OPTIONS, "--into-database"),
    reconcile_command: (*STORE_OPTIONS, *HISTORY_OPTIONS),
    migrate_command: (*STORE_OPTIONS, *HISTORY_OPTIONS),
    reresolve_command: (*LEDGER_STORE_OPTIONS, *OUTPUT_OPTIONS),
    deduplicate_command: (*LEDGER_STORE_OPTIONS, *OUTPUT_OPTIONS),
    export_command: ("target", *LEDGER_STORE_OPTIONS, "--mode", *OUTPUT_OPTIONS),
    score_command: (*STORE_OPTIONS, "--relearn", *OUTPUT_OPTIONS),
    watch_command: (
        "stream",
        *LEDGER_STORE_OPTIONS,
        "--workbooks",
        "--layout",
        "--every",
    ),
    query_command: ("query", *INPUT_OPTIONS, "--store if any", *OUTPUT_OPTIONS),
    sql_command: ("text", *STORE_OPTIONS, "--param", *OUTPUT_OPTIONS),
    tables_command: ("--store",),
    compact_command: ("--store", "--max-writes"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per entry in COMMANDS."""
    parser = argparse.ArgumentParser(prog="quarterbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in COMMANDS.items():
        name = command.__name__.removesuffix("_command")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command, **DEFAULTS)
        for option in options:
            subparser.add_argument(option.split()[0], **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s: %(message)s")
    logging.getLogger("quarterbook").setLevel(logging.INFO)
    inputs = Inputs(
        build_session(), options.inputs, dict(options.table), options.ignore_id_case
    )
    try:
        options.command(Run(options, inputs))
    except (JobError, AnalysisException) as error:
        parser.exit(1, f"ERROR: {error}\n")

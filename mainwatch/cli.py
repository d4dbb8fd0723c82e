"""Run a job on the tables in --input, write its results to the warehouse in --output, and print its reports."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass, fields, replace
from pkgutil import resolve_name

from pyspark.sql import DataFrame

from mainwatch.models import recipes, tuning
from mainwatch.models.bundle import LeakModel
from mainwatch.operators import evaluation, risk
from mainwatch.operators.cases import join_outcomes
from mainwatch.operators.ordering import preview
from mainwatch.plans import (
    exports,
    incremental,
    ingest,
    rebuild,
    storage,
    tables,
    training,
)
from mainwatch.session import create_session
from mainwatch.settings import (
    MatchRules,
    Period,
    SplitYears,
    GeometryTolerances,
    TreeSettings,
    Zooms,
)
from mainwatch.sources.export_files import read_export_files
from mainwatch.sources.tables import (
    RAW_MAINS_TABLES,
    RAW_REQUESTS_TABLES,
    SearchPath,
    ParquetTableSource,
    open_table_source,
)
from mainwatch.sources.warehouse import REPORTS_DIR, Snapshot, Transaction, Warehouse
from mainwatch.streaming import feeds, pipes, runner

MAX_PRINTED_ROWS = 100


@dataclass(frozen=True)
class Run:
    """The parsed options, table source and output warehouse of a CLI invocation."""

    options: argparse.Namespace
    source: SearchPath
    warehouse: Warehouse

    def read(self, *names: str) -> list[DataFrame]:
        return [self.source.read(self._stored_name(name)) for name in names]

    def _stored_name(self, name: str) -> str:
        """Resolve a table name, falling back to its ``tracked_`` variant (with stable ids) if only that exists."""
        return (
            f"tracked_{name}"
            if name not in self.source and f"tracked_{name}" in self.source
            else name
        )

    def commit(
        self, job: Callable[..., object], *table_names: str, **parameters
    ) -> None:
        """Run a job on the named tables in one transaction."""
        with self.warehouse.transaction() as tx:
            job(tx, *self.read(*table_names), **parameters)

    @property
    def first_input(self) -> str:
        if not self.options.input:
            raise SystemExit("This job needs an --input folder")
        return self.options.input[0]

    @property
    def shapes(self) -> DataFrame | None:
        is_tracked = self._stored_name("model_rows") == incremental.TRACKED_MODEL_ROWS
        names = [incremental.TRACKED_PIPES] if is_tracked else ["pipe_shapes", "pipes"]
        return next(
            (self.source.read(name) for name in names if name in self.source), None
        )

    @property
    def rules(self) -> MatchRules:
        return MatchRules(
            self.options.radius, Period(*self.options.years), self.options.utm_zone
        )

    @property
    def split(self) -> SplitYears:
        options = self.options
        return SplitYears(
            Period(*options.train_years),
            options.validation_year,
            options.test_year,
            options.score_year,
        )

    @property
    def cleaning(self) -> dict:
        return {"strict": self.options.strict, "time_zone": self.options.time_zone}

    def saved_model(self) -> LeakModel:
        model_warehouse = (
            Warehouse(self.warehouse.spark, self.options.model)
            if self.options.model
            else self.warehouse
        )
        return training.load_model(model_warehouse.snapshot())

    def trees(self, defaults: TreeSettings) -> TreeSettings:
        overrides = {
            field.name: getattr(self.options, field.name)
            for field in fields(TreeSettings)
        }
        return replace(
            defaults,
            **{name: value for name, value in overrides.items() if value is not None},
        )


def import_exports(run: Run) -> None:
    """Ingest downloads from export_responses or --files into one raw table per dataset."""
    if run.options.files:
        paths = dict(entry.split("=", 1) for entry in run.options.files)
        responses = read_export_files(
            run.warehouse.spark, paths, run.options.json_lines
        )
    else:
        responses = run.source.read("export_responses")
    ingest.land_exports(
        run.warehouse, responses, run.options.strict, run.options.leak_requests_only
    )


def check_values(run: Run) -> None:
    """Quarantine all malformed values in the four raw feeds."""
    main_tables, request_tables = (
        {name: run.source.read(name) for name in names}
        for names in (RAW_MAINS_TABLES, RAW_REQUESTS_TABLES)
    )
    run.commit(
        ingest.list_bad_values,
        main_tables=main_tables,
        request_tables=request_tables,
        strict=run.options.strict,
    )


def clean_mains(run: Run) -> None:
    """Build the pipe register from the raw pipe feeds."""
    run.commit(ingest.clean_mains, *RAW_MAINS_TABLES, strict=run.options.strict)


def clean_leaks(run: Run) -> None:
    """Build the leak table from the raw request feeds."""
    run.commit(ingest.clean_leaks, *RAW_REQUESTS_TABLES, **run.cleaning)


def link_leaks(run: Run) -> None:
    """Match each leak to the nearest pipe in service."""
    run.commit(tables.link_leaks, "pipes", "leaks", rules=run.rules)


def pipe_years(run: Run) -> None:
    """Expand the pipe register to one row per pipe and year in service."""
    run.commit(tables.store_pipe_years, "pipes", period=run.rules.period)


def leak_history(run: Run) -> None:
    """Build the leak history of each pipe-year from the matches."""
    run.commit(tables.store_history, "pipes", "matches", period=run.rules.period)


def label_history(run: Run) -> None:
    """Label the history with next year's outcome."""
    run.commit(tables.store_labelled_history, "history")


def model_table(run: Run) -> None:
    """Build the training table from the pipes and their yearly leaks."""
    keep_unlabelled = run.options.keep_unlabelled
    run.commit(
        tables.store_model_table,
        "pipes",
        "leaking_pipe_years",
        period=run.rules.period,
        keep_unlabelled=keep_unlabelled,
    )


def rebuild_tables(run: Run) -> None:
    """Build all tables from the raw feeds, resuming after the last completed stage."""
    keep_unlabelled = run.options.keep_unlabelled
    rebuild.rebuild_tables(
        run.warehouse,
        run.source,
        run.rules,
        keep_unlabelled=keep_unlabelled,
        **run.cleaning,
    )


def build_from_downloads(run: Run) -> None:
    """Ingest export_responses and build all tables from them, resuming after the last completed stage."""
    options = {
        name: getattr(run.options, name)
        for name in ("leak_requests_only", "keep_unlabelled")
    }
    rebuild.build_from_downloads(
        run.warehouse, run.source, run.rules, **options, **run.cleaning
    )


def backfill_shapes(run: Run) -> None:
    """Backfill the projected geometry of pipes in the warehouse that have none."""
    run.commit(tables.backfill_shapes, rules=run.rules)


def reload_mains(run: Run) -> None:
    """Load a new export of the pipe feeds, preserving pipe ids, and refresh the tracked tables."""
    tolerances = GeometryTolerances(*run.options.tolerances)
    incremental.apply_pipe_load(
        run.warehouse, *run.read(*run.options.feeds), run.rules, tolerances
    )


def merge_requests(run: Run) -> None:
    """Merge new requests into the tracked leaks and refresh the tracked tables."""
    incremental.apply_requests(
        run.warehouse, *run.read(*RAW_REQUESTS_TABLES), run.rules
    )


def merge_leaks(run: Run) -> None:
    """Merge a table of leaks into the tracked history, using the tracked pipe ids if available."""
    pipes_table = (
        incremental.TRACKED_PIPES
        if incremental.TRACKED_PIPES in run.source
        else "pipes"
    )
    run.commit(incremental.update_history, pipes_table, "leaks", rules=run.rules)


def _run_training_job(
    run: Run, job: Callable[..., object], defaults: TreeSettings, **parameters
) -> None:
    run.commit(
        job,
        "model_rows",
        shapes=run.shapes,
        settings=run.trees(defaults),
        years=run.split,
        **parameters,
    )


def train_balanced(run: Run) -> None:
    """Train, evaluate, save and export the class-weighted model."""
    _run_training_job(run, training.train_balanced, recipes.BALANCED_TREES)


def train_tuned(run: Run) -> None:
    """Run a hyperparameter grid search, then evaluate, save and export the best model."""
    _run_training_job(
        run, training.train_tuned, recipes.BALANCED_TREES, grid=run.options.grid
    )


def train_undersampled(run: Run) -> None:
    """Train, evaluate, save and export a model with the negative (non-leak) class undersampled."""
    _run_training_job(
        run,
        training.train_undersampled,
        recipes.BALANCED_TREES,
        negatives_per_positive=run.options.ratio,
    )


def train_encoded(run: Run) -> None:
    """Train, evaluate, save and export a model fitted on imputed and one-hot encoded features."""
    _run_training_job(run, training.train_encoded, recipes.ENCODED_TREES)


def forecast(run: Run) -> None:
    """Build a model, risk list and map from the raw feeds, resuming after the last completed stage."""
    settings = run.trees(recipes.BALANCED_TREES)
    keep_unlabelled = run.options.keep_unlabelled
    training.forecast(
        run.warehouse,
        run.source,
        run.rules,
        settings,
        run.split,
        keep_unlabelled=keep_unlabelled,
        **run.cleaning,
    )


def score_newest(run: Run) -> None:
    """Score and rank the latest year of model_rows with a saved model."""
    run.commit(training.score_newest_year, "model_rows", model=run.saved_model())


def export_scores(run: Run) -> None:
    """Evaluate the models in model_scores, and publish their curves, risk lists and maps."""
    run.commit(
        exports.publish_outside_scores,
        "model_scores",
        "model_rows",
        shapes=run.shapes,
        years=run.split,
    )


def publish_site(run: Run) -> None:
    """Publish one year's risk lists and maps for the models in model_scores, indexed by index.json in --output."""
    inputs = run.read("model_scores", "model_rows")
    years = (run.options.score_year, run.options.validation_year)
    if not exports.publish_site(run.warehouse, *inputs, run.shapes, *years):
        print(
            f"No pipe is ranked in {run.options.score_year}, so the site is unchanged"
        )


def map_tiles(run: Run) -> None:
    """Publish web map tiles and tile summaries of the whole network for each model in model_scores."""
    scored_df = evaluation.scoring_year(
        join_outcomes(*run.read("model_scores", "model_rows")), run.split
    )
    with run.warehouse.transaction() as tx:
        exports.publish_map_tiles(
            tx,
            risk.rank_by_risk(scored_df, ["model_name"]),
            run.shapes,
            Zooms(*run.options.zooms),
        )


# Maps each stream name to its input table and a factory for its micro-batch job.
STREAMS: dict[str, tuple[str, Callable[[Run], runner.BatchJob]]] = {
    "land-exports": ("export_responses", lambda run: feeds.land_responses),
    "clean-leaks": ("raw_requests_current", lambda run: feeds.add_new_leaks),
    "daily-reports": ("raw_requests_current", lambda run: feeds.count_daily_reports),
    "episodes": ("raw_requests_current", lambda run: feeds.update_episodes),
    "link-requests": (
        "raw_requests_current",
        lambda run: pipes.make_report_linking_job(*run.read("pipes"), run.rules),
    ),
    "pipe-state": (
        "leaks",
        lambda run: pipes.make_pipe_state_job(*run.read("pipes"), run.rules),
    ),
    "score": ("model_rows", lambda run: pipes.make_scoring_job(run.saved_model())),
}


def stream(run: Run) -> None:
    """Incrementally update a table from new files in the first --input."""
    options = run.options
    table, make_job = STREAMS[options.name]
    stream_df = ParquetTableSource(run.warehouse.spark, run.first_input).stream(
        table, options.files_per_batch
    )
    runner.start(
        run.warehouse, options.name, stream_df, make_job(run), options.interval
    ).awaitTermination()


def query(run: Run) -> None:
    """Run a function from mainwatch.queries on the first --input and save the result as a table of the same name."""
    query_fn = run.options.name
    with run.warehouse.transaction() as tx:
        result = tx.replace(query_fn.__name__, query_fn(tx.spark, run.first_input))
        tx.report(**{f"{query_fn.__name__}_preview": preview(result, MAX_PRINTED_ROWS)})


def compact(run: Run) -> None:
    """Compact the small directories that streaming appends leave in a table. Stop the stream first."""
    run.commit(Transaction.compact, name=run.options.table)


def inspect_storage(run: Run) -> None:
    """List unreferenced directories in the --input warehouse and summarize storage usage per table."""
    run.commit(
        storage.inspect_storage,
        inspected=Warehouse(run.warehouse.spark, run.first_input),
    )


def show(run: Run) -> None:
    """Print the warehouse's current reports and the paths of its tables and published files."""
    print_results(run.warehouse.snapshot())


def _strict_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--strict",
        action="store_true",
        help="stop on bad input instead of quarantining it",
    )


def _cleaning_options(parser: argparse.ArgumentParser) -> None:
    _strict_option(parser)
    parser.add_argument(
        "--time-zone", default="UTC", help="the zone in which a leak's year is taken"
    )


def _file_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--files", nargs="+", metavar="DATASET=PATH", help="JSON files to land"
    )
    parser.add_argument(
        "--json-lines", action="store_true", help="the files hold one record per line"
    )


def _filter_option(parser: argparse.ArgumentParser) -> None:
    help_text = "land only the water department's served or dispatched leak requests"
    parser.add_argument("--leak-requests-only", action="store_true", help=help_text)


def _reload_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--feeds",
        nargs=2,
        default=RAW_MAINS_TABLES,
        metavar=("DISTRIBUTION", "TRANSMISSION"),
    )
    help_text = "how many metres a redrawn pipe may move: in any case, and if its attributes are the same"
    parser.add_argument(
        "--tolerances",
        type=float,
        nargs=2,
        default=astuple(GeometryTolerances()),
        help=help_text,
    )


def _zooms_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--zooms",
        type=int,
        nargs=2,
        default=astuple(Zooms()),
        metavar=("COARSEST", "DEEPEST"),
    )


def _add_period_option(
    parser: argparse.ArgumentParser, flag: str, default: Period
) -> None:
    parser.add_argument(
        flag,
        type=int,
        nargs=2,
        default=[default.first, default.last],
        metavar=("FIRST", "LAST"),
    )


def _match_options(parser: argparse.ArgumentParser) -> None:
    defaults = MatchRules()
    parser.add_argument(
        "--radius", type=float, default=defaults.radius_m, help="match radius in metres"
    )
    parser.add_argument("--utm-zone", type=int, default=defaults.utm_zone)
    _add_period_option(parser, "--years", defaults.period)


def _label_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--keep-unlabelled",
        action="store_true",
        help="keep the last year, so that it can be scored",
    )


def _split_options(parser: argparse.ArgumentParser) -> None:
    defaults = SplitYears()
    _add_period_option(parser, "--train-years", defaults.train)
    for name in ("validation", "test", "score"):
        parser.add_argument(f"--{name}-year", type=int, default=getattr(defaults, name))


def _training_options(parser: argparse.ArgumentParser) -> None:
    _split_options(parser)
    kwargs_by_type = {
        "int": {"type": int},
        "float": {"type": float},
        "bool": {"action": argparse.BooleanOptionalAction},
    }
    for field in fields(TreeSettings):
        parser.add_argument(
            f"--{field.name.replace('_', '-')}", **kwargs_by_type[field.type]
        )


def _grid_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--grid",
        type=json.loads,
        default=tuning.TUNING_GRID,
        help='JSON such as {"depth": [4, 6]}',
    )


def _ratio_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--ratio",
        type=int,
        default=recipes.NEGATIVES_PER_POSITIVE,
        help="non-leaks kept per leak",
    )


def _model_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--model", help="the warehouse that holds the saved model, if not --output"
    )


def _stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("name", choices=STREAMS)
    parser.add_argument(
        "--interval",
        help='such as "1 minute"; without it the stream stops once it has caught up',
    )
    parser.add_argument("--files-per-batch", type=int)


def _query_option(parser: argparse.ArgumentParser) -> None:
    def resolve_query(name: str) -> Callable[..., DataFrame]:
        try:
            return resolve_name(f"mainwatch.queries.{name}")
        except (ImportError, AttributeError) as error:
            raise argparse.ArgumentTypeError(
                f"mainwatch.queries has no {name}"
            ) from error

    parser.add_argument(
        "name", type=resolve_query, help="such as spatial.unmatched_leak_reasons"
    )


def _table_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("table")


COMMANDS = {
    import_exports: [_strict_option, _file_options, _filter_option],
    check_values: [_strict_option],
    clean_mains: [_strict_option],
    clean_leaks: [_cleaning_options],
    link_leaks: [_match_options],
    pipe_years: [_match_options],
    leak_history: [_match_options],
    label_history: [],
    model_table: [_match_options, _label_option],
    rebuild_tables: [_cleaning_options, _match_options, _label_option],
    build_from_downloads: [
        _cleaning_options,
        _match_options,
        _label_option,
        _filter_option,
    ],
    backfill_shapes: [_match_options],
    reload_mains: [_match_options, _reload_options],
    merge_requests: [_match_options],
    merge_leaks: [_match_options],
    train_balanced: [_training_options],
    train_tuned: [_training_options, _grid_option],
    train_undersampled: [_training_options, _ratio_option],
    train_encoded: [_training_options],
    forecast: [_cleaning_options, _match_options, _label_option, _training_options],
    score_newest: [_model_option],
    export_scores: [_split_options],
    publish_site: [_split_options],
    map_tiles: [_split_options, _zooms_option],
    stream: [_stream_options, _match_options, _model_option],
    query: [_query_option],
    compact: [_table_option],
    inspect_storage: [],
    show: [],
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="mainwatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for command, option_groups in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.add_argument(
            "--input",
            action="append",
            default=[],
            help="a folder of tables or a warehouse; repeatable",
        )
        subparser.add_argument(
            "--output",
            required=True,
            help="the warehouse to write, and to read tables that no input has",
        )
        for add_options in option_groups:
            add_options(subparser)
        subparser.set_defaults(command=command)
    return parser


def print_results(
    snapshot: Snapshot, previous_snapshot: Snapshot | None = None
) -> None:
    for name in snapshot.names(changed_since=previous_snapshot):
        if name.startswith(f"{REPORTS_DIR}/"):
            print(name)
            report = snapshot.read(name)
            report.orderBy(*report.columns[:2]).show(MAX_PRINTED_ROWS, truncate=40)
        else:
            print(name, *snapshot.folders(name), sep="\n    ")


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("mainwatch").setLevel(logging.INFO)
    spark = create_session()
    warehouse = Warehouse(spark, options.output)
    initial_snapshot = warehouse.snapshot()
    source = SearchPath(
        [
            *(open_table_source(spark, location) for location in options.input),
            initial_snapshot,
        ]
    )
    options.command(Run(options, source, warehouse))
    print_results(warehouse.snapshot(), initial_snapshot)

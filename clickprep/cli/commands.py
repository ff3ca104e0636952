"""CLI command handlers. Each one passes its parsed options to a job."""

import importlib
from collections.abc import Callable
from datetime import timedelta

from clickprep import schemas
from clickprep.cli.options import (
    COMMON_OPTIONS,
    DATE_RANGE_OPTIONS,
    INPUT_OPTIONS,
    LABELED_TABLE_OPTIONS,
    LOG_OPTIONS,
    MODEL_OPTIONS,
    OUTPUT_OPTIONS,
    TRAINING_SET_OPTIONS,
    LABEL_RULE_OPTIONS,
    START_HOUR_OPTIONS,
    TARGET_OPTIONS,
    VIEWS_OPTIONS,
    Options,
    Run,
)
from clickprep.hours import day_range, hour_range
from clickprep.models.linear import DEFAULT_REG_PARAM
from clickprep.models.store import export_model
from clickprep.operators import sampling
from clickprep.operators.events import filter_events_by_hours
from clickprep.operators.extract import DEFAULT_EXTRACT_ROWS, build_enriched_extract
from clickprep.operators.labeling import find_affected_hours
from clickprep.plans import (
    databases,
    dimensions,
    labeling,
    migration,
    modeling,
    raw_log,
    retention,
    training,
)
from clickprep.plans.array_export import export_arrays
from clickprep.plans.promotion import promote_daily
from clickprep.plans.reorganization import reorganize_for_sampling
from clickprep.plans.training import TRAINING_TABLE, VOCABULARY_TABLE, Recipe
from clickprep.session import job_settings
from clickprep.sources import pieces
from clickprep.sources.inputs import read_parquet_with_schema
from clickprep.streaming.active_slots import track_active_slots
from clickprep.streaming.batches import Feed
from clickprep.streaming.counters import count_traffic
from clickprep.streaming.events import archive_events, enrich_views
from clickprep.streaming.labeling import keep_labeled, keep_matched
from clickprep.streaming.training import maintain_training_sets

ARCHIVE_TABLE = "raw_archive"
RAW_LOG_TABLE = "raw_log"

Command = Callable[[Run], None]
COMMANDS: dict[str, tuple[Command, Options]] = {}


def command(*option_groups: Options) -> Callable[[Command], Command]:
    """Register the decorated function as a CLI subcommand named after it."""

    def register(job: Command) -> Command:
        options = {
            flag: kwargs for group in option_groups for flag, kwargs in group.items()
        }
        COMMANDS[job.__name__.replace("_", "-")] = job, options | COMMON_OPTIONS
        return job

    return register


@command(
    LOG_OPTIONS,
    LABELED_TABLE_OPTIONS,
    DATE_RANGE_OPTIONS,
    START_HOUR_OPTIONS,
    LABEL_RULE_OPTIONS,
    TARGET_OPTIONS,
    VIEWS_OPTIONS,
)
def label(run: Run) -> None:
    """Label the views in a date range."""
    hours = hour_range(*run.days(), run.args.start_hour)
    rules = run.rules()
    if warehouse := run.warehouse():
        table = run.args.labeled_table
        databases.label_hours(run.source(), warehouse, table, run.now(), rules, hours)
    else:
        log_df = run.log(hours, rules.look_ahead)
        labeling.label_hours(
            log_df, run.labeled_table(), run.now(), rules, hours, run.views()
        )


@command(LOG_OPTIONS, LABELED_TABLE_OPTIONS, LABEL_RULE_OPTIONS, VIEWS_OPTIONS)
def catch_up(run: Run) -> None:
    """Backfill labels for completed hours in the last ten days that are still unlabeled."""
    table = run.labeled_table()
    now = run.now()
    rules = run.rules()
    hours = labeling.find_unlabeled_hours(run.spark, table, now, rules)
    labeling.label_hours(
        run.log(hours, rules.look_ahead), table, now, rules, hours, run.views()
    )


@command(
    LOG_OPTIONS,
    LABELED_TABLE_OPTIONS,
    LABEL_RULE_OPTIONS,
    VIEWS_OPTIONS,
    {"--late-events": dict(required=True, help="their Parquet path")},
)
def relabel(run: Run) -> None:
    """Relabel the hours affected by late-arriving events."""
    rules = run.rules()
    late_df = read_parquet_with_schema(run.spark, run.args.late_events, schemas.RAW_LOG)
    hours = find_affected_hours(late_df, rules)
    log_df = run.log(hours, rules.look_ahead)
    labeling.label_hours(
        log_df, run.labeled_table(), run.now(), rules, hours, run.views()
    )


@command(
    LOG_OPTIONS,
    DATE_RANGE_OPTIONS,
    TARGET_OPTIONS,
    {"--table": dict(default=ARCHIVE_TABLE, help="archive table")},
)
def archive(run: Run) -> None:
    """Copy a date range of the raw log into the archive table."""
    args = run.args
    if warehouse := run.warehouse():
        databases.archive_days(
            run.source(), warehouse, args.table, *run.days(), args.zone
        )
    else:
        log_df = run.log(hour_range(*run.days()))
        raw_log.archive_days(
            log_df, run.table(args.table), day_range(*run.days()), args.zone
        )


@command(
    LABELED_TABLE_OPTIONS,
    DATE_RANGE_OPTIONS,
    {"--keep-superseded": dict(action="store_true", help="until expire runs")},
)
def reorganize(run: Run) -> None:
    """Rewrite a date range of the labeled table so that sampling scans only a fraction of it."""
    days = day_range(*run.days())
    reorganize_for_sampling(
        run.spark, run.labeled_table(), days, run.args.keep_superseded
    )


@command({"--files": dict(required=True), "--batch-id": dict(type=int, required=True)})
def ingest(run: Run) -> None:
    """Ingest exported JSON Lines files and quarantine malformed records."""
    tables = run.table(RAW_LOG_TABLE), run.table("quarantine")
    raw_log.ingest_files(
        run.spark, run.args.files, *tables, run.args.batch_id, run.args.zone
    )


@command(LOG_OPTIONS)
def validate(run: Run) -> None:
    """Split the raw log into valid views, valid clicks and rejected records."""
    raw_log.validate_log(run.log(), run.table("validated_log"), run.args.zone)


@command(
    {"--old-table": dict(required=True)}, LABELED_TABLE_OPTIONS, DATE_RANGE_OPTIONS
)
def migrate(run: Run) -> None:
    """Migrate a date range from a legacy-layout table into the labeled table."""
    legacy_table = run.table(run.args.old_table)
    migration.migrate_days(
        run.spark, legacy_table, run.labeled_table(), *run.days(), run.args.seed
    )


@command(
    LABELED_TABLE_OPTIONS,
    {
        "--keep-days": dict(
            type=int, default=retention.DEFAULT_RETENTION.days, help="age"
        )
    },
    {
        "--tables": dict(
            nargs="+", help="these instead of the raw and labeled tables that exist"
        )
    },
)
def expire(run: Run) -> None:
    """Delete expired rows and their streaming state, and compact streaming table batches."""
    default_tables = map(
        run.table, (ARCHIVE_TABLE, RAW_LOG_TABLE, run.args.labeled_table)
    )
    for name in run.args.tables or filter(
        run.spark.catalog.tableExists, default_tables
    ):
        retention.maintain(
            run.spark, run.table(name), run.now(), run.args.keep_days, run.args.zone
        )


@command(INPUT_OPTIONS, DATE_RANGE_OPTIONS)
def refresh_dimensions(run: Run) -> None:
    """Publish the standard dimension snapshots and copy billing statistics for a date range."""
    dimensions.refresh_all(
        run.source(), run.args.database, run.load_hour(), *run.days()
    )


@command(
    {"dimension": dict(choices=list(dimensions.DIMENSIONS))},
    INPUT_OPTIONS,
    TARGET_OPTIONS,
)
def refresh(run: Run) -> None:
    """Publish a snapshot of a single dimension."""
    name = run.args.dimension
    if warehouse := run.warehouse():
        databases.refresh_snapshot(run.source(), warehouse, name, name, run.load_hour())
    else:
        dimensions.refresh_snapshot(
            run.source(), run.args.database, name, run.load_hour()
        )


@command(
    INPUT_OPTIONS,
    DATE_RANGE_OPTIONS,
    TARGET_OPTIONS,
    {"--targeting-code": dict(default=dimensions.DEFAULT_TARGETING_CODE)},
)
def copy_stats(run: Run) -> None:
    """Copy the billing statistics for one targeting code."""
    source = run.source()
    table = dimensions.STATS_TABLE
    code = run.args.targeting_code
    if warehouse := run.warehouse():
        databases.copy_stats(source, warehouse, table, *run.days(), code)
    else:
        dimensions.copy_stats(
            source.read("hourly_stats"), run.table(table), *run.days(), code
        )


@command(
    LABELED_TABLE_OPTIONS,
    DATE_RANGE_OPTIONS,
    OUTPUT_OPTIONS,
    {"--targeting": dict(default=Recipe.targeting, help="a targeting type, or ALL")},
    {
        "--rows": dict(
            type=int, default=sampling.WEEKDAY_SAMPLE_ROWS, help="over all weekdays"
        )
    },
)
def sample_weekdays(run: Run) -> None:
    """Sample banner views, stratified by weekday with equal quotas."""
    args = run.args
    sample_df = sampling.sample_by_weekday(
        run.labeled(),
        *run.days(),
        args.targeting,
        args.rows,
        zone=args.zone,
        seed=args.seed,
    )
    sample_df.write.parquet(args.output)


@command(
    LABELED_TABLE_OPTIONS,
    DATE_RANGE_OPTIONS,
    OUTPUT_OPTIONS,
    {
        "--attributes": dict(
            nargs="*", default=[], choices=["advertiser", "media", "product"]
        )
    },
    {"--rows": dict(type=int, default=DEFAULT_EXTRACT_ROWS, help="at most")},
)
def extract(run: Run) -> None:
    """Extract labeled views enriched with attributes from the latest dimension snapshots."""
    args = run.args
    snapshots = [
        (
            dimensions.newest(run.spark, args.database, name)
            if name in args.attributes
            else None
        )
        for name in ("advertiser", "media", "product")
    ]
    extract_df = build_enriched_extract(
        run.labeled(), *run.days(), *snapshots, args.rows, args.seed
    )
    extract_df.write.parquet(args.output)


@command(
    LABELED_TABLE_OPTIONS,
    DATE_RANGE_OPTIONS,
    TRAINING_SET_OPTIONS,
    {"--name": dict(required=True, help="to store them under")},
)
def fit_encoders(run: Run) -> None:
    """Fit the categorical encoders on a date range and save them for use with --encoders."""
    labeled_df = run.labeled()
    in_range_df = labeled_df.filter(labeled_df["stats_dttm"].between(*run.days()))
    refined_df = run.recipe().refine(in_range_df, run.dimensions())
    training.save_vocabulary(refined_df, run.table(VOCABULARY_TABLE), run.args.name)


@command(
    LABELED_TABLE_OPTIONS,
    DATE_RANGE_OPTIONS,
    TRAINING_SET_OPTIONS,
    {"--only-missing": dict(action="store_true", help="resume")},
)
def build_training(run: Run) -> None:
    """Build the training sets for a date range."""
    table = run.table(TRAINING_TABLE)
    resume = run.args.only_missing
    training.build_training_days(
        run.labeled(), run.dimensions(), table, *run.days(), run.recipe(), resume
    )


@command(LOG_OPTIONS, DATE_RANGE_OPTIONS, LABEL_RULE_OPTIONS, TRAINING_SET_OPTIONS)
def run_all(run: Run) -> None:
    """Label a date range, refresh the dimension snapshots and build the training sets."""
    hours = hour_range(*run.days(), run.args.start_hour)
    log_df = run.log(hours, run.args.look_ahead)
    training.build_from_raw_log(
        log_df,
        run.source(),
        run.args.database,
        run.now(),
        run.rules(),
        run.recipe(),
        hours,
    )


@command(INPUT_OPTIONS, DATE_RANGE_OPTIONS, LABEL_RULE_OPTIONS, TRAINING_SET_OPTIONS)
def fill_warehouse(run: Run) -> None:
    """Run the run-all pipeline and also load the product snapshot and billing statistics."""
    hours = hour_range(*run.days(), run.args.start_hour)
    args = run.args
    training.fill_warehouse(
        run.source(),
        args.database,
        run.now(),
        run.days(),
        run.rules(),
        run.recipe(),
        hours,
    )


@command(
    TRAINING_SET_OPTIONS,
    DATE_RANGE_OPTIONS,
    {"--folder": dict(required=True, help="gets a subfolder per version")},
)
def export_training(run: Run) -> None:
    """Export the training sets for a date range as NumPy archives, one per hour."""
    export_arrays(
        run.training_sets(), run.args.folder, run.recipe(), day_range(*run.days())
    )


@command(TRAINING_SET_OPTIONS, {"--into": dict(required=True, help="the new version")})
def rebalance(run: Run) -> None:
    """Write a new training set version with each hour oversampled and Tomek links removed."""
    training.rebalance(run.training_sets(), run.recipe(), run.args.into, run.args.seed)


@command(
    LABELED_TABLE_OPTIONS,
    TRAINING_SET_OPTIONS,
    {"--rows": dict(type=int, default=training.BALANCED_SAMPLE_ROWS)},
)
def balanced_sample(run: Run) -> None:
    """Save a rebalanced random sample as version <version>_sample."""
    table, args = run.table(TRAINING_TABLE), run.args
    training.build_balanced_sample(
        run.labeled(), run.dimensions(), table, run.recipe(), args.rows, args.seed
    )


@command(
    TRAINING_SET_OPTIONS,
    {"--model": dict(required=True, help="name to store it under")},
    {"--last-training-day": dict(type=int, help="hold out the later days")},
    {
        "--penalty": dict(
            type=float, default=DEFAULT_REG_PARAM, help="on the squared weights"
        )
    },
)
def train(run: Run) -> None:
    """Train and save a single model."""
    args = run.args
    modeling.train(
        run.examples(),
        run.models(),
        args.model,
        args.version,
        args.last_training_day,
        args.penalty,
    )


@command(TRAINING_SET_OPTIONS, {"--last-training-day": dict(type=int, required=True)})
def select_model(run: Run) -> None:
    """Train several candidate models and save the top performer as "best"."""
    args = run.args
    if not modeling.select_best_model(
        run.examples(), run.models(), args.version, args.last_training_day
    ):
        raise SystemExit(
            "both the training days and the later ones need clicked and other views"
        )


@command(TRAINING_SET_OPTIONS)
def retrain(run: Run) -> None:
    """Train and evaluate a model for each day that does not have one yet."""
    modeling.retrain_daily(run.examples(), run.models(), run.args.version)


@command(
    TRAINING_SET_OPTIONS,
    MODEL_OPTIONS,
    {"--path": dict(required=True, help="a file that does not exist yet")},
)
def export(run: Run) -> None:
    """Export a model and its feature layout as JSON."""
    export_model(run.spark, run.model(), run.recipe().layout, run.args.path)


@command(
    TRAINING_SET_OPTIONS,
    DATE_RANGE_OPTIONS,
    {"--path": dict(required=True, help="the file that the ad server reads")},
)
def promote(run: Run) -> None:
    """Evaluate the saved candidate models on each new day and publish the best one."""
    args, days = run.args, day_range(*run.days())
    table = run.table(f"promotions_{args.version}")
    promote_daily(run.examples(), run.models(), args.version, table, args.path, days)


@command(LOG_OPTIONS, DATE_RANGE_OPTIONS, TRAINING_SET_OPTIONS, MODEL_OPTIONS)
def score(run: Run) -> None:
    """Score the views in a date range."""
    zone = run.args.zone
    model = run.model()
    hours = hour_range(*run.days())
    log_df = filter_events_by_hours(run.log(hours), hours, zone)
    table = run.table("scored_views")
    modeling.score_views(log_df, run.dimensions(), model, table, run.recipe(), zone)


STREAM_JOBS = {
    "archive": lambda run, source, table: archive_events(source, table, run.args.zone),
    "label": lambda run, source, table: keep_labeled(
        source, table, run.rules(), run.now, run.args.forget_after
    ),
    "match": lambda run, source, table: keep_matched(source, table, run.rules()),
    "active-slots": lambda run, source, table: track_active_slots(
        source, table, run.rules(), run.args.forget_after
    ),
    "traffic": lambda run, source, table: count_traffic(source, table, run.args.zone),
    "enrich": lambda run, source, table: enrich_views(
        source, run.args.database, table, run.args.zone
    ),
    "training": lambda run, source, table: maintain_training_sets(
        source, run.args.database, table, run.recipe()
    ),
}


@command(
    {
        "job": dict(
            choices=list(STREAM_JOBS),
            help="all read raw events, but training labeled views",
        ),
        "--files": dict(required=True, help="folder in which Parquet files arrive"),
        "--table": dict(required=True, help="table to keep current"),
        "--checkpoint": dict(
            required=True, help="shared folder for this job's progress"
        ),
        "--interval": dict(
            help='such as "5 minutes"; without it, work off what is there and end'
        ),
        "--forget-after": dict(
            type=lambda days: timedelta(int(days)),
            help="days until label and active-slots free an hour",
        ),
    },
    LABEL_RULE_OPTIONS,
    TRAINING_SET_OPTIONS,
)
def stream(run: Run) -> None:
    """Run a streaming job that incrementally updates a table from incoming files."""
    args = run.args
    schema = schemas.LABELED_LOG if args.job == "training" else schemas.RAW_LOG
    if run.spark.read.schema(schema).parquet(args.files).inputFiles():
        read_parquet_with_schema(run.spark, args.files, schema)
    stream_df = run.spark.readStream.schema(schema).parquet(args.files)
    source = Feed(stream_df, args.checkpoint, args.interval)
    with job_settings(
        run.spark, pieces.WRITE_SETTINGS if args.job == "archive" else None
    ):
        STREAM_JOBS[args.job](run, source, run.table(args.table)).awaitTermination()


@command(
    {
        "name": dict(
            help="module and function in clickprep.queries, as in labeling.label_funnel"
        ),
        "--inputs": dict(required=True, help=INPUT_OPTIONS["--inputs"]["help"]),
        "--output": dict(
            help="new Parquet folder for the result; without it, show the first rows"
        ),
    }
)
def query(run: Run) -> None:
    """Run a predefined query."""
    module_name, _, function_name = run.args.name.rpartition(".")
    query_fn = getattr(
        importlib.import_module(f"clickprep.queries.{module_name}"), function_name
    )
    result_df = query_fn(run.spark, run.args.inputs)
    if run.args.output:
        result_df.write.parquet(run.args.output)
    else:
        result_df.show()

"""Storage layouts of the fact tables. Each is partitioned at the grain that its job overwrites."""

from clickprep import schemas
from clickprep.hours import HOUR_COLUMNS
from clickprep.schemas import INT, LONG, TEXT, columns, extend
from clickprep.sources.warehouse import TableLayout

# Limit the rows per file, because raw events are wide and daily volume is unbounded.
RAW_FILE_ROWS = 200_000

RAW_ARCHIVE = TableLayout(
    extend(schemas.RAW_LOG, stats_dttm=INT),
    partition_by=("stats_dttm",),
    sort_by=("media_id", "inventory_id", "adver_id"),
    defaults={"created_date": "current_timestamp()"},
    file_rows=RAW_FILE_ROWS,
)
DELIVERED_LOG = TableLayout(
    extend(RAW_ARCHIVE.schema, batch_id=LONG),
    partition_by=("stats_dttm", "batch_id"),
    file_rows=RAW_FILE_ROWS,
)
QUARANTINE = TableLayout(
    columns(file=TEXT, line=TEXT, reason=TEXT, batch_id=LONG),
    partition_by=("batch_id",),
)
VALIDATED_LOG = TableLayout(
    extend(schemas.RAW_LOG, verdict=TEXT, outcome=TEXT, stats_dttm=INT),
    partition_by=("outcome", "stats_dttm"),
    file_rows=RAW_FILE_ROWS,
)

# Samples select a six-minute window of each hour, a range of the random key, or both. With this
# sort order, a sample is one contiguous range of a file, or one range per window.
SAMPLING_ORDER = ("stats_minute DIV 6", "random_sample")

LABELED_LOG = TableLayout(
    schemas.LABELED_LOG,
    partition_by=HOUR_COLUMNS,
    sort_by=SAMPLING_ORDER,
    page_rows=1000,
)
OLD_LABELED_LOG = TableLayout(
    schemas.LEGACY_LABELED_LOG, partition_by=("stats_dttm",), sort_by=("stats_hh",)
)
LABELED_HISTORY = TableLayout(
    schemas.LABELED_HISTORY, partition_by=("stats_dttm",), sort_by=("stats_hh",)
)

HOURLY_STATS = TableLayout(
    extend(schemas.STORED_STATS, run_id=INT),
    partition_by=("stats_dttm", "advrts_tp_code"),
    sort_by=("stats_hh",),
)

TRAINING_SETS = TableLayout(
    extend(schemas.TRAINING_SET, version=TEXT), partition_by=("version", *HOUR_COLUMNS)
)
VOCABULARIES = TableLayout(
    columns(
        column_name=TEXT,
        category=TEXT,
        category_index=INT,
        row_count=LONG,
        version=TEXT,
    ),
    partition_by=("version",),
)
SCORED_VIEWS = TableLayout(
    columns(
        log_dttm=schemas.TIMESTAMP,
        media_script_no=TEXT,
        site_code=TEXT,
        adver_id=TEXT,
        pltfom_tp_code=TEXT,
        click_probability=schemas.DOUBLE,
        stats_dttm=INT,
    ),
    partition_by=("stats_dttm",),
)
PROMOTIONS = TableLayout(
    columns(
        stats_dttm=INT,
        candidate=INT,
        row_count=LONG,
        positives=LONG,
        log_loss=schemas.DOUBLE,
        mean_probability=schemas.DOUBLE,
        promoted=schemas.FLAG,
        serving=schemas.FLAG,
    ),
    partition_by=("stats_dttm",),
)

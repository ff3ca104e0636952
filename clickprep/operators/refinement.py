"""Enrich and clean labeled views to produce model inputs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from clickprep import schemas
from clickprep.functions import codes, local_time
from clickprep.hours import HOUR_COLUMNS
from clickprep.operators.enrichment import DimensionLookups
from clickprep.operators.joins import lookup

DEFAULT_TARGETING = "AD"

# A client environment needs at least this many rows in an hour to be included in training.
ENVIRONMENT_COLUMNS = ("pltfom_tp_code", "browser_code", "os_code")
MIN_ENVIRONMENT_ROWS = 10

PIXELS_PER_UNIT = 1000

# Input columns required from the labeled log, and output columns produced by refinement.
LOG_COLUMNS = (
    "stats_dttm",
    "stats_hh",
    "stats_minute",
    "media_script_no",
    "adver_id",
    "advrts_prdt_code",
    "advrts_tp_code",
    *ENVIRONMENT_COLUMNS,
    "click_yn",
)
REFINED_COLUMNS = (
    "stats_dttm",
    "stats_hh",
    "stats_minute",
    "week",
    "month_cate",
    "minute_bins",
    "media_script_no",
    "adver_id",
    "pltfom_tp_code",
    "browser_code",
    "os_code",
    "media_cate_info",
    "script_tp_code",
    "adver_media_hash_key",
    "ctgr_seq_2",
    "width",
    "height",
    "size_ratio",
    "click_yn",
)


def refine(
    labeled: DataFrame,
    dimensions: DimensionLookups,
    targeting: str = DEFAULT_TARGETING,
    min_environment_rows: int = MIN_ENVIRONMENT_ROWS,
    groups: Sequence[str] = HOUR_COLUMNS,
    even_minute_bins: bool = False,
) -> DataFrame:
    """Enrich the rows of one targeting type, then drop rare environments and incomplete rows.

    Order matters: environments are counted within ``groups`` after the dimension joins, but before
    incomplete rows are dropped. The counts are a small aggregate that is joined back, which avoids
    shuffling the log. With ``even_minute_bins``, minute 59 also has a bin, so its rows are kept.
    """
    enriched = dimensions.attach(labeled.filter(col("advrts_tp_code") == targeting))
    environment_key = [*groups, *ENVIRONMENT_COLUMNS]
    counts = enriched.groupBy(environment_key).count()
    frequent_environments = lookup(
        counts.filter(
            is_frequent_environment(col("count"), min_environment_rows)
        ).select(environment_key)
    )
    complete_rows = enriched.filter(
        is_complete_view(even_minute_bins)
        & is_complete_slot()
        & is_complete_advertiser()
    )
    valid_rows = complete_rows.join(frequent_environments, environment_key, "left_semi")
    return derive_model_inputs(valid_rows, even_minute_bins).select(*REFINED_COLUMNS)


def is_frequent_environment(
    row_count: Column, min_environment_rows: int = MIN_ENVIRONMENT_ROWS
) -> Column:
    """Check that the environment columns are non-null and ``row_count`` meets the minimum."""
    return _all_not_null(ENVIRONMENT_COLUMNS) & (row_count >= min_environment_rows)


def is_complete_view(even_minute_bins: bool = False) -> Column:
    """Check that the view has an ad format and a minute bin. Other log columns may be null."""
    has_bin = local_time.minute_bin(col("stats_minute"), even_minute_bins).isNotNull()
    return col("advrts_prdt_code").isNotNull() & has_bin


def is_complete_slot() -> Column:
    """Check that all slot attributes are non-null, including those not used as features."""
    return _all_not_null([*schemas.MEDIA.names, "width", "height", "size_ratio"])


def is_complete_advertiser() -> Column:
    return _all_not_null(["ctgr_seq_1", "ctgr_seq_2", "ctgr_seq_3"])


def build_calendar_features(even_minute_bins: bool = False) -> dict[str, Column]:
    """Return the feature expressions derived from a row's date and minute."""
    return {
        "week": local_time.weekday_name(col("stats_dttm")),
        "month_cate": local_time.month_phase(col("stats_dttm")),
        "minute_bins": local_time.minute_bin(col("stats_minute"), even_minute_bins),
    }


def derive_model_inputs(
    enriched: DataFrame, even_minute_bins: bool = False
) -> DataFrame:
    """Add the derived model inputs without dropping rows. Shared by training and scoring."""
    return enriched.withColumns(
        {
            **build_calendar_features(even_minute_bins),
            "browser_code": codes.fill_vacant(col("browser_code")),
            "os_code": codes.fill_vacant(col("os_code")),
            "script_tp_code": codes.merged_script_type(col("script_tp_code")),
            "adver_media_hash_key": codes.feature_cross(
                col("adver_id"), col("mediasite_no")
            ),
            "width": col("width") / PIXELS_PER_UNIT,
            "height": col("height") / PIXELS_PER_UNIT,
        }
    )


def _all_not_null(columns: Sequence[str]) -> Column:
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))

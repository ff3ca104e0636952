"""Compare every deterministic query with its DuckDB reference SQL on three input datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from clickprep.queries import (
    dimensions,
    dimensions_sql,
    labeling,
    labeling_sql,
    reports,
    reports_sql,
    sampling,
    sampling_sql,
    streaming,
    streaming_sql,
    training,
    training_sql,
    upkeep,
    upkeep_sql,
)
from tests.awkward_inputs import write_edge_case_inputs
from tests.support import assert_matches_sql, write_inputs

REFERENCE_SQL = {
    labeling.extract_views: labeling_sql.VALID_VIEWS,
    labeling.extract_clicks: labeling_sql.VALID_CLICKS,
    labeling.build_labeled_log: labeling_sql.LABELED_LOG_WITHOUT_RANDOM_KEY,
    labeling.label_bucketed_views: labeling_sql.ROWS_PER_LABELED_SLOT,
    labeling.label_hour_range: labeling_sql.BACKFILL_WITHOUT_SAMPLED_POSITIVES,
    labeling.label_catch_up: labeling_sql.CATCH_UP_HOURS,
    labeling.upsert_labeled_hours: labeling_sql.UPSERTED_HOURS,
    labeling.label_views_once: labeling_sql.VIEWS_LABELED_ONCE,
    labeling.active_slots: labeling_sql.RANKED_ACTIVE_SLOTS,
    labeling.slot_row_budget: labeling_sql.SLOTS_WITHIN_BUDGETS,
    labeling.label_funnel: labeling_sql.LABEL_FUNNEL,
    labeling.label_fan_out: labeling_sql.WORST_FAN_OUT,
    labeling.labeling_parameter_sweep: labeling_sql.PARAMETER_SWEEP,
    labeling.click_rate_by_slot_platform: labeling_sql.CLICK_RATE_BY_SLOT_PLATFORM,
    labeling.match_clicks_to_views: labeling_sql.ATTRIBUTED_CLICKS,
    upkeep.archive_raw_log: upkeep_sql.ARCHIVED_EVENTS,
    upkeep.validate_raw_log: upkeep_sql.VERDICT_COUNTS,
    upkeep.expire_raw_log: upkeep_sql.UNEXPIRED_EVENTS_PER_DAY,
    upkeep.expire_labeled_log: upkeep_sql.UNEXPIRED_VIEWS_PER_HOUR,
    upkeep.migrate_labeled_log: upkeep_sql.MIGRATED_LOG_WITHOUT_SAMPLE_KEY,
    upkeep.read_labeled_log: upkeep_sql.COMBINED_LABELED_LOGS,
    upkeep.drop_rerun_loads: upkeep_sql.LATEST_LOADS,
    upkeep.reorganize_labeled_log: upkeep_sql.SAMPLES_PER_DAY,
    dimensions.refresh_product_dim: dimensions_sql.PRODUCT_SNAPSHOT,
    dimensions.refresh_advertiser_dim: dimensions_sql.ADVERTISER_SNAPSHOT,
    dimensions.refresh_media_dim: dimensions_sql.MEDIA_SNAPSHOT,
    dimensions.refresh_code_dim: dimensions_sql.CODE_SNAPSHOT,
    dimensions.refresh_keyword_dim: dimensions_sql.KEYWORD_SNAPSHOT,
    dimensions.refresh_all_dimensions: dimensions_sql.TABLE_INVENTORY,
    dimensions.slot_geometry: dimensions_sql.SLOT_GEOMETRY,
    dimensions.flatten_category_tree: dimensions_sql.CATEGORY_PATHS,
    dimensions.category_ancestors: dimensions_sql.CATEGORY_ANCESTORS,
    dimensions.copy_hourly_stats: dimensions_sql.COPIED_STATS,
    dimensions.upsert_stats_by_targeting: dimensions_sql.STATS_BY_DAY_AND_TARGETING,
    sampling.sample_band: sampling_sql.BAND_ROWS,
    sampling.sample_by_weekday: sampling_sql.WEEKDAY_CANDIDATES,
    sampling.enriched_log: sampling_sql.ENRICHED_ROWS,
    training.refine_training_rows: training_sql.REFINED_ROWS,
    training.label_and_refine_strictly: training_sql.STRICTLY_REFINED_ROWS,
    training.build_training_set: training_sql.TRAINING_ROWS,
    training.build_training_variant: training_sql.TRAINING_ROWS_BOTH_VERSIONS,
    training.raw_log_to_training_set: training_sql.TRAINING_ROWS_OF_RAW_LOG,
    training.encoder_vocabulary: training_sql.VOCABULARY,
    training.encode_with_saved_vocabulary: training_sql.VOCABULARY_ENCODED_ROWS,
    training.training_funnel: training_sql.TRAINING_FUNNEL,
    training.combination_counts: training_sql.HOURLY_ENVIRONMENTS,
    training.rare_combinations: training_sql.RARE_ENVIRONMENTS,
    training.hash_collisions: training_sql.HASH_COLLISIONS,
    training.feature_profile: training_sql.FEATURE_PROFILE,
    reports.date_bounds: reports_sql.DATE_BOUNDS,
    reports.reconcile_log_with_stats: reports_sql.BILLING_RECONCILIATION,
    reports.geolocate_ips: reports_sql.GEOLOCATED_IPS,
    reports.approx_hot_addresses: reports_sql.HOT_IPS,
    reports.click_rate_by_advertiser_category: reports_sql.CLICK_RATE_BY_ADVERTISER_CATEGORY,
    reports.category_subtree_clicks: reports_sql.SUBTREE_CLICKS,
    reports.click_rate_by_media_size: reports_sql.CLICK_RATE_BY_MEDIA_SIZE,
    reports.click_rate_by_calendar: reports_sql.CLICK_RATE_BY_CALENDAR,
    reports.click_rate_by_keyword: reports_sql.CLICK_RATE_BY_KEYWORD,
    reports.click_rate_by_region: reports_sql.CLICK_RATE_BY_REGION,
    reports.top_products_per_category: reports_sql.TOP_PRODUCTS,
    reports.distinct_keys: reports_sql.UNITS_OF_WORK,
    reports.dimension_coverage: reports_sql.DIMENSION_MISMATCHES,
    reports.missing_labeled_hours: reports_sql.MISSING_HOURS,
    streaming.stream_archive_raw_log: streaming_sql.ARCHIVE_TOTALS,
    streaming.stream_labeled_hours: streaming_sql.LABELED_ROWS_PER_SLOT,
    streaming.stream_label_views: streaming_sql.MATCHED_VIEWS,
    streaming.stream_active_slots: streaming_sql.ACTIVE_SLOTS_WITH_START,
    streaming.stream_hourly_stats: streaming_sql.HOURLY_TRAFFIC,
    streaming.stream_enrich_views: streaming_sql.ENRICHED_VIEWS,
    streaming.stream_training_set: training_sql.TRAINING_ROWS,
}

# These columns depend on random sampling. Other tests check their distribution.
NONDETERMINISTIC_COLUMNS = {
    labeling.build_labeled_log: ["random_sample"],
    labeling.label_hour_range: ["stored_positives"],
    upkeep.migrate_labeled_log: ["random_sample"],
}


@pytest.fixture(scope="module")
def folders(tables, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": tables,
        "awkward": write_edge_case_inputs(tmp_path_factory.mktemp("awkward")),
        "empty": write_inputs(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected test cases concurrently, since a single query leaves most cores idle."""

    def run_query(query, inputs):
        return (
            query(spark, folders[inputs])
            .drop(*NONDETERMINISTIC_COLUMNS.get(query, []))
            .toArrow()
        )

    tests = [item for item in request.session.items if item.module is request.module]
    test_cases = [test.callspec.params for test in tests]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["query"], case["inputs"]): pool.submit(run_query, **case)
        for case in test_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("inputs", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_sql(results, folders, query, inputs):
    assert_matches_sql(
        results[query, inputs].result(), REFERENCE_SQL[query], folders[inputs]
    )

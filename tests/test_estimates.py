"""Test sketch-based approximate reports against exact results."""

import numpy as np
import pytest

from clickprep.queries import reports
from clickprep.queries.labeling_sql import ATTRIBUTED_CLICKS
from clickprep.queries.reports_sql import EXACT_CAMPAIGN_REACH
from tests.awkward_inputs import write_edge_case_inputs
from tests.support import connect_duckdb

DELAYS_PER_DAY = f"""
SELECT strftime(click_dttm + INTERVAL 9 HOURS, '%Y%m%d')::INT, list(delay_seconds)
FROM ({ATTRIBUTED_CLICKS}) WHERE delay_seconds IS NOT NULL GROUP BY ALL
"""


@pytest.fixture(params=["sample", "awkward"])
def folder(request, tables, tmp_path):
    return tables if request.param == "sample" else write_edge_case_inputs(tmp_path)


def test_approx_reach_is_close_to_exact_distinct_count(spark, folder):
    with connect_duckdb(folder) as connection:
        exact = {
            row[:3]: row[3] for row in connection.sql(EXACT_CAMPAIGN_REACH).fetchall()
        }
    estimated = {
        row[:3]: row[3]
        for row in reports.approx_campaign_reach(spark, folder).collect()
    }
    assert estimated == pytest.approx(exact, rel=0.03)


def test_delay_quantiles_are_within_rank_error_tolerance(spark, folder):
    with connect_duckdb(folder) as connection:
        delays_by_day = dict(connection.sql(DELAYS_PER_DAY).fetchall())
    report_rows = reports.approx_click_delay_quantiles(spark, folder).collect()
    assert {row.stats_dttm: row.click_count for row in report_rows} == {
        day: len(delays) for day, delays in delays_by_day.items()
    }
    for row in report_rows:
        delays = np.array(delays_by_day[row.stats_dttm])
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in delays
            assert (
                (delays < value).mean() - 0.001
                <= quantile
                <= (delays <= value).mean() + 0.001
            )

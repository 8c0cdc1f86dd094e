"""Check that sketch-based queries match exact results within their documented error bounds."""

import bisect

import pytest

from crewgauge.queries.pay import pay_band_percentiles
from crewgauge.queries.people import distinct_employees
from tests.builders import collect_rows
from tests.comparison import sql_rows


@pytest.fixture(params=["awkward_folder", "empty_folder", "large_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_pay_percentiles_are_observed_values_within_rank_error(spark, folder):
    exact_sql = """
        SELECT pay_band, year(snapshot_date), list(compensation_amount::DOUBLE ORDER BY compensation_amount)
        FROM employee_curated
        WHERE pay_band IS NOT NULL AND snapshot_date IS NOT NULL AND compensation_amount IS NOT NULL GROUP BY ALL
    """
    amounts_by_group = {
        (band, year): amounts for band, year, amounts in sql_rows(exact_sql, folder)
    }
    estimated = collect_rows(pay_band_percentiles(spark, folder))
    assert len(estimated) == len(amounts_by_group)
    for band, year, row_count, *percentiles in estimated:
        amounts = amounts_by_group[band, year]
        assert row_count == len(amounts)
        assert percentiles == sorted(percentiles)
        for quantile, amount in zip((0.1, 0.25, 0.5, 0.75, 0.9), percentiles):
            min_rank = bisect.bisect_left(amounts, amount) + 1
            max_rank = bisect.bisect_right(amounts, amount)
            tolerance = 0.001 * row_count + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * row_count <= max_rank + tolerance


def test_distinct_employee_counts_are_within_tolerance_at_every_cube_level(
    spark, folder
):
    exact_sql = """
        SELECT ['unit_quarter', 'unit', 'quarter', 'company'][grouping(business_unit, quarter) + 1],
               business_unit, quarter, count(*), count(DISTINCT employee_id)
        FROM (SELECT *, date_trunc('quarter', snapshot_date)::DATE AS quarter FROM employee_curated)
        WHERE employee_id IS NOT NULL AND quarter IS NOT NULL GROUP BY CUBE (business_unit, quarter)
    """
    expected = {row[:3]: row[3:] for row in sql_rows(exact_sql, folder)}
    estimated = {
        row[:3]: row[3:] for row in collect_rows(distinct_employees(spark, folder))
    }
    assert estimated.keys() == expected.keys()
    for group_key, (row_count, employee_count) in expected.items():
        assert estimated[group_key] == (
            row_count,
            pytest.approx(employee_count, rel=0.03),
        )

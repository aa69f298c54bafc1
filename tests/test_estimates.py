"""Test that the approximate reports stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import assert_same_rows, connect_duckdb, to_sorted_tuples
from tickerstar.analytics.sketches import QUANTILES
from tickerstar.plans import analytics, analytics_sql, shared_sql


@pytest.fixture(params=["awkward_dir", "medium_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_distinct_stock_counts_are_within_error_bound(spark, folder):
    exact = to_sorted_tuples(
        connect_duckdb(folder).sql(analytics_sql.EXACT_TRAILING_STOCK_COUNTS).fetchall()
    )
    estimated = to_sorted_tuples(analytics.approx_distinct_companies(spark, folder))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert all(
        abs(a[3] - b[3]) <= max(2, 0.05 * b[3]) for a, b in zip(estimated, exact)
    )


def test_quantiles_are_within_rank_error_bound(spark, folder):
    values = connect_duckdb(folder).sql(
        f"""SELECT sector, name, list(value ORDER BY value)
            FROM {shared_sql.denormalized_facts_sql()} UNPIVOT (value FOR name IN ({shared_sql.MEASURE_COLUMNS}))
            GROUP BY ALL"""
    )
    groups = {
        (sector, name): sorted_values
        for sector, name, sorted_values in values.fetchall()
    }
    rows = to_sorted_tuples(analytics.approx_measure_quantiles(spark, folder))
    assert len(rows) == len(groups)
    for sector, name, count, min_value, max_value, *estimates in rows:
        sorted_values, tolerance = groups[sector, name], 0.01 * count + 1
        assert (count, min_value, max_value, estimates) == (
            len(sorted_values),
            sorted_values[0],
            sorted_values[-1],
            sorted(estimates),
        )
        for quantile, estimate in zip(QUANTILES.values(), estimates):
            min_rank = bisect_left(sorted_values, estimate) + 1
            max_rank = bisect_right(sorted_values, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_similar_names_match_sql(spark, folder):
    expected = connect_duckdb(folder).sql(analytics_sql.ALL_SIMILAR_NAMES).fetchall()
    assert_same_rows(analytics.similar_company_names(spark, folder), expected)

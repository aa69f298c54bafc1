"""Tests for every exact report, using a fictional market small enough to verify by hand.

Stocks 01 and 02 tie on market cap, return and valuation. Stock 01 has two prices on Tuesday and is
renamed on Thursday, 02 is dropped by then, 03 is missing on Wednesday and has only a price, and 04
is newly listed with no price or sector. One fact has null company and date keys.
"""

from datetime import date, datetime, time
from math import log, sqrt

import pytest

from tests import golden
from tests.support import assert_same_rows, make_df, to_sorted_tuples
from tickerstar.analytics import companies, factors, prices, rollups, sectors, sketches
from tickerstar.model import COMPANY, DATE, FACT, MARKET, PAGES, SECTOR, SHARIAH
from tickerstar.quality import crawl, repairs
from tickerstar.quality import staged as audits

TUE = date(2024, 1, 30)
WED = date(2024, 1, 31)
THU = date(2024, 2, 1)
JAN, FEB = date(2024, 1, 1), THU
ALPHA = ("ALPHA", "A", "01")

SAMPLE_STAR = {
    COMPANY: [
        (0, *ALPHA),
        (1, "BETA", "B", "02"),
        (2, "GAMMA", "C", "03"),
        (3, "ALPHA NEW", "A", "01"),
        (4, "DELTA", "D", "04"),
        (5, "BETA", "B", "2"),
    ],
    MARKET: [(0, "MAIN")],
    SHARIAH: [(0, "Yes"), (1, "No")],
    SECTOR: [(0, "Energy"), (1, "Tech")],
    DATE: [
        (2, TUE, 30, "Tuesday", "January", 1, 2024),
        (0, WED, 31, "Wednesday", "January", 1, 2024),
        (1, THU, 1, "Thursday", "February", 1, 2024),
    ],
    FACT: [
        (0, 0, 0, 0, 0, "1k", 9, 10, 2, 8, 2),
        (1, 0, 0, 0, 0, "1k", 10, 10, 2, 8, 2),
        (2, 1, 0, 1, 0, "1k", 20, 20, 1, 4, 2),
        (3, 2, 0, None, 1, None, 5, None, None, None, 2),
        (4, 0, 0, 0, 0, "2k", 20, 20, 1, 8, 0),
        (5, 1, 0, 1, 0, "2k", 40, 20, 1, 4, 0),
        (6, 3, 0, 0, 0, "1k", 10, 10, 2, 8, 1),
        (7, 2, 0, None, 1, None, 5, None, None, None, 1),
        (8, 4, 0, 0, None, "3k", float("nan"), -1, 0, None, 1),
        (9, None, 0, 0, 0, None, 7, None, None, None, None),
    ],
}


@pytest.fixture(scope="module")
def star(spark):
    return golden.star(spark, SAMPLE_STAR)


@pytest.fixture(scope="module")
def staged(spark):
    """One stored fact in two formats, a doubled price, a late row, and a row with no code or timestamp."""

    def make_row(row_id, price, day, company=ALPHA, sector="Energy"):
        loaded_at = day and datetime.combine(day, time(row_id))
        return (
            row_id,
            *company,
            "MAIN",
            "Yes",
            sector,
            "1k",
            price,
            "10",
            "2",
            "8",
            loaded_at,
        )

    rows = [
        make_row(1, "10", TUE),
        make_row(2, "10.0", TUE),
        make_row(3, " 40", THU, sector="energy "),
    ]
    return golden.staged(
        spark, [*rows, make_row(4, "11", WED), make_row(5, "N/A", None, (None,) * 3)]
    )


def test_latest_snapshot(star):
    columns = (
        "stockcode",
        "companyfullname",
        "fact_id",
        "first_date",
        "n_dates",
        "is_current",
    )
    assert to_sorted_tuples(companies.get_latest_snapshot(star).select(*columns)) == [
        ("01", "ALPHA NEW", 6, TUE, 3, True),
        ("02", "BETA", 5, TUE, 2, False),
        ("03", "GAMMA", 7, TUE, 2, True),
        ("04", "DELTA", 8, THU, 1, True),
    ]


def test_listing_changes(star):
    assert to_sorted_tuples(companies.detect_listing_changes(star)) == [
        ("01", THU, "changed", ["companyfullname"]),
        ("02", THU, "dropped", []),
        ("03", WED, "dropped", []),
        ("03", THU, "returned", []),
        ("04", THU, "listed", []),
    ]


def test_company_lineages(star):
    by_code = [(0, 0, 2, 4), (3, 0, 2, 4)]
    by_name = [(1, 1, 2, 2), (5, 1, 2, 2)]
    assert_same_rows(
        companies.resolve_company_lineages(star),
        [*by_code, *by_name, (2, 2, 1, 2), (4, 4, 1, 1)],
    )


def test_sector_summary(star):
    assert to_sorted_tuples(sectors.compute_daily_summary(star)) == [
        (TUE, "Energy", 2, 2, 2000, 15, 1.5),
        (TUE, "Tech", 1, 0, None, None, None),
        (WED, "Energy", 2, 2, 4000, 20, 1),
        (THU, "Energy", 1, 1, 1000, 10, 2),
        (THU, "Tech", 1, 0, None, None, None),
        (THU, None, 1, 1, 3000, None, 0),
    ]


def test_clipped_valuations(star):
    assert to_sorted_tuples(sectors.compute_clipped_valuations(star)) == [
        (TUE, "Energy", 2, 0, 2, 15, 10, 20),
        (WED, "Energy", 2, 0, 2, 20, 20, 20),
        (THU, "Energy", 1, 0, 1, 10, 10, 10),
    ]


def test_compliance_shares(star):
    assert to_sorted_tuples(sectors.compute_compliance_shares(star)) == [
        (JAN, "Energy", 1, 1, 0, 0.5),
        (JAN, "Tech", 0, 0, 1, None),
        (FEB, "Energy", 1, 0, 0, 1),
        (FEB, "Tech", 0, 0, 1, None),
        (FEB, None, 1, 0, 0, 1),
    ]


def test_largest_companies(star):
    assert to_sorted_tuples(sectors.get_largest_companies(star, size=1)) == [
        (TUE, "Energy", 1, "01", "ALPHA", 1000, 0.5),
        (WED, "Energy", 1, "01", "ALPHA", 2000, 0.5),
        (THU, "Energy", 1, "01", "ALPHA NEW", 1000, 1),
        (THU, None, 1, "04", "DELTA", 3000, 1),
    ]


def test_value_screen(star):
    assert to_sorted_tuples(sectors.screen_value_stocks(star)) == [
        (TUE, "01", "Energy", 10, 2, 8, 2, 1, 1, 1)
    ]


def test_price_index(star):
    assert to_sorted_tuples(sectors.compute_price_index(star)) == [
        ("Energy", WED, 2, 2, 200),
        ("Energy", THU, 1, 0.5, 100),
    ]


def test_return_correlations(spark):
    star = golden.make_price_series_star(
        spark, A=[1, 2, 1, 2], B=[8, 2, 8, 2], C=[3, 3, 3, 3], D=[1, 2, 1]
    )
    expected = [("A", "B", 3, -1.0), ("A", "C", 3, None), ("B", "C", 3, None)]
    assert_same_rows(sectors.compute_return_correlations(star), expected)


def test_calendar_rollup(star):
    dated = (9, 4, 3, 5.0, 40.0, 119 / 8)
    undated = (None, None, None, 1, 0, 0, 7.0, 7.0, 7.0)
    expected = [
        ("month", 2024, 1, "January", 6, 3, 2, 5.0, 40.0, 104 / 6),
        ("month", 2024, 1, "February", 3, 3, 1, 5.0, 10.0, 7.5),
        ("quarter", 2024, 1, None, *dated),
        ("year", 2024, None, None, *dated),
        *((grain, *undated) for grain in ("month", "quarter", "year")),
        ("all", None, None, None, 10, 4, 3, 5.0, 40.0, 14.0),
    ]
    assert_same_rows(rollups.build_calendar_rollup(star), expected)


def test_market_sector_cube(star):
    cube = rollups.build_market_sector_cube(star).filter(
        f"loaddate = '{THU}' AND rolled_up > 4"
    )
    assert to_sorted_tuples(cube.drop("loaddate", "marketname")) == [
        (5, "Energy", None, 1, 1000),
        (5, "Tech", None, 1, None),
        (5, None, None, 1, 3000),
        (6, None, "Yes", 2, 4000),
        (6, None, None, 1, None),
        (7, None, None, 3, 4000),
    ]


def test_top_movers(star):
    assert to_sorted_tuples(prices.get_top_movers(star)) == [
        (WED, "up", 1, "01", 20, 10, 2, 2),
        (WED, "up", 2, "02", 40, 20, 2, 2),
        (THU, "down", 1, "01", 10, 20, 0.5, 1),
    ]


def test_returns_and_averages(star):
    expected = [
        ("01", TUE, 10.0, None, None, 10.0, 10.0, 10.0),
        ("01", WED, 20.0, 2.0, None, 230 / 21, 20.0, 10.0),
        ("01", THU, 10.0, 0.5, None, 4790 / 441, 20.0, 10.0),
    ]
    assert_same_rows(
        prices.compute_returns_and_averages(star).filter("stockcode = '01'"), expected
    )


def test_monthly_bars(star):
    assert to_sorted_tuples(prices.compute_monthly_bars(star)) == [
        ("01", JAN, 10, 20, 10, 20, 2, None),
        ("01", FEB, 10, 10, 10, 10, 1, 0.5),
        ("02", JAN, 20, 40, 20, 40, 2, None),
        ("03", JAN, 5, 5, 5, 5, 1, None),
        ("03", FEB, 5, 5, 5, 5, 1, 1),
    ]


def test_forward_fill_prices(star):
    panel = prices.forward_fill_prices(star)
    assert (panel.count(), to_sorted_tuples(panel.filter("is_filled"))) == (
        8,
        [("03", WED, 5, TUE, True)],
    )


def test_unchanged_price_runs(star):
    assert to_sorted_tuples(prices.find_unchanged_price_runs(star, min_closes=2)) == [
        ("03", TUE, THU, 5, 2, True)
    ]


def test_risk_metrics(star):
    single_return_rows = [(code, 1, None, None, 0.0) for code in ("02", "03")]
    assert_same_rows(
        prices.compute_risk_metrics(star),
        [("01", 2, log(2) * sqrt(2), 4 / 3, 0.5), *single_return_rows],
    )


def test_split_adjustment_handles_series_boundaries_simple_ratios_and_bad_ticks(spark):
    star = golden.make_price_series_star(
        spark,
        newest=[10, 10, 10, 10, 10, 5],
        second=[10, 5, 5, 5, 5, 5],
        three_for_two=[9, 9, 9, 6, 6, 6],
        reverse=[1, 1, 1, 10, 10, 10],
        slip=[2, 2, 2, 20, 2, 2],
        slip_at_the_end=[2, 2, 2, 2, 2, 20],
    )
    rows = to_sorted_tuples(prices.adjust_for_splits(star))
    splits = [
        (code, day.day, factor, confirmed)
        for code, day, _, factor, _, confirmed in rows
        if confirmed is not None
    ]
    assert splits == [
        ("newest", 6, 2, False),
        ("reverse", 4, 0.1, True),
        ("second", 2, 2, False),
        ("slip_at_the_end", 6, 0.1, False),
        ("three_for_two", 4, 1.5, True),
    ]
    adjusted_prices = {"newest": 5, "second": 5, "three_for_two": 6, "reverse": 10}
    assert [row[4] for row in rows] == pytest.approx(
        [adjusted_prices.get(row[0], row[2]) for row in rows]
    )


def test_portfolio_returns(star):
    actual = factors.compute_portfolio_returns(star).filter(
        "measure <> 'dividentyield'"
    )
    assert to_sorted_tuples(actual) == [
        (JAN, "priceearningratio", 1, 2, 1, 0.5, 0.5),
        (JAN, "returnonequity", 1, 1, 0, None, 1),
        (JAN, "returnonequity", 3, 1, 1, 0.5, 0.5),
        (FEB, "priceearningratio", 1, 1, 0, None, 0.5),
        (FEB, "returnonequity", 1, 1, 0, None, 1),
    ]


def test_frequent_codes(staged):
    assert to_sorted_tuples(sketches.find_frequent_codes(staged)) == [
        (JAN, "01", 3, 3),
        (FEB, "01", 1, 1),
    ]


def test_column_profile(staged):
    profile = (
        audits.profile_columns(staged)
        .filter("column_name = 'lastprice'")
        .drop("column_name")
    )
    assert to_sorted_tuples(profile) == [
        (None, 1, 0, 1, 0, 0, 1, 3),
        (TUE, 2, 0, 0, 2, 0, 2, 4),
        (WED, 1, 0, 0, 1, 0, 1, 2),
        (THU, 1, 0, 0, 1, 1, 1, 3),
    ]


def test_daily_audit(staged):
    count_columns = (
        "n_rows",
        "n_records",
        "n_wide_rows",
        "n_stockcodes",
        "n_conflicting_codes",
    )
    assert to_sorted_tuples(
        audits.daily_audit(staged).select("loaddate", *count_columns)
    ) == [
        (None, 1, 1, 1, 0, 0),
        (TUE, 2, 2, 1, 1, 0),
        (WED, 1, 1, 1, 1, 0),
        (THU, 1, 1, 1, 1, 0),
    ]


def test_reconciliation(staged, star):
    expected = [(None, 0, 1, 1), (TUE, 1, 0, 3), (WED, 0, 1, 2), (THU, 0, 1, 3)]
    assert (
        to_sorted_tuples(audits.reconcile_staging_with_star(staged, star)) == expected
    )


def test_late_arriving_rows(staged):
    assert to_sorted_tuples(audits.find_late_arriving_rows(staged)) == [
        (4, "01", WED, THU, 1)
    ]


def test_price_jumps(staged, star):
    assert to_sorted_tuples(
        audits.detect_price_jumps(staged, star).select("id", "ratio", "verdict")
    ) == [
        (1, None, "no_history"),
        (2, None, "no_history"),
        (3, 2, "jump"),
        (4, 1.1, "ok"),
    ]


def test_standard_label_spellings(staged):
    spellings = (
        repairs.find_standard_spellings(staged)
        .filter("column_name = 'sector'")
        .drop("column_name")
    )
    assert to_sorted_tuples(spellings) == [
        ("Energy", 4, "Energy"),
        ("energy ", 1, "Energy"),
    ]


def test_restore_leading_zeros(star):
    assert to_sorted_tuples(repairs.restore_leading_zeros(star[COMPANY])) == [
        (5, "BETA", "2", "02", 1)
    ]


def test_page_changes(spark):
    first_fetch = datetime(2024, 1, 1)
    later_fetch = datetime(2024, 1, 2)
    pages = [
        (2, "u", "a", first_fetch),
        (1, "u", "a", first_fetch),
        (3, "u", None, later_fetch),
    ]
    pages += [(0, "u", "b", later_fetch), (5, "u", "a", None)]
    assert to_sorted_tuples(
        crawl.detect_page_changes(make_df(spark, PAGES.ddl, pages))
    ) == [
        (0, "u", 2, "changed", later_fetch),
        (1, "u", None, "first", first_fetch),
        (2, "u", 1, "same", first_fetch),
    ]

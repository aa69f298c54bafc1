"""Golden dataset for a two-batch load, small enough to verify by hand. Companies are fictional."""

from datetime import date, datetime, timedelta

from tests.support import make_df
from tickerstar.model import COMPANY, DATE, FACT, MARKET, SECTOR, SHARIAH, STAGING

ALPHA = ("ALPHA BERHAD", "ALPHA", "0012", "MAIN", "Yes", "Technology", "1.20b")
RENAMED = ("ALPHA HOLDINGS", "ALPHA", "0012", "ACE", "Yes", "Technology", "1.25b")
BETA = ("BETA REIT", "BETA", "5235SS", None, "No", "Property", "350.5m")

# Row 3 duplicates row 1 after numeric parsing. Row 4 is a second price for an already loaded date.
STAGED = [
    (
        1,
        *ALPHA,
        "1.50",
        "12.30",
        "2.10",
        "8.40",
        datetime(2021, 6, 30, 9, 0, 0, 100000),
    ),
    (2, *BETA, "0.80", "-", "0.00", "-3.20", datetime(2021, 6, 30, 9, 0, 0, 200000)),
    (3, *ALPHA, "1.5", "12.3", "2.1", "8.4", datetime(2021, 6, 30, 17)),
    (
        4,
        *ALPHA,
        "1.55",
        "12.30",
        "2.10",
        "8.40",
        datetime(2021, 6, 30, 23, 59, 59, 999999),
    ),
    (5, *RENAMED, "1,234", "12.30", "2.10", "8.40", datetime(2021, 7, 1, 0, 0, 0, 1)),
    (6, *BETA, "0.80", "N/A", "0.00", "-3.20", datetime(2021, 7, 1, 9, 0, 0, 200000)),
]

EXPECTED = {
    COMPANY: [(0, *ALPHA[:3]), (1, *BETA[:3]), (2, *RENAMED[:3])],
    MARKET: [(0, "MAIN"), (1, None), (2, "ACE")],
    SHARIAH: [(0, "Yes"), (1, "No")],
    SECTOR: [(0, "Technology"), (1, "Property")],
    DATE: [
        (0, date(2021, 6, 30), 30, "Wednesday", "June", 2, 2021),
        (1, date(2021, 7, 1), 1, "Thursday", "July", 3, 2021),
    ],
    FACT: [
        (0, 0, 0, 0, 0, "1.20b", 1.5, 12.3, 2.1, 8.4, 0),
        (1, 1, 1, 1, 1, "350.5m", 0.8, None, 0.0, -3.2, 0),
        (2, 0, 0, 0, 0, "1.20b", 1.55, 12.3, 2.1, 8.4, 0),
        (3, 2, 2, 0, 0, "1.25b", None, 12.3, 2.1, 8.4, 1),
        (4, 1, 1, 1, 1, "350.5m", 0.8, None, 0.0, -3.2, 1),
    ],
}


def staged(spark, rows=STAGED):
    return make_df(spark, STAGING.ddl, rows)


def star(spark, rows_by_table=EXPECTED):
    return {
        table: make_df(spark, table.ddl, rows) for table, rows in rows_by_table.items()
    }


def make_price_series_star(spark, **closes):
    """Build a star schema with one stock and sector per daily close series, at equal market caps."""
    days = [
        date(2024, 1, 1) + timedelta(days=n)
        for n in range(max(map(len, closes.values())))
    ]
    facts = [
        (
            len(days) * stock_key + date_key,
            stock_key,
            0,
            0,
            stock_key,
            "1b",
            price,
            None,
            None,
            None,
            date_key,
        )
        for stock_key, prices in enumerate(closes.values())
        for date_key, price in enumerate(prices)
    ]
    rows_by_table = {
        COMPANY: [(key, code, code, code) for key, code in enumerate(closes)],
        SECTOR: enumerate(closes),
        DATE: enumerate(days),
        FACT: facts,
    }
    return star(spark, EXPECTED | rows_by_table)

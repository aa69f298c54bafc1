"""Calendars of observed dates, for reports that count only the days present in the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast


def build_observed_calendar(df: DataFrame, date_col: str) -> DataFrame:
    """Return the distinct dates with a zero-based `day_no`, `next_date` and the total `n_days`.

    The result has a broadcast hint, as it has at most one row per day however large `df` is.
    """
    dates = df.selectExpr(f"sort_array(collect_set({date_col})) AS dates")
    numbered = dates.selectExpr("dates", f"posexplode(dates) AS (day_no, {date_col})")
    return broadcast(
        numbered.selectExpr(
            date_col,
            "day_no",
            "get(dates, day_no + 1) AS next_date",
            "size(dates) AS n_days",
        )
    )

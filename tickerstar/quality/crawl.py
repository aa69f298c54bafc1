"""Crawl health checks: daily yield, coverage gaps and stale pages."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickerstar.etl.extraction import (
    DEFAULT_LAYOUT,
    SiteLayout,
    extract_listing_records,
)
from tickerstar.functions.dates import date_of
from tickerstar.functions.sql import exprs
from tickerstar.operators.calendars import build_observed_calendar
from tickerstar.operators.markup import count_html_rows
from tickerstar.operators.sizing import repartition_if_small
from tickerstar.operators.skew import with_preceding_max, assign_range_ids
from tickerstar.sources.scratch import materialize

IS_BLANK = "(html IS NULL OR html = '')"


def daily_yield(pages: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Count pages, listing rows and accepted records per fetch date.

    A drop indicates an outage or a site redesign.
    """
    dated_pages = pages.selectExpr(
        "page_id",
        "html",
        f"{date_of('fetched_at')} AS fetch_date",
        f"{IS_BLANK} AS is_blank",
    )
    daily_counts = (
        extract_listing_records(dated_pages, layout, keep_empty=True)
        .groupBy("fetch_date")
        .agg(
            *exprs(
                "count_if(row_no IS NULL OR row_no = 0) AS n_pages",
                "count_if(is_blank) AS n_blank_pages",
                "count_if(row_no IS NULL AND NOT is_blank) AS n_pages_without_rows",
                "count(row_no) AS n_listing_rows",
                "count_if(row_no IS NOT NULL AND reason IS NOT NULL) AS n_rejected",
                "count_if(reason IS NULL) AS n_accepted",
                "count_if(reason IS NULL AND marketname IS NULL) AS n_without_market",
            )
        )
    )
    return daily_counts.selectExpr(
        "*", "try_divide(n_accepted, n_listing_rows) AS accepted_share"
    )


def find_coverage_gaps(
    pages: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Find ranges of consecutive crawl dates on which a URL was not fetched or had no listing rows.

    Gaps are derived from the distance between covered dates, which avoids a cross join of URLs and
    dates.
    """
    daily_coverage = materialize(
        repartition_if_small(pages, "page_id")
        .withColumn("n_rows", count_html_rows("html", layout.selector))
        .groupBy(*exprs("url", f"{date_of('fetched_at')} AS crawl_date"))
        .agg(*exprs("max(n_rows) > 0 AS is_covered"))
    )
    calendar = build_observed_calendar(daily_coverage, "crawl_date")
    # Add a sentinel row per URL just before the first date so that leading gaps are detected.
    covered_days = (
        daily_coverage.filter("is_covered")
        .join(calendar, "crawl_date")
        .selectExpr("url", "day_no")
    )
    boundaries = covered_days.union(daily_coverage.selectExpr("url", "-1").distinct())
    gaps = boundaries.selectExpr(
        "url",
        "day_no + 1 AS first_no",
        "lead(day_no) OVER (PARTITION BY url ORDER BY day_no) AS end_no",
    ).filter("NOT end_no <=> first_no")
    start_dates = calendar.selectExpr(
        "day_no AS first_no", "crawl_date AS first_date", "n_days"
    )
    end_dates = calendar.selectExpr("day_no AS last_no", "crawl_date AS last_date")
    return (
        gaps.join(start_dates, "first_no")
        .selectExpr("*", "coalesce(end_no, n_days) - 1 AS last_no")
        .join(end_dates, "last_no")
        .selectExpr(
            "url", "first_date", "last_date", "last_no - first_no + 1L AS n_dates"
        )
    )


def detect_page_changes(pages: DataFrame) -> DataFrame:
    """Compare each fetch with the previous fetch of its URL and report when the page last changed.

    Bodies are compared by their SHA-256 digest, so they are read once and never shuffled.
    """
    fetches = materialize(
        pages.filter("html IS NOT NULL AND fetched_at IS NOT NULL").selectExpr(
            "page_id", "url", "fetched_at", "unhex(sha2(html, 256)) AS digest"
        )
    )
    order_columns = ["fetched_at", "page_id"]
    fetches = assign_range_ids(fetches, ["url", *order_columns], "stretch")
    window_args = {"key": "url", "order": order_columns, "block": "stretch"}
    fetch_struct = "struct(fetched_at, page_id, digest)"
    with_status = with_preceding_max(
        fetches, **window_args, value=fetch_struct, name="previous"
    ).selectExpr(
        "page_id",
        "url",
        "fetched_at",
        "stretch",
        "previous.page_id AS previous_page_id",
        """CASE WHEN previous IS NULL THEN 'first'
                WHEN previous.digest = digest THEN 'same'
                ELSE 'changed'
           END AS status""",
    )
    change_time = "IF(status = 'same', NULL, fetched_at)"
    history = with_preceding_max(
        materialize(with_status), **window_args, value=change_time, name="last_change"
    )
    return history.selectExpr(
        "page_id",
        "url",
        "previous_page_id",
        "status",
        f"coalesce({change_time}, last_change) AS same_since",
    )


def page_inventory(pages: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Return each page's size in bytes, SHA-256 digest and listing row count."""
    return pages.withColumn(
        "n_listing_rows", count_html_rows("html", layout.selector)
    ).selectExpr(
        "page_id",
        "CAST(octet_length(html) AS bigint) AS n_bytes",
        "sha2(html, 256) AS sha256",
        "n_listing_rows",
    )

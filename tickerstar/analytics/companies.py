"""Company reports: current listings, listing changes and entity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickerstar.analytics.daily import STOCK_WINDOW, get_daily_facts, get_dated_facts
from tickerstar.etl.cleansing import with_finite_measures
from tickerstar.etl.star import with_dimension_columns
from tickerstar.functions.sql import exprs, comma_join, names_where
from tickerstar.functions.text import is_placeholder
from tickerstar.model import COMPANY, FACT, LABEL_COLUMNS, WIDE_COLUMNS, TableSource
from tickerstar.operators.calendars import build_observed_calendar
from tickerstar.operators.components import find_component_roots
from tickerstar.operators.ranking import last_per_group
from tickerstar.operators.similarity import find_similar_pairs
from tickerstar.operators.skew import lookup
from tickerstar.sources.scratch import materialize

_DESCRIPTIVE_COLUMNS = ("companyfullname", "stockshortname", *LABEL_COLUMNS)


def get_latest_snapshot(star: TableSource) -> DataFrame:
    """Return each stock's latest denormalized row with its first date, date count and current flag."""
    latest_facts = last_per_group(
        get_dated_facts(star),
        ["stockcode"],
        ["loaddate", "id"],
        [*FACT.columns, "loaddate"],
        "min(loaddate) AS first_date",
        "CAST(size(collect_set(loaddate)) AS bigint) AS n_dates",
    )
    latest_facts = materialize(with_finite_measures(latest_facts))
    latest_date = latest_facts.selectExpr("max(loaddate)").scalar()
    return (
        with_dimension_columns(latest_facts, star, _DESCRIPTIVE_COLUMNS)
        .withColumn("newest_date", latest_date)
        .selectExpr(
            *WIDE_COLUMNS,
            "id AS fact_id",
            "first_date",
            "n_dates",
            "loaddate = newest_date AS is_current",
        )
    )


def detect_listing_changes(star: TableSource) -> DataFrame:
    """Detect stocks that were listed, dropped, returned or changed between consecutive snapshot dates."""
    facts = materialize(
        get_daily_facts(star, "company_key", "market_key", "shariah_key", "sector_key")
    )
    daily_listings = with_dimension_columns(facts, star, _DESCRIPTIVE_COLUMNS).join(
        build_observed_calendar(facts, "loaddate"), "loaddate"
    )
    with_adjacent = daily_listings.selectExpr(
        "*",
        f"lag(struct(day_no, {comma_join(_DESCRIPTIVE_COLUMNS)})) OVER ({STOCK_WINDOW}) AS earlier",
        f"lead(loaddate) OVER ({STOCK_WINDOW}) AS next_seen",
    )
    change_conditions = {
        name: f"NOT {name} <=> earlier.{name}" for name in _DESCRIPTIVE_COLUMNS
    }
    events = with_adjacent.selectExpr(
        "*",
        f"""CASE WHEN day_no = 0 THEN NULL
                 WHEN earlier IS NULL THEN 'listed'
                 WHEN earlier.day_no < day_no - 1 THEN 'returned'
                 WHEN {' OR '.join(change_conditions.values())} THEN 'changed'
            END AS arrival""",
        "IF(next_seen <=> next_date, NULL, 'dropped') AS departure",
    ).filter("arrival IS NOT NULL OR departure IS NOT NULL")
    empty_array = "CAST(array() AS array<string>)"
    return events.selectExpr(
        "stockcode",
        f"""stack(2,
                loaddate, arrival, IF(arrival = 'changed', {names_where(change_conditions)}, {empty_array}),
                next_date, departure, {empty_array}
            ) AS (loaddate, change_type, changed_columns)""",
    ).filter("change_type IS NOT NULL")


def resolve_company_lineages(star: TableSource) -> DataFrame:
    """Group company dimension members into connected components by shared stock code or full name.

    Each member is linked only to the lowest key sharing its code and the lowest key sharing its
    name, so the edge count is linear rather than quadratic in the members that share a value.
    """
    companies = star[COMPANY]
    identifiers = companies.selectExpr(
        "company_key", "posexplode(array(stockcode, companyfullname)) AS (kind, value)"
    ).filter(f"NOT {is_placeholder('value')}")
    shared_identifiers = (
        identifiers.groupBy("kind", "value")
        .agg(*exprs("min(company_key) AS lowest_key", "count(*) AS n_members"))
        .filter("n_members > 1")
    )
    edges = lookup(
        identifiers,
        shared_identifiers,
        ["kind", "value"],
        "inner",
        salt_by=["company_key"],
    )
    roots = find_component_roots(edges.selectExpr("company_key", "lowest_key"))

    fact_counts = star[FACT].groupBy("company_key").agg(*exprs("count(*) AS n_facts"))
    members = materialize(
        companies.join(roots.toDF("company_key", "root"), "company_key", "left")
        .join(fact_counts, "company_key", "left")
        .selectExpr(
            "company_key", "coalesce(root, company_key) AS lineage_key", "n_facts"
        )
    )
    lineage_totals = members.groupBy("lineage_key").agg(
        *exprs("count(*) AS n_members", "coalesce(sum(n_facts), 0) AS n_lineage_facts")
    )
    return lookup(
        members.drop("n_facts"),
        lineage_totals,
        ["lineage_key"],
        salt_by=["company_key"],
    )


def find_similar_names(companies: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Find pairs of company dimension members whose full names are fuzzy matches.

    Case, punctuation, spacing and non-ASCII letters are ignored.
    """
    normalized_names = companies.filter(
        f"NOT {is_placeholder('companyfullname')}"
    ).selectExpr(
        "company_key AS key",
        "upper(trim(regexp_replace(companyfullname, '[^A-Za-z0-9]+', ' '))) AS name",
    )
    return find_similar_pairs(normalized_names, threshold).toDF(
        "company_key_a", "company_key_b", "similarity"
    )

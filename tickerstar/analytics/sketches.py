"""Analytics based on sketches, whose size is bounded regardless of data volume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tickerstar.analytics.daily import get_dated_facts
from tickerstar.etl.cleansing import filter_identified_rows, with_finite_measures
from tickerstar.etl.star import with_dimension_columns
from tickerstar.functions.dates import date_of, month_start
from tickerstar.functions.sql import exprs, comma_join
from tickerstar.model import FACT, MEASURE_COLUMNS, Table, TableSource
from tickerstar.sources.store import TableStore

STOCK_SKETCHES = Table(
    "stock_sketches",
    "sector string, loaddate date, n_facts bigint, stocks binary",
    period="loaddate",
)
QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# 2 ** 14 HyperLogLog registers take 16 KB and have a standard error of 0.8 percent.
_REGISTER_BITS = 14
_SLOTS_PER_FREQUENT_CODE = 16


def write_stock_sketches(star: TableSource, path: str) -> TableStore:
    """Publish a HyperLogLog sketch of stock codes per sector and day."""
    facts = with_dimension_columns(get_dated_facts(star), star, ["sector"])
    # Codes are hashed first because the sketch would ignore an empty string.
    sketch_expr = f"hll_sketch_agg(xxhash64(stockcode), {_REGISTER_BITS}) AS stocks"
    sketches = facts.groupBy("sector", "loaddate").agg(
        *exprs("count(*) AS n_facts", sketch_expr)
    )
    store = TableStore(facts.sparkSession, path)
    store.replace(STOCK_SKETCHES, sketches)
    return store.publish()


def estimate_trailing_stock_counts(
    sketches: DataFrame, window_days: int = 30
) -> DataFrame:
    """Compute exact fact and approximate distinct stock counts per sector over a trailing window."""
    window = f"OVER (PARTITION BY sector ORDER BY loaddate RANGE {window_days - 1} PRECEDING)"
    return sketches.selectExpr(
        "sector",
        "loaddate",
        f"sum(n_facts) {window} AS n_facts",
        f"hll_sketch_estimate(hll_union_agg(stocks) {window}) AS approx_stockcodes",
    )


def estimate_measure_quantiles(
    star: TableSource, rank_error: float = 0.001
) -> DataFrame:
    """Compute approximate quantiles and the exact count, min and max of each measure per sector."""
    facts = with_dimension_columns(with_finite_measures(star[FACT]), star, ["sector"])
    probabilities = comma_join(f"{probability}D" for probability in QUANTILES.values())
    summary_structs = comma_join(
        f"""struct('{measure}' AS measure_name, count({measure}) AS n_values,
                   min({measure}) AS min_value, max({measure}) AS max_value,
                   percentile_approx({measure}, array({probabilities}), {int(1 / rank_error)}) AS cuts)"""
        for measure in MEASURE_COLUMNS
    )
    return (
        facts.groupBy("sector")
        .agg(*exprs(f"array({summary_structs}) AS summaries"))
        .selectExpr("sector", "inline(summaries)")
        .filter("n_values > 0")
        .selectExpr(
            "* EXCEPT (cuts)",
            *(f"cuts[{i}] AS {name}" for i, name in enumerate(QUANTILES)),
        )
    )


def find_frequent_codes(staged: DataFrame, k: int = 100) -> DataFrame:
    """Find heavy hitters: stock codes that account for at least 1/`k` of a month's staged rows.

    The first pass counts rows per hash slot, like a single-row count-min sketch. A frequent code
    must hash to a frequent slot, and each month has at most `k` of those. The second pass counts
    only the codes in those slots, so most rare codes are never shuffled and `approx_rows` is exact.
    """
    hashed_codes = filter_identified_rows(staged).selectExpr(
        f"{month_start(date_of('loaddatetime'))} AS month_start",
        "stockcode",
        f"pmod(xxhash64(stockcode), {k * _SLOTS_PER_FREQUENT_CODE}) AS slot",
    )
    frequent_slots = (
        hashed_codes.groupBy("month_start", "slot")
        .count()
        .selectExpr("*", "sum(count) OVER (PARTITION BY month_start) AS month_rows")
        .filter(f"count * {k} >= month_rows")
    )
    return (
        hashed_codes.join(broadcast(frequent_slots), ["month_start", "slot"])
        .groupBy("month_start", "stockcode", "month_rows")
        .agg(*exprs("count(*) AS approx_rows"))
        .filter(f"approx_rows * {k} >= month_rows")
    )

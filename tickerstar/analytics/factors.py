"""Factor backtests of whether valuation, yield or profitability predicts next-month returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, product

from tickerstar.analytics.daily import IS_PRICED, get_dated_facts
from tickerstar.etl.cleansing import with_finite_measures
from tickerstar.functions.dates import month_start
from tickerstar.functions.sql import exprs
from tickerstar.model import MEASURE_COLUMNS, TableSource
from tickerstar.operators.ranking import last_per_group, rank_values
from tickerstar.sources.scratch import materialize

FACTORS = MEASURE_COLUMNS[1:]


def compute_portfolio_returns(star: TableSource) -> DataFrame:
    """Compute one-month forward returns for quintile portfolios formed on each factor at month end.

    Tied values share a portfolio. `mean_ratio` is the mean ratio of the next month-end price to the
    current one, and `growth` compounds those means. Splits and erroneous prices are not corrected.
    """
    facts = with_finite_measures(get_dated_facts(star, IS_PRICED))
    facts = facts.selectExpr("*", f"{month_start('loaddate')} AS month_start")
    month_end_facts = last_per_group(
        facts, ["stockcode", "month_start"], ["loaddate", "id"], MEASURE_COLUMNS
    )
    monthly_window = "OVER (PARTITION BY stockcode ORDER BY month_start)"
    has_next_month = f"lead(month_start) {monthly_window} = add_months(month_start, 1)"
    ratio_expr = f"IF({has_next_month}, lead(lastprice) {monthly_window} / lastprice, NULL) AS ratio"
    constituents = materialize(
        month_end_facts.selectExpr("month_start", ratio_expr, *FACTORS)
    )
    constituents = constituents.unpivot(
        ["month_start", "ratio"], None, "measure", "value"
    ).filter("measure <> 'priceearningratio' OR value > 0")

    # Both sides of the join have one row per distinct value, so frequent values do not cause skew.
    group_keys = ["month_start", "measure"]
    value_totals = constituents.groupBy(*group_keys, "value").agg(
        *exprs(
            "count(*) AS n_stocks",
            "count(ratio) AS n_ratios",
            "sum(ratio) AS ratio_sum",
        )
    )
    portfolios = (
        value_totals.join(
            rank_values(constituents, group_keys, "value"), [*group_keys, "value"]
        )
        .groupBy(
            *group_keys, expr("CAST(1 + 5 * n_below DIV n_values AS int) AS quintile")
        )
        .agg(
            *exprs(
                "sum(n_stocks) AS n_stocks",
                "sum(n_ratios) AS n_ratios",
                "try_divide(sum(ratio_sum), sum(n_ratios)) AS mean_ratio",
            )
        )
    )
    cumulative_window = Window.partitionBy("measure", "quintile").orderBy("month_start")
    growth = product(expr("coalesce(mean_ratio, 1)")).over(cumulative_window)
    return portfolios.withColumn("growth", growth)

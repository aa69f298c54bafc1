"""Analytics reports on the stored star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerstar.analytics import companies, factors, prices, rollups, sectors, sketches
from tickerstar.model import COMPANY, STAGING
from tickerstar.sources.folder import TableFolder
from tickerstar.sources.scratch import scratch_path


def latest_company_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's latest measures and attributes, and whether it is still quoted."""
    return companies.get_latest_snapshot(TableFolder(spark, data_dir))


def listing_changes_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stocks that were listed, dropped, relisted or reclassified between snapshots."""
    return companies.detect_listing_changes(TableFolder(spark, data_dir))


def company_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one durable key to company dimension members linked by name or stock code changes."""
    return companies.resolve_company_lineages(TableFolder(spark, data_dir))


def similar_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of company dimension members whose names are likely spelling variants."""
    return companies.find_similar_names(TableFolder(spark, data_dir)[COMPANY])


def sector_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stock count, market cap, median P/E and mean dividend yield per sector and day."""
    return sectors.compute_daily_summary(TableFolder(spark, data_dir))


def clipped_sector_valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sector's daily P/E ratio after iterative outlier removal (sigma clipping)."""
    return sectors.compute_clipped_valuations(TableFolder(spark, data_dir))


def compliance_share_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stocks by Shariah status per sector and month, with the compliant market cap share."""
    return sectors.compute_compliance_shares(TableFolder(spark, data_dir))


def largest_companies_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stocks by market cap per sector and day."""
    return sectors.get_largest_companies(TableFolder(spark, data_dir))


def value_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen for stocks that beat at least half their sector on each of P/E, yield and ROE."""
    return sectors.screen_value_stocks(TableFolder(spark, data_dir))


def sector_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a market-cap-weighted price index for each sector."""
    return sectors.compute_price_index(TableFolder(spark, data_dir))


def sector_return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of daily returns for each pair of sectors."""
    return sectors.compute_return_correlations(TableFolder(spark, data_dir))


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the facts by month, quarter and year, with a grand total."""
    return rollups.build_calendar_rollup(TableFolder(spark, data_dir))


def market_sector_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily cube of stock count and market cap by market, sector and Shariah status."""
    return rollups.build_market_sector_cube(TableFolder(spark, data_dir))


def top_daily_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten gainers and top ten losers."""
    return prices.get_top_movers(TableFolder(spark, data_dir))


def price_returns_and_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns, moving averages and the 52-week range for each stock's closing prices."""
    return prices.compute_returns_and_averages(TableFolder(spark, data_dir))


def split_adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stock splits and back-adjust earlier closing prices."""
    return prices.adjust_for_splits(TableFolder(spark, data_dir))


def monthly_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly OHLC bars from each stock's closing prices."""
    return prices.compute_monthly_bars(TableFolder(spark, data_dir))


def fill_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-free price panel by forward-filling each stock's last closing price."""
    return prices.forward_fill_prices(TableFolder(spark, data_dir))


def unchanged_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of five or more consecutive closes at the same price."""
    return prices.find_unchanged_price_runs(TableFolder(spark, data_dir))


def company_risk_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's volatility, beta and maximum drawdown."""
    return prices.compute_risk_metrics(TableFolder(spark, data_dir))


def approx_distinct_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and estimate each sector's trailing 30-day distinct stock count."""
    store = sketches.write_stock_sketches(
        TableFolder(spark, data_dir), scratch_path(spark, "sketches")
    )
    return sketches.estimate_trailing_stock_counts(store[sketches.STOCK_SKETCHES])


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles of each measure per sector."""
    return sketches.estimate_measure_quantiles(TableFolder(spark, data_dir))


def frequent_stockcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock codes that account for at least 1% of a month's staged rows."""
    return sketches.find_frequent_codes(TableFolder(spark, data_dir)[STAGING])


def factor_portfolio_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute next-month returns of quintile portfolios ranked by P/E, dividend yield and ROE."""
    return factors.compute_portfolio_returns(TableFolder(spark, data_dir))

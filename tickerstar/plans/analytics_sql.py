"""The exact results of `analytics` in DuckDB SQL."""

from tickerstar.plans.shared_sql import (
    DAILY_CTES,
    NULL_PLACEHOLDERS,
    WIDE_COLUMNS,
    format_columns,
    denormalized_facts_sql,
)

_DESCRIPTIVE_COLUMNS = "companyfullname, stockshortname, marketname, shariah, sector"
_DIFFERENCES = format_columns(
    _DESCRIPTIVE_COLUMNS, "if(new.@ IS DISTINCT FROM old.@, '@', NULL)"
)

LATEST_COMPANY_SNAPSHOT = f"""
WITH {DAILY_CTES}
SELECT {WIDE_COLUMNS}, id AS fact_id, min(loaddate) OVER stock AS first_date,
       count(*) OVER stock AS n_dates, loaddate = max(loaddate) OVER () AS is_current
FROM daily WINDOW stock AS (PARTITION BY stockcode) QUALIFY loaddate = max(loaddate) OVER stock"""

LISTING_CHANGES_BY_DAY = f"""
WITH {DAILY_CTES},
snapshots AS (
    SELECT loaddate, lag(loaddate) OVER (ORDER BY loaddate) AS before FROM daily GROUP BY loaddate),
stocks AS (SELECT stockcode, min(loaddate) AS first_date FROM daily GROUP BY stockcode),
compared AS (
    SELECT k.stockcode, s.loaddate,
           [name FOR name IN [{_DIFFERENCES}] IF name IS NOT NULL] AS differing,
           CASE WHEN s.loaddate = first_date THEN 'listed'
                WHEN new.id IS NOT NULL AND old.id IS NULL THEN 'returned'
                WHEN new.id IS NULL AND old.id IS NOT NULL THEN 'dropped'
                WHEN len(differing) > 0 THEN 'changed' END AS change_type
    FROM snapshots s JOIN stocks k ON s.loaddate >= k.first_date AND s.before IS NOT NULL
    LEFT JOIN daily new ON new.stockcode = k.stockcode AND new.loaddate = s.loaddate
    LEFT JOIN daily old ON old.stockcode = k.stockcode AND old.loaddate = s.before)
SELECT stockcode, loaddate, change_type,
       if(change_type = 'changed', differing, []) AS changed_columns
FROM compared WHERE change_type IS NOT NULL"""

COMPANY_LINEAGE = f"""
WITH RECURSIVE links AS (
    SELECT a.company_key AS a, b.company_key AS b
    FROM dim_company a JOIN dim_company b USING (stockcode) WHERE stockcode NOT IN {NULL_PLACEHOLDERS}
    UNION
    SELECT a.company_key, b.company_key
    FROM dim_company a JOIN dim_company b USING (companyfullname)
    WHERE companyfullname NOT IN {NULL_PLACEHOLDERS}),
reached AS (
    SELECT company_key, company_key AS other FROM dim_company
    UNION SELECT company_key, b FROM reached JOIN links ON a = other),
members AS (
    SELECT company_key, min(other) AS lineage_key,
           (SELECT count(*) FROM fact_marketwatch f WHERE f.company_key = r.company_key) AS n_facts
    FROM reached r GROUP BY company_key)
SELECT company_key, lineage_key, count(*) OVER w AS n_members,
       (sum(n_facts) OVER w)::BIGINT AS n_lineage_facts
FROM members WINDOW w AS (PARTITION BY lineage_key)"""

# Every qualifying pair. The plan may miss one that lies close to the threshold.
ALL_SIMILAR_NAMES = f"""
WITH names AS (
    SELECT company_key,
           upper(trim(regexp_replace(companyfullname, '[^A-Za-z0-9]+', ' ', 'g'))) AS name
    FROM dim_company WHERE companyfullname NOT IN {NULL_PLACEHOLDERS}),
trigrams AS (
    SELECT *, count(*) OVER (PARTITION BY company_key) AS size
    FROM (SELECT DISTINCT company_key, unnest([name[i:i + 2] FOR i IN range(1, len(name) - 1)])
              AS trigram FROM names))
SELECT a.company_key AS company_key_a, b.company_key AS company_key_b,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM trigrams a JOIN trigrams b ON a.trigram = b.trigram AND a.company_key < b.company_key
GROUP BY a.company_key, b.company_key, a.size, b.size HAVING similarity >= 0.8"""

SECTOR_DAILY_SUMMARY = f"""
WITH {DAILY_CTES}
SELECT loaddate, sector, count(*) AS n_stocks, count(cap) AS n_caps, sum(cap)::DOUBLE AS total_cap,
       median(priceearningratio) FILTER (priceearningratio > 0) AS median_pe,
       avg(dividentyield) FILTER (dividentyield >= 0) AS mean_yield
FROM daily GROUP BY ALL"""

CLIPPED_SECTOR_VALUATIONS = f"""
WITH RECURSIVE {DAILY_CTES},
passes AS (
    SELECT loaddate, sector, count(*) AS n_values, 0 AS n_rounds, list(priceearningratio) AS kept
    FROM daily WHERE priceearningratio > 0 GROUP BY ALL
    UNION ALL
    SELECT loaddate, sector, n_values, n_rounds + 1, remaining
    FROM (SELECT *, [x FOR x IN kept IF abs(x - mean) <= 3.000000003 * deviation] AS remaining
          FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS deviation
                FROM passes WHERE list_min(kept) < list_max(kept)))
    WHERE len(remaining) < len(kept))
SELECT loaddate, sector, n_values, n_rounds, len(kept) AS n_kept, list_avg(kept) AS mean_pe,
       list_min(kept) AS min_pe, list_max(kept) AS max_pe
FROM passes QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY loaddate, sector)"""

COMPLIANCE_SHARE_BY_SECTOR = f"""
WITH {DAILY_CTES},
month_ends AS (
    SELECT *, regexp_full_match(shariah, ' *[Yy][Ee][Ss] *') AS is_yes,
           regexp_full_match(shariah, ' *[Nn][Oo] *') AS is_no
    FROM daily QUALIFY loaddate = max(loaddate) OVER (PARTITION BY stockcode, month_start))
SELECT month_start, sector, count(*) FILTER (is_yes) AS n_yes, count(*) FILTER (is_no) AS n_no,
       count(*) - n_yes - n_no AS n_other,
       coalesce(sum(cap) FILTER (is_yes), 0) / nullif(sum(cap), 0) AS yes_cap_share
FROM month_ends GROUP BY month_start, sector"""

LARGEST_COMPANIES_BY_SECTOR = f"""
WITH {DAILY_CTES}
SELECT loaddate, sector, (row_number() OVER (w ORDER BY cap DESC, stockcode))::INT AS place,
       stockcode, companyfullname, cap, cap / sum(cap) OVER w AS sector_share
FROM daily WHERE cap > 0 WINDOW w AS (PARTITION BY loaddate, sector) QUALIFY place <= 10"""

VALUE_SCREEN = f"""
WITH {DAILY_CTES}
SELECT loaddate, stockcode, sector, priceearningratio, dividentyield, returnonequity,
       count(*) OVER w AS n_peers, rank() OVER (w ORDER BY priceearningratio DESC) - 1 AS n_dearer,
       rank() OVER (w ORDER BY dividentyield) - 1 AS n_lower_yield,
       rank() OVER (w ORDER BY returnonequity) - 1 AS n_lower_roe
FROM daily WHERE priceearningratio > 0 AND dividentyield IS NOT NULL AND returnonequity IS NOT NULL
WINDOW w AS (PARTITION BY loaddate, sector)
QUALIFY least(n_dearer, n_lower_yield, n_lower_roe) >= n_peers / 2"""

SECTOR_PRICE_INDEX = f"""
WITH {DAILY_CTES}
SELECT *, 100 * product(day_factor) OVER (PARTITION BY sector ORDER BY loaddate) AS index_level
FROM (SELECT sector, loaddate, count(*) AS n_stocks,
             sum(previous_cap * ratio) / sum(previous_cap) AS day_factor
      FROM closes WHERE previous_cap > 0 GROUP BY ALL)"""

SECTOR_RETURN_CORRELATIONS = f"""
WITH {DAILY_CTES},
days AS (
    SELECT sector, loaddate, avg(ln(ratio)) AS r FROM closes WHERE ratio IS NOT NULL GROUP BY ALL)
SELECT a.sector AS sector_a, b.sector AS sector_b, count(*) AS n_dates,
       if(count(DISTINCT a.r) > 1 AND count(DISTINCT b.r) > 1, corr(a.r, b.r), NULL) AS correlation
FROM days a JOIN days b ON a.loaddate = b.loaddate AND a.sector < b.sector
GROUP BY ALL HAVING n_dates >= 3"""

CALENDAR_ROLLUP = f"""
SELECT CASE grouping(year, quarter, month) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter'
            WHEN 3 THEN 'year' ELSE 'all' END AS grain,
       year, quarter, month, count(*) AS n_facts, count(DISTINCT stockcode) AS n_stockcodes,
       count(DISTINCT loaddate) AS n_dates, min(price) AS min_price, max(price) AS max_price,
       avg(price) AS mean_price
FROM (SELECT *, if(lastprice > 0, lastprice, NULL) AS price FROM {denormalized_facts_sql()})
GROUP BY ROLLUP (year, quarter, month) HAVING count(*) > 0"""

MARKET_SECTOR_CUBE = f"""
WITH {DAILY_CTES}
SELECT loaddate, grouping(marketname, sector, shariah)::INT AS rolled_up, marketname, sector,
       shariah, count(*) AS n_stocks, sum(cap)::DOUBLE AS total_cap
FROM daily GROUP BY loaddate, CUBE (marketname, sector, shariah)"""

TOP_DAILY_MOVERS = f"""
WITH {DAILY_CTES}
SELECT loaddate, if(ratio > 1, 'up', 'down') AS direction,
       if(ratio > 1, row_number() OVER (w ORDER BY ratio DESC, stockcode),
                     row_number() OVER (w ORDER BY ratio, stockcode))::INT AS place,
       stockcode, close_price, previous_close, ratio, count(*) OVER w AS n_movers
FROM closes WHERE ratio <> 1 WINDOW w AS (PARTITION BY loaddate, ratio > 1) QUALIFY place <= 10"""

PRICE_RETURNS_AND_AVERAGES = f"""
WITH {DAILY_CTES}
SELECT stockcode, loaddate, close_price, ratio,
       if(close_no >= 20, avg(close_price) OVER (w ROWS 19 PRECEDING), NULL) AS mean_20,
       list_reduce(list(close_price) OVER w, lambda s, x: (2 * x + 19 * s) / 21) AS smoothed,
       max(close_price) OVER (w RANGE INTERVAL 363 DAY PRECEDING) AS high_52w,
       min(close_price) OVER (w RANGE INTERVAL 363 DAY PRECEDING) AS low_52w
FROM closes WINDOW w AS (PARTITION BY stockcode ORDER BY loaddate)"""

MONTHLY_PRICE_BARS = f"""
WITH {DAILY_CTES},
bars AS (
    SELECT stockcode, month_start, first(close_price ORDER BY loaddate) AS open_price,
           max(close_price) AS high_price, min(close_price) AS low_price,
           last(close_price ORDER BY loaddate) AS close_price, count(*) AS n_closes
    FROM closes GROUP BY ALL)
SELECT bars.*, bars.close_price / before.close_price AS month_ratio
FROM bars LEFT JOIN bars before
  ON before.stockcode = bars.stockcode
 AND before.month_start + INTERVAL 1 MONTH = bars.month_start"""

FILL_PRICE_GAPS = f"""
WITH {DAILY_CTES},
panel AS (
    SELECT stockcode, loaddate
    FROM (SELECT stockcode, min(loaddate) AS low, max(loaddate) AS high FROM closes GROUP BY ALL)
    JOIN (SELECT DISTINCT loaddate FROM dim_date) ON loaddate BETWEEN low AND high)
SELECT p.*, close_price AS price, c.loaddate AS price_date, c.loaddate < p.loaddate AS is_filled
FROM panel p ASOF JOIN closes c ON p.stockcode = c.stockcode AND p.loaddate >= c.loaddate"""

UNCHANGED_PRICE_RUNS = f"""
WITH {DAILY_CTES}
SELECT stockcode, min(loaddate) AS first_date, max(loaddate) AS last_date, close_price AS price,
       count(*) AS n_closes, bool_or(is_last) AS is_ongoing
FROM (SELECT *, loaddate = max(loaddate) OVER (PARTITION BY stockcode) AS is_last,
             close_no - row_number() OVER (PARTITION BY stockcode, close_price ORDER BY loaddate)
                 AS island
      FROM closes)
GROUP BY stockcode, close_price, island HAVING n_closes >= 5"""

COMPANY_RISK_FIGURES = f"""
WITH {DAILY_CTES}
SELECT stockcode, count(r) AS n_returns, stddev_samp(r) AS volatility,
       if(count(DISTINCT market) FILTER (r IS NOT NULL) > 1, regr_slope(r, market), NULL) AS beta,
       max(1 - close_price / peak) AS max_drawdown
FROM (SELECT *, ln(ratio) AS r, avg(ln(ratio)) OVER (PARTITION BY loaddate) AS market,
             max(close_price) OVER (PARTITION BY stockcode ORDER BY loaddate) AS peak
      FROM closes)
GROUP BY stockcode"""

FREQUENT_STOCKCODES = """
SELECT month_start, stockcode,
       (sum(count(*)) OVER (PARTITION BY month_start))::BIGINT AS month_rows,
       count(*) AS approx_rows
FROM (SELECT date_trunc('month', loaddatetime)::DATE AS month_start, stockcode FROM staged_listings)
WHERE stockcode IS NOT NULL AND month_start IS NOT NULL
GROUP BY month_start, stockcode QUALIFY 100 * approx_rows >= month_rows"""

# The true numbers that `approx_distinct_companies` estimates.
EXACT_TRAILING_STOCK_COUNTS = f"""
WITH {DAILY_CTES}
SELECT d.sector, d.loaddate, count(*) AS n_facts, count(DISTINCT stockcode) AS n_stockcodes
FROM (SELECT DISTINCT sector, loaddate FROM dated) d
JOIN dated f
  ON f.sector IS NOT DISTINCT FROM d.sector AND f.loaddate BETWEEN d.loaddate - 29 AND d.loaddate
GROUP BY ALL"""

SPLIT_ADJUSTED_CLOSES = f"""
WITH {DAILY_CTES},
shares AS (
    SELECT id, stockcode, loaddate, cap / lastprice / lag(cap / lastprice) OVER w AS growth,
           cap / lag(cap) OVER w AS value_growth, greatest(growth, 1 / growth) AS size
    FROM last_priced WHERE cap > 0 WINDOW w AS (PARTITION BY stockcode ORDER BY loaddate)),
steps AS (
    SELECT *, lag(size) OVER w AS size_before, lead(size) OVER w AS size_after
    FROM shares WINDOW w AS (PARTITION BY stockcode ORDER BY loaddate)),
splits AS (
    SELECT id, ratio, if(growth > 1, ratio, 1 / ratio) AS factor,
           size_before IS NOT NULL AND size_after IS NOT NULL AS is_confirmed
    FROM (SELECT *, unnest([greatest(round(size), 2), 5 / 4, 4 / 3, 3 / 2, 5 / 3, 5 / 2]) AS ratio
          FROM steps)
    WHERE abs(ln(size / ratio)) < 0.05 AND 2 * abs(ln(value_growth)) < ln(size)
        AND ln(coalesce(size_before, 1)) < 0.05 AND ln(coalesce(size_after, 1)) < 0.05
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY abs(ln(size / ratio))) = 1)
SELECT stockcode, loaddate, lastprice AS close_price, coalesce(factor, 1) AS split_factor,
       lastprice / coalesce(product(if(is_confirmed OR ratio <> 10, factor, 1)) OVER (
           PARTITION BY stockcode ORDER BY loaddate
           ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1) AS adjusted_close,
       is_confirmed
FROM last_priced LEFT JOIN splits USING (id)"""

FACTOR_PORTFOLIO_RETURNS = f"""
WITH {DAILY_CTES},
month_ends AS (
    FROM last_priced QUALIFY loaddate = max(loaddate) OVER (PARTITION BY stockcode, month_start)),
followed AS (
    SELECT e.*, n.lastprice / e.lastprice AS ratio
    FROM month_ends e LEFT JOIN month_ends n
    ON n.stockcode = e.stockcode AND n.month_start = e.month_start + INTERVAL 1 MONTH),
members AS (
    SELECT month_start, measure, ratio,
           (1 + 5 * (rank() OVER (w ORDER BY value) - 1) // count(*) OVER w)::INT AS quintile
    FROM followed
    UNPIVOT (value FOR measure IN (priceearningratio, dividentyield, returnonequity))
    WHERE measure <> 'priceearningratio' OR value > 0
    WINDOW w AS (PARTITION BY month_start, measure))
SELECT month_start, measure, quintile, count(*) AS n_stocks, count(ratio) AS n_ratios,
       avg(ratio) AS mean_ratio,
       product(coalesce(avg(ratio), 1))
           OVER (PARTITION BY measure, quintile ORDER BY month_start) AS growth
FROM members GROUP BY month_start, measure, quintile"""

WITH weighted AS (
    SELECT gics_sector, process_date, r, market_cap::DOUBLE AS weight
    FROM log_returns JOIN companies USING (ticker) JOIN typed_stats USING (ticker)
    WHERE gics_sector IS NOT NULL AND market_cap > 0 AND create_date < process_date::VARCHAR
    QUALIFY row_number() OVER (PARTITION BY ticker, process_date ORDER BY create_date DESC, market_cap DESC) = 1
)
SELECT *, 100 * product(growth) OVER (PARTITION BY gics_sector ORDER BY process_date) AS index_level
FROM (
    SELECT gics_sector, process_date, count(*) AS n_tickers, sum(weight * exp(r)) / sum(weight) AS growth
    FROM weighted GROUP BY ALL
)

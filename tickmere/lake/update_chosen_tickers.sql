WITH routine AS (
    SELECT run_id, place FROM runs WHERE NOT start_over
), wanted AS (
    SELECT DISTINCT unnest(tickers) AS ticker FROM ticker_requests
), lake AS (
    SELECT ticker, 'stats' AS kind FROM ticker_stats
    UNION ALL SELECT ticker, 'stats' FROM first_valuations JOIN routine USING (run_id) JOIN wanted USING (ticker)
    UNION ALL SELECT ticker, 'prices' FROM stock_prices
    UNION ALL SELECT ticker, 'prices' FROM collected_bars JOIN routine USING (run_id) JOIN wanted USING (ticker)
    UNION ALL SELECT symbol, 'summary' FROM member_rows WHERE run_id = (SELECT arg_max(run_id, place) FROM routine)
    UNION ALL SELECT symbol, 'summary' FROM ticker_summary WHERE NOT EXISTS (FROM routine)
    UNION ALL SELECT ticker, 'chosen' FROM wanted
)
SELECT ticker, bool_or(kind = 'chosen') AS chosen, count(*) FILTER (kind = 'stats') AS stats_rows,
       count(*) FILTER (kind = 'prices') AS price_rows, count(*) FILTER (kind = 'summary') AS summary_rows
FROM lake WHERE ticker IS NOT NULL
GROUP BY ticker

WITH routine AS (
    SELECT run_id, place FROM runs WHERE NOT start_over
), lake AS (
    SELECT ticker, 'stats' AS kind, NULL::DATE AS day FROM ticker_stats
    UNION ALL SELECT ticker, 'stats', NULL FROM first_valuations JOIN routine USING (run_id)
    UNION ALL SELECT ticker, 'prices', if(regexp_full_match(process_date, '\d{4}-\d\d-\d\d'), try_cast(process_date AS DATE), NULL)
              FROM stock_prices
    UNION ALL SELECT ticker, 'prices', bar_date FROM collected_bars JOIN routine USING (run_id)
    UNION ALL SELECT symbol, 'summary', NULL FROM member_rows WHERE run_id = (SELECT arg_max(run_id, place) FROM routine)
    UNION ALL SELECT symbol, 'summary', NULL FROM ticker_summary WHERE NOT EXISTS (FROM routine)
)
SELECT ticker, count(*) FILTER (kind = 'stats') AS stats_rows, count(*) FILTER (kind = 'prices') AS price_rows,
       count(*) FILTER (kind = 'summary') AS summary_rows, max(day) AS last_price_date
FROM lake WHERE ticker IS NOT NULL
GROUP BY ticker

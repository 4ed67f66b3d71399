WITH tickers AS (
    SELECT symbol AS name FROM ticker_summary UNION SELECT ticker FROM ticker_stats UNION SELECT ticker FROM stock_prices
), covered AS (
    SELECT name AS ticker,
           (SELECT count(*) FROM ticker_summary WHERE symbol = name) AS summary_rows,
           (SELECT count(*) FROM ticker_stats AS s WHERE s.ticker = name) AS stats_rows,
           (SELECT count(*) FROM stock_prices AS p WHERE p.ticker = name) AS price_rows,
           (SELECT max(process_date) FROM dated_rows AS p WHERE p.ticker = name) AS last_price_date,
           (SELECT max(try_cast(create_date[:10] AS DATE)) FROM ticker_stats AS s
            WHERE s.ticker = name AND regexp_matches(create_date, '^\d{4}-\d\d-\d\d')) AS last_stats_date
    FROM tickers WHERE name IS NOT NULL
)
SELECT *, (max(last_price_date) OVER () - last_price_date)::INT AS price_lag_days,
       (max(last_stats_date) OVER () - last_stats_date)::INT AS stats_lag_days,
       (SELECT min(symbol) FROM ticker_summary
        WHERE summary_rows = 0
          AND replace(upper(trim(symbol, ' ')), '-', '.') = replace(upper(trim(ticker, ' ')), '-', '.')) AS likely_symbol
FROM covered

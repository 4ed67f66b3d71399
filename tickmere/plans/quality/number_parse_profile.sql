WITH names AS (
    SELECT 'stock_prices' AS table_name, unnest(['open', 'high', 'low', 'close', 'adjclose', 'volume']) AS column_name
    UNION ALL SELECT 'ticker_stats', name FROM metric_columns
), cells AS (
    FROM (SELECT * EXCLUDE (process_date, ticker, create_date) FROM stock_prices)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (*))
    UNION ALL
    FROM (SELECT * EXCLUDE (process_date, ticker, create_date) FROM ticker_stats)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (*))
), numbers AS (
    SELECT *, try(CASE
        WHEN column_name NOT IN ('market_cap_intraday_5', 'enterprise_value_3') THEN try_cast(text AS DECIMAL(38, 8))
        WHEN contains(text, 'B') THEN try_cast(replace(text, 'B', '') AS DECIMAL(38, 8)) * 1000000000
        WHEN contains(text, 'T') THEN try_cast(replace(text, 'T', '') AS DECIMAL(38, 8)) * 1000000000000 END) AS number
    FROM cells
)
SELECT table_name, names.column_name, count(numbers.column_name) - count(text) AS n_null, count(number) AS n_parsed,
       count(text) - count(number) AS n_failed, min(number) AS least_value, max(number) AS greatest_value,
       (SELECT text FROM numbers AS failed
        WHERE failed.column_name = names.column_name AND number IS NULL AND text IS NOT NULL
        GROUP BY text ORDER BY count(*) DESC, text LIMIT 1) AS top_failed_text
FROM names LEFT JOIN numbers ON numbers.column_name = names.column_name
GROUP BY table_name, names.column_name

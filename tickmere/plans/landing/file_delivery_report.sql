WITH feeds(folder, table_name, n_fields) AS (
    VALUES ('stat', 'ticker_stats', 12), ('stock_prices', 'stock_prices', 9), ('tickers_summary', 'ticker_summary', 10)
), tallies AS (
    SELECT delivery_id, count(*) AS n_lines, count(*) FILTER (len(fields) = n_fields AND NOT unclosed) AS n_fitting
    FROM delivered_lines JOIN feeds USING (folder) GROUP BY delivery_id
)
SELECT delivery.delivery_id, file_path, delivery.arrived_at, table_name,
       CASE WHEN table_name IS NULL THEN 'stray'
            WHEN delivery.delivery_id = first_files.delivery_id THEN 'first'
            WHEN delivery.file_text = first_files.file_text THEN 'repeated'
            ELSE 'changed' END AS status,
       coalesce(tallies.n_fitting, 0) AS n_fitting, coalesce(n_lines - tallies.n_fitting, 0) AS n_rejected
FROM landed_files AS delivery JOIN first_files USING (file_path)
LEFT JOIN feeds ON starts_with(file_path, folder || '/')
LEFT JOIN tallies ON tallies.delivery_id = delivery.delivery_id

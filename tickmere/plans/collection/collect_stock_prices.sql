SELECT run_id, bar_date AS process_date, nullif(COLUMNS('^(open|high|low|close|adjclose)$'), 'NaN'::DOUBLE), volume,
       ticker, coalesce(price_interval, '1mo') AS price_interval, fetched_at AS create_date
FROM collected_bars

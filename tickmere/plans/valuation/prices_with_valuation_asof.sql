WITH snapshots AS (
    SELECT *, try_cast(create_date[:10] AS DATE) AS stats_date FROM typed_stats
    WHERE regexp_matches(create_date, '^\d{4}-\d\d-\d\d')
)
SELECT closes.ticker, process_date, adjclose, stats_date, (process_date - stats_date)::INT AS age_days, market_cap,
       trailing_p_over_e
FROM closes LEFT JOIN snapshots ON snapshots.ticker = closes.ticker AND stats_date <= process_date
QUALIFY row_number() OVER (PARTITION BY closes.ticker, process_date ORDER BY age) = 1

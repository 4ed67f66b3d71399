WITH calendar AS (
    SELECT DISTINCT try_cast(process_date AS DATE) AS day FROM stock_prices
    WHERE regexp_full_match(process_date, '\d{4}-\d\d-\d\d')
), wanted AS (
    SELECT ticker, day
    FROM (SELECT ticker, min(process_date) AS first_day, max(process_date) AS last_day FROM closes GROUP BY ticker)
    JOIN calendar ON day BETWEEN first_day AND last_day
)
SELECT wanted.ticker, day AS process_date, adjclose, closes.process_date AS source_date, source_date != day AS is_filled
FROM wanted ASOF JOIN closes ON closes.ticker = wanted.ticker AND day >= closes.process_date

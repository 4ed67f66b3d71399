WITH entries AS (
    SELECT request_id, unnest(tickers) AS entry FROM ticker_requests WHERE tickers IS NOT NULL
    UNION ALL
    SELECT request_id, symbol FROM ticker_requests, ticker_summary WHERE tickers IS NULL AND ticker = 'default'
    UNION ALL
    SELECT request_id, ticker FROM ticker_requests WHERE tickers IS NULL AND ticker IS DISTINCT FROM 'default'
)
SELECT request_id, entry AS ticker, count(*) AS n_times, EXISTS (FROM ticker_summary WHERE symbol = entry) AS in_universe
FROM entries
GROUP BY request_id, entry

WITH asked AS (
    SELECT request_id,
           unnest(list_distinct(CASE WHEN tickers IS NOT NULL THEN tickers
                                     WHEN ticker = 'default' THEN (SELECT list(symbol) FROM ticker_summary)
                                     ELSE [ticker] END)) AS ticker,
           MAP {'1d': 'day', '1wk': 'week', '1mo': 'month'}[coalesce(price_interval, '1d')] AS unit,
           [CASE WHEN text IS NULL THEN requested_at::DATE
                 WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4}') THEN try_strptime(text, '%m/%d/%Y')::DATE END
            FOR text IN [start_date, end_date]] AS days
    FROM ticker_requests
)
SELECT request_id, ticker, date_trunc(unit, process_date)::DATE AS period_start,
       first(open ORDER BY process_date) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY process_date) FILTER (close IS NOT NULL) AS close,
       last(adjclose ORDER BY process_date) FILTER (adjclose IS NOT NULL) AS adjclose,
       sum(volume) AS volume, count(*) AS n_bars
FROM asked JOIN bars USING (ticker)
WHERE unit IS NOT NULL AND process_date BETWEEN days[1] AND days[2]
GROUP BY 1, 2, 3

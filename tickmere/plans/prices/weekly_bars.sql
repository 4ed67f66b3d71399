SELECT ticker, date_trunc('week', process_date)::DATE AS week_start,
       first(open ORDER BY process_date) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY process_date) FILTER (close IS NOT NULL) AS close,
       last(adjclose ORDER BY process_date) FILTER (adjclose IS NOT NULL) AS adjclose,
       sum(volume) AS volume, count(*) AS n_bars, min(process_date) AS first_date, max(process_date) AS last_date
FROM bars
GROUP BY 1, 2

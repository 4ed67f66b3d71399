SELECT ticker, process_date AS period_start, open, high, low, close, adjclose, volume, 1::BIGINT AS n_bars,
       adjclose::DOUBLE / nullif(lag(adjclose::DOUBLE) OVER history, 0) AS adjclose_growth
FROM bars
WINDOW history AS (PARTITION BY ticker ORDER BY process_date)

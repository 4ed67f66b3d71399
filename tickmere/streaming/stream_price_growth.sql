SELECT ticker, process_date, adjclose, lag(process_date) OVER days AS previous_date,
       adjclose::DOUBLE / nullif(lag(adjclose) OVER days, 0)::DOUBLE AS adjclose_growth
FROM bars
WINDOW days AS (PARTITION BY ticker ORDER BY process_date)

WITH months AS (
    SELECT ticker, date_trunc('month', process_date)::DATE AS month_start,
           first(open ORDER BY process_date) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
           last(close ORDER BY process_date) FILTER (close IS NOT NULL) AS close,
           last(adjclose ORDER BY process_date) FILTER (adjclose IS NOT NULL) AS adjclose,
           sum(volume) AS volume, count(*) AS n_bars
    FROM bars WHERE process_date BETWEEN DATE '2019-01-01' AND DATE '2021-02-28'
    GROUP BY 1, 2
)
SELECT *, adjclose::DOUBLE / nullif(lag(adjclose) OVER (PARTITION BY ticker ORDER BY month_start), 0)::DOUBLE AS adjclose_growth
FROM months

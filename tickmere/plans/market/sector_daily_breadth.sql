SELECT *, sum(n_up - n_down) OVER (PARTITION BY gics_sector ORDER BY process_date)::BIGINT AS advance_line
FROM (
    SELECT gics_sector, process_date, count(*) FILTER (r > 0) AS n_up, count(*) FILTER (r < 0) AS n_down,
           count(*) FILTER (r = 0) AS n_flat, avg(exp(r)) AS mean_growth, median(exp(r)) AS median_growth
    FROM log_returns LEFT JOIN companies USING (ticker) GROUP BY ALL
)

WITH wealth AS (
    SELECT *, product(exp(r)) OVER (PARTITION BY ticker ORDER BY process_date) AS worth FROM log_returns
), peaks AS (
    SELECT *, greatest(1, max(worth) OVER (PARTITION BY ticker ORDER BY process_date)) AS peak FROM wealth
)
SELECT ticker, count(*) AS n_returns, min(process_date) AS first_date, max(process_date) AS last_date,
       arg_max(worth, process_date) AS total_growth, min(worth / peak) AS worst_peak_ratio,
       stddev_samp(r) * sqrt(252) AS volatility
FROM peaks
GROUP BY ticker

SELECT ticker, process_date, adjclose,
       if(count(*) OVER last_20 = 20, avg(price) OVER last_20, NULL) AS mean_20,
       if(count(*) OVER last_50 = 50, avg(price) OVER last_50, NULL) AS mean_50,
       if(count(*) OVER last_20 = 20, stddev_samp(price) OVER last_20, NULL) AS spread_20,
       max(adjclose) OVER past_year AS year_high, min(adjclose) OVER past_year AS year_low,
       coalesce(adjclose > max(adjclose) OVER earlier, false) AS new_high
FROM closes
WINDOW days AS (PARTITION BY ticker ORDER BY process_date),
       last_20 AS (days ROWS 19 PRECEDING), last_50 AS (days ROWS 49 PRECEDING),
       past_year AS (days RANGE INTERVAL 364 DAYS PRECEDING),
       earlier AS (days RANGE BETWEEN INTERVAL 364 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)

SELECT ticker, adjclose, min(process_date) AS first_date, max(process_date) AS last_date, count(*) AS n_closes
FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY process_date)
              - row_number() OVER (PARTITION BY ticker, adjclose ORDER BY process_date) AS stretch
    FROM closes
)
GROUP BY ticker, adjclose, stretch HAVING n_closes >= 3

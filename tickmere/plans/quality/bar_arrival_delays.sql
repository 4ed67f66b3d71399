SELECT process_date, count(*) AS n_bars, count(*) FILTER (delay <= 0) AS n_same_day,
       count(*) FILTER (delay BETWEEN 1 AND 7) AS n_within_week, count(*) FILTER (delay > 7) AS n_later,
       count(*) - count(delay) AS n_unknown, max(delay)::INT AS longest_delay_days
FROM (
    SELECT process_date, min(try_cast(regexp_extract(create_date, '^\d{4}-\d\d-\d\d') AS DATE)) - process_date AS delay
    FROM dated_rows GROUP BY ticker, process_date
)
GROUP BY process_date

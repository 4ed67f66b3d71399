WITH answers AS (
    SELECT 'stats' AS feed, fetched_at, error_text FROM valuation_responses
    UNION ALL SELECT 'prices', fetched_at, error_text FROM price_responses
)
SELECT feed, span_start, span_start + INTERVAL 10 MINUTES AS span_end, count(*) AS n_answers,
       count(error_text) AS n_errors, n_errors / n_answers AS error_rate, n_answers >= 5 AND error_rate > 0.5 AS alert
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTES, fetched_at) - to_minutes(unnest([0, 5])) AS span_start FROM answers)
GROUP BY feed, span_start

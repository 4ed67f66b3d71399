WITH answers AS (
    SELECT run_id, feed, ticker, attempt, error_text FROM (
        SELECT *, 'stats' AS feed FROM valuation_responses
        UNION ALL BY NAME SELECT *, 'prices' AS feed FROM price_responses
        UNION ALL BY NAME SELECT * EXCLUDE (line_items) FROM statement_responses
    ) WHERE attempt <= 4
), errors AS (
    SELECT run_id, feed, split_part(error_text, chr(10), 1) AS top_error, count(*) AS n
    FROM answers WHERE error_text IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY run_id, feed ORDER BY n DESC, top_error) = 1
)
SELECT run_id, feed, count(*) AS n_answers, count(DISTINCT ticker) AS n_tickers,
       count(DISTINCT ticker) FILTER (error_text IS NULL AND attempt = 1) AS n_first_try,
       count(DISTINCT ticker) FILTER (error_text IS NULL) - n_first_try AS n_retried,
       n_tickers - n_first_try - n_retried AS n_failed, top_error, coalesce(n, 0) AS n_top_error
FROM answers LEFT JOIN errors USING (run_id, feed)
GROUP BY run_id, feed, top_error, n

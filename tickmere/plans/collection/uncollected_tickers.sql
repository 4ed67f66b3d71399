WITH answers AS (
    SELECT 'stats' AS feed, run_id, ticker, attempt, response_id, error_text FROM valuation_responses WHERE attempt <= 4
    UNION ALL
    SELECT 'prices', run_id, ticker, attempt, response_id, error_text FROM price_responses WHERE attempt <= 4
), missing AS (
    (SELECT run_id, 'stats' AS feed, ticker FROM update_runs, companies
     EXCEPT SELECT run_id, 'stats', ticker FROM first_valuations)
    UNION ALL
    (SELECT run_id, 'prices', ticker FROM update_runs, companies
     EXCEPT SELECT run_id, 'prices', ticker FROM first_prices)
)
SELECT run_id, feed, ticker, count(response_id) AS n_answers,
       last(coalesce(error_text, 'unusable answer') ORDER BY attempt, response_id)
           FILTER (response_id IS NOT NULL) AS last_error
FROM missing LEFT JOIN answers USING (run_id, feed, ticker)
GROUP BY ALL

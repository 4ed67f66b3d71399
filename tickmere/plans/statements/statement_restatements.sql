SELECT ticker, feed, period, item_name, first(amount ORDER BY fetched_at, response_id) AS first_amount,
       last(amount ORDER BY fetched_at, response_id) AS last_amount, last_amount - first_amount AS difference,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(*) AS n_answers
FROM reported_figures
GROUP BY ticker, feed, period, item_name HAVING first_amount != last_amount

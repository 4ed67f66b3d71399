SELECT run_id, metric, name AS table_column, count(*) AS n_lines, count(DISTINCT ticker) AS n_tickers,
       if(name IS NULL, NULL, count(*) FILTER (line_no != place)) AS n_misplaced,
       min(line_no)::INT AS least_position, max(line_no)::INT AS greatest_position
FROM valuation_lines LEFT JOIN metric_columns ON spelling = lower(replace(metric, '_', ''))
GROUP BY run_id, metric, name

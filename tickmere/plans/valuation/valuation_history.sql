WITH cells AS (
    SELECT answer.run_id, answer.ticker, line_no::INT AS line_no, period_no::INT AS period_no, period, metric,
           cells[period_no] AS cell, trim(cell, ' ') AS text,
           MAP {'k': 1000, 'M': 1000000, 'B': 1000000000, 'T': 1000000000000}[text[-1]] AS factor
    FROM first_valuations AS answer JOIN valuation_lines USING (response_id),
         unnest(periods) WITH ORDINALITY AS t(period, period_no)
)
SELECT * EXCLUDE (text, factor),
       try(try_cast(if(factor IS NULL, text, text[:-2]) AS DECIMAL(38, 8)) * coalesce(factor, 1)) AS amount
FROM cells

SELECT run_id, ticker, period,
       max(amount) FILTER (item_name = 'total_revenue') AS total_revenue,
       max(amount) FILTER (item_name = 'cost_of_revenue') AS cost_of_revenue,
       max(amount) FILTER (item_name = 'gross_profit') AS gross_profit,
       max(amount) FILTER (item_name = 'operating_income') AS operating_income,
       max(amount) FILTER (item_name = 'interest_expense') AS interest_expense,
       max(amount) FILTER (item_name = 'income_tax') AS income_tax,
       max(amount) FILTER (item_name = 'net_income') AS net_income,
       count(item_name) FILTER (item_name NOT IN (
           'total_revenue', 'cost_of_revenue', 'gross_profit', 'operating_income', 'interest_expense', 'income_tax',
           'net_income'
       ))::INT AS other_items,
       fetched_at AS create_date
FROM statement_cells WHERE feed = 'income_statement'
GROUP BY ALL

SELECT run_id, ticker, period,
       max(amount) FILTER (item_name = 'net_income') AS net_income,
       max(amount) FILTER (item_name = 'depreciation') AS depreciation,
       max(amount) FILTER (item_name = 'operating_cash_flow') AS operating_cash_flow,
       max(amount) FILTER (item_name = 'capital_expenditure') AS capital_expenditure,
       max(amount) FILTER (item_name = 'dividends_paid') AS dividends_paid,
       max(amount) FILTER (item_name = 'financing_cash_flow') AS financing_cash_flow,
       max(amount) FILTER (item_name = 'change_in_cash') AS change_in_cash,
       count(item_name) FILTER (item_name NOT IN (
           'net_income', 'depreciation', 'operating_cash_flow', 'capital_expenditure', 'dividends_paid',
           'financing_cash_flow', 'change_in_cash'
       ))::INT AS other_items,
       fetched_at AS create_date
FROM statement_cells WHERE feed = 'cash_flow'
GROUP BY ALL

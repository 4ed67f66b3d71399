SELECT run_id, ticker, period,
       max(amount) FILTER (item_name = 'total_assets') AS total_assets,
       max(amount) FILTER (item_name = 'total_liabilities') AS total_liabilities,
       max(amount) FILTER (item_name = 'total_equity') AS total_equity,
       max(amount) FILTER (item_name = 'cash') AS cash,
       max(amount) FILTER (item_name = 'current_assets') AS current_assets,
       max(amount) FILTER (item_name = 'current_liabilities') AS current_liabilities,
       max(amount) FILTER (item_name = 'long_term_debt') AS long_term_debt,
       max(amount) FILTER (item_name = 'inventory') AS inventory,
       count(item_name) FILTER (item_name NOT IN (
           'total_assets', 'total_liabilities', 'total_equity', 'cash', 'current_assets', 'current_liabilities',
           'long_term_debt', 'inventory'
       ))::INT AS other_items,
       fetched_at AS create_date
FROM statement_cells WHERE feed = 'balance_sheet'
GROUP BY ALL

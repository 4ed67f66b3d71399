SELECT ticker, feed, period,
       max(amount) FILTER (item_name = 'total_assets') AS total_assets,
       max(amount) FILTER (item_name = 'total_liabilities') AS total_liabilities,
       max(amount) FILTER (item_name = 'total_equity') AS total_equity,
       max(amount) FILTER (item_name = 'cash') AS cash,
       max(amount) FILTER (item_name = 'total_revenue') AS total_revenue,
       max(amount) FILTER (item_name = 'gross_profit') AS gross_profit,
       max(amount) FILTER (item_name = 'net_income') AS net_income,
       max(amount) FILTER (item_name = 'operating_cash_flow') AS operating_cash_flow,
       max(amount) FILTER (item_name = 'capital_expenditure') AS capital_expenditure,
       count(*) AS n_items
FROM (FROM figures QUALIFY period = max(period) OVER (PARTITION BY ticker, feed))
GROUP BY ticker, feed, period

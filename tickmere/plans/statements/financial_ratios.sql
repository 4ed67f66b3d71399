SELECT ticker, period, gics_sector,
       f['income_statement.net_income'] / nullif(greatest(f['income_statement.total_revenue'], 0), 0) AS net_margin,
       f['income_statement.net_income'] / nullif(greatest(f['balance_sheet.total_equity'], 0), 0) AS return_on_equity,
       f['balance_sheet.total_liabilities'] / nullif(greatest(f['balance_sheet.total_equity'], 0), 0) AS debt_to_equity,
       f['balance_sheet.current_assets'] / nullif(greatest(f['balance_sheet.current_liabilities'], 0), 0) AS current_ratio,
       f['cash_flow.operating_cash_flow'] + f['cash_flow.capital_expenditure'] AS free_cash_flow
FROM period_figures LEFT JOIN companies USING (ticker)

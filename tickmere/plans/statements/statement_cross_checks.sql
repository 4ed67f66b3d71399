SELECT ticker, period,
       f['balance_sheet.total_assets'] - f['balance_sheet.total_liabilities']
           - f['balance_sheet.total_equity'] AS balance_gap,
       f['income_statement.total_revenue'] - f['income_statement.cost_of_revenue']
           - f['income_statement.gross_profit'] AS gross_gap,
       f['income_statement.net_income'] - f['cash_flow.net_income'] AS income_gap,
       n_feeds,
       CASE WHEN abs(balance_gap) >= 1 OR abs(gross_gap) >= 1 OR abs(income_gap) >= 1 THEN 'broken'
            WHEN balance_gap IS NULL OR gross_gap IS NULL OR income_gap IS NULL THEN 'incomplete'
            ELSE 'ok' END AS status
FROM period_figures

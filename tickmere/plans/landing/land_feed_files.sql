WITH feeds(folder, batch, names) AS (VALUES
    ('stat', 'stats TIME .csv', [
        'process_date', 'market_cap_intraday_5', 'enterprise_value_3', 'trailing_p_over_e', 'forward_p_over_e_1',
        'peg_ratio_5_yr_expected_1', 'price_over_sales_ttm', 'price_over_book_mrq', 'enterprise_value_over_revenue_3',
        'enterprise_value_over_ebitda_6', 'ticker', 'create_date']),
    ('stock_prices', 'stock_prices TIME.csv', [
        'process_date', 'open', 'high', 'low', 'close', 'adjclose', 'volume', 'ticker', 'create_date']),
    ('tickers_summary', 'tickers_summary TIME.csv', [
        'process_date', 'symbol', 'security', 'sec_filings', 'gics_sector', 'gics_sub_industry',
        'headquarters_location', 'date_first_added', 'cik', 'founded'])
), records AS (
    SELECT 'stat' AS folder, list_value(*COLUMNS(*)) AS fields FROM ticker_stats
    UNION ALL SELECT 'stock_prices', list_value(*COLUMNS(*)) FROM stock_prices
    UNION ALL SELECT 'tickers_summary', list_value(*COLUMNS(*)) FROM ticker_summary
)
SELECT folder,
       replace(batch, 'TIME', (SELECT strftime(max(started_at), '%Y-%m-%d  %H %M %S') FROM update_runs)) AS batch_name,
       column_name, place::INT AS position, count(fields) AS n_rows, count(nullif(fields[place], '')) AS n_filled,
       count(DISTINCT nullif(fields[place], '')) AS n_distinct, coalesce(sum(length(fields[place])), 0)::BIGINT AS n_chars
FROM (SELECT * FROM feeds, unnest(names) WITH ORDINALITY AS t(column_name, place)) LEFT JOIN records USING (folder)
GROUP BY folder, batch, column_name, place

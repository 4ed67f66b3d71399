SELECT symbol, count(*) AS n_rows,
       count(DISTINCT [security, sec_filings, gics_sector, gics_sub_industry, headquarters_location, date_first_added,
                       cik, founded]) AS n_versions,
       concat_ws(',',
           if(count(DISTINCT [security]) > 1, 'security', NULL),
           if(count(DISTINCT [sec_filings]) > 1, 'sec_filings', NULL),
           if(count(DISTINCT [gics_sector]) > 1, 'gics_sector', NULL),
           if(count(DISTINCT [gics_sub_industry]) > 1, 'gics_sub_industry', NULL),
           if(count(DISTINCT [headquarters_location]) > 1, 'headquarters_location', NULL),
           if(count(DISTINCT [date_first_added]) > 1, 'date_first_added', NULL),
           if(count(DISTINCT [cik]) > 1, 'cik', NULL),
           if(count(DISTINCT [founded]) > 1, 'founded', NULL)) AS differing_columns,
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (create_date) FROM stock_prices) WHERE ticker = symbol) AS n_bars,
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (create_date) FROM stock_prices) WHERE ticker = symbol)
           * (count(*) - 1) AS surplus_rows
FROM ticker_summary WHERE symbol IS NOT NULL
GROUP BY symbol HAVING count(*) > 1

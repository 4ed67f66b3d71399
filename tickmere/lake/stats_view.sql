SELECT ticker, security, sec_filings, gics_sector, gics_sub_industry, headquarters_location, date_first_added, cik,
       founded, trailing_p_over_e, forward_p_over_e_1, peg_ratio_5_yr_expected_1, price_over_sales_ttm,
       price_over_book_mrq, enterprise_value_over_revenue_3, enterprise_value_over_ebitda_6, market_cap_intraday_5,
       enterprise_value_3, market_cap AS market_cap_intraday_5_expanded,
       enterprise_value AS enterprise_value_3_expanded
FROM typed_stats LEFT JOIN ticker_summary ON symbol = ticker
WHERE age = 1

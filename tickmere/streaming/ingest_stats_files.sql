SELECT file_path, line_no, v[1] AS process_date, v[2] AS market_cap_intraday_5, v[3] AS enterprise_value_3,
       v[4] AS trailing_p_over_e, v[5] AS forward_p_over_e_1, v[6] AS peg_ratio_5_yr_expected_1,
       v[7] AS price_over_sales_ttm, v[8] AS price_over_book_mrq, v[9] AS enterprise_value_over_revenue_3,
       v[10] AS enterprise_value_over_ebitda_6, v[11] AS ticker, v[12] AS create_date
FROM file_lines WHERE folder = 'stat' AND len(v) = 12

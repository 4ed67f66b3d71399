WITH cells AS (
    SELECT response_id, name, cells[1] AS cell
    FROM valuation_lines JOIN metric_columns ON spelling = lower(replace(metric, '_', ''))
    QUALIFY row_number() OVER (PARTITION BY response_id, name ORDER BY line_no) = 1
)
SELECT run_id, periods[1] AS process_date,
       max(cell) FILTER (name = 'market_cap_intraday_5') AS market_cap_intraday_5,
       max(cell) FILTER (name = 'enterprise_value_3') AS enterprise_value_3,
       max(cell) FILTER (name = 'trailing_p_over_e') AS trailing_p_over_e,
       max(cell) FILTER (name = 'forward_p_over_e_1') AS forward_p_over_e_1,
       max(cell) FILTER (name = 'peg_ratio_5_yr_expected_1') AS peg_ratio_5_yr_expected_1,
       max(cell) FILTER (name = 'price_over_sales_ttm') AS price_over_sales_ttm,
       max(cell) FILTER (name = 'price_over_book_mrq') AS price_over_book_mrq,
       max(cell) FILTER (name = 'enterprise_value_over_revenue_3') AS enterprise_value_over_revenue_3,
       max(cell) FILTER (name = 'enterprise_value_over_ebitda_6') AS enterprise_value_over_ebitda_6,
       ticker, fetched_at AS create_date
FROM first_valuations LEFT JOIN cells USING (response_id)
GROUP BY ALL

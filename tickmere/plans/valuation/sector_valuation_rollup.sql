WITH classes AS (
    SELECT symbol AS ticker, gics_sector, gics_sub_industry FROM ticker_summary
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY gics_sector, gics_sub_industry) = 1
)
SELECT CASE grouping(gics_sector, gics_sub_industry) WHEN 0 THEN 'industry' WHEN 1 THEN 'sector' ELSE 'all' END AS level,
       gics_sector, gics_sub_industry, count(*) AS n_tickers, count(market_cap) AS n_caps, sum(market_cap) AS total_cap,
       median(trailing_p_over_e::DOUBLE) FILTER (trailing_p_over_e > 0) AS median_pe
FROM (SELECT ticker, market_cap, trailing_p_over_e FROM latest_stats) LEFT JOIN classes USING (ticker)
GROUP BY ROLLUP (gics_sector, gics_sub_industry)

WITH priced AS (
    SELECT ticker, gics_sector, trailing_p_over_e,
           median(trailing_p_over_e::DOUBLE) OVER (PARTITION BY gics_sector) AS sector_median_pe
    FROM latest_stats WHERE gics_sector IS NOT NULL AND trailing_p_over_e > 0
), free_cash AS (
    SELECT ticker, period, f['cash_flow.operating_cash_flow'] + f['cash_flow.capital_expenditure'] AS free_cash_flow
    FROM period_figures WHERE free_cash_flow IS NOT NULL
    QUALIFY period = max(period) OVER (PARTITION BY ticker)
)
SELECT * FROM priced JOIN free_cash USING (ticker)
WHERE trailing_p_over_e::DOUBLE <= sector_median_pe AND free_cash_flow > 0

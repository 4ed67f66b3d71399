SELECT ticker, process_date, adjclose, adjclose::DOUBLE / close::DOUBLE AS factor,
       open::DOUBLE * factor AS adj_open, high::DOUBLE * factor AS adj_high, low::DOUBLE * factor AS adj_low,
       factor / lag(factor) OVER (PARTITION BY ticker ORDER BY process_date) AS factor_change,
       coalesce(abs(factor_change - 1) > 0.001, false) AS basis_changed
FROM bars WHERE close > 0 AND adjclose > 0

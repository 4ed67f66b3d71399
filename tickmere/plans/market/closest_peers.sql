SELECT ticker, row_number() OVER (PARTITION BY ticker ORDER BY round(correlation, 9) DESC, peer)::INT AS place, peer,
       gics_sub_industry, n_days, correlation
FROM industry_pairs
QUALIFY place <= 3

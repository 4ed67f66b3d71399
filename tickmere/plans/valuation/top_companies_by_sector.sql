SELECT gics_sector, row_number() OVER (PARTITION BY gics_sector ORDER BY market_cap DESC, ticker)::INT AS place, ticker,
       market_cap, market_cap::DOUBLE / sum(market_cap::DOUBLE) OVER (PARTITION BY gics_sector) AS sector_share
FROM latest_stats WHERE gics_sector IS NOT NULL AND market_cap > 0
QUALIFY place <= 5

SELECT ticker, metric, gics_sector, amount, count(*) OVER peers AS n_peers,
       percent_rank() OVER (peers ORDER BY amount) AS cheaper_share,
       median(amount::DOUBLE) OVER peers AS peer_median, amount::DOUBLE / peer_median AS premium
FROM latest_stats UNPIVOT (amount FOR metric IN (COLUMNS('_over_|^peg_')))
WHERE gics_sector IS NOT NULL AND amount > 0
WINDOW peers AS (PARTITION BY gics_sector, metric)

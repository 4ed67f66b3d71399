WITH placed AS (
    SELECT *, 'gainer' AS side, row_number() OVER (PARTITION BY process_date ORDER BY growth DESC, ticker) AS place
    FROM growths WHERE growth > 1
    UNION ALL
    SELECT *, 'loser', row_number() OVER (PARTITION BY process_date ORDER BY growth, ticker) FROM growths WHERE growth < 1
)
SELECT process_date, side, place::INT AS place, ticker, security, adjclose, growth
FROM placed LEFT JOIN companies USING (ticker) WHERE place <= 10

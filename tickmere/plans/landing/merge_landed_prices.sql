WITH delivered AS (
    SELECT v[8] AS ticker, try_cast(v[1] AS DATE) AS process_date, try_cast(v[2] AS DECIMAL(38, 8)) AS open,
           try_cast(v[3] AS DECIMAL(38, 8)) AS high, try_cast(v[4] AS DECIMAL(38, 8)) AS low,
           try_cast(v[5] AS DECIMAL(38, 8)) AS close, try_cast(v[6] AS DECIMAL(38, 8)) AS adjclose,
           try_cast(v[7] AS DECIMAL(38, 8)) AS volume, v[9] AS create_date
    FROM file_lines
    WHERE folder = 'stock_prices' AND len(v) = 9 AND ticker IS NOT NULL AND process_date IS NOT NULL
      AND regexp_full_match(v[1], '\d{4}-\d\d-\d\d')
    QUALIFY row_number() OVER (
        PARTITION BY v[8], v[1] ORDER BY v[9] DESC, v[6] DESC, v[2] DESC, v[3] DESC, v[4] DESC, v[5] DESC, v[7] DESC) = 1
)
SELECT * EXCLUDE (side),
       CASE WHEN side = 1 THEN 'kept' WHEN count(*) OVER same_bar = 1 THEN 'inserted' ELSE 'updated' END AS action
FROM (SELECT * EXCLUDE (n_rows), 1 AS side FROM bars UNION ALL SELECT *, 2 FROM delivered)
WINDOW same_bar AS (PARTITION BY ticker, process_date)
QUALIFY row_number() OVER (same_bar ORDER BY create_date DESC, side) = 1

WITH fresh_start AS (
    SELECT run_id FROM runs WHERE start_over ORDER BY place DESC LIMIT 1
), distinct_bars AS (
    SELECT DISTINCT ticker, bar_date AS process_date, volume,
           [if(isfinite(price), if(price = 0, 0, price), NULL)::VARCHAR FOR price IN [open, high, low, close, adjclose]] AS texts
    FROM collected_bars JOIN fresh_start USING (run_id)
), grown AS (
    SELECT ticker, process_date, try_cast(texts[5] AS DECIMAL(38, 8)) AS adjclose,
           adjclose::DOUBLE / nullif(lag(adjclose::DOUBLE) OVER history, 0) AS adjclose_growth
    FROM distinct_bars
    -- From ten million on, the shortest text has an exponent.
    WINDOW history AS (PARTITION BY ticker ORDER BY process_date, if(adjclose >= 1e7, printf('%e', adjclose), texts[5]))
)
SELECT grown.*, cells[4] AS gics_sector
FROM grown LEFT JOIN (member_rows JOIN fresh_start USING (run_id)) ON symbol = ticker

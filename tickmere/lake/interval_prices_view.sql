WITH typed AS (
    SELECT ticker, coalesce(runs.price_interval, '1mo') AS price_interval, bar_date AS process_date, run_id, place,
           try_cast(COLUMNS('^(open|high|low|close|adjclose|volume)$')::VARCHAR AS DECIMAL(38, 8))
    FROM collected_bars JOIN runs USING (run_id)
    WHERE place >= (SELECT coalesce(max(place), 0) FROM runs WHERE start_over)
), newest AS (
    SELECT * EXCLUDE (place) FROM typed
    QUALIFY row_number() OVER (
        PARTITION BY ticker, price_interval, process_date
        ORDER BY place DESC, adjclose DESC, open DESC, high DESC, low DESC, close DESC, volume DESC) = 1
)
SELECT *, lag(process_date) OVER series AS previous_date,
       adjclose::DOUBLE / nullif(lag(adjclose::DOUBLE) OVER series, 0) AS adjclose_growth
FROM newest
WINDOW series AS (PARTITION BY ticker, price_interval ORDER BY process_date)
